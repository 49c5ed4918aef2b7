"""The credit ledger: deciding which confirmations earn a trade, and applying them.

Verdicts, first rule wins, in (created, message_id) order:

1. ``no_parent``   - the parent is outside the window set or has an empty body;
2. ``self``        - the parent has the same author;
3. ``not_tagged``  - only with ``require_mention``: the parent lacks the name;
4. ``acked``       - a stored descendant of the candidate is marked;
5. ``parent_acked``- a stored descendant of the parent is marked;
6. ``superseded``  - an earlier candidate credited in this run is the parent
                     or below it (its ack would have marked the parent);
7. ``credit``.

A message is *marked* when its body holds 'added' or it is an already
credited confirmation.  A credited confirmation also stands for the ack the
bot posted under it, so its replies see their parent as acked: a rerun
credits nothing.

Rule 6 depends on earlier verdicts.  Instead of folding each tree in one task
it is resolved in rounds over the whole candidate set: a candidate with no
earlier *possible* credit below its parent is credited, one with an earlier
*known* credit below its parent is superseded, and the rest wait.  The
earliest waiting candidate is always decided, so rounds are bounded by the
length of candidate chains (a few), and each round is one aggregate over
(candidate, ancestor) pairs: linear in candidates times depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import flair_text as ft
from ..functions import text as tx
from ..session import checkpoint_root
from ..sources.tables import load_store_tables
from .flair import displayed_counts, reconcile_counts, render_values
from .scope import in_scope
from .trees import ancestor_paths, drop_acked_chains, marked_ancestors, walk_down

NO_PARENT, SELF, NOT_TAGGED = "no_parent", "self", "not_tagged"
ACKED, PARENT_ACKED, SUPERSEDED, CREDIT = "acked", "parent_acked", "superseded", "credit"
ACK_TEXT = "Added!"

COUNT = ft.COUNT_TYPE


def window_set(messages: DataFrame, users: DataFrame, threads: DataFrame, as_of=None,
               days: int | None = 10, thread_id: int | None = None) -> DataFrame:
    """Known-author messages of active threads since midnight(as_of) - days, or of one thread."""
    m = load_store_tables(messages, users)
    if thread_id is not None:
        return m.filter(F.col("thread_id") == thread_id)
    m = in_scope(m, threads, "active")
    if days is not None:
        m = m.filter(F.col("created") >= tx.midnight_days_before(as_of, days))
    return m


def marks(messages: DataFrame, credits: DataFrame | None) -> DataFrame:
    """Ids of marked messages: bodies holding 'added', and credited confirmations."""
    marked = messages.filter(tx.is_ack()).select("message_id")
    if credits is not None:
        marked = marked.unionByName(credits.select(F.col("confirmation_id").alias("message_id")))
    return marked


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _resolve_superseded(messages: DataFrame, eligible: DataFrame) -> DataFrame:
    """(confirmation_id, verdict) for eligible candidates: credit or superseded."""
    pairs = ancestor_paths(messages, eligible.select(F.col("confirmation_id").alias("message_id")))
    # (candidate, node) for the candidate itself and each stored ancestor.
    covers = _checkpoint(pairs.select(F.col("message_id").alias("confirmation_id"),
                                      F.explode("path").alias("node")))
    key = F.struct("created", "confirmation_id")
    todo = _checkpoint(eligible.select("confirmation_id", "parent_id", key.alias("k")))
    decided = []
    credited = todo.limit(0).select("confirmation_id", "k")
    while not todo.isEmpty():
        possible = (credited.withColumn("known", F.lit(True))
                    .unionByName(todo.select("confirmation_id", "k", F.lit(False).alias("known"))))
        below = (possible.join(covers, "confirmation_id")
                 .groupBy("node")
                 .agg(F.min("k").alias("first_possible"),
                      F.min(F.when(F.col("known"), F.col("k"))).alias("first_known")))
        judged = todo.join(below.withColumnRenamed("node", "parent_id"), "parent_id", "left")
        verdict = (F.when(F.col("first_known") < F.col("k"), F.lit(SUPERSEDED))
                   .when(F.col("first_possible").isNull() | (F.col("first_possible") >= F.col("k")),
                         F.lit(CREDIT)))
        judged = _checkpoint(judged.withColumn("verdict", verdict))
        done = judged.filter(F.col("verdict").isNotNull()).select("confirmation_id", "verdict", "k")
        decided.append(done.select("confirmation_id", "verdict"))
        # Both are filters of the checkpointed round, so their lineage stays a
        # scan of checkpoint files however many rounds run.
        credited = credited.unionByName(
            done.filter(F.col("verdict") == CREDIT).select("confirmation_id", "k"))
        todo = (judged.filter(F.col("verdict").isNull())
                .select("confirmation_id", "parent_id", "k"))
    out = eligible.limit(0).select("confirmation_id", F.lit(CREDIT).alias("verdict"))
    for d in decided:
        out = out.unionByName(d)
    return out


def decide(messages: DataFrame, window: DataFrame, credits: DataFrame | None,
           words: Sequence[str] = (tx.CONFIRM, tx.RECEIVED),
           require_mention: bool = False) -> DataFrame:
    """Verdict of every candidate of the window set (see the module notes)."""
    candidates = window.filter(tx.is_reply() & tx.is_candidate("body", tuple(words)))
    parents = window.select(F.col("message_id").alias("parent_id"),
                            F.col("user_key").alias("poster"),
                            F.col("body").alias("parent_body"), F.lit(True).alias("in_window"))
    c = (candidates.select(F.col("message_id").alias("confirmation_id"), "parent_id",
                           F.col("user_key").alias("confirmer"), "created")
         .join(parents, "parent_id", "left"))
    # Only candidates and their parents are ever asked about, so the walk
    # starts from the parents in the window and goes down, never over the
    # marks of older history.  A candidate's own descendants are the rows
    # whose path leaves its parent through it (first hop), two levels or more
    # below the parent.
    roots = (c.filter(F.col("in_window")).select(F.col("parent_id").alias("ancestor_id"))
             .distinct())
    hits = _checkpoint(walk_down(messages, roots, first_hop=True)
                       .join(marks(messages, credits).distinct(), "message_id", "left_semi"))
    with_marks = (hits.filter(F.col("distance") >= 2)
                  .select(F.col("first_id").alias("node")).distinct()
                  .withColumn("has_mark", F.lit(True)))
    # A recorded credit stands for the ack posted under that confirmation, so a
    # parent that is a credited confirmation counts as acked too.
    parent_marks = (hits.select(F.col("ancestor_id").alias("node")).distinct()
                    .withColumn("has_mark", F.lit(True)))
    if credits is not None:
        parent_marks = parent_marks.unionByName(
            credits.select(F.col("confirmation_id").alias("node"),
                           F.lit(True).alias("has_mark"))).distinct()
    c = (c.join(with_marks.withColumnRenamed("node", "confirmation_id")
                .withColumnRenamed("has_mark", "acked"), "confirmation_id", "left")
         .join(parent_marks.withColumnRenamed("node", "parent_id")
               .withColumnRenamed("has_mark", "parent_acked"), "parent_id", "left"))
    rule = (F.when(F.col("in_window").isNull() | F.coalesce(F.col("parent_body") == "", F.lit(True)),
                   F.lit(NO_PARENT))
            .when(F.col("poster") == F.col("confirmer"), F.lit(SELF)))
    if require_mention:
        tagged = F.coalesce(F.lower("parent_body").contains(F.lower("confirmer")), F.lit(False))
        rule = rule.when(~tagged, F.lit(NOT_TAGGED))
    rule = (rule.when(F.col("acked").isNotNull(), F.lit(ACKED))
            .when(F.col("parent_acked").isNotNull(), F.lit(PARENT_ACKED)))
    c = _checkpoint(c.withColumn("verdict", rule))
    eligible = c.filter(F.col("verdict").isNull())
    resolved = _resolve_superseded(messages, eligible)
    final = F.coalesce(F.col("verdict"), F.col("resolved"))
    return (c.join(resolved.withColumnRenamed("verdict", "resolved"), "confirmation_id", "left")
            .select("confirmation_id", "parent_id", "poster", "confirmer",
                    final.alias("verdict")))


def credit_decisions(messages: DataFrame, users: DataFrame, threads: DataFrame,
                     credits: DataFrame | None, as_of=None,
                     require_mention: bool = False) -> DataFrame:
    """Verdict for every credit candidate of the last ten days in active threads."""
    window = window_set(messages, users, threads, as_of)
    return decide(messages, window, credits, require_mention=require_mention)


def credits_per_user(decisions: DataFrame) -> DataFrame:
    """(user_key, k): number of credits naming the user on either side."""
    return (decisions.filter(F.col("verdict") == CREDIT)
            .select(F.explode(F.array("poster", "confirmer")).alias("user_key"))
            .groupBy("user_key").agg(F.count(F.lit(1)).alias("k")))


def new_values(decisions: DataFrame, flair: DataFrame, displayed: DataFrame,
               threads: DataFrame) -> DataFrame:
    """(user_key, value): highest known count plus the user's new credits, exact decimal."""
    highest = reconcile_counts(flair, displayed, threads).select("user_key", "highest")
    return (credits_per_user(decisions).join(highest, "user_key", "left")
            .select("user_key", (F.coalesce("highest", F.lit(0).cast(COUNT)) + F.col("k"))
                    .cast(COUNT).alias("value")))


def store_values(flair: DataFrame, values: DataFrame, as_of=None, insert: bool = True,
                 touch: bool = True) -> DataFrame:
    """The flair table with new counts (half up) for the users of ``values``.

    With ``insert`` users without a row get one (flair_text and emojis NULL);
    with ``touch`` changed rows get ``updated = as_of``.
    """
    v = values.select("user_key", ft.half_up_int("value").alias("n"))
    how = "full_outer" if insert else "left"
    j = flair.select(*schemas.FLAIR_COLUMNS).join(v, "user_key", how)
    hit = F.col("n").isNotNull()
    updated = F.when(hit, tx.ts(as_of)).otherwise(F.col("updated")) if touch else F.col("updated")
    return j.select("user_key", "flair_text",
                    F.when(hit, F.col("n")).otherwise(F.col("trade_count")).alias("trade_count"),
                    "emojis", updated.alias("updated"))


def apply_credits(decisions: DataFrame, flair: DataFrame, displayed: DataFrame,
                  overrides: DataFrame, threads: DataFrame,
                  as_of=None) -> tuple[DataFrame, DataFrame]:
    """New flair table and the labels to show, from the credits of one run."""
    values = new_values(decisions, flair, displayed, threads)
    labels = render_values(values, displayed, threads, overrides)
    return store_values(flair, values, as_of), labels


def action_id(kind="kind", community="community", target="target", text="text"):
    """Deterministic id of an action: a hash of its four fields."""
    return F.sha2(F.to_json(F.array(tx.col(kind), tx.col(community), tx.col(target),
                                    tx.col(text))), 256)


def action_outbox(decisions: DataFrame, labels: DataFrame, displayed: DataFrame,
                  users: DataFrame, messages: DataFrame, threads: DataFrame,
                  previous: DataFrame | None = None) -> DataFrame:
    """'set_flair' for each changed label and a 'reply' under each credit."""
    current = displayed.select("community", "user_key", F.col("flair_text").alias("current"))
    names = users.select("user_key", "username")
    set_flair = (labels.join(current, ["community", "user_key"], "left")
                 .filter(F.col("current").isNull() | (F.col("current") != F.col("flair_text")))
                 .join(names, "user_key", "left")
                 .select(F.lit("set_flair").alias("kind"), "community",
                         F.coalesce("username", "user_key").alias("target"),
                         F.col("flair_text").alias("text")))
    where = (messages.select(F.col("message_id").alias("confirmation_id"), "thread_id")
             .join(threads.select("thread_id", "community"), "thread_id", "left"))
    replies = (decisions.filter(F.col("verdict") == CREDIT).join(where, "confirmation_id", "left")
               .select(F.lit("reply").alias("kind"), "community",
                       F.col("confirmation_id").alias("target"), F.lit(ACK_TEXT).alias("text")))
    out = set_flair.unionByName(replies).select(action_id().alias("action_id"), "kind",
                                                "community", "target", "text")
    if previous is not None:
        out = out.join(previous.select("action_id"), "action_id", "left_anti")
    return out


def new_credit_rows(messages: DataFrame, decisions: DataFrame, batch_id: int,
                    as_of=None) -> DataFrame:
    """Ledger rows of a run: each credit with its path up to the top-level post."""
    credited = decisions.filter(F.col("verdict") == CREDIT)
    paths = ancestor_paths(messages, credited.select(F.col("confirmation_id").alias("message_id")))
    return (credited.join(paths.withColumnRenamed("message_id", "confirmation_id"),
                          "confirmation_id", "left")
            .select("confirmation_id", "parent_id", "path",
                    F.col("poster").alias("poster_key"), F.col("confirmer").alias("confirmer_key"),
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                    tx.ts(as_of).alias("credited_at")))


def mega_thread(threads: DataFrame) -> DataFrame:
    """The active thread whose name starts with 'Evergreen'."""
    return threads.filter(F.col("active") & F.col("name").startswith("Evergreen"))


def decide_single_thread(messages: DataFrame, users: DataFrame, threads: DataFrame,
                         credits: DataFrame | None, thread_id: int) -> DataFrame:
    """Verdicts on every confirmation of one thread, however old; 'received' alone does not confirm."""
    window = window_set(messages, users, threads, thread_id=thread_id)
    return decide(messages, window, credits, words=(tx.CONFIRM,))


def apply_single_thread(decisions: DataFrame, threads: DataFrame, flair: DataFrame, displayed: DataFrame,
                        thread_id: int) -> tuple[DataFrame, DataFrame]:
    """Credit one thread against its community's flair only; existing rows only.

    Returns the new flair table and the labels ('Trades: n' + that
    community's emojis) of changed users.
    """
    community = threads.filter(F.col("thread_id") == thread_id).select("community")
    shown = displayed_counts(displayed).join(community, "community", "left_semi")
    stored = flair.select("user_key", F.when(F.col("trade_count").isNull()
                                             | (F.col("trade_count") < 0), 0)
                          .otherwise(F.col("trade_count")).cast(COUNT).alias("v"))
    highest = (stored.unionByName(shown.select("user_key", F.col("trades").alias("v")))
               .groupBy("user_key").agg(F.max("v").alias("highest")))
    values = (credits_per_user(decisions).join(highest, "user_key", "left")
              .select("user_key", (F.coalesce("highest", F.lit(0).cast(COUNT)) + F.col("k"))
                      .cast(COUNT).alias("value")))
    new_flair = store_values(flair, values, insert=False, touch=False)
    changed = values.join(flair.select("user_key"), "user_key", "left_semi")
    emojis = shown.select("user_key", "community", "emojis")
    name = community.agg(F.min("community")).scalar()
    labels = (changed.withColumn("community", name).filter(F.col("community").isNotNull())
              .join(emojis, ["user_key", "community"], "left")
              .select("user_key", "community",
                      ft.render_label(ft.half_up_int("value").cast("string"),
                                      F.coalesce("emojis", F.array().cast("array<string>")))
                      .alias("flair_text")))
    return new_flair, labels


def review_confirmations(messages: DataFrame, threads: DataFrame, flair: DataFrame,
                         displayed: DataFrame, batch: DataFrame) -> DataFrame:
    """Confirmations of the batch with both traders' stored and displayed counts."""
    b = drop_acked_chains(batch)
    parents = b.select(F.col("message_id").alias("parent_id"), F.col("user_key").alias("poster"),
                       F.col("body").alias("post_body"))
    cased = messages.filter(tx.contains_cs("body", tx.ACK_CASED)).select("message_id")
    acked = marked_ancestors(messages, cased)
    rows = (b.filter(tx.is_reply() & tx.contains_ci("body", tx.CONFIRM))
            .select(F.col("message_id").alias("confirmation_id"), "parent_id",
                    F.col("user_key").alias("confirmer"), F.col("body").alias("confirmation_body"),
                    "thread_id")
            .join(parents, "parent_id", "inner")
            .filter(~F.col("poster").eqNullSafe(F.col("confirmer"))
                    & F.coalesce(F.lower("post_body").contains(F.lower("confirmer")), F.lit(False)))
            .join(acked.withColumnRenamed("message_id", "confirmation_id"), "confirmation_id",
                  "left_anti")
            .join(threads.select("thread_id", "community"), "thread_id", "left"))
    stored = flair.select("user_key", "trade_count")
    shown = displayed_counts(displayed).select("community", "user_key", "trades", "emojis")
    empty = F.array().cast("array<string>")
    for side in ("poster", "confirmer"):
        rows = (rows.join(stored.select(F.col("user_key").alias(side),
                                        F.col("trade_count").alias(f"{side}_stored")), side, "left")
                .join(shown.select("community", F.col("user_key").alias(side),
                                   F.col("trades").alias(f"{side}_displayed"),
                                   F.col("emojis").alias(f"{side}_e")), ["community", side], "left")
                .withColumn(f"{side}_emojis", F.coalesce(f"{side}_e", empty)))
    return rows.select("confirmation_id", "parent_id", "poster", "confirmer", "poster_stored",
                       "confirmer_stored", "poster_displayed", "confirmer_displayed",
                       "poster_emojis", "confirmer_emojis", "post_body", "confirmation_body")


def in_sync(review: DataFrame) -> DataFrame:
    """Reviewed rows with ``in_sync``: stored equals displayed for both users."""
    same = ((F.col("poster_stored").cast(COUNT) == F.col("poster_displayed"))
            & (F.col("confirmer_stored").cast(COUNT) == F.col("confirmer_displayed")))
    return review.withColumn("in_sync", F.coalesce(same, F.lit(False)))


def credit_if_in_sync(flair: DataFrame, review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add one trade to both users of each in-sync row; existing flair rows only.

    Returns the new flair table and the reviewed rows with their flag.
    """
    flagged = in_sync(review)
    n = (flagged.filter("in_sync").select(F.explode(F.array("poster", "confirmer")).alias("user_key"))
         .groupBy("user_key").agg(F.count(F.lit(1)).alias("n")))
    out = (flair.select(*schemas.FLAIR_COLUMNS).join(n, "user_key", "left")
           .select("user_key", "flair_text",
                   (F.col("trade_count") + F.coalesce("n", F.lit(0))).cast("int").alias("trade_count"),
                   "emojis", "updated"))
    return out, flagged


def decrement_counts(flair: DataFrame, displayed: DataFrame, threads: DataFrame,
                     users: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Take one trade off the highest known count of each target user.

    ``targets`` has a column ``username`` (any case; repeats count once).
    Returns (new flair table, rendered labels of accepted users, rejects).
    """
    wanted = targets.select(F.lower("username").alias("user_key")).distinct()
    highest = reconcile_counts(flair, displayed, threads).select("user_key", "highest")
    has_row = flair.select("user_key", F.lit(True).alias("has_row"))
    t = (wanted.join(highest, "user_key", "left").join(has_row, "user_key", "left")
         .select("user_key", "has_row",
                 (F.coalesce("highest", F.lit(0).cast(COUNT)) - 1).cast(COUNT).alias("value")))
    reason = (F.when(F.col("has_row").isNull(), F.lit("no_flair"))
              .when(F.col("value") < 0, F.lit("below_zero")))
    t = t.withColumn("reason", reason)
    accepted = t.filter(F.col("reason").isNull()).select("user_key", "value")
    rejects = t.filter(F.col("reason").isNotNull()).select("user_key", "reason")
    new_flair = store_values(flair, accepted, insert=False, touch=False)
    labels = render_values(accepted, displayed, threads, None)
    return new_flair, labels, rejects


def negated_credit_targets(credits: DataFrame, messages: DataFrame) -> DataFrame:
    """Usernames on both sides of credits whose confirmation says 'not confirm'."""
    bad = (credits.join(messages.select(F.col("message_id").alias("confirmation_id"), "body"),
                        "confirmation_id")
           .filter(tx.contains_ci("body", "not confirm")))
    return bad.select(F.explode(F.array("poster_key", "confirmer_key")).alias("username"))

