"""Inquiries: tags with typing errors, edited texts, and counts and credits that do not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flair_text as ft
from ..functions import text as tx
from ..sources.dumps import read_reply_list
from ..sources.flair_pages import page_entries
from .audits import open_trade_posts
from .trades import DELETED, trade_history, valid_pairs


def _one_left_out(name: str) -> Column:
    """The name itself and every text that is left when one of its characters goes."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(
        F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))))
    return F.array_distinct(F.array_append(shorter, F.col(name)))


def misspelled_tags(messages: DataFrame, users: DataFrame, threads: DataFrame) -> DataFrame:
    """Users whose names are one typing error away from an unknown name tagged in an open trade post.

    Names one character apart (inserted, removed or replaced) agree once a
    character is left out of one or both, so they meet in an equality join on
    such shortened names and only these pairs are compared.  Names too long
    for any user are not looked up.  There are a dozen shortened names per user,
    which Spark's size estimate leaves out, so their join is shuffled by request.
    """
    known = users.select(F.col("user_key").alias("suggestion"))
    tags = (open_trade_posts(messages, users, threads)
            .select("message_id", "poster", "link", F.explode(F.array_distinct(
                F.transform(tx.mentions("body"), lambda name: F.lower(name)))).alias("tagged"))
            .join(known, F.col("tagged") == F.col("suggestion"), "left_anti"))
    longest = known.agg(F.max(F.length("suggestion"))).scalar()
    unknown = tags.select("tagged").distinct().filter(F.length("tagged") <= longest + 1)
    near = (unknown.withColumn("shortened", F.explode(_one_left_out("tagged")))
            .join(known.withColumn("shortened", F.explode(_one_left_out("suggestion"))).hint("merge"), "shortened")
            .filter(F.levenshtein("tagged", "suggestion", 1) == 1)
            .select("tagged", "suggestion").distinct())
    return (tags.join(near, "tagged").filter(F.col("suggestion") != F.col("poster"))
            .select("message_id", "tagged", "suggestion", "link"))


def edit_history(comments: DataFrame, fetched_replies: DataFrame, messages: DataFrame) -> DataFrame:
    """Every text of each message that has had more than one, with the times it was seen.

    ``comments`` are flattened dumps whose ``body`` is NULL where none was given.
    A message's fetches in order of time (equal times: of text) form versions of
    equal texts; a text that comes back is a new version.  Most messages never
    change; they drop out by the least and greatest digest of their texts,
    before any text is shuffled.
    """
    replies = fetched_replies.filter(F.col("body").isNotNull())
    fetches = (comments.select("message_id", "fetched_at", "body")
               .unionByName(read_reply_list(replies).select("message_id", "fetched_at", "body"))
               .filter(F.col("body").isNotNull() & F.col("message_id").isNotNull()))
    digest = F.md5("body")
    edited = fetches.groupBy("message_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b")).filter("a != b")
    fetches = fetches.join(edited.select("message_id"), "message_id", "left_semi")
    order = Window.partitionBy("message_id").orderBy("fetched_at", "body")
    changed = F.coalesce(F.lag("body").over(order) != F.col("body"), F.lit(True)).cast("bigint")
    versions = (fetches.withColumn("changed", changed).withColumn("version", F.sum("changed").over(order))
                .groupBy("message_id", "version")
                .agg(F.first("body").alias("body"), F.min("fetched_at").alias("first_seen"),
                     F.max("fetched_at").alias("last_seen")))
    confirmed = (messages.filter(tx.is_reply() & tx.is_confirmation())
                 .groupBy(F.col("parent_id").alias("message_id")).agg(F.min("created").alias("confirmed")))
    last = F.lag("last_seen").over(Window.partitionBy("message_id").orderBy("version"))
    return (versions.withColumn("before", last).join(confirmed, "message_id", "left")
            .select("message_id", "version", "body", "first_seen", "last_seen",
                    F.coalesce(F.col("before") >= F.col("confirmed"), F.lit(False)).alias("after_confirmation")))


def _sightings(flair_pages: DataFrame) -> DataFrame:
    """The count each page shows for each user; the greatest where a page spells a name in several ways."""
    shown = page_entries(flair_pages).filter(F.coalesce(F.col("flair_text"), F.lit("")) != "")
    return (shown.groupBy("user_key", "page_id", "community", "fetched_at")
            .agg(F.max(ft.displayed_count("flair_text")).alias("seen_count")))


def _trade_claims(messages: DataFrame) -> DataFrame:
    """Each reply that may earn a trade, once for either trader: user_key and created."""
    authors = messages.select(F.col("message_id").alias("parent_id"), F.col("user_key").alias("poster"))
    claims = (messages.filter(tx.is_reply() & tx.is_candidate() & F.col("created").isNotNull())
              .select("parent_id", "user_key", "created").join(authors, "parent_id")
              .filter(F.col("user_key") != F.col("poster")))
    return claims.select(F.explode(F.array("user_key", "poster")).alias("user_key"), "created")


def unexplained_flair(flair_pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Displayed counts that rose by more than the user's confirmations since the best earlier one.

    Confirmations between two times are a difference of running totals.  These
    are taken per user and day and carried from day to day, so sightings are
    never joined with messages and a busy user's messages spread over many tasks.
    """
    sightings = _sightings(flair_pages)
    claims = _trade_claims(messages).join(sightings.select("user_key"), "user_key", "left_semi")
    events = (claims.select("user_key", F.col("created").alias("at"), F.lit(1).alias("claim"))
              .unionByName(sightings.withColumns({"at": F.col("fetched_at"), "claim": F.lit(0)}), allowMissingColumns=True)
              .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("user_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_key", "day").agg(F.sum("claim").alias("n"))
               .select("user_key", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried")))
    # A claim at the very time of a sighting counts as before it.
    today = Window.partitionBy("user_key", "day").orderBy("at", F.col("claim").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (events.withColumn("today", F.sum("claim").over(today)).filter("claim = 0")
               .join(carried, ["user_key", "day"]).withColumn("claims", F.col("carried") + F.col("today")))
    before = Window.partitionBy("user_key").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct("seen_count", "fetched_at", "claims")).over(before)
    return (counted.withColumn("best", best).filter(F.col("best").isNotNull())
            .withColumn("earned", F.col("claims") - F.col("best.claims"))
            .filter(F.col("seen_count") - F.col("best.seen_count") > F.col("earned"))
            .select("user_key", "page_id", "community", "fetched_at", "seen_count",
                    F.col("best.seen_count").alias("best_before"), F.col("best.fetched_at").alias("since"), "earned"))


def _acked_confirmations(messages: DataFrame) -> DataFrame:
    """Replies that may earn a trade and have a direct reply containing 'added'."""
    acks = messages.filter(tx.is_reply() & tx.is_ack()).select(F.col("parent_id").alias("message_id"))
    return messages.filter(tx.is_reply() & tx.is_candidate()).join(acks, "message_id", "left_semi")


def audit_ledger(messages: DataFrame, credits: DataFrame) -> DataFrame:
    """Credits never acknowledged, acknowledged trades never credited, and posts credited more than once."""
    acked = _acked_confirmations(messages).select(
        F.col("message_id").alias("confirmation_id"), F.col("parent_id").alias("message_parent"), F.lit(True).alias("acked"))
    credited = credits.select("confirmation_id", "parent_id", F.lit(True).alias("in_ledger"))
    both = (credited.join(acked, "confirmation_id", "full")
            .select("confirmation_id", F.coalesce("parent_id", "message_parent").alias("parent_id"),
                    F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"), F.coalesce("acked", F.lit(False)).alias("acked")))
    siblings = both.groupBy("parent_id").agg(F.count("*").alias("same_parent"))
    return (both.join(siblings, "parent_id").filter("in_ledger != acked OR same_parent > 1")
            .select("confirmation_id", "parent_id", "in_ledger", "acked", "same_parent"))


def undeserved_credits(credits: DataFrame, messages: DataFrame) -> DataFrame:
    """Credits that break a rule by the messages as stored now, with the first rule broken.

    missing: the confirmation or its post is not stored; self: both traders are
    the same; withdrawn: the text no longer confirms; not_tagged: the post does
    not name the confirmer.
    """
    texts = messages.select(F.col("message_id").alias("confirmation_id"), F.col("body").alias("said"), F.lit(1).alias("stored"))
    posts = messages.select(F.col("message_id").alias("parent_id"), F.col("body").alias("post"), F.lit(1).alias("posted"))
    named = F.coalesce(F.lower("post").contains(F.lower("confirmer_key")), F.lit(False))
    reason = (F.when(F.col("stored").isNull() | F.col("posted").isNull(), "missing")
              .when(F.lower("poster_key") == F.lower("confirmer_key"), "self")
              .when(~tx.is_candidate("said"), "withdrawn").when(~named, "not_tagged"))
    return (credits.join(texts, "confirmation_id", "left").join(posts, "parent_id", "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("confirmation_id", "parent_id", "poster_key", "confirmer_key", "reason"))


def double_claims(messages: DataFrame, users: DataFrame, threads: DataFrame, credits: DataFrame,
                  days: float = 7) -> DataFrame:
    """Deals that two traders posted more than once, each post within ``days`` of the one before.

    Posts are reduced to one row per pair of traders before they are put in
    order; '[deleted]' stands for many people and makes no pair.
    """
    trades = (valid_pairs(messages, users, threads)
              .filter((F.col("poster") != DELETED) & (F.col("confirmer") != DELETED) & F.col("post_created").isNotNull())
              .join(credits.select("confirmation_id", F.lit(1).alias("paid")), "confirmation_id", "left")
              .join(threads.select(F.col("thread_id").alias("post_thread_id"), "community"), "post_thread_id", "left"))
    pair = [F.least("poster", "confirmer").alias("user_a"), F.greatest("poster", "confirmer").alias("user_b")]
    posts = trades.groupBy(*pair, "post_id", F.col("post_created").alias("created"), "community").agg(
        F.count("*").alias("trades"), F.count("paid").alias("credited"))
    order = Window.partitionBy("user_a", "user_b").orderBy("created", "post_id")
    gap = F.unix_micros(F.col("created").cast("timestamp")) - F.unix_micros(F.lag("created").over(order).cast("timestamp"))
    starts = F.coalesce(gap > int(days * 86_400_000_000), F.lit(True)).cast("int")
    deals = posts.withColumn("starts", starts).withColumn("deal", F.sum("starts").over(order)).groupBy(
        "user_a", "user_b", "deal").agg(
        F.min("created").alias("first_posted"), F.max("created").alias("last_posted"),
        F.transform(F.array_sort(F.collect_list(F.struct("created", "post_id"))), lambda p: p["post_id"]).alias("post_ids"),
        F.count_distinct("community").alias("communities"), F.sum("trades").alias("trades"),
        F.sum("credited").alias("credited"))
    return deals.filter(F.size("post_ids") > 1).drop("deal")


def reputation_at_trade(messages: DataFrame, users: DataFrame, threads: DataFrame, flair_pages: DataFrame) -> DataFrame:
    """What each trader's label claimed in the post's community when a trade was posted.

    Posts and labels of one user and community are put in order of time
    together, and each post takes the latest label before it.  A page that shows
    no label for the user ends the label before it.
    """
    communities = threads.select(F.col("thread_id").alias("post_thread_id"), "community")
    trades = valid_pairs(messages, users, threads).join(communities, "post_thread_id").select(
        "confirmation_id", "post_id", "community", F.col("post_created").alias("posted"), "poster", "confirmer")
    # Of several spellings on one page, the one that sorts first counts.
    shown = (page_entries(flair_pages).groupBy("community", "user_key", "fetched_at", "page_id")
             .agg(F.min_by("flair_text", "username").alias("label"))
             .select("community", "user_key", F.col("fetched_at").alias("at"), "page_id",
                     F.struct(F.nullif("label", F.lit("")).alias("label")).alias("seen")))
    asked = trades.select("community", F.explode(F.array("poster", "confirmer")).alias("user_key"),
                          F.col("posted").alias("at")).filter(F.col("at").isNotNull()).distinct()
    latest = Window.partitionBy("community", "user_key").orderBy("at", F.col("page_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = (asked.unionByName(shown, allowMissingColumns=True)
             .withColumn("label", F.last("seen", ignorenulls=True).over(latest)["label"])
             .filter(F.col("seen").isNull() & F.col("label").isNotNull())
             .select("community", "user_key", F.col("at").alias("posted"), "label"))
    for side in ("poster", "confirmer"):
        trades = trades.join(known.select("community", F.col("user_key").alias(side), "posted",
                                          F.col("label").alias(f"{side}_label"),
                                          ft.displayed_count("label").alias(f"{side}_trades")),
                             ["community", side, "posted"], "left")
    return trades.select("confirmation_id", "post_id", "community", "posted", "poster", "confirmer",
                         "poster_label", "poster_trades", "confirmer_label", "confirmer_trades")


def _latest_first(time: str, key: str, entry: Column) -> Column:
    """The entries of a group as a list, latest first, rows without a time last and equal times by key."""
    age = F.coalesce(-F.unix_micros(F.col(time).cast("timestamp")), F.lit(2 ** 63 - 1))
    rows = F.array_sort(F.collect_list(F.struct(age.alias("age"), F.col(key).alias("key"), entry.alias("entry"))))
    return F.transform(rows, lambda row: row["entry"])


def _clock(time: str) -> Column:
    return F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss").alias(time)


def user_pages(messages: DataFrame, users: DataFrame, threads: DataFrame, flair: DataFrame) -> DataFrame:
    """One JSON document per user: profile, partners, trade history and unconfirmed trades.

    Each list is gathered per user before the lists meet, so they do not
    multiply each other.
    """
    history = trade_history(messages, users, threads)
    partners = (history.select(F.explode(F.array(F.struct(F.col("poster").alias("user_key"), F.col("confirmer").alias("with")),
                                                 F.struct(F.col("confirmer").alias("user_key"), F.col("poster").alias("with"))))
                               .alias("e")).select("e.*").distinct()
                .groupBy("user_key").agg(F.array_sort(F.collect_list("with")).alias("partners")))
    trades = (history.withColumn("user_key", F.explode(F.array("poster", "confirmer"))).groupBy("user_key")
              .agg(_latest_first("created", "confirmation_id", F.struct(
                  _clock("created"), "poster", "confirmer", "trade", "confirmation", "link")).alias("history")))
    people = F.array_union(F.array("poster"), F.transform(tx.mentions("body"), lambda name: F.lower(name)))
    waiting = (open_trade_posts(messages, users, threads).withColumn("user_key", F.explode(people)).groupBy("user_key")
               .agg(_latest_first("created", "message_id", F.struct(
                   _clock("created"), "poster", "tagged", "body", "link")).alias("unconfirmed")))
    stored = flair.select("user_key", "trade_count", ft.json_names("emojis").alias("emojis"), _clock("updated"))
    pages = users.select("user_key", "username")
    for part in (stored, partners, trades, waiting):
        pages = pages.join(part, "user_key", "left")
    lists = {name: F.coalesce(name, F.array()) for name in ("emojis", "partners", "history", "unconfirmed")}
    fields = F.struct("username", "trade_count", "emojis", "updated", "partners", "history", "unconfirmed")
    return pages.withColumns(lists).select(
        "user_key", *[F.size(name).cast("bigint").alias(f"n_{name}") for name in ("partners", "history", "unconfirmed")],
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("document"))
