"""Finding structural faults of conversations and the cheapest edits that mend them.

A sound conversation is empty or has an optional system turn followed by pairs
of a user and an assistant turn.  Each conversation is reduced to a signature,
one character per turn for its role and fault.  Equal signatures are solved once,
and so are equal endings: sorted by their reversed text, signatures walk through
a suffix-sharing automaton whose nodes are the distinct endings.  A node knows,
for each state of the grammar, the least cost of what follows and the edit that
begins it, so the edits of a whole conversation are read off from the front.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repute.llm.ordered import digests_in_order, totals_before
from repute.session import stage

SPACES = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}  # keep, give another role, delete, insert an empty turn
LEFT_TRUNCATED = 1

# Signatures: a letter for the role (x: any other), upper case if truncated, a digit if it must be deleted.
SOUND, TRUNCATED, DELETED = "suax", "SUAX", "1234"

# Grammar states: nothing yet, after system, after user, after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = "uuau"  # the role that an inserted or changed turn gets in each state
SIGNATURES_AT_ONCE = 1000


class Ending:
    """A node of the automaton: one ending of signatures, with its cheapest edits from each grammar state.

    ``moves`` holds per state the cost to the end, the edits up to and including
    the first turn, and the state after it.  ``ranks`` orders the four states'
    whole edit strings, so ties are settled without spelling them out.
    """

    __slots__ = ("moves", "ranks")

    def __init__(self, moves: list[tuple[int, str, int]], keys: list[tuple[str, int]]) -> None:
        order = {key: rank for rank, key in enumerate(sorted(set(keys)))}
        self.moves, self.ranks = moves, [order[key] for key in keys]


# After the last turn only insertions are left: a pair after a system turn, a reply after a user turn.
END = Ending([(0, "", 0), (4, "II", 3), (2, "I", 3), (0, "", 3)], [("", 0), ("II", 0), ("I", 0), ("", 0)])


def before(turn: str, rest: Ending) -> Ending:
    """The node for a turn followed by an ending."""
    role, left = turn.lower(), LEFT_TRUNCATED * turn.isupper()
    first = []  # per state: cost, first edit, rank of what follows, next state
    for state in range(4):
        options = [(COSTS["D"], "D", state)]
        if turn not in DELETED:
            options.append((COSTS["R"] + left, "R", NEXT[state][WANTED[state]]))
            if role in NEXT[state]:
                options.append((left, "K", NEXT[state][role]))
        first.append([(cost + rest.moves[to][0], edit, rest.ranks[to], to) for cost, edit, to in options])
    moves, keys = [], []
    for state in range(4):
        options, at = [], state
        for inserted in range(3):  # a third insertion would lead back to an earlier state
            options += [(cost + inserted * COSTS["I"], "I" * inserted + edit, rank, to)
                        for cost, edit, rank, to in first[at]]
            at = NEXT[at][WANTED[at]]
        cost, edits, rank, to = min(options)
        moves.append((cost, edits, to))
        keys.append((edits, rank))
    return Ending(moves, keys)


def read_off(signature: str, endings: list[Ending]) -> tuple[str, str]:
    """The edits of a signature, and the same with the role that each one leaves ('-' if none)."""
    audit, plan, state = [], [], 0
    for length in range(len(signature), -1, -1):
        edits = endings[length].moves[state][1]
        audit.append(edits)
        for edit in edits:
            role = "-"
            if edit != "D":
                role = signature[len(signature) - length].lower() if edit == "K" else WANTED[state]
                state = NEXT[state][role]
            plan.append(edit + role)
    return "".join(audit), "".join(plan)


def solve(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct signature: signature, cost, audit and plan.

    Signatures with a common ending follow each other, so each task keeps only
    the nodes of the latest signature and makes every other node once.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, endings = "", [END]
        for batch in batches:
            for start in range(0, len(batch), SIGNATURES_AT_ONCE):
                found = []
                for turned in batch.column(0).slice(start, SIGNATURES_AT_ONCE).to_pylist():
                    shared = next((i for i, (a, b) in enumerate(zip(turned, last)) if a != b), min(len(turned), len(last)))
                    del endings[shared + 1:]
                    for turn in turned[shared:]:
                        endings.append(before(turn, endings[-1]))
                    last = turned
                    found.append((turned[::-1], endings[-1].moves[0][0], *read_off(turned[::-1], endings)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["signature", "cost", "audit", "plan"])

    turned = signatures.select(F.reverse("signature").alias("turned")).distinct()
    return turned.repartitionByRange("turned").sortWithinPartitions("turned").mapInArrow(
        edits, "signature string, cost long, audit string, plan string")


def find_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation (from 0), its ``fault`` and its ``symbol`` in the signature.

    Takes conv_id, turn, role and text.  Turns are ordered by ``turn`` (NULL
    first), equal ones by role and the text's first 64 characters.  The first
    fault that applies counts: blank, duplicate (role and text stood before), truncated (the text does not
    end in '.', '!' or '?').  NULL roles and texts count as empty.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marked = rows.withColumns({"opening": F.substring("text", 1, 64), "mark": F.md5("text")})
    placed = totals_before(marked, "conv_id", ["turn", "role", "opening", "mark"], {"place": F.lit(1)})
    same = Window.partitionBy("conv_id", "role", "mark").orderBy("place")
    said = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    known = F.substring("role", 1, 1)
    role = F.when(known.isin("s", "u", "a"), known).otherwise("x")
    symbol = (F.when(F.col("fault") == "truncated", F.translate(role, SOUND, TRUNCATED))
              .when(F.col("fault").isNotNull(), F.translate(role, SOUND, DELETED)).otherwise(role))
    return placed.withColumn("fault", fault).withColumn("symbol", symbol).drop("opening", "mark")


def _signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults by kind and its signature, put together from pieces of 4096 turns."""
    kinds = ("blank", "duplicate", "truncated")
    pieces = turns.groupBy("conv_id", F.expr("place div 4096").alias("piece")).agg(
        *[F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind) for kind in kinds],
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"]), "")
        .alias("symbols"))
    return pieces.groupBy("conv_id").agg(
        *[F.sum(kind).alias(kind) for kind in kinds],
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "symbols"))), lambda p: p["symbols"]), "")
        .alias("symbols"))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation and the turns of all mended conversations.

    The report has conv_id, ``gaps`` (turn numbers missing between the first and the
    last), the turns that are ``blank``, ``duplicate`` and ``truncated``, ``illegal``
    (neighbours whose roles cannot follow each other), the least ``cost`` of mending it
    and its ``audit``, the edits' initials; of equally cheap ones the first in ASCII
    order.  Mended turns have conv_id, place, part, role and text, in the order of place
    and part.  Rows without conv_id form one conversation; an empty table gives none.
    """
    turns = stage(find_faults(conversations), "turns")
    roles = F.translate("symbols", TRUNCATED + DELETED, SOUND + SOUND)
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    held = _signatures(turns).withColumns({
        "illegal": (F.greatest(F.length("symbols") - 1, F.lit(0)) - legal).cast("long"),
        "signature": F.translate("symbols", DELETED, DELETED[0] * 4)})
    numbered = turns.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    held = stage(held.join(numbered, F.col("conv_id").eqNullSafe(F.col("_conv"))), "signatures")
    solved = stage(solve(held), "edits")
    report = held.join(solved, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "plan")
    # The edits up to and including each turn; what follows the last turn stands at the place after it.
    edits = report.select(F.col("conv_id").alias("_conv"), F.posexplode(
        F.regexp_extract_all("plan", F.lit("(?:I.){0,2}[KRD].|(?:I.)+$"), F.lit(0))).alias("_place", "edits"))
    found = edits.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    single = found.select(F.col("_conv").alias("conv_id"), F.col("_place").cast("long").alias("place"), "role", "text",
                          F.posexplode(F.regexp_extract_all("edits", F.lit(".."), F.lit(0))).alias("part", "edit"))
    kind, to = F.substring("edit", 1, 1), F.substring("edit", 2, 1)
    mended = single.where(kind != "D").select(
        "conv_id", "place", "part", F.when(kind == "K", F.col("role")).when(to == "u", "user").otherwise("assistant").alias("role"),
        F.when(kind == "I", "").otherwise(F.col("text")).alias("text"))
    return report.drop("plan"), mended


def repair_digests(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """The report of every conversation in ``known`` (conv_id), with the digest of its mended text.

    Conversations of which no turn is left have zeros, an empty audit and the
    digest of an empty text.
    """
    report, mended = repair(conversations)
    digests = digests_in_order(mended, "conv_id", ["place", "part"],
                               {"repaired_sha256": F.concat("role", F.lit(":"), "text")}, "\n")
    all_known = known.select(F.col("conv_id").cast("long").alias("known_id")).distinct()
    found = (all_known.join(report, F.col("known_id").eqNullSafe(F.col("conv_id")), "left")
             .join(digests.withColumnRenamed("conv_id", "_conv"), F.col("known_id").eqNullSafe(F.col("_conv")), "left"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(F.col("known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
