"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its distinct word shingles.  The hash of a shingle
picks one of 256 buckets, and each bucket keeps the smallest remaining hash in
16 bits: the number of its leading zeros and the 10 bits after them.  Documents
that agree on eight registers in a row share a band.  Within each band they are
compared register by register, with the share of registers that agree by chance
taken out.  Texts are read again only for documents that may be similar enough;
those are confirmed on their full sets.

Nothing is dropped to tame large groups: documents with equal sets are handled
as one, and a group that is too large for one task is cut into blocks of which
every two meet in some task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.operators.components import components
from repute.llm.tables import read_table, text_bytes
from repute.llm.words import U64, hashes, mix, shingles, spans, text_chunks
from repute.session import stage

BUCKETS, MANTISSA, REST = 256, 10, 56  # buckets take the top 8 bits of a hash, registers describe the other 56
ROWS_PER_BAND = 8
MARGIN = 0.15  # how far the estimate may fall below the threshold before a pair is given up
BLOCK_DOCS, BLOCK_BYTES = 1000, 16 << 20  # what one side of a comparison of texts holds
BLOCK_SIGNATURES = 20_000  # what one side of a comparison of registers holds
SMALL_GROUP = 16  # up to this size, all members of many groups are compared in one step
PAIRS_AT_ONCE = 10_000

# For each bucket, itself and then all others in a random but fixed order.
_BORROWED = np.argsort(np.where(np.eye(BUCKETS, dtype=bool), U64(0), mix(np.arange(BUCKETS ** 2, dtype=U64).reshape(BUCKETS, -1), 3)), axis=1)
_EDGES = np.arange(BUCKETS, dtype=U64) << U64(REST)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(texts):
        start, end = spans(data, offsets)
        n = len(offsets) - 1
        row = np.searchsorted(offsets, start, "right") - 1
        found, row = shingles(hashes(data, start, end, fold_case=True), row, n, size)
        cuts = np.searchsorted(row, np.arange(n + 1))
        for i in range(n):
            yield np.unique(found[cuts[i]:cuts[i + 1]])


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """The 256 registers of a set; an empty bucket holds 0."""
    cuts = np.append(np.searchsorted(shingle_set, _EDGES), len(shingle_set))
    full = cuts[:-1] < cuts[1:]
    least = shingle_set[cuts[:-1][full]] & U64((1 << REST) - 1)
    width = np.frexp(least.astype(np.float64))[1]
    width = np.where(least >> np.maximum(width - 1, 0).astype(U64) == 0, width - 1, width)  # rounded up to a power of two
    width = np.maximum(width, MANTISSA + 1)
    after = (least >> (width - 1 - MANTISSA).astype(U64)) & U64((1 << MANTISSA) - 1)
    out = np.zeros(BUCKETS, np.uint16)
    out[full] = ((REST - width + 1).astype(U64) << U64(MANTISSA)) | after
    return out


def bands(register: np.ndarray) -> np.ndarray:
    """One hash for every eight registers in a row.

    An empty bucket borrows from the first full one in an order of its own, so
    that the bands of a short text do not all rest on the same few shingles.
    """
    steps = np.argmax(register[_BORROWED] > 0, axis=1)
    near = _BORROWED[np.arange(BUCKETS), steps]
    filled = (register[near].astype(U64) << U64(16)) | steps.astype(U64)
    rows = filled.reshape(-1, ROWS_PER_BAND)
    weights = mix(np.arange(ROWS_PER_BAND, dtype=U64), 1) | U64(1)
    return mix((mix(rows) * weights).sum(axis=1, dtype=U64) + mix(np.arange(len(rows), dtype=U64), 2))


def register_odds(sizes: np.ndarray) -> np.ndarray:
    """Per set, the probability of each number of leading zeros in a register, from the set's size."""
    beyond = np.exp(-np.multiply.outer(sizes / BUCKETS, 0.5 ** np.arange(REST + 1)))
    return np.diff(beyond, axis=1)


def estimate(many: np.ndarray, odds: np.ndarray, one: np.ndarray, own_odds: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with many, or of sets pair by pair, from registers, less what agrees by chance."""
    used = np.count_nonzero(many | one, axis=1)
    same = np.count_nonzero((many == one) & (one > 0), axis=1)
    chance = (odds * own_odds).sum(axis=1) / (1 << MANTISSA)
    return (same / used - chance) / (1 - chance)


def likely_links(signs: np.ndarray, odds: np.ndarray, least: float) -> list[tuple[int, int]]:
    """A spanning forest of the sets whose estimated similarity is at least ``least``, as pairs of positions."""
    waiting, links = np.arange(len(signs)), []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = estimate(signs[waiting], odds[waiting], signs[at], odds[at]) >= least
            frontier += waiting[near].tolist()
            links += [(int(i), int(at)) for i in waiting[near]]
            waiting = waiting[~near]
    return links


def likely_links_of_groups(cuts: np.ndarray, signs: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """The links of ``likely_links`` for many groups; group i holds the rows from cuts[i] to cuts[i + 1]."""
    odds, lengths, links = register_odds(sizes), np.diff(cuts), [np.empty((0, 2), np.int64)]
    for length in range(2, SMALL_GROUP + 1):
        first, second = np.triu_indices(length, 1)
        begins = cuts[:-1][lengths == length][:, None]
        pairs = np.stack([(begins + first).ravel(), (begins + second).ravel()], axis=1)
        for at in range(0, len(pairs), PAIRS_AT_ONCE):
            a, b = pairs[at:at + PAIRS_AT_ONCE].T
            links.append(pairs[at:at + PAIRS_AT_ONCE][estimate(signs[a], odds[a], signs[b], odds[b]) >= least])
    for group in np.flatnonzero(lengths > SMALL_GROUP):
        rows = slice(cuts[group], cuts[group + 1])
        links.append(np.array(likely_links(signs[rows], odds[rows], least), np.int64).reshape(-1, 2) + cuts[group])
    return np.concatenate(links)


def group_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some non-empty sets, as pairs of positions (member, root).

    Walks outwards from one set at a time and compares it only with sets not
    reached yet, so a group of close copies costs little more than one pass.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    signs = np.array([registers(s) for s in sets])
    odds = register_odds(sizes)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), np.uint8)
    waiting = np.arange(len(sets))
    links = []
    while len(waiting):
        root, waiting = waiting[0], waiting[1:]
        frontier = [root]
        while frontier and len(waiting):
            at = frontier.pop()
            near = estimate(signs[waiting], odds[waiting], signs[at], odds[at]) >= percent / 100 - MARGIN
            if not near.any():
                continue
            own = flat[starts[at]:starts[at] + sizes[at]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)[waiting]
            marked[own] = 0
            near &= 100 * common >= percent * (sizes[at] + sizes[waiting] - common)
            frontier += waiting[near].tolist()
            links += [(int(i), int(root)) for i in waiting[near]]
            waiting = waiting[~near]
    return links


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, regrouped so that equal keys come together, and where each group begins.

    The last number is the number of rows.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield held.slice(0, last), np.append(np.flatnonzero(np.append(True, keys[1:last] != keys[:last - 1])), last)
            held = held.slice(last)
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, number of distinct shingles, 128 bits that name the set, band hashes and registers."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, registers binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, keys, signs = [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                own = registers(found)
                counts.append(len(found))
                names.append([mix(found, 1).sum(dtype=U64), mix(found, 2).sum(dtype=U64)])
                keys.append(bands(own).view(np.int64) if len(found) else [])
                signs.append(own.tobytes())
            names = np.array(names, U64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _dealt(members: DataFrame, group: str, blocks: F.Column) -> DataFrame:
    """Rows sorted by ``meeting``, in which every two members of a group of any size meet.

    A group is cut into ``blocks``, and every two of them have a meeting.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (members.withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           # One key, so that rows are dealt by meeting and not by group as in the join before.
           .withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))))
    return met.repartition("meeting").sortWithinPartitions("meeting", "node")


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups (node, component) of sets that share a band and, by their registers, may be similar enough."""
    rows = sets.select("node", F.explode("bands").alias("band"))
    # Written first, so that Spark can split the rows of a very common band when it joins them.
    shared = stage(rows.groupBy("band").agg(F.count("*").alias("held")).where("held > 1"), "bands")
    members = rows.join(shared, "band").join(sets.select("node", "n_shingles", "registers"), "node")
    meetings = _dealt(members, "band", F.ceil(F.col("held") / BLOCK_SIGNATURES).cast("int"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            signs = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
            links = likely_links_of_groups(cuts, signs, table.column("n_shingles").to_numpy(), percent / 100 - MARGIN)
            nodes = table.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])

    return components(meetings.select("meeting", "node", "n_shingles", "registers").mapInArrow(compare, "a long, b long"))


def _confirmed(texts: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) among the members of each candidate group, confirmed on full shingle sets."""
    members = stage(texts.join(groups, texts["doc_id"] == groups["node"]).select("component", "node", "text"),
                    "candidates")
    held = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(text_bytes()) / BLOCK_BYTES)).cast("int").alias("held"))
    meetings = _dealt(members.join(held, "component"), "component", F.col("held"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            nodes, sets, links = table.column("node").to_numpy(), shingle_sets(table.column("text"), size), []
            for begin, end in zip(cuts, cuts[1:]):
                # Sorted by node, so that each root is the smallest id of its links.
                found = group_links([next(sets) for _ in range(begin, end)], percent)
                links += [(nodes[begin + a], nodes[begin + b]) for a, b in found]
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return meetings.select("meeting", "node", "text").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``/100.

    Takes ``doc_id`` and ``text``, ignoring other columns, and returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (doc_id is component_id).  Words are split at
    ASCII white space with A-Z read as a-z; a text with fewer than ``size``
    words counts as one shingle.  NULL, empty and blank texts have no shingles
    and link with nothing.  Repeated rows get the same answer, so all copies of
    a kept row are kept.  A row without doc_id stands alone: it has no component
    and is kept.  An empty table gives an empty result.
    """
    signed = stage(_signatures(docs, size), "signatures")
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    names = stage(with_words.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")
    sets = with_words.join(names, ["set_a", "set_b"]).where("doc_id = node").select(
        "node", "bands", "n_shingles", "registers")
    # Written, so that its size is known and texts are shuffled only if it is large.
    groups = stage(_candidate_groups(sets, percent), "groups")
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    links = components(_confirmed(whole, groups, size, percent))
    found = names.join(links, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("found"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id"))
    return (signed.join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)
