"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own, written in full: all turns
before it are its context, and only its text is trained.  Contexts of one
conversation repeat each other, so the examples grow with the square of its
length; they stand next to each other in the files, which compress well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.ordered import digests_in_order, totals_before
from repute.session import scratch_dir

# A turn reads <|im_start|>role, a line feed, the text, <|im_end|> and a line feed.
START, END = "<|im_start|>", "<|im_end|>\n"
LINE_IN_ROLE = "<|line|>"
REPLY = "assistant"
SCHEMA = "conv_id long, example long, text string, place long, start long, loss_start long, loss_end long"


def escape(text: Column) -> Column:
    """Text in which no control string can stand: '<|' becomes '<\\|', and backslashes are doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, its place (from 0), the example it closes or belongs to, its
    ``formatted`` text, the ``start`` of that in the conversation and, for assistant turns, where its loss lies.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_IN_ROLE))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.substring("text", 1, 64).alias("opening"),
        F.xxhash64("text").alias("tie"),
        F.concat(head, text, F.lit(END)).alias("formatted"), F.length(head).alias("head"), F.length(text).alias("body"))
    reply = F.col("role") == REPLY
    placed = totals_before(turns, "conv_id", ["turn", "role", "opening", "tie"],
                           {"place": F.lit(1), "example": reply.cast("int"), "start": F.length("formatted")})
    begin = F.when(reply, F.col("start") + F.col("head"))
    return placed.select("conv_id", "place", "example", "formatted", "start",
                         begin.alias("loss_start"), (begin + F.col("body")).alias("loss_end"))


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: all turns before it and the turn itself, formatted.

    Takes conv_id, turn, role and text.  Turns follow each other by ``turn``
    (NULL first), equal ones by role and the text's first 64 characters.  Returns
    conv_id, ``example`` (from 0), its whole ``text``, and ``loss_start`` and ``loss_end``,
    the code points between which it is trained.  What the example adds to the one
    before it begins at ``start`` with the turn at ``place`` (from 0).  Turns after the last
    assistant turn end in one more example, which no reply closes yet and nothing
    trains.  NULL roles and texts count as empty; repeated rows stay; rows without
    conv_id form one conversation.
    """
    turn = F.struct("place", "example", "start", "formatted", "loss_start", "loss_end")
    whole = (format_turns(conversations).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.array_join("turns.formatted", "").alias("whole"),
                     F.transform("turns", lambda t: t.dropFields("formatted")).alias("turns")))
    # The first turn of each example tells where its own part begins, the last one where it ends.
    firsts = F.filter("turns", lambda t, i: (i == 0) | (t["example"] != F.get("turns", i - 1)["example"]))
    lasts = F.filter("turns", lambda t, i: (i == F.size("turns") - 1) | (t["example"] != F.get("turns", i + 1)["example"]))
    spans = (whole.select("conv_id", "whole", F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("span"))
             .select("conv_id", "whole", "span.first.*", F.col("span.last.loss_start").alias("from"), F.col("span.last.loss_end").alias("to")))
    closed = F.expr(f"substring(whole, 1, int(to) + {len(END)})")
    return spans.select("conv_id", "example", F.when(F.col("to").isNotNull(), closed).otherwise(F.col("whole")).alias("text"),
                        "place", "start", F.col("from").alias("loss_start"), F.col("to").alias("loss_end"))


def write_examples(conversations: DataFrame, path: str) -> DataFrame:
    """Write the examples as Parquet and return what the files hold."""
    format_examples(conversations).write.option("compression", "zstd").parquet(path)
    return conversations.sparkSession.read.schema(SCHEMA).parquet(path)


def spell_out(written: DataFrame) -> DataFrame:
    """Every example with a reply as a pair: conv_id, example, ``context`` and ``reply`` with its markers."""
    head = len(f"{START}{REPLY}\n")
    return written.where("loss_start IS NOT NULL").select(
        "conv_id", "example", F.expr(f"substring(text, 1, int(loss_start) - {head})").alias("context"),
        F.expr(f"substring(text, int(loss_start) - {head} + 1)").alias("reply"))


def read_turns(written: DataFrame) -> DataFrame:
    """The turns as they were before formatting: conv_id, place, role, text and ``trained``, the text under the loss mask.

    Each is read from the first example that holds it.
    """
    masked = F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    # No text can hold a marker, so the turns are what stands between the markers.
    pieces = F.split(F.expr(f"substring(text, int(start) + {len(START)} + 1)"), r"<\|im_start\|>")
    turns = written.select("conv_id", "place", masked.alias("masked"), pieces.alias("pieces")).select(
        "conv_id", "place", "masked", F.size("pieces").alias("n"), F.posexplode("pieces").alias("at", "piece"))
    inside = F.expr(f"substring(piece, 1, length(piece) - {len(END)})")
    role = F.substring_index("inside", "\n", 1)
    text = F.expr("substring(inside, length(substring_index(inside, '\n', 1)) + 2)")
    return turns.withColumn("inside", inside).select(
        "conv_id", (F.col("place") + F.col("at")).alias("place"),
        unescape(F.replace(role, F.lit(LINE_IN_ROLE), F.lit("\n"))).alias("role"), unescape(text).alias("text"),
        F.when(F.col("at") == F.col("n") - 1, unescape(F.col("masked"))).alias("trained"),
        (F.length("piece") + len(START)).alias("n_formatted"))


def conversation_digests(written: DataFrame) -> DataFrame:
    """One row per conversation: its number of turns, lengths and digests, all read from the written examples."""
    turns = read_turns(written)
    sizes = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.coalesce(F.sum(F.length("trained")), F.lit(0)).alias("loss_chars"),
        F.sum("n_formatted").alias("formatted_chars"))
    digests = digests_in_order(turns, "conv_id", ["place"], {
        "turns_sha256": F.concat("role", F.lit("\n"), "text", F.lit("\n")), "loss_sha256": F.col("trained")})
    found = sizes.join(digests.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def write_and_digest(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Write conversations as examples below the shared folder and return what the files hold, as digests."""
    return conversation_digests(write_examples(conversations, scratch_dir(spark, "chat")))
