"""Keyword tests, mentions, links and time bounds as Spark column expressions.

Everything here compiles to built-in expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark the steps of a trade: the partner's confirmation, the looser
# words the credit job accepts, and the bot's acknowledgement.
CONFIRMED = "confirmed"
CONFIRM = "confirm"
RECEIVED = "received"
ADDED = "added"
ACK_CASED = "Added"

# Default evaluation time of the reports and the credit run.
DEFAULT_AS_OF = "2024-04-01 00:00:00"

# A whole word: not preceded or followed by an ASCII letter, digit or '_'.
WORD_EDGE_BEFORE = "(^|[^A-Za-z0-9_])"
WORD_EDGE_AFTER = "($|[^A-Za-z0-9_])"

# A 'u/' mention at the start of the text or after white space; the name is a
# run of ASCII letters, digits, '_' or '-'.
MENTION_PATTERN = r"(?:^|(?<=[\s\x{1c}-\x{1f}\x{85}\p{Z}]))(?i:u)/([A-Za-z0-9_-]+)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c: str | Column, word: str) -> Column:
    """Lower-cased text holds ``word`` as a substring; NULL text holds nothing."""
    return F.coalesce(F.lower(col(c)).contains(word.lower()), F.lit(False))


def contains_cs(c: str | Column, word: str) -> Column:
    """Case-sensitive substring test; NULL text holds nothing."""
    return F.coalesce(col(c).contains(word), F.lit(False))


def contains_word_ci(c: str | Column, word: str) -> Column:
    """``word`` as a whole word, ignoring ASCII case; NULL text holds nothing."""
    pattern = f"{WORD_EDGE_BEFORE}(?i:\\Q{word}\\E){WORD_EDGE_AFTER}"
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def is_top_level(parent: str | Column = "parent_id") -> Column:
    """A message without a parent: parent_id NULL or ''."""
    p = col(parent)
    return p.isNull() | (p == "")


def is_reply(parent: str | Column = "parent_id") -> Column:
    return ~is_top_level(parent)


def is_confirmation(body: str | Column = "body") -> Column:
    return contains_ci(body, CONFIRMED)


def is_candidate(body: str | Column = "body", words: tuple[str, ...] = (CONFIRM, RECEIVED)) -> Column:
    test = F.lit(False)
    for w in words:
        test = test | contains_ci(body, w)
    return test


def is_ack(body: str | Column = "body") -> Column:
    return contains_ci(body, ADDED)


def link(url: str | Column, message_id: str | Column) -> Column:
    """Thread url, then the message id, then '/'; NULL when either is NULL."""
    return F.concat(col(url), col(message_id), F.lit("/"))


def mentions(body: str | Column = "body") -> Column:
    """Names tagged with 'u/', de-duplicated case-sensitively in order of appearance."""
    found = F.regexp_extract_all(F.coalesce(col(body), F.lit("")), F.lit(MENTION_PATTERN), 1)
    return F.array_distinct(found)


def tags_name(body: str | Column, name: str | Column) -> Column:
    """Body matches '%u/<name>%' ignoring case; '_' and '%' in the name are wildcards."""
    escaped = F.regexp_replace(F.lower(col(name)), r"\\", r"\\\\")
    pattern = F.concat(F.lit("%u/"), escaped, F.lit("%"))
    return F.coalesce(F.like(F.lower(col(body)), pattern), F.lit(False))


def ts(value: str | datetime | Column | None) -> Column:
    """A TIMESTAMP_NTZ literal (UTC wall clock)."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def hours_before(as_of, hours: float) -> Column:
    """as_of minus a number of hours."""
    micros = int(round(hours * 3600 * 1_000_000))
    return ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(micros / 1_000_000))


def midnight_days_before(as_of, days: int) -> Column:
    """Midnight of as_of's date minus a number of days."""
    return F.date_sub(F.to_date(ts(as_of)), days).cast("timestamp_ntz")


def epoch_to_ts(seconds: str | Column) -> Column:
    """Epoch seconds (double) to a TIMESTAMP_NTZ, truncated to microseconds."""
    micros = F.floor(col(seconds).cast("decimal(38,9)") * F.lit(1_000_000))
    return F.timestamp_micros(micros.cast("long")).cast("timestamp_ntz")


def ts_to_epoch(t: str | Column) -> Column:
    """TIMESTAMP_NTZ to epoch seconds as a double (microsecond precision)."""
    return F.unix_micros(col(t).cast("timestamp")) / F.lit(1_000_000.0)
