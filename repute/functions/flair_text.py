"""Reading and writing flair labels such as 'Trades: 12 :gold::star:'.

Two readings of a label exist: the snapshot import takes an integer count
after a case-insensitive 'Trades' with an optional colon; crediting takes a
decimal count after a case-sensitive 'Trades:'.  Emoji names are ':name:'
runs, matched left to right without overlap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

# White space as a Python str pattern's \s sees it.
WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"

# Integer count of the snapshot import: 'Trades', optional space, optional ':'.
SNAPSHOT_COUNT = rf"(?iu)Trades{WS}*:?{WS}*([0-9]+)"
# Decimal count read when crediting: case-sensitive 'Trades:' then digits and dots.
DISPLAYED_COUNT = rf"Trades:{WS}*([0-9.]+)"
# Emoji names: ':' + shortest run of Unicode letters, digits or '_' + ':'.
EMOJI = r":([\p{L}\p{N}_]+?):"

COUNT_TYPE = "decimal(18,6)"


def snapshot_count(label: str | Column) -> Column:
    """Integer count; 0 when there is no match or it exceeds the int range."""
    digits = F.regexp_extract(F.coalesce(col(label), F.lit("")), SNAPSHOT_COUNT, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def displayed_count(label: str | Column) -> Column:
    """Decimal count with 6 fraction digits; 0 when absent or not a number."""
    text = F.regexp_extract(F.coalesce(col(label), F.lit("")), DISPLAYED_COUNT, 1)
    return F.coalesce(text.try_cast(COUNT_TYPE), F.lit(0).cast(COUNT_TYPE))


def emojis(label: str | Column) -> Column:
    """Emoji names in order; empty when none."""
    return F.regexp_extract_all(F.coalesce(col(label), F.lit("")), F.lit(EMOJI), 1)


def plain_decimal(value: str | Column) -> Column:
    """A decimal written without trailing zeros or a trailing point (73.420000 -> 73.42)."""
    s = col(value).cast(COUNT_TYPE).cast("string")
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0*$", "")).otherwise(s)


def render_label(value: str | Column, emoji_list: str | Column, sep: str = "::") -> Column:
    """'Trades: <value>' then ' :' + emojis joined by sep + ':' when there are any."""
    e = col(emoji_list)
    suffix = F.when(F.size(e) > 0, F.concat(F.lit(" :"), F.array_join(e, sep), F.lit(":")))
    return F.concat(F.lit("Trades: "), col(value), F.coalesce(suffix, F.lit("")))


def half_up_int(value: str | Column) -> Column:
    """Round a decimal count half up to an int; a count beyond the int range takes its end."""
    return F.least(F.round(col(value).cast(COUNT_TYPE), 0), F.lit(2 ** 31 - 1)).cast("int")


def json_names(text: str | Column) -> Column:
    """Names stored as JSON: an array gives its string elements in order, a string
    gives a one-element list; NULL, invalid JSON or other values give []."""
    v = F.try_parse_json(col(text))
    kind = F.schema_of_variant(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = F.transform(
        F.filter(items, lambda x: F.schema_of_variant(x) == F.lit("STRING")),
        lambda x: F.variant_get(x, "$", "string"))
    empty = F.array().cast("array<string>")
    return (F.when(v.isNull(), empty)
            .when(kind == F.lit("STRING"), F.array(F.variant_get(v, "$", "string")))
            .when(kind.startswith("ARRAY"), F.coalesce(strings, empty))
            .otherwise(empty))
