"""Comments of thread dumps that are nested too deeply, or are too large, for Spark's VARIANT functions.

The text is scanned once from left to right with a stack of its own, so neither
depth nor size is limited by recursion.  Comments are cut out of the text as
small JSON objects without their replies; their fields are then read by the same
column expressions as those of other dumps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(r'[ \t\n\r]*(?:([\[\]{},:"])|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null))')
BLANK = re.compile(r"[ \t\n\r]*")
FIELDS = {"id", "author", "body", "created_utc"}  # of a comment
FACTS = {"thread_id", "thread_title"}  # of a dump
ROW_BYTES = 16 << 20  # sent to Spark at once, one row at least

SCANNED = ("dump_id long, fetched_at timestamp_ntz, facts string, has_comments boolean, at long, last long, "
           "position int, depth int, parent string, comment string, subtree string")


class Part:
    """An open object or array, or a comment once it is closed."""

    __slots__ = ("begin", "children", "closing", "depth", "end", "key", "kept", "last", "members", "parent", "position")

    def __init__(self, closing: str, begin: int, kept: set | None = None) -> None:
        self.closing, self.begin, self.kept = closing, begin, kept
        self.members: dict[str, str] = {}
        self.children, self.key, self.end, self.last = None, "", 0, 0
        self.parent, self.position, self.depth = None, 0, 0


def scan(text: str) -> tuple[Part, list[Part]] | None:
    """The dump and its comments in order of appearance; None if the text is not a JSON object."""
    comments: list[Part] = []
    top, open_parts, at, wanted = None, [], 0, "value"
    while True:
        found = TOKEN.match(text, at)
        if found is None:
            return None
        mark, begin, at = found.group(1), found.start(found.lastindex), found.end()
        inside = open_parts[-1] if open_parts else None
        if wanted == "more" and mark == ",":
            wanted = "key" if inside.closing == "}" else "value"
            continue
        if wanted in ("key", "first key") and mark == '"':
            try:
                inside.key, at = scanstring(text, at)
            except ValueError:
                return None
            colon = TOKEN.match(text, at)
            if colon is None or colon.group(1) != ":":
                return None
            at, wanted = colon.end(), "value"
            continue
        if wanted in ("value", "first value") and mark in ("{", "["):
            part = Part("}" if mark == "{" else "]", begin)
            if inside is None:
                top, part.kept = part, FACTS
            elif mark == "[" and inside.kept and inside.key == ("comments" if inside is top else "replies"):
                part.children = 0  # its elements are comments
                part.parent, part.depth = (None, 0) if inside is top else (inside, inside.depth + 1)
                if inside is top:
                    top.children = 0
            elif mark == "{" and inside.children is not None and inside is not top:
                part.kept = FIELDS
            if inside is not None and inside.closing == "]" and inside.children is not None:
                part.parent, part.position, part.depth = inside.parent, inside.children, inside.depth
                inside.children += 1
                comments.append(part)
            open_parts.append(part)
            wanted = "first key" if mark == "{" else "first value"
            continue
        # What is left either ends the innermost part or is a plain value.
        if mark in ("}", "]") and inside is not None and mark == inside.closing and wanted in ("more", "first key", "first value"):
            part = open_parts.pop()
            part.end, part.last, begin = at, len(comments) - 1, part.begin
            inside = open_parts[-1] if open_parts else None
        elif wanted in ("value", "first value") and (mark is None or mark == '"'):
            if mark == '"':
                try:
                    at = scanstring(text, at)[1]
                except ValueError:
                    return None
            if inside is not None and inside.closing == "]" and inside.children is not None:
                part = Part("", begin)
                part.parent, part.position, part.depth = inside.parent, inside.children, inside.depth
                part.end, part.last = at, len(comments)
                inside.children += 1
                comments.append(part)
        else:
            return None
        if inside is None:
            return (top, comments) if top and top.closing == "}" and BLANK.match(text, at).end() == len(text) else None
        if inside.kept and inside.key in inside.kept:
            inside.members[inside.key] = text[begin:at]
        wanted = "more"


def _object(members: dict[str, str]) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name, value in members.items()) + "}"


def scan_dumps(dumps: DataFrame, with_subtree: bool) -> DataFrame:
    """One row per comment and one, with NULL ``at``, per dump of (dump_id, fetched_at, payload).

    ``at`` numbers a dump's comments in order of appearance; those up to ``last`` stand
    below the comment.  ``facts``, ``parent`` and ``comment`` are small JSON objects;
    ``facts`` is NULL for a text that is not a JSON object.
    """
    names = [field.split()[0] for field in SCANNED.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [batch.schema.field(0).type, batch.schema.field(1).type, pa.string(), pa.bool_(), pa.int64(), pa.int64(),
                     pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
            for n in range(len(batch)):
                key, text = [column[n] for column in batch.columns[:2]], batch.column(2)[n].as_py()
                top, comments = scan(text) or (None, [])
                dump = [key[0].as_py(), key[1].as_py(), top and _object(top.members), top is not None and top.children is not None]
                found, size = [[*dump, None, None, None, None, None, None, None]], 0
                for at, part in enumerate(comments):
                    subtree = text[part.begin:part.end] if with_subtree else None
                    parent = part.parent and _object({k: v for k, v in part.parent.members.items() if k == "id"})
                    found.append([*dump, at, part.last, part.position, part.depth, parent, _object(part.members), subtree])
                    size += 200 + len(subtree or "") + len(found[-1][9])
                    if size > ROW_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    return dumps.mapInArrow(rows, SCANNED)
