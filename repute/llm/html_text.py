"""Main text of web pages by block rules in two passes.

The first pass judges each block of text by its share of linked text, its length
and its density of stop words, or its sentences where the language has no stop
words here.  The containers around a block shift that verdict.  Short and middling
blocks stay undecided.  The second pass gives them the label of the nearest
decided neighbours.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repute.llm.tables import read_table

# Comments, elements whose content is not text (svg may close itself), tags, declarations.  In a tag, quotes count only after "=".
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<svg(?:\s[^>]*)?/>"
                   r"|<(script|style|noscript|template|svg|textarea|select|title)(?=[\s/>]).*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "button", "menu", "dialog", "iframe", "object", "head"}
LAYOUT = {"header", "form"}
# Words in class, id or role of a container.  The first kind holds text by others or about the site, which reads like an
# article; the second kind also names layouts that an article may stand in.
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|popup|modal|newsletter|subscribe|"
                         r"breadcrumbs?|comments?|replies|respond|disqus|navigation|complementary|contentinfo)(?:$|[\s_-])", re.I)
LAYOUT_NAMES = re.compile(r"(?:^|[\s_-])(?:promo\w*|banner|notice|nav\w*|menu|sidebar|widget|footer|masthead|share|social|"
                          r"related)(?:$|[\s_-])", re.I)
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comment|reply)", re.I)
# Names that say what else a page has, as in "no-sidebar" or "with-comments".
MODIFIERS = re.compile(r"(?<!\S)(?:no|not|with|without|has|have|hide|show)[_-]\S*", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

STOP_WORDS = set("""
a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the their they
this to was we were which who will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour que qui sa se ses
son sur un une vous
al como con del el ella es esta este fue ha las lo los más me no o para pero por se si sin su sus y ya
aber als am auch auf aus bei bin bis das dass dem den der die ein eine einem einen einer er es für hat ich ihr im ist mit
nach nicht noch nur oder sein sich sie sind so über um und uns vom von vor war wie wir zu zum zur
""".split())
MAX_LINKED, SHORT, LONG, FEW_STOPS, MANY_STOPS = 0.3, 70, 200, 0.15, 0.25
EDGES = re.compile(r"^\W+|\W+$")
# Prose in languages without stop words here is told from lists by its sentences.
SENTENCE_END = re.compile(r"[.!?…։۔؟।။።](?=\W*(?:\s|$))|[。！？]")
SENTENCE, UNSPACED = 25, 15  # characters of a sentence at least; of a word on average, where words are not set apart
WIDE = re.compile("[\u2e80-\u9fff\uac00-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")  # characters that say as much as three letters


def container(name: str, attributes: str, outer: list[tuple[str, str]]) -> str:
    """What a container says of its content: "main", "aside", "layout" (perhaps aside) or "" (nothing)."""
    kind = outer[-1][1] if outer else ""
    if name in ("html", "body"):
        return kind
    names = " ".join(next(filter(None, found.groups()), "") for found in NAMED.finditer(attributes))
    names = MODIFIERS.sub("", names)
    if name in MAIN and "aside" not in [k for n, k in outer if n in MAIN]:
        return "aside" if kind and COMMENT_NAMES.search(names) else "main"
    if name in ASIDE or ASIDE_NAMES.search(names):
        return "aside"
    if kind != "aside" and (LAYOUT_NAMES.search(names) or name in LAYOUT and not (name == "header" and kind == "main")):
        return "layout"
    return kind


def blocks(page: str) -> Iterator[tuple[str, int, str]]:
    """Text, linked characters and container of each block, in page order."""
    parts: list[str] = []
    linked, in_link, upto = 0, False, 0
    outer: list[tuple[str, str]] = []  # open containers with what each one says of its content

    def close() -> Iterator[tuple[str, int, str]]:
        text = " ".join("".join(parts).split())
        if text:
            yield text, linked, outer[-1][1] if outer else ""

    for token in [*TOKEN.finditer(page), None]:
        text = html.unescape(page[upto:token.start() if token else len(page)])
        parts.append(text)
        linked += len(text) if in_link else 0
        if token is None:
            break
        upto = token.end()
        name = (token[3] or "").lower()
        if name in INLINE:
            in_link = not token[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        if not name and not token[1]:
            continue
        yield from close()
        parts, linked = [], 0
        if not name or name in VOID:
            continue
        if token[2]:
            at = next((i for i in range(len(outer) - 1, -1, -1) if outer[i][0] == name), None)
            outer = outer[:at] if at is not None else outer
        elif name not in ("p", "li", "td", "tr", "th", "dt", "dd", "option"):  # these are often left open
            outer.append((name, container(name, token[4] or "", outer)))
    yield from close()


def size(text: str) -> int:
    """Length of a text in letters."""
    return len(text) if text.isascii() else len(text) + 2 * len(WIDE.findall(text))


def judge(text: str, linked: int) -> bool | None:
    """Whether a block reads like main text; None if it is too short or middling to tell."""
    if linked > MAX_LINKED * len(text):
        return False
    letters = size(text)
    if letters < SHORT:
        return None
    words = [EDGES.sub("", word) for word in text.lower().split()]
    stops = sum(word in STOP_WORDS for word in words) / len(words)
    if stops >= MANY_STOPS and letters >= LONG:
        return True
    if stops >= FEW_STOPS:
        return None
    ends = len(SENTENCE_END.findall(text))
    if ends and letters >= SENTENCE * ends:
        return True if letters >= LONG else None
    return None if letters >= UNSPACED * len(words) else False


def first_pass(found: list[tuple[str, int, str]]) -> list[bool | None]:
    """The label of each block by its text, shifted by its container.

    In an article, a block that reads like main text or is undecided is kept, and
    one that does not is undecided.  Text set aside goes.  So does text in layout
    containers such as headers, forms and widgets, unless more of the page's prose
    stands there than outside: then their names say nothing.
    """
    read = [judge(text, linked) for text, linked, _ in found]
    prose = {"layout": 0, "main": 0, "": 0}
    for (text, _, kind), label in zip(found, read):
        if label and kind in prose:
            prose[kind] += size(text)
    shift = {"main": {True: True, None: True, False: None}, "aside": dict.fromkeys((True, None, False), False)}
    if prose["layout"] <= prose["main"] + prose[""]:
        shift["layout"] = shift["aside"]
    return [shift[kind][label] if kind in shift else label for (_, _, kind), label in zip(found, read)]


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks joined by spaces.

    An undecided block of middling length is kept if a decided neighbour is main
    text.  A short one follows its nearest neighbour, and of two equally near the
    one after it, as headlines do.  Text set aside by its container is no
    neighbour.  Without any block that is surely main text, the middling ones are
    kept, or else the short ones.
    """
    found = list(blocks(page or ""))
    labels = first_pass(found)
    found, labels = [list(kept) for kept in zip(*[
        (block, label) for block, label in zip(found, labels) if label is not False or block[2] in ("", "main")])] or ([], [])
    long_enough = [size(text) >= SHORT for text, _, _ in found]
    if True not in labels:
        least = any(middling and label is None for label, middling in zip(labels, long_enough))
        labels = [middling >= least if label is None else label for label, middling in zip(labels, long_enough)]
    for middling in (True, False):
        decided = [i for i, label in enumerate(labels) if label is not None]
        for i in [i for i, label in enumerate(labels) if label is None and long_enough[i] == middling]:
            at = bisect(decided, i)
            near = [(abs(i - j), -j) for j in decided[max(at - 1, 0):at + 1]]
            labels[i] = any(labels[-j] for _, j in near) if middling else labels[-min(near)[1]]
    return " ".join(text for (text, _, _), label in zip(found, labels) if label)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, and ``n_chars``, its length in code points.

    Returns page_id, url, text and n_chars, one row per input row.  NULL, empty
    and text-free pages give an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
