"""Counts of the quality rules against a plain reading, and verdicts on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

from repute.llm.quality import clean_lines
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_reading(make_docs, odd_pairs):
    pairs = [(i, text) for i, text in enumerate([t for _, t in odd_pairs] + ["a b a b a b a", "x | y\nx | y\n\nz", prose(1, 60) * 2])]
    got = {r.doc_id: tuple(r[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in clean_lines(make_docs(pairs)).collect()}
    assert got == {i: _counts(text) for i, text in pairs}


def test_junk_goes_and_prose_stays(make_docs):
    good = prose(2, 200)
    junk = {2: " | ".join(good.split()), 3: "!! ".join(good.upper().split()) + "!!", 4: "%%% ".join(good.split()), 5: "same " * 80}
    rows = {r.doc_id: r for r in clean_lines(make_docs(
        [(0, good), (1, good + "\nHome | News | Sport | About\nAll rights reserved."), *junk.items()])).collect()}
    assert [i for i, r in sorted(rows.items()) if r.kept] == [0, 1]
    assert rows[0].text == rows[1].text == good


def test_a_few_percentages_do_not_condemn_a_line(make_docs):
    figures = "Sales rose 5%, 6% and 7% in three years."
    long, more = (prose(seed, 200).replace("\n", " ") for seed in (3, 4))
    texts = [f"{long} {figures} {more}", f"{long}\n{figures}", f"{long} one | two | three | four. {more}"]
    rows = {r.doc_id: r for r in clean_lines(make_docs(enumerate(texts))).collect()}
    assert [(rows[i].kept, rows[i].text) for i in range(3)] == [(True, text) for text in texts]


def test_very_long_lines_do_no_harm(make_docs):
    """One line for each rule, of 100,000 parts."""
    many, good = 100_000, prose(6, 200)
    lines = {"navigation": "cell | " * many + "cell", "no navigation": "one two three four five | " * many + "end",
             "shouting": "!" * many, "more shouting": "!! " + "!" * many, "and more": "WOW!! " * many, "spaces": "a" + " " * many + "b",
             "one word": "x" * many, "notice": "Read more" + " x" * many, "marks": "| " * many, "dots": ". " * many}
    gone = {"navigation", "and more", "spaces", "one word", "marks"}
    rows = {r.doc_id: r for r in clean_lines(make_docs(enumerate(f"{good}\n{line}" for line in lines.values()))).collect()}
    assert {name for i, name in enumerate(lines) if rows[i].text == good} == gone
