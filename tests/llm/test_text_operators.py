"""Token files, decontamination, repeated passages, licences, page text and toxicity on made-up texts."""

from __future__ import annotations

import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from repute.llm import decontamination, html_text, licences, repeated_passages, token_files, toxicity
from tests.llm.conftest import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_files_hold_what_the_tokenizer_gives(spark, make_docs):
    from tokenizers import Tokenizer

    texts = [prose(1, 90), None, "Don't stop... it's 'fine', 3.14 <|endoftext|> No break\x85 Ünḯ", "", "ΑΣ ΣΑ", prose(2, 5)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.write_and_digest(spark, make_docs(list(enumerate(texts))[::-1]), path).collect()
    assert sorted(map(tuple, got)) == expected


def test_reordered_benchmark_passages_are_found(spark, make_docs):
    item, other = prose(1, 40).replace("\n", " "), prose(2, 40)
    words = item.split()
    turned = " ".join(words[20:] + ["between"] + words[:20]).upper()
    docs = make_docs([(0, prose(3, 100)), (1, prose(4, 50) + " " + item), (2, prose(5, 50) + " " + turned), (3, " ".join(words[:15]))])
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_covered for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(1, 7): 40, (2, 7): 40}


def test_stock_phrases_shared_with_many_items_are_not_tiled(spark, make_docs):
    phrase = "all of this is of course only one way to see it"
    items = [(i, f"{prose(i, 20)} {phrase} {prose(50 + i, 20)}") for i in range(40)]
    docs = make_docs([(i, f"{prose(100 + i, 30)} {phrase} {prose(3000 + i, 30)}") for i in range(2000)] + [(5000, items[3][1])])
    got = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in got] == [(5000, 3, 1.0)]


def test_repeated_passages_stay_once(make_docs):
    passage = prose(9, 60)
    docs = {i: f"{prose(20 + i, 50)}\n{passage}\n{prose(40 + i, 50)}" for i in range(4)} | {5: prose(60, 200)}
    rows = repeated_passages.remove_repeated_passages(make_docs(docs.items())).collect()
    assert {r.doc_id: r.first_doc_ids for r in rows} == {1: [0], 2: [0], 3: [0]}
    for r in rows:
        assert r.text.split() == docs[r.doc_id].replace(passage, "").split()


def test_repeats_that_begin_and_end_inside_sentences_go_word_for_word(make_docs):
    words = [f"w{i}" for i in range(60)]
    words[25] += "."  # no whole sentence lies within the passage
    passage = " ".join(words)
    docs = {0: f"{prose(1, 40)} one {passage} two.", 1: f"{prose(2, 40)} three {passage} four.",
            2: f"{prose(3, 40)} five {' '.join(words[:29])} six {' '.join(words[31:])} seven."}
    rows = repeated_passages.remove_repeated_passages(make_docs(docs.items())).collect()
    assert [(r.doc_id, r.text) for r in rows] == [(1, docs[1].replace(passage, ""))]


def test_repeats_equal_a_word_by_word_search(make_docs):
    rng, shared = random.Random(4), [prose(500 + i, 70 + 20 * i).split() for i in range(6)]
    shared[5] = [word.strip(".") for word in shared[5]]  # no sentence ends in it
    texts = {}
    for i in range(60):
        words = prose(i, 60).split()
        for passage in rng.sample(shared, 2):
            a, b = rng.randrange(10), rng.randrange(len(passage) - 10, len(passage))
            words[rng.randrange(len(words)):0] = passage[a:b]
        texts[i] = " ".join(words)
    texts[60] = texts[7]
    seen, expected = set(), {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for at in range(len(words) - 29):
            window = tuple(words[at:at + 30])
            gone |= set(range(at, at + 30)) if window in seen else set()
            seen.add(window)
        if gone:
            expected[i] = [word for at, word in enumerate(words) if at not in gone]
    rows = repeated_passages.remove_repeated_passages(make_docs(texts.items())).collect()
    assert {r.doc_id: r.text.split() for r in rows} == expected


def test_licences_match_in_any_layout(spark, make_docs):
    text = (licences.TEXTS / "MIT.txt").read_text()
    other = text.replace("<year> <copyright holders>", "2020 Made-up Person").replace("sublicense", "sub-licence").upper().replace("\n", "\r\n\n")
    docs = make_docs([(1, other), (2, text + " And more."), (3, prose(1, 30) + "\nReleased under the MIT licence!\n"), (4, prose(2, 30))])
    got = licences.scan_licences(docs, licences.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in got) == [(1, 0, "MIT"), (3, sum("\n" in c for c in prose(1, 30)) + 2, "MIT")]


def test_whole_licences_are_known(spark, make_docs):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0"]
    texts = [(licences.TEXTS / f"{name}.txt").read_text() for name in names]
    apache, bsd = texts[0], texts[2]
    own = (bsd.replace("the University", "the copyright holder").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
           .replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* "))
    docs = make_docs(enumerate([*texts, "BSD 3-Clause License\n\n" + own, apache.partition("APPENDIX")[0]]))
    found = licences.scan_licences(docs, licences.known_licences(spark)).where("line = 0").collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate([*names, "BSD-3-Clause", "Apache-2.0"]))


def test_only_the_copyright_statement_is_left_out(spark, make_docs):
    isc = (licences.TEXTS / "ISC.txt").read_text()
    wrapped = "\n\n".join(textwrap.fill(part, 73) for part in isc.split("\n\n"))
    assert "\ncopyright notice and this" in wrapped
    # People and companies are made up for the test.
    docs = make_docs([(1, wrapped), (2, "(c) 2021 J. Madeup. Licensed under CC BY 4.0."), (3, "Copyright 2020 Madeup Inc. All rights reserved."),
                      (4, "© Madeup Co. Ltd. and others. This work is licensed under CC0 1.0."), (5, wrapped.replace("<year> <owner>", "2019, Dr. A. Madeup"))])
    found = licences.scan_licences(docs, licences.known_licences(spark)).where("line = 0").collect()
    assert {r.doc_id: r.licence for r in found} == {1: "ISC", 2: "CC-BY-4.0", 4: "CC0-1.0", 5: "ISC"}


def test_main_text_without_semantic_tags():
    long = "This is the text of the story and it is told in a way that all of us can read to the end. " * 4
    page = (f"<div><a href=/>Home</a> <a href=/n>News</a></div><div>{long}</div><div>Short one.</div><div>{long}</div>"
            "<div class='comments'><p>I do not agree with any of this.</p></div><script>var a = '<p>x</p>'</script>")
    assert html_text.main_text(page) == f"{long.strip()} Short one. {long.strip()}"
    assert html_text.main_text("<article><h1>A &amp;amp; B</h1><p>x<br>y <b>z</b>w<p>cut &lt") == "A &amp; B x y zw cut <"
    assert html_text.main_text(None) == html_text.main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("story", [
    "Wczoraj rano nad jeziorem spotkali się rybacy z całej okolicy. Rozmawiali o pogodzie, cenach łodzi i dawnych czasach.",
    "Вчера утром рыбаки собрались у озера. Они говорили о погоде, ценах на лодки и старых временах.",
    "昨天早上，附近的渔民聚集在湖边。他们谈论天气、船的价格和过去的日子。",
    "เมื่อเช้าวานนี้ชาวประมงมารวมตัวกันที่ริมทะเลสาบ พวกเขาคุยกันเรื่องอากาศและราคาเรือและวันเก่าๆ"])
@pytest.mark.parametrize("times", [1, 4])
def test_main_text_in_languages_without_stop_words(story, times):
    text = " ".join([story] * times)
    goods = "Lamps Chairs Tables Shelves Carpets Mirrors Curtains Pillows Blankets Candles Baskets Clocks"
    page = f"<div><a href=/>Home</a></div><div>{text}</div><div>{text}</div><div>{goods}</div>"
    assert html_text.main_text(page) == f"{text} {text}"


def test_disguised_toxic_words_are_restored(spark, make_docs):
    insult = "grubnok"  # made up for the test
    docs = {i: prose(i, 40) + (f" {insult}." if i % 4 == 0 else "") for i in range(200)}
    hidden = {1000: "grubn0k", 1001: "gruuuubnok", 1002: "g r u b n o k", 1003: "plain"}
    docs |= {i: f"{prose(i, 40)} {word} " for i, word in hidden.items()}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(make_docs(docs.items()), labels).collect()}
    assert [got[i] for i in range(8)] == [1, 0, 0, 0, 1, 0, 0, 0]
    assert [got[i] for i in hidden] == [1, 1, 1, 0]


def test_stems_that_clean_texts_hold_by_chance_are_toxic_when_used_often(spark, make_docs):
    endings = ["ta", "mi", "so", "fe"]  # "grubno" and its endings are made up for the test
    often = {i: prose(i, 60) + "".join(f" grubno{x}" for x in endings) for i in range(0, 300, 5)}
    docs = {i: prose(i, 60) + (" grubnoxa" if i % 3 == 0 else "") for i in range(300)} | often
    labels = spark.createDataFrame([(i, int(i in often)) for i in range(240)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(make_docs(docs.items()), labels).collect()}
    assert all(got[i] == (i in often) for i in range(240, 300))


def test_short_words_count_as_toxic(spark, make_docs):
    insult = "xuq"  # made up for the test
    docs = {i: prose(i, 40) + (f" {insult}." if i % 4 == 0 else "") for i in range(240)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(make_docs(docs.items()), labels).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(200, 240))


def test_letter_triples_equal_a_plain_count():
    """Words are made up; marks and digits part a word, and letters may lie beyond 16 bits."""
    words = Counter({"abab": 3, "é\U0001D400b": 2, "ab-1ab": 5, "12": 7, "a": 1})
    plain = Counter()
    for word, n in words.items():
        for letters in toxicity.LETTERS.findall(word):
            padded = f"  {letters} "
            for i in range(len(padded) - 2):
                plain[padded[i:i + 3]] += n
    found = toxicity.letter_triples(words)
    assert dict(zip(found["triple"].to_pylist(), found["n"].to_pylist())) == plain
    assert toxicity.letter_triples(Counter()).num_rows == 0
