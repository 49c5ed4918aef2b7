"""Main text of pages whose containers have misleading names or whose markup is loose.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from repute.llm.html_text import extract_text, main_text

STORY = " ".join(["This is the text of the story and it is told in a way that all of us can read to the end."] * 4)
MENU = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>"
COMMENTS = f"<div class='comments'><p>{STORY} But I do not agree with any of it.</p></div>"


@pytest.mark.parametrize("page", [
    f"<html class='js menu-closed'><body class='single no-sidebar'>{MENU}<div><p>{STORY}</div></body></html>",
    f"<body>{MENU}<div class='post with-comments'><p>{STORY}</p></div>{COMMENTS}",
    f"<body>{MENU}<div class='widget text'><p>{STORY}</p></div><p>Call us.</p>",
    f"<form id=page>{MENU}<div>{STORY}</div><input name=q></form>",
    f"<article><div class='widget text'>{STORY}</div></article>{COMMENTS}",
    f"<article>{STORY}</article><aside>{STORY}</aside><div class=sidebar>About us.</div>",
    f"<article>{STORY}<article class='comment-body'>{STORY}</article></article>",
])
def test_names_of_containers_do_not_hide_the_article(page):
    assert main_text(page).removesuffix(" Call us.") == STORY


@pytest.mark.parametrize("page", [
    f"<article><svg/>{STORY}</article>",
    f"<article><svg viewBox='0 0 1 1'/>{STORY}</article>",
    f"<article><svg><title>x</title></svg>{STORY}</article>",
    f"<title-card>{STORY}</title-card>",
    f"<article><a href=/it's>{STORY[:4]}</a>{STORY[4:]}</article><footer>It's late</footer>",
    f"<article data-x='a > b'>{STORY}</article>",
])
def test_loose_markup_swallows_no_text(page):
    assert main_text(page) == STORY


def test_short_articles_are_kept_without_article_tags():
    page = f"{MENU}<div><h1>A headline</h1><p>One line of news.</p></div><footer>Made by us.</footer>"
    assert main_text(page) == "A headline One line of news."


def test_one_row_per_page(spark):
    rows = [(1, "u", f"<p>{STORY}", "x"), (1, "u", f"<p>{STORY}", "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", "<br", "x"),
            (4, "z", f"<article>{'<p>Añ 😀 &#128512;' * 20_000}", "x")]
    schema = "page_id long, url string, html string, text string"
    got = sorted(((r.page_id or 0, r.url, r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, schema)).collect()), key=str)
    long = " ".join(["Añ 😀 😀"] * 20_000)
    assert got == sorted([(1, "u", STORY, len(STORY))] * 2 + [(2, None, "", 0), (3, "v", "", 0), (0, "w", "", 0), (4, "z", long, len(long))], key=str)
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
