"""Search, paging and preview layers against Python over their base rows."""

from __future__ import annotations

import math
import re
from datetime import datetime

from repute.plans import reports


def test_search_trade_history(spark, sf001):
    user = reports.busiest_user(reports.valid_trades(spark, sf001), "poster", "confirmer")
    rows = [r.asDict() for r in reports.trade_history(spark, sf001, user=user).collect()]
    assert rows
    cols = ["poster", "confirmer", "trade", "confirmation", "link"]
    for q in ["", "CONFIRMED", "u/", rows[0]["confirmation_id"][:4], "no such text at all"]:
        want = {r["confirmation_id"] for r in rows
                if not q or any(r[c] is not None and q.lower() in r[c].lower() for c in cols)}
        got = {r["confirmation_id"] for r in
               reports.search_trade_history(spark, sf001, q=q, user=user).collect()}
        assert got == want, q


def test_unconfirmed_trades_pages(spark, sf001):
    user = reports.busiest_user(reports.open_trade_posts(spark, sf001), "poster")
    posts = [r.asDict() for r in reports.open_trade_posts(spark, sf001, user=user).collect()]
    assert len(posts) > 1

    def norm(p):
        body = p["body"].strip()
        return {"message_id": p["message_id"], "created": p["created"],
                "poster": re.sub(r"^/?u/", "", p["poster"].strip()), "tagged": p["tagged"],
                "body": p["body"], "preview": re.sub(r"\r\n|\n|\r", " ", body)[:80],
                "link": p["link"]}

    records = sorted((norm(p) for p in posts),
                     key=lambda r: (r["created"] or datetime(1970, 1, 1), r["message_id"]))
    # Newest first: reverse the time order, ties still by message_id ascending.
    records.sort(key=lambda r: r["created"] or datetime(1970, 1, 1), reverse=True)
    size = 2
    pages = max(1, math.ceil(len(records) / size))
    for page in (1, 2, pages + 1):
        got = [r.asDict() for r in reports.unconfirmed_trades_page(
            spark, sf001, user=user, page=page, size=size).orderBy("position").collect()]
        want = records[(page - 1) * size: page * size]
        assert [r["position"] for r in got] == list(range((page - 1) * size + 1,
                                                          (page - 1) * size + 1 + len(want)))
        assert all(r["total_pages"] == pages for r in got)
        assert [{k: r[k] for k in want[0]} for r in got] == want if want else got == []


def test_preview_flair(spark, sf001):
    rendered = {(r["user_key"], r["community"]): r["flair_text"]
                for r in reports.render_flair(spark, sf001).collect()}
    shown = {(r["user_key"], r["community"]): r["flair_text"]
             for r in reports.latest_displayed_flair(spark, sf001).collect()}
    got = {(r["user_key"], r["community"]): (r["flair_text"], r["current"], r["changed"])
           for r in reports.preview_flair(spark, sf001).collect()}
    want = {k: (v, shown.get(k), shown.get(k) != v) for k, v in rendered.items()}
    assert got == want
    assert any(c for _, _, c in want.values()) and not all(c for _, _, c in want.values())
