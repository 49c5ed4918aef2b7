"""Rendering a label and reading it back gives the same count and emoji names."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from repute.functions import flair_text as ft

counts = st.decimals(min_value=0, max_value=Decimal("999999999999.999999"), places=6,
                     allow_nan=False, allow_infinity=False)
names = st.text(alphabet=st.sampled_from("abcxyzABC019_éßДж"), min_size=1, max_size=8)
rows = st.lists(st.tuples(counts, st.lists(names, max_size=4)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_rendered_labels_read_back(spark, data):
    df = spark.createDataFrame([(i, v, e) for i, (v, e) in enumerate(data)],
                               "i int, value decimal(18,6), emojis array<string>")
    label = ft.render_label(ft.plain_decimal("value"), "emojis")
    back = df.select("i", "value", "emojis", label.alias("label")).select(
        "i", "value", "emojis", "label", ft.displayed_count("label").alias("v2"),
        ft.emojis("label").alias("e2"))
    for r in back.collect():
        assert r["v2"] == r["value"], r["label"]
        assert list(r["e2"]) == list(r["emojis"]), r["label"]
        assert r["label"].startswith("Trades: ")
