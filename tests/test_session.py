"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pathlib import Path

import pytest

from repute.session import checkpoint_root, short_stage, stage, strip_file_scheme


def _folders(spark, purpose):
    return list(Path(strip_file_scheme(checkpoint_root(spark)), "repute-runs").glob(f"{purpose}-*"))


def test_a_short_stage_goes_once_the_next_table_is_written(spark):
    with short_stage(spark.range(5), "brief") as first:
        assert len(_folders(spark, "brief")) == 1
        second = stage(first.selectExpr("id * 2 AS id"), "kept")
    assert _folders(spark, "brief") == []
    assert sorted(r.id for r in second.collect()) == [0, 2, 4, 6, 8]
    with pytest.raises(ZeroDivisionError), short_stage(spark.range(1), "brief"):
        1 / 0
    assert _folders(spark, "brief") == []
