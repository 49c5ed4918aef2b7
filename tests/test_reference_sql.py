"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from repute.operators.sql import reference_names, reference_sql
from repute.plans import reports

from .helpers import diff, duck, duck_rows, spark_rows

JOBS = {name: getattr(reports, name) for name in reference_names()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    columns, expected = duck_rows(duck(data_dir), reference_sql(name))
    got = spark_rows(JOBS[name](spark, data_dir), columns)
    assert sum(expected.values()) > 0, "reference result is empty"
    extra, missing = diff(got, expected)
    assert got == expected, f"extra={extra} missing={missing}"
