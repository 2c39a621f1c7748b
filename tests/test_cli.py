"""The command-line report runner."""

from __future__ import annotations

import os
import tempfile

from shopflow.__main__ import main, reports


def test_lists_reports():
    names = reports()
    assert {"total_sales_per_location", "post_to_warehouse", "erase_customer"} <= set(names) and "read_dimensions" not in names


def test_writes_a_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "totals")
    assert main(["report", "total_sales_per_location", sf001, "--out", out]) == 0
    expected = reports()["total_sales_per_location"](spark, sf001)
    assert spark.read.parquet(out).exceptAll(expected).count() == 0
    assert spark.read.parquet(out).count() == expected.count()
    assert main(["report", "no_such_report", sf001]) == 2
