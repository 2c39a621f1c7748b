"""Sales reports against their reference SQL, and the small worked example."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import sales as ops
from shopflow.plans import sales_reports as rep
from shopflow.schemas import SALES_SCHEMA

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("total_sales_per_location", rep.TOTAL_SALES_PER_LOCATION_SQL, False),
    ("top_products_by_revenue", rep.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    ("customer_purchase_trends", rep.CUSTOMER_PURCHASE_TRENDS_SQL, False),
    ("payment_method_distribution", rep.PAYMENT_METHOD_DISTRIBUTION_SQL, False),
    ("avg_customer_spending", rep.AVG_CUSTOMER_SPENDING_SQL, False),
    ("top_selling_products", rep.TOP_SELLING_PRODUCTS_SQL, True),
    ("sales_by_state", rep.SALES_BY_STATE_SQL, False),
    ("units_by_product", rep.UNITS_BY_PRODUCT_SQL, False),
    ("units_by_state", rep.UNITS_BY_STATE_SQL, False),
    ("spend_per_unit_by_state", rep.SPEND_PER_UNIT_BY_STATE_SQL, False),
    ("payment_share", rep.PAYMENT_SHARE_SQL, False),
    ("hourly_revenue_series", rep.HOURLY_REVENUE_SERIES_SQL, True),
    ("daily_location_sales", rep.DAILY_LOCATION_SALES_SQL, False),
    ("top_products_per_location", rep.TOP_PRODUCTS_PER_LOCATION_SQL, False),
    ("customer_purchase_summary", rep.CUSTOMER_PURCHASE_SUMMARY_SQL, False),
    ("latest_sale", rep.LATEST_SALE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(rep, name)(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sql, sf001), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    df = getattr(rep, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(sql, odd_dir), ordered=ordered)


def _exact_quantile(values, q):
    import math

    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_approx_reports_within_bounds(spark, sf001):
    complete = rep.complete_sales(spark, sf001)
    exact = {
        (r.state, r.city, r.branch): r.n
        for r in complete.groupBy("state", "city", "branch")
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = rep.distinct_customers_per_location_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n = exact[(r.state, r.city, r.branch)]
        assert abs(r.approx_customers - n) <= 0.1 * n
    amounts = {}
    for r in complete.select("state", "total_amount").collect():
        amounts.setdefault(r.state, []).append(float(r.total_amount))
    q = rep.amount_quantiles_by_state_approx(spark, sf001).collect()
    assert len(q) == len(amounts)
    for r in q:
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            e = _exact_quantile(amounts[r.state], p)
            assert abs(getattr(r, col) - e) <= 0.02 * abs(e) + 1e-9


def _worked_example(spark):
    """The four-row example: one day, state and city; the fourth review is missing."""
    day = dt.date(2025, 1, 6)

    def row(i, branch, product, qty, amount, hh, mm, ss, review):
        ts = dt.datetime(2025, 1, 6, hh, mm, ss)
        return (i, 1, 1, product, qty, "S", "C", branch, ts, day, f"{hh:02}:{mm:02}:{ss:02}", 1,
                2025, review, "Cash" if product == "Pen" else "Card", decimal.Decimal(amount))

    rows = [
        row(1, "North", "Pen", 2, "10.00", 10, 0, 0, "ok"),
        row(2, "North", "Ink", 6, "5.00", 10, 59, 59, "ok"),
        row(3, "South", "Pen", 1, "7.50", 11, 0, 0, "ok"),
        row(4, "South", "Ink", 9, "99.00", 11, 30, 0, None),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_worked_example(spark):
    ev = ops.complete_events(_worked_example(spark))
    assert ev.count() == 3
    loc = {(r.branch): (r.total_quantity, str(r.total_sales)) for r in ops.location_totals(ev).collect()}
    assert loc == {"North": (8, "15.00"), "South": (1, "7.50")}
    assert [(r.product_name, str(r.total_revenue)) for r in ops.product_revenue(ev).collect()] == [
        ("Pen", "17.50"),
        ("Ink", "5.00"),
    ]
    hours = {r.window.start.hour: (str(r.total_revenue), r.total_quantity) for r in ops.hourly_trends(ev).collect()}
    assert hours == {10: ("15.00", 8), 11: ("7.50", 1)}
    spend = {r.branch: str(r.avg_spending_per_item) for r in ops.spend_per_unit(ev).collect()}
    assert spend == {"North": "1.88", "South": "7.50"}
    units = [(r.branch, r.product_name, r.total_sold) for r in ops.location_product_units(ev).collect()]
    assert units == [("North", "Ink", 6), ("North", "Pen", 2), ("South", "Pen", 1)]


def test_spend_per_unit_is_null_when_units_cancel(spark):
    base = _worked_example(spark).limit(1)
    neg = base.withColumn("quantity", F.lit(-2)).withColumn("id", F.lit(9).cast("bigint"))
    out = ops.spend_per_unit(base.unionByName(neg)).collect()
    assert out[0].avg_spending_per_item is None


def test_plans_have_no_python_evaluation(spark, sf001):
    for name in ("total_sales_per_location", "top_selling_products", "payment_share"):
        plan = getattr(rep, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
