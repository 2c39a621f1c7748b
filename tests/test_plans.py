"""Physical plans: no Python row evaluation in any batch report, pushdown on the sales scan."""

from __future__ import annotations

import pytest

from shopflow.plans import intake_reports, sales_reports, sentiment_reports, topic_reports, warehouse_reports

REPORTS = [
    (mod, name)
    for mod in (intake_reports, sales_reports, sentiment_reports, topic_reports, warehouse_reports)
    for name in dir(mod)
    if not name.startswith(("_", "run_", "read_", "create_", "start_", "publish_", "describe_", "write_", "commit_", "with_"))
    and callable(getattr(mod, name))
    and getattr(getattr(mod, name), "__module__", "") == mod.__name__
    # Jobs that write and streams have tests of their own.
    and name not in {"store_sales", "accept_posts", "deliver", "complete_sales", "predict_review_sentiment", "effective_dimension_changes", "apply_dimension_changes"}
]


@pytest.mark.parametrize("mod,name", REPORTS, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in REPORTS])
def test_no_python_row_evaluation(spark, sf001, mod, name):
    plan = getattr(mod, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = sales_reports.total_sales_per_location(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    # Spark abbreviates long filter lists with "..."; the leading ones are printed.
    assert all(f"IsNotNull({c})" in pushed for c in ("customer_id", "product_name", "quantity", "state"))
    scan = sales_reports.total_sales_per_location(spark, sf001)._jdf.queryExecution().sparkPlan().collectLeaves().head()
    read = set(scan.requiredSchema().fieldNames())
    assert "shopping_experience" in read and "product_id" not in read and "id" not in read


def test_each_event_is_parsed_once(spark, sf001):
    plan = topic_reports.decode_sale_events(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(id,") == 1
    # No element of an array has the text of the whole array parsed for it.
    assert "transform(" in plan and "from_json(ArrayType(VariantType,true)" in plan.split("zip_with(")[1].split("lambdafunction(")[0]
