"""Star-schema lookups, loads, type 2 history and audits."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.operators import warehouse as ops
from shopflow.plans import warehouse_reports as wr

from .conftest import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    ("dimension_key_lookup", wr.DIMENSION_KEY_LOOKUP_SQL),
    ("active_branch_lookup", wr.ACTIVE_BRANCH_LOOKUP_SQL),
    ("renamed_branch_resolution", wr.RENAMED_BRANCH_RESOLUTION_SQL),
    ("branch_version_at_sale", wr.BRANCH_VERSION_AT_SALE_SQL),
    ("current_dimension_members", wr.CURRENT_DIMENSION_MEMBERS_SQL),
    ("dimension_value_conflicts", wr.DIMENSION_VALUE_CONFLICTS_SQL),
    ("sales_by_current_branch", wr.SALES_BY_CURRENT_BRANCH_SQL),
    ("constraint_audit", wr.CONSTRAINT_AUDIT_SQL),
    ("star_load_rejects", wr.STAR_LOAD_REJECTS_SQL),
    ("fact_key_audit", wr.FACT_KEY_AUDIT_SQL),
    ("warehouse_reconciliation", wr.WAREHOUSE_RECONCILIATION_SQL),
    ("member_sales_history", wr.MEMBER_SALES_HISTORY_SQL),
    ("merge_stub_members", wr.MERGE_STUB_MEMBERS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(spark_rows(getattr(wr, name)(spark, sf001)), duck_rows(sql, sf001))


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(spark_rows(getattr(wr, name)(spark, odd_dir)), duck_rows(sql, odd_dir))


def test_star_load_properties(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    dims = wr.read_dimensions(spark, sf001)
    ext = ops.extend_dimensions(sales, dims).cache()
    facts = ops.star_facts(sales, dims, ext).cache()
    loadable = ops.loadable_sales(sales)
    assert facts.count() == loadable.count() == facts.select("id").distinct().count()
    for col in ("product_id", "state_id", "city_id", "branch_id", "shopping_experience", "payment_method"):
        assert facts.where(F.col(col).isNull()).count() == 0, col
    # New keys are unique per dimension and above the existing ones.
    for d in ops.DIMENSIONS:
        top = dims[d.table].agg(F.max(d.key)).first()[0]
        e = ext.where(F.col("dimension") == d.table)
        assert e.where(F.col("new_key") <= top).count() == 0
        assert e.select("new_key").distinct().count() == e.count()
    # Joining facts back to the dimensions (with new members) reproduces the sale values.
    d = ops.DIMENSION_BY_TABLE["product_dim"]
    members = dims["product_dim"].select(F.col("product_id").alias("k"), F.col("product_name").alias("v")).unionByName(
        ext.where("dimension = 'product_dim'").select(F.col("new_key").alias("k"), F.col("value").alias("v")))
    back = facts.join(members, facts.product_id == members.k).join(loadable.select("id", "product_name"), "id")
    assert back.where(F.col("v") != F.col("product_name")).count() == 0


def test_star_load_job_is_idempotent(spark, sf001):
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "star")
    wr.create_tables(spark, wh, seed=wr.read_dimensions(spark, sf001))
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    wr.run_star_load(spark, sales, wh)
    facts = wr.read_facts(spark, wh)
    n = facts.count()
    assert n == ops.loadable_sales(sales).count()
    sizes = {d.table: wr.read_warehouse(spark, wh)[d.table].count() for d in ops.DIMENSIONS}
    wr.run_star_load(spark, sales, wh)
    assert wr.read_facts(spark, wh).count() == n
    assert {d.table: wr.read_warehouse(spark, wh)[d.table].count() for d in ops.DIMENSIONS} == sizes
    expected = ops.star_facts(sales, wr.read_dimensions(spark, sf001))
    got = wr.read_facts(spark, wh)
    assert got.select("id", "quantity", "total_amount").exceptAll(expected.select("id", "quantity", "total_amount")).count() == 0


def _history(spark, changes):
    """A branch with master 1 named A from t0, and a list of made-up changes."""
    t = [dt.datetime(2025, 1, i + 1) for i in range(6)]
    dim = spark.createDataFrame(
        [(1, "A", True, t[0], True, 1, t[0], None)],
        "branch_id bigint, branch_name string, is_main boolean, timestamp timestamp, is_active boolean, "
        "master_branch_id bigint, effective_date timestamp, expiry_date timestamp",
    )
    ch = spark.createDataFrame(
        [("branch_dim", m, v, t[i], s) for s, (m, v, i) in enumerate(changes)],
        "dimension string, master_id bigint, value string, change_time timestamp, sequence bigint",
    )
    return dim, ch, t


def test_scd2_scenario(spark):
    d = ops.DIMENSION_BY_TABLE["branch_dim"]
    dim, ch, t = _history(spark, [(1, "A", 1), (1, "B", 2), (1, "A", 3), (1, "C", 4), (9, "Z", 4), (1, "D", 4), (1, None, 5)])
    kept = ops.effective_changes(ch, dim, d)
    assert sorted((r.master_id, r.value) for r in kept.collect()) == [(1, "A"), (1, "B"), (1, "C"), (9, "Z")]
    out = ops.apply_changes(dim, kept, d).cache()
    m1 = out.where("master_branch_id = 1").orderBy("effective_date").collect()
    assert [(r.branch_name, r.is_active, r.expiry_date) for r in m1] == [
        ("A", False, t[2]), ("B", False, t[3]), ("A", False, t[4]), ("C", True, None)]
    assert all(r.is_main is True for r in m1)
    assert out.where("is_active").groupBy("master_branch_id").count().where("count != 1").count() == 0
    assert out.select("branch_id").distinct().count() == out.count() == 5
    # Applying the same changes again keeps nothing.
    assert ops.effective_changes(ch, out, d).count() == 0
    # A sale naming A resolves to C's key.
    sales = spark.createDataFrame([(1, "A")], "id bigint, branch string")
    keys = ops.resolve_keys(out, d)
    c_key = out.where("branch_name = 'C'").first().branch_id
    assert [r.branch_id for r in ops.lookup(sales, keys, "branch", "branch_id").collect()] == [c_key]


def test_scd2_changes_singly_or_together(spark):
    d = ops.DIMENSION_BY_TABLE["branch_dim"]
    plan = [(1, "A", 1), (1, "B", 2), (1, "A", 3), (1, "C", 4), (9, "Z", 4)]
    dim, ch, _ = _history(spark, plan)
    together = ops.apply_changes(dim, ops.effective_changes(ch, dim, d), d)
    current = dim
    for seq in range(len(plan)):
        one = ch.where(F.col("sequence") == seq)
        step = ops.apply_changes(current, ops.effective_changes(one, current, d), d)
        current = spark.createDataFrame(step.collect(), dim.schema)
    cols = ["branch_name", "is_active", "master_branch_id", "effective_date", "expiry_date", "is_main"]
    assert sorted(map(tuple, together.select(cols).collect()), key=str) == sorted(map(tuple, current.select(cols).collect()), key=str)


def test_change_reports(spark, sf001):
    eff = wr.effective_dimension_changes(spark, sf001)
    assert eff.count() > 0 and eff.select("sequence").distinct().count() == eff.count()
    branch = wr.apply_dimension_changes(spark, sf001)
    dim = spark.read.parquet(f"{sf001}/branch_dim.parquet")
    assert branch.count() == dim.count() + eff.where("dimension = 'branch_dim'").count()
    assert branch.select("branch_id").distinct().count() == branch.count()


def test_dimension_change_job(spark, sf001):
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "star")
    wr.create_tables(spark, wh, seed=wr.read_dimensions(spark, sf001))
    changes = spark.read.parquet(f"{sf001}/dimension_changes.parquet")
    wr.run_dimension_changes(spark, changes, wh)
    first = sorted(map(tuple, wr.read_warehouse(spark, wh)["branch_dim"].collect()), key=str)
    wr.run_dimension_changes(spark, changes, wh)
    again = sorted(map(tuple, wr.read_warehouse(spark, wh)["branch_dim"].collect()), key=str)
    assert first == again


def test_constraint_audit(spark, sf001):
    audit = wr.constraint_audit(spark, sf001)
    rows = {(r.table_name, r.column_name, r.check_name): r.violations for r in audit.collect()}
    assert len(rows) == 9 + 1 + 5 + 12
    assert rows[("purchases", "id", "primary_key")] == 0
    assert rows[("branch_dim", "branch_id", "not_null")] == 0


def test_create_star_tables(spark, sf001):
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "star")
    out = wr.create_star_tables(spark, sf001, warehouse=wh)
    assert out.where("table_name = 'sales_fact'").count() == 10
    assert wr.read_warehouse(spark, wh)["branch_dim"].count() == spark.read.parquet(f"{sf001}/branch_dim.parquet").count()
    assert wr.read_facts(spark, wh).count() == 0
    assert wr.create_tables(spark, wh) == []


def test_load_split_by_time_changes_only_key_numbers(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    cut = sales.approxQuantile("id", [0.5], 0.0)[0]
    whole, parts = (os.path.join(tempfile.mkdtemp(prefix="wh-"), "star") for _ in range(2))
    for wh in (whole, parts):
        wr.create_tables(spark, wh, seed=wr.read_dimensions(spark, sf001))
    wr.run_star_load(spark, sales, whole)
    wr.run_star_load(spark, sales.where(F.col("id") <= cut), parts)
    wr.run_star_load(spark, sales.where(F.col("id") > cut), parts)

    def values(wh):
        facts = wr.read_facts(spark, wh)
        out = facts.select("id", "quantity", "total_amount", "timestamp")
        for d in ops.DIMENSIONS:
            dim = wr.read_warehouse(spark, wh)[d.table].select(
                F.col(d.key).alias(d.fact_column), F.col(d.value).alias(f"v_{d.table}"))
            out = out.join(facts.select("id", d.fact_column).join(dim, d.fact_column).drop(d.fact_column), "id")
        return out

    a, b = values(whole), values(parts)
    assert a.count() == b.count() == ops.loadable_sales(sales).count()
    assert a.exceptAll(b).count() == 0


def test_review_texts_are_joined_last(spark, sf001):
    """So that joins which shuffle the facts need not move the texts."""
    named = ops.with_member_values(wr.read_table(spark, sf001, "sales_fact"), wr.read_dimensions(spark, sf001))
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    outermost = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "shopping_experience" in outermost
