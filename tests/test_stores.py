"""Jobs that write: what readers find after a failure, a rerun and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import messages, sentiment
from shopflow.operators import warehouse as ops
from shopflow.plans import intake_reports, posting, stream_reports, topic_reports
from shopflow.plans import sentiment_reports as labels
from shopflow.plans import warehouse_reports as wr
from shopflow.schemas import EVENT_FIELDS, SALES_TOPIC, SENTIMENT_TOPIC, TOPIC_SCHEMA
from shopflow.sources import committed
from shopflow.sources.committed import PARTITIONS, WHOLE, commit, current_version, read_committed
from shopflow.sources.topics import read_published

from .conftest import assert_same_rows, canon, spark_rows
from .test_brute_force import DIMS, _bigint, _int, _loadable, _money, _resolver, _table, _ts


class Stopped(RuntimeError):
    """Stands for a run that is lost at one point."""


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="stores-"), name)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_committed_table_versions(spark):
    path = _new("t")
    rows = spark.createDataFrame([(i, i % 3 or None, str(i)) for i in range(9)], "id bigint, part bigint, v string")
    assert commit(rows, path, partition_by=["part"]) == 1
    before = read_committed(spark, path)
    assert _rows(before) == _rows(rows)
    commit(rows.where("id = 1").withColumn("v", F.lit("new")), path, PARTITIONS)
    assert sorted(r.id for r in read_committed(spark, path).collect()) == [0, 1, 2, 3, 5, 6, 8]
    assert _rows(before) == _rows(rows)  # a reader that started earlier keeps its version
    assert [r.v for r in read_committed(spark, path, after=1).collect()] == ["new"]
    committed.set_bookmark(spark, path, "step", 2)
    commit(rows.where("id < 0"), path, WHOLE)
    assert read_committed(spark, path).count() == 0
    assert current_version(spark, path).bookmarks == {"step": 2}


def test_two_writers_cannot_both_commit(spark, monkeypatch):
    path = _new("t")
    commit(spark.range(3), path)
    stale = current_version(spark, path)
    commit(spark.range(3), path)
    monkeypatch.setattr(committed, "current_version", lambda *_: stale)
    with pytest.raises(Exception, match="exists"):
        commit(spark.range(3), path)
    monkeypatch.undo()
    assert read_committed(spark, path).count() == 6


def test_sales_by_date_reads_only_the_days_needed(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    table = intake_reports.sales_table_by_date(spark, sf001)
    assert _rows(table.drop("sale_date")) == _rows(sales)
    assert table.where("NOT sale_date <=> CAST(timestamp AS date)").count() == 0
    week = table.where("sale_date >= DATE'2025-03-01' AND sale_date < DATE'2025-03-08'")
    assert 0 < len(week.inputFiles()) and week.count() > 0
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan


@pytest.mark.parametrize("fault", ["task", "publish"])
def test_label_upsert_shows_all_or_nothing(spark, sf001, monkeypatch, fault):
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    stored = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    path = _new("labels")
    labels.create_labels_table(spark, stored, path)
    start, end = labels.DEFAULT_WINDOW
    if fault == "publish":
        def stop(*_):
            raise Stopped
        monkeypatch.setattr(committed, "_publish", stop)
        broken = sales
    else:
        some = sales.where(F.col("timestamp") >= start).agg(F.min("id")).first()[0]
        # One review is made to break the task that scores it.
        text = F.when(F.col("id") == some, F.raise_error(F.lit("made to fail"))).otherwise(F.col("shopping_experience"))
        broken = sales.withColumn("shopping_experience", text)
    with pytest.raises(Exception):
        labels.run_upsert_window(spark, broken, path, start, end)
    monkeypatch.undo()
    assert _rows(labels.read_labels_table(spark, path)) == _rows(stored)
    window = sales.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    expected = _rows(sentiment.upsert_labels(stored, sentiment.label_sales(window)))
    for _ in range(2):
        labels.run_upsert_window(spark, sales, path, start, end)
        assert _rows(labels.read_labels_table(spark, path)) == expected


def _stores(spark, root):
    facts = wr.read_facts(spark, f"{root}/warehouse")
    dims = wr.read_warehouse(spark, f"{root}/warehouse")
    events = read_published(spark, f"{root}/topics", "sales_info") if os.path.exists(f"{root}/topics") else None
    return {
        "sales": read_committed(spark, f"{root}/sales").count(), "labels": read_committed(spark, f"{root}/labels").count(),
        "facts": facts.count(), "events": events.count() if events else 0, **{t: d.count() for t, d in dims.items()},
    }


@pytest.mark.parametrize("step", ["store_sales", "publish", "commit_labels", "run_star_load"])
def test_posts_resume_at_the_store_that_failed(spark, sf001, monkeypatch, step):
    posts = spark.read.parquet(f"{sf001}/submissions.parquet").where("submission_id % 4 = 0")
    catalog = spark.read.parquet(f"{sf001}/product_catalog.parquet")
    root = _new("stores")
    posting.create_stores(spark, sf001, root)
    before = _stores(spark, root)
    module = intake_reports if step in ("store_sales", "publish") else posting
    work = getattr(module, step)

    def fail(*args, **kwargs):
        # The step does its work, but the run is lost before that is noted.
        work(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(module, step, fail)
    with pytest.raises(Stopped):
        posting.run_posts(spark, posts, catalog, root)
    monkeypatch.undo()
    posting.run_posts(spark, posts, catalog, root)
    accepted = intake_reports.validate_submissions(spark, sf001).where("accepted AND submission_id % 4 = 0").count()
    after = _stores(spark, root)
    assert accepted > 0
    for store in ("sales", "labels", "facts", "events"):
        assert after[store] - before[store] == accepted, store
    posting.run_posts(spark, posts, catalog, root)
    assert _stores(spark, root) == after
    assert posting.posted_sales(spark, root).count() == accepted


def _branch_names(tables_dir):
    """Branch text -> name its fact's member holds."""
    rows = _table(tables_dir, "branch_dim")
    resolve = _resolver(rows, "branch_id", "branch_name", "master_branch_id", True)
    names = {r["branch_id"]: r["branch_name"] for r in rows}
    return lambda text: names.get(resolve(text), text)


def test_post_to_warehouse_equals_the_posts(spark, sf001):
    name = _branch_names(sf001)
    expected = [
        (r.submission_id, r.product_name, r.state, r.city, name(r.branch), r.shopping_experience, r.payment_method,
         r.quantity, canon(r.total_amount), canon(r.timestamp))
        for r in intake_reports.sale_intake(spark, sf001).collect()
    ]
    got = spark_rows(posting.post_to_warehouse(spark, sf001))
    assert_same_rows([(r[0], *r[2:11]) for r in got], expected)
    assert {r[11] for r in got} <= {"positive", "negative", "na"} and len({r[1] for r in got}) == len(got)


def _first_events(tables_dir):
    """Deciding event of each sale id in the re-sent events, by plain Python."""
    first = {}
    for m in _table(tables_dir, "resent_sale_events"):
        try:
            doc = json.loads(m["value"].decode("utf-8", "replace"))
        except (ValueError, AttributeError):
            continue
        for pos, e in [(0, doc)] if isinstance(doc, dict) else enumerate(doc) if isinstance(doc, list) else []:
            if isinstance(e, dict) and _bigint(e.get("id")) is not None:
                at = (m["partition"], m["offset"], pos)
                sale = _bigint(e["id"])
                if sale not in first or at < first[sale][0]:
                    first[sale] = (at, e)
    return {sale: e for sale, (_, e) in first.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_star_load_with_restarts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    name = _branch_names(tables_dir)
    expected = []
    for sale, e in _first_events(tables_dir).items():
        e = {**e, "quantity": _int(e.get("quantity")), "total_amount": _money(e.get("total_amount"), strict=False)}
        texts = ("product_name", "state", "city", "branch", "shopping_experience", "payment_method")
        if _loadable({**dict.fromkeys(EVENT_FIELDS), **e}):
            values = [name(e[c]) if c == "branch" else e[c] for c in texts]
            expected.append((sale, *values, e["quantity"], canon(e["total_amount"]), _ts(e.get("timestamp"))))
    assert expected
    assert_same_rows(spark_rows(stream_reports.stream_star_load_restarts(spark, tables_dir)), expected)


def test_an_earlier_message_that_turns_up_later_decides(spark, sf001):
    warehouse = _new("star")
    wr.create_tables(spark, warehouse, seed=wr.read_dimensions(spark, sf001))
    sale = spark.read.parquet(f"{sf001}/purchases.parquet").where("quantity > 0 AND total_amount > 0").limit(1)

    def event(sale_id, quantity, offset):
        source = F.struct(F.lit(0).alias("partition"), F.lit(offset).cast("bigint").alias("offset"), F.lit(0).alias("position"))
        return sale.select(F.lit(sale_id).cast("bigint").alias("id"), *EVENT_FIELDS).withColumn(
            "quantity", F.lit(quantity)).withColumn("source", source)

    def load(*events):
        for e in events:
            wr.run_event_load(spark, e, warehouse)
        return {r.id: r.quantity for r in wr.read_facts(spark, warehouse).collect()}

    assert load(event(1, 5, 9), event(2, 6, 8)) == {1: 5, 2: 6}
    assert load(event(1, 7, 10)) == {1: 5, 2: 6}  # a later message
    assert load(event(1, 3, 4)) == {1: 3, 2: 6}  # an earlier one replaces the fact
    assert load(event(2, 0, 1), event(2, 6, 8)) == {1: 3}  # one that cannot be loaded takes it back


def test_an_event_load_computes_its_events_once(spark, sf001):
    warehouse, computed = _new("star"), spark.sparkContext.accumulator(0)
    wr.create_tables(spark, warehouse, seed=wr.read_dimensions(spark, sf001))
    source = F.struct(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(0).alias("position"))
    sales = ops.loadable_sales(spark.read.parquet(f"{sf001}/purchases.parquet")).limit(20)
    sales = sales.select("id", *EVENT_FIELDS).withColumn("source", source)
    rows = sales.collect()

    def count(row):
        computed.add(1)
        return row

    wr.run_event_load(spark, spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), sales.schema), warehouse)
    assert computed.value == len(rows)
    assert {r.id for r in wr.read_facts(spark, warehouse).collect()} == {r.id for r in rows}


def test_hourly_updates_equal_a_replay(spark, sf001):
    events = messages.complete_sale_events(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    times = spark.read.parquet(f"{sf001}/topic_messages.parquet").where("topic = 'sales_info'").select(
        "partition", "offset", F.col("timestamp").alias("sent"))
    shift, monday = dt.timedelta(hours=12, minutes=30), dt.datetime(2025, 1, 6)
    by_week = {}
    for r in events.join(times, ["partition", "offset"]).collect():
        week = monday + shift + dt.timedelta(days=7 * ((r.sent - shift - monday).days // 7))
        by_week.setdefault(week, []).append(r)
    expected, totals, newest = [], {}, None
    for week in sorted(by_week):
        changed, watermark = set(), newest and newest - dt.timedelta(minutes=1)
        for r in by_week[week]:
            hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
            newest = max(newest or r.timestamp, r.timestamp)
            if watermark and hour + dt.timedelta(hours=1) <= watermark:
                continue
            revenue, units = totals.get(hour, (Decimal(0), 0))
            totals[hour] = revenue + r.total_amount, units + r.quantity
            changed.add(hour)
        expected += [(week, (h, h + dt.timedelta(hours=1)), canon(totals[h][0]), totals[h][1]) for h in changed]
    assert_same_rows(spark_rows(stream_reports.hourly_trend_updates(spark, sf001)), expected)


def test_branches_are_restated_by_their_history(spark, sf001):
    history = wr.apply_dimension_changes(spark, sf001).collect()
    master = {r.branch_id: r.master_branch_id for r in history}
    versions, by_key = {}, {}
    for r in history:
        versions.setdefault(r.master_branch_id, []).append(r)
    top = max(r["branch_id"] for r in _table(sf001, "branch_dim"))
    got = {r.id: r for r in wr.restate_fact_branches(spark, sf001).collect()}
    facts = _table(sf001, "sales_fact")
    assert len(got) == len(facts)
    moved = 0
    for f in facts:
        ts = f["timestamp"] and f["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        m = master.get(f["branch_id"])
        valid = [r for r in versions.get(m, []) if m is not None and ts and r.effective_date and r.effective_date <= ts
                 and (r.expiry_date is None or r.expiry_date > ts)]
        row = got[f["id"]]
        assert row.old_branch_id == f["branch_id"]
        if valid:
            best = max(valid, key=lambda r: (r.effective_date, r.branch_id))
            assert (row.branch_name, row.effective_date) == (best.branch_name, best.effective_date)
            assert row.branch_id == best.branch_id or best.branch_id > top
            moved += row.branch_id != f["branch_id"]
        else:
            assert row.branch_id == f["branch_id"]
    assert moved


@pytest.mark.parametrize("job", ["stubs", "branches"])
def test_repairs_change_nothing_twice(spark, sf001, job):
    warehouse = _new("star")
    facts = spark.read.parquet(f"{sf001}/sales_fact.parquet")
    wr.create_tables(spark, warehouse, seed=wr.read_dimensions(spark, sf001) | {"sales_fact": facts})
    changes = spark.read.parquet(f"{sf001}/dimension_changes.parquet")

    def run():
        return wr.run_stub_merge(spark, warehouse) if job == "stubs" else wr.run_branch_restatement(spark, changes, warehouse)

    merges = run()
    first = [_rows(wr.read_facts(spark, warehouse)), *[_rows(d) for d in wr.read_warehouse(spark, warehouse).values()]]
    if job == "stubs":
        for table, key, _, _, _, fact_col in DIMS:
            gone = merges.where(F.col("dimension") == table).select(F.col("stub_key").alias(fact_col))
            assert wr.read_facts(spark, warehouse).join(gone, fact_col, "left_semi").count() == 0
        assert merges.count() > 0 and run().count() == 0
    else:
        run()
    assert [_rows(wr.read_facts(spark, warehouse)), *[_rows(d) for d in wr.read_warehouse(spark, warehouse).values()]] == first
    assert sum(first[0].values()) == facts.count()


def test_broken_json_gives_nothing_anywhere(spark):
    # Broken values, made up for the test.
    broken = ['[{"id":1}] junk]', '{"id":1}] junk', '{"id":1}]', '[{"id":1}]] x', '{"id":1}} x', '{"id":1},{"id":2}', '{"id":1} x']
    for topic, key in (("sales_info", b"k"), ("aggregated_analysis_data", b"payment_method_distribution")):
        rows = [(key, v.encode(), topic, 0, i, dt.datetime(2025, 1, 6), 0) for i, v in enumerate(broken)]
        bus = spark.createDataFrame(rows, TOPIC_SCHEMA)
        if topic == "sales_info":
            assert messages.decode_sale_events(bus).count() == 0 and messages.relay_messages(bus).count() == 0
        else:
            assert messages.parse_analysis(bus, key.decode()).count() == 0 and messages.current_results(bus).count() == 0


def test_a_closed_branch_gets_a_new_member(spark):
    t = [dt.datetime(2025, 1, day) for day in range(1, 5)]
    dim = spark.createDataFrame(
        [(1, "A", False, 1, t[0], t[1]), (2, "B", True, 1, t[1], None), (3, "A", False, 2, t[2], t[3])],
        "branch_id bigint, branch_name string, is_active boolean, master_branch_id bigint, effective_date timestamp, expiry_date timestamp",
    )
    keys = {r._value: r._key for r in ops.resolve_keys(dim, ops.DIMENSION_BY_TABLE["branch_dim"]).collect()}
    assert keys == {"B": 2}  # the latest holder of A is closed, though an earlier one lives on as B


@pytest.mark.parametrize("report, topic, keyed", [
    (topic_reports.publish_sale_events, SALES_TOPIC, True),
    (topic_reports.publish_sentiment_events, SENTIMENT_TOPIC, False),
])
def test_publishing_reports_write_their_topic(spark, sf001, monkeypatch, report, topic, keyed):
    target = os.path.join(tempfile.mkdtemp(prefix="topics-"), "out")
    monkeypatch.setattr(topic_reports, "scratch_path", lambda *_: target)
    returned = report(spark, sf001).collect()
    sent = read_published(spark, target, topic).collect()
    assert returned and Counter(r.value for r in returned) == Counter(r.value for r in sent)
    assert all((r.key is not None) == keyed for r in sent)


def test_intake_report_takes_in_what_the_rules_accept(spark, sf001):
    posts, catalog, sales = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("submissions", "product_catalog", "purchases"))
    taken = intake_reports.sale_intake(spark, sf001)
    expected = intake_reports.ops.intake(posts, catalog, sales)
    assert _rows(taken.drop("id")) == _rows(expected.drop("id"))
    assert taken.agg(F.min("id")).first()[0] > sales.agg(F.max("id")).first()[0]
