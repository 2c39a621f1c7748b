"""Jobs that keep stores in line with the sales, and reports over whole histories, against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators import messages, sentiment
from shopflow.operators import sales as sales_ops
from shopflow.plans import erasure, sales_reports, stream_reports, topic_reports
from shopflow.plans import sentiment_reports as labels
from shopflow.plans import warehouse_reports as wr
from shopflow.schemas import EVENT_FIELDS, SENTIMENT_LABELS
from shopflow.sources.committed import commit, current_version, find_changes, read_committed, rewrite
from shopflow.sources.topics import stream_records
from shopflow.streaming import live
from shopflow.streaming.reviews import read_labelled, start_review_labels

from .conftest import assert_same_rows, canon, duck_rows, spark_rows
from .test_brute_force import DIMS, _int, _loadable, _resolver, _table

FOLDERS = ["sf001", "odd_dir"]


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="upkeep-"), name)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _utc(ts):
    return ts and ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refreshed_facts_equal_the_loadable_sales(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    facts = {f["id"]: f for f in _table(tables_dir, "sales_fact")}
    values, resolve = {}, {}
    for table, key, value, master, _, fact_col in DIMS:
        rows = _table(tables_dir, table)
        values[fact_col] = {r[key]: r[value] for r in rows}
        resolve[fact_col] = _resolver(rows, key, value, master, table == "branch_dim")
    expected = []
    for s in _table(tables_dir, "purchases"):
        if not _loadable(s):
            continue
        fact = facts.get(s["id"])
        same = fact is not None and (fact["quantity"], fact["total_amount"], fact["timestamp"]) == (s["quantity"], s["total_amount"], s["timestamp"])
        texts = []
        for _, _, _, _, sale_col, fact_col in DIMS:
            stored = fact and fact[fact_col]
            if stored in values[fact_col]:
                texts.append(values[fact_col][stored])
            else:
                same = False
                texts.append(values[fact_col].get(resolve[fact_col](s[sale_col]), s[sale_col]))
        change = "added" if fact is None else "kept" if same else "corrected"
        expected.append((s["id"], change, *texts, s["quantity"], canon(s["total_amount"]), _utc(s["timestamp"])))
    assert expected
    assert_same_rows(spark_rows(wr.refresh_fact_table(spark, tables_dir)), expected)


def test_a_second_refresh_changes_nothing(spark, sf001, monkeypatch):
    warehouse = _new("star")
    monkeypatch.setattr(wr, "FACT_RANGE", 500)  # several ranges, some left without facts
    facts = spark.read.parquet(f"{sf001}/sales_fact.parquet")
    wr.create_tables(spark, warehouse, seed=wr.read_dimensions(spark, sf001) | {"sales_fact": facts})
    sales = spark.read.parquet(f"{sf001}/purchases.parquet").where("id < 1000 OR id > 1600")
    changes = wr.run_fact_refresh(spark, sales, warehouse)
    assert changes.where("change = 'removed'").count() > 100
    first = _rows(wr.read_facts(spark, warehouse))
    assert {r[0] for r in first} == {r.id for r in wr.ops.loadable_sales(sales).select("id").collect()}
    versions = [current_version(spark, f"{warehouse}/{t}.parquet").number for t in ("sales_fact", "branch_dim", "shopping_dim")]
    assert wr.run_fact_refresh(spark, sales, warehouse).count() == 0
    assert _rows(wr.read_facts(spark, warehouse)) == first
    assert [current_version(spark, f"{warehouse}/{t}.parquet").number for t in ("sales_fact", "branch_dim", "shopping_dim")] == versions


@pytest.mark.parametrize("folder", FOLDERS)
def test_synced_labels(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    stored = defaultdict(set)
    for r in _table(tables_dir, "sentiment_labels"):
        stored[r["sales_id"]].add(tuple(r[c] for c in sentiment.LABEL_COLUMNS[1:]))
    expected = {}
    for s in _table(tables_dir, "purchases"):
        fields = (s["state"], s["branch"], s["product_name"], s["shopping_experience"])
        have = stored.get(s["id"])
        sound = have and len(have) == 1 and next(iter(have))[:4] == fields and next(iter(have))[4] in SENTIMENT_LABELS
        expected[s["id"]] = ("kept" if sound else "rescored" if have else "added", *fields, next(iter(have))[4] if sound else None)
    got = labels.sync_review_labels(spark, tables_dir).collect()
    assert len(got) == len(expected) and {r.change for r in got} == {"kept", "rescored", "added"}
    for r in got:
        assert tuple(r)[1:6] == expected[r.sales_id][:5]
        assert r.sentiment_result == expected[r.sales_id][5] if r.change == "kept" else r.sentiment_result in SENTIMENT_LABELS


def test_label_sync_scores_only_what_needs_it(spark, sf001, monkeypatch):
    path = _new("labels")
    labels.create_labels_table(spark, spark.read.parquet(f"{sf001}/sentiment_labels.parquet"), path)
    sales = spark.read.parquet(f"{sf001}/purchases.parquet").where("id % 7 != 0")
    scored, score = [], sentiment.label_sales
    monkeypatch.setattr(sentiment, "label_sales", lambda unscored, model: scored.append(unscored.select("id")) or score(unscored, model))
    changes = labels.run_label_sync(spark, sales, path)
    first, version = _rows(read_committed(spark, path)), current_version(spark, path).number
    assert len(scored) == 1 and _rows(scored[0]) == _rows(changes.where("change IN ('added', 'rescored')").select("sales_id"))
    assert labels.run_label_sync(spark, sales, path).count() == 0 and len(scored) == 1
    assert current_version(spark, path).number == version and _rows(read_committed(spark, path)) == first
    labels.run_label_sync(spark, sales.where("id < 0"), path)
    assert read_committed(spark, path).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_relay_audit_counts_every_event(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sent, relayed = (
        Counter(tuple(r) for r in report(spark, tables_dir).select(*EVENT_FIELDS).collect())
        for report in (topic_reports.decode_sale_events, topic_reports.explode_relayed_events)
    )
    expected = []
    for e in sent | relayed:
        if sent[e] != relayed[e]:
            amount = e[-1]
            excess = None if amount is None else (relayed[e] - sent[e]) * amount
            expected.append((*map(canon, e), sent[e], relayed[e], canon(excess)))
    assert expected
    assert_same_rows(spark_rows(topic_reports.relay_audit(spark, tables_dir)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_bought_together(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = duck_rows(sales_reports.PRODUCTS_BOUGHT_TOGETHER_SQL, tables_dir)
    assert expected
    assert_same_rows(spark_rows(sales_reports.products_bought_together(spark, tables_dir)), expected)


def test_demand_forecast_beats_the_last_two_weeks(spark, sf001):
    start, end = dt.datetime(2025, 4, 22), dt.datetime(2025, 5, 6)
    known, recent, sold = Counter(), Counter(), Counter()
    for s in _table(sf001, "purchases"):
        ts = _utc(s["timestamp"])
        if ts and ts < start:
            known[s["product_name"]] += 1
            recent[s["product_name"]] += s["quantity"] if ts >= start - dt.timedelta(days=14) else 0
        elif ts and ts < end:
            sold[s["product_name"]] += s["quantity"]
    got = {r.product_name: r for r in sales_reports.forecast_product_demand(spark, sf001, start).collect()}
    assert {p: r.recent_units for p, r in got.items()} == {p: recent[p] for p in known}
    assert all(r.units_forecast >= 0 for r in got.values())
    common = [p for p, n in known.items() if n >= 30]
    assert common
    assert sum(abs(got[p].units_forecast - sold[p]) for p in common) <= sum(abs(recent[p] - sold[p]) for p in common)
    past = spark.read.parquet(f"{sf001}/purchases.parquet").where(F.col("timestamp") < F.lit(start))
    assert _rows(sales_ops.demand_forecast(past, start)) == _rows(spark.createDataFrame(list(got.values())))


def test_live_reviews_survive_a_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="reviews-")
    stored = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    sentiment.fit_sentiment_model(stored).write().save(f"{root}/model")
    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        messages.where(part).write.mode("append").parquet(f"{root}/inbox")
        live.run_to_end([start_review_labels(
            stream_records(spark, f"{root}/inbox"), f"{root}/model", f"{root}/topics", f"{root}/checkpoint", stream_reports.RUN_ONCE)])
    got = read_labelled(spark, f"{root}/topics")
    events = topic_reports.decode_sale_events(spark, sf001).where("shopping_experience IS NOT NULL")
    assert _rows(got.drop("sentiment_result")) == _rows(
        events.select("partition", "offset", "position", "state", "branch", "product_name", "shopping_experience"))
    by_text, seen = {}, defaultdict(set)
    for r in got.collect():
        assert by_text.setdefault(r.text, r.sentiment_result) == r.sentiment_result and r.sentiment_result in SENTIMENT_LABELS
        assert r.text.strip() or r.sentiment_result == "na"
    for r in sentiment.training_examples(stored).collect():
        seen[r.text].add(SENTIMENT_LABELS[int(r.label)])
    known = [(by_text[t], next(iter(v))) for t, v in seen.items() if t in by_text and len(v) == 1]
    assert known and sum(a == b for a, b in known) >= 0.7 * len(known)


def _erased(message, customer):
    """A message without one customer's events, by plain Python: None if it goes, else key and events left."""
    key = message["key"] and message["key"].decode("utf-8", "replace")
    try:
        doc = json.loads(message["value"].decode("utf-8", "replace"), parse_constant=lambda _: 1 / 0)
    except (ValueError, AttributeError, ZeroDivisionError):
        doc = None
    events = [e for e in ([doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []) if isinstance(e, dict)]

    def theirs(e):
        owner = _int(e.get("customer_id"))
        return owner == customer or (owner is None and key == str(customer))

    left = [e for e in events if not theirs(e)]
    if (events and not left) or (not events and key == str(customer)):
        return None
    return None if key == str(customer) else key, left


@pytest.mark.parametrize("folder, lost_at", [("sf001", 0), ("sf001", 3), ("odd_dir", 0)])
def test_customer_is_erased_everywhere(spark, request, monkeypatch, folder, lost_at):
    tables_dir, customer, root = request.getfixturevalue(folder), 100, _new("stores")
    tables = {name: _table(tables_dir, name) for name in erasure.store_paths(root)}
    if folder == "odd_dir":
        customer = Counter(r["customer_id"] for r in tables["purchases"]).most_common(1)[0][0]
    sales = {r["id"] for r in tables["purchases"] if r["customer_id"] == customer}
    expected, messages = [], {}
    for name, rows in tables.items():
        if name in erasure.TOPICS:
            messages[name] = [_erased(m, customer) for m in rows]
            left = [m for m in messages[name] if m]
            before = [_erased(m, -1) for m in rows]
            changed = sum(a is not None and a != b for a, b in zip(messages[name], before))
        else:
            left = [r for r in rows if r.get("customer_id") != customer and r.get("sales_id", r.get("id")) not in sales
                    ] if name != "submissions" else [r for r in rows if r["customer_id"] != customer]
            changed = 0
        expected.append((name, len(rows) - len(left), changed, len(left)))
    assert sales and any(e[2] for e in expected)
    erasure.create_stores(spark, tables_dir, root)
    if lost_at:
        done, work = [], erasure.rewrite

        def stop(marked, path):
            if len(done) == lost_at:
                raise RuntimeError("made to fail")
            done.append(work(marked, path))

        monkeypatch.setattr(erasure, "rewrite", stop)
        with pytest.raises(RuntimeError, match="made to fail"):
            erasure.run_erasure(spark, customer, root)
        monkeypatch.undo()
        assert [r[3] for r in spark_rows(erasure.run_erasure(spark, customer, root))] == [e[3] for e in expected]
    else:
        assert_same_rows(spark_rows(erasure.run_erasure(spark, customer, root)), expected)
    assert_same_rows(spark_rows(erasure.run_erasure(spark, customer, root)), [(e[0], 0, 0, e[3]) for e in expected])
    for name, rows in messages.items():
        stored = read_committed(spark, erasure.store_paths(root)[name])
        got = Counter(repr(_erased(m.asDict(), -1)) for m in stored.select("key", "value").collect())
        assert got == Counter(repr(m) for m in rows if m)


def test_rows_are_marked_once_to_count_and_find_changes(spark):
    path = _new("table")
    commit(spark.range(20).selectExpr("id", "id % 4 AS part"), path, partition_by=["part"])
    marked = read_committed(spark, path).selectExpr("*", "id = 5 AS gone", "id = 6 AS changed")
    changes = find_changes(marked, path)
    assert tuple(changes.totals().first()) == (1, 1, 19)
    rewrite(marked, changes)
    assert {r.id for r in read_committed(spark, path).collect()} == set(range(20)) - {5}
    version = current_version(spark, path)
    assert sorted(version.folders.values()) == [1, 1, 2, 2]
    unchanged = read_committed(spark, path).selectExpr("*", "false AS gone", "false AS changed")
    none = find_changes(unchanged, path)
    rewrite(unchanged.withColumn("gone", F.raise_error(F.lit("marked again")).cast("boolean")), none)
    assert current_version(spark, path) == version


def test_keys_of_removed_rows_come_with_the_counts(spark):
    path = _new("table")
    commit(spark.range(20).selectExpr("id % 10 AS id", "id % 4 AS part"), path, partition_by=["part"])
    marked = read_committed(spark, path).selectExpr("*", "id IN (5, 6) AS gone", "false AS changed")
    changes = find_changes(marked, path, key="id")
    assert tuple(changes.totals().first()) == (4, 0, 16)
    assert sorted(r.key for r in changes.removed_keys().collect()) == [5, 6]
    rewrite(marked, changes)
    assert read_committed(spark, path).where("id IN (5, 6)").isEmpty() and read_committed(spark, path).count() == 16


def test_only_messages_that_name_the_customer_are_parsed(spark, monkeypatch):
    # Events made up for the test: the id of customer 100 in all its spellings, and 100 in other fields.
    theirs = ['{"customer_id": 100}', '{"customer_id" : " 0100"}', '{"customer_id":"\\u0031\\u00300"}', '{"\\u0063ustomer_id": 100}', '[{"customer_id":"\\t+100"}]']
    others = ['{"customer_id": 7, "total_amount": "100.00"}', '{"customer_id": 7, "state": "\\u00e9"}']
    parse = messages.json_elements
    monkeypatch.setattr(messages, "json_elements", lambda text: F.when(
        text.isin(others), F.raise_error(F.lit("parsed")).cast("array<string>")).otherwise(parse(text)))
    topic = spark.createDataFrame([(None, t.encode()) for t in theirs + others], "key binary, value binary")
    left = messages.without_customer(topic, 100).where("NOT gone AND NOT changed").collect()
    assert sorted(bytes(r.value).decode() for r in left) == sorted(others)
