"""Intake rules and message-bus decoding, against reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shopflow.operators import intake, messages
from shopflow.plans import intake_reports as ir
from shopflow.plans import topic_reports as tr
from shopflow.schemas import TOPIC_SCHEMA

from .conftest import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    (ir, "product_id_lookup", ir.PRODUCT_ID_LOOKUP_SQL, False),
    (ir, "unknown_product_submissions", ir.UNKNOWN_PRODUCT_SUBMISSIONS_SQL, False),
    (ir, "validate_submissions", ir.VALIDATE_SUBMISSIONS_SQL, False),
    (ir, "rejected_submission_summary", ir.REJECTED_SUBMISSION_SUMMARY_SQL, False),
    (ir, "calendar_mismatches", ir.CALENDAR_MISMATCHES_SQL, False),
    (ir, "rejections_by_day", ir.REJECTIONS_BY_DAY_SQL, False),
    (tr, "topic_partition_read", tr.TOPIC_PARTITION_READ_SQL, True),
    (tr, "first_message_per_key", tr.FIRST_MESSAGE_PER_KEY_SQL, False),
    (tr, "redelivered_sale_events", tr.REDELIVERED_SALE_EVENTS_SQL, False),
]


@pytest.mark.parametrize("mod,name,sql,ordered", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_matches_sql(spark, sf001, mod, name, sql, ordered):
    assert_same_rows(spark_rows(getattr(mod, name)(spark, sf001)), duck_rows(sql, sf001), ordered)


@pytest.mark.parametrize("mod,name,sql,ordered", SQL_CASES[:4], ids=[c[1] for c in SQL_CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, mod, name, sql, ordered):
    assert_same_rows(spark_rows(getattr(mod, name)(spark, odd_dir)), duck_rows(sql, odd_dir), ordered)


def _posts(spark, rows):
    """Made-up form posts for the test: (id, product, quantity, amount)."""
    base = ("S", "C", "B", "fine", "Cash")
    data = [
        (i, dt.datetime(2025, 1, 6, 10, 0, 0, 5 if i % 2 else 0), 7, p, q, *base[:3], base[3], base[4], a)
        for i, p, q, a in rows
    ]
    cols = ("submission_id received_at customer_id product_name quantity state city branch "
            "shopping_experience payment_method total_amount").split()
    schema = ("submission_id bigint, received_at timestamp, customer_id int, product_name string, "
              "quantity string, state string, city string, branch string, shopping_experience string, "
              "payment_method string, total_amount string")
    return spark.createDataFrame(data, schema).select(*cols)


def test_intake_rules(spark):
    catalog = spark.createDataFrame([(5, "Pen"), (3, "Pen"), (9, "Ink")], "product_id int, product_name string")
    posts = _posts(spark, [
        (1, "Pen", "2", "10.00"), (2, "Pen", "0", "1"), (3, "Pen", "x", "1"), (4, "Pen", "1.5", "1"),
        (5, "Pen", "-1", "1"), (6, "Pen", " 7 ", "0"), (7, "Pen", "3", "1.005"),
        (8, "Pen", "3", "123456789.00"), (9, "pen", "3", "1"), (10, "Pen", "", "1"),
        (11, "Pen", "2147483648", "1"), (12, "Pen", "3", "1e2"), (13, "Pen", "3", "12,50"),
        (14, None, "3", "1"), (15, "Pen", "٣", "1"), (1, "Pen", "2", "10.00"),
    ])
    got = {r.submission_id: r.reject_reason for r in intake.validate(intake.distinct_posts(posts), catalog).collect()}
    assert got == {
        1: None, 2: "bad_quantity", 3: "bad_quantity", 4: "bad_quantity", 5: None, 6: None,
        7: None, 8: "bad_amount", 9: "unknown_product", 10: "missing_field", 11: "bad_quantity",
        12: "bad_amount", 13: "bad_amount", 14: "missing_field", 15: "bad_quantity",
    }
    sales = spark.createDataFrame([(41,), (40,)], "id bigint")
    out = {r.submission_id: r for r in intake.intake(posts, catalog, sales).collect()}
    assert sorted(out) == [1, 5, 6, 7]
    assert out[7].total_amount == __import__("decimal").Decimal("1.01")
    assert out[1].product_id == 3 and out[6].quantity == 7
    ids = [r.id for r in out.values()]
    assert len(set(ids)) == 4 and min(ids) > 41
    assert out[1].time == "10:00:00.000005" and out[6].time == "10:00:00"
    assert out[1].date == dt.date(2025, 1, 6) and out[1].month == 1 and out[1].year == 2025


def test_sale_ids_are_unique_and_above_existing(spark, sf001):
    ids = ir.assign_sale_ids(spark, sf001)
    top = spark.read.parquet(f"{sf001}/purchases.parquet").agg(F.max("id")).first()[0]
    stats = ids.agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.countDistinct("submission_id")).first()
    assert stats[0] == stats[1] == stats[3] > 0 and stats[2] > top
    accepted = ir.validate_submissions(spark, sf001).where("accepted").count()
    assert accepted == stats[0]


def test_summary_counts_sum_to_rejected(spark, sf001):
    total = sum(r.posts for r in ir.rejected_submission_summary(spark, sf001).collect())
    assert total == ir.validate_submissions(spark, sf001).where("NOT accepted").count()


def _messages(spark, values, topic="sales_info"):
    """Made-up bus records for the test: one per value, on partition 0."""
    rows = [
        (b"k", v.encode() if isinstance(v, str) else v, topic, 0, i, dt.datetime(2025, 1, 6, 10, i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_objects_arrays_and_junk(spark):
    ev = {"customer_id": 1, "product_name": "Pen", "quantity": "3", "total_amount": "1.005",
          "timestamp": "2025-01-06T10:00:00.5"}
    msgs = _messages(spark, [json.dumps(ev), json.dumps([ev, 5, ev]), "[]", "ping", '{"a": 1', None,
                             json.dumps({**ev, "quantity": "x"})])
    rows = messages.decode_sale_events(msgs).orderBy("offset", "position").collect()
    assert [(r.offset, r.position) for r in rows] == [(0, 0), (1, 0), (1, 2), (6, 0)]
    assert rows[0].quantity == 3 and str(rows[0].total_amount) == "1.01"
    assert rows[0].timestamp == dt.datetime(2025, 1, 6, 10, 0, 0, 500000)
    assert rows[3].quantity is None and rows[3].product_name == "Pen"


def test_relay_round_trip(spark):
    ev = {"customer_id": 1, "product_name": "Pen é", "total_amount": "2.50"}
    msgs = _messages(spark, [json.dumps(ev), json.dumps([ev, 3, ev]), "[]", "junk", None, '{"a": 1'])
    out = messages.relay_messages(msgs).orderBy("offset").collect()
    assert [r.offset for r in out] == [0, 1]
    assert json.loads(out[0].value) == [ev] and json.loads(out[1].value) == [ev, ev]


def test_publish_round_trip(spark, sf001):
    pub = tr.publish_sale_events(spark, sf001)
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    assert pub.count() == sales.count()
    back = messages.decode_sale_events(
        pub.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                   F.lit("sales_info").alias("topic"), F.lit(0).alias("partition"),
                   F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    )
    cols = ["id", "customer_id", "product_name", "quantity", "state", "city", "branch", "timestamp", "date",
            "time", "month", "year", "shopping_experience", "payment_method", "total_amount"]
    assert back.select(*cols).exceptAll(sales.select(*cols)).count() == 0
    assert sales.select(*cols).exceptAll(back.select(*cols)).count() == 0
    sample = json.loads(pub.where("value LIKE '%total_amount%'").first().value)
    assert "product_id" not in sample and isinstance(sample["total_amount"], (str, type(None)))


def test_topic_reports_run(spark, sf001):
    for name in ("explode_relayed_events", "complete_sale_events", "combined_sales_history",
                 "split_analysis_messages", "current_location_totals", "current_results",
                 "late_event_counts", "publish_sentiment_events", "relay_sale_events"):
        df = getattr(tr, name)(spark, sf001)
        assert df.count() > 0, name
    hist = tr.combined_sales_history(spark, sf001)
    n_sales = spark.read.parquet(f"{sf001}/purchases.parquet").count()
    assert hist.count() == n_sales + tr.decode_sale_events(spark, sf001).count()


def test_intake_job_is_rerun_safe(spark, sf001):
    import os
    import tempfile

    from shopflow.sources.committed import read_committed
    from shopflow.sources.topics import read_published

    root = tempfile.mkdtemp(prefix="intake-")
    sales_path, ledger, quarantine, topics = (os.path.join(root, n) for n in ("sales", "ledger", "quarantine", "topics"))
    ir.store_sales(spark, spark.read.parquet(f"{sf001}/purchases.parquet"), sales_path)
    subs = spark.read.parquet(f"{sf001}/submissions.parquet")
    catalog = spark.read.parquet(f"{sf001}/product_catalog.parquet")
    before = read_committed(spark, sales_path).count()
    ir.run_sale_intake(spark, subs, catalog, sales_path, ledger, quarantine, topics)
    accepted = ir.validate_submissions(spark, sf001).where("accepted").count()
    rejected = ir.validate_submissions(spark, sf001).where("NOT accepted").count()
    after = read_committed(spark, sales_path)
    assert after.count() == before + accepted
    assert after.select("id").distinct().count() == after.count()
    assert read_committed(spark, quarantine).count() == rejected
    assert read_published(spark, topics, "sales_info").count() == accepted
    ir.run_sale_intake(spark, subs, catalog, sales_path, ledger, quarantine, topics)
    assert read_committed(spark, sales_path).count() == before + accepted
    assert read_published(spark, topics, "sales_info").count() == accepted


def test_publishers_write_topics(spark, sf001):
    import os
    import tempfile

    from shopflow.sources.topics import read_published

    target = os.path.join(tempfile.mkdtemp(prefix="pub-"), "bus")
    labels = spark.read.parquet(f"{sf001}/sentiment_labels.parquet")
    tr.publish_sentiment(labels, target)
    out = read_published(spark, target, "sentiment_data")
    assert out.count() == labels.count() and out.where("key IS NOT NULL").count() == 0
    sample = json.loads(out.first().value)
    assert set(sample) == {"state", "branch", "product_name", "text", "sentiment_result"}
    tr.publish_sales(spark.read.parquet(f"{sf001}/purchases.parquet"), target)
    assert read_published(spark, target, "sales_info").count() == spark.read.parquet(f"{sf001}/purchases.parquet").count()


def test_current_results_agree_with_location_totals(spark, sf001):
    cur = tr.current_results(spark, sf001).where("analysis = 'total_sales_per_location'")
    totals = tr.current_location_totals(spark, sf001)
    assert cur.count() == totals.count() > 0
    parsed = cur.select(F.from_json("row", "state string, city string, branch string, total_quantity bigint, "
                                           "total_sales decimal(20,2)").alias("r")).select("r.*")
    assert parsed.exceptAll(totals).count() == 0
    assert set(r.analysis for r in tr.current_results(spark, sf001).select("analysis").distinct().collect()) <= {
        "total_sales_per_location", "top_products_by_revenue", "customer_purchase_trends",
        "payment_method_distribution", "avg_customer_spending", "top_selling_products"}


def test_only_whole_json_values_give_events(spark):
    from shopflow.functions.events import json_elements

    # Broken values, made up for the test.
    texts = {
        '{"id": 1}': 1, '[{"id": 1}, {"id": 2}]': 2, '[]': 0, '[{"id": 1}, "{\\"id\\": 2}", 3]': 1,
        '{"id": 1} junk': None, '{"id": 1}{"id": 2}': None, '[{"id": 1}] junk': None, "{'id': 1}": None,
        '{"id": 1}, {"id": 2}': None, '{"id": ': None, "text": None, "": None,
        '{"id":1}] junk': None, '{"id":1}]': None, '[{"id":1}]] x': None, '[{"id":1}] junk]': None, '{"id":1}} junk': None,
        '{"id":1},"end":"1"} junk': None, '[{"id":1},]': None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select("value", json_elements(F.col("value")).alias("e"))
    assert {r.value: None if r.e is None else sum(e is not None for e in r.e) for r in rows.collect()} == texts


def test_events_keep_their_place_among_odd_elements(spark):
    from shopflow.functions.events import explode_events

    # Events, broken and odd values, made up for the test.
    texts = {
        1: '[null, {"id": 1, "state": "A"}, "{\\"id\\": 9}", [{"id": 9}], 5, {}, {"id": "x", "state": {"a": 1.5}}]',
        2: ' \n{"id": " 2\u3000", "quantity": "1e1"} \n', 3: '[]', 4: None, 5: '[{"id": 9}', 6: '"{}"', 7: '{"id": 7, "id": 8}',
    }
    rows = explode_events(spark.createDataFrame(list(texts.items()), "n int, value string"), keep=("n",))
    assert {(r.n, r.position, r.id, r.state, r.quantity) for r in rows.collect()} == {
        (1, 1, 1, "A", None), (1, 5, None, None, None), (1, 6, None, '{"a":1.5}', None), (2, 0, 2, None, None), (7, 0, 8, None, None)}


def test_long_runs_of_spaces_are_trimmed_in_linear_time(spark):
    import time

    from shopflow.functions.parsing import is_blank, strip_spaces

    text = "a" + " " * 200_000 + "b"
    frame = spark.createDataFrame([(f"  {text} 　",)], "t string")
    start = time.perf_counter()
    assert frame.select(strip_spaces(F.col("t")), is_blank(F.col("t"))).first()[:] == (text, False)
    assert time.perf_counter() - start < 10
