"""Streams equal batch over several micro-batches and restarts; late data; relay; star load."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from shopflow.operators import sales as ops
from shopflow.operators.messages import complete_sale_events, relay_messages
from shopflow.plans import stream_reports as sr
from shopflow.schemas import TOPIC_SCHEMA
from shopflow.sources.topics import read_published, stream_records
from shopflow.streaming import live
from shopflow.streaming.relay import start_relay

ONCE = {"availableNow": True}


def _split_topic(spark, tables_dir, folder, parts=4):
    """Copy the bus dump into ``parts`` files by offset range, as successive arrivals."""
    msgs = spark.read.parquet(f"{tables_dir}/topic_messages.parquet")
    top = msgs.agg(F.max("offset")).first()[0] + 1
    step = top // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        msgs.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return msgs, paths


def _arrive(paths, inbox, upto):
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{os.path.basename(p)}-{f}")):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))


def test_analyses_survive_restarts(spark, sf001):
    root = tempfile.mkdtemp(prefix="live-")
    msgs, paths = _split_topic(spark, sf001, os.path.join(root, "split"))
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    work = os.path.join(root, "work")
    for upto in (1, 3, 4):
        _arrive(paths, inbox, upto)
        stream = stream_records(spark, inbox, max_files_per_trigger=1)
        live.run_to_end(live.start_live_analysis(stream, work, os.path.join(work, "topics"), ONCE))
    events = complete_sale_events(msgs)
    for name, (agg, _) in live.ANALYSES.items():
        got = live.read_result(spark, work, name)
        want = agg(events)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
    published = read_published(spark, os.path.join(work, "topics"), "aggregated_analysis_data")
    last = published.where(F.col("key") == "total_sales_per_location").agg(F.max("batch")).first()[0]
    snap = published.where((F.col("key") == "total_sales_per_location") & (F.col("batch") == last))
    assert snap.count() == ops.location_totals(events).count()
    row = json.loads(snap.first().value)
    assert row["key"] == "total_sales_per_location" and "total_sales" in row


def _late_messages(spark, folder, batches):
    """Made-up sale events, one file per micro-batch, with the given event hours."""
    n = 0
    for b, hours in enumerate(batches):
        rows = []
        for h in hours:
            ev = {"customer_id": 1, "product_name": "Pen", "quantity": 1, "state": "S", "city": "C",
                  "branch": "B", "timestamp": f"2025-01-06T{h}:00", "date": "2025-01-06", "time": f"{h}:00",
                  "month": 1, "year": 2025, "shopping_experience": "ok", "payment_method": "Cash",
                  "total_amount": "1.00"}
            rows.append((b"1", json.dumps(ev).encode(), "sales_info", 0, n, dt.datetime(2025, 1, 6, 16), 0))
            n += 1
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{b}"))


def test_late_data_by_output_mode(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(root, "src")
    _late_messages(spark, src, [["10:00"], ["13:00", "13:00"], ["15:00"], ["10:30"]])
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    paths = [os.path.join(src, f"b{i}") for i in range(4)]
    work = os.path.join(root, "work")
    out, ck = os.path.join(root, "append"), os.path.join(root, "append_ck")
    for upto in range(1, 5):
        _arrive(paths, inbox, upto)
        live.run_to_end(live.start_live_analysis(stream_records(spark, inbox), work, None, ONCE, names=["customer_purchase_trends"]))
        live.run_to_end([live.start_hourly_append(stream_records(spark, inbox), out, ck, ONCE)])
    complete = {r.window.start.hour: r.total_quantity for r in live.read_result(spark, work, "customer_purchase_trends").collect()}
    assert complete == {10: 2, 13: 2, 15: 1}
    appended = {r.window.start.hour: r.total_quantity for r in spark.read.parquet(out).collect()}
    assert appended == {10: 1, 13: 2}


def test_relay_restart_neither_skips_nor_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="relay-")
    msgs, paths = _split_topic(spark, sf001, os.path.join(root, "split"), parts=3)
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    for upto in (1, 2, 3, 3):
        _arrive(paths, inbox, upto)
        live.run_to_end([start_relay(stream_records(spark, inbox, 1), out, ck, ONCE)])
    got = spark.read.parquet(out).select("partition", "offset", "key", "value")
    want = relay_messages(msgs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_star_load_matches_first_copies(spark, sf001):
    facts = sr.stream_star_load(spark, sf001)
    assert facts.select("id").distinct().count() == facts.count() > 0
    for col in ("product_id", "state_id", "city_id", "branch_id", "shopping_experience", "payment_method"):
        assert facts.where(F.col(col).isNull()).count() == 0


def test_stream_star_load_restarts_equal_batch(spark, sf001):
    from shopflow.operators import warehouse as wops
    from shopflow.operators.messages import decode_sale_events
    from shopflow.plans.warehouse_reports import create_tables, read_dimensions, read_facts
    from shopflow.streaming.star_load import first_copy_per_id, start_star_load

    root = tempfile.mkdtemp(prefix="star-stream-")
    msgs, paths = _split_topic(spark, sf001, os.path.join(root, "split"), parts=3)
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    wh = os.path.join(root, "wh")
    dims = read_dimensions(spark, sf001)
    create_tables(spark, wh, seed=dims)
    for upto in (1, 2, 3, 3):
        _arrive(paths, inbox, upto)
        live.run_to_end([start_star_load(stream_records(spark, inbox, 1), wh, os.path.join(root, "ck"), ONCE)])
    got = read_facts(spark, wh)
    firsts = first_copy_per_id(decode_sale_events(msgs))
    want = wops.star_facts(firsts, dims)
    cols = ["id", "quantity", "total_amount", "timestamp"]
    assert got.count() == got.select("id").distinct().count() == want.count()
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    # Keys of values already in the dimensions agree with the batch load.
    known = dims["product_dim"].agg({"product_id": "max"}).first()[0]
    g = got.where(F.col("product_id") <= known).select("id", "product_id")
    w = want.where(F.col("product_id") <= known).select("id", "product_id")
    assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0
