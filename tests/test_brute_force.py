"""Queries without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from shopflow.plans import intake_reports as ir
from shopflow.plans import sentiment_reports as sr
from shopflow.plans import topic_reports as tr
from shopflow.plans import warehouse_reports as wr

from .conftest import assert_same_rows, canon, spark_rows

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
SPACE = " \t\n\r\x0b\x0c                　"


def _table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    text = str(v).strip(SPACE)
    if not INT_RE.match(text):
        return None
    n = int(text)
    return n if -(2**31) <= n < 2**31 else None


def _bigint(v):
    if isinstance(v, bool) or v is None:
        return None
    text = str(v).strip(SPACE)
    return int(text) if INT_RE.match(text) and -(2**63) <= int(text) < 2**63 else None


def _money(text, strict=True):
    if text is None:
        return None
    text = str(text).strip(SPACE)
    if strict and not DEC_RE.match(text):
        return None
    try:
        d = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    except (decimal.InvalidOperation, ValueError):
        return None
    return d if abs(d) < decimal.Decimal("100000000") else None


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _events(tables_dir, topic="sales_info"):
    for m in _table(tables_dir, "topic_messages"):
        if m["topic"] != topic or m["value"] is None:
            continue
        try:
            doc = json.loads(m["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        items = [(0, doc)] if isinstance(doc, dict) else list(enumerate(doc)) if isinstance(doc, list) else []
        for pos, e in items:
            if isinstance(e, dict):
                yield m, pos, e


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_decode_sale_events(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    expected = []
    for m, pos, e in _events(sf001):
        date = e.get("date")
        try:
            date = dt.date.fromisoformat(date) if isinstance(date, str) else None
        except ValueError:
            date = None
        amount = e.get("total_amount")
        strs = {k: (e.get(k) if isinstance(e.get(k), str) or e.get(k) is None else json.dumps(e.get(k)))
                for k in ("product_name", "state", "city", "branch", "time", "shopping_experience", "payment_method")}
        row = (m["partition"], m["offset"], pos, None if m["key"] is None else m["key"].decode("utf-8", "replace"),
               _bigint(e.get("id")),
               _int(e.get("customer_id")), strs["product_name"], _int(e.get("quantity")), strs["state"], strs["city"],
               strs["branch"], _ts(e.get("timestamp")), date, strs["time"], _int(e.get("month")), _int(e.get("year")),
               strs["shopping_experience"], strs["payment_method"],
               None if amount is None or isinstance(amount, bool) else _money(amount, strict=False))
        expected.append(tuple(canon(v) for v in row))
    assert_same_rows(spark_rows(tr.decode_sale_events(spark, sf001)), expected)


def test_late_event_counts(spark, sf001):
    counts = {}
    for m, _, e in _events(sf001):
        ts = _ts(e.get("timestamp"))
        if ts is None:
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        msg = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        c = counts.setdefault(hour, [0, 0])
        c[0] += 1
        c[1] += int(msg - ts > dt.timedelta(minutes=1))
    expected = [(h, a, b) for h, (a, b) in counts.items()]
    assert_same_rows(spark_rows(tr.late_event_counts(spark, sf001)), expected)


def test_cast_submissions(spark, sf001):
    seen = {}
    for r in _table(sf001, "submissions"):
        seen[r["submission_id"]] = r
    expected = [
        (sid, r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None), _int(r["quantity"]),
         canon(_money(r["total_amount"])))
        for sid, r in seen.items()
    ]
    assert_same_rows(spark_rows(ir.cast_submissions(spark, sf001)), expected)


def test_sentence_split(spark, sf001):
    expected = []
    for r in _table(sf001, "purchases"):
        pieces = [p.strip(SPACE) for p in re.split(r"[.!?]", r["shopping_experience"] or "")]
        for i, p in enumerate([p for p in pieces if p]):
            expected.append((r["id"], i, p))
    got = [r[:3] for r in spark_rows(sr.sentence_sentiment(spark, sf001))]
    assert_same_rows(got, expected)


def _fold_changes(dim_rows, change_rows, dim, master, value):
    """The change rules applied one change at a time, as the feed describes them."""
    state = {}
    for r in dim_rows:
        m = r[master]
        if m is None:
            continue
        s = state.setdefault(m, {"active": set(), "latest": None})
        if r["is_active"] is True:
            s["active"].add(r[value])
        if r["effective_date"] is not None and (s["latest"] is None or r["effective_date"] > s["latest"]):
            s["latest"] = r["effective_date"]
    uniq = {c["sequence"]: c for c in change_rows if c["dimension"] == dim}
    kept = []
    for c in sorted(uniq.values(), key=lambda c: (c["master_id"], c["change_time"], c["sequence"])):
        if c["value"] is None or not c["value"].strip(SPACE):
            continue
        s = state.setdefault(c["master_id"], {"active": set(), "latest": None})
        if c["value"] in s["active"] or (s["latest"] is not None and c["change_time"] <= s["latest"]):
            continue
        kept.append((dim, c["master_id"], c["value"], c["change_time"].astimezone(dt.timezone.utc).replace(tzinfo=None), c["sequence"]))
        s["active"], s["latest"] = {c["value"]}, c["change_time"]
    return kept


def test_effective_dimension_changes(spark, sf001):
    changes = _table(sf001, "dimension_changes")
    expected = _fold_changes(_table(sf001, "branch_dim"), changes, "branch_dim", "master_branch_id", "branch_name")
    expected += _fold_changes(_table(sf001, "product_dim"), changes, "product_dim", "master_product_id", "product_name")
    assert expected
    assert_same_rows(spark_rows(wr.effective_dimension_changes(spark, sf001)), [tuple(canon(v) for v in r) for r in expected])


def test_effective_dimension_changes_on_odd_rows(spark, odd_dir):
    changes = _table(odd_dir, "dimension_changes")
    expected = _fold_changes(_table(odd_dir, "branch_dim"), changes, "branch_dim", "master_branch_id", "branch_name")
    expected += _fold_changes(_table(odd_dir, "product_dim"), changes, "product_dim", "master_product_id", "product_name")
    assert_same_rows(spark_rows(wr.effective_dimension_changes(spark, odd_dir)), [tuple(canon(v) for v in r) for r in expected])


@pytest.mark.parametrize("table,key,value,master,query", [
    ("branch_dim", "branch_id", "branch_name", "master_branch_id", "apply_dimension_changes"),
    ("product_dim", "product_id", "product_name", "master_product_id", "product_dimension_changes"),
])
def test_apply_dimension_changes(spark, sf001, table, key, value, master, query):
    dim = _table(sf001, table)
    kept = _fold_changes(dim, _table(sf001, "dimension_changes"), table, master, value)
    out = [r.asDict() for r in getattr(wr, query)(spark, sf001).collect()]
    by_key = {r[key]: r for r in out}
    top = max(r[key] for r in dim)
    first = {}
    for _, m, _, t, _ in kept:
        first.setdefault(m, t)
    for r in dim:
        o = by_key[r[key]]
        if r["is_active"] is True and r[master] in first:
            assert o["is_active"] is False and o["expiry_date"] == first[r[master]]
        else:
            assert o["is_active"] == r["is_active"] and o[value] == r[value]
    added = sorted((r for r in out if r[key] > top), key=lambda r: (r[master], r["effective_date"], r[key]))
    assert [(r[master], r[value], r["effective_date"]) for r in added] == [
        (m, v, t) for _, m, v, t, _ in sorted(kept, key=lambda k: (k[1], k[3], k[4]))]
    for m in {k[1] for k in kept}:
        active = [r for r in out if r[master] == m and r["is_active"]]
        assert len(active) == 1 and active[0]["expiry_date"] is None
    assert math.isclose(len(out), len(dim) + len(kept))


def _blank(v):
    return v is None or not str(v).strip(SPACE)


DIMS = (
    ("product_dim", "product_id", "product_name", "master_product_id", "product_name", "product_id"),
    ("state_dim", "state_id", "state_name", "master_state_id", "state", "state_id"),
    ("city_dim", "city_id", "city_name", "master_branch_id", "city", "city_id"),
    ("branch_dim", "branch_id", "branch_name", "master_branch_id", "branch", "branch_id"),
    ("shopping_dim", "experience_id", "shopping_experience", "master_shopping_id", "shopping_experience", "shopping_experience"),
    ("payment_method_dim", "payment_id", "payment_method", "master_payment_id", "payment_method", "payment_method"),
)


def _resolver(rows, key, value, master, follow, any_master=False):
    """value -> key by the load rules, or None when the value needs a new member.

    With ``any_master``, a branch name is also known while any master that had it is live.
    """
    by_value = {}
    for r in rows:
        by_value.setdefault(r[value], []).append(r)
    active_of_master = {}
    for r in rows:
        if r["is_active"] is True and r[master] is not None:
            active_of_master[r[master]] = max(active_of_master.get(r[master], r[key]), r[key])
    earliest = dt.datetime.min.replace(tzinfo=dt.timezone.utc)

    def resolve(v):
        cands = by_value.get(v, [])
        if not cands:
            return None
        act = [r[key] for r in cands if r["is_active"] is True]
        if not follow:
            return max(act) if act else max(r[key] for r in cands)
        if act:
            return max(act)
        latest = max(cands, key=lambda r: (r["effective_date"] or earliest, r[key]))
        succ = active_of_master.get(latest[master])
        if succ is not None or not any_master:
            return succ
        live = [active_of_master[r[master]] for r in cands if r[master] in active_of_master]
        return max(live) if live else None

    return resolve


def _loadable(r):
    return (all(not _blank(r[c]) for c in ("product_name", "state", "city", "branch", "shopping_experience", "payment_method"))
            and r["quantity"] not in (None, 0) and r["total_amount"] is not None)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_star_schema_load_and_extension(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    sales = [r for r in _table(sf001, "purchases") if _loadable(r)]
    facts = {r.id: r for r in wr.star_schema_load(spark, sf001).collect()}
    ext = wr.extend_dimensions(spark, sf001).collect()
    assert set(facts) == {r["id"] for r in sales}
    for table, key, value, master, col, fact_col in DIMS:
        rows = _table(sf001, table)
        resolve = _resolver(rows, key, value, master, table == "branch_dim")
        top = max(r[key] for r in rows)
        unseen = {}
        for r in sales:
            k = resolve(r[col])
            got = getattr(facts[r["id"]], fact_col)
            if k is None:
                assert got > top
                assert unseen.setdefault(r[col], got) == got
            else:
                assert got == k, (table, r[col], got, k)
        first_seen = {}
        for r in sales:
            if r[col] in unseen and r["timestamp"] is not None:
                t = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
                first_seen[r[col]] = min(first_seen.get(r[col], t), t)
        mine = {e.value: e for e in ext if e.dimension == table}
        unheld = _resolver(rows, key, value, master, table == "branch_dim", any_master=True)
        assert set(mine) == {v for v in unseen if unheld(v) is None}, table
        for v, e in mine.items():
            assert e.new_key == e.master_id > top and e.is_active is True
            assert table == "branch_dim" or e.new_key == unseen[v]
            assert e.effective_date == first_seen.get(v)
        assert len({e.new_key for e in mine.values()}) == len(mine)


def test_split_analysis_and_present_values(spark, sf001):
    rows, latest = [], {}
    for m in _table(sf001, "topic_messages"):
        if m["topic"] != "aggregated_analysis_data" or m["key"] is None or m["value"] is None:
            continue
        if m["key"].decode("utf-8", "replace") != "total_sales_per_location":
            continue
        try:
            doc = json.loads(m["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        strs = [doc.get(k) if isinstance(doc.get(k), str) or doc.get(k) is None else json.dumps(doc.get(k))
                for k in ("state", "city", "branch")]
        q = doc.get("total_quantity")
        q = None if isinstance(q, bool) or q is None else (int(str(q)) if INT_RE.match(str(q).strip()) else None)
        s = doc.get("total_sales")
        s = None if s is None or isinstance(s, bool) else _money(s, strict=False)
        rows.append((m["partition"], m["offset"], *strs, q, canon(s)))
        order = (m["timestamp"], m["partition"], m["offset"])
        if tuple(strs) not in latest or order > latest[tuple(strs)][0]:
            latest[tuple(strs)] = (order, q, canon(s))
    assert_same_rows(spark_rows(tr.split_analysis_messages(spark, sf001)), rows)
    assert_same_rows(spark_rows(tr.current_location_totals(spark, sf001)),
                     [(*k, q, s) for k, (_, q, s) in latest.items()])


def test_explode_relayed_events(spark, sf001):
    expected = []
    for m, pos, e in _events(sf001, topic="processed_sales_info"):
        expected.append((m["partition"], m["offset"], pos))
    got = [r[:3] for r in spark_rows(tr.explode_relayed_events(spark, sf001))]
    assert_same_rows(got, expected)


def test_sale_intake(spark, sf001):
    catalog = {}
    for r in _table(sf001, "product_catalog"):
        catalog[r["product_name"]] = min(catalog.get(r["product_name"], r["product_id"]), r["product_id"])
    posts = {r["submission_id"]: r for r in _table(sf001, "submissions")}
    fields = ("product_name", "quantity", "state", "city", "branch", "shopping_experience", "payment_method", "total_amount")
    expected = {}
    for sid, r in posts.items():
        q, a = _int(r["quantity"]), _money(r["total_amount"])
        if any(_blank(r[f]) for f in fields) or q in (None, 0) or a is None or r["product_name"] not in catalog:
            continue
        ts = r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        time = ts.strftime("%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        expected[sid] = (r["customer_id"], catalog[r["product_name"]], r["product_name"], q, r["state"], r["city"],
                         r["branch"], ts, ts.date(), time, ts.month, ts.year, r["shopping_experience"],
                         r["payment_method"], canon(a))
    got = spark_rows(ir.sale_intake(spark, sf001))
    top = max(r["id"] for r in _table(sf001, "purchases"))
    assert sorted(r[0] for r in got) == sorted(expected)
    assert len({r[1] for r in got}) == len(got) and min(r[1] for r in got) > top
    for r in got:
        assert r[2:] == expected[r[0]], r
