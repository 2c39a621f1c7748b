"""Sales analyses over complete sale events.

Every function takes a DataFrame with the event columns and works the same on a batch
table and on a streaming DataFrame (sorting excepted, which streams allow only in
complete mode). Aggregations are plain ``groupBy``/``agg`` so Spark combines partial sums
map-side before the shuffle: a hot product or branch costs one partial row per task,
not one row per sale.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import sale_date
from shopflow.functions.parsing import rounded_ratio
from shopflow.schemas import EVENT_FIELDS, MONEY_RATIO, MONEY_SUM

LOCATION = ("state", "city", "branch")


def complete_events(events: DataFrame) -> DataFrame:
    """Keep events whose fourteen fields are all present; blank strings count as present.

    Written as ``IS NOT NULL`` conjuncts (not ``dropna``) so that the checks reach the
    Parquet scan as pushed filters and can skip row groups by their null counts.
    """
    present = F.lit(True)
    for name in EVENT_FIELDS:
        present = present & F.col(name).isNotNull()
    return events.where(present)


def _units(col: str = "quantity"):
    return F.sum(F.col(col).cast("bigint"))


def _revenue(col: str = "total_amount"):
    return F.sum(col).cast(MONEY_SUM)


def location_totals(events: DataFrame) -> DataFrame:
    """Units and revenue per (state, city, branch)."""
    return events.groupBy(*LOCATION).agg(
        _units().alias("total_quantity"), _revenue().alias("total_sales")
    )


def product_revenue(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue per product, highest first with ties by name, and no limit."""
    out = events.groupBy("product_name").agg(_revenue().alias("total_revenue"))
    return rank_by_measure(out, "total_revenue", ("product_name",)) if ordered else out


def hourly_trends(events: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Revenue and units per one-hour tumbling event-time bucket ``[start, end)``."""
    return events.groupBy(F.window(ts, "1 hour").alias("window")).agg(
        _revenue().alias("total_revenue"), _units().alias("total_quantity")
    )


def payment_revenue(events: DataFrame) -> DataFrame:
    """Revenue (not a count) per payment method."""
    return events.groupBy("payment_method").agg(_revenue().alias("total_revenue"))


def spend_per_unit(events: DataFrame, keys=LOCATION) -> DataFrame:
    """Revenue per unit: the ratio of the two sums, rounded half up to cents, per group."""
    return events.groupBy(*keys).agg(
        rounded_ratio(F.sum("total_amount"), _units())
        .cast(MONEY_RATIO)
        .alias("avg_spending_per_item")
    )


def location_product_units(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Units per (location, product), ranked globally by units with no per-location limit."""
    keys = (*LOCATION, "product_name")
    out = events.groupBy(*keys).agg(_units().alias("total_sold"))
    return rank_by_measure(out, "total_sold", keys) if ordered else out


def rank_by_measure(df: DataFrame, measure: str, keys) -> DataFrame:
    """Sort by ``measure`` descending, ties by the keys ascending with nulls last."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(k) for k in keys])


def state_revenue(events: DataFrame) -> DataFrame:
    """Revenue per state, the roll-up of the location totals."""
    return events.groupBy("state").agg(_revenue().alias("total_sales"))


def state_units(events: DataFrame) -> DataFrame:
    """Units per state, the roll-up of the location totals."""
    return events.groupBy("state").agg(_units().alias("total_quantity"))


def product_units(events: DataFrame) -> DataFrame:
    """Units per product across all locations."""
    return events.groupBy("product_name").agg(_units().alias("total_sold"))


def payment_share(events: DataFrame) -> DataFrame:
    """Each payment method's revenue and share of all revenue (null when the total is 0).

    The grand total is summed over the per-method rows, so the sales are read once.
    """
    total = F.sum("total_revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("total_revenue"), total).cast("double")
    return payment_revenue(events).select("payment_method", "total_revenue", share.alias("share"))


def hourly_series(events: DataFrame) -> DataFrame:
    """Hourly totals as flat ``start_time``/``end_time`` columns, ordered by start."""
    return (
        hourly_trends(events)
        .select(
            F.col("window.start").alias("start_time"),
            F.col("window.end").alias("end_time"),
            "total_revenue",
            "total_quantity",
        )
        .orderBy("start_time")
    )


def daily_location_sales(events: DataFrame) -> DataFrame:
    """Sales, units and revenue per UTC sale date and location."""
    return events.groupBy(sale_date(F.col("timestamp")).alias("sale_date"), *LOCATION).agg(
        F.count(F.lit(1)).alias("sales"),
        _units().alias("total_quantity"),
        _revenue().alias("total_sales"),
    )


def top_products_per_location(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by units at each location, ranked 1..k without gaps.

    The window runs over the aggregated (location, product) rows, so a location with a
    third of all sales still contributes only one row per product to its partition.
    """
    units = location_product_units(events, ordered=False)
    w = Window.partitionBy(*LOCATION).orderBy(F.desc("total_sold"), F.asc("product_name"))
    return (
        units.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per customer: sales, units, revenue, first and last purchase time."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        _units().alias("total_quantity"),
        _revenue().alias("total_spent"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )


def distinct_customers_approx(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct customers per location from a mergeable HLL sketch (Apache DataSketches).

    Small groups stay in the sketch's exact coupon list, so their estimates are exact;
    large groups have about 1.6% relative error at ``lg_config_k=12``.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return events.groupBy(*LOCATION).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")
    )


def amount_quantiles_approx(events: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per state (Greenwald-Khanna)."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], accuracy)
    return events.groupBy("state").agg(q.alias("_q")).select(
        "state", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def latest_sale(sales: DataFrame) -> DataFrame:
    """The sale with the greatest timestamp, ties to the greatest id.

    ``max_by`` over a struct is a single partial aggregation: no sort of the table.
    """
    best = sales.where(F.col("timestamp").isNotNull()).agg(
        F.max_by(F.struct(*sales.columns), F.struct("timestamp", "id")).alias("row")
    )
    return best.where(F.col("row").isNotNull()).select("row.*")


#: The account that shops use for customers without one; what it bought says nothing about one person.
GUEST_CUSTOMER = 1


def products_bought_together(sales: DataFrame, guest: int = GUEST_CUSTOMER) -> DataFrame:
    """Pairs of products that the same customers bought, with their lift over chance.

    Each customer counts once per product, so the pairs of one customer are bounded by the
    catalogue, however often they buy. Pairs are counted on each task before the shuffle.
    """
    bought = sales.where((F.col("quantity") > 0) & (F.col("customer_id") != guest)).select("customer_id", "product_name").distinct()
    a = bought.withColumnRenamed("product_name", "product_a")
    b = bought.withColumnRenamed("product_name", "product_b")
    pairs = a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product_name").alias(f"product_{side}"), F.col("buyers").alias(f"customers_{side}")), f"product_{side}")
    everyone = bought.agg(F.countDistinct("customer_id").cast("double").alias("_all"))  # one row
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.crossJoin(everyone).select(
        "product_a", "product_b", "customers", "customers_a", "customers_b", (F.col("customers") * F.col("_all") / by_chance).alias("lift")
    )


def demand_forecast(sales: DataFrame, start: dt.datetime, days: int = 14) -> DataFrame:
    """Units of each product expected in the ``days`` from ``start``, learned from the sales before.

    History is cut into periods of that length, counted back from ``start``; the forecast is the
    mean of a product's last periods. How many is learned: the number that would have forecast the
    last period best from those before it, by absolute errors summed over all products. Quantities
    beyond those of 99.8 % of all sales count as that bound, as rare bulk orders do not recur. Never
    negative, although returns can outweigh sales.
    """
    length = days * 86_400_000_000
    begin = F.lit(start.replace(tzinfo=start.tzinfo or dt.timezone.utc)).cast("timestamp")
    age = F.unix_micros(begin) - F.unix_micros("timestamp")
    known = sales.where(F.col("timestamp") < begin).select(
        "product_name", F.floor((age - 1) / length).cast("int").alias("period"), F.col("quantity").cast("bigint").alias("quantity")
    )
    oldest, usual = known.agg(F.max("period"), F.percentile_approx("quantity", [0.001, 0.999], 10_000)).first()
    low, high = usual or (0, 0)
    # The oldest period is cut off by the start of the records, so it counts only where there are few.
    span = max(2, oldest or 0)
    sums = known.groupBy("product_name", "period").agg(
        F.sum("quantity").alias("sold"), F.sum(F.greatest(F.least("quantity", F.lit(high)), F.lit(low))).alias("units")
    )
    series = sums.groupBy("product_name").agg(
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("sold"))), F.lit(0)).alias("recent_units"),
        *[F.coalesce(F.sum(F.when(F.col("period") == p, F.col("units"))), F.lit(0)).alias(f"p{p}") for p in range(span)],
    )

    def mean(first: int, n: int) -> Column:
        total = reduce(Column.__add__, [F.col(f"p{p}") for p in range(first, first + n)])
        return F.greatest(total / F.lit(float(n)), F.lit(0.0))

    choices = range(1, span)
    errors = series.agg(*[F.sum(F.abs(mean(1, n) - F.col("p0"))) for n in choices]).first()
    best = min(choices, key=lambda n: (errors[n - 1] or 0.0, n))
    return series.select("product_name", mean(0, best).alias("units_forecast"), "recent_units")
