"""Sale intake: validate raw form posts, resolve product ids, type and enrich sales.

Every rule is a built-in column expression, so a whole batch of posts is validated in
one pass with no Python per row. The catalogue lookup is an equi-join on the exact
name; Spark broadcasts the catalogue when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.calendar import calendar_columns
from shopflow.functions.parsing import is_blank, parse_int, parse_money
from shopflow.operators.keys import assign_keys, with_max
from shopflow.schemas import FORM_FIELDS, SALES_COLUMNS

REJECT_REASONS = ("missing_field", "bad_quantity", "bad_amount", "unknown_product")


def distinct_posts(submissions: DataFrame) -> DataFrame:
    """Drop retried posts. Rows sharing a submission_id are exact copies, so the id suffices."""
    return submissions.dropDuplicates(["submission_id"])


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """One row per exact product name with its lowest catalogue id."""
    return catalog.groupBy("product_name").agg(F.min("product_id").alias("product_id"))


def lookup_product(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``product_id``: the lowest catalogue id whose name equals the post's exactly."""
    return posts.join(catalog_ids(catalog), "product_name", "left")


def cast_posts(posts: DataFrame) -> DataFrame:
    """Typed quantity and amount; null where the text cannot be read."""
    return posts.select(
        "submission_id",
        "received_at",
        parse_int(F.col("quantity")).alias("quantity"),
        parse_money(F.col("total_amount")).alias("total_amount"),
    )


def validate(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Posts with ``product_id``, typed ``qty``/``amount`` and the first failed rule, if any."""
    looked = lookup_product(posts, catalog)
    qty = parse_int(F.col("quantity"))
    amount = parse_money(F.col("total_amount"))
    missing = F.lit(False)
    for name in FORM_FIELDS:
        missing = missing | is_blank(F.col(name))
    reason = (
        F.when(missing, "missing_field")
        .when(qty.isNull() | (qty == 0), "bad_quantity")
        .when(amount.isNull(), "bad_amount")
        .when(F.col("product_id").isNull(), "unknown_product")
    )
    return looked.select(
        *posts.columns,
        "product_id",
        qty.alias("qty"),
        amount.alias("amount"),
        reason.alias("reject_reason"),
    )


def unknown_products(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Posts with a non-empty product name that is not in the catalogue."""
    named = posts.where(F.col("product_name").isNotNull() & (F.length("product_name") > 0))
    names = catalog.select("product_name").distinct()
    return named.join(names, "product_name", "left_anti").select("submission_id", "product_name")


def assign_sale_ids(accepted: DataFrame, sales: DataFrame) -> DataFrame:
    """Give each accepted post an ``id`` above every existing sale id, unique per post."""
    based = with_max(accepted, sales, "id", "_max_id")
    return assign_keys(based, "id", ["submission_id"], base=F.col("_max_id")).drop("_max_id")


def enrich(accepted_with_ids: DataFrame) -> DataFrame:
    """Sales rows from accepted posts: sale time is the receipt time, calendar fields in UTC."""
    ts = F.col("received_at")
    cal = calendar_columns(ts)
    return accepted_with_ids.select(
        "submission_id",
        "id",
        "customer_id",
        "product_id",
        "product_name",
        F.col("qty").alias("quantity"),
        "state",
        "city",
        "branch",
        ts.alias("timestamp"),
        cal["date"].alias("date"),
        cal["time"].alias("time"),
        cal["month"].alias("month"),
        cal["year"].alias("year"),
        "shopping_experience",
        "payment_method",
        F.col("amount").alias("total_amount"),
    )


def intake(submissions: DataFrame, catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Accepted posts as new sales rows with ``submission_id``, new ``id`` and product id."""
    checked = validate(distinct_posts(submissions), catalog)
    accepted = checked.where(F.col("reject_reason").isNull())
    return enrich(assign_sale_ids(accepted, sales))


def calendar_mismatches(sales: DataFrame) -> DataFrame:
    """Sales whose stored date, time, month or year differ from those of their timestamp."""
    ts = F.col("timestamp")
    cal = calendar_columns(ts)
    differs = F.lit(False)
    for name, expected in cal.items():
        differs = differs | ~F.col(name).eqNullSafe(expected)
    return sales.where(ts.isNotNull() & differs).select(
        "id",
        "timestamp",
        cal["date"].alias("expected_date"),
        cal["time"].alias("expected_time"),
        cal["month"].alias("expected_month"),
        cal["year"].alias("expected_year"),
    )


def accumulate(history: DataFrame, new: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates and filling missing columns with nulls."""
    return history.unionByName(new, allowMissingColumns=True)


def sales_columns(df: DataFrame) -> DataFrame:
    """The sixteen stored sales columns, in table order."""
    return df.select(*SALES_COLUMNS)
