"""Star-schema maintenance: key lookups, new members, facts, type 2 history and audits.

Dimensions are declared once in :data:`DIMENSIONS`. Lookups are reduced to one row per
value before they meet the sales, so a value held by many versions never multiplies
fact rows. Five dimensions are small and fixed; Spark broadcasts them by measured size.
``shopping_dim`` holds free review text and grows with the sales, so nothing here
forces it to broadcast: its join shuffles on the text, and adaptive execution splits a
hot review's partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import is_blank
from shopflow.functions.text import normal_form
from shopflow.operators.keys import assign_keys
from shopflow.session import ensure_checkpoint_dir


def _earliest() -> Column:
    """A time before any effective date, so a null date sorts first."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


@dataclass(frozen=True)
class Dimension:
    """One dimension table: key, value and master columns, and where its values come from."""

    table: str
    key: str
    value: str
    master: str
    sale_column: str
    fact_column: str
    follow_renames: bool = False


# The six dimensions of the sales star schema. city_dim's master column is named
# master_branch_id in the declared schema; it holds the city's own master id.
DIMENSIONS = (
    Dimension("product_dim", "product_id", "product_name", "master_product_id", "product_name", "product_id"),
    Dimension("state_dim", "state_id", "state_name", "master_state_id", "state", "state_id"),
    Dimension("city_dim", "city_id", "city_name", "master_branch_id", "city", "city_id"),
    Dimension("branch_dim", "branch_id", "branch_name", "master_branch_id", "branch", "branch_id", True),
    Dimension("shopping_dim", "experience_id", "shopping_experience", "master_shopping_id",
              "shopping_experience", "shopping_experience"),
    Dimension("payment_method_dim", "payment_id", "payment_method", "master_payment_id",
              "payment_method", "payment_method"),
)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}


def _active(col: str = "is_active") -> Column:
    return F.col(col) == F.lit(True)


# ---------------------------------------------------------------------------------------
# Lookups


def value_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """One key per exact value: the highest active key, else the highest key."""
    return dim_df.groupBy(F.col(d.value).alias("_value")).agg(
        F.coalesce(F.max(F.when(_active(), F.col(d.key))), F.max(d.key)).alias("_key")
    )


def active_value_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Highest active key per exact value; values with no active row are absent."""
    return dim_df.where(_active()).groupBy(F.col(d.value).alias("_value")).agg(F.max(d.key).alias("_key"))


def master_active_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Highest active key per master."""
    return (
        dim_df.where(_active() & F.col(d.master).isNotNull())
        .groupBy(F.col(d.master).alias("_master"))
        .agg(F.max(d.key).alias("_successor"))
    )


def latest_master_of_value(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Per exact value: the master of its most recently effective row (ties: highest key)."""
    order = F.struct(F.coalesce(F.col("effective_date"), _earliest()), F.col(d.key))
    return dim_df.groupBy(F.col(d.value).alias("_value")).agg(
        F.max_by(F.col(d.master), order).alias("_master")
    )


def successor_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Per exact value: the active key of the master of its latest row (null if none)."""
    return latest_master_of_value(dim_df, d).join(master_active_keys(dim_df, d), "_master", "left")


def live_master_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Per exact value: the highest active key among all masters holding that value."""
    masters = dim_df.select(F.col(d.value).alias("_value"), F.col(d.master).alias("_master")).distinct()
    return (
        masters.join(master_active_keys(dim_df, d), "_master")
        .groupBy("_value")
        .agg(F.max("_successor").alias("_live"))
    )


def resolve_keys(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Per value already resolvable in the dimension: the key a fact should carry.

    Without rename following: the highest active key, else the highest key. With it
    (branches): an active row with the name, else the active row of the master of the
    most recently effective row with the name. Values not resolvable are absent and need a
    new member, also where that master is closed.
    """
    if not d.follow_renames:
        return value_keys(dim_df, d)
    active = active_value_keys(dim_df, d).withColumnRenamed("_key", "_a")
    succ = successor_keys(dim_df, d).select("_value", "_successor")
    return active.join(succ, "_value", "full").select("_value", F.coalesce("_a", "_successor").alias("_key")).where(
        F.col("_key").isNotNull()
    )


def lookup(sales: DataFrame, keys: DataFrame, sale_column: str, out: str) -> DataFrame:
    """Left-join one key per value onto the sales by exact value."""
    return sales.join(
        keys.withColumnRenamed("_value", sale_column).withColumnRenamed("_key", out), sale_column, "left"
    )


def product_key_lookup(sales: DataFrame, product_dim: DataFrame) -> DataFrame:
    d = DIMENSION_BY_TABLE["product_dim"]
    return lookup(sales.select("id", "product_name"), value_keys(product_dim, d), "product_name", "product_key").select(
        "id", "product_name", "product_key"
    )


def active_branch_lookup(sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    d = DIMENSION_BY_TABLE["branch_dim"]
    return lookup(sales.select("id", "branch"), active_value_keys(branch_dim, d), "branch", "branch_id").select(
        "id", "branch", "branch_id"
    )


def renamed_branch_resolution(sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Sales naming a retired branch name only, with the name's master and its active key."""
    d = DIMENSION_BY_TABLE["branch_dim"]
    retired = (
        branch_dim.select(F.col(d.value).alias("branch")).distinct()
        .join(active_value_keys(branch_dim, d).select(F.col("_value").alias("branch")), "branch", "left_anti")
    )
    succ = successor_keys(branch_dim, d).select(
        F.col("_value").alias("branch"),
        F.col("_master").alias("master_branch_id"),
        F.col("_successor").alias("resolved_branch_id"),
    )
    return sales.select("id", "branch").join(retired.join(succ, "branch"), "branch").select(
        "id", "branch", "master_branch_id", "resolved_branch_id"
    )


def sales_by_current_branch(complete_sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Units and revenue per resolved current branch row; unresolved sales in one null row."""
    d = DIMENSION_BY_TABLE["branch_dim"]
    active = active_value_keys(branch_dim, d).withColumnRenamed("_key", "_a")
    succ = successor_keys(branch_dim, d).select("_value", "_successor")
    keys = active.join(succ, "_value", "full").select(
        F.col("_value").alias("branch"), F.coalesce("_a", "_successor").alias("branch_id")
    )
    totals = (
        complete_sales.join(keys, "branch", "left")
        .groupBy("branch_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_sales"),
        )
    )
    names = branch_dim.select(F.col(d.key).alias("branch_id"), F.col(d.value).alias("branch_name"))
    return totals.join(names, "branch_id", "left").select(
        "branch_id", "branch_name", "total_quantity", "total_sales"
    )


def branch_version_at_sale(sales: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """For each timed sale, the version with its exact name valid at the sale time.

    Versions are gathered per name into one small list (the dimension is fixed-size),
    joined to the sales by name, and the valid version is
    picked inside each row: effective_date <= ts < expiry_date (null expiry is open),
    latest effective_date first, ties to the highest key.
    """
    versions = (
        branch_dim.where(F.col("effective_date").isNotNull())
        .groupBy(F.col("branch_name").alias("branch"))
        .agg(
            F.collect_list(
                F.struct(
                    F.col("effective_date").alias("f"),
                    F.col("branch_id").alias("k"),
                    F.col("expiry_date").alias("t"),
                )
            ).alias("_versions")
        )
    )
    timed = sales.where(F.col("timestamp").isNotNull()).select("id", "branch", "timestamp")
    joined = timed.join(versions, "branch", "left")
    ts = F.col("timestamp")
    valid = F.filter("_versions", lambda v: (v["f"] <= ts) & (v["t"].isNull() | (v["t"] > ts)))
    best = F.array_max(F.transform(valid, lambda v: F.struct(v["f"].alias("f"), v["k"].alias("k"))))
    return joined.select("id", "branch", "timestamp", best["k"].alias("branch_id"))


# ---------------------------------------------------------------------------------------
# Loading sales into the star schema


def loadable_sales(sales: DataFrame) -> DataFrame:
    """Sales the star load accepts: text fields present and not blank, quantity not 0,
    amount present."""
    return load_reject_reason(sales).where(F.col("reject_reason").isNull()).drop("reject_reason")


def load_reject_reason(sales: DataFrame) -> DataFrame:
    """Each sale with the first star-load rule it breaks, or null when it loads."""
    blank = F.lit(False)
    for name in ("product_name", "state", "city", "branch", "shopping_experience", "payment_method"):
        blank = blank | is_blank(F.col(name))
    reason = (
        F.when(blank, "blank_field")
        .when(F.col("quantity").isNull() | (F.col("quantity") == 0), "no_quantity")
        .when(F.col("total_amount").isNull(), "no_amount")
    )
    return sales.withColumn("reject_reason", reason)


def dimension_values(sales: DataFrame) -> DataFrame:
    """(dimension, value, first_seen) for every value the sales carry, all six dimensions.

    The six columns are stacked into one stream and aggregated once, so the partial
    aggregation on each task collapses repeated values before the shuffle.
    """
    stacked = sales.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(d.table).alias("dimension"), F.col(d.sale_column).alias("value"))
                for d in DIMENSIONS
            ])
        ).alias("v"),
        "timestamp",
    )
    return stacked.groupBy("v.dimension", "v.value").agg(F.min("timestamp").alias("first_seen"))


def resolvable_values(dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, value, key) for every value some dimension already resolves."""
    parts = [
        resolve_keys(dims[d.table], d).select(
            F.lit(d.table).alias("dimension"), F.col("_value").alias("value"), F.col("_key").alias("key")
        )
        for d in DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Largest existing key per dimension (six rows)."""
    parts = [dims[d.table].agg(F.lit(d.table).alias("dimension"), F.coalesce(F.max(d.key), F.lit(0)).cast("bigint").alias("_max")) for d in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def once_held_values(dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, value) of names that some master with an active row once held."""
    parts = [
        live_master_keys(dims[d.table], d).select(F.lit(d.table).alias("dimension"), F.col("_value").alias("value"))
        for d in DIMENSIONS
        if d.follow_renames
    ]
    return reduce(DataFrame.unionByName, parts)


def extend_dimensions(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """New members for values that no member holds or ever held: one per (dimension, value).

    A branch name counts as held while any master that had it has an active row. The load
    itself also adds a member where the name's latest master is closed (:func:`missing_members`).
    """
    known = resolvable_values(dims).select("dimension", "value").unionByName(once_held_values(dims))
    return _new_members(sales, dims, known)


def missing_members(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """New members needed to load ``sales``: one per (dimension, value) that no lookup resolves."""
    return _new_members(sales, dims, resolvable_values(dims).select("dimension", "value"))


def _new_members(sales: DataFrame, dims: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """A member for each value of ``sales`` that is not known.

    New keys continue each dimension's largest key; a new member is active, its own master,
    and effective from the first sale carrying the value.
    """
    unseen = dimension_values(loadable_sales(sales)).join(known, ["dimension", "value"], "left_anti")
    based = unseen.join(F.broadcast(max_keys(dims)), "dimension")
    keyed = assign_keys(based, "new_key", ["value"], base=F.col("_max"), group_cols=["dimension"])
    return keyed.select(
        "dimension",
        "value",
        "new_key",
        F.col("new_key").alias("master_id"),
        F.lit(True).alias("is_active"),
        F.col("first_seen").alias("effective_date"),
    )


def new_member_rows(extension: DataFrame, d: Dimension, dim_schema: T.StructType) -> DataFrame:
    """Rows to append to one dimension for its new members, in the dimension's columns."""
    ext = extension.where(F.col("dimension") == d.table)
    values = {
        d.key: F.col("new_key"),
        d.value: F.col("value"),
        d.master: F.col("master_id"),
        "is_active": F.lit(True),
        "effective_date": F.col("effective_date"),
        "expiry_date": F.lit(None).cast("timestamp"),
        "timestamp": F.col("effective_date"),
    }
    return ext.select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dim_schema.fields
    ])


def key_tables(dims: dict[str, DataFrame], extension: DataFrame) -> dict[str, DataFrame]:
    """Per dimension: exact value -> key, for stored members and the new ones."""
    out = {}
    for d in DIMENSIONS:
        new = extension.where(F.col("dimension") == d.table).select(
            F.col("value").alias("_value"), F.col("new_key").alias("_key")
        )
        out[d.table] = resolve_keys(dims[d.table], d).unionByName(new)
    return out


def star_facts(sales: DataFrame, dims: dict[str, DataFrame], extension: DataFrame | None = None) -> DataFrame:
    """One fact per loadable sale with the six surrogate keys resolved.

    ``extension`` holds the new members for values the dimensions cannot resolve; when
    omitted it is computed from the same sales and checkpointed once, because all six
    lookups read it. Adaptive execution broadcasts a lookup only when its measured bytes
    allow; the review-text lookup, which grows with the sales, shuffle-joins when large.
    """
    loadable = loadable_sales(sales)
    if extension is None:
        ensure_checkpoint_dir(sales.sparkSession)
        extension = missing_members(sales, dims).checkpoint(eager=True)
    facts = loadable.select(
        "id", "quantity", "total_amount", "timestamp", *{d.sale_column for d in DIMENSIONS}
    )
    tables = key_tables(dims, extension)
    # Review texts first: joins that shuffle the facts after it move only their keys.
    for d in sorted(DIMENSIONS, key=_holds_reviews, reverse=True):
        keys = tables[d.table]
        renamed = keys.withColumnRenamed("_value", d.sale_column).withColumnRenamed("_key", f"_k_{d.table}")
        facts = facts.join(renamed, d.sale_column, "left")
    return facts.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("_k_product_dim").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("_k_state_dim").alias("state_id"),
        F.col("_k_city_dim").alias("city_id"),
        F.col("_k_branch_dim").alias("branch_id"),
        F.col("_k_shopping_dim").alias("shopping_experience"),
        F.col("_k_payment_method_dim").alias("payment_method"),
        F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        "timestamp",
    )


#: The values that a fact's six keys stand for, named as in their dimensions.
MEMBER_VALUES = tuple(d.value for d in DIMENSIONS)


def _holds_reviews(d: Dimension) -> bool:
    """Whether the dimension's values are review texts, by far the longest of a sale."""
    return d.table == "shopping_dim"


def with_member_values(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with the values of the members that their keys name in place of the keys; null if none.

    Review texts come last, so that no later join has to move them.
    """
    for d in sorted(DIMENSIONS, key=_holds_reviews):
        members = dims[d.table].select(F.col(d.key).alias(d.fact_column), F.col(d.value).alias(f"_{d.value}"))
        facts = facts.join(members, d.fact_column, "left").drop(d.fact_column).withColumnRenamed(f"_{d.value}", d.value)
    return facts


# ---------------------------------------------------------------------------------------
# Type 2 history


def _clean_changes(changes: DataFrame, table: str) -> DataFrame:
    return (
        changes.where((F.col("dimension") == table) & ~is_blank(F.col("value")))
        .dropDuplicates(["sequence"])
    )


def _master_state(dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Per master: its active values and latest effective date before any change."""
    return dim_df.where(F.col(d.master).isNotNull()).groupBy(F.col(d.master).alias("master_id")).agg(
        F.collect_set(F.when(_active(), F.col(d.value))).alias("_active_values"),
        F.max("effective_date").alias("_latest"),
    )


def _kept_of_tied(tied: DataFrame) -> DataFrame:
    """Fold each master's changes in order, keeping those that create a version."""
    change = F.struct("change_time", "sequence", "value")
    start = F.struct(
        F.coalesce("_active_values", F.array().cast("array<string>")).alias("active"),
        F.col("_latest").alias("latest"),
        F.array().cast("array<struct<change_time:timestamp,sequence:bigint,value:string>>").alias("kept"),
    )

    def step(state: Column, c: Column) -> Column:
        stale = F.coalesce(c["change_time"] <= state["latest"], F.lit(False))
        applied = F.struct(
            F.array(c["value"]).alias("active"), c["change_time"].alias("latest"), F.array_append(state["kept"], c).alias("kept")
        )
        return F.when(stale | F.array_contains(state["active"], c["value"]), state).otherwise(applied)

    lists = tied.groupBy("dimension", "master_id").agg(
        F.array_sort(F.collect_list(change)).alias("changes"),
        F.first("_active_values").alias("_active_values"),
        F.first("_latest").alias("_latest"),
    )
    kept = lists.select("dimension", "master_id", F.explode(F.aggregate("changes", start, step)["kept"]).alias("c"))
    return kept.select("dimension", "master_id", "c.value", "c.change_time", "c.sequence")


def effective_changes(changes: DataFrame, dim_df: DataFrame, d: Dimension) -> DataFrame:
    """Changes that create a new version of ``d``, after repeats, no-ops and stale ones.

    Spark first drops changes no later than the master's stored latest version, which
    can never apply. For a master whose remaining changes all have distinct times, the
    rule reduces to window functions: a change applies when no earlier change left the
    stored active values and its own value is not among them, or when one did and its
    value differs from the previous change's. Masters with changes sharing a time need
    the changes kept before them, so their short ordered lists are folded in one
    expression each.
    """
    state = _master_state(dim_df, d)
    cand = _clean_changes(changes, d.table).join(state, "master_id", "left").where(
        F.col("_latest").isNull() | (F.col("change_time") > F.col("_latest"))
    )
    per_master = Window.partitionBy("dimension", "master_id")
    tied = cand.withColumn(
        "_tied",
        F.max(F.count(F.lit(1)).over(Window.partitionBy("dimension", "master_id", "change_time"))).over(per_master) > 1,
    )
    ordered = per_master.orderBy("change_time", "sequence")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    in_stored = F.coalesce(F.array_contains(F.col("_active_values"), F.col("value")), F.lit(False))
    plain = tied.where(~F.col("_tied")).select(
        "*",
        F.coalesce(F.min(in_stored.cast("int")).over(before), F.lit(1)).alias("_all_before_stored"),
        F.lag("value").over(ordered).alias("_prev"),
    )
    kept_plain = plain.where(
        ((F.col("_all_before_stored") == 1) & ~in_stored)
        | ((F.col("_all_before_stored") == 0) & (F.col("value") != F.col("_prev")))
    ).select("dimension", "master_id", "value", "change_time", "sequence")
    return kept_plain.unionByName(_kept_of_tied(tied.where(F.col("_tied"))))


def apply_changes(dim_df: DataFrame, kept: DataFrame, d: Dimension) -> DataFrame:
    """The dimension after applying the kept changes as type 2 versions.

    Rows active before a master's first kept change expire at that change; each kept
    change adds a version valid until the master's next kept change; the last stays
    active. Other columns (``is_main``) come from the master's latest stored row.
    """
    # The kept changes feed two branches below; materialize them so the fold runs once.
    ensure_checkpoint_dir(kept.sparkSession)
    kept = kept.checkpoint(eager=True)
    first = kept.groupBy("master_id").agg(F.min("change_time").alias("_first_change"))
    touched = dim_df.join(first, dim_df[d.master] == first["master_id"], "left")
    expire = _active() & F.col("_first_change").isNotNull()
    updated = touched.select(*[
        (F.when(expire, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
         else F.when(expire, F.col("_first_change")).otherwise(F.col(c)).alias(c) if c == "expiry_date"
         else F.col(c))
        for c in dim_df.columns
    ])
    extra = [c for c in dim_df.columns if c not in (d.key, d.value, d.master, "is_active", "effective_date", "expiry_date", "timestamp")]
    carried = dim_df.where(F.col(d.master).isNotNull()).groupBy(F.col(d.master).alias("master_id")).agg(
        F.max_by(F.struct(*extra) if extra else F.lit(None), F.struct(F.coalesce("effective_date", _earliest()), F.col(d.key))).alias("_carry")
    )
    w = Window.partitionBy("master_id").orderBy("change_time", "sequence")
    versions = kept.withColumn("_next", F.lead("change_time").over(w))
    top = dim_df.agg(F.coalesce(F.max(d.key), F.lit(0)).cast("bigint").alias("_max"))
    keyed = assign_keys(versions.crossJoin(F.broadcast(top)), "_new_key", ["master_id", "change_time", "sequence"], base=F.col("_max"))
    keyed = keyed.join(carried, "master_id", "left")
    values = {
        d.key: F.col("_new_key"),
        d.value: F.col("value"),
        d.master: F.col("master_id"),
        "is_active": F.col("_next").isNull(),
        "effective_date": F.col("change_time"),
        "expiry_date": F.col("_next"),
        "timestamp": F.col("change_time"),
    }
    for c in extra:
        values[c] = F.col(f"_carry.{c}")
    schema = dict(dim_df.dtypes)
    added = keyed.select(*[values[c].cast(schema[c]).alias(c) for c in dim_df.columns])
    return updated.unionByName(added)


# ---------------------------------------------------------------------------------------
# Audits and views


def current_members(dims: dict[str, DataFrame]) -> DataFrame:
    """Per (dimension, master): versions, active rows, and the current key and value."""
    parts = []
    for d in DIMENSIONS:
        df = dims[d.table].where(F.col(d.master).isNotNull())
        order = F.when(_active(), F.struct(F.coalesce(F.col("effective_date"), _earliest()), F.col(d.key)))
        parts.append(
            df.groupBy(F.col(d.master).cast("bigint").alias("master_id")).agg(
                F.count(F.lit(1)).alias("versions"),
                F.count_if(_active()).alias("active_rows"),
                F.max_by(F.struct(F.col(d.key).alias("k"), F.col(d.value).alias("v")), order).alias("_cur"),
            ).select(
                F.lit(d.table).alias("dimension"),
                "master_id",
                "versions",
                "active_rows",
                F.col("_cur.k").cast("bigint").alias("current_key"),
                F.col("_cur.v").alias("current_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_conflicts(dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, value) held by two or more live rows (active or unknown), with their keys."""
    parts = []
    for d in DIMENSIONS:
        live = dims[d.table].where((F.col("is_active").isNull() | _active()) & F.col(d.value).isNotNull())
        parts.append(
            live.groupBy(F.col(d.value).alias("value"))
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list(F.col(d.key).cast("bigint"))).alias("keys"))
            .where(F.col("_n") >= 2)
            .select(F.lit(d.table).alias("dimension"), "value", "keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checks_frame(table: str, checks: list[tuple[str, str, Column]], df: DataFrame) -> DataFrame:
    counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, (col, check, _) in enumerate(checks)
    ])
    return counts.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "*")


def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row (one shuffle on the key)."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNull() | (F.col("_n") > 1))
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def constraint_audit(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for declared NOT NULL, primary key and text length rules."""
    not_null = ("id", "customer_id", "product_id", "product_name", "quantity", "state", "city", "branch", "shopping_experience")
    lengths = (("product_name", 100), ("state", 100), ("city", 100), ("branch", 100), ("payment_method", 50))
    checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [(c, "max_length", F.count_if(F.length(c) > n)) for c, n in lengths]
    parts = [_checks_frame("purchases", checks, sales)]
    parts.append(
        _pk_violations(sales, "id").select(
            F.lit("purchases").alias("table_name"), F.lit("id").alias("column_name"),
            F.lit("primary_key").alias("check_name"), "violations",
        )
    )
    for d in DIMENSIONS:
        df = dims[d.table]
        parts.append(_checks_frame(d.table, [(d.key, "not_null", F.count_if(F.col(d.key).isNull()))], df))
        parts.append(
            _pk_violations(df, d.key).select(
                F.lit(d.table).alias("table_name"), F.lit(d.key).alias("column_name"),
                F.lit("primary_key").alias("check_name"), "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_fact_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact column and key that names no row of its dimension, or is null: facts and revenue.

    The six keys of a fact are stacked and counted first, so the facts are read once and only
    distinct keys meet the dimensions.
    """
    stacked = facts.select(
        F.inline(F.array(*[
            F.struct(F.lit(d.fact_column).alias("column_name"), F.col(d.fact_column).alias("key_value")) for d in DIMENSIONS
        ])),
        "total_amount",
    )
    used = stacked.groupBy("column_name", "key_value").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("total_amount").cast("decimal(20,2)").alias("total_sales")
    )
    held = reduce(DataFrame.unionByName, [
        dims[d.table].select(F.lit(d.fact_column).alias("column_name"), F.col(d.key).alias("key_value")) for d in DIMENSIONS
    ])
    return used.join(held, ["column_name", "key_value"], "left_anti")


def reconcile_facts(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales that the fact table misses or holds wrongly, and facts that no loadable sale backs."""
    compared = ("quantity", "total_amount", "timestamp")
    checked = load_reject_reason(sales).select(
        "id", F.struct(*compared).alias("sale"), F.col("reject_reason").isNull().alias("loadable")
    )
    both = checked.join(facts.select("id", F.struct(*compared).alias("fact")), "id", "full")
    loadable = F.coalesce("loadable", F.lit(False))
    differs = ~reduce(Column.__and__, [F.col(f"sale.{c}").eqNullSafe(F.col(f"fact.{c}")) for c in compared])
    problem = (
        F.when(loadable & F.col("fact").isNull(), "missing")
        .when(~loadable & F.col("fact").isNotNull(), "surplus")
        .when(loadable & differs, "differs")
    )
    return both.select(
        "id", problem.alias("problem"), F.col("sale.total_amount").alias("sale_amount"),
        F.col("fact.total_amount").alias("fact_amount"),
    ).where("problem IS NOT NULL")


def member_sales_history(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Monthly units and revenue per product and branch member, beside the calendar month before.

    Facts are summed by key first; only these sums meet the dimensions, where all versions of a
    member share its master.
    """
    month = F.trunc("timestamp", "month").alias("month")
    by_key = facts.where("timestamp IS NOT NULL").groupBy(month, "product_id", "branch_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum("total_amount").alias("sales")
    )
    current = current_members(dims)
    masters, names = ("product_master", "branch_master"), ("product_name", "branch_name")
    for table, master in zip(("product_dim", "branch_dim"), masters):
        d = DIMENSION_BY_TABLE[table]
        versions = dims[table].select(F.col(d.key).alias(d.fact_column), F.col(d.master).cast("bigint").alias(master))
        by_key = by_key.join(versions, d.fact_column, "left")
    totals = by_key.groupBy("month", *masters).agg(
        F.sum("units").cast("bigint").alias("total_quantity"), F.sum("sales").cast("decimal(20,2)").alias("total_sales")
    )
    # A month without sales has no row, so the row before need not be the month before.
    earlier = Window.partitionBy(*masters).orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    totals = totals.withColumn("previous_sales", F.when(follows, F.lag("total_sales").over(earlier)))
    for table, master, name in zip(("product_dim", "branch_dim"), masters, names):
        of_table = current.where(F.col("dimension") == table)
        totals = totals.join(of_table.select(F.col("master_id").alias(master), F.col("current_value").alias(name)), master, "left")
    return totals.select("month", *masters, *names, "total_quantity", "total_sales", "previous_sales")


# ---------------------------------------------------------------------------------------
# Repairs of stored facts and dimensions


def fact_changes(sales: DataFrame, facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What must change so that the facts are one sound fact per loadable sale, and no others.

    One row per id to change: ``change`` is 'added', 'corrected' or 'removed', and the six key
    columns hold those stored keys that name a row of their dimension; the others are null and
    must be resolved. Review texts stay out of the comparison, so only numbers are shuffled.
    """
    keys = [d.fact_column for d in DIMENSIONS]
    for d in DIMENSIONS:
        held = dims[d.table].select(F.col(d.key).alias(d.fact_column), F.lit(True).alias("_held")).distinct()
        facts = facts.join(held, d.fact_column, "left").withColumn(d.fact_column, F.when(F.col("_held"), F.col(d.fact_column))).drop("_held")
    compared = F.struct(F.col("quantity").cast("bigint").alias("quantity"), "total_amount", "timestamp")
    both = loadable_sales(sales).select("id", compared.alias("sale")).join(facts.select("id", compared.alias("fact"), *keys), "id", "full")
    unresolved = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    change = (
        F.when(F.col("sale").isNull(), "removed")
        .when(F.col("fact").isNull(), "added")
        .when(unresolved | ~F.col("sale").eqNullSafe(F.col("fact")), "corrected")
    )
    return both.select("id", change.alias("change"), *keys, unresolved.alias("unresolved")).where("change IS NOT NULL")


def version_keys(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Facts with ``new_branch_id``: the version of their branch that was valid at the sale.

    The branch is the master of the row that ``branch_id`` names. Of several valid versions the
    latest effective one counts, then the highest key; without any, the key stays. The few
    versions of a master form one list, so each fact meets a single row.
    """
    versions = history.where("effective_date IS NOT NULL").groupBy("master_branch_id").agg(
        F.collect_list(F.struct(F.col("effective_date").alias("f"), F.col("branch_id").alias("k"), F.col("expiry_date").alias("t"))).alias("_versions")
    )
    masters = history.select("branch_id", "master_branch_id").where("master_branch_id IS NOT NULL")
    of_key = masters.join(versions, "master_branch_id").select("branch_id", "_versions")
    ts = F.col("timestamp")
    valid = F.filter("_versions", lambda v: (v["f"] <= ts) & (v["t"].isNull() | (v["t"] > ts)))
    best = F.array_max(F.transform(valid, lambda v: F.struct(v["f"].alias("f"), v["k"].alias("k"))))["k"]
    return facts.join(of_key, "branch_id", "left").withColumn("new_branch_id", F.coalesce(best, "branch_id")).drop("_versions")


def stub_merges(dims: dict[str, DataFrame]) -> DataFrame:
    """Members without a master (stubs) and the full member of the same name that replaces each.

    Names match in Unicode normal form C, without outer white space, in lower case. An active
    member is preferred, then the latest effective one, then the highest key.
    """
    parts = []
    for d in DIMENSIONS:
        named = normal_form(dims[d.table].where(~is_blank(F.col(d.value))), d.value, "_name")
        rank = F.struct(
            F.coalesce("is_active", F.lit(False)).alias("a"), F.coalesce(F.col("effective_date"), _earliest()).alias("e"), F.col(d.key).alias("k")
        )
        full = named.where(F.col(d.master).isNotNull()).groupBy("_name").agg(F.max(rank).alias("best"))
        parts.append(
            named.where(F.col(d.master).isNull()).join(full, "_name").select(
                F.lit(d.table).alias("dimension"), F.col(d.key).cast("bigint").alias("stub_key"), F.col(d.value).alias("value"),
                F.col("best.k").cast("bigint").alias("surviving_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def count_facts(merges: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the number of facts that name each stub."""
    used = facts.select(F.inline(F.array(*[
        F.struct(F.lit(d.table).alias("dimension"), F.col(d.fact_column).alias("stub_key")) for d in DIMENSIONS
    ]))).groupBy("dimension", "stub_key").agg(F.count(F.lit(1)).alias("facts"))
    return merges.join(used, ["dimension", "stub_key"], "left").withColumn("facts", F.coalesce("facts", F.lit(0)).cast("bigint"))


def move_facts(facts: DataFrame, merges: DataFrame) -> DataFrame:
    """Facts with surviving keys in place of stub keys; ``moved`` tells whether any key changed."""
    moved = F.lit(False)
    for d in DIMENSIONS:
        survivors = merges.where(F.col("dimension") == d.table).select(F.col("stub_key").alias(d.fact_column), F.col("surviving_key").alias(f"_to_{d.table}"))
        facts = facts.join(survivors, d.fact_column, "left")
        moved = moved | F.col(f"_to_{d.table}").isNotNull()
    facts = facts.withColumn("moved", moved)
    return facts.withColumns({
        d.fact_column: F.coalesce(f"_to_{d.table}", d.fact_column) for d in DIMENSIONS
    }).drop(*[f"_to_{d.table}" for d in DIMENSIONS])
