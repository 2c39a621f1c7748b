"""Star-schema reports and jobs over the sales table and the six dimension tables.

Reports are pure DataFrames. The jobs at the bottom maintain a warehouse folder holding
one committed table per declared table: they extend dimensions before appending facts,
never change an existing key, and can be re-run over the same input without effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import star_spec
from shopflow.operators import warehouse as ops
from shopflow.operators.sales import complete_events
from shopflow.session import ensure_checkpoint_dir, scratch_path
from shopflow.sources.committed import PARTITIONS, WHOLE, commit, current_version, read_committed
from shopflow.sources.tables import read_table, table_path


def read_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {d.table: read_table(spark, tables_dir, d.table) for d in ops.DIMENSIONS}


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def dimension_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_key_lookup(_sales(spark, tables_dir), read_table(spark, tables_dir, "product_dim"))


def active_branch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.active_branch_lookup(_sales(spark, tables_dir), read_table(spark, tables_dir, "branch_dim"))


def renamed_branch_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.renamed_branch_resolution(_sales(spark, tables_dir), read_table(spark, tables_dir, "branch_dim"))


def sales_by_current_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_by_current_branch(
        complete_events(_sales(spark, tables_dir)), read_table(spark, tables_dir, "branch_dim")
    )


def branch_version_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.branch_version_at_sale(_sales(spark, tables_dir), read_table(spark, tables_dir, "branch_dim"))


def extend_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extend_dimensions(_sales(spark, tables_dir), read_dimensions(spark, tables_dir))


def star_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales the star load skips, counted per first failed rule, with their revenue."""
    checked = ops.load_reject_reason(_sales(spark, tables_dir)).where(F.col("reject_reason").isNotNull())
    return checked.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(20,2)").alias("total_sales")
    )


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all sales into a new warehouse that starts with the stored dimensions; returns its facts."""
    warehouse = scratch_path(spark, "star-load")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir))
    run_star_load(spark, _sales(spark, tables_dir), warehouse)
    return read_facts(spark, warehouse)


def effective_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = read_table(spark, tables_dir, "dimension_changes")
    parts = [
        ops.effective_changes(changes, read_table(spark, tables_dir, t), ops.DIMENSION_BY_TABLE[t])
        for t in ("branch_dim", "product_dim")
    ]
    return parts[0].unionByName(parts[1])


def apply_dimension_changes(spark: SparkSession, tables_dir: str, table: str = "branch_dim") -> DataFrame:
    """Apply the change feed to copies of the dimensions that it names; returns ``table`` as then stored."""
    warehouse = scratch_path(spark, "dimension-changes")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir))
    run_dimension_changes(spark, read_table(spark, tables_dir, "dimension_changes"), warehouse)
    return read_warehouse(spark, warehouse)[table]


def product_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole product dimension after applying its change feed as type 2 versions."""
    return apply_dimension_changes(spark, tables_dir, table="product_dim")


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.constraint_audit(_sales(spark, tables_dir), read_dimensions(spark, tables_dir))


def current_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_members(read_dimensions(spark, tables_dir))


def dimension_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.value_conflicts(read_dimensions(spark, tables_dir))


def fact_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.broken_fact_keys(read_table(spark, tables_dir, "sales_fact"), read_dimensions(spark, tables_dir))


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reconcile_facts(_sales(spark, tables_dir), read_table(spark, tables_dir, "sales_fact"))


def member_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.member_sales_history(read_table(spark, tables_dir, "sales_fact"), read_dimensions(spark, tables_dir))


def create_star_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the declared tables under ``warehouse`` if absent, seeding dimensions from
    ``tables_dir`` conformed to the declared types; returns what the stored tables look like."""
    warehouse = warehouse or scratch_path(spark, "star")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir))
    return describe_tables(spark, warehouse)


# ---------------------------------------------------------------------------------------
# Warehouse jobs. Every table is changed by one commit at a time (``sources.committed``).

#: Sale ids in one division of the stored fact table.
FACT_RANGE = 1_000_000


def describe_tables(spark: SparkSession, warehouse: str, spec: dict | None = None) -> DataFrame:
    """One row per column of each stored table, with its type, declared constraints and non-null values."""
    spec = spec or star_spec.STAR_SCHEMA
    parts = []
    for order, table in enumerate(star_spec.creation_order(spec)):
        stored = read_facts(spark, warehouse) if table == star_spec.FACT_TABLE else read_committed(spark, table_path(warehouse, table))
        declared = {name: flags for name, _, flags in spec[table]}
        counts = stored.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n_{c}") for c in stored.columns])
        described = F.array(*[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit("null" in declared[field.name].split(",")).alias("nullable"),
                F.lit(declared[field.name] or None).cast("string").alias("constraints"),
                F.col("_rows").alias("rows"),
                F.col(f"_n_{field.name}").alias("values"),
            )
            for pos, field in enumerate(stored.schema.fields)
        ])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(order).alias("creation_order"), F.inline(described)))
    return reduce(DataFrame.unionByName, parts)


def create_tables(spark: SparkSession, warehouse: str, spec: dict | None = None, seed: dict | None = None) -> list[str]:
    """Create each declared table that does not exist yet, dimensions first.

    A table named in ``seed`` starts with that DataFrame conformed to its declared
    columns; others start empty. Existing tables are left untouched. Returns the
    tables created.
    """
    spec = spec or star_spec.STAR_SCHEMA
    created = []
    for table in star_spec.creation_order(spec):
        path = table_path(warehouse, table)
        if current_version(spark, path).number:
            continue
        schema = star_spec.table_schema(spec, table)
        df = star_spec.conform(seed[table], schema) if seed and table in seed else spark.createDataFrame([], schema)
        if table == star_spec.FACT_TABLE:
            commit(_stored_facts(df), path, partition_by=["id_range"])
        else:
            commit(df, path)
        created.append(table)
    return created


def read_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {d.table: read_committed(spark, table_path(warehouse, d.table)) for d in ops.DIMENSIONS}


def read_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The fact table in its declared columns."""
    schema = star_spec.table_schema(star_spec.STAR_SCHEMA, star_spec.FACT_TABLE)
    return read_committed(spark, table_path(warehouse, star_spec.FACT_TABLE)).where("loaded").select(*schema.names)


def _stored_facts(facts: DataFrame) -> DataFrame:
    """Facts as stored: with the message they came from, if any, and the range of their id.

    ``loaded`` is false for a sale whose deciding message cannot be loaded: it stays without a
    fact, whatever other messages say.
    """
    schema = star_spec.table_schema(star_spec.STAR_SCHEMA, star_spec.FACT_TABLE)
    source = F.col("source") if "source" in facts.columns else F.lit(None)
    have = set(facts.columns)
    return facts.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields],
        source.cast("struct<partition:int,offset:bigint,position:int>").alias("source"),
        (F.col("loaded") if "loaded" in facts.columns else F.lit(True)).alias("loaded"),
        F.floor(F.col("id") / FACT_RANGE).cast("bigint").alias("id_range"),
    )


def _stored_near(spark: SparkSession, warehouse: str, sales: DataFrame) -> DataFrame:
    """Stored facts in the id ranges that ``sales`` touch; other ranges are not read."""
    stored = read_committed(spark, table_path(warehouse, star_spec.FACT_TABLE))
    ranges = sales.select(F.floor(F.col("id") / FACT_RANGE).cast("bigint").alias("id_range")).distinct()
    return stored.join(ranges, "id_range", "left_semi")


def _add_members(spark: SparkSession, sales: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Store the members that ``sales`` need and the dimensions lack; returns the dimensions.

    A rerun after a failure between two dimensions finds the first one's members and adds
    only those still missing.
    """
    ensure_checkpoint_dir(spark)
    dims = read_warehouse(spark, warehouse)
    missing = ops.missing_members(sales, dims).checkpoint()
    grown = {r["dimension"] for r in missing.select("dimension").distinct().collect()}
    for d in ops.DIMENSIONS:
        if d.table in grown:
            commit(ops.new_member_rows(missing, d, dims[d.table].schema), table_path(warehouse, d.table))
    return read_warehouse(spark, warehouse)


def run_star_load(spark: SparkSession, sales: DataFrame, warehouse: str) -> None:
    """Load sales into the warehouse: new dimension members first, then new facts.

    Sales whose id the fact table already holds are skipped, so re-running over the same
    sales, or after a failure between the two steps, adds nothing twice.
    """
    create_tables(spark, warehouse)
    fresh = sales.join(_stored_near(spark, warehouse, sales).select("id"), "id", "left_anti")
    dims = _add_members(spark, fresh, warehouse)
    none = spark.createDataFrame([], "dimension string, value string, new_key bigint")
    commit(_stored_facts(ops.star_facts(fresh, dims, extension=none)), table_path(warehouse, star_spec.FACT_TABLE))


def run_event_load(spark: SparkSession, events: DataFrame, warehouse: str) -> None:
    """Load sale events: of each id, the one from the earliest ``source`` decides, ever.

    ``events`` hold one row per id with its ``source`` (partition, offset, position). An event
    from an earlier message than the stored one replaces that fact, or takes it back where the
    event cannot be loaded. So the order of arrival, restarts and repeated batches change nothing.
    Facts of the sales table have no source and are kept.
    """
    create_tables(spark, warehouse)
    ensure_checkpoint_dir(spark)
    # Their id ranges are needed before the events themselves; kept, the messages are decoded once for both.
    events = events.checkpoint()
    stored = _stored_near(spark, warehouse, events)
    known = stored.select("id", F.col("source").alias("_stored"), F.lit(True).alias("_known"))
    decisive = (
        events.join(known, "id", "left").where(F.col("_known").isNull() | (F.col("source") < F.col("_stored"))).drop("_stored")
    ).checkpoint()
    dims = _add_members(spark, decisive, warehouse)
    none = spark.createDataFrame([], "dimension string, value string, new_key bigint")
    sources = decisive.select("id", "source")
    facts = ops.star_facts(decisive, dims, extension=none).join(sources, "id")
    rejected = ops.load_reject_reason(decisive).where("reject_reason IS NOT NULL").select(
        "id", "source", F.lit(False).alias("loaded")
    )
    fresh = _stored_facts(facts).unionByName(_stored_facts(rejected))
    path = table_path(warehouse, star_spec.FACT_TABLE)
    if decisive.where("_known").isEmpty():
        commit(fresh, path)
    else:
        kept = stored.join(decisive.select("id"), "id", "left_anti")
        commit(kept.unionByName(fresh), path, PARTITIONS)


def run_dimension_changes(spark: SparkSession, changes: DataFrame, warehouse: str, tables=("branch_dim", "product_dim")) -> None:
    """Apply the change feed as type 2 versions and replace each changed dimension in one commit.

    Re-applying the same changes keeps nothing, and the table is left as it is.
    """
    ensure_checkpoint_dir(spark)
    for table in tables:
        d = ops.DIMENSION_BY_TABLE[table]
        path = table_path(warehouse, table)
        dim = read_committed(spark, path)
        kept = ops.effective_changes(changes, dim, d).checkpoint()
        if not kept.isEmpty():
            commit(ops.apply_changes(dim, kept, d), path, WHOLE)


def run_fact_refresh(spark: SparkSession, sales: DataFrame, warehouse: str) -> DataFrame:
    """Bring the stored facts in line with the sales table; returns each changed id with its ``change``.

    Missed sales are added, changed ones corrected, keys that name no member resolved again, and
    facts that no loadable sale backs removed. Facts that came from sale events follow their
    messages (:func:`run_event_load`) and stay as they are. Only id ranges with a change are written,
    in one commit; new members are stored before it, and a run after a failure in between finds them.
    """
    create_tables(spark, warehouse)
    ensure_checkpoint_dir(spark)
    path = table_path(warehouse, star_spec.FACT_TABLE)
    stored = read_committed(spark, path)
    own = sales.join(stored.where("source IS NOT NULL").select("id"), "id", "left_anti")
    changes = ops.fact_changes(own, stored.where("source IS NULL"), read_warehouse(spark, warehouse)).checkpoint()
    if not changes.isEmpty():
        backed = changes.where("change != 'removed'")
        # The texts of sales are shuffled once, and only those of the changed ones are kept.
        ids = backed.groupBy("id").agg(F.max("unresolved").alias("unresolved"))
        changed = own.join(ids, "id").select(
            "id", "quantity", "total_amount", "timestamp", *[d.sale_column for d in ops.DIMENSIONS], "unresolved"
        ).checkpoint()
        dims = _add_members(spark, changed.where("unresolved"), warehouse)
        none = spark.createDataFrame([], "dimension string, value string, new_key bigint")
        resolved = ops.star_facts(changed, dims, extension=none)
        kept_keys = backed.select("id", *[F.col(d.fact_column).alias(f"_{d.fact_column}") for d in ops.DIMENSIONS])
        fresh = _stored_facts(resolved.join(kept_keys, "id").withColumns({
            d.fact_column: F.coalesce(f"_{d.fact_column}", d.fact_column) for d in ops.DIMENSIONS
        }))
        ranges = changes.where("change != 'added'").select(F.floor(F.col("id") / FACT_RANGE).cast("bigint").alias("id_range")).distinct()
        touched = [f"id_range={r.id_range}" for r in ranges.collect()]
        # Ranges that only gain facts are written anew too, where the same commit replaces others.
        if touched:
            near = changes.select(F.floor(F.col("id") / FACT_RANGE).cast("bigint").alias("id_range")).distinct()
            kept = stored.join(near, "id_range", "left_semi").join(changes.select("id"), "id", "left_anti")
            commit(kept.select(*fresh.columns).unionByName(fresh), path, PARTITIONS, replaced=touched)
        else:
            commit(fresh, path)
    return changes.select("id", "change")


def refresh_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts of a new warehouse, filled from the given tables, after bringing them in line with the sales."""
    warehouse = scratch_path(spark, "fact-refresh")
    facts = read_table(spark, tables_dir, "sales_fact")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir) | {star_spec.FACT_TABLE: facts})
    changes = run_fact_refresh(spark, _sales(spark, tables_dir), warehouse)
    # Joined before the facts get their texts, so only numbers are shuffled by id.
    facts = read_facts(spark, warehouse).join(changes, "id", "left")
    named = ops.with_member_values(facts, read_warehouse(spark, warehouse))
    return named.select(
        "id", F.coalesce("change", F.lit("kept")).alias("change"), *ops.MEMBER_VALUES, "quantity", "total_amount", "timestamp"
    )


def _replace_facts(facts: DataFrame, changed: str, warehouse: str) -> None:
    """Store the given facts again, in the id ranges where ``changed`` holds for any of them."""
    spark = facts.sparkSession
    path = table_path(warehouse, star_spec.FACT_TABLE)
    ranges = facts.where(changed).select("id_range").distinct()
    if not ranges.isEmpty():
        columns = read_committed(spark, path).columns
        commit(facts.join(ranges, "id_range", "left_semi").select(*columns), path, PARTITIONS)


def run_branch_restatement(spark: SparkSession, changes: DataFrame, warehouse: str) -> None:
    """Apply the branch change feed, then point every fact at the branch version valid at its sale.

    Running it again, also after a failure between the two steps, gives the same tables.
    """
    run_dimension_changes(spark, changes, warehouse, tables=("branch_dim",))
    history = read_committed(spark, table_path(warehouse, "branch_dim"))
    facts = ops.version_keys(read_committed(spark, table_path(warehouse, star_spec.FACT_TABLE)), history)
    changed = facts.withColumn("changed", ~F.col("branch_id").eqNullSafe(F.col("new_branch_id")))
    _replace_facts(changed.drop("branch_id").withColumnRenamed("new_branch_id", "branch_id"), "changed", warehouse)


def restate_fact_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact's branch key before and after restating it, with that version's name and start."""
    warehouse = scratch_path(spark, "branch-restatement")
    old = read_table(spark, tables_dir, "sales_fact")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir) | {star_spec.FACT_TABLE: old})
    run_branch_restatement(spark, read_table(spark, tables_dir, "dimension_changes"), warehouse)
    names = read_committed(spark, table_path(warehouse, "branch_dim")).select("branch_id", "branch_name", "effective_date")
    return (
        old.select("id", F.col("branch_id").alias("old_branch_id"))
        .join(read_facts(spark, warehouse).select("id", "branch_id"), "id")
        .join(names, "branch_id", "left")
        .select("id", "old_branch_id", "branch_id", "branch_name", "effective_date")
    )


def run_stub_merge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge members that hold a value only into the full member of that name; returns the merges.

    Facts move first, then the stubs go, one commit per table. A run after a failure in between
    finds the stubs still there and removes them.
    """
    ensure_checkpoint_dir(spark)
    dims = read_warehouse(spark, warehouse)
    stored = read_committed(spark, table_path(warehouse, star_spec.FACT_TABLE))
    merges = ops.count_facts(ops.stub_merges(dims), stored.where("loaded")).checkpoint()
    _replace_facts(ops.move_facts(stored, merges), "moved", warehouse)
    merged = {r["dimension"] for r in merges.select("dimension").distinct().collect()}
    for d in ops.DIMENSIONS:
        if d.table in merged:
            gone = merges.where(F.col("dimension") == d.table).select(F.col("stub_key").alias(d.key))
            commit(dims[d.table].join(gone, d.key, "left_anti"), table_path(warehouse, d.table), WHOLE)
    return merges.select("dimension", "stub_key", "value", "surviving_key", "facts")


def merge_stub_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stubs of a new warehouse, filled from the given tables, that were merged, and their facts."""
    warehouse = scratch_path(spark, "stub-merge")
    facts = read_table(spark, tables_dir, "sales_fact")
    create_tables(spark, warehouse, seed=read_dimensions(spark, tables_dir) | {star_spec.FACT_TABLE: facts})
    return run_stub_merge(spark, warehouse)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

DIMENSION_KEY_LOOKUP_SQL = """
SELECT p.id, p.product_name, k.product_key
FROM purchases p LEFT JOIN (
  SELECT product_name, coalesce(MAX(CASE WHEN is_active THEN product_id END), MAX(product_id)) AS product_key
  FROM product_dim GROUP BY product_name) k ON k.product_name = p.product_name
"""

ACTIVE_BRANCH_LOOKUP_SQL = """
SELECT p.id, p.branch, k.branch_id
FROM purchases p LEFT JOIN (
  SELECT branch_name, MAX(branch_id) AS branch_id FROM branch_dim WHERE is_active GROUP BY branch_name) k
  ON k.branch_name = p.branch
"""

RENAMED_BRANCH_RESOLUTION_SQL = """
WITH latest AS (
  SELECT branch_name, master_branch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_name
      ORDER BY effective_date DESC NULLS LAST, branch_id DESC) AS rn FROM branch_dim) t WHERE rn = 1),
act AS (SELECT master_branch_id, MAX(branch_id) AS k FROM branch_dim WHERE is_active GROUP BY master_branch_id)
SELECT p.id, p.branch, l.master_branch_id, a.k AS resolved_branch_id
FROM purchases p JOIN latest l ON l.branch_name = p.branch
LEFT JOIN act a ON a.master_branch_id = l.master_branch_id
WHERE NOT EXISTS (SELECT 1 FROM branch_dim b WHERE b.is_active AND b.branch_name = p.branch)
"""

BRANCH_VERSION_AT_SALE_SQL = """
SELECT id, branch, ts AS "timestamp", branch_id FROM (
  SELECT p.id, p.branch, p."timestamp" AT TIME ZONE 'UTC' AS ts, b.branch_id,
         row_number() OVER (PARTITION BY p.id ORDER BY b.effective_date DESC NULLS LAST, b.branch_id DESC NULLS LAST) AS rn
  FROM purchases p LEFT JOIN branch_dim b
    ON b.branch_name = p.branch AND b.effective_date IS NOT NULL AND b.effective_date <= p."timestamp"
   AND (b.expiry_date IS NULL OR b.expiry_date > p."timestamp")
  WHERE p."timestamp" IS NOT NULL) t
WHERE rn = 1
"""

CURRENT_DIMENSION_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.table}' AS dimension, CAST({d.master} AS BIGINT) AS master_id, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE is_active) AS active_rows,
       CAST(arg_max({d.key}, CASE WHEN is_active THEN
            (coalesce(effective_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), {d.key}) END) AS BIGINT) AS current_key,
       arg_max({d.value}, CASE WHEN is_active THEN
            (coalesce(effective_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), {d.key}) END) AS current_value
FROM {d.table} WHERE {d.master} IS NOT NULL GROUP BY {d.master}"""
    for d in ops.DIMENSIONS
)

DIMENSION_VALUE_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.table}' AS dimension, {d.value} AS value, list_sort(list(CAST({d.key} AS BIGINT))) AS keys
FROM {d.table} WHERE (is_active IS NULL OR is_active) AND {d.value} IS NOT NULL
GROUP BY {d.value} HAVING COUNT(*) >= 2"""
    for d in ops.DIMENSIONS
)

SALES_BY_CURRENT_BRANCH_SQL = """
WITH c AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
             AND quantity IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND branch IS NOT NULL
             AND "timestamp" IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL AND month IS NOT NULL
             AND year IS NOT NULL AND shopping_experience IS NOT NULL AND payment_method IS NOT NULL
             AND total_amount IS NOT NULL),
act AS (SELECT branch_name, MAX(branch_id) AS k FROM branch_dim WHERE is_active GROUP BY branch_name),
latest AS (SELECT branch_name, master_branch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_name
    ORDER BY effective_date DESC NULLS LAST, branch_id DESC) AS rn FROM branch_dim) t WHERE rn = 1),
mact AS (SELECT master_branch_id, MAX(branch_id) AS k FROM branch_dim WHERE is_active GROUP BY master_branch_id),
res AS (
  SELECT c.quantity, c.total_amount, coalesce(a.k, m.k) AS rid FROM c
  LEFT JOIN act a ON a.branch_name = c.branch
  LEFT JOIN latest l ON l.branch_name = c.branch
  LEFT JOIN mact m ON m.master_branch_id = l.master_branch_id)
SELECT r.rid AS branch_id, b.branch_name, CAST(SUM(r.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(r.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM res r LEFT JOIN branch_dim b ON b.branch_id = r.rid
GROUP BY r.rid, b.branch_name
"""

_NOT_NULL_CHECKS = ("id", "customer_id", "product_id", "product_name", "quantity", "state", "city", "branch",
                    "shopping_experience")
_LENGTH_CHECKS = (("product_name", 100), ("state", 100), ("city", 100), ("branch", 100), ("payment_method", 50))


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'primary_key' AS check_name, "
        f"CAST(coalesce(SUM(n), 0) AS BIGINT) AS violations FROM (SELECT {key}, COUNT(*) AS n FROM {table} "
        f"GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1) d"
    )


CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'purchases', '{c}', 'not_null', CAST(COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) FROM purchases"
        for c in _NOT_NULL_CHECKS
    ]
    + [
        f"SELECT 'purchases', '{c}', 'max_length', CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM purchases"
        for c, n in _LENGTH_CHECKS
    ]
    + [_pk_sql("purchases", "id")]
    + [
        f"SELECT '{d.table}', '{d.key}', 'not_null', CAST(COUNT(*) FILTER (WHERE {d.key} IS NULL) AS BIGINT) FROM {d.table}"
        for d in ops.DIMENSIONS
    ]
    + [_pk_sql(d.table, d.key) for d in ops.DIMENSIONS]
)

STAR_LOAD_REJECTS_SQL = """
WITH r AS (
  SELECT total_amount, CASE
    WHEN """ + " OR ".join(
    f"regexp_matches(coalesce({c}, ''), '^[\\s\\p{{Z}}]*$')"
    for c in ("product_name", "state", "city", "branch", "shopping_experience", "payment_method")
) + """ THEN 'blank_field'
    WHEN quantity IS NULL OR quantity = 0 THEN 'no_quantity'
    WHEN total_amount IS NULL THEN 'no_amount' END AS reject_reason
  FROM purchases)
SELECT reject_reason, COUNT(*) AS sales, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales
FROM r WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

FACT_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.fact_column}' AS column_name, f.{d.fact_column} AS key_value, COUNT(*) AS facts,
       CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM sales_fact f WHERE NOT EXISTS (SELECT 1 FROM {d.table} k WHERE k.{d.key} = f.{d.fact_column})
GROUP BY f.{d.fact_column}"""
    for d in ops.DIMENSIONS
)

WAREHOUSE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT *, NOT (""" + " OR ".join(
    f"regexp_matches(coalesce({c}, ''), '^[\\s\\p{{Z}}]*$')"
    for c in ("product_name", "state", "city", "branch", "shopping_experience", "payment_method")
) + """ OR coalesce(quantity, 0) = 0 OR total_amount IS NULL) AS loadable FROM purchases),
p AS (
  SELECT coalesce(s.id, f.id) AS id, s.total_amount AS sale_amount, f.total_amount AS fact_amount, CASE
    WHEN s.loadable AND f.id IS NULL THEN 'missing'
    WHEN NOT coalesce(s.loadable, FALSE) AND f.id IS NOT NULL THEN 'surplus'
    WHEN s.loadable AND (s.quantity IS DISTINCT FROM f.quantity OR s.total_amount IS DISTINCT FROM f.total_amount
      OR s."timestamp" IS DISTINCT FROM f."timestamp") THEN 'differs' END AS problem
  FROM s FULL JOIN sales_fact f ON f.id = s.id)
SELECT id, problem, sale_amount, fact_amount FROM p WHERE problem IS NOT NULL
"""

MEMBER_SALES_HISTORY_SQL = f"""
WITH c AS ({CURRENT_DIMENSION_MEMBERS_SQL}),
t AS (
  SELECT CAST(date_trunc('month', f."timestamp" AT TIME ZONE 'UTC') AS DATE) AS month,
         p.master_product_id AS product_master, b.master_branch_id AS branch_master,
         CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_sales
  FROM sales_fact f LEFT JOIN product_dim p ON p.product_id = f.product_id
  LEFT JOIN branch_dim b ON b.branch_id = f.branch_id
  WHERE f."timestamp" IS NOT NULL GROUP BY ALL)
SELECT t.month, t.product_master, t.branch_master, cp.current_value AS product_name, cb.current_value AS branch_name,
       t.total_quantity, t.total_sales, o.total_sales AS previous_sales
FROM t LEFT JOIN c cp ON cp.dimension = 'product_dim' AND cp.master_id = t.product_master
LEFT JOIN c cb ON cb.dimension = 'branch_dim' AND cb.master_id = t.branch_master
LEFT JOIN t o ON o.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)
  AND o.product_master IS NOT DISTINCT FROM t.product_master AND o.branch_master IS NOT DISTINCT FROM t.branch_master
"""

MERGE_STUB_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d.table}' AS dimension, s.{d.key} AS stub_key, s.{d.value} AS value, s.k AS surviving_key,
       (SELECT COUNT(*) FROM sales_fact f WHERE f.{d.fact_column} = s.{d.key}) AS facts
FROM (
  SELECT a.{d.key}, a.{d.value}, b.{d.key} AS k, row_number() OVER (PARTITION BY a.{d.key}
    ORDER BY coalesce(b.is_active, FALSE) DESC, b.effective_date DESC NULLS LAST, b.{d.key} DESC) AS rn
  FROM {d.table} a JOIN {d.table} b ON a.{d.master} IS NULL AND b.{d.master} IS NOT NULL
    AND NOT regexp_matches(a.{d.value}, '^[\\s\\p{{Z}}]*$')
    AND lower(regexp_replace(nfc_normalize(a.{d.value}), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))
      = lower(regexp_replace(nfc_normalize(b.{d.value}), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))) s
WHERE rn = 1"""
    for d in ops.DIMENSIONS
)
