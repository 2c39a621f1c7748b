"""Surrogate keys without a database sequence.

A global ``row_number`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning. Instead rows
are spread over hash buckets, numbered within each bucket in parallel, and shifted by
the running count of the buckets before them. The only table that meets in one place
is the per-bucket count: at most ``groups x buckets`` rows, which bounds its broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir


def assign_keys(
    df: DataFrame,
    key: str,
    order_cols,
    base: Column | int = 0,
    group_cols=(),
    buckets: int = 4096,
    materialize: bool = True,
) -> DataFrame:
    """Add ``key`` = base + 1, base + 2, ... , unique within each group and gap-free.

    ``order_cols`` must identify rows uniquely within a group (ties would be numbered in
    an arbitrary but still unique way). ``base`` is a literal or a column, for example
    the current maximum key joined onto each row. ``group_cols`` is meant for a handful
    of groups, such as the six dimensions of a star schema.

    The input is read twice (bucket counts, then numbering), so by default it is
    checkpointed once to the shared checkpoint folder: whatever produced it (a scan of
    the sales, a validation join) runs once, and the keys cannot change between the two
    reads.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    group_cols = list(group_cols)
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        numbered.join(F.broadcast(offsets), [*group_cols, "_bucket"])
        .withColumn(key, (base_col + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )


def with_max(df: DataFrame, table: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach ``max(table.column)`` (0 when empty) to every row via a one-row cross join."""
    top = table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias(alias))
    return df.crossJoin(F.broadcast(top))
