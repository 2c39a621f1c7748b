"""Tables whose every change shows as a whole or not at all.

Each change writes its rows to a new folder first. A version file, put in place by one
rename, then names all the folders that make up the table. Readers take the newest version,
so a run that fails before that rename leaves nothing to see, and one that replaces rows
never shows a mixture. Old folders stay, for readers that started earlier.

A version also keeps bookmarks: a name and the version of another table up to which a step
has worked. A job with several steps reads them to go on where it stopped.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import ensure_checkpoint_dir

#: Rows are added; they replace the partitions they fall in; or they replace the whole table.
APPEND, PARTITIONS, WHOLE = "append", "partitions", "whole"


@dataclass(frozen=True)
class Version:
    """What the table holds: ``folders`` maps each data folder to the version that added it."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, int] = field(default_factory=dict)
    bookmarks: dict[str, int] = field(default_factory=dict)


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest version; number 0 where nothing was ever committed."""
    fs, log = _file_system(spark, _log(path))
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(log) if s.getPath().getName().isdigit()] if fs.exists(log) else []
    if not numbers:
        return Version()
    stream = fs.open(_path(spark, f"{_log(path)}/{max(numbers):020d}"))
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def read_committed(spark: SparkSession, path: str, after: int = 0, upto: int | None = None) -> DataFrame:
    """The table as last committed, or only what versions above ``after``, up to ``upto``, added to it."""
    version = current_version(spark, path)
    if not version.number:
        raise FileNotFoundError(f"no committed table in {path}")
    schema = T.StructType.fromJson(version.schema)
    last = version.number if upto is None else upto
    folders = [f"{path.rstrip('/')}/{f}" for f, added in version.folders.items() if after < added <= last]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def commit(df: DataFrame, path: str, mode: str = APPEND, partition_by=None, replaced=()) -> int:
    """Write ``df`` and publish it in one step; returns the new version's number.

    ``partition_by`` counts for the first version only; a table keeps its division. ``df`` may
    read the table itself. With ``PARTITIONS``, a division that ``df`` has no rows for stays, unless
    ``replaced`` names it as its folder is named, such as ``day=2025-01-06``.
    Fails, and changes nothing, if another writer commits meanwhile.
    """
    spark = df.sparkSession
    before = current_version(spark, path)
    divided = before.partition_by if before.number else list(partition_by or [])
    folder = f"commit={uuid.uuid4().hex}"
    # Bring the rows of a division together, with large ones still spread over tasks.
    writer = df.hint("rebalance", *map(F.col, divided)).write.partitionBy(*divided) if divided else df.write
    writer.parquet(f"{path.rstrip('/')}/{folder}")
    number = before.number + 1
    written = {f: number for f in _leaves(spark, path, folder, len(divided))}
    kept = dict(before.folders) if mode != WHOLE else {}
    if mode == PARTITIONS:
        gone = {f.partition("/")[2] for f in written} | set(replaced)
        kept = {f: added for f, added in kept.items() if f.partition("/")[2] not in gone}
    schema = before.schema if before.number and mode != WHOLE else df.schema.jsonValue()
    _publish(spark, path, replace(before, number=number, schema=schema, partition_by=divided, folders=kept | written))
    return number


@dataclass(frozen=True)
class Changes:
    """What marked rows change in the table at ``path``, counted for each of its divisions."""

    path: str
    version: int
    by_division: DataFrame

    def totals(self) -> DataFrame:
        """One row: ``rows_removed``, ``rows_rewritten`` and ``rows_left``."""
        counts = ("rows_removed", "rows_rewritten", "rows_left")
        return self.by_division.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])

    def removed_keys(self) -> DataFrame:
        """The different keys of the rows to take out, as column ``key``, if they were kept."""
        return self.by_division.where("key IS NOT NULL").select("key").distinct()


def find_changes(marked: DataFrame, path: str, key: str | None = None) -> Changes:
    """Count in one pass what :func:`rewrite` is to do.

    ``marked`` holds all rows of the table with two more columns: ``gone`` for rows to take out and
    ``changed`` for rows whose values differ from the stored ones. With ``key``, a column, the same
    pass keeps its values in the rows to take out.
    """
    spark = marked.sparkSession
    ensure_checkpoint_dir(spark)
    kept = [F.when(F.col("gone"), F.col(key)).alias("key")] if key else []
    counted = marked.groupBy(_folder(spark, path).alias("folder"), *kept).agg(
        F.count_if("gone").alias("rows_removed"), F.count_if("changed").alias("rows_rewritten"),
        F.count_if(~F.col("gone")).alias("rows_left"),
    )
    return Changes(path, current_version(spark, path).number, counted.checkpoint())


def rewrite(marked: DataFrame, changes: Changes) -> None:
    """Take rows out of a table, or change them, in one commit.

    Only divisions in which ``changes`` found such rows are read again and written; without any,
    nothing is committed.
    """
    spark, path = marked.sparkSession, changes.path
    touched = [r.folder for r in changes.by_division.where("rows_removed + rows_rewritten > 0").select("folder").distinct().collect()]
    if touched:
        # A condition on partition columns alone, so other divisions are not opened.
        kept = marked.where(_folder(spark, path).isin(touched) & ~F.col("gone"))
        mode = PARTITIONS if current_version(spark, path).partition_by else WHOLE
        commit(kept.select(*read_committed(spark, path).columns), path, mode, replaced=touched)


def _folder(spark: SparkSession, path: str) -> Column:
    """The division of a row, named as its folder is."""
    divided = current_version(spark, path).partition_by
    return F.concat_ws("/", *[
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for c in divided
    ]) if divided else F.lit("")


def set_bookmark(spark: SparkSession, path: str, name: str, value: int) -> None:
    """Keep with the table how far the step called ``name`` has worked."""
    before = current_version(spark, path)
    _publish(spark, path, replace(before, number=before.number + 1, bookmarks=before.bookmarks | {name: value}))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    """Put the version file in place by a rename that fails where the number is taken."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    draft = _path(spark, f"{_log(path)}/draft-{uuid.uuid4().hex}")
    fs, _ = _file_system(spark, _log(path))
    out = fs.create(draft)
    try:
        out.write(json.dumps(asdict(version)).encode())
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, _path(spark, f"{_log(path)}/{version.number:020d}"), options)


def _leaves(spark: SparkSession, path: str, folder: str, depth: int) -> list[str]:
    """The partition folders ``depth`` levels below a data folder, relative to the table."""
    if not depth:
        return [folder]
    fs, at = _file_system(spark, f"{path.rstrip('/')}/{folder}")
    below = [s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory()]
    return [leaf for name in below for leaf in _leaves(spark, path, f"{folder}/{name}", depth - 1)]


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    at = _path(spark, path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(at)
