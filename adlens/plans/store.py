"""Month-partitioned Parquet tables with keyed upserts.

Both fact keys contain ``date_start``, so a row never changes its month. A merge
reads only the months the batch touches, full-outer joins them with the batch on
the key, and writes them anew; the files of all others stay as they are.

With ``day_partitions`` the two daily fact tables are further split by
``date_start`` inside each month, so a daily run with a seven-day lookback
rewrites eight days of data instead of the one or two whole months they fall in.
Choose it when a day of a table fills at least a few hundred megabytes of
Parquet; below that, day folders only add small files. A table keeps the layout
it was created with: open it with the same setting for its whole life.

Files are never replaced. Each write goes to a folder of its own, and a short
numbered list under ``_current`` then names the folder that holds each partition.
Until that list is there the table is as before, so a job may stop at any time,
and who reads during a merge sees one state or the other. One job at a time
writes a table; a second one that finishes meanwhile fails. ``unused`` lists the
folders that no longer count, which can go once no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens import schemas as S
from adlens.functions.numbers import month_key


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: list[str]
    #: Columns kept from the stored row on update (set on insert only).
    insert_only: list[str] = field(default_factory=list)
    #: Columns that order rows inside a partition (range partitioning and file sort).
    sort_within: list[str] = field(default_factory=list)
    #: Column of the optional day sub-partition inside each month (fact tables only).
    day_column: str | None = None


AD_INSIGHTS = TableSpec("ad_insights", S.AD_INSIGHTS, S.AD_KEY,
                        insert_only=["id", "created_at"], sort_within=["ad_id", "date_start"],
                        day_column="date_start")
ACCOUNT_FREQUENCY = TableSpec("account_frequency", S.ACCOUNT_FREQUENCY, S.ACCOUNT_KEY,
                              insert_only=["id"], sort_within=["account_id", "date_start"],
                              day_column="date_start")
MONTHLY_SUMMARY = TableSpec("monthly_summary", S.MONTHLY_SUMMARY, S.SUMMARY_KEY,
                            insert_only=["id"], sort_within=[])

ALL_TABLES = [AD_INSIGHTS, ACCOUNT_FREQUENCY, MONTHLY_SUMMARY]


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as that file system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _folder(spark, path)
    return fs.exists(hpath)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder that don't begin with a dot; none if it doesn't exist."""
    fs, hpath = _folder(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(name for name in found if not name.startswith("."))


def _put(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that ends with a line feed; fails if it exists."""
    fs, hpath = _folder(spark, path)
    file = fs.create(hpath, False)
    try:
        file.write(f"{text}\n".encode())
    finally:
        file.close()


def _text(spark: SparkSession, path: str) -> str | None:
    """A small file's text, or None if its writer stopped half-way."""
    fs, hpath = _folder(spark, path)
    file = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()
    return text if text.endswith("\n") else None


def _list_text(folders: dict[tuple, str]) -> str:
    return json.dumps(sorted([*values, folder] for values, folder in folders.items()))


class TableStore:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, day_partitions: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_partitions = day_partitions

    def partition_by(self, spec: TableSpec) -> list[str]:
        """Partition columns of a table in this store, outermost first."""
        day = [spec.day_column] if self.day_partitions and spec.day_column else []
        return ["month_year", *day]

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def _current(self, spec: TableSpec) -> tuple[int, dict[tuple, str]]:
        """Number of the latest complete list of a table, and the folder it names for each partition."""
        top = f"{self.path(spec)}/_current"
        for number in sorted(map(int, _names(self.spark, top)), reverse=True):
            if (text := _text(self.spark, f"{top}/{number}")) is not None:
                return number, {tuple(values): folder for *values, folder in json.loads(text)}
        return 0, {}

    def _publish(self, spec: TableSpec, number: int, folders: dict[tuple, str]) -> None:
        """Make ``folders`` the table, unless another job wrote it since list ``number`` was read."""
        _put(self.spark, f"{self.path(spec)}/_current/{number + 1}", _list_text(folders))

    def exists(self, spec: TableSpec) -> bool:
        return self._current(spec)[0] > 0

    def read(self, spec: TableSpec, months: list[str] | None = None,
             days: list[dt.date] | None = None) -> DataFrame:
        """The table under its declared schema; a table not written yet reads as empty.

        ``months`` and ``days`` restrict the read to those partitions; others
        are never listed or opened.
        """
        folders = sorted({f"{self.path(spec)}/{folder}" for values, folder in self._current(spec)[1].items()
                          if (months is None or values[0] in months)
                          and (days is None or len(values) == 1 or values[1] in map(str, days))})
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        rows = self.spark.read.schema(spec.schema).parquet(*folders)
        return rows if days is None else rows.where(F.col(spec.day_column).isin(days))

    def unused(self, spec: TableSpec) -> list[str]:
        """Folders of the table's earlier states, and of writes that never finished."""
        used = {f"{self.path(spec)}/{folder}" for folder in self._current(spec)[1].values()}
        found = [f"{self.path(spec)}/{name}" for name in _names(self.spark, self.path(spec)) if name != "_current"]
        for _ in self.partition_by(spec):
            found = [f"{folder}/{name}" for folder in found for name in _names(self.spark, folder) if "=" in name]
        return [folder for folder in found if folder not in used]

    def create_missing(self) -> None:
        """Create empty tables where none exist."""
        for spec in ALL_TABLES:
            if not self.exists(spec):
                self._publish(spec, 0, {})

    def months(self, batch: DataFrame) -> list[str]:
        """Distinct months of a batch: one small aggregate, bounded by the calendar."""
        return sorted(r[0] for r in batch.select("month_year").distinct().collect())

    def partitions(self, spec: TableSpec, batch: DataFrame) -> list[tuple]:
        """Distinct partition values of a batch, or of rows with its dates: one small aggregate, bounded by the calendar."""
        if "month_year" not in batch.columns:
            batch = batch.select("date_start", month_key("date_start").alias("month_year"))
        return sorted(tuple(r) for r in batch.select(*self.partition_by(spec)).distinct().collect())

    def merge(self, spec: TableSpec, batch: DataFrame, now: dt.datetime | Column,
              dated: DataFrame | None = None, latest_wins: bool = True) -> list[str]:
        """Upsert ``batch`` (one row per key) into the table; returns the touched months.

        ``dated`` are the rows that the batch is made from: with them, finding
        the touched partitions does not compute the batch.

        Matched keys take every batch column, nulls included, keeping the
        insert-only columns of the stored row; new keys are inserted; stored
        keys absent from the batch stay. ``updated_at`` comes from the batch
        (its delivery time) or else is ``now``. With ``latest_wins`` a stored
        row of a later delivery stays, so fetches may be applied in any order;
        without it the batch replaces every row it matches. An empty batch
        writes nothing.
        """
        cols = S.names(spec.schema)
        touched = self.partitions(spec, batch if dated is None else dated)
        months = sorted({t[0] for t in touched})
        days = sorted({t[1] for t in touched}) if len(self.partition_by(spec)) > 1 else None
        if not months:
            return []
        now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
        new = batch if "updated_at" in batch.columns else batch.withColumn("updated_at", now_col)
        if "created_at" in cols and "created_at" not in batch.columns:
            new = new.withColumn("created_at", F.col("updated_at"))
        new = new.select(*cols).withColumn("_new", F.lit(True))
        old = self.read(spec, months, days).withColumn("_old", F.lit(True))
        # Only report tables carry delivery times.
        applies = F.col("n._new").isNotNull()
        if latest_wins and spec.day_column and "updated_at" in batch.columns:
            applies = applies & (F.col("o._old").isNull() | (F.col("n.updated_at") >= F.col("o.updated_at")))
        j = old.alias("o").join(new.alias("n"), spec.key, "full_outer")
        out = []
        for c in cols:
            if c in spec.key:
                out.append(F.col(c))
            elif c == "created_at" and latest_wins:
                # First write wins; with out-of-order arrival the earlier delivery is the first.
                out.append(F.least(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c))
            elif c in spec.insert_only:
                out.append(F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c))
            else:
                out.append(F.when(applies, F.col(f"n.{c}"))
                           .otherwise(F.col(f"o.{c}")).alias(c))
        merged = j.select(*out)
        self.write(spec, merged)
        return months

    def write(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` (others untouched)."""
        self._publish(spec, *self._written(spec, rows))

    def _written(self, spec: TableSpec, rows: DataFrame) -> tuple[int, dict[tuple, str]]:
        """Write ``rows`` beside the table: the number of its latest list, and what the next one names.

        Rows are brought together by partition, and Spark splits a partition
        that is larger than others over several tasks. Files are sorted, so
        they carry tight min/max statistics.
        """
        number, folders = self._current(spec)
        version = str(time.time_ns())
        # The partition columns stay in the files: folders are read one by one.
        named = {f"_{c}": F.col(c) for c in self.partition_by(spec)}
        placed = rows.select(*S.names(spec.schema)).withColumns(named).hint("rebalance", *map(F.col, named))
        placed.sortWithinPartitions(*named, *spec.sort_within).write.partitionBy(*named).parquet(f"{self.path(spec)}/{version}")
        new = [version]
        for _ in named:
            new = [f"{folder}/{name}" for folder in new for name in _names(self.spark, f"{self.path(spec)}/{folder}") if "=" in name]
        return number, folders | {tuple(part.partition("=")[2] for part in folder.split("/")[1:]): folder for folder in new}

    def write_together(self, tables: list[tuple[TableSpec, DataFrame]]) -> None:
        """Write several tables that only make sense together.

        Their new lists are noted in one file before the first of them
        appears. If the job stops in between, :meth:`finish_together` adds the rest.
        """
        lists = {spec.name: self._written(spec, rows) for spec, rows in tables}
        names = _names(self.spark, f"{self.root}/_together")
        _put(self.spark, f"{self.root}/_together/{max(map(int, names), default=0) + 1}", json.dumps(
            {name: [number, [[*values, folder] for values, folder in folders.items()]] for name, (number, folders) in lists.items()}))
        self.finish_together()

    def finish_together(self) -> None:
        """Complete the last common write, if there was one. Call it before a job reads tables that are written together."""
        for name in sorted(_names(self.spark, f"{self.root}/_together"), key=int, reverse=True):
            if note := _text(self.spark, f"{self.root}/_together/{name}"):
                for table, (number, folders) in json.loads(note).items():
                    if not _exists(self.spark, f"{self.root}/{table}/_current/{number + 1}"):
                        _put(self.spark, f"{self.root}/{table}/_current/{number + 1}", _list_text({tuple(v): f for *v, f in folders}))
                return
