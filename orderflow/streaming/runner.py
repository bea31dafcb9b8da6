"""Shared plumbing of the streaming jobs.

Every job reads Parquet files landing in a folder, runs micro-batches with
``trigger(availableNow=True)`` (all files present at start, split by
``maxFilesPerTrigger``), and writes from ``foreachBatch`` into folders named
by batch id. A batch that is replayed after a failure overwrites its own
folder with the same rows, so outputs are exactly once. Jobs whose state is
a table keep it in buckets of keys: batch ``n`` reads the buckets that it
touches as earlier batches left them, and writes new versions of only those.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.tables import path_exists

BatchHandler = Callable[[DataFrame, int], None]


def file_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in ``source_dir``, oldest first; all that are there per batch by default."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    name: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now through ``handler`` and wait for the end."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return query


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Overwrite the output folder of one micro-batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All batch folders under ``root`` as one table with a ``batch`` column."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return reader.parquet(os.path.join(root, "batch=*"))


def new_rows(batch: DataFrame, root: str, batch_id: int, columns: list[str], at: str) -> DataFrame:
    """Distinct rows of a micro-batch that no earlier batch wrote under ``root``.

    Rows are kept in folders by day of ``at`` (see :func:`write_new_rows`), so
    only the days that the batch touches are read, however late its rows are.
    Every column in ``columns`` must agree, NULLs included.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(columns).withColumn("arrival_day", F.to_date(at))
    if not path_exists(spark, root):
        return rows
    first, last = rows.agg(F.min("arrival_day"), F.max("arrival_day")).first()
    schema = T.StructType([*batch.schema.fields, T.StructField("arrival_day", T.DateType())])
    day = F.col("arrival_day")
    written = read_batches(spark, root, schema).where(F.col("batch") < batch_id)
    written = written.where(day.isNull() if first is None else day.between(first, last) | day.isNull())
    same = [rows[c].eqNullSafe(written[c]) for c in [*columns, "arrival_day"]]
    return rows.join(written, same, "left_anti")


def write_new_rows(batch: DataFrame, root: str, batch_id: int, columns: list[str], at: str) -> DataFrame:
    """Store the new rows of a micro-batch and read them back, without the day."""
    write_batch(new_rows(batch, root, batch_id, columns, at), root, batch_id, partition_by=["arrival_day"])
    return batch.sparkSession.read.schema(batch.schema).parquet(batch_path(root, batch_id))


class VersionedTable:
    """A table kept as one version per micro-batch under ``root/batch=<id>``.

    Batch ``n`` reads version ``n - 1`` (or the initial table before the
    first batch) and writes version ``n``.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Callable[[], DataFrame]):
        self.spark = spark
        self.root = root
        self.initial = initial

    def _versions(self) -> list[int]:
        if not path_exists(self.spark, self.root):
            return []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [
            int(status.getPath().getName().split("=", 1)[1])
            for status in fs.listStatus(hpath)
            if status.getPath().getName().startswith("batch=")
        ]

    def _read(self, ids: list[int]) -> DataFrame:
        if not ids:
            return self.initial()
        return self.spark.read.parquet(batch_path(self.root, max(ids)))

    def before(self, batch_id: int) -> DataFrame:
        """The newest version older than ``batch_id``."""
        return self._read([v for v in self._versions() if v < batch_id])

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        write_batch(df, self.root, batch_id)
        return self.spark.read.parquet(batch_path(self.root, batch_id))

    def latest(self) -> DataFrame:
        """The newest version written, or the initial table if none was."""
        return self._read(self._versions())


class BucketedTable:
    """A keyed table of which each micro-batch rewrites only the buckets it touches.

    Bucket ``b`` as batch ``n`` left it lies in ``root/batch=<n>/bucket=<b>``; the
    starting table is batch -1. The newest version of every bucket makes up the
    current table. A replayed batch reads versions older than its own, so it
    writes the same again. Rows are added and changed, never removed.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], initial: DataFrame, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.schema = initial.schema
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self.written: set[str] = set()
        if not path_exists(spark, os.path.join(batch_path(root, -1), "_SUCCESS")):
            self._write(initial, -1)

    def _versions(self) -> dict[int, list[int]]:
        """Batches that wrote each bucket, oldest first."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "batch=*", "bucket=*"))
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, list[int]] = {}
        for status in fs.globStatus(pattern):
            path = status.getPath()
            number = lambda p: int(p.getName().split("=", 1)[1])
            found.setdefault(number(path), []).append(number(path.getParent()))
        return {bucket: sorted(batches) for bucket, batches in found.items()}

    def _path(self, batch_id: int, bucket: int) -> str:
        return os.path.join(batch_path(self.root, batch_id), f"bucket={bucket}")

    def _read(self, chosen: dict[int, int]) -> DataFrame:
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(n, b) for b, n in chosen.items()])

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.withColumn("bucket", self.bucket).repartition("bucket"), self.root, batch_id, ["bucket"])

    def before(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """The buckets with keys of ``changes``, as the batches before ``batch_id`` left them."""
        touched = {r["bucket"] for r in changes.select(self.bucket.alias("bucket")).distinct().collect()}
        older = {b: [n for n in batches if n < batch_id] for b, batches in self._versions().items() if b in touched}
        return self._read({b: batches[-1] for b, batches in older.items() if batches})

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the touched buckets anew, and remove versions of them that this run wrote
        and that no replay can need any more."""
        self._write(rows, batch_id)
        jvm = self.spark.sparkContext._jvm
        for bucket, batches in self._versions().items():
            if batch_id in batches:
                self.written.add(self._path(batch_id, bucket))
                for old in batches[: max(0, batches.index(batch_id) - 1)]:
                    if (path := self._path(old, bucket)) in self.written:
                        self.written.remove(path)
                        place = jvm.org.apache.hadoop.fs.Path(path)
                        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    def latest(self) -> DataFrame:
        """The current table."""
        return self._read({b: batches[-1] for b, batches in self._versions().items()})
