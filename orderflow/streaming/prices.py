"""Streaming price history: log price changes as before/after images arrive,
and count logged changes per hour of statement time.

The images of one statement may arrive in different micro-batches, hours
apart and out of statement order. A stream-stream inner join keeps each
unpaired image in Spark's state store until its partner arrives; the
watermark on statement time (rows arrive at most ``max_delay`` after it)
lets Spark drop state that can no longer pair.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.plans.prices import IMAGE_KEY, LOG_COLUMNS, history_rows
from orderflow.sources.tables import SCHEMAS
from orderflow.streaming.runner import (
    VersionedTable, batch_path, file_stream, path_exists, read_batches, run_available, write_batch,
)

MAX_DELAY = "48 hours"
LEDGER_SCHEMA = T.StructType(
    [T.StructField("max_id", T.LongType()), T.StructField("watermark", T.TimestampNTZType())]
)


def paired_images(images: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Streaming before/after pairs of one statement and product whose price changed.

    Watermarks need a zone-aware timestamp, so the event time is the
    statement time cast to ``timestamp``; both images of a statement share it.
    """
    timed = images.withColumn("event_at", F.col("stmt_at").cast("timestamp")).withWatermark(
        "event_at", max_delay
    )
    before = timed.filter(F.col("image") == "before").select(
        *[F.col(c).alias(f"b_{c}") for c in IMAGE_KEY],
        F.col("event_at").alias("b_event_at"),
        F.col("unit_price").alias("unit_price_old"),
    )
    after = timed.filter(F.col("image") == "after").select(
        *IMAGE_KEY, "event_at", "stmt_at", "stmt_user", F.col("unit_price").alias("unit_price_new")
    )
    cond = [F.col(f"b_{c}") == F.col(c) for c in IMAGE_KEY] + [F.col("b_event_at") == F.col("event_at")]
    joined = before.join(after, cond, "inner")
    return joined.filter(F.col("unit_price_old") != F.col("unit_price_new")).select(
        *IMAGE_KEY, "stmt_at", "stmt_user", "unit_price_old", "unit_price_new"
    )


def _ledger(spark: SparkSession, root: str, start_id: int) -> VersionedTable:
    return VersionedTable(
        spark, root, lambda: spark.createDataFrame([(start_id, None)], LEDGER_SCHEMA)
    )


def stream_price_history(
    spark: SparkSession,
    source_dir: str,
    history: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each micro-batch's new history rows to ``out/rows/batch=<id>``.

    Ids continue after the history's maximum and increase with
    (stmt_id, stock_num, manu_code) within a batch; a small ledger per batch
    carries the largest id forward. Returns every row logged so far.
    """
    start_id = history.agg(F.coalesce(F.max("stock_historia_id"), F.lit(0).cast("long"))).first()[0]
    ledger = _ledger(spark, os.path.join(out, "ledger"), start_id)
    rows_root = os.path.join(out, "rows")

    def handle(pairs: DataFrame, batch_id: int) -> None:
        last = ledger.before(batch_id).first()["max_id"]
        logged = history_rows(pairs, last)
        write_batch(logged, rows_root, batch_id)
        stored = spark.read.parquet(batch_path(rows_root, batch_id))
        top = stored.agg(F.max("stock_historia_id")).first()[0]
        ledger.write(spark.createDataFrame([(top if top is not None else last, None)], LEDGER_SCHEMA), batch_id)

    images = file_stream(spark, source_dir, SCHEMAS["product_images"], files_per_batch)
    run_available(paired_images(images), handle, checkpoint, "stream_price_history")
    return read_batches(spark, rows_root, _log_schema()).select(*LOG_COLUMNS)


def _log_schema() -> T.StructType:
    base = SCHEMAS["price_history"]
    return T.StructType(base.fields + [T.StructField("stmt_id", T.LongType())])


CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("stmt_id", T.LongType()),
        T.StructField("stock_num", T.LongType()),
        T.StructField("manu_code", T.StringType()),
        T.StructField("stmt_at", T.TimestampNTZType()),
        T.StructField("window_start", T.TimestampNTZType()),
    ]
)
HOUR_COLUMNS = ["window_start", "changes", "products", "statements"]


def hour_counts(changes: DataFrame) -> DataFrame:
    """Logged changes, distinct products and statements per hour of statement time."""
    return changes.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.countDistinct("stock_num", "manu_code").cast("long").alias("products"),
        F.countDistinct("stmt_id").cast("long").alias("statements"),
    )


def stream_hourly_price_changes(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    max_delay: dt.timedelta = dt.timedelta(hours=48),
) -> DataFrame:
    """Count logged price changes per statement hour, emitting each hour once.

    Each batch stores its logged changes together with those of hours that
    earlier batches left open, and advances a watermark: the latest statement
    time logged, less ``max_delay``. Since rows arrive in arrival order and at
    most ``max_delay`` after their statement, an hour ending at or before the
    watermark can receive no more rows; it is then counted exactly and written
    once. So a batch reads and writes its own changes and those of the last
    ``max_delay`` only, however many days they span. When the input is drained,
    the hours still open are written by a final step, so no change is dropped as late.
    """
    hours_root = os.path.join(out, "hours")
    ledger = _ledger(spark, os.path.join(out, "ledger"), 0)
    stored_changes = _changes(spark, out)

    def handle(pairs: DataFrame, batch_id: int) -> None:
        previous = ledger.before(batch_id).first()["watermark"]
        arrived = pairs.select(
            "stmt_id", "stock_num", "manu_code", "stmt_at",
            F.date_trunc("hour", "stmt_at").cast("timestamp_ntz").alias("window_start"),
        )
        changes = stored_changes.write(_open(stored_changes.before(batch_id).unionByName(arrived), previous), batch_id)
        latest = changes.agg(F.max("stmt_at")).first()[0]
        candidate = None if latest is None else latest - max_delay
        watermark = max([w for w in (previous, candidate) if w is not None], default=None)
        if watermark is not None and watermark != previous:
            write_batch(hour_counts(changes.filter(_hour_end() <= _ts(watermark))), hours_root, batch_id)
        ledger.write(spark.createDataFrame([(None, watermark)], LEDGER_SCHEMA), batch_id)

    images = file_stream(spark, source_dir, SCHEMAS["product_images"], files_per_batch)
    run_available(paired_images(images), handle, checkpoint, "stream_hourly_price_changes")
    return finish_hours(spark, out)


def finish_hours(spark: SparkSession, out: str) -> DataFrame:
    """Write the hours still open once the input is drained; return every hour."""
    hours_root = os.path.join(out, "hours")
    watermark = _ledger(spark, os.path.join(out, "ledger"), 0).latest().first()["watermark"]
    hour_counts(_open(_changes(spark, out).latest(), watermark)).write.mode("overwrite").parquet(os.path.join(out, "hours_at_end"))
    closed = spark.read.parquet(os.path.join(out, "hours_at_end")).select(*HOUR_COLUMNS)
    if not path_exists(spark, hours_root):
        return closed
    return read_batches(spark, hours_root).select(*HOUR_COLUMNS).unionByName(closed)


def _changes(spark: SparkSession, out: str) -> VersionedTable:
    """The logged changes of each batch and of the hours open before it."""
    return VersionedTable(spark, os.path.join(out, "changes"), lambda: spark.createDataFrame([], CHANGE_SCHEMA))


def _open(changes: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Changes of the hours that ``watermark`` has not closed."""
    return changes if watermark is None else changes.filter(_hour_end() > _ts(watermark))


def _hour_end():
    return F.col("window_start") + F.expr("INTERVAL 1 HOUR")


def _ts(value: dt.datetime):
    """A zone-less timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
