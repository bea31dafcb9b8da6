"""Streaming jobs over order lines as they are loaded: running manufacturer
totals, exact-repeat removal, late-load alerts and the permission gate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import line_amount, money, norm_code
from orderflow.plans.jobs import checked_lines, route_statement_lines
from orderflow.plans.quality import late_loaded_lines
from orderflow.sources.tables import SCHEMAS, write_table
from orderflow.streaming.runner import batch_path, file_stream, read_batches, run_available, write_batch, write_new_rows

LINE_SCHEMA = SCHEMAS["order_lines"]
LINE_COLUMNS = LINE_SCHEMA.fieldNames()


def stream_manufacturer_units(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running lines, units and revenue per manufacturer.

    A streaming aggregation in update mode: Spark's state store keeps one
    row per manufacturer, and each batch writes only the totals it changed
    to ``out/updates/batch=<id>``. The current table is the newest update of
    each manufacturer.
    """
    lines = file_stream(spark, source_dir, LINE_SCHEMA, files_per_batch)
    totals = lines.groupBy(norm_code("manu_code").alias("manu_code")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("revenue"),
    )
    updates = os.path.join(out, "updates")

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, updates, batch_id)

    run_available(totals, handle, checkpoint, "stream_manufacturer_units", output_mode="update")
    return current_totals(spark, updates)


def current_totals(spark: SparkSession, updates: str) -> DataFrame:
    """The newest total of each manufacturer across all update batches."""
    newest = read_batches(spark, updates).groupBy("manu_code").agg(
        F.max_by(F.struct("lines", "units", "revenue"), "batch").alias("_t")
    )
    return newest.select(
        "manu_code",
        F.col("_t.lines").cast("long").alias("lines"),
        F.col("_t.units").cast("long").alias("units"),
        money(F.col("_t.revenue")).alias("revenue"),
    )


def stream_order_line_dedupe(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Pass each distinct order line on once, even when a copy arrives in a later batch.

    A batch is compared with the lines already written for the days of its own
    ``loaded_at`` values. So a line is never lost for being late, and what must
    be read stays bounded by those days while the stream runs for years.
    """
    lines = file_stream(spark, source_dir, LINE_SCHEMA, files_per_batch)
    rows = os.path.join(out, "rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(batch, rows, batch_id, LINE_COLUMNS, "loaded_at")

    run_available(lines, handle, checkpoint, "stream_order_line_dedupe")
    return read_batches(spark, rows, LINE_SCHEMA).select(*LINE_COLUMNS)


def stream_late_line_alerts(
    spark: SparkSession,
    source_dir: str,
    orders: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    max_days: int = 30,
) -> DataFrame:
    """Alert on lines loaded more than ``max_days`` after their order date.

    A stateless stream-static join against the orders table; each batch
    appends its alerts to ``out/alerts/batch=<id>``.
    """
    lines = file_stream(spark, source_dir, LINE_SCHEMA, files_per_batch)
    alerts = late_loaded_lines(lines, orders, max_days)
    root = os.path.join(out, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    run_available(alerts, handle, checkpoint, "stream_late_line_alerts")
    return read_batches(spark, root).select(*alerts.columns)


def stream_permission_gate(
    spark: SparkSession,
    source_dir: str,
    orders: DataFrame,
    permissions: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check every arriving line's permission and settle whole statements.

    A statement (``batch_id``) may span many micro-batches, and nothing in
    the data says when it is complete, so each batch stores its checked
    lines and per-statement counts (``out/checked``, ``out/counts``). Once
    the input is drained, :func:`settle_statements` sums the counts and
    routes every stored line by its statement's verdict to
    ``out/lines/accepted=true`` (items) or ``accepted=false`` (quarantine).
    Returns the verdict per statement.
    """
    lines = file_stream(spark, source_dir, LINE_SCHEMA, files_per_batch)
    checked = checked_lines(lines, orders, permissions)
    checked_root = os.path.join(out, "checked")
    counts_root = os.path.join(out, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, checked_root, batch_id)
        stored = spark.read.parquet(batch_path(checked_root, batch_id))
        counts = stored.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("violates"), 1)).alias("violations"),
        )
        write_batch(counts, counts_root, batch_id)

    run_available(checked, handle, checkpoint, "stream_permission_gate")
    return settle_statements(spark, out)


def settle_statements(spark: SparkSession, out: str) -> DataFrame:
    """Verdict per statement from all counts; route stored lines by it."""
    counts = read_batches(spark, os.path.join(out, "counts"))
    verdicts = counts.groupBy("batch_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("violations").cast("long").alias("violations"),
    ).withColumn("accepted", F.col("violations") == 0)
    write_table(verdicts, os.path.join(out, "verdicts"))
    verdicts = spark.read.parquet(os.path.join(out, "verdicts"))
    stored = read_batches(spark, os.path.join(out, "checked")).drop("batch")
    route_statement_lines(stored, verdicts, out)
    return verdicts
