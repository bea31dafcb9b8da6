"""Streaming jobs equal their batch forms, and resume from the checkpoint
without losing or repeating rows when more files land between runs."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from orderflow.plans import jobs, prices
from orderflow.sources.tables import load_tables
from orderflow.streaming import lines as line_streams
from orderflow.streaming import prices as price_streams
from orderflow.streaming import tables as table_streams


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001") if os.environ.get("TEST_DATA_DIR") else pytest.skip()


def land(df, order_by, landing, files, first=0):
    """Write ``df`` as ``files`` arrival-ordered files into ``landing``, newest last."""
    staging = os.path.join(tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(landing)), "files")
    df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    parts = sorted(p for p in os.listdir(staging) if p.startswith("part-"))
    base = time.time() - 1000
    for i, name in enumerate(parts, start=first):
        target = os.path.join(landing, f"{i:04d}-{name}")
        os.rename(os.path.join(staging, name), target)
        os.utime(target, (base + i, base + i))
    return len(parts)


def split(df, column):
    """Rows before and from the median of ``column``."""
    micros = F.unix_micros(F.col(column).cast("timestamp"))
    cut = df.select(F.median(micros)).first()[0]
    return df.filter(micros < cut), df.filter(micros >= cut)


def tuples(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_price_history_stream_resumes_and_matches_batch(spark, small_dir, tmp_path):
    images, history = load_tables(spark, small_dir, "product_images", "price_history")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first, second = split(images, "arrived_at")
    order = ["arrived_at", "stmt_id", "image", "stock_num", "manu_code"]
    n = land(first, order, landing, 3)
    price_streams.stream_price_history(spark, landing, history, out, ckpt)
    land(second, order, landing, 3, first=n)
    streamed = price_streams.stream_price_history(spark, landing, history, out, ckpt)
    batch = prices.log_price_changes(images, history)
    cols = ["stmt_id", "stock_num", "manu_code", "fechahora", "usuario", "unit_price_old", "unit_price_new", "estado"]
    assert tuples(streamed, *cols) == tuples(batch, *cols)
    ids = [r["stock_historia_id"] for r in streamed.collect()]
    top = history.agg(F.max("stock_historia_id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > top


def test_hourly_changes_write_no_folder_for_each_day(spark, tmp_path):
    # Made up for the test: one price change a day for 300 days, each image landing within two days.
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    at = "timestamp_ntz'2020-01-01 10:30:00' + make_interval(0, 0, 0, cast(id as int))"
    both = spark.range(300).selectExpr("id AS stmt_id", "explode(array('before', 'after')) AS image", f"{at} AS stmt_at")
    images = both.selectExpr(
        "stmt_id", "image", "1L AS stock_num", "'ABC' AS manu_code",
        "cast(if(image = 'before', 1, 2) AS decimal(6,2)) AS unit_price", "1 AS unit_code", "stmt_at", "'user' AS stmt_user",
        "stmt_at + make_interval(0, 0, 0, 0, cast(if(image = 'after', stmt_id % 48, 0) AS int)) AS arrived_at",
    )
    first, second = split(images, "arrived_at")
    order = ["arrived_at", "stmt_id", "image", "stock_num", "manu_code"]
    n = land(first, order, landing, 3)
    price_streams.stream_hourly_price_changes(spark, landing, out, ckpt, files_per_batch=2)
    land(second, order, landing, 3, first=n)
    hours = price_streams.stream_hourly_price_changes(spark, landing, out, ckpt, files_per_batch=2)
    expected = images.where("image = 'after'").select(F.date_trunc("hour", "stmt_at").cast("timestamp_ntz").alias("window_start"))
    assert tuples(hours, *hours.columns) == tuples(expected.selectExpr("*", "1L", "1L AS p", "1L AS s"), "window_start", "1", "p", "s")
    folders = [name for _, names, _ in os.walk(os.path.join(out, "changes")) for name in names]
    assert len(folders) < 30


def test_customer_feed_stream_matches_batch(spark, small_dir, tmp_path):
    shoppers, feed = load_tables(spark, small_dir, "shoppers", "customer_feed")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(feed, ["received_at", "seq"], landing, 4)
    final = table_streams.stream_customer_feed(spark, landing, shoppers, out, ckpt)
    batch = jobs.apply_customer_feed(shoppers, feed)
    cols = final.columns
    assert tuples(final, *cols) == tuples(batch.customers, *cols)
    audit = table_streams.stream_audit(spark, out)
    assert tuples(audit, "seq", "operacion", "customer_num") == tuples(batch.audit, "seq", "operacion", "customer_num")
    ordered = [r["idauditoria"] for r in audit.orderBy("seq").collect()]
    assert ordered == sorted(ordered) and len(set(ordered)) == len(ordered)


def test_history_delete_stream_is_idempotent(spark, small_dir, tmp_path):
    history, deletes = load_tables(spark, small_dir, "price_history", "history_deletes")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    n = land(deletes, ["requested_at", "stmt_id", "stock_historia_id"], landing, 3)
    table_streams.stream_history_deletes(spark, landing, history, out, ckpt)
    land(deletes, ["requested_at", "stmt_id", "stock_historia_id"], landing, 2, first=n)
    final = table_streams.stream_history_deletes(spark, landing, history, out, ckpt)
    batch = prices.soft_delete_price_history(history, deletes)
    assert tuples(final, *final.columns) == tuples(batch, *final.columns)


def test_dedupe_stream_drops_copies_across_batches(spark, small_dir, tmp_path):
    (lines,) = load_tables(spark, small_dir, "order_lines")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(lines, ["loaded_at", "batch_id", "order_num", "item_num"], landing, 5)
    streamed = line_streams.stream_order_line_dedupe(spark, landing, out, ckpt)
    assert tuples(streamed, *lines.columns) == tuples(lines.distinct(), *lines.columns)


def test_permission_gate_stream_matches_batch(spark, small_dir, tmp_path):
    lines, orders, grants = load_tables(spark, small_dir, "order_lines", "purchase_orders", "purchase_permissions")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(lines, ["loaded_at", "batch_id", "order_num", "item_num"], landing, 4)
    verdicts = line_streams.stream_permission_gate(spark, landing, orders, grants, out, ckpt)
    batch = jobs.check_purchase_permissions(lines, orders, grants)
    assert tuples(verdicts, *batch.columns) == tuples(batch, *batch.columns)
    routed = spark.read.parquet(os.path.join(out, "lines"))
    assert routed.count() == lines.count()
    accepted = {r["batch_id"] for r in verdicts.filter("accepted").collect()}
    assert all(
        str(r["batch_id"] in accepted).lower() == str(r["accepted"]).lower()
        for r in routed.select("batch_id", "accepted").collect()
    )
