"""Table helpers and ingest: declared schemas, inserts by name or position,
defaults for omitted columns, typed temp tables and quarantine reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderflow.operators.maintenance import apply_defaults
from orderflow.plans import ingest
from orderflow.sources.tables import (
    SCHEMAS, SchemaMismatch, add_column, append_rows, create_table, define_view, materialize_temp,
    read_declared,
)


def test_read_declared_fails_on_mismatch(spark, tmp_path):
    good = str(tmp_path / "good")
    bad = str(tmp_path / "bad")
    create_table(spark, SCHEMAS["manufacturers"]).write.parquet(good)
    spark.createDataFrame([("A", 1)], "manu_code string, lead_time long").write.parquet(bad)
    assert read_declared(spark, good, SCHEMAS["manufacturers"]).count() == 0
    with pytest.raises(SchemaMismatch):
        read_declared(spark, bad, SCHEMAS["manufacturers"])


def test_append_by_name_and_by_position(spark):
    target = spark.createDataFrame([("HSK", "Hask", 5)], SCHEMAS["manufacturers"])
    by_name = append_rows(target, spark.createDataFrame([("NEW",)], "manu_code string"))
    assert sorted(tuple(r) for r in by_name.collect()) == [("HSK", "Hask", 5), ("NEW", None, None)]
    by_pos = append_rows(target, spark.createDataFrame([("ODD", "Odd")], "a string, b string"), by_position=True)
    assert ("ODD", "Odd", None) in [tuple(r) for r in by_pos.collect()]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id long, usuario string")
    out = apply_defaults(rows, {"usuario": F.lit("someone"), "estado": F.lit("A")})
    assert [tuple(r) for r in out.collect()] == [(1, None, "A")]


def test_add_column_view_and_typed_temp_table(spark, tmp_path):
    df = add_column(spark.createDataFrame([(1,)], "k long"), "status", "string")
    assert df.schema["status"].dataType.simpleString() == "string"
    define_view(df, "with_status", ["key", "state"])
    assert spark.table("with_status").columns == ["key", "state"]
    schema = SCHEMAS["product_types"]
    stored = materialize_temp(spark.createDataFrame([(7, "x")], "stock_num int, description string"),
                              "typed_types", schema, str(tmp_path / "typed"))
    assert stored.schema == schema and spark.table("typed_types").count() == 1


def test_ingest_quarantines_with_first_rule_and_keeps_versions(spark):
    at = dt.datetime(2024, 1, 1)
    # Made-up raw lines: a copy, a NULL quantity, a zero quantity, a NULL price, an orphan,
    # and two versions of one line key.
    lines = spark.createDataFrame(
        [(1, 10, 5, " hsk", 2, D("1.00"), 1, at), (1, 10, 5, " hsk", 2, D("1.00"), 1, at),
         (2, 10, 5, "HSK", None, None, 1, at), (3, 10, 5, "HSK", 0, D("1.00"), 1, at),
         (4, 10, 5, "HSK", 1, None, 1, at), (1, 99, 5, "HSK", 1, D("1.00"), 1, at),
         (5, 10, 5, "HSK", 1, D("1.00"), 1, at), (5, 10, 5, "HSK", 3, D("1.00"), 2, at)],
        SCHEMAS["order_lines"],
    )
    orders = spark.createDataFrame([(10, 1, dt.date(2024, 1, 1), None, None)], SCHEMAS["purchase_orders"])
    clean, bad = ingest.clean_order_lines(lines, orders)
    assert sorted((r["item_num"], r["manu_code"], r["quantity"]) for r in clean.collect()) == [
        (1, "HSK", 2), (5, "HSK", 1), (5, "HSK", 3),
    ]
    assert sorted((r["item_num"], r["reason"]) for r in bad.collect()) == [
        (1, "unknown order"), (2, "null quantity"), (3, "quantity not positive"), (4, "null price"),
    ]
