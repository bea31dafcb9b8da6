"""Hand-derived results on a small order database with odd rows: a NULL
state, orders without lines, an unsold product, a NULL price, a price near
the decimal(6,2) ceiling and an idle manufacturer. All names are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderflow.plans import jobs, prices, reports
from orderflow.sources.tables import CUSTOMER_STATS_SCHEMA, SCHEMAS
from orderflow.operators.validation import BatchRejected

d = dt.date


@pytest.fixture(scope="module")
def db(spark):
    s = SCHEMAS
    shoppers = spark.createDataFrame(
        [
            (101, "Ana", "Alba", "A Co", None, None, None, "CA", "94001", None, None),
            (102, "Bo", "Baez", "B Co", None, None, None, "CA", "94002", None, None),
            (103, "Cy", "Cruz", "C Co", None, None, None, "NY", "10001", None, None),
            (104, "Di", "Diaz", "D Co", None, None, None, None, "94003", None, None),
            (105, "Ed", "Egan", "E Co", None, None, None, "TX", "75001", None, None),
        ],
        s["shoppers"],
    )
    orders = spark.createDataFrame(
        [
            (1001, 101, d(2024, 1, 5), None, None), (1002, 101, d(2024, 2, 10), None, None),
            (1003, 102, d(2024, 1, 20), None, None), (1004, 103, d(2024, 1, 25), None, None),
            (1005, 104, d(2024, 3, 1), None, None), (1006, 101, d(2024, 3, 15), None, None),
        ],
        s["purchase_orders"],
    )
    at = dt.datetime(2024, 4, 1)
    lines = spark.createDataFrame(
        [
            (1, 1001, 1, "HSK", 500, D("10.00"), 1, at), (1, 1002, 2, "NRG", 2, D("20.00"), 2, at),
            (1, 1003, 2, "HSK", 3, D("10.00"), 3, at), (1, 1004, 3, "ANZ", 1, D("999.00"), 4, at),
            (1, 1005, 3, "ANZ", 2, D("499.75"), 5, at),
        ],
        s["order_lines"],
    )
    products = spark.createDataFrame(
        [
            (1, "HSK", D("100.00"), 1, None), (2, "HSK", D("10.05"), 1, None),
            (2, "NRG", D("20.00"), 1, None), (3, "ANZ", D("50.00"), 2, None),
            (4, "ANZ", None, 2, None), (4, "ZZZ", D("9999.99"), 2, None),
        ],
        s["products"],
    )
    types = spark.createDataFrame([(1, "gloves"), (2, "balls"), (3, "nets"), (4, "caps")], s["product_types"])
    makers = spark.createDataFrame(
        [("ANZ", "Anzo", 5), ("HSK", "Hask", 5), ("NRG", "Norg", 7), ("ZZZ", "Idle", 3)], s["manufacturers"]
    )
    return dict(shoppers=shoppers, orders=orders, lines=lines, products=products, types=types, makers=makers)


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_above_average_counts_orders_without_lines_only_in_total(db):
    out = reports.above_average_customers(db["shoppers"], db["orders"], db["lines"])
    assert tuples(out) == [(101, "Alba", "Ana", D("5040.00"), 2, 6)]


def test_ranking_counts_unsold_products_toward_the_threshold(db):
    out = reports.product_revenue_ranking(db["lines"], db["products"], db["types"], db["makers"], min_products=2)
    assert [tuple(r) for r in out.collect()] == [
        (1, "HSK", "gloves", "Hask", D("5000.00"), 500),
        (3, "ANZ", "nets", "Anzo", D("1998.50"), 3),
        (2, "HSK", "balls", "Hask", D("30.00"), 3),
    ]


def test_full_range_buyers_match_on_type_only(db):
    out = reports.full_range_buyers(db["shoppers"], db["orders"], db["lines"], db["products"], ["HSK", "NRG"])
    assert tuples(out) == [(101, "Alba", "HSK", 1, 500), (101, "Alba", "NRG", 2, 2)]


def test_extreme_manufacturers_ignore_idle_and_apply_threshold(db):
    out = reports.extreme_manufacturers(db["lines"], db["makers"], db["types"])
    assert tuples(out) == [("HSK", "Hask", 1, "gloves", 500), ("HSK", "Hask", 2, "balls", 3)]


def test_monthly_top_state_report(db):
    ranking = reports.product_revenue_ranking(db["lines"], db["products"], db["types"], db["makers"], 2)
    out = reports.monthly_top_state_sales(ranking, db["shoppers"], db["orders"], db["lines"], db["types"])
    assert tuples(out.select("month", "description", "customer_name", "orders", "units", "revenue")) == [
        (1, "balls", "Baez, Bo", 1, 3, D("30.00")),
        (1, "gloves", "Alba, Ana", 1, 500, D("5000.00")),
        (2, "balls", "Alba, Ana", 1, 2, D("40.00")),
    ]


def test_catalog_view_keeps_null_price(db):
    out = reports.product_catalog(db["products"], db["types"], db["makers"])
    assert out.count() == 6 and out.filter(F.col("unit_price").isNull()).count() == 1


def test_refresh_stats_updates_inserts_and_leaves_others(spark, db):
    prior = spark.createDataFrame([(101, 0, None, 0), (200, 9, None, 9)], CUSTOMER_STATS_SCHEMA)
    out = jobs.refresh_customer_stats(prior, db["shoppers"], db["orders"], db["lines"], 101, 105)
    expected = [
        (101, 3, d(2024, 3, 15), 2), (102, 1, d(2024, 1, 20), 1), (103, 1, d(2024, 1, 25), 1),
        (104, 1, d(2024, 3, 1), 1), (105, 0, None, 0), (200, 9, None, 9),
    ]
    assert tuples(out) == expected
    again = jobs.refresh_customer_stats(out, db["shoppers"], db["orders"], db["lines"], 101, 105)
    assert tuples(again) == expected


def test_migration_routes_on_exact_threshold(db):
    routed = jobs.route_customers(db["shoppers"], db["orders"], db["lines"], 101, 105)
    assert tuples(routed.select("customer_num", "route")) == [
        (101, "home"), (102, "home"), (103, "low"), (104, "high"), (105, "low"),
    ]


def test_migration_conflict_blocks_everything(spark, db):
    routed = jobs.route_customers(db["shoppers"], db["orders"], db["lines"], 101, 105)
    low = db["shoppers"].filter("customer_num = 103")
    conflicts = jobs.migration_conflicts(routed, {"low": low})
    assert tuples(conflicts) == [(103, "low", "Error en cliente 103")]


def test_reprice_rounds_and_rejects_whole_manufacturer(db):
    lists, rejected = jobs.reprice_products(db["products"], db["lines"], lo="ANZ", hi="ZZZ", pct="0.100")
    assert tuples(lists.select("list", "stock_num", "manu_code", "unit_price")) == sorted([
        ("high", 1, "HSK", D("108.00")), ("low", 2, "HSK", D("11.06")), ("low", 2, "NRG", D("22.00")),
        ("low", 3, "ANZ", D("55.00")), ("low", 4, "ANZ", None),
    ], key=lambda t: (t[0], t[1], t[2]))
    assert tuples(rejected) == [("ZZZ", 1, "Error con el fabricante ZZZ")]


def test_customer_feed_repeats_nulls_and_bad_rows(spark, db):
    # Made-up feed rows: a NULL company overwrite, a new key twice, a NULL key.
    at = dt.datetime(2024, 5, 1)
    feed = spark.createDataFrame(
        [(1, 101, "Alba", "Anita", None, at), (2, 106, "Fox", "Fi", "F Co", at),
         (3, 106, "Fox", "Fia", "F Co", at), (4, None, "Gil", "Gu", "G Co", at),
         (3, 106, "Fox", "Fia", "F Co", at)],
        SCHEMAS["customer_feed"],
    )
    result = jobs.apply_customer_feed(db["shoppers"], feed)
    assert tuples(result.audit.select("idauditoria", "operacion", "customer_num")) == [
        (1, "M", 101), (2, "I", 106), (3, "M", 106),
    ]
    customers = {r["customer_num"]: r for r in result.customers.collect()}
    assert customers[101]["company"] is None and customers[101]["fname"] == "Anita"
    assert customers[106]["fname"] == "Fia" and customers[106]["state"] is None
    assert len(customers) == 6
    assert tuples(result.rejects) == [(4, None, "null key")]


def test_permission_check_rejects_whole_statements(spark, db):
    grants = spark.createDataFrame([(101, "HSK", 1)], SCHEMAS["purchase_permissions"])
    at = dt.datetime(2024, 6, 1)
    new = spark.createDataFrame(
        [(9, 1001, 1, "HSK", 1, D("1.00"), 1, at),
         (9, 1001, 1, "hsk ", 1, D("1.00"), 2, at), (9, 1003, 1, "HSK", 1, D("1.00"), 2, at),
         (9, 9999, 1, "HSK", 1, D("1.00"), 3, at)],
        SCHEMAS["order_lines"],
    )
    verdicts = jobs.check_purchase_permissions(new, db["orders"], grants)
    assert tuples(verdicts) == [(1, 1, 0, True), (2, 2, 1, False), (3, 1, 1, False)]
    violations = jobs.permission_violations(jobs.checked_lines(new, db["orders"], grants))
    assert tuples(violations.select("batch_id", "customer_num")) == sorted([(2, 102), (3, None)], key=str)


def test_price_log_skips_no_ops_and_nulls_then_soft_delete(spark, db):
    at = dt.datetime(2024, 7, 1, 12, 0)
    images = spark.createDataFrame(
        [(1, "before", 1, "HSK", D("100.00"), 1, at, "ana", at), (1, "after", 1, "HSK", D("110.00"), 1, at, "ana", at),
         (1, "before", 2, "HSK", D("10.05"), 1, at, "ana", at), (1, "after", 2, "HSK", D("10.05"), 1, at, "ana", at),
         (1, "before", 3, "ANZ", D("50.00"), 2, at, "ana", at), (1, "after", 3, "ANZ", None, 2, at, "ana", at),
         (1, "before", 4, "ANZ", None, 2, at, "ana", at), (1, "after", 4, "ANZ", D("5.00"), 2, at, "ana", at)],
        SCHEMAS["product_images"],
    )
    empty = spark.createDataFrame([], SCHEMAS["price_history"])
    logged = prices.log_price_changes(images, empty)
    assert tuples(logged.select("stock_historia_id", "stock_num", "manu_code", "unit_price_old",
                                "unit_price_new", "estado")) == [(1, 1, "HSK", D("100.00"), D("110.00"), "A")]
    history = logged.drop("stmt_id")
    deletes = spark.createDataFrame([(7, 1, at, "ana"), (8, 1, at, "ana")], SCHEMAS["history_deletes"])
    once = prices.soft_delete_price_history(history, deletes)
    twice = prices.soft_delete_price_history(once, deletes)
    assert tuples(twice.select("stock_historia_id", "estado")) == [(1, "I")]


def test_catalog_inserts_create_manufacturer_once(spark, db):
    inserts = spark.createDataFrame(
        [(1, 1, "gloves", "NEW", "First", D("5.00")), (2, 9, "hats", "NEW", "Second", D("6.00")),
         (3, 3, "nets", "HSK", "Other", D("7.00"))],
        SCHEMAS["catalog_inserts"],
    )
    created = jobs.new_manufacturers(db["makers"], inserts)
    assert tuples(created) == [("NEW", "First", 1)]
    products = jobs.inserted_products(db["products"], inserts)
    assert products.count() == 9
    view = reports.product_catalog(products, db["types"], db["makers"].unionByName(created))
    assert view.count() == 8


def test_migration_job_writes_nothing_on_conflict(spark, db, tmp_path):
    with pytest.raises(BatchRejected):
        from orderflow.operators.validation import reject_batch

        routed = jobs.route_customers(db["shoppers"], db["orders"], db["lines"])
        reject_batch(routed, jobs.migration_conflicts(routed, {"low": db["shoppers"].filter("customer_num = 103")}))


def test_incremental_stats_equal_a_full_refresh(spark, db):
    at_old, at_new = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    # Made-up newer lines: a new type for 101, a repeat type for 102, a first line for 105's order.
    extra_orders = db["orders"].unionByName(
        spark.createDataFrame([(1007, 105, d(2024, 5, 1), None, None)], SCHEMAS["purchase_orders"])
    )
    old_lines = db["lines"].withColumn("loaded_at", F.lit(at_old).cast("timestamp_ntz"))
    new_lines = spark.createDataFrame(
        [(2, 1006, 3, "ANZ", 1, D("5.00"), 9, at_new), (2, 1003, 2, "HSK", 1, D("5.00"), 9, at_new),
         (1, 1007, 4, "ANZ", 1, None, 9, at_new)],
        SCHEMAS["order_lines"],
    )
    empty = spark.createDataFrame([], CUSTOMER_STATS_SCHEMA)
    prior = jobs.refresh_customer_stats(empty, db["shoppers"], extra_orders, old_lines)
    bought = jobs.bought_types(extra_orders, old_lines)
    merged, _ = jobs.incremental_stats_refresh(prior, bought, db["shoppers"], extra_orders, new_lines)
    full = jobs.refresh_customer_stats(empty, db["shoppers"], extra_orders, old_lines.unionByName(new_lines))
    assert tuples(merged) == tuples(full)
