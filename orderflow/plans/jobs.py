"""Table-maintenance jobs: customer statistics, customer migration, volume
repricing, the audited customer feed, purchase-permission checks and inserts
through the catalog view.

Each job is a function of DataFrames that returns the next versions of the
tables it maintains (plus audit or reject rows), and a ``*_job`` or
``run_*`` entry point that reads the inputs, validates, and only then
writes. Row-at-a-time loops of the original procedures are joins and
aggregates here; all-or-nothing and per-group atomicity are decided on the
data before any write.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import (
    line_amount, message, norm_code, round_half_away, too_long, uplift,
)
from orderflow.operators.maintenance import (
    apply_feed, assign_ids, insert_missing_parents, mark_rows, number_rows, route_rows, upsert,
)
from orderflow.operators.relational import distinct_per_key
from orderflow.operators.validation import reject_groups, reject_rows
from orderflow.plans.common import customer_lines
from orderflow.plans.reports import product_catalog
from orderflow.plans.sales import permission_grants
from orderflow.session import work_dir
from orderflow.sources.tables import (
    AUDIT_SCHEMA, CUSTOMER_COLUMNS, CUSTOMER_COPY_COLUMNS, CUSTOMER_STATS_SCHEMA, SCHEMAS,
    conform, load_tables, scan_table, write_table,
)
from orderflow.streaming.runner import batch_path, read_batches, write_batch

STATS_COLUMNS = ["ordersqty", "maxdate", "uniqueProducts"]


# --- customer statistics -----------------------------------------------------------

def _in_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    if lo is not None:
        df = df.filter(F.col(column) >= lo)
    if hi is not None:
        df = df.filter(F.col(column) <= hi)
    return df


def customer_stats(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order count, latest order date and distinct product types per customer.

    Orders and lines are aggregated separately so lines never multiply order
    counts, and before they meet the customers, so a customer with very many of
    them is spread over many tasks. A customer without orders gets (0, NULL, 0).
    """
    keys = customers.select("customer_num")
    order_stats = orders.groupBy("customer_num").agg(
        F.count(F.lit(1)).alias("ordersqty"), F.max("order_date").alias("maxdate")
    )
    type_stats = distinct_per_key(
        customer_lines(lines, orders, "stock_num"), "customer_num", "stock_num", "uniqueProducts"
    )
    return keys.join(order_stats, "customer_num", "left").join(type_stats, "customer_num", "left").select(
        "customer_num",
        F.coalesce(F.col("ordersqty"), F.lit(0)).cast("int").alias("ordersqty"),
        "maxdate",
        F.coalesce(F.col("uniqueProducts"), F.lit(0)).cast("int").alias("uniqueProducts"),
    )


def refresh_customer_stats(
    stats: DataFrame, shoppers: DataFrame, orders: DataFrame, lines: DataFrame, lo=None, hi=None
) -> DataFrame:
    """Upsert statistics of every shopper in [lo, hi]; other rows stay as they were."""
    in_range = _in_range(shoppers.select("customer_num"), "customer_num", lo, hi)
    fresh = customer_stats(in_range, _in_range(orders, "customer_num", lo, hi), lines)
    return upsert(conform(stats, CUSTOMER_STATS_SCHEMA), fresh, ["customer_num"], STATS_COLUMNS)


def refresh_customer_stats_job(
    spark: SparkSession, tables_dir: str, stats: DataFrame, out: str, lo=None, hi=None
) -> DataFrame:
    """Write the next statistics table to ``out`` and return it."""
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    write_table(refresh_customer_stats(stats, shoppers, orders, lines, lo, hi), out)
    return spark.read.parquet(out)


def bought_types(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (customer_num, stock_num) pairs: the state behind ``uniqueProducts``."""
    return (
        lines.select("order_num", "stock_num")
        .join(orders.where(F.col("customer_num").isNotNull()).select("order_num", "customer_num"), "order_num")
        .select("customer_num", "stock_num")
        .distinct()
    )


def incremental_stats_refresh(
    stats: DataFrame,
    bought: DataFrame,
    shoppers: DataFrame,
    orders: DataFrame,
    new_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Merge newly loaded lines into the statistics table; return (stats, newly bought pairs).

    Only customers the new lines touch are recomputed: their order count and
    latest date from the orders table, their distinct types as the stored
    count plus the types not already in ``bought``. Everyone else is untouched.
    """
    new_pairs = bought_types(orders, new_lines)
    added = new_pairs.join(bought, ["customer_num", "stock_num"], "left_anti")
    touched = new_pairs.select("customer_num").distinct().join(
        shoppers.select("customer_num"), "customer_num", "left_semi"
    )
    order_stats = orders.groupBy("customer_num").agg(
        F.count(F.lit(1)).alias("ordersqty"), F.max("order_date").alias("maxdate")
    )
    added_counts = added.groupBy("customer_num").agg(F.count(F.lit(1)).alias("_added"))
    prior = stats.select("customer_num", F.col("uniqueProducts").alias("_prior"))
    fresh = (
        touched.join(order_stats, "customer_num", "left")
        .join(added_counts, "customer_num", "left")
        .join(prior, "customer_num", "left")
        .select(
            "customer_num",
            F.coalesce(F.col("ordersqty"), F.lit(0)).cast("int").alias("ordersqty"),
            "maxdate",
            (F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
            .cast("int").alias("uniqueProducts"),
        )
    )
    next_stats = upsert(conform(stats, CUSTOMER_STATS_SCHEMA), fresh, ["customer_num"], STATS_COLUMNS)
    return next_stats, added.select("customer_num", "stock_num")


CUTOFF_SCHEMA = T.StructType([T.StructField("cutoff", T.TimestampNTZType())])


def write_stats_state(spark: SparkSession, state_dir: str, run: int, stats: DataFrame, pairs: DataFrame, cutoff: dt.datetime) -> None:
    """Store what run ``run`` made of the statistics: the cutoff last, which marks the run as done."""
    write_batch(stats, os.path.join(state_dir, "stats"), run)
    write_batch(pairs, os.path.join(state_dir, "bought"), run)
    write_batch(spark.createDataFrame([(cutoff,)], CUTOFF_SCHEMA).coalesce(1), os.path.join(state_dir, "cutoff"), run)


def incremental_stats_job(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Bring the statistics under ``state_dir`` up to date and return them.

    The state has a folder per run for the statistics, the pairs that the run
    added, and the first load time not yet merged. Only order lines loaded at or
    after that are read (the filter reaches the Parquet scan). A run that broke
    off is repeated from the state before it. Lines loaded later with an earlier
    ``loaded_at`` would be missed, as with any load-time watermark.
    """
    done, cutoff = (
        read_batches(spark, os.path.join(state_dir, "cutoff"))
        .agg(F.max("batch"), F.max_by("cutoff", "batch")).first()
    )
    shoppers, orders = load_tables(spark, tables_dir, "shoppers", "purchase_orders")
    new_lines = scan_table(spark, tables_dir, "order_lines").filter(
        F.col("loaded_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    ).checkpoint(eager=True)
    stats = spark.read.parquet(batch_path(os.path.join(state_dir, "stats"), done))
    bought = read_batches(spark, os.path.join(state_dir, "bought")).where(F.col("batch") <= done).drop("batch")
    next_stats, added = incremental_stats_refresh(stats, bought, shoppers, orders, new_lines)
    latest = new_lines.agg(F.max("loaded_at")).first()[0]
    next_cutoff = cutoff if latest is None else latest + dt.timedelta(microseconds=1)
    write_stats_state(spark, state_dir, done + 1, next_stats, added, next_cutoff)
    return spark.read.parquet(batch_path(os.path.join(state_dir, "stats"), done + 1))


# --- customer migration ---------------------------------------------------------------

def route_customers(
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    lo=None,
    hi=None,
    home_state: str = "CA",
    threshold: int | Decimal = 999,
) -> DataFrame:
    """Route every shopper in [lo, hi] to the home-state, high- or low-spend table.

    NULL state, NULL spend and customers without orders fall through to low.
    """
    in_range = _in_range(shoppers, "customer_num", lo, hi)
    spend = (
        lines.select("order_num", "quantity", "unit_price")
        .join(_in_range(orders, "customer_num", lo, hi).select("order_num", "customer_num"), "order_num")
        .groupBy("customer_num")
        .agg(F.sum(line_amount()).alias("_spend"))
    )
    routed = route_rows(
        in_range.join(spend, "customer_num", "left"),
        [
            (norm_code("state") == F.lit(home_state), "home"),
            (F.col("_spend") > F.lit(threshold), "high"),
        ],
        "low",
    )
    return routed.select("route", *CUSTOMER_COPY_COLUMNS)


def migration_conflicts(routed: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Routed customers whose target table already holds their key."""
    held = routed.select("customer_num", "route").filter(F.lit(False))
    for route, table in targets.items():
        held = held.unionByName(table.select("customer_num").withColumn("route", F.lit(route)))
    return routed.join(held.distinct(), ["customer_num", "route"], "left_semi").select(
        "customer_num", "route", message("Error en cliente ", "customer_num").alias("message")
    )


@dataclass
class MigrationResult:
    routed: DataFrame
    conflicts: DataFrame
    written: bool


def migrate(
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    targets: Mapping[str, DataFrame],
    out: str,
    only_new: bool = False,
    **params,
) -> MigrationResult:
    """All-or-nothing migration.

    ``targets`` holds the current contents of each route's table (each allows
    a customer only once). Routes are computed and materialised once; if any
    customer conflicts with its target, nothing is written and the conflicts
    are returned. Otherwise the rows are appended to ``out/targets``
    (partitioned by route) and the next customer table, ``out/shoppers``,
    marks exactly the migrated shoppers with status P. With ``only_new``,
    customers that have this status already are left where they are.
    """
    spark = shoppers.sparkSession
    moving = shoppers.filter(~F.col("status").eqNullSafe("P")) if only_new else shoppers
    routed = route_customers(moving, orders, lines, **params)
    staged = os.path.join(out, "staged")
    write_table(routed, staged)
    routed = spark.read.parquet(staged)
    conflicts = migration_conflicts(routed, targets)
    if not conflicts.isEmpty():
        return MigrationResult(routed, conflicts, written=False)
    write_table(routed, os.path.join(out, "targets"), mode="append", partition_by=["route"])
    next_shoppers = mark_rows(shoppers, routed, ["customer_num"], "status", "P")
    write_table(next_shoppers, os.path.join(out, "shoppers"))
    return MigrationResult(routed, conflicts, written=True)


def migrate_customers_job(
    spark: SparkSession, tables_dir: str, targets: Mapping[str, DataFrame], out: str, **params
) -> MigrationResult:
    """Migrate the customers of the tables in ``tables_dir``; see :func:`migrate`."""
    return migrate(*load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines"), targets, out, **params)


def run_migrate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the whole key range into empty targets; returns the routed rows."""
    empty = spark.createDataFrame([], SCHEMAS["shoppers"])
    targets = {route: empty for route in ("home", "high", "low")}
    result = migrate_customers_job(spark, tables_dir, targets, work_dir(spark, "migrate_customers"))
    return result.routed


def run_incremental_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the customers without status P into empty targets; returns the routed rows."""
    empty = spark.createDataFrame([], SCHEMAS["shoppers"])
    targets = {route: empty for route in ("home", "high", "low")}
    out = work_dir(spark, "incremental_migration")
    return migrate_customers_job(spark, tables_dir, targets, out, only_new=True).routed


# --- erasing personal data --------------------------------------------------------------

PERSONAL_COLUMNS = ["fname", "lname", "company", "address1", "address2", "city", "zipcode", "phone"]


def erase_inactive(
    shoppers: DataFrame, orders: DataFrame, feed: DataFrame, cutoff: dt.date = dt.date(2022, 1, 1)
) -> tuple[DataFrame, DataFrame]:
    """(customers, customer feed) without the personal data of customers inactive since ``cutoff``.

    An order on or after the cutoff keeps a customer active, and so does one
    without a date, whose age is unknown, or a feed row received since then.
    Keys, state and status stay, so that orders and statistics still add up.
    """
    recent = orders.filter(F.col("order_date").isNull() | (F.col("order_date") >= F.lit(cutoff))).select("customer_num")
    heard = feed.filter(F.col("received_at") >= F.lit(cutoff)).select("customer_num")
    active = recent.union(heard).distinct().withColumn("_active", F.lit(True))
    customers = shoppers.join(active, "customer_num", "left").withColumn("erased", F.col("_active").isNull())

    def blank(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumns({c: F.when(~F.coalesce("erased", F.lit(False)), F.col(c)) for c in columns})

    customers = blank(customers, PERSONAL_COLUMNS).select(*shoppers.columns, "erased")
    gone = customers.filter("erased").select("customer_num", "erased").distinct()
    names = [c for c in PERSONAL_COLUMNS if c in feed.columns]
    return customers, blank(feed.join(gone, "customer_num", "left"), names).select(*feed.columns)


def run_erase_inactive_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the next customer table and feed to ``out``; returns the customers and whether each was erased."""
    out = out or work_dir(spark, "erase_inactive_customers")
    customers, feed = erase_inactive(*load_tables(spark, tables_dir, "shoppers", "purchase_orders", "customer_feed"))
    write_table(customers, f"{out}/erased")
    customers = spark.read.parquet(f"{out}/erased")
    write_table(customers.drop("erased"), f"{out}/shoppers")
    write_table(feed, f"{out}/customer_feed")
    return customers


# --- volume repricing -------------------------------------------------------------------

PRICE_CEILING = Decimal("9999.99")


def volume_price(units: Column, pct: str | Decimal, min_units: int, damping: str | Decimal) -> tuple[Column, Column]:
    """(list, exact new price) of a product that sold ``units``: high volumes rise less."""
    high = F.coalesce(units >= min_units, F.lit(False))
    price = F.when(high, uplift("unit_price", pct, damping)).otherwise(uplift("unit_price", pct))
    return F.when(high, F.lit("high")).otherwise(F.lit("low")), round_half_away(price)


def repriced_products(
    products: DataFrame,
    lines: DataFrame,
    lo: str | None = None,
    hi: str | None = None,
    pct: str | Decimal = "0.100",
    min_units: int = 500,
    damping: str | Decimal = "0.80",
) -> DataFrame:
    """Every product in the code range with its list and exact new price."""
    in_range = _in_range(products, "manu_code", lo, hi)
    units = (
        lines.select("stock_num", norm_code("manu_code").alias("manu_code"), "quantity")
        .groupBy("stock_num", "manu_code")
        .agg(F.sum("quantity").alias("_units"))
    )
    price_list, price = volume_price(F.col("_units"), pct, min_units, damping)
    return in_range.join(units, ["stock_num", "manu_code"], "left").select(
        price_list.alias("list"), "stock_num", "manu_code", "unit_code", price.alias("new_price")
    )


def reprice_products(products: DataFrame, lines: DataFrame, **params) -> tuple[DataFrame, DataFrame]:
    """(price-list rows, rejected manufacturers).

    A manufacturer with any new price above the decimal(6,2) ceiling is
    dropped whole and reported; the others proceed.
    """
    priced = repriced_products(products, lines, **params)
    overflow = priced.filter(F.col("new_price") > F.lit(PRICE_CEILING))
    kept, _ = reject_groups(priced, overflow, ["manu_code"])
    lists = kept.select(
        "list", "stock_num", "manu_code",
        F.col("new_price").cast(T.DecimalType(6, 2)).alias("unit_price"),
        "unit_code",
    )
    rejected = overflow.groupBy("manu_code").agg(F.count(F.lit(1)).cast("long").alias("bad_products"))
    rejected = rejected.withColumn("message", message("Error con el fabricante ", "manu_code"))
    return lists, rejected


def reprice_products_job(
    spark: SparkSession, tables_dir: str, out: str, run_id: str | None = None, **params
) -> tuple[DataFrame, DataFrame]:
    """Add this run's price lists (``out/lists/run=<id>/list=high|low``), mark its
    products with status A, and report rejected manufacturers. List prices never change.

    Runs into the same folder stay apart: each returns and marks its own rows only.
    """
    run = f"run={run_id or uuid.uuid4().hex}"
    products, lines = load_tables(spark, tables_dir, "products", "order_lines")
    lists, rejected = reprice_products(products, lines, **params)
    write_table(rejected, os.path.join(out, "rejected", run))
    write_table(lists, os.path.join(out, "lists", run), partition_by=["list"])
    stored = spark.read.schema(lists.schema).parquet(os.path.join(out, "lists", run)).select(*lists.columns)
    write_table(mark_rows(products, stored, ["stock_num", "manu_code"], "status", "A"), os.path.join(out, "products"))
    return stored, spark.read.schema(rejected.schema).parquet(os.path.join(out, "rejected", run))


def run_reprice_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists, _ = reprice_products_job(spark, tables_dir, work_dir(spark, "reprice_products"))
    return lists


def run_reprice_rejected_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, lines = load_tables(spark, tables_dir, "products", "order_lines")
    _, rejected = reprice_products(products, lines)
    return rejected


# --- customer feed ------------------------------------------------------------------------

def feed_rules() -> list:
    """Rules a customer-feed row must pass, in the order rejects report them."""
    return [
        ("null key", F.col("customer_num").isNull()),
        ("lname too long", too_long("lname", 15)),
        ("fname too long", too_long("fname", 15)),
        ("company too long", too_long("company", 20)),
    ]


FEED_COLUMNS = ["lname", "fname", "company"]


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reason); exact copies count once."""
    return reject_rows(feed.dropDuplicates(), feed_rules())


@dataclass
class FeedResult:
    customers: DataFrame
    audit: DataFrame
    rejects: DataFrame


def apply_customer_feed(
    shoppers: DataFrame, feed: DataFrame, audit_start_after=0
) -> FeedResult:
    """Apply the feed in ``seq`` order: the next customer table, audit and rejects.

    New keys insert with only names and company; NULLs overwrite; the last
    valid row of each key wins. Audit ids continue after ``audit_start_after``
    in ``seq`` order; audit ``company`` stays NULL.
    """
    good, bad = split_feed(feed)
    customers, audit = apply_feed(
        shoppers.select(*CUSTOMER_COLUMNS), good.select("seq", "customer_num", *FEED_COLUMNS),
        "customer_num", "seq", FEED_COLUMNS,
    )
    audit = assign_ids(audit, ["seq"], audit_start_after, name="idauditoria").select(
        "idauditoria", "operacion", "customer_num", "lname", "fname",
        F.lit(None).cast("string").alias("company"), "seq",
    )
    rejects = bad.select("seq", "customer_num", "reason")
    return FeedResult(customers, audit, rejects)


def apply_customer_feed_job(
    spark: SparkSession, shoppers: DataFrame, feed: DataFrame, out: str, audit: DataFrame | None = None
) -> FeedResult:
    """Write the next customer table, append audit rows, set rejects aside."""
    start = 0
    if audit is not None:
        start = audit.agg(F.coalesce(F.max("idauditoria"), F.lit(0).cast("long"))).scalar()
    result = apply_customer_feed(shoppers, feed, start)
    write_table(result.audit, os.path.join(out, "audit"), mode="append")
    write_table(result.rejects, os.path.join(out, "rejects"), mode="append")
    write_table(result.customers, os.path.join(out, "customers"))
    return FeedResult(
        spark.read.parquet(os.path.join(out, "customers")),
        spark.read.schema(AUDIT_SCHEMA).parquet(os.path.join(out, "audit")),
        spark.read.parquet(os.path.join(out, "rejects")),
    )


def run_apply_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, feed = load_tables(spark, tables_dir, "shoppers", "customer_feed")
    return apply_customer_feed_job(spark, shoppers, feed, work_dir(spark, "apply_customer_feed")).customers


def run_customer_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, feed = load_tables(spark, tables_dir, "shoppers", "customer_feed")
    return apply_customer_feed(shoppers, feed).audit


def run_customer_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    (feed,) = load_tables(spark, tables_dir, "customer_feed")
    return split_feed(feed)[1].select("seq", "customer_num", "reason")


def customer_name_history(shoppers: DataFrame, feed: DataFrame) -> DataFrame:
    """Versioned names and company per customer: the stored row, then one version
    per valid feed row in ``seq`` order.

    Version numbers come from :func:`number_rows` per key, so a key with a
    very long feed history is still numbered in parallel.
    """
    good, _ = split_feed(feed)
    known = shoppers.select("customer_num").withColumn("_base", F.lit(1))
    base = shoppers.select(
        "customer_num", F.lit(1).alias("version"), *FEED_COLUMNS, F.lit(None).cast("long").alias("from_seq")
    )
    numbered = number_rows(
        good.select("customer_num", "seq", *FEED_COLUMNS), ["seq"], ["customer_num"], name="_k"
    )
    fed = numbered.join(known, "customer_num", "left").select(
        "customer_num",
        (F.col("_k") + F.coalesce(F.col("_base"), F.lit(0))).cast("int").alias("version"),
        *FEED_COLUMNS,
        F.col("seq").alias("from_seq"),
    )
    versions = base.unionByName(fed)
    following = versions.select(
        "customer_num", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq")
    )
    return versions.join(following, ["customer_num", "version"], "left").select(
        "customer_num", "version", *FEED_COLUMNS, "from_seq", "to_seq",
        F.col("to_seq").isNull().alias("is_current"),
    )


def run_customer_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, feed = load_tables(spark, tables_dir, "shoppers", "customer_feed")
    return customer_name_history(shoppers, feed)


# --- purchase permissions -------------------------------------------------------------------

def checked_lines(lines: DataFrame, orders: DataFrame, permissions: DataFrame) -> DataFrame:
    """Order lines with their order's customer and a ``violates`` flag.

    A line violates when its order is missing, the order has no customer, or
    no grant matches (customer, type, normalised code).
    """
    grants = permission_grants(permissions).withColumn("_granted", F.lit(True))
    return (
        lines.withColumn("manu_code", norm_code("manu_code"))
        .join(orders.select("order_num", "customer_num"), "order_num", "left")
        .join(grants, ["customer_num", "stock_num", "manu_code"], "left")
        .withColumn("violates", F.col("_granted").isNull())
        .drop("_granted")
    )


def statement_verdicts(checked: DataFrame) -> DataFrame:
    """One row per insert statement (batch_id): lines, violations, accepted."""
    return checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("violates"), 1)).cast("long").alias("violations"),
    ).withColumn("accepted", F.col("violations") == 0)


def check_purchase_permissions(lines: DataFrame, orders: DataFrame, permissions: DataFrame) -> DataFrame:
    return statement_verdicts(checked_lines(lines, orders, permissions))


def permission_violations(checked: DataFrame) -> DataFrame:
    """Violating lines with the message the permission check raises."""
    return checked.filter(F.col("violates")).select(
        "batch_id", "order_num", "item_num", "stock_num", "manu_code", "customer_num",
        message("El cliente ", "customer_num", " no tiene permisos para comprar este producto").alias("message"),
    )


def route_statement_lines(checked: DataFrame, verdicts: DataFrame, out: str) -> None:
    """Write every checked line once, partitioned by its statement's verdict.

    ``out/lines/accepted=true`` is the items table; ``accepted=false`` is the
    quarantine, whole statements, each line with its customer and whether it
    violates. One pass over the lines; the verdict side has one row per
    statement and is joined on ``batch_id``.
    """
    line_cols = SCHEMAS["order_lines"].fieldNames()
    routed = checked.join(verdicts.select("batch_id", "accepted"), "batch_id").select(
        *line_cols, "customer_num", "violates", "accepted"
    )
    write_table(routed, os.path.join(out, "lines"), partition_by=["accepted"])


def gate_statements(
    lines: DataFrame, orders: DataFrame, permissions: DataFrame, out: str
) -> DataFrame:
    """Check every line, decide each statement, and route its lines whole.

    The checked lines are written once (``out/checked``) so the verdicts and
    the routing read the same result; returns the verdicts.
    """
    spark = lines.sparkSession
    write_table(checked_lines(lines, orders, permissions), os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    write_table(statement_verdicts(checked), os.path.join(out, "verdicts"))
    verdicts = spark.read.parquet(os.path.join(out, "verdicts"))
    route_statement_lines(checked, verdicts, out)
    return verdicts


def run_check_purchase_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders, permissions = load_tables(
        spark, tables_dir, "order_lines", "purchase_orders", "purchase_permissions"
    )
    return gate_statements(lines, orders, permissions, work_dir(spark, "check_purchase_permissions"))


def run_purchase_permission_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders, permissions = load_tables(
        spark, tables_dir, "order_lines", "purchase_orders", "purchase_permissions"
    )
    return permission_violations(checked_lines(lines, orders, permissions))


# --- catalog view inserts ----------------------------------------------------------------------

PRODUCT_COLUMNS = SCHEMAS["products"].fieldNames()


def new_manufacturers(manufacturers: DataFrame, inserts: DataFrame) -> DataFrame:
    """Unknown manufacturer codes, each named by its first (lowest seq) insert row."""
    return insert_missing_parents(
        manufacturers, inserts.select("seq", "manu_code", "manu_name"),
        "manu_code", "seq", {"manu_name": "manu_name"}, {"lead_time": 1},
    )


def inserted_products(products: DataFrame, inserts: DataFrame) -> DataFrame:
    """The next products table: stored rows (seq NULL) plus one row per insert.

    The description is discarded; no key check is made.
    """
    stored = products.select(*PRODUCT_COLUMNS, F.lit(None).cast("long").alias("seq"))
    return stored.unionByName(catalog_insert_rows(inserts))


def catalog_insert_rows(inserts: DataFrame) -> DataFrame:
    """Product rows for view inserts: type, code and price as given, the rest NULL."""
    return inserts.select(
        "stock_num", "manu_code", "unit_price",
        F.lit(None).cast("int").alias("unit_code"), F.lit(None).cast("string").alias("status"), "seq",
    )


def insert_catalog_rows_job(
    spark: SparkSession, products: DataFrame, manufacturers: DataFrame, inserts: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Create unknown manufacturers first, then add the products; return both tables."""
    created = new_manufacturers(manufacturers, inserts)
    write_table(manufacturers.unionByName(created), os.path.join(out, "manufacturers"))
    write_table(inserted_products(products, inserts), os.path.join(out, "products"))
    return (
        spark.read.parquet(os.path.join(out, "products")),
        spark.read.parquet(os.path.join(out, "manufacturers")),
    )


def run_insert_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, makers, inserts = load_tables(spark, tables_dir, "products", "manufacturers", "catalog_inserts")
    return insert_catalog_rows_job(spark, products, makers, inserts, work_dir(spark, "insert_catalog_rows"))[0]


def catalog_view_after_inserts(
    products: DataFrame, product_types: DataFrame, manufacturers: DataFrame, inserts: DataFrame
) -> DataFrame:
    """The catalog view as it reads once the view inserts are applied.

    Inserts of an unknown product type never show; a product inserted again
    shows once per row, as the view joins every products row.
    """
    makers = manufacturers.unionByName(new_manufacturers(manufacturers, inserts))
    return product_catalog(inserted_products(products, inserts), product_types, makers)


def run_catalog_view_after_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, types, makers, inserts = load_tables(
        spark, tables_dir, "products", "product_types", "manufacturers", "catalog_inserts"
    )
    return catalog_view_after_inserts(products, types, makers, inserts)


def run_catalog_new_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    makers, inserts = load_tables(spark, tables_dir, "manufacturers", "catalog_inserts")
    return new_manufacturers(makers, inserts)

