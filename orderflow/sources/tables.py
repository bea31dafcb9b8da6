"""Table schemas, scans and writers.

Every table of the order database has a declared schema here. Reads go
through :func:`scan_table`, so Catalyst sees a plain Parquet scan and pushes
filters and column pruning into it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "manufacturers": _schema(("manu_code", _S), ("manu_name", _S), ("lead_time", _I)),
    "product_types": _schema(("stock_num", _L), ("description", _S)),
    "products": _schema(
        ("stock_num", _L), ("manu_code", _S), ("unit_price", T.DecimalType(6, 2)),
        ("unit_code", _I), ("status", _S),
    ),
    "shoppers": _schema(
        ("customer_num", _L), ("fname", _S), ("lname", _S), ("company", _S),
        ("address1", _S), ("address2", _S), ("city", _S), ("state", _S),
        ("zipcode", _S), ("phone", _S), ("status", _S),
    ),
    "purchase_orders": _schema(
        ("order_num", _L), ("customer_num", _L), ("order_date", T.DateType()),
        ("po_num", _S), ("ship_instruct", _S),
    ),
    "order_lines": _schema(
        ("item_num", _I), ("order_num", _L), ("stock_num", _L), ("manu_code", _S),
        ("quantity", _I), ("unit_price", T.DecimalType(8, 2)), ("batch_id", _L),
        ("loaded_at", _TS),
    ),
    "purchase_permissions": _schema(("customer_num", _L), ("manu_code", _S), ("stock_num", _L)),
    "customer_feed": _schema(
        ("seq", _L), ("customer_num", _L), ("lname", _S), ("fname", _S),
        ("company", _S), ("received_at", _TS),
    ),
    "product_images": _schema(
        ("stmt_id", _L), ("image", _S), ("stock_num", _L), ("manu_code", _S),
        ("unit_price", T.DecimalType(6, 2)), ("unit_code", _I), ("stmt_at", _TS),
        ("stmt_user", _S), ("arrived_at", _TS),
    ),
    "price_history": _schema(
        ("stock_historia_id", _L), ("stock_num", _L), ("manu_code", _S),
        ("fechahora", _TS), ("usuario", _S), ("unit_price_old", T.DecimalType(6, 2)),
        ("unit_price_new", T.DecimalType(6, 2)), ("estado", _S),
    ),
    "history_deletes": _schema(
        ("stmt_id", _L), ("stock_historia_id", _L), ("requested_at", _TS),
        ("requested_by", _S),
    ),
    "repricing_runs": _schema(
        ("run_id", _L), ("manu_from", _S), ("manu_to", _S), ("pct", T.DecimalType(5, 3)), ("run_at", _TS),
    ),
    "catalog_inserts": _schema(
        ("seq", _L), ("stock_num", _L), ("description", _S), ("manu_code", _S),
        ("manu_name", _S), ("unit_price", T.DecimalType(6, 2)),
    ),
}

# The first ten customer columns, as the migration targets declare them.
CUSTOMER_COPY_COLUMNS = [
    "customer_num", "fname", "lname", "company", "address1", "address2",
    "city", "state", "zipcode", "phone",
]
CUSTOMER_COLUMNS = CUSTOMER_COPY_COLUMNS + ["status"]

# Declared widths of the customer text columns.
CUSTOMER_WIDTHS = {
    "fname": 15, "lname": 15, "city": 15,
    "company": 20, "address1": 20, "address2": 20,
    "phone": 18,
}

CUSTOMER_STATS_SCHEMA = _schema(
    ("customer_num", _L), ("ordersqty", _I), ("maxdate", T.DateType()), ("uniqueProducts", _I),
)

PRICE_LIST_SCHEMA = _schema(
    ("list", _S), ("stock_num", _L), ("manu_code", _S),
    ("unit_price", T.DecimalType(6, 2)), ("unit_code", _I),
)

AUDIT_SCHEMA = _schema(
    ("idauditoria", _L), ("operacion", _S), ("customer_num", _L), ("lname", _S),
    ("fname", _S), ("company", _S), ("seq", _L),
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table as a Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, tables_dir, name) for name in names]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class SchemaMismatch(ValueError):
    """Raised when files do not carry the declared schema."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files and fail unless they carry exactly the declared columns.

    Column names and types must match; nullability is not compared because
    Parquet writers mark every column nullable.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name.lower(), f.dataType) for f in schema.fields]
    got = [(f.name.lower(), f.dataType) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{path}: expected {want}, found {got}")
    return spark.read.schema(schema).parquet(path)


def create_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty typed table."""
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` into ``schema``; absent columns become typed NULLs."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def materialize_temp(df: DataFrame, name: str, schema: T.StructType, path: str) -> DataFrame:
    """``INSERT ... SELECT`` into a typed table: cast, write once, reread, name it.

    The table is written to ``path`` (shared storage), so later jobs read the
    stored result instead of recomputing the lineage.
    """
    conform(df, schema).write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.schema(schema).parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def define_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Name a query and, optionally, its columns."""
    view = df.toDF(*columns) if columns else df
    view.createOrReplaceTempView(name)
    return view


def append_rows(target: DataFrame, rows: DataFrame, by_position: bool = False) -> DataFrame:
    """Insert rows by column name (omitted columns NULL) or by position."""
    if by_position:
        rows = rows.toDF(*target.columns[: len(rows.columns)])
    aligned = rows.select(
        [
            (F.col(c) if c in rows.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ]
    )
    return target.unionByName(aligned)


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add a nullable column to existing rows."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def literal_column(value, dtype: T.DataType | str) -> Column:
    return F.lit(value).cast(dtype)
