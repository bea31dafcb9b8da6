"""Set-based table maintenance.

Row-level ``UPDATE``/``INSERT`` loops become joins that return the next
version of a table; inputs are never modified. Ordered work that a cursor
would do row by row (feeds with repeated keys, identity columns) is done
with aggregates and range-partitioned numbering, so no key or group is ever
gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import ensure_checkpoint_dir


def _marker(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(True))


def update_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key appears in ``changes``.

    NULLs in ``changes`` overwrite too: the match marker decides, never
    ``coalesce``. ``changes`` must hold one row per key.
    """
    src = _marker(
        changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]), "_matched"
    )
    joined = target.join(src, list(keys), "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in cols else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Update ``cols`` where the key exists, insert otherwise; source keys are unique.

    One full outer join with match markers on both sides. Target columns not
    in ``cols`` keep their values on update and are NULL on insert.
    """
    tgt = _marker(target, "_in_target")
    src = _marker(
        source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]), "_in_source"
    )
    joined = tgt.join(src, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(
                F.when(F.col("_in_source"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_feed(
    target: DataFrame,
    feed: DataFrame,
    key: str,
    seq: str,
    cols: Sequence[str],
    known_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply an ordered feed with repeated keys; return (next table, audit rows).

    Each feed row is audited: ``I`` for the first row (lowest ``seq``) of a key
    absent from the target, ``M`` for every other row. Only the last row of
    each key (highest ``seq``) reaches the table. The last row per key is a
    ``max_by`` aggregate, so a key that repeats millions of times is combined
    map-side instead of sorted in one task.
    """
    known = (known_keys if known_keys is not None else target).select(key).distinct()
    known = _marker(known, "_known")
    firsts = feed.groupBy(key).agg(F.min(seq).alias("_first_seq")).join(known, key, "left")
    audit = feed.join(firsts, key, "left").select(
        F.when((F.col(seq) == F.col("_first_seq")) & F.col("_known").isNull(), F.lit("I"))
        .otherwise(F.lit("M"))
        .alias("operacion"),
        *[F.col(c) for c in feed.columns],
    )
    last = feed.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_last"))
    last = last.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])
    return upsert(target, last, [key], list(cols)), audit


def route_rows(df: DataFrame, cases: Sequence[tuple[Column, str]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with exactly one route: the first case that holds, else ``default``.

    A case whose test is NULL falls through to the next, like ``IF ... ELSE``.
    """
    expr = None
    for cond, route in cases:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def mark_rows(target: DataFrame, hits: DataFrame, keys: Sequence[str], column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows whose key is in ``hits``; repeating is a no-op."""
    marks = _marker(hits.select(*keys).distinct(), "_hit")
    joined = target.join(marks, list(keys), "left")
    dtype = target.schema[column].dataType
    return joined.select(
        *[
            F.when(F.col("_hit"), F.lit(value).cast(dtype)).otherwise(F.col(c)).alias(c)
            if c == column else F.col(c)
            for c in target.columns
        ]
    )


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Old and new value of ``column`` wherever both are known and they differ.

    ``!=`` is NULL when either side is NULL, so changes to or from NULL are
    not captured, nor are rows whose key changed.
    """
    old = before.select(*keys, F.col(column).alias(f"{column}_old"))
    new = after.select(*keys, F.col(column).alias(f"{column}_new"))
    return old.join(new, list(keys), "inner").filter(
        F.col(f"{column}_old") != F.col(f"{column}_new")
    )


def insert_missing_parents(
    parent: DataFrame,
    rows: DataFrame,
    key: str,
    seq: str,
    take: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Parent rows to create for child rows whose key the parent lacks.

    Each missing key is created once, from its first child row (lowest
    ``seq``); ``take`` maps parent columns to child columns and ``defaults``
    supplies constants. Existing parents are never touched.
    """
    missing = rows.join(parent.select(key), key, "left_anti")
    firsts = missing.groupBy(key).agg(
        *[F.min_by(F.col(src), F.col(seq)).alias(dst) for dst, src in take.items()]
    )
    out = []
    for field in parent.schema.fields:
        if field.name == key or field.name in take:
            out.append(F.col(field.name).cast(field.dataType))
        else:
            value = (defaults or {}).get(field.name)
            out.append(F.lit(value).cast(field.dataType).alias(field.name))
    return firsts.select(*out)


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the rows omit; an explicit NULL in a present column stays NULL."""
    missing = {name: value for name, value in defaults.items() if name not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based position of every row in ``order_by`` order, per ``partition_by`` group.

    Equivalent to ``row_number() OVER (PARTITION BY ... ORDER BY ...)``, but
    spread over many tasks. ``order_by`` should be unique within a group so
    positions are stable.
    """
    numbered = _across_ranges(df, F.row_number(), F.count(F.lit(1)), order_by, partition_by, name, num_partitions)
    return numbered.withColumn(name, F.col(name).cast("long"))


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum of ``value``, never NULL, over this row and all before it in ``order_by`` order, per group."""
    return _across_ranges(df, F.sum(value), F.sum(value), order_by, partition_by, name, num_partitions)


def _across_ranges(
    df: DataFrame,
    so_far: Column,
    total: Column,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str],
    name: str,
    num_partitions: int | None,
) -> DataFrame:
    """A value that adds up in ``order_by`` order: ``so_far`` within a run of rows, ``total`` over a whole one.

    Never moves a whole group (or, without groups, the whole table) into one
    task: rows are range-partitioned on the full sort key, added up within
    each range, and shifted by the totals of the earlier ranges of the same
    group. The range assignment is checkpointed once, because range bounds come
    from sampling and must not change between the two passes.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *partition_by, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    rows = Window.partitionBy("_range", *partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", so_far.over(rows))
    totals = ranged.groupBy("_range", *partition_by).agg(total.alias("_total"))
    earlier = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Group keys may be NULL (one group, as in PARTITION BY), so match them null-safely.
    offsets = totals.select(
        F.col("_range").alias("_o_range"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_range") == F.col("_o_range")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in partition_by
    ]
    return (
        local.join(offsets, cond, "inner")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset", "_o_range", *[f"_o_{c}" for c in partition_by])
    )


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    start_after: Column | int = 0,
    name: str = "id",
) -> DataFrame:
    """Identity values: consecutive ids in ``order_by`` order after ``start_after``.

    ``start_after`` is usually the current maximum id of the table, given as a
    scalar subquery.
    """
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    numbered = number_rows(rows, order_by, name="_pos")
    return numbered.withColumn(name, (start + F.col("_pos")).cast("long")).drop("_pos")
