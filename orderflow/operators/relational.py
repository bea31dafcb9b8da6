"""Relational operators beyond a single DataFrame call.

Subqueries become joins: ``IN``/``EXISTS`` a left-semi join, ``NOT EXISTS`` a
left-anti join, a correlated aggregate a grouped aggregate joined back, and a
"for all" test (relational division) a count compared with the divisor size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks ``rows`` should be spread over; on a Parquet scan only the files' row counts are read."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt over ``tasks`` partitions by ``keys``, unless Spark's shuffles have that many anyway.

    Spark deals every shuffle over a set number of partitions, so what a task sorts
    and groups would grow with the table. Joins, groupings and windows
    by ``keys`` that follow keep this partitioning.
    """
    enough = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > enough else df


def scalar_subquery(one_row: DataFrame) -> Column:
    """An uncorrelated scalar subquery usable in any expression.

    ``one_row`` must produce one row with one column. Spark plans it as a
    subquery whose single value is reused by every task.
    """
    return one_row.scalar()


def correlated_lookup(
    outer: DataFrame,
    inner: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """An aggregate of ``inner`` for each row of ``outer``.

    The aggregate runs once per key (partial aggregation before the shuffle),
    then joins back. Outer rows without a match get 0 for ``count_columns``
    and NULL for the other aggregates, as a correlated subquery would.
    """
    grouped = inner.groupBy(*keys).agg(*aggs)
    joined = outer.join(grouped, list(keys), "left")
    for c in count_columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)))
    return joined


def in_subquery_list(df: DataFrame, column: str, *one_rows: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` equals any of several single-value subqueries."""
    picks = one_rows[0].toDF(column)
    for other in one_rows[1:]:
        picks = picks.unionByName(other.toDF(column))
    return df.join(picks.distinct(), column, "left_semi")


def top_groups(
    df: DataFrame,
    key: str,
    measure: str,
    k: int = 1,
    descending: bool = True,
) -> DataFrame:
    """The ``k`` groups of largest (or smallest) ``measure``, ties to the lowest key.

    ``df`` holds one row per group; groups with a NULL measure are not ranked.
    Spark plans ``orderBy().limit()`` as a per-partition top-k merged once.
    """
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.filter(F.col(measure).isNotNull()).orderBy(order, F.col(key).asc()).limit(k)


def relational_division(
    pairs: DataFrame,
    divisor: DataFrame,
    entity: str,
    item: str,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Entities whose items include every item of ``divisor`` ("for all").

    ``pairs`` holds (entity, item) rows, ``divisor`` one column ``item``.
    Counting matched distinct items per entity avoids building the
    entities x divisor product. An empty divisor admits every candidate
    (by default every entity in ``pairs``).
    """
    required = divisor.select(item).filter(F.col(item).isNotNull()).distinct()
    size = required.agg(F.count(F.lit(1))).scalar()
    matched = (
        pairs.select(entity, item)
        .join(required, item, "left_semi")
        .groupBy(entity)
        .agg(F.countDistinct(item).alias("_matched"))
    )
    base = candidates if candidates is not None else pairs.select(entity).distinct()
    return (
        base.join(matched, entity, "left")
        .filter(F.coalesce(F.col("_matched"), F.lit(0)) == size)
        .select(entity)
    )


def distinct_per_key(df: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """Number of distinct non-NULL ``item`` values of each ``key``.

    Spark's own distinct count sends all items of a key to one task. Here the
    distinct pairs are found first, spread by key and item, and then only
    counted, with a partial count before the shuffle.
    """
    pairs = df.where(F.col(item).isNotNull()).select(key, item).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def any_match(df: DataFrame) -> bool:
    """Does ``df`` have any row? Stops at the first row found."""
    return not df.isEmpty()


def average_per_distinct(amount: Column | str, unit: Column | str) -> Column:
    """Sum divided by a distinct count (an average per order, not per line)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.try_divide(F.sum(amount), F.countDistinct(unit))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference that removes duplicates and treats NULLs as equal."""
    return left.subtract(right)
