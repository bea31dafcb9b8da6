"""Shared pieces of the plans: per-order spend, lines with their customer, and
the DuckDB statement that states what a query returns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import line_amount
from orderflow.operators.relational import spread, tasks_for

SQL_DIR = os.path.dirname(__file__)


def expected_sql(name: str) -> str:
    """The DuckDB statement (``<name>.sql`` beside the plans) stating what ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def join_orders(lines: DataFrame, orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines joined to their order, in as many tasks as the lines need; lines of missing orders drop."""
    tasks = tasks or tasks_for(lines)
    return spread(lines, tasks, "order_num").join(spread(orders, tasks, "order_num"), "order_num")


def customer_lines(lines: DataFrame, orders: DataFrame, *columns: str | Column) -> DataFrame:
    """Lines joined to their order for ``customer_num``; lines of missing orders drop."""
    return join_orders(lines.select("order_num", *columns), orders.select("order_num", "customer_num"))


def per_order_spend(lines: DataFrame) -> DataFrame:
    """One row per order number present in the lines, with its summed amount."""
    return lines.groupBy("order_num").agg(
        F.sum(line_amount("quantity", "unit_price")).alias("order_spend")
    )
