"""Customer segmentation and a demand forecast.

Segments come from Spark ML k-means over standardised spend, frequency and
recency. The forecast fits a least-squares trend per manufacturer from
aggregated sums (count, sum t, sum y, sum ty, sum t^2), so it is one grouped
aggregate however long the history is. The chance that a customer orders again is
a logistic regression on order dates, learned from the half year before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import line_amount, month_start, norm_code
from orderflow.plans.common import join_orders
from orderflow.sources.tables import load_tables


def segment_features(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Per ordering shopper: spend, orders and days since the last order."""
    per_order = lines.groupBy("order_num").agg(F.sum(line_amount()).alias("amount"))
    return (
        orders.select("order_num", "customer_num", "order_date")
        .join(per_order, "order_num", "left")
        .groupBy("customer_num")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"),
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        )
        .join(shoppers.select("customer_num"), "customer_num", "left_semi")
        .filter(F.col("recency_days").isNotNull())
    )


def customer_segments_kmeans(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 4, seed: int = 42
) -> DataFrame:
    """Assign every ordering shopper to one of ``k`` segments."""
    features = segment_features(shoppers, orders, lines).withColumn(
        "log_spend", F.log1p(F.greatest(F.col("spend"), F.lit(0.0)))
    ).withColumn("log_orders", F.log1p(F.col("orders").cast("double")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["log_spend", "log_orders", "recency_days"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_num", F.col("segment").cast("int"), "spend", "orders", "recency_days"
    )


def run_customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    shoppers, orders, lines = load_tables(spark, tables_dir, "shoppers", "purchase_orders", "order_lines")
    return customer_segments_kmeans(shoppers, orders, lines)


def monthly_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per manufacturer and order month, with a month index t."""
    return (
        join_orders(
            lines.select("order_num", norm_code("manu_code").alias("manu_code"), "quantity"),
            orders.select("order_num", "order_date").filter(F.col("order_date").isNotNull()),
        )
        .groupBy("manu_code", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .withColumn("t", (F.year("month") * 12 + F.month("month") - 1).cast("double"))
    )


def product_demand_forecast(lines: DataFrame, orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Units forecast per manufacturer for the ``horizon`` months after the last order month.

    A linear trend fitted by least squares over each manufacturer's monthly
    units (months without sales count as zero between its first and the
    last month); a single month of history forecasts its mean. Forecasts are
    not negative.
    """
    series = monthly_units(lines, orders)
    last_t = series.agg(F.max("t")).scalar()
    fits = series.groupBy("manu_code").agg(
        F.min("t").alias("t0"),
        F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("units")).alias("sty"),
    )
    # Zero-filled months: n, sum t and sum t^2 over t0..last follow in closed form.
    n = last_t - F.col("t0") + 1
    st = (F.col("t0") + last_t) * n / 2
    stt = (last_t * (last_t + 1) * (2 * last_t + 1) - (F.col("t0") - 1) * F.col("t0") * (2 * F.col("t0") - 1)) / 6
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = fits.select(
        "manu_code",
        n.alias("history_months"),
        slope.alias("slope"),
        ((F.col("sy") - slope * st) / n).alias("intercept"),
    )
    ahead = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = last_t + F.col("step")
    month = F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "manu_code",
        month.alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * t, F.lit(0.0)).alias("forecast_units"),
        F.col("history_months").cast("int"),
        F.lit("linear_trend").alias("method"),
    )


def run_product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, orders = load_tables(spark, tables_dir, "order_lines", "purchase_orders")
    return product_demand_forecast(lines, orders)


HABITS = ["log_orders", "log_last_year", "log_recency", "log_tenure"]


def order_habits(orders: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Per customer who ordered before ``cutoff``: habits up to then, and whether it ordered until ``end``."""
    before = F.col("order_date") < F.lit(cutoff)
    age = F.datediff(F.lit(cutoff), "order_date")
    return (
        orders.filter(F.col("order_date") < F.lit(end))
        .groupBy("customer_num")
        .agg(
            F.log1p(F.count_if(before)).alias("log_orders"),
            F.log1p(F.count_if(before & (age <= 365))).alias("log_last_year"),
            F.log1p(F.min(F.when(before, age))).alias("log_recency"),
            F.log1p(F.max(F.when(before, age))).alias("log_tenure"),
            F.max(~before).alias("ordered"),
        )
        .filter(F.col("log_recency").isNotNull() & F.col("customer_num").isNotNull())
    )


def reorder_propensity(
    shoppers: DataFrame, orders: DataFrame, cutoff: dt.date = dt.date(2026, 7, 1), end: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Probability that a customer orders from ``cutoff`` until ``end``, and whether it did.

    The model learns from the equally long time before the cutoff what habits led
    to an order, so no later order plays a part. Without customers to learn from,
    every probability is one half.
    """
    known = shoppers.select("customer_num").distinct()
    assembler = VectorAssembler(inputCols=HABITS, outputCol="_habits")
    earlier = order_habits(orders, cutoff - (end - cutoff), cutoff).join(known, "customer_num", "left_semi")
    learned = assembler.transform(earlier.withColumn("label", F.col("ordered").cast("double")))
    customers = order_habits(orders, cutoff, end).join(known, "customer_num", "left_semi")
    if learned.isEmpty():
        return customers.select("customer_num", F.lit(0.5).alias("probability"), "ordered")
    model = LogisticRegression(featuresCol="_habits", regParam=0.01).fit(learned)
    scored = model.transform(assembler.transform(customers))
    return scored.select("customer_num", vector_to_array("probability")[1].alias("probability"), "ordered")


def run_reorder_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorder_propensity(*load_tables(spark, tables_dir, "shoppers", "purchase_orders"))
