"""Stored forms of the sales that answer later questions with little reading: all sales
arranged by month and city, and small daily summaries of their amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import name_key
from rillet.session import run_dir
from rillet.sources import load_table

ROW_GROUP_BYTES = 8 << 20
UNDATED = "undated"
SKETCH_SIZE = 1000  # keeps the rank error of merged summaries well below one percent


def write_sales_store(purchases: DataFrame, store: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store all sales as they are, with their ``city_key``, in one folder per month and in city
    order within it. Months that ``purchases`` has are replaced, others stay.

    A large month or city is spread over several files. Small row groups with the range of
    cities in each let a reader skip most of a month.
    """
    placed = purchases.withColumns({
        "city_key": name_key("city", compose=True),
        "month": F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit(UNDATED))})
    order = ["month", "city_key", "sale_date", "sale_time", "amount"]
    (placed.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", row_group_bytes)
     .partitionBy("month").parquet(store))


def read_sales_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored sales, with ``month`` as text (``2012-03``, or ``undated``)."""
    return spark.read.schema("sale_date date, sale_time string, city string, category string, amount double, "
                             "payment string, city_key string, month string").parquet(store)


def statements(sales: DataFrame) -> DataFrame:
    """Sales, revenue and refunds per month (its first day) and city."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return sales.groupBy("month", "city_key").agg(
        F.count("*").alias("n_sales"), F.sum(amount).alias("revenue"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refunded")).withColumn(
        "month", F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"))


def city_statement(spark: SparkSession, store: str, month: dt.date, city: str) -> DataFrame:
    """The statement of one city and month. Reads only the folder of that month, and there only
    the row groups that may hold the city."""
    key = spark.range(1).select(name_key(F.lit(city), compose=True)).first()[0]
    return statements(read_sales_store(spark, store).where((F.col("month") == month.strftime("%Y-%m")) & (F.col("city_key") == key)))


def write_daily_summaries(purchases: DataFrame, path: str) -> None:
    """Store one summary of the amounts of each day: their number and a quantile sketch, whose size
    does not grow with the sales."""
    used = purchases.where("sale_date is not null and amount is not null and not isnan(amount)")
    (used.groupBy("sale_date").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.mode("overwrite").parquet(path))


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Typical and large amounts of every month, quarter and year, from daily summaries alone.
    Each value is one of the period's amounts, within one percent of the exact rank."""
    period = F.explode(F.array(*[F.struct(F.lit(unit).alias("period_type"), F.trunc("sale_date", unit).alias("period_start"))
                                 for unit in ("month", "quarter", "year")])).alias("period")
    merged = summaries.select(period, "n", "sketch").groupBy("period").agg(
        F.sum("n").alias("n_amounts"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("period.*", "n_amounts", *[quantile(q / 100).alias(f"p{q}_amount") for q in (50, 90, 99)])


def sales_store_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Store all sales by month and city, and return every city's monthly statement from the store."""
    store = run_dir(spark, "sales_store")
    write_sales_store(load_table(spark, tables, "purchases"), store)
    return statements(read_sales_store(spark, store))


def sales_period_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Typical and large sale amounts of every month, quarter and year, from stored daily summaries."""
    path = run_dir(spark, "daily_summaries")
    write_daily_summaries(load_table(spark, tables, "purchases"), path)
    return period_quantiles(spark.read.parquet(path))
