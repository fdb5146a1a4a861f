"""Single steps of the jobs, each applied on its own to a whole input table.

The jobs in :mod:`rillet.plans.jobs` chain these steps; exposing each one as a report over
the tables makes every step observable and testable in isolation: line cleaning, field
picking, number parsing, rounding, renaming, threshold filters, grouped aggregates,
orderings, previews and the stored-output round trips.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import (
    field,
    parse_double_lenient,
    parse_double_strict,
    round_cents,
    round_half_up,
    split_fields,
    trim_line,
)
from rillet.operators import (
    dataset_shape,
    drop_blank,
    filter_thresholds,
    frequency,
    pick_fields,
    preview,
    project,
    rank_by,
    require_fields,
    require_numeric,
    row_count,
    sort_by,
    summarize,
    top_k,
    with_fields,
)
from rillet.plans.export_lines import strict_totals
from rillet.plans.water import RISK_ABOVE, RISK_BELOW, at_risk
from rillet.session import run_dir
from rillet.sinks import write_csv, write_key_value, write_parquet
from rillet.sources import load_table, read_parquet


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "purchase_lines").select("line_id", F.col("line").alias("value"))


def _purchases(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "purchases")


def _water(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "water_usage")


# --- record cleaning of raw lines -----------------------------------------------------------

def drop_blank_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines that are not empty once control characters and blanks are trimmed."""
    return drop_blank(_lines(spark, tables))


def drop_short_records(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank lines with at least six TAB fields, with their field count."""
    recs = require_fields(with_fields(drop_blank(_lines(spark, tables))), 6)
    return recs.select("line_id", F.size("fields").alias("n_fields"))


def pick_category_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Category and amount text (fields 4 and 5) of every record with six fields or more."""
    recs = require_fields(with_fields(drop_blank(_lines(spark, tables))), 6)
    return pick_fields(recs, {"category": 4, "amount_text": 5}, keep=("line_id",))


def drop_unparseable_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose amount is a number under the strict rule, with the parsed amount."""
    recs = require_fields(with_fields(drop_blank(_lines(spark, tables))), 6)
    picked = pick_fields(recs, {"category": 4, "amount": 5}, keep=("line_id",))
    return require_numeric(picked, "amount")


def trimmed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every export line with control characters and blanks trimmed from both ends."""
    return _lines(spark, tables).select("line_id", trim_line("value").alias("trimmed"))


def split_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every trimmed export line split on TAB, without quote handling."""
    return _lines(spark, tables).select("line_id", split_fields(trim_line("value")).alias("fields"))


def _amount_texts(spark: SparkSession, tables: str) -> DataFrame:
    fields = split_fields(trim_line("value"))
    return _lines(spark, tables).select("line_id", field(fields, 5).alias("amount_text"))


def strict_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Field 5 of every line read with ``Double.parseDouble`` rules (NULL when rejected)."""
    return _amount_texts(spark, tables).withColumn("amount", parse_double_strict("amount_text"))


def lenient_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Field 5 of every line read with the lenient CSV rule (NULL when unreadable)."""
    return _amount_texts(spark, tables).withColumn("amount", parse_double_lenient("amount_text"))


def strict_category_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The strict reducer's output: cents-rounded revenue per category, in category order."""
    return sort_by(strict_totals(load_table(spark, tables, "purchase_lines")), "category")


# --- rounding ---------------------------------------------------------------------------------

def rounded_consumption(spark: SparkSession, tables: str) -> DataFrame:
    """Total consumption rounded half away from zero to 1, 2 and 3 places."""
    c = F.col("total_consumption")
    return _water(spark, tables).select("country", "year", "total_consumption",
                                        *[round_half_up(c, n).alias(f"places_{n}") for n in (1, 2, 3)])


def cents_rounded_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category rounded like ``Math.round(x * 100) / 100``."""
    return (_purchases(spark, tables).groupBy("category")
            .agg(F.sum("amount").alias("total"), round_cents(F.sum("amount")).alias("total_cents")))


# --- projections and filters ----------------------------------------------------------------

def rounded_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Every panel row with four measures rounded, each to its own number of places."""
    return project(_water(spark, tables), ["country", "year"],
                   {"total_consumption": 3, "groundwater_depletion": 2, "agri_use": 1, "rainfall": 1})


def threshold_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Panel rows passing the default at-risk thresholds, measures unrounded."""
    return filter_thresholds(_water(spark, tables), RISK_ABOVE, RISK_BELOW)


# --- aggregates -----------------------------------------------------------------------------

def revenue_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category (sum of amounts)."""
    return summarize(_purchases(spark, tables), ["category"], sums={"revenue": "amount"})


def mean_consumption_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Mean total consumption per country."""
    return summarize(_water(spark, tables), ["country"], means={"mean_consumption": "total_consumption"})


def years_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Number of rows carrying a year per country."""
    return summarize(_water(spark, tables), ["country"], counts={"n_years": "year"})


def yearly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Sum, mean and non-NULL counts per year in a single aggregate."""
    return summarize(_water(spark, tables), ["year"], sums={"total_consumption": "total_consumption"},
                     means={"mean_per_capita": "per_capita"}, counts={"n_countries": "country"},
                     rows="n_rows")


def sales_per_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Number of sales per payment method."""
    return frequency(_purchases(spark, tables), ["payment"], "n_sales")


def purchases_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of rows of the typed sales table."""
    return row_count(_purchases(spark, tables))


def water_table_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, columns and column names of the water panel."""
    return dataset_shape(_water(spark, tables))


# --- orderings ------------------------------------------------------------------------------

def categories_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Categories ordered by revenue, largest first."""
    return rank_by(revenue_per_category(spark, tables), "revenue", ["category"])


def years_in_order(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly summary in year order."""
    return sort_by(yearly_summary(spark, tables), "year")


def panel_in_country_year_order(spark: SparkSession, tables: str) -> DataFrame:
    """The water panel ordered by country, then year."""
    return sort_by(_water(spark, tables), "country", "year")


def top_countries_by_mean(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k countries with the highest mean consumption."""
    return top_k(mean_consumption_per_country(spark, tables), "mean_consumption", k, ["country"])


def first_export_lines(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` export lines in landing order."""
    return preview(load_table(spark, tables, "purchase_lines"), n, ["line_id"])


# --- stored outputs -------------------------------------------------------------------------

def stored_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """The typed sales table read back from its Parquet store."""
    return read_parquet(spark, os.path.join(tables, "purchases.parquet"))


def key_value_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Strict category totals written as ``category TAB total`` text and read back as lines."""
    target = run_dir(spark, "key_value_text")
    totals = strict_totals(load_table(spark, tables, "purchase_lines"))
    write_key_value(totals, target, "category", "total_sales", single_file=True)
    return spark.read.text(target)


def csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category written as CSV with a header and read back typed."""
    target = run_dir(spark, "csv_sink")
    write_csv(revenue_per_category(spark, tables), target)
    return spark.read.option("header", True).schema("category string, revenue double").csv(target)


def parquet_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """At-risk records written as Parquet and read back."""
    target = run_dir(spark, "parquet_sink")
    write_parquet(at_risk(_water(spark, tables)), target)
    return spark.read.parquet(target)


def overwrite_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category written twice to the same place; only the second write remains."""
    target = run_dir(spark, "overwrite_sink")
    write_parquet(revenue_per_category(spark, tables).withColumn("revenue", F.lit(0.0)), target)
    write_parquet(revenue_per_category(spark, tables), target)
    return spark.read.parquet(target)
