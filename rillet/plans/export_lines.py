"""Analyses over raw till-export lines (``purchase_lines``: line_id, landed_at,
source_file, line): cleaning, quarantine, typing, parse audits, duplicates and lateness.

Everything here is a narrow per-line transformation or a map-side combined aggregate; the
only shuffles are on grouping keys (category, source file, line text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import (
    field,
    is_strict_number,
    number_value,
    parse_double_lenient,
    parse_double_strict,
    parse_iso_date,
    round_cents,
    round_half_up,
    split_fields,
    trim_line,
    unquote_cells,
)
from rillet.operators import rank_by, utc_date
from rillet.sources import permissive_records, strict_drop_reason, strict_records
from rillet.sources.export_lines import FIELDS, with_strict_fields
from rillet.session import run_dir
from rillet.sources import load_table



def clean_strict(lines: DataFrame) -> DataFrame:
    """Kept lines with their category, parsed amount and payment."""
    return strict_records(lines, keep=("line_id", "source_file"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Dropped lines with the first strict rule each breaks."""
    return (lines.withColumn("reason", strict_drop_reason("line"))
            .where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "reason", "line"))


def clean_and_quarantine(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Split export lines into the clean table and the quarantine table.

    They are written to ``target`` side by side, as the partitions ``kept`` and ``dropped`` of
    ``status``. Each is written by itself: one write of both would first sort all lines of a
    task by status, in memory. Returns both tables as stored.
    """
    trimmed = trim_line("line")
    fields = split_fields(trimmed)
    reason = strict_drop_reason("line")
    tagged = lines.select(
        "line_id", "source_file", "line", reason.alias("reason"),
        F.when(reason.isNull(), field(fields, 4)).alias("category"),
        F.when(reason.isNull(), parse_double_strict(field(fields, 5))).alias("amount"),
        F.when(reason.isNull(), field(fields, 6)).alias("payment"))
    for status, chosen in (("kept", reason.isNull()), ("dropped", reason.isNotNull())):
        tagged.where(chosen).write.mode("overwrite").parquet(os.path.join(target, f"status={status}"))
    stored = lines.sparkSession.read.parquet(target)
    clean = stored.where(F.col("status") == "kept").select(
        "line_id", "source_file", "category", "amount", "payment")
    dropped = stored.where(F.col("status") == "dropped").select("line_id", "source_file", "reason", "line")
    return clean, dropped


def typed_lines(lines: DataFrame) -> DataFrame:
    """The six typed sale columns, as a headerless TSV reader with a declared schema reads them."""
    return permissive_records(lines, keep=("line_id",))


def strict_totals(lines: DataFrame) -> DataFrame:
    """Strict revenue per category: ``Math.round(sum * 100) / 100`` of the kept amounts."""
    return (strict_records(lines).groupBy("category")
            .agg(round_cents(F.sum("amount")).alias("total_sales")))


def permissive_totals(lines: DataFrame) -> DataFrame:
    """Permissive revenue per category: half-up rounding to cents, NULL without amounts."""
    return (permissive_records(lines).groupBy("category")
            .agg(round_half_up(F.sum("amount"), 2).alias("total_sales")))


def input_counts(lines: DataFrame) -> DataFrame:
    """All lines, lines a permissive reader turns into records and strictly kept lines, in
    one pass with a single-row result."""
    trimmed = trim_line("line")
    return lines.agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(trimmed != "", F.lit(1))).alias("n_records"),
        F.count(F.when(strict_drop_reason("line").isNull(), F.lit(1))).alias("n_kept_strict"))


def reconcile(lines: DataFrame) -> DataFrame:
    """Strict and permissive totals side by side (full outer match; NULL matches nothing).

    One scan serves both readings: each line yields its strict (category, amount) when kept
    and its permissive (category, amount) when not blank, tagged by side; a single grouped
    aggregate totals both, and the per-category pivot runs on the aggregated rows only.
    """
    strict_fields = split_fields(trim_line("line"))
    cells = unquote_cells(split_fields("line"))
    kept = (F.size(strict_fields) >= 6) & is_strict_number(field(strict_fields, 5))
    readings = lines.select(F.explode(F.array(
        F.struct(F.lit("strict").alias("side"), field(strict_fields, 4).alias("category"),
                 number_value(field(strict_fields, 5)).alias("amount"), kept.alias("ok")),
        F.struct(F.lit("permissive").alias("side"), field(cells, 4).alias("category"),
                 parse_double_lenient(field(cells, 5)).alias("amount"),
                 (trim_line("line") != "").alias("ok")))).alias("r")).select("r.*")
    totals = (readings.where("ok").groupBy("side", "category")
              .agg(F.sum("amount").alias("s")))
    strict_total = F.max(F.when(F.col("side") == "strict", round_cents("s")))
    loose_total = F.max(F.when(F.col("side") == "permissive", round_half_up("s", 2)))
    both = totals.groupBy("category").agg(strict_total.alias("strict_total"),
                                          loose_total.alias("permissive_total"))
    same = (F.col("strict_total").isNotNull() & F.col("permissive_total").isNotNull()
            & (F.col("strict_total") == F.col("permissive_total")))
    return both.select("category", "strict_total", "permissive_total", (~same).alias("differs"))


def amount_parse_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose amount text the strict and the lenient rules read differently."""
    fields = F.col(FIELDS)
    out = (with_strict_fields(lines.select("line_id", "line"))
           .where(~((F.size(fields) == 1) & (field(fields, 1) == "")) & (F.size(fields) >= 5))
           .select("line_id", field(fields, 5).alias("amount_text"))
           .withColumn("strict_amount", parse_double_strict("amount_text"))
           .withColumn("lenient_amount", parse_double_lenient("amount_text")))
    return out.where(~F.col("strict_amount").eqNullSafe(F.col("lenient_amount")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw line texts held by two or more rows (blank lines ignored)."""
    return (lines.where(trim_line("line") != "").groupBy("line")
            .agg(F.count("*").alias("n_copies"), F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("n_copies") >= 2))


def dedup_category_totals(lines: DataFrame) -> DataFrame:
    """Strict revenue per category counting each distinct kept line text once. Lines are
    parsed and filtered before the de-duplication shuffle; category and amount depend on
    the text only, so grouping on all three stays a hash aggregate and copies collapse
    map-side."""
    kept = strict_records(lines, keep=("line",)).select("line", "category", "amount").distinct()
    return kept.groupBy("category").agg(round_cents(F.sum("amount")).alias("total_sales"),
                                        F.count("*").alias("n_lines"))


def _sale_date_and_lateness(lines: DataFrame) -> DataFrame:
    first = field(split_fields(trim_line("line")), 1)
    sale_date = parse_iso_date(first, trim=False)
    return (lines.withColumn("sale_date", sale_date)
            .withColumn("days_late", F.date_diff(utc_date("landed_at"), F.col("sale_date"))))


def late_lines(lines: DataFrame, allowance_days: int = 2) -> DataFrame:
    """Lines whose sale date lies more than ``allowance_days`` before the day they landed."""
    return (_sale_date_and_lateness(lines).where(F.col("days_late") > allowance_days)
            .select("line_id", "source_file", "sale_date", "landed_at",
                    F.col("days_late").cast("int")))


def revenue_restatement(lines: DataFrame) -> DataFrame:
    """How the revenue of each sale date fills up by the number of days its lines land late.

    Strictly kept lines with a valid date and a finite amount count; copies of a line count
    once, when the first one lands. ``share_known`` is the part of the date's final revenue
    known at that lag, NULL if the final revenue rounds to 0.00.
    """
    fields = F.col(FIELDS)
    sales = (with_strict_fields(lines.select("line", "landed_at"))
             .where((F.size(fields) >= 6) & is_strict_number(field(fields, 5)))
             .select("line", "landed_at", parse_iso_date(field(fields, 1), trim=False).alias("sale_date"),
                     number_value(field(fields, 5)).alias("amount"))
             .where(F.col("sale_date").isNotNull() & (F.abs("amount") < float("inf"))))
    once = sales.groupBy("line", "sale_date", "amount").agg(F.min("landed_at").alias("landed_at"))
    by_lag = once.groupBy("sale_date", F.datediff(utc_date("landed_at"), "sale_date").alias("lag_days")).agg(
        F.count("*").alias("n_landed"), F.sum("amount").alias("revenue_landed"))
    date = Window.partitionBy("sale_date")
    so_far = date.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.sum("revenue_landed").over(date)
    return (by_lag.withColumn("revenue_to_date", F.sum("revenue_landed").over(so_far)).withColumn("_final", final)
            .withColumn("share_known", F.when(F.round("_final", 2) != 0, F.try_divide("revenue_to_date", "_final")))
            .drop("_final"))


def landing_file_stats(lines: DataFrame, allowance_days: int = 2) -> DataFrame:
    """Per landing file: lines, blank lines, strictly kept lines and late lines."""
    trimmed = trim_line("line")
    late = F.coalesce(F.col("days_late") > allowance_days, F.lit(False))
    return (_sale_date_and_lateness(lines).groupBy("source_file")
            .agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("n_lines"),
                 F.count(F.when(trimmed == "", F.lit(1))).alias("n_blank"),
                 F.count(F.when(strict_drop_reason("line").isNull(), F.lit(1))).alias("n_kept"),
                 F.count(F.when(late, F.lit(1))).alias("n_late")))


def ranked(totals: DataFrame) -> DataFrame:
    """Category totals ordered by total (largest first, NULL last), ties by category."""
    return rank_by(totals, "total_sales", ["category"])


# --- reports over a folder of tables --------------------------------------------------------

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "purchase_lines")


def sales_lines_clean_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Kept lines with their category, parsed amount and payment, from the ``purchase_lines``
    table in ``tables``."""
    return clean_strict(_lines(spark, tables))


def sales_lines_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the clean and quarantine tables side by side in a new shared folder and
    returns the stored quarantine."""
    return clean_and_quarantine(_lines(spark, tables), run_dir(spark, "export_cleaning"))[1]


def sales_lines_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The six typed sale columns, as a headerless TSV reader with a declared schema reads them,
    from the ``purchase_lines`` table in ``tables``."""
    return typed_lines(_lines(spark, tables))


def sales_input_counts(spark: SparkSession, tables: str) -> DataFrame:
    """All lines, lines a permissive reader turns into records and strictly kept lines, in one
    pass with a single-row result, from the ``purchase_lines`` table in ``tables``."""
    return input_counts(_lines(spark, tables))


def sales_strict_vs_permissive_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Strict and permissive totals side by side (full outer match; NULL matches nothing), from
    the ``purchase_lines`` table in ``tables``."""
    return reconcile(_lines(spark, tables))


def sales_amount_parse_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose amount text the strict and the lenient rules read differently, from the
    ``purchase_lines`` table in ``tables``."""
    return amount_parse_mismatch(_lines(spark, tables))


def sales_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw line texts held by two or more rows (blank lines ignored), from the ``purchase_lines``
    table in ``tables``."""
    return duplicate_lines(_lines(spark, tables))


def sales_dedup_category_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Strict revenue per category counting each distinct kept line text once. Lines are parsed
    and filtered before the de-duplication shuffle; category and amount depend on the text
    only, so grouping on all three stays a hash aggregate and copies collapse map-side, from
    the ``purchase_lines`` table in ``tables``."""
    return dedup_category_totals(_lines(spark, tables))


def sales_late_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose sale date lies more than ``allowance_days`` before the day they landed, from
    the ``purchase_lines`` table in ``tables``."""
    return late_lines(_lines(spark, tables))


def sales_landing_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: lines, blank lines, strictly kept lines and late lines, from the
    ``purchase_lines`` table in ``tables``."""
    return landing_file_stats(_lines(spark, tables))


def sales_revenue_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`revenue_restatement` of the ``purchase_lines`` table in ``tables``."""
    return revenue_restatement(_lines(spark, tables))
