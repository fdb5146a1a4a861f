"""Sales analyses over typed sale rows (``purchases``: sale_date, sale_time, city, category,
amount, payment).

Each analysis is a DataFrame -> DataFrame function; the functions named after a report
(``sales_by_category`` ...) load the table from a folder and apply it. All groupings use
algebraic aggregates, so hot keys (one city can hold a large share of all rows) are
collapsed map-side before any shuffle; windows only ever run on already-aggregated rows
(days of one city or category, cities of one category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import name_key, round_half_up
from rillet.operators import (
    approx_quantiles,
    exact_quantiles,
    join_lookup,
    rank_by,
    ranked_top_k,
    running_total,
    spelling_variants,
    top_n_per_group,
)
from rillet.session import reliable_checkpoint
from rillet.sources import load_table



def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# --- comparing cities and months -------------------------------------------------------------

CITIES_PER_BLOCK = 256


def lookalike_cities(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each city the ``k`` cities with the most similar mix of categories, by the cosine of
    their sales counts per category (rounded to 6 places, ties by city).

    Every city meets all others in blocks of :data:`CITIES_PER_BLOCK`. The ``k`` best of a block
    are chosen where the block is read, so the pairs themselves are never rows.
    """
    per_raw = _nonnull(purchases, "city", "category").groupBy("city", "category").agg(F.count("*").alias("n"))
    mix = (per_raw.groupBy(name_key("city", compose=True).alias("city_key"), name_key("category").alias("category"))
           .agg(F.sum("n").alias("n")))
    categories = mix.agg(F.sort_array(F.collect_set("category"))).scalar()
    counts = F.map_from_entries(F.collect_list(F.struct("category", "n")))
    cities = reliable_checkpoint(mix.groupBy("city_key").agg(counts.alias("counts")).withColumn("categories", categories).select(
        "city_key", F.transform("categories", lambda c: F.coalesce(F.try_element_at("counts", c), F.lit(0))).alias("sold")))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    cities = cities.withColumn("norm", dot(F.col("sold"), F.col("sold")))
    blocks = -(-cities.count() // CITIES_PER_BLOCK)
    block = F.pmod(F.xxhash64("city_key"), F.lit(max(blocks, 1)))
    others = cities.groupBy(block.alias("block")).agg(F.collect_list(F.struct("city_key", "sold", "norm")).alias("others"))
    meetings = cities.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)).cast("array<bigint>"))).join(others, "block")
    similar = F.transform(F.filter("others", lambda o: o["city_key"] != F.col("city_key")), lambda o: F.struct(
        (-F.round(dot(F.col("sold"), o["sold"]) / F.sqrt(F.col("norm").cast("double") * o["norm"]), 6)).alias("distance"),
        o["city_key"].alias("similar_city"), (dot(F.col("sold"), o["sold"]) > 0).alias("shares")))
    best = F.slice(F.sort_array(F.filter(similar, lambda s: s["shares"])), 1, k)
    found = meetings.select("city_key", F.explode(best).alias("other")).select("city_key", "other.similar_city", (-F.col("other.distance")).alias("similarity"))
    return top_n_per_group(found, ["city_key"], [F.desc("similarity"), F.asc("similar_city")], k, "position").select(
        "city_key", "position", "similar_city", "similarity")


def city_daily_anomalies(purchases: DataFrame, days: int = 28, spreads: float = 3.0) -> DataFrame:
    """Days on which a city's revenue lies more than ``spreads`` standard deviations from its
    mean over the ``days`` days before. Days without sales count with a revenue of 0."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    per_raw = _nonnull(purchases, "city", "sale_date").groupBy("city", "sale_date").agg(F.sum(amount).alias("amount"))
    # Rounding makes days equal whose amounts were only added in another order.
    daily = (per_raw.groupBy(name_key("city", compose=True).alias("city_key"), "sale_date")
             .agg(F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 6).alias("revenue")))
    daily = reliable_checkpoint(daily)
    calendar = daily.groupBy("city_key").agg(F.sequence(F.min("sale_date"), F.max("sale_date")).alias("days")).select(
        "city_key", F.explode("days").alias("sale_date"))
    series = calendar.join(daily, ["city_key", "sale_date"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    before = Window.partitionBy("city_key").orderBy("sale_date").rowsBetween(-days, -1)
    varies = F.min("revenue").over(before) < F.max("revenue").over(before)
    levels = series.withColumns({"known": F.count("*").over(before), "varies": varies, "level": F.avg("revenue").over(before),
                                 "spread": F.stddev_pop("revenue").over(before)})
    return (levels.where((F.col("known") == days) & F.col("varies") & (F.abs(F.col("revenue") - F.col("level")) > spreads * F.col("spread")))
            .select("city_key", "sale_date", "revenue", "level", ((F.col("revenue") - F.col("level")) / F.col("spread")).alias("deviation")))


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Each month's change in revenue per category, split into three effects that add up to it:
    more or fewer sales overall, a shift between categories, and larger or smaller amounts."""
    used = _nonnull(purchases, "sale_date", "category", "amount").where(~F.isnan("amount"))
    monthly = reliable_checkpoint(used.groupBy("category", F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("r")).groupBy(name_key("category").alias("category_key"), "month").agg(
        F.sum("n").alias("n"), F.sum("r").alias("r")))
    # A month's figures stand once as its own and once as those before the next month.
    sides = monthly.select("category_key", "month", F.col("n").alias("n1"), F.col("r").alias("r1"), F.lit(0).alias("n0"), F.lit(0.0).alias("r0")).union(
        monthly.select("category_key", F.add_months("month", 1), F.lit(0), F.lit(0.0), "n", "r"))
    pairs = sides.groupBy("category_key", "month").agg(*[F.sum(c).alias(c) for c in ("n1", "r1", "n0", "r0")])
    months = pairs.groupBy("month").agg(F.sum("n1").alias("all1"), F.sum("n0").alias("all0")).where("all1 > 0 and all0 > 0")
    known = F.col("n0") > 0
    return pairs.join(months, "month").select(
        "month", "category_key", (F.col("r1") - F.col("r0")).alias("revenue_change"),
        F.when(known, F.expr("(all1 - all0) * r0 / all0")).otherwise(0.0).alias("volume_effect"),
        F.when(known, F.expr("(n1 - n0 * all1 / all0) * r0 / n0")).otherwise(F.col("r1")).alias("mix_effect"),
        F.when(known, F.expr("r1 - n1 * r0 / n0")).otherwise(0.0).alias("ticket_effect"))


# --- totals and profiles -------------------------------------------------------------------

def category_totals(purchases: DataFrame) -> DataFrame:
    """Revenue per category as written (NULL one group), rounded half away from zero to
    cents; largest first, NULL totals last, ties by category."""
    out = purchases.groupBy("category").agg(round_half_up(F.sum("amount"), 2).alias("total_sales"))
    return rank_by(out, "total_sales", ["category"])


def city_totals(purchases: DataFrame) -> DataFrame:
    """Sales and revenue per city, merging spellings that differ only in case, surrounding
    blanks or Unicode composition. Rows are first reduced per raw spelling, so the key
    (NFC, trim, lower) is computed once per distinct spelling rather than once per row."""
    per_raw = purchases.groupBy("city").agg(F.count("*").alias("n"), F.sum("amount").alias("s"))
    return (per_raw.withColumn("city_key", name_key("city", compose=True))
            .groupBy("city_key")
            .agg(F.sum("n").alias("n_sales"), F.sum("s").alias("total_amount")))


def payment_totals(purchases: DataFrame) -> DataFrame:
    """Sales count, revenue and mean ticket per payment method as written (NULL one group)."""
    return purchases.groupBy("payment").agg(
        F.count("*").alias("n_sales"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"))


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Sales, revenue (refunds included) and refunds per day with a known date."""
    return (_nonnull(purchases, "sale_date").groupBy("sale_date")
            .agg(F.count("*").alias("n_sales"), F.sum("amount").alias("revenue"),
                 F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("n_refunds"))
            .orderBy("sale_date"))


def monthly_category(purchases: DataFrame) -> DataFrame:
    """Sales count and revenue per calendar month (yyyy-MM) and category, dated rows only."""
    return (_nonnull(purchases, "sale_date")
            .withColumn("month", F.date_format("sale_date", "yyyy-MM"))
            .groupBy("month", "category")
            .agg(F.count("*").alias("n_sales"), F.sum("amount").alias("revenue")))


HOUR_MINUTE = r"^([0-9]{1,2}):([0-9]{2})$"


def hourly_profile(purchases: DataFrame) -> DataFrame:
    """Sales and revenue per hour of day; times that are not H:mm / HH:mm are left out."""
    t = F.btrim(F.col("sale_time"))
    hour = F.regexp_extract(t, HOUR_MINUTE, 1).try_cast("int")
    minute = F.regexp_extract(t, HOUR_MINUTE, 2).try_cast("int")
    valid = t.rlike(HOUR_MINUTE) & hour.between(0, 23) & minute.between(0, 59)
    return (purchases.where(F.coalesce(valid, F.lit(False)))
            .groupBy(hour.alias("hour"))
            .agg(F.count("*").alias("n_sales"), F.sum("amount").alias("revenue")))


def weekday_profile(purchases: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday .. 7 = Sunday)."""
    return (_nonnull(purchases, "sale_date")
            .groupBy((F.weekday("sale_date") + 1).alias("weekday"))
            .agg(F.count("*").alias("n_sales"), F.sum("amount").alias("revenue"),
                 F.avg("amount").alias("avg_amount")))


def category_share(purchases: DataFrame) -> DataFrame:
    """Each category's revenue over the table-wide revenue (NULL where that is zero). The
    table total is a scalar subquery, with no join and no single-partition window."""
    total = purchases.agg(F.sum("amount")).scalar()
    return (purchases.groupBy("category")
            .agg(F.sum("amount").alias("revenue"), F.count("amount").alias("_n"))
            .where(F.col("_n") > 0)
            .select("category", "revenue", F.try_divide("revenue", total).alias("share")))


def city_category_rollup(purchases: DataFrame) -> DataFrame:
    """City x category revenue with city subtotals and a grand total. The rollup runs on
    rows already reduced to one per (city, category), so its three-fold expansion touches
    aggregated rows only."""
    pairs = purchases.groupBy("city", "category").agg(
        F.count("*").alias("n"), F.sum("amount").alias("s"))
    level = (F.when(F.grouping_id() == 0, F.lit("city_category"))
             .when(F.grouping_id() == 1, F.lit("city")).otherwise(F.lit("all")))
    levels = (pairs.rollup("city", "category")
              .agg(level.alias("level"), F.sum("n").alias("n_sales"), F.sum("s").alias("revenue"))
              .where("level != 'all'").select("level", "city", "category", "n_sales", "revenue"))
    # A global aggregate has a row even where there are no sales.
    name = F.lit(None).cast("string")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_sales"), F.sum("s").alias("revenue"))
    return levels.union(total.select(F.lit("all"), name, name, "n_sales", "revenue"))


def payment_mix_by_city(purchases: DataFrame) -> DataFrame:
    """Count and share of each payment method within each city (NULL city or payment left out)."""
    counts = _nonnull(purchases, "city", "payment").groupBy("city", "payment").agg(
        F.count("*").alias("n_sales"))
    city_rows = F.sum("n_sales").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("n_sales") / city_rows)


def refunds_by_category(purchases: DataFrame) -> DataFrame:
    """Refund count, refund total and refund rate per category, over rows with an amount."""
    refund = F.col("amount") < 0
    return (_nonnull(purchases, "amount").groupBy("category")
            .agg(F.count(F.when(refund, F.lit(1))).alias("n_refunds"),
                 F.coalesce(F.sum(F.when(refund, F.col("amount"))), F.lit(0.0)).alias("refund_total"),
                 F.count("*").alias("_n"))
            .select("category", "n_refunds", "refund_total",
                    (F.col("n_refunds") / F.col("_n")).alias("refund_rate")))


# --- rankings -------------------------------------------------------------------------------

def top_cities(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the largest revenue, numbered 1..k (ties by city)."""
    per_city = _nonnull(purchases, "city", "amount").groupBy("city").agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("n_sales"))
    order = [F.col("revenue").desc_nulls_last(), F.col("city").asc()]
    return ranked_top_k(per_city, order, k).select(
        F.col("rank").cast("int"), "city", "revenue", "n_sales")


def top_cities_per_category(purchases: DataFrame, n: int = 3) -> DataFrame:
    """The n cities with the largest revenue in each category, numbered 1..n."""
    pairs = _nonnull(purchases, "category", "city", "amount").groupBy("category", "city").agg(
        F.sum("amount").alias("revenue"))
    top = top_n_per_group(pairs, ["category"], [F.col("revenue").desc(), F.col("city").asc()], n)
    return top.select("category", F.col("rank").cast("int"), "city", "revenue")


def city_pareto(purchases: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top-revenue cities reaching ``share`` of all revenue. Cities are
    ranked with a distributed running total (range partitions plus per-partition offsets)."""
    rows = _nonnull(purchases, "city", "amount")
    total = rows.agg(F.sum("amount")).scalar()
    per_city = rows.groupBy("city").agg(F.sum("amount").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("city").asc()]
    ranked = running_total(per_city, order, "revenue", "_cum", before_col="_before",
                           position_col="rank")
    return (ranked.where((F.try_divide("_before", total) < share) | (F.col("rank") == 1))
            .select("rank", "city", "revenue", F.try_divide("_cum", total).alias("cum_share")))


def city_day_peak(purchases: DataFrame) -> DataFrame:
    """Each city's best day (earliest on ties), found with an argmax aggregate over the
    city's daily totals - no window, no sort of a city's rows."""
    days = _nonnull(purchases, "city", "sale_date", "amount").groupBy("city", "sale_date").agg(
        F.sum("amount").alias("rev"))
    best = F.struct(F.col("rev"), F.negative(F.unix_date("sale_date")))
    return days.groupBy("city").agg(
        F.max_by("sale_date", best).alias("peak_date"),
        F.max("rev").alias("peak_revenue"),
        F.count("*").alias("n_days"))


# --- series ---------------------------------------------------------------------------------

def _category_days(purchases: DataFrame) -> DataFrame:
    return (_nonnull(purchases, "sale_date", "category", "amount")
            .groupBy("category", "sale_date").agg(F.sum("amount").alias("revenue")))


def daily_running_total(purchases: DataFrame) -> DataFrame:
    """Revenue per category and day with its year-to-date running total."""
    days = _category_days(purchases)
    w = (Window.partitionBy("category").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("category", "sale_date", F.col("revenue").alias("day_revenue"),
                       F.sum("revenue").over(w).alias("running_revenue"))


def day_over_day_change(purchases: DataFrame) -> DataFrame:
    """Revenue per category and day next to the same category's revenue on the day before."""
    days = _category_days(purchases)
    w = Window.partitionBy("category").orderBy("sale_date")
    prev = F.when(F.date_diff("sale_date", F.lag("sale_date").over(w)) == 1,
                  F.lag("revenue").over(w))
    out = days.withColumn("prev_revenue", prev)
    return out.withColumn("change", F.col("revenue") - F.col("prev_revenue"))


def rolling_7day_revenue(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Revenue and sale count per city over the seven calendar days ending on each sale day."""
    per_day = (_nonnull(purchases, "sale_date", "city", "amount").groupBy("city", "sale_date")
               .agg(F.sum("amount").alias("s"), F.count("*").alias("c")))
    w = (Window.partitionBy("city").orderBy(F.unix_date("sale_date"))
         .rangeBetween(-(days - 1), 0))
    return per_day.select("city", "sale_date", F.sum("s").over(w).alias("revenue_7d"),
                          F.sum("c").over(w).alias("n_sales_7d"))


# --- distributions --------------------------------------------------------------------------

def amount_stats_by_category(purchases: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of amounts per category."""
    return purchases.groupBy("category").agg(
        F.count("amount").alias("n"), F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def amount_median_by_category(purchases: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of amounts per category (linear interpolation)."""
    return exact_quantiles(purchases, ["category"], "amount",
                           {"median_amount": 0.5, "p90_amount": 0.9})


def amount_quantiles_approx(purchases: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amounts per category."""
    return approx_quantiles(purchases, ["category"], "amount",
                            {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99})


def amount_outliers(purchases: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Sales more than ``z_limit`` population standard deviations from their category mean.
    Category statistics are computed in one aggregate and joined back as a sized lookup."""
    rows = _nonnull(purchases, "category", "amount")
    stats = rows.groupBy("category").agg(F.avg("amount").alias("_m"),
                                         F.stddev_pop("amount").alias("_s"))
    stats = stats.where(F.col("_s") > 0)
    joined = join_lookup(rows.select("category", "sale_date", "city", "amount"), stats, "category")
    z = (F.col("amount") - F.col("_m")) / F.col("_s")
    return (joined.where(F.abs(F.col("amount") - F.col("_m")) > F.lit(z_limit) * F.col("_s"))
            .select("category", "sale_date", "city", "amount", z.alias("z")))


def distinct_cities_by_category(purchases: DataFrame) -> DataFrame:
    """Exact number of distinct cities (as written) selling each category."""
    return purchases.groupBy("category").agg(F.count_distinct("city").alias("n_cities"))


def distinct_cities_approx(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct cities per day from HyperLogLog sketches (Apache DataSketches).

    Sketches have a fixed size (2^k buckets), are built per partition and merged after the
    shuffle, so the cost does not grow with the number of cities. Small sets are kept as
    exact coupon lists, so days with few cities are counted exactly; large sets have a
    relative standard error of about 1.04 / sqrt(2^k) (0.8 % at k = 14).
    """
    # Sketches skip empty strings; a constant first character makes them count.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "city"), lg_config_k)
    return (_nonnull(purchases, "sale_date").groupBy("sale_date")
            .agg(F.hll_sketch_estimate(sketch).alias("approx_cities")))


def heavy_hitter_cities(purchases: DataFrame, support: float = 0.01) -> DataFrame:
    """Cities holding at least ``support`` of all rows. Counting per city is a map-side
    combined aggregate whose output is one row per city, so it is cheap at any scale; the
    counts returned are exact, well inside the allowed error."""
    n = purchases.agg(F.count("*")).scalar()
    counts = _nonnull(purchases, "city").groupBy("city").agg(F.count("*").alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(support) * n)


# --- catalogue cleaning ---------------------------------------------------------------------

def category_variants(purchases: DataFrame) -> DataFrame:
    """Category spellings that differ only in case or surrounding blanks, with their row counts."""
    return spelling_variants(purchases, "category", name_key("category"), "category_key")


def city_name_variants(purchases: DataFrame) -> DataFrame:
    """City spellings that differ only in case, blanks or Unicode composition, with row counts."""
    return spelling_variants(purchases, "city", name_key("city", compose=True), "city_key")


# --- reports over a folder of tables --------------------------------------------------------

def _purchases(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "purchases")


def sales_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category as written (NULL one group), rounded half away from zero to cents;
    largest first, NULL totals last, ties by category, from the ``purchases`` table in
    ``tables``."""
    return category_totals(_purchases(spark, tables))


def sales_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and revenue per city, merging spellings that differ only in case, surrounding blanks
    or Unicode composition. Rows are first reduced per raw spelling, so the key (NFC, trim,
    lower) is computed once per distinct spelling rather than once per row, from the
    ``purchases`` table in ``tables``."""
    return city_totals(_purchases(spark, tables))


def sales_by_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Sales count, revenue and mean ticket per payment method as written (NULL one group), from
    the ``purchases`` table in ``tables``."""
    return payment_totals(_purchases(spark, tables))


def sales_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, revenue (refunds included) and refunds per day with a known date, from the
    ``purchases`` table in ``tables``."""
    return daily_revenue(_purchases(spark, tables))


def sales_monthly_category(spark: SparkSession, tables: str) -> DataFrame:
    """Sales count and revenue per calendar month (yyyy-MM) and category, dated rows only, from
    the ``purchases`` table in ``tables``."""
    return monthly_category(_purchases(spark, tables))


def sales_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and revenue per hour of day; times that are not H:mm / HH:mm are left out, from the
    ``purchases`` table in ``tables``."""
    return hourly_profile(_purchases(spark, tables))


def sales_weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per ISO weekday (1 = Monday .. 7 = Sunday), from the ``purchases`` table in ``tables``."""
    return weekday_profile(_purchases(spark, tables))


def sales_top_cities_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """The n cities with the largest revenue in each category, numbered 1..n, from the
    ``purchases`` table in ``tables``."""
    return top_cities_per_category(_purchases(spark, tables))


def sales_category_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each category's revenue over the table-wide revenue. The table total is a scalar subquery:
    computed once and inlined, with no join and no single-partition window, from the
    ``purchases`` table in ``tables``."""
    return category_share(_purchases(spark, tables))


def sales_city_category_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """City x category revenue with city subtotals and a grand total. The rollup runs on rows
    already reduced to one per (city, category), so its three-fold expansion touches aggregated
    rows only, from the ``purchases`` table in ``tables``."""
    return city_category_rollup(_purchases(spark, tables))


def sales_category_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding blanks, with their row counts,
    from the ``purchases`` table in ``tables``."""
    return category_variants(_purchases(spark, tables))


def sales_city_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """City spellings that differ only in case, blanks or Unicode composition, with row counts,
    from the ``purchases`` table in ``tables``."""
    return city_name_variants(_purchases(spark, tables))


def sales_city_pareto(spark: SparkSession, tables: str) -> DataFrame:
    """The smallest set of top-revenue cities reaching ``share`` of all revenue. Cities are ranked
    with a distributed running total (range partitions plus per-partition offsets), from the
    ``purchases`` table in ``tables``."""
    return city_pareto(_purchases(spark, tables))


def sales_payment_mix_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of each payment method within each city (NULL city or payment left out),
    from the ``purchases`` table in ``tables``."""
    return payment_mix_by_city(_purchases(spark, tables))


def sales_refunds_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Refund count, refund total and refund rate per category, over rows with an amount, from the
    ``purchases`` table in ``tables``."""
    return refunds_by_category(_purchases(spark, tables))


def sales_daily_running_total(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category and day with its year-to-date running total, from the ``purchases``
    table in ``tables``."""
    return daily_running_total(_purchases(spark, tables))


def sales_day_over_day_change(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per category and day next to the same category's revenue on the day before, from
    the ``purchases`` table in ``tables``."""
    return day_over_day_change(_purchases(spark, tables))


def sales_rolling_7day_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and sale count per city over the seven calendar days ending on each sale day, from
    the ``purchases`` table in ``tables``."""
    return rolling_7day_revenue(_purchases(spark, tables))


def sales_amount_stats_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of amounts per category, from
    the ``purchases`` table in ``tables``."""
    return amount_stats_by_category(_purchases(spark, tables))


def sales_amount_median_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median and 90th percentile of amounts per category (linear interpolation), from the
    ``purchases`` table in ``tables``."""
    return amount_median_by_category(_purchases(spark, tables))


def sales_amount_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amounts per category, from the ``purchases``
    table in ``tables``."""
    return amount_quantiles_approx(_purchases(spark, tables))


def sales_distinct_cities_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct cities (as written) selling each category, from the ``purchases``
    table in ``tables``."""
    return distinct_cities_by_category(_purchases(spark, tables))


def sales_distinct_cities_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct cities per day from HyperLogLog sketches (Apache DataSketches), from the
    ``purchases`` table in ``tables``."""
    return distinct_cities_approx(_purchases(spark, tables))


def sales_top_cities(spark: SparkSession, tables: str) -> DataFrame:
    """The k cities with the largest revenue, numbered 1..k (ties by city), from the ``purchases``
    table in ``tables``."""
    return top_cities(_purchases(spark, tables))


def sales_heavy_hitter_cities_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Cities holding at least ``support`` of all rows. Counting per city is a map-side combined
    aggregate whose output is one row per city, so it is cheap at any scale; the counts
    returned are exact, well inside the allowed error, from the ``purchases`` table in
    ``tables``."""
    return heavy_hitter_cities(_purchases(spark, tables))


def sales_city_day_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Each city's best day (earliest on ties), found with an argmax aggregate over the city's
    daily totals - no window, no sort of a city's rows, from the ``purchases`` table in
    ``tables``."""
    return city_day_peak(_purchases(spark, tables))


def sales_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Sales more than ``z_limit`` population standard deviations from their category mean.
    Category statistics are computed in one aggregate and joined back as a sized lookup, from
    the ``purchases`` table in ``tables``."""
    return amount_outliers(_purchases(spark, tables))


def sales_lookalike_cities(spark: SparkSession, tables: str) -> DataFrame:
    """For each city the five cities that sell the most similar mix of categories, from the
    ``purchases`` table in ``tables``."""
    return lookalike_cities(_purchases(spark, tables))


def sales_city_daily_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a city's revenue deviates strongly from its own level of the last 28 days,
    from the ``purchases`` table in ``tables``."""
    return city_daily_anomalies(_purchases(spark, tables))


def sales_revenue_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's change in revenue per category, split into volume, mix and ticket effects,
    from the ``purchases`` table in ``tables``."""
    return revenue_bridge(_purchases(spark, tables))
