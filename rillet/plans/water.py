"""Water-panel analyses over ``water_usage`` (country, year, total_consumption, per_capita,
agri_use, industrial_use, household_use, rainfall, groundwater_depletion) and over raw
water CSV lines (``water_csv_lines``).

Rows are bags: repeats and revised rows are kept unless an analysis says otherwise. Windows
only run over one country's years or one year's countries after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import name_key, round_half_up
from rillet.operators import (
    approx_quantiles,
    dataset_shape,
    exact_quantiles,
    filter_thresholds,
    frequency,
    least_squares,
    project,
    rank_by,
    repeated_rows,
    sort_by,
    spelling_variants,
    threshold_condition,
    top_k,
    top_n_per_group,
)
from rillet.session import run_dir
from rillet.sinks import write_parquet
from rillet.sources import WATER_COLUMNS, load_table, water_records
from rillet.sources.water_csv import problem_of, with_cells

MEASURES = WATER_COLUMNS[2:]
SHARES = ("agri_use", "industrial_use", "household_use")

# Default at-risk thresholds: depletion above 3 %, agricultural share above 50 %, rainfall
# below 1000 mm.
RISK_ABOVE = {"groundwater_depletion": 3.0, "agri_use": 50.0}
RISK_BELOW = {"rainfall": 1000.0}


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def at_risk_condition(depletion_above: float = 3.0, agri_above: float = 50.0,
                      rainfall_below: float = 1000.0) -> Column:
    """The at-risk test: depletion and agricultural share above, rainfall below their thresholds."""
    return threshold_condition({"groundwater_depletion": depletion_above, "agri_use": agri_above},
                               {"rainfall": rainfall_below})


# --- the three stored outputs of the water job and the two distributions --------------------

def top_consumers(water: DataFrame, k: int = 10) -> DataFrame:
    """Countries (as written, NULL one group) by mean consumption rounded to 3 places, with
    the number of rows carrying a year; top k, ties by country."""
    per = water.groupBy("country").agg(
        round_half_up(F.avg("total_consumption"), 3).alias("avg_consumption"),
        F.count("year").alias("n_years"))
    return top_k(per, "avg_consumption", k, ["country"])


def yearly_trend(water: DataFrame) -> DataFrame:
    """Per year: summed consumption (2 places), mean per-capita use (1 place), rows with a
    country."""
    per = water.groupBy("year").agg(
        round_half_up(F.sum("total_consumption"), 2).alias("total_consumption"),
        round_half_up(F.avg("per_capita"), 1).alias("avg_per_capita"),
        F.count("country").alias("n_countries"))
    return sort_by(per, "year")


def at_risk(water: DataFrame, depletion_above: float = 3.0, agri_above: float = 50.0,
            rainfall_below: float = 1000.0) -> DataFrame:
    """Rows under water stress (strict tests on raw values), measures rounded afterwards."""
    kept = filter_thresholds(water, {"groundwater_depletion": depletion_above, "agri_use": agri_above},
                             {"rainfall": rainfall_below})
    out = project(kept, ["country", "year"], {"total_consumption": 3, "groundwater_depletion": 2,
                                              "agri_use": 1, "rainfall": 1})
    return sort_by(out, "country", "year")


def risk_by_country(risk: DataFrame) -> DataFrame:
    """At-risk records per country, most first."""
    return rank_by(frequency(risk, ["country"], "n_records"), "n_records", ["country"])


def risk_by_year(risk: DataFrame) -> DataFrame:
    """At-risk records per year, in year order."""
    return sort_by(frequency(risk, ["year"], "n_records"), "year")


# --- changes of level and comparable totals --------------------------------------------------

def depletion_breakpoint(water: DataFrame, min_part: int = 5) -> DataFrame:
    """The year in which each country's groundwater depletion moved to another level.

    A year's value is the mean of its distinct valid values. Of all cuts that leave at least
    ``min_part`` years on either side, the one with the smallest squared error around the two
    means counts, the earliest on ties. Running sums of values and squares give the error of
    every cut in one pass. ``explained`` is the share of the series' variation that the two
    levels explain. Constant and shorter series are left out.
    """
    valid = water.where(F.col("country").isNotNull() & F.col("year").isNotNull() & _finite("groundwater_depletion")
                        & (F.col("groundwater_depletion") >= 0))
    yearly = (valid.groupBy(name_key("country").alias("country_key"), "year", "groundwater_depletion").agg(F.lit(1))
              .groupBy("country_key", "year").agg(F.avg("groundwater_depletion").alias("value")))
    country = Window.partitionBy("country_key")
    past = country.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Values are taken from the country's mean, which keeps the sums of squares accurate.
    moved = yearly.withColumns({"mean": F.avg("value").over(country), "varies": F.min("value").over(country) < F.max("value").over(country)})
    moved = moved.where("varies").withColumn("v", F.col("value") - F.col("mean"))
    sums = moved.withColumns({
        "n0": F.count("v").over(past), "s0": F.sum("v").over(past), "q0": F.sum(F.col("v") * F.col("v")).over(past),
        "n": F.count("v").over(country), "s": F.sum("v").over(country), "q": F.sum(F.col("v") * F.col("v")).over(country)})
    cuts = sums.where((F.col("n0") >= min_part) & (F.col("n") - F.col("n0") >= min_part)).withColumns({
        "n1": F.col("n") - F.col("n0"), "s1": F.col("s") - F.col("s0"), "q1": F.col("q") - F.col("q0")})
    error = F.col("q0") - F.col("s0") * F.col("s0") / F.col("n0") + F.col("q1") - F.col("s1") * F.col("s1") / F.col("n1")
    left = error / F.col("q")
    # Rounding makes cuts tie that differ only in the last digits of their sums.
    best = cuts.groupBy("country_key").agg(F.min(F.struct(
        F.round(left, 10).alias("rounded"), F.col("year").alias("break_year"), (F.col("mean") + F.col("s0") / F.col("n0")).alias("level_before"),
        (F.col("mean") + F.col("s1") / F.col("n1")).alias("level_after"), (1 - left).alias("explained"))).alias("cut"))
    return best.select("country_key", "cut.break_year", "cut.level_before", "cut.level_after", "cut.explained")


def like_for_like_trend(water: DataFrame, first_year: int = 2000) -> DataFrame:
    """Growth of world consumption over the countries reported in both of two successive years.

    ``plain_growth`` compares all countries of each year, so it moves when a country is missing;
    ``growth`` does not. ``chained_index`` is 100 in ``first_year`` and follows ``growth`` until
    a year has none.
    """
    valid = water.where(F.col("country").isNotNull() & F.col("year").isNotNull() & _finite("total_consumption")
                        & (F.col("total_consumption") >= 0))
    per = valid.groupBy(name_key("country").alias("country_key"), "year").agg(F.max("total_consumption").alias("now"))
    order = Window.partitionBy("country_key").orderBy("year")
    before = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("now").over(order))
    years = (per.withColumn("before", before).groupBy("year").agg(
        F.count("before").alias("n_matched"), F.sum(F.when(F.col("before").isNotNull(), F.col("now"))).alias("matched"),
        F.sum("before").alias("matched_before"), F.sum("now").alias("total")))
    in_order = Window.orderBy("year")  # one row per year
    total_before = F.when(F.lag("year").over(in_order) == F.col("year") - 1, F.lag("total").over(in_order))
    growth = F.try_divide("matched", "matched_before") - 1
    years = years.select("year", "n_matched", growth.alias("growth"), (F.try_divide(F.col("total"), total_before) - 1).alias("plain_growth"))
    later = F.col("year") > first_year
    unbroken = (F.max(F.when(F.col("year") == first_year, 1)).over(in_order) == 1) & (
        F.count_if(later & F.col("growth").isNull()).over(in_order) == 0) & (F.col("year") >= first_year)
    # A total loss makes the factor 0, and the index with it.
    factor = F.when(later, F.col("growth") + 1).otherwise(1.0)
    lost = F.count_if(factor == 0).over(in_order) > 0
    chained = F.when(lost, 0.0).otherwise(100 * F.exp(F.sum(F.when(factor > 0, F.log(factor))).over(in_order)))
    return years.withColumn("chained_index", F.when(unbroken, chained))


# --- duplicates, revisions and validation ---------------------------------------------------

def exact_duplicates(water: DataFrame) -> DataFrame:
    """Full panel rows occurring more than once, with their number of copies."""
    return repeated_rows(water.select(*WATER_COLUMNS), list(WATER_COLUMNS))


def conflicting_records(water: DataFrame) -> DataFrame:
    """Country-years with at least two different full rows."""
    distinct_rows = (_nonnull(water, "country", "year").groupBy(*WATER_COLUMNS)
                     .agg(F.count("*").alias("_c")))
    return (distinct_rows.groupBy("country", "year")
            .agg(F.sum("_c").alias("n_rows"), F.count("*").alias("n_distinct"),
                 F.min("total_consumption").alias("min_total"),
                 F.max("total_consumption").alias("max_total"))
            .where(F.col("n_distinct") >= 2))


def panel_dedup(water: DataFrame) -> DataFrame:
    """One row per (country key, year); the measures all come from one source row (the
    smallest as a tuple, so reruns agree)."""
    keyed = _nonnull(water, "country", "year").withColumn("country_key", name_key("country"))
    row = F.min(F.struct(*MEASURES)).alias("_row")
    out = keyed.groupBy("country_key", "year").agg(F.count("*").alias("n_source_rows"), row)
    return out.select("country_key", "year", "n_source_rows", *[F.col("_row")[m].alias(m) for m in MEASURES])


def yearly_consumption(water: DataFrame) -> DataFrame:
    """One row per (country key, year) with the largest consumption reported for it, NULL if
    none is a number. Repeated rows and spellings of a country change nothing."""
    number = F.when(_finite("total_consumption"), F.col("total_consumption"))
    return (_nonnull(water, "country", "year").groupBy(name_key("country").alias("country_key"), "year")
            .agg(F.max(number).alias("consumption")))


def country_key_panel_rollup(water: DataFrame) -> DataFrame:
    """Mean yearly consumption per country key, with the years reported, valued and missing
    between the first and the last one."""
    first, last, n = F.min("year"), F.max("year"), F.count("*")
    return yearly_consumption(water).groupBy("country_key").agg(
        F.avg("consumption").alias("avg_consumption"), n.alias("n_years"),
        F.count("consumption").alias("n_years_valued"), first.alias("first_year"), last.alias("last_year"),
        (last.cast("long") - first + 1 - n).alias("n_missing_years"))


def consumption_inequality(water: DataFrame) -> DataFrame:
    """Gini coefficient of consumption over the countries of each year, and the smallest number
    of countries that use half of it; both NULL in a year without any consumption."""
    x, total, n = F.col("consumption"), F.col("_total"), F.col("_n")
    year = Window.partitionBy("year")
    down = year.orderBy(x.desc(), "country_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (yearly_consumption(water).where(x >= 0)
              .select("year", x, F.sum(x).over(year).alias("_total"), F.count("*").over(year).alias("_n"),
                      F.row_number().over(year.orderBy(x.desc(), "country_key")).alias("_place"),
                      F.sum(x).over(down).alias("_upto")))
    spread = F.sum((n + 1 - 2 * F.col("_place")) * x)
    used = F.max("_total") > 0
    return ranked.groupBy("year").agg(
        F.count("*").alias("n_countries"),
        F.when(used, F.try_divide(spread, F.max(n * total))).alias("gini"),
        F.when(used, F.min(F.when(F.col("_upto") >= total / 2, F.col("_place"))).cast("long")).alias("n_for_half"))


def invalid_values(water: DataFrame) -> DataFrame:
    """One row per input row and failing column, with the rule broken."""
    checks = [F.struct(F.lit("year").alias("column"), F.col("year").cast("double").alias("value"),
                       F.when(F.col("year").isNull() | ~F.col("year").between(2000, 2024),
                              F.lit("year_out_of_range")).alias("reason"))]
    for m in MEASURES:
        reason = F.when(F.isnan(m), F.lit("not_a_number")).when(F.col(m) < 0, F.lit("negative"))
        if m in SHARES:
            reason = reason.when(F.col(m) > 100, F.lit("share_over_100"))
        checks.append(F.struct(F.lit(m).alias("column"), F.col(m).alias("value"), reason.alias("reason")))
    failing = F.filter(F.array(*checks), lambda c: c["reason"].isNotNull())
    return (water.select("country", "year", F.explode(failing).alias("_bad"))
            .select("country", "year", "_bad.column", "_bad.value", "_bad.reason"))


def share_anomalies(water: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows whose three use shares do not add up to 100 within ``tolerance`` points."""
    rows = water.where(_finite("agri_use") & _finite("industrial_use") & _finite("household_use"))
    total = F.col("agri_use") + F.col("industrial_use") + F.col("household_use")
    return (rows.withColumn("share_sum", total)
            .where(F.abs(F.col("share_sum") - 100) > tolerance)
            .select("country", "year", *SHARES, "share_sum"))


def country_name_variants(water: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or surrounding blanks, with row counts."""
    return spelling_variants(water, "country", name_key("country"), "country_key")


# --- per-country series ---------------------------------------------------------------------

def country_yoy_change(water: DataFrame) -> DataFrame:
    """Mean consumption per country and year next to the previous year's, with the change."""
    per = (_nonnull(water, "country", "year").groupBy("country", "year")
           .agg(F.avg("total_consumption").alias("consumption")))
    w = Window.partitionBy("country").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("consumption").over(w))
    out = per.withColumn("prev_consumption", prev)
    change = F.col("consumption") - F.col("prev_consumption")
    pct = F.when(F.col("prev_consumption") != 0, change / F.col("prev_consumption") * 100)
    return out.withColumn("change", change).withColumn("pct_change", pct)


def rolling_3yr_avg(water: DataFrame, years: int = 3) -> DataFrame:
    """Mean per-capita use per country over each year and the two before it."""
    per = (_nonnull(water, "country", "year", "per_capita").groupBy("country", "year")
           .agg(F.sum("per_capita").alias("_s"), F.count("*").alias("_c")))
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-(years - 1), 0)
    return per.select("country", "year", (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("avg_3y"),
                      F.sum("_c").over(w).alias("n_values"))


def _yearly_peak(water: DataFrame) -> DataFrame:
    return (_nonnull(water, "country", "year", "total_consumption").groupBy("year", "country")
            .agg(F.max("total_consumption").alias("consumption")))


def country_rank_per_year(water: DataFrame) -> DataFrame:
    """Each country's rank by its largest consumption within each year (ties share a rank)."""
    per = _yearly_peak(water)
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("consumption").desc()))
    return per.withColumn("rank", rank.cast("int"))


def top3_per_year(water: DataFrame, n: int = 3) -> DataFrame:
    """The three countries with the largest consumption in each year."""
    top = top_n_per_group(_yearly_peak(water), ["year"],
                          [F.col("consumption").desc(), F.col("country").asc()], n, "position")
    return top.select("year", F.col("position").cast("int"), "country", "consumption")


def _risk_years(water: DataFrame) -> DataFrame:
    return (_nonnull(water, "country", "year").where(at_risk_condition())
            .select("country", "year").distinct())


def risk_first_year(water: DataFrame) -> DataFrame:
    """First and latest at-risk year of each country."""
    return (_risk_years(water).groupBy("country")
            .agg(F.min("year").alias("first_risk_year"), F.max("year").alias("last_risk_year")))


def risk_streaks(water: DataFrame) -> DataFrame:
    """Longest run of consecutive at-risk years (gaps-and-islands over distinct years)."""
    years = _risk_years(water)
    island = F.col("year") - F.row_number().over(Window.partitionBy("country").orderBy("year"))
    runs = (years.withColumn("_island", island).groupBy("country", "_island")
            .agg(F.count("*").alias("_len"), F.min("year").alias("_start"), F.max("year").alias("_end")))
    best = F.max_by(F.struct("_len", "_start", "_end"), F.struct(F.col("_len"), F.negative("_start")))
    out = runs.groupBy("country").agg(best.alias("_best"), F.sum("_len").alias("n_risk_years"))
    return out.select("country", F.col("_best._len").cast("int").alias("longest_streak"),
                      F.col("_best._start").alias("streak_start"), F.col("_best._end").alias("streak_end"),
                      F.col("n_risk_years").cast("long"))


def depletion_trend(water: DataFrame) -> DataFrame:
    """Least-squares slope of groundwater depletion per year and its fitted 2000 value, per
    country."""
    pts = _nonnull(water, "country", "year").where(_finite("groundwater_depletion"))
    fit = least_squares(pts, ["country"], "year", "groundwater_depletion", center=2000)
    return fit.where(F.col("n_x") >= 2).select(
        "country", "slope", F.col("level").alias("intercept_2000"), "n_points")


def consumption_forecast(water: DataFrame, target_year: int = 2025, min_years: int = 3) -> DataFrame:
    """Straight-line forecast of each country's consumption for ``target_year``."""
    pts = _nonnull(water, "country", "year", "total_consumption")
    fit = least_squares(pts, ["country"], "year", "total_consumption", center=2000)
    forecast = F.col("level") + F.col("slope") * F.lit(float(target_year - 2000))
    return fit.where(F.col("n_x") >= min_years).select(
        "country", "slope", forecast.alias(f"forecast_{target_year}"), "n_points")


def missing_consumption_fill(water: DataFrame) -> DataFrame:
    """Every year between a country's first and last year; gaps are filled by linear
    interpolation between the nearest reported years."""
    known = (_nonnull(water, "country", "year").groupBy("country", "year")
             .agg(F.avg("total_consumption").alias("_v")))
    span = known.groupBy("country").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    grid = span.select("country", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    full = grid.join(known, ["country", "year"], "left")
    w = Window.partitionBy("country").orderBy("year")
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    has = F.col("_v").isNotNull()
    full = (full.withColumn("_a", F.last(F.when(has, F.col("year")), ignorenulls=True).over(back))
                .withColumn("_va", F.last("_v", ignorenulls=True).over(back))
                .withColumn("_b", F.first(F.when(has, F.col("year")), ignorenulls=True).over(ahead))
                .withColumn("_vb", F.first("_v", ignorenulls=True).over(ahead)))
    interp = F.col("_va") + (F.col("_vb") - F.col("_va")) * (F.col("year") - F.col("_a")) / (F.col("_b") - F.col("_a"))
    between = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    filled = F.when(has, F.col("_v")).when(between, interp)
    source = (F.when(has, F.lit("reported")).when(between, F.lit("interpolated"))
              .otherwise(F.lit("none")))
    return full.select("country", "year", filled.alias("filled"), source.alias("source"))


def year_coverage(water: DataFrame, first: int = 2000, last: int = 2024) -> DataFrame:
    """Covered, missing and out-of-range years per country (distinct years are bounded)."""
    years = _nonnull(water, "country").select("country", "year").distinct()
    per = years.groupBy("country").agg(F.collect_set("year").alias("_ys"))
    in_range = F.filter("_ys", lambda y: (y >= first) & (y <= last))
    return per.select(
        "country",
        F.size(in_range).cast("int").alias("n_years_covered"),
        F.array_except(F.sequence(F.lit(first), F.lit(last)), F.col("_ys")).alias("missing_years"),
        F.array_sort(F.filter("_ys", lambda y: (y < first) | (y > last))).alias("outside_years"))


# --- distributions --------------------------------------------------------------------------

def per_capita_median_by_year(water: DataFrame) -> DataFrame:
    """Exact median per-capita use per year, with the number of values."""
    return exact_quantiles(_nonnull(water, "year"), ["year"], "per_capita",
                           {"median_per_capita": 0.5}, count_col="n")


def per_capita_quantiles_approx(water: DataFrame) -> DataFrame:
    """Approximate quartiles of per-capita use per year."""
    return approx_quantiles(_nonnull(water, "year"), ["year"], "per_capita",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def rainfall_bands(water: DataFrame, width: float = 250.0) -> DataFrame:
    """Rows per year and rainfall band of ``width`` millimetres."""
    rows = _nonnull(water, "year").where(_finite("rainfall") & (F.col("rainfall") >= 0))
    band = (F.floor(F.col("rainfall") / width) * width).cast("double")
    return rows.groupBy("year", band.alias("band_start")).agg(F.count("*").alias("n_rows"))


def agri_depletion_correlation(water: DataFrame) -> DataFrame:
    """Pearson correlation of agricultural share and depletion per year."""
    pairs = _nonnull(water, "year").where(_finite("agri_use") & _finite("groundwater_depletion"))
    out = pairs.groupBy("year").agg(
        F.count("*").alias("n_pairs"), F.corr("agri_use", "groundwater_depletion").alias("_r"),
        F.var_pop("agri_use").alias("_vx"), F.var_pop("groundwater_depletion").alias("_vy"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select("year", "n_pairs", F.when(ok, F.col("_r")).alias("correlation"))


def sector_volumes(water: DataFrame) -> DataFrame:
    """Water volume used by agriculture, industry and households per year."""
    rows = _nonnull(water, "year").where(
        _finite("total_consumption") & _finite("agri_use") & _finite("industrial_use") & _finite("household_use"))
    def vol(share: str) -> Column:
        return F.sum(F.col("total_consumption") * F.col(share) / 100)

    return rows.groupBy("year").agg(
        vol("agri_use").alias("agri_volume"), vol("industrial_use").alias("industrial_volume"),
        vol("household_use").alias("household_volume"), F.count("*").alias("n_rows"))


# Threshold grid of the sensitivity report: depletion and rainfall thresholds around the
# defaults (3.0 % and 1000 mm); the agricultural threshold stays at 50 %.
DEPLETION_GRID = (2.0, 2.5, 3.0, 3.5, 4.0)
RAINFALL_GRID = (500.0, 750.0, 1000.0, 1250.0, 1500.0)


def threshold_sensitivity(water: DataFrame, depletion: tuple[float, ...] = DEPLETION_GRID,
                          rainfall: tuple[float, ...] = RAINFALL_GRID,
                          agri_above: float = 50.0) -> DataFrame:
    """At-risk counts over a grid of thresholds in one scan.

    Each row is summarised by how many depletion thresholds it exceeds and how many rainfall
    thresholds it stays under (both monotone), rows are reduced to one per (country, agri
    flag, levels), and only those few rows are expanded over the grid.
    """
    dep = sorted(depletion)
    rain = sorted(rainfall)
    d_level = sum((F.coalesce(F.col("groundwater_depletion") > d, F.lit(False))).cast("int") for d in dep)
    r_level = sum((F.coalesce(F.col("rainfall") < r, F.lit(False))).cast("int") for r in rain)
    agri = F.coalesce(F.col("agri_use") > agri_above, F.lit(False))
    groups = (water.groupBy("country", agri.alias("_agri"), d_level.alias("_d"), r_level.alias("_r"))
              .agg(F.count("*").alias("_n")))
    grid = F.array(*[F.struct(F.lit(i + 1).alias("need_d"), F.lit(d).alias("depletion_above"),
                              F.lit(len(rain) - j).alias("need_r"), F.lit(r).alias("rainfall_below"))
                     for i, d in enumerate(dep) for j, r in enumerate(rain)])
    cells = groups.select("*", F.inline(grid))
    hit = F.col("_agri") & (F.col("_d") >= F.col("need_d")) & (F.col("_r") >= F.col("need_r"))
    counts = (cells.groupBy("depletion_above", "rainfall_below")
              .agg(F.sum(F.when(hit, F.col("_n"))).alias("n"),
                   F.count_distinct(F.when(hit, F.col("country"))).alias("c")))
    pairs = water.sparkSession.createDataFrame([(d, r) for d in dep for r in rain],
                                               "depletion_above double, rainfall_below double")
    return pairs.join(counts, ["depletion_above", "rainfall_below"], "left").select(
        "depletion_above", "rainfall_below", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("c", F.lit(0)).cast("long").alias("n_countries"))


# --- raw CSV lines --------------------------------------------------------------------------

def csv_typed(lines: DataFrame) -> DataFrame:
    """Typed panel rows from raw CSV lines, keyed by source file and line number."""
    return water_records(lines, keep=("source_file", "line_no"))


def csv_bad_lines(lines: DataFrame) -> DataFrame:
    """Raw CSV lines breaking a rule, with the first rule broken."""
    cells = with_cells(lines.select("source_file", "line_no", "line"))
    return (cells.withColumn("reason", problem_of("line"))
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", "line"))


def csv_shape(lines: DataFrame) -> DataFrame:
    """Row count, column count and short column names of the raw CSV data."""
    return dataset_shape(water_records(lines))


def store(report: DataFrame, target: str) -> DataFrame:
    """Write a report as a Parquet table at ``target`` and return the stored table."""
    write_parquet(report, target)
    return report.sparkSession.read.parquet(target)


# --- reports over a folder of tables --------------------------------------------------------

def _water(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "water_usage")


def _csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "water_csv_lines")


def water_top_consumers(spark: SparkSession, tables: str) -> DataFrame:
    """Countries (as written, NULL one group) by mean consumption rounded to 3 places, with the
    number of rows carrying a year; top k, ties by country, from the ``water_usage`` table in
    ``tables``."""
    return top_consumers(_water(spark, tables))


def water_yearly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per year: summed consumption (2 places), mean per-capita use (1 place), rows with a
    country, from the ``water_usage`` table in ``tables``."""
    return yearly_trend(_water(spark, tables))


def water_at_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Rows under water stress (strict tests on raw values), measures rounded afterwards, from the
    ``water_usage`` table in ``tables``."""
    return at_risk(_water(spark, tables))


def water_risk_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """At-risk records per country, most first, from the ``water_usage`` table in ``tables``."""
    return risk_by_country(at_risk(_water(spark, tables)))


def water_risk_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """At-risk records per year, in year order, from the ``water_usage`` table in ``tables``."""
    return risk_by_year(at_risk(_water(spark, tables)))


def water_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Full panel rows occurring more than once, with their number of copies, from the
    ``water_usage`` table in ``tables``."""
    return exact_duplicates(_water(spark, tables))


def water_conflicting_records(spark: SparkSession, tables: str) -> DataFrame:
    """Country-years with at least two different full rows, from the ``water_usage`` table in
    ``tables``."""
    return conflicting_records(_water(spark, tables))


def water_panel_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (country key, year); the measures all come from one source row (the smallest as
    a tuple, so reruns agree), from the ``water_usage`` table in ``tables``."""
    return panel_dedup(_water(spark, tables))


def water_invalid_values(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the invalid-values report in a new shared folder and returns it as stored."""
    return store(invalid_values(_water(spark, tables)), run_dir(spark, "water_invalid_values"))


def water_share_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose three use shares do not add up to 100 within ``tolerance`` points, from the
    ``water_usage`` table in ``tables``."""
    return share_anomalies(_water(spark, tables))


def water_country_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Country spellings that differ only in case or surrounding blanks, with row counts, from the
    ``water_usage`` table in ``tables``."""
    return country_name_variants(_water(spark, tables))


def water_country_yoy_change(spark: SparkSession, tables: str) -> DataFrame:
    """Mean consumption per country and year next to the previous year's, with the change, from
    the ``water_usage`` table in ``tables``."""
    return country_yoy_change(_water(spark, tables))


def water_rolling_3yr_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per-capita use per country over each year and the two before it, from the
    ``water_usage`` table in ``tables``."""
    return rolling_3yr_avg(_water(spark, tables))


def water_country_rank_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Each country's rank by its largest consumption within each year (ties share a rank), from
    the ``water_usage`` table in ``tables``."""
    return country_rank_per_year(_water(spark, tables))


def water_top3_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """The three countries with the largest consumption in each year, from the ``water_usage``
    table in ``tables``."""
    return top3_per_year(_water(spark, tables))


def water_risk_first_year(spark: SparkSession, tables: str) -> DataFrame:
    """First and latest at-risk year of each country, from the ``water_usage`` table in
    ``tables``."""
    return risk_first_year(_water(spark, tables))


def water_risk_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Longest run of consecutive at-risk years (gaps-and-islands over distinct years), from the
    ``water_usage`` table in ``tables``."""
    return risk_streaks(_water(spark, tables))


def water_depletion_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares slope of groundwater depletion per year and its fitted 2000 value, per
    country, from the ``water_usage`` table in ``tables``."""
    return depletion_trend(_water(spark, tables))


def water_consumption_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Straight-line forecast of each country's consumption for ``target_year``, from the
    ``water_usage`` table in ``tables``."""
    return consumption_forecast(_water(spark, tables))


def water_missing_consumption_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Every year between a country's first and last year; gaps are filled by linear interpolation
    between the nearest reported years, from the ``water_usage`` table in ``tables``."""
    return missing_consumption_fill(_water(spark, tables))


def water_year_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Covered, missing and out-of-range years per country (distinct years are bounded), from the
    ``water_usage`` table in ``tables``."""
    return year_coverage(_water(spark, tables))


def water_per_capita_median_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median per-capita use per year, with the number of values, from the ``water_usage``
    table in ``tables``."""
    return per_capita_median_by_year(_water(spark, tables))


def water_per_capita_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of per-capita use per year, from the ``water_usage`` table in
    ``tables``."""
    return per_capita_quantiles_approx(_water(spark, tables))


def water_rainfall_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per year and rainfall band of ``width`` millimetres, from the ``water_usage`` table in
    ``tables``."""
    return rainfall_bands(_water(spark, tables))


def water_agri_depletion_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of agricultural share and depletion per year, from the ``water_usage``
    table in ``tables``."""
    return agri_depletion_correlation(_water(spark, tables))


def water_sector_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Water volume used by agriculture, industry and households per year, from the
    ``water_usage`` table in ``tables``."""
    return sector_volumes(_water(spark, tables))


def water_threshold_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """At-risk counts over a grid of thresholds in one scan, from the ``water_usage`` table in
    ``tables``."""
    return threshold_sensitivity(_water(spark, tables))


def water_csv_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Typed panel rows from raw CSV lines, keyed by source file and line number, from the
    ``water_csv_lines`` table in ``tables``."""
    return csv_typed(_csv_lines(spark, tables))


def water_csv_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the quarantined lines in their own table and returns it as stored."""
    return store(csv_bad_lines(_csv_lines(spark, tables)), run_dir(spark, "water_csv_quarantine"))


def water_dataset_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, column count and short column names of the raw CSV data, from the
    ``water_csv_lines`` table in ``tables``."""
    return csv_shape(_csv_lines(spark, tables))


def water_country_key_panel_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`country_key_panel_rollup` of the ``water_usage`` table in ``tables``."""
    return country_key_panel_rollup(_water(spark, tables))


def water_consumption_inequality(spark: SparkSession, tables: str) -> DataFrame:
    """:func:`consumption_inequality` of the ``water_usage`` table in ``tables``."""
    return consumption_inequality(_water(spark, tables))


def water_depletion_breakpoint(spark: SparkSession, tables: str) -> DataFrame:
    """The year in which each country's groundwater depletion moved to another level, from the
    ``water_usage`` table in ``tables``."""
    return depletion_breakpoint(load_table(spark, tables, "water_usage"))


def water_like_for_like_trend(spark: SparkSession, tables: str) -> DataFrame:
    """World consumption growth over countries reported in both of two successive years, from the
    ``water_usage`` table in ``tables``."""
    return like_for_like_trend(load_table(spark, tables, "water_usage"))
