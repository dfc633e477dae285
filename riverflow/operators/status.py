"""Basin flow, climatological thresholds and flow status classes.

A basin's monthly flow is the sum of its member reaches' monthly means. Its thresholds are the
0.1, 0.25, 0.75 and 0.9 quantiles of those sums per calendar month over a baseline period (exact,
linearly interpolated: each group holds one value per baseline year, so the exact ``percentile``
aggregate is cheap and partial-aggregates before the shuffle). Thresholds are repaired to increase
strictly, then each month is classed 1..5 and coloured.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.palette import COMPARE_DECIMALS, classify, with_colour

LEVELS = {"p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9}
REPAIR_EPS = 0.001
BASELINE_START = "1990-01-01"
BASELINE_END = "2019-12-01"


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Membership pairs with repeated rows once; a reach in two basins stays in both."""
    return pairs.select("river_id", "hybas_id").distinct()


def basin_flow(monthly: DataFrame, pairs: DataFrame, month_axis: DataFrame | None = None) -> DataFrame:
    """Sum of member reaches' monthly flow per basin and month; 0 when every member is missing.

    The join on ``river_id`` is the only shuffle of the monthly rows; the sum aggregates partially
    before the second shuffle on ``(hybas_id, month)``. Every basin gets one row per month of
    ``month_axis`` (default: the archive's months), also for months in which no member has a row.
    """
    members = distinct_pairs(pairs)
    sums = (
        monthly.select("river_id", "month", "q")
        .join(members, "river_id")
        .groupBy("hybas_id", "month")
        .agg(F.sum("q").alias("q"))
    )
    axis = month_axis if month_axis is not None else monthly.select("month").distinct()
    # The month axis is bounded by the archive's time span; it is gathered into one array by a
    # scalar subquery, and each basin explodes it locally.
    months = axis.agg(F.collect_set("month")).scalar()
    grid = members.select("hybas_id").distinct().select("hybas_id", F.explode(months).alias("month"))
    return grid.join(sums, ["hybas_id", "month"], "left").select("hybas_id", "month", F.coalesce("q", F.lit(0.0)).alias("q"))


def in_baseline(df: DataFrame, col: str = "month", start: str = BASELINE_START, end: str = BASELINE_END) -> DataFrame:
    return df.filter(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def climatology(flow: DataFrame, key: str = "hybas_id") -> DataFrame:
    """Exact interpolated quantiles per ``key`` and calendar month, one column per level.

    Quantiles are taken at position p·(n−1) of the sorted values with linear interpolation; NULL
    values are skipped and a group with none left gives no row.
    """
    probs = F.array(*[F.lit(p) for p in LEVELS.values()])
    q = (
        flow.filter(F.col("q").isNotNull())
        .groupBy(key, F.month("month").alias("month_of_year"))
        .agg(F.percentile(F.col("q"), probs).alias("_q"))
    )
    return q.select(key, "month_of_year", *[F.col("_q")[i].alias(name) for i, name in enumerate(LEVELS)])


def climatology_long(wide: DataFrame, key: str = "hybas_id") -> DataFrame:
    """One row per quantile level: ``(key, month_of_year, level, q)``."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("level"), F.col(name).alias("q")) for name, p in LEVELS.items()
    ])).alias("_s")
    return wide.select(key, "month_of_year", stacked).select(key, "month_of_year", "_s.level", "_s.q")


def repair_thresholds(t: DataFrame, eps: float = REPAIR_EPS, names: list[str] | None = None) -> DataFrame:
    """From left to right, if a threshold is not below the next one, set the next to it plus eps.

    Each step sees the previous repair: (0, 0, 0, 0) becomes (0, 0.001, 0.002, 0.003).
    """
    names = names or list(LEVELS)
    out = t
    for lo, hi in zip(names, names[1:]):
        out = out.withColumn(hi, F.when(F.col(lo) >= F.col(hi), F.col(lo) + F.lit(eps)).otherwise(F.col(hi)))
    return out


def not_increasing(p10="p10", p25="p25", p75="p75", p90="p90", decimals: int | None = None):
    """Condition: the four thresholds do not increase strictly."""
    def c(name):
        col = F.col(name)
        return F.round(col, decimals) if decimals is not None else col
    return (c(p10) >= c(p25)) | (c(p25) >= c(p75)) | (c(p75) >= c(p90))


def thresholds(monthly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Repaired per-basin, per-calendar-month thresholds over the 1990–2019 baseline."""
    flow = basin_flow(in_baseline(monthly), pairs)
    return repair_thresholds(climatology(flow)).select("month_of_year", "hybas_id", *LEVELS)


def warn_unrepaired(t: DataFrame) -> int:
    """Count thresholds that still do not increase strictly; warn about them without failing."""
    bad = t.filter(not_increasing()).count()
    if bad:
        warnings.warn(f"{bad} threshold rows still do not increase strictly after repair", stacklevel=2)
    return bad


def threshold_ties(monthly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Basin-months whose unrepaired quantiles do not increase strictly, and whether repair fixes them."""
    raw = climatology(basin_flow(in_baseline(monthly), pairs))
    ties = raw.filter(not_increasing(decimals=COMPARE_DECIMALS))
    fixed = [f"_fixed_{n}" for n in LEVELS]
    repaired = repair_thresholds(ties.withColumns({f: F.col(n) for f, n in zip(fixed, LEVELS)}), names=fixed)
    return repaired.withColumn("still_bad", not_increasing(*fixed, decimals=COMPARE_DECIMALS)).select(
        "hybas_id", "month_of_year", *LEVELS, "still_bad")


def classify_flow(flow: DataFrame, t: DataFrame, key: str = "hybas_id") -> DataFrame:
    """Join each flow with its thresholds by key and calendar month, then class it.

    Rows whose calendar month has no thresholds are dropped, for that month only.
    """
    joined = flow.withColumn("month_of_year", F.month("month")).join(t, [key, "month_of_year"])
    return joined.withColumn(
        "class", classify(F.col("q"), *[F.col(n) for n in LEVELS])
    ).select(key, "month", "q", "class")


def basin_status(flow: DataFrame, t: DataFrame) -> DataFrame:
    """Status class and colour per basin and month."""
    return with_colour(classify_flow(flow, t)).select("hybas_id", "month", "q", "class", "r", "g", "b")


def status_class_counts(status: DataFrame) -> DataFrame:
    """Basins per month and class, and their share of the month's classified basins."""
    counts = status.groupBy("month", "class").agg(F.count(F.lit(1)).alias("basins"))
    totals = status.groupBy("month").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "month").select(
        "month", "class", "basins", (F.col("basins") / F.col("_total")).alias("share"))


def reach_thresholds(monthly: DataFrame) -> DataFrame:
    """Repaired quantiles of each reach's own monthly flow per calendar month over the baseline."""
    return repair_thresholds(climatology(in_baseline(monthly), key="river_id"))


def reach_status(reach_means: DataFrame, monthly: DataFrame) -> DataFrame:
    """Status class per reach and month against the reach's own thresholds."""
    return classify_flow(reach_means, reach_thresholds(monthly), key="river_id").select(
        "river_id", "month", "q", "class")


def status_transitions(history: DataFrame) -> DataFrame:
    """Months where a basin's status class differs from its previous archived month.

    The window is partitioned by basin, so each group holds one basin's months only.
    """
    w = Window.partitionBy("hybas_id").orderBy("month")
    return (
        history.select("hybas_id", "month", "class")
        .withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_class", F.lag("class").over(w))
        .filter(F.col("prev_class").isNotNull() & (F.col("prev_class") != F.col("class")))
        .select("hybas_id", "month", "prev_month", "prev_class", "class")
    )


def flow_anomaly(means: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each reach-month's flow against the reach's baseline flows of the same calendar month.

    ``share_below`` is the share of baseline values at or below the month's flow (NULL when the flow
    or the baseline is missing). Each new month meets at most one value per baseline year.
    """
    base = in_baseline(monthly).filter(F.col("q").isNotNull()).select(
        "river_id", F.month("month").alias("month_of_year"), F.col("q").alias("_v"))
    joined = means.withColumn("month_of_year", F.month("month")).join(base, ["river_id", "month_of_year"], "left")
    return (
        joined.groupBy("river_id", "month")
        .agg(F.first("q", ignorenulls=True).alias("q"),
             F.count("_v").alias("baseline_n"),
             F.count(F.when(F.col("_v") <= F.col("q"), 1)).alias("_below"))
        .select("river_id", "month", "q", "baseline_n",
                F.when((F.col("baseline_n") > 0) & F.col("q").isNotNull(),
                       F.col("_below") / F.col("baseline_n")).alias("share_below"))
    )


def pivot_months(df: DataFrame, key: str, value: str = "q", months: list | None = None) -> DataFrame:
    """One row per ``key`` and one column per month, named ``YYYY-MM-01``, for presentation.

    The month labels become column names, so they are gathered to the driver; their number is
    bounded by the months asked for (default: every month of ``df``), not by the rows.
    """
    labelled = df.withColumn("_label", F.date_format("month", "yyyy-MM-01"))
    if months is None:
        labels = [r._label for r in labelled.select("_label").distinct().orderBy("_label").collect()]
    else:
        labels = sorted(m.strftime("%Y-%m-01") for m in months)
    return labelled.groupBy(key).pivot("_label", labels).agg(F.first(value))
