"""Time rollups of discharge series: hourly to daily, daily to monthly, audits and distributions.

Series are long tables ``(river_id, time, q)`` (monthly: ``(river_id, month, q)``) with NaN already
turned into NULL, so ``avg`` skips missing values. Every rollup is one ``groupBy`` on the reach and a
truncated time: Spark aggregates partially on the map side, so only one row per reach and period
per input partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.operators.planning import complete_months, months_to_compute


def day_start(col: str | Column = "time") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("day", c)


def daily_mean(hourly: DataFrame) -> DataFrame:
    """Mean per reach and UTC day, labelled at midnight, skipping missing values.

    Days with fewer than 24 hours are averaged over the hours present; a day with no value left
    has a NULL mean.
    """
    return (
        hourly.groupBy("river_id", day_start().alias("time"))
        .agg(F.avg("q").alias("q"))
    )


def monthly_mean(daily: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Mean of daily means per reach and month, labelled at the month's first day.

    ``months`` is a one-column table ``month`` of month starts; rows of other months are dropped
    before aggregating (a time-range filter pushed to the scan, then a semi join on the month), and
    no month that has no daily rows is emitted.
    """
    df = daily
    wanted = None
    if months is not None:
        wanted = months.select("month").distinct()
        bounds = wanted.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
        if bounds["lo"] is None:
            return daily.sparkSession.createDataFrame([], "river_id long, month date, q double")
        # Literal time bounds reach the Parquet scan, so only the row groups of those months are read.
        lo = F.lit(bounds["lo"]).cast("timestamp")
        hi = F.add_months(F.lit(bounds["hi"]), 1).cast("timestamp")
        df = df.filter((F.col("time") >= lo) & (F.col("time") < hi))
    df = df.withColumn("month", F.trunc("time", "month"))
    if wanted is not None:
        df = df.join(wanted, "month", "left_semi")
    return df.groupBy("river_id", "month").agg(F.avg("q").alias("q"))


def update_monthly_archive(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly means for complete months of ``daily`` that ``monthly`` does not hold yet."""
    todo = months_to_compute(daily, monthly)
    return monthly_mean(daily, todo)


def daily_vs_hourly(daily: DataFrame, hourly: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Archived daily values that disagree with the mean of the same day's 24 archived hours."""
    hours = (
        hourly.groupBy("river_id", day_start().alias("time"))
        .agg(F.avg("q").alias("hourly_mean"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 24)
        .drop("_n")
    )
    joined = daily.select("river_id", "time", F.col("q").alias("daily_q")).join(hours, ["river_id", "time"])
    return _disagreements(joined, "daily_q", "hourly_mean", rel_tol).select(
        "river_id", "time", "daily_q", "hourly_mean", "diff")


def monthly_vs_daily(monthly: DataFrame, daily: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Archived monthly values that disagree with the mean of the month's daily values.

    Only months whose every calendar day is present in ``daily`` are audited; a reach without daily rows
    in such a month is reported too.
    """
    days = daily.select(F.trunc("time", "month").alias("month"), F.to_date("time").alias("day"), "river_id", "q")
    full_months = (
        days.select("month", "day").distinct()
        .groupBy("month").agg(F.count(F.lit(1)).alias("_days"))
        .filter(F.col("_days") == F.dayofmonth(F.last_day("month")))
        .select("month")
    )
    means = (
        days.join(full_months, "month", "left_semi")
        .groupBy("river_id", "month").agg(F.avg("q").alias("daily_mean"))
    )
    joined = monthly.select("river_id", "month", F.col("q").alias("monthly_q")).join(
        full_months, "month", "left_semi").join(means, ["river_id", "month"], "left")
    return _disagreements(joined, "monthly_q", "daily_mean", rel_tol).select(
        "river_id", "month", "monthly_q", "daily_mean", "diff")


def _disagreements(df: DataFrame, archived: str, recomputed: str, rel_tol: float) -> DataFrame:
    diff = F.col(archived) - F.col(recomputed)
    bound = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col(recomputed)))
    return df.withColumn("diff", diff).filter(F.col("diff").isNull() | (F.abs(F.col("diff")) > bound))


def order_statistics(df: DataFrame, keys: list[str], value: str, levels: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each level p, the group's value at the sorted position nearest to p·(n−1).

    Returned values are values of the data, with a rank error of half a rank at most. Missing values are
    skipped. The sort is a window partitioned by the group keys, so groups are spread over tasks and
    spill to disk rather than being collected into arrays; the second aggregation reuses the same
    partitioning and needs no further shuffle.
    """
    present = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = present.withColumns({
        "_i": F.row_number().over(w) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })
    aggs = [F.first("_n").alias("n")]
    for name, p in levels.items():
        target = F.round(F.lit(p) * (F.col("_n") - 1))
        aggs.append(F.max(F.when(F.col("_i") == target, F.col("_v"))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs).withColumn("n", F.col("n").cast("bigint"))


def flow_duration_curve(monthly: DataFrame) -> DataFrame:
    """Flows exceeded 5, 50 and 95 percent of the time, per reach, over its monthly values."""
    return order_statistics(monthly, ["river_id"], "q", {"q05": 0.95, "q50": 0.5, "q95": 0.05}).select(
        "river_id", "n", "q05", "q50", "q95")


def reach_climatology(daily: DataFrame) -> DataFrame:
    """Quantiles 0.1, 0.25, 0.75 and 0.9 of daily flow per reach and calendar month."""
    df = daily.withColumn("month_of_year", F.month("time"))
    return order_statistics(
        df, ["river_id", "month_of_year"], "q", {"q10": 0.1, "q25": 0.25, "q75": 0.75, "q90": 0.9}
    ).select("river_id", "month_of_year", "n", "q10", "q25", "q75", "q90")


__all__ = [
    "complete_months", "daily_mean", "daily_vs_hourly", "flow_duration_curve",
    "monthly_mean", "monthly_vs_daily", "order_statistics", "reach_climatology", "update_monthly_archive",
]
