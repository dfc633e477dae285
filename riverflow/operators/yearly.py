"""Statistics over the yearly flows of each reach: long-term trends and return levels.

A reach's history is one row per year once its months are summed, so the second aggregation gathers short arrays, as long
as the archive has years. Pairs of years are compared within such an array, with built-in array functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A trend counts from this value of z on: 5 % of series without one reach it.
SIGNIFICANT = 1.96
RETURN_PERIODS = (2, 5, 10, 25, 50, 100)
EULER_GAMMA = 0.5772156649


def whole_years(monthly: DataFrame) -> DataFrame:
    """river_id, year, mean flow and largest monthly flow (``peak``) of each reach and year.

    Both are NULL unless all 12 months have a value. The sum is rounded to 6 decimals, so that equal years stay equal
    in whatever order their months are added.
    """
    whole = F.count("q") == 12
    return monthly.groupBy("river_id", F.year("month").alias("year")).agg(
        F.when(whole, F.round(F.sum("q"), 6) / 12).alias("flow"), F.when(whole, F.max("q")).alias("peak"))


def flow_trends(monthly: DataFrame) -> DataFrame:
    """Trend of yearly flow per reach: river_id, years, slope, z and trend ('up', 'down' or 'none').

    ``slope`` is the median of the slopes between all pairs of years (Theil and Sen), in m3 s-1 a year. ``z`` weighs the
    rising pairs against the falling ones (Mann and Kendall), with the variance corrected for equal flows. Both are
    NULL with fewer than two whole years.
    """
    series = whole_years(monthly).groupBy("river_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("flow").isNotNull(), F.struct("year", "flow")))).alias("y"))
    slopes = F.array_sort(F.flatten(F.transform("y", lambda a, i: F.transform(
        F.filter("y", lambda b: b.year > a.year), lambda b: (b.flow - a.flow) / (b.year - a.year)))))
    equal = F.transform("y", lambda a: F.size(F.filter("y", lambda b: b.flow == a.flow)).cast("double"))
    n, s = F.col("years").cast("double"), F.col("s")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)

    # Each of t equal flows adds (t - 1)(2t + 5), so their group adds t(t - 1)(2t + 5).
    ties = total(F.transform("equal", lambda t: (t - 1) * (2 * t + 5)))
    spread = F.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    middle = F.size("slopes") / 2
    median = (F.element_at("slopes", F.ceil(middle).cast("int")) + F.element_at("slopes", F.floor(middle + 1).cast("int"))) / 2
    z = F.when(s > 0, (s - 1) / spread).when(s < 0, (s + 1) / spread).otherwise(0.0)
    enough = F.col("years") >= 2
    return (
        series.select("river_id", F.size("y").cast("long").alias("years"), slopes.alias("slopes"), equal.alias("equal"))
        .withColumn("s", total(F.transform("slopes", F.signum)))
        .select("river_id", "years", F.when(enough, median).alias("slope"), F.when(enough, z).alias("z"))
        .withColumn("trend", F.when(F.col("z") >= SIGNIFICANT, "up").when(F.col("z") <= -SIGNIFICANT, "down")
                    .when(F.col("z").isNotNull(), "none"))
    )


def return_levels(monthly: DataFrame) -> DataFrame:
    """Flow of the wettest month that is reached once in 2, 5, 10, 25, 50 and 100 years on average, per reach.

    A Gumbel distribution is fitted to the yearly peaks by their mean and standard deviation. Equal peaks give that
    value for every period. Levels are NULL with fewer than two whole years.
    """
    peaks = whole_years(monthly).groupBy("river_id").agg(
        F.count("peak").alias("years"), F.avg("peak").alias("mean"), F.stddev_samp("peak").alias("deviation"),
        F.min("peak").alias("lowest"), F.max("peak").alias("highest"))
    scale = F.col("deviation") * math.sqrt(6) / math.pi

    def level(years: int) -> Column:
        reduced = EULER_GAMMA + math.log(-math.log(1 - 1 / years))
        value = F.when(F.col("lowest") == F.col("highest"), F.col("highest")).otherwise(F.col("mean") - scale * reduced)
        return F.when(F.col("years") >= 2, value).alias(f"rl{years}")
    return peaks.select("river_id", "years", *map(level, RETURN_PERIODS))
