"""Monthly flows along the river network: droughts as events, estimates for gaps, and the water budget of basins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.palette import COMPARE_DECIMALS
from riverflow.operators.components import connected_components
from riverflow.operators.status import climatology, distinct_pairs, in_baseline
from riverflow.session import materialize


def by_reach(monthly: DataFrame) -> DataFrame:
    """river_id, month and q with repeated rows once, shuffled by reach so that later work on a reach's months stays put."""
    return monthly.select("river_id", "month", "q").repartition("river_id").groupBy("river_id", "month").agg(F.max("q").alias("q"))


def month_seconds(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month)) * 86400.0


def dry_months(monthly: DataFrame) -> DataFrame:
    """river_id, month and missing water (``deficit``, m3) of each reach-month below the reach's own 0.1 quantile.

    The quantile is that of the same calendar month over the baseline years; missing flows are never dry.
    """
    flows = by_reach(monthly)
    low = climatology(in_baseline(flows), key="river_id").select("river_id", "month_of_year", "p10")
    return (
        flows.withColumn("month_of_year", F.month("month")).join(low, ["river_id", "month_of_year"])
        .filter(F.round("q", COMPARE_DECIMALS) < F.round("p10", COMPARE_DECIMALS))
        .select("river_id", "month", ((F.col("p10") - F.col("q")) * month_seconds(F.col("month"))).alias("deficit"))
    )


def drought_events(monthly: DataFrame, network: DataFrame) -> DataFrame:
    """Dry reach-months joined into events: along the river within a month, and from month to month at a reach.

    A reach's unbroken dry months form one spell, named by its first month and the reach. Only spells are linked, not
    single months, and the least spell of an event gives its first month and its smallest reach dry in that month.
    """
    months = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("river_id").orderBy("month")
    unbroken = Window.partitionBy("river_id", "_gap")
    spells = materialize(
        dry_months(monthly).withColumn("_gap", months - F.row_number().over(w))
        .withColumn("spell", F.struct(F.min("month").over(unbroken).alias("first_month"), "river_id")).drop("_gap"), "dry-spells")

    below = spells.select(F.col("river_id").alias("ds_river_id"), "month", F.col("spell").alias("below"))
    links = (
        spells.join(network.select("river_id", "ds_river_id"), "river_id").join(below, ["ds_river_id", "month"])
        .select("spell", "below").distinct()
    )
    events = connected_components(links).withColumnRenamed("node", "spell")
    return (
        spells.join(events, "spell", "left").withColumn("event", F.coalesce("component", "spell"))
        .groupBy("event")
        .agg(F.max("month").alias("last_month"), F.count_distinct("river_id").alias("reaches"),
             F.count(F.lit(1)).alias("reach_months"), F.sum("deficit").alias("deficit"))
        .select("event.first_month", "event.river_id", "last_month", "reaches", "reach_months", "deficit")
    )


def fill_gaps(monthly: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate the flow of each reach and month that has none: river_id, month, q.

    A reach's usual flow in a calendar month is the median of its flows above 0. Reaches of one drainage tree are wet and
    dry together, so the usual flow is scaled by how far the tree's known flows of that month are from their own usual
    ones (the mean of the logarithms of their ratios). Where most known flows of the calendar month are 0, so is the
    estimate; without any known flow in the calendar month, all months of the reach stand in for it. It is NULL only for
    reaches without a known flow. ``labels`` (river_id, outlet_id) name the tree; a reach they lack is one by itself.

    The logarithms are added as decimals, so that the same table gives the same estimates in whatever order it is read.
    """
    flows = materialize(by_reach(monthly), "monthly-flows")
    known = flows.filter("q is not null").withColumn("month_of_year", F.month("month"))
    wet, count = F.when(F.col("q") > 0, F.col("q")), F.count(F.lit(1))

    def usual(name: str) -> tuple[Column, Column]:
        mostly_dry = 2 * F.count(wet) < count
        return F.median(wet).alias(f"{name}_wet"), F.when(mostly_dry, 0.0).otherwise(F.median(wet)).alias(name)

    seasonal = materialize(known.groupBy("river_id", "month_of_year").agg(*usual("seasonal")), "usual-flows")
    overall = known.groupBy("river_id").agg(*usual("overall"))
    tree = F.coalesce("outlet_id", "river_id").alias("tree")
    ratios = (
        known.filter("q > 0").join(seasonal, ["river_id", "month_of_year"]).join(labels.select("river_id", "outlet_id"), "river_id", "left")
        .select(tree, "month", F.ln(F.col("q") / F.col("seasonal_wet")).cast("decimal(18,12)").alias("ratio"))
        .groupBy("tree", "month").agg(F.avg("ratio").cast("double").alias("ratio"))
    )
    # As many months as the archive has; each reach looks for those it lacks.
    months = flows.select("month").distinct().agg(F.collect_set("month")).scalar()
    gaps = flows.groupBy("river_id").agg(F.collect_set(F.when(F.col("q").isNotNull(), F.col("month"))).alias("held")).select(
        "river_id", F.explode(F.array_except(months, "held")).alias("month"))
    return (
        gaps.withColumn("month_of_year", F.month("month"))
        .join(seasonal, ["river_id", "month_of_year"], "left").join(overall, "river_id", "left")
        .join(labels.select("river_id", "outlet_id"), "river_id", "left").withColumn("tree", tree)
        .join(ratios, ["tree", "month"], "left")
        .select("river_id", "month", (F.coalesce("seasonal", "overall") * F.exp(F.coalesce("ratio", F.lit(0.0)))).alias("q"))
    )


def water_budget(monthly: DataFrame, network: DataFrame, pairs: DataFrame) -> DataFrame:
    """Water that enters and leaves each basin through the river network per month, in m3, and what it yields itself.

    Water enters through reaches outside that drain into a member, and leaves through members that drain into none. A
    sum with a missing flow is NULL, as is then the basin's yield; a sum over no reaches is 0.
    """
    members = distinct_pairs(pairs).join(network.select("river_id", "ds_river_id"), "river_id")
    inside = members.select(F.col("river_id").alias("ds_river_id"), "hybas_id")
    enters = network.select("river_id", "ds_river_id").join(inside, "ds_river_id").select("river_id", "hybas_id").distinct().join(
        members, ["river_id", "hybas_id"], "left_anti")
    leaves = members.join(inside, ["ds_river_id", "hybas_id"], "left_anti").select("river_id", "hybas_id")
    gates = materialize(enters.withColumn("enters", F.lit(True)).unionByName(leaves.withColumn("enters", F.lit(False))), "basin-gates")

    flows = by_reach(monthly.join(gates, "river_id", "left_semi"))
    volume = F.col("q") * month_seconds(F.col("month"))
    sums = flows.join(gates, "river_id").groupBy("hybas_id", "month").agg(*(
        agg(F.when(which, volume)).alias(f"{name}_{part}") for name, which in (("in", F.col("enters")), ("out", ~F.col("enters")))
        for part, agg in (("sum", F.sum), ("known", F.count))))
    expected = gates.groupBy("hybas_id").agg(F.count_if("enters").alias("n_in"), F.count_if(~F.col("enters")).alias("n_out"))
    months = monthly.select("month").distinct().agg(F.collect_set("month")).scalar()

    def whole(name: str) -> Column:
        n = F.coalesce(f"n_{name}", F.lit(0))
        return F.when(n == 0, 0.0).when(n == F.col(f"{name}_known"), F.col(f"{name}_sum"))

    return (
        pairs.select("hybas_id").distinct().join(expected, "hybas_id", "left").withColumn("month", F.explode(months))
        .join(sums, ["hybas_id", "month"], "left")
        .select("hybas_id", "month", whole("in").alias("inflow"), whole("out").alias("outflow"))
        .withColumn("own_yield", F.col("outflow") - F.col("inflow"))
    )
