"""Snapshot history of category totals: latest values, pivots, growth and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.rules import DEFAULT_RULES, Rules

PIVOT_GROUPS = ("All_singles", "All_doubles", "All_relays", "spectators", "Total_athletes")


def current_summary(snapshots: DataFrame, settings_pivot: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest count per ticket group; total athletes shown against the price trigger."""
    latest = (snapshots.groupBy("region_schema", "ticket_group")
              .agg(F.max_by(F.struct("total_count", "created_at"), F.struct("created_at", "total_count")).alias("v"))
              .select("region_schema", "ticket_group", "v.total_count", "v.created_at"))
    trig = settings_pivot.select("region_schema", "price_trigger")
    j = latest.join(trig, "region_schema", "left")
    trigger = F.when(F.coalesce(F.col("price_trigger"), F.lit("")) == "", F.lit("0")).otherwise(F.col("price_trigger"))
    display = F.when(F.col("ticket_group") == rules.total_group,
                     F.concat_ws(" / ", F.coalesce(F.col("total_count"), F.lit(0)).cast("string"), trigger)
                     ).otherwise(F.col("total_count").cast("string"))
    return j.select("region_schema", "ticket_group", "total_count", "created_at", display.alias("display"))


def snapshot_window(snapshots: DataFrame, minutes: float, as_of: str | None = None) -> DataFrame:
    """Snapshots with as_of - minutes <= created_at <= as_of; as_of defaults to each tenant's latest."""
    if as_of is None:
        ends = snapshots.groupBy("region_schema").agg(F.max("created_at").alias("_end"))
        s = snapshots.join(ends, "region_schema", "inner")
    else:
        s = snapshots.withColumn("_end", F.to_timestamp_ntz(F.lit(as_of)))
    start = F.col("_end") - F.make_dt_interval(secs=F.lit(minutes * 60.0).cast("decimal(18,6)"))
    return s.where((F.col("created_at") >= start) & (F.col("created_at") <= F.col("_end"))).drop("_end")


def history_pivot(snapshots: DataFrame, minutes: float = 3, as_of: str | None = None) -> DataFrame:
    """One row per snapshot time with one column per ticket group."""
    w = snapshot_window(snapshots, minutes, as_of)
    p = (w.groupBy("region_schema", "created_at").pivot("ticket_group", list(PIVOT_GROUPS))
         .agg(F.max("total_count")))
    return p.select("region_schema", "created_at", *[F.col(g).cast("long").alias(g.lower()) for g in PIVOT_GROUPS])


def growth_endpoints(snapshots: DataFrame, minutes: float = 1440, as_of: str | None = None) -> DataFrame:
    """Per eligible group: first and last counts of the window, snapshot count and minutes between."""
    w = snapshot_window(snapshots, minutes, as_of)
    bounds = (w.groupBy("region_schema")
              .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
                   F.count_distinct("created_at").alias("_times"))
              .where(F.col("_times") >= 2))
    j = w.join(bounds, "region_schema", "inner")
    per = (j.groupBy("region_schema", "ticket_group", "_first", "_last", "_times")
           .agg(F.max(F.when(F.col("created_at") == F.col("_first"), F.col("total_count"))).alias("first_count"),
                F.max(F.when(F.col("created_at") == F.col("_last"), F.col("total_count"))).alias("last_count")))
    minutes_between = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / 60e6
    return (per.where(F.col("first_count").isNotNull() & F.col("last_count").isNotNull()
                      & (F.col("first_count") > 0))
            .withColumn("_minutes", minutes_between))


def sales_growth(snapshots: DataFrame, minutes: float = 1440, as_of: str | None = None) -> DataFrame:
    """Change of each group's count between the window's first and last snapshot."""
    e = growth_endpoints(snapshots, minutes, as_of)
    change = F.col("last_count") - F.col("first_count")
    return e.select("region_schema", "ticket_group", "first_count", "last_count", change.alias("change"),
                    (change * 100.0 / F.col("first_count")).cast("double").alias("percent"))


def sales_projection(snapshots: DataFrame, minutes: float = 1440, horizon: int = 3,
                     as_of: str | None = None) -> DataFrame:
    """Each group's count projected 1..horizon minutes ahead from the window's growth rate."""
    e = growth_endpoints(snapshots, minutes, as_of)
    ratio = F.col("last_count").cast("double") / F.col("first_count")
    rate = F.when(F.col("_times") >= 3, F.pow(ratio, 1.0 / F.col("_minutes")) - 1).otherwise(ratio - 1)
    steps = e.select("region_schema", "ticket_group", "last_count", rate.alias("rate"),
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("minute"))
    return steps.select("region_schema", "ticket_group", F.col("minute").cast("int"),
                        (F.col("last_count") * F.pow(1 + F.col("rate"), F.col("minute"))).cast("double")
                        .alias("value"))
