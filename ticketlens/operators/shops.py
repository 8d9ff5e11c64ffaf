"""Partner-shop sales against each shop's allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.classify import capacity_group, event_day, ticket_category
from ticketlens.operators.sales import _sunday_relabel
from ticketlens.rules import DEFAULT_RULES, Rules


def shop_summary(tickets: DataFrame, shops: DataFrame, allocations: DataFrame, catalog: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tickets sold per type and partner shop, with the shop's allocation (0 when none).

    Grouped by type id, whatever names the tickets carry; the name is the
    catalogue's, else the smallest ticket name.
    """
    s = shops.select("region_schema", "event_id", F.col("shop_id").alias("under_shop_id"), "shop_category")
    sold = (tickets.where(F.col("is_under_shop"))
            .join(s, ["region_schema", "event_id", "under_shop_id"], "inner")
            .groupBy("region_schema", "event_id", "ticket_type_id", "under_shop_id", "shop_category")
            .agg(F.count(F.lit(1)).alias("ticket_count"), F.min("ticket_name").alias("_min_name")))
    names = catalog.select("region_schema", "event_id", "ticket_type_id", F.col("ticket_name").alias("_cat_name"))
    alloc = allocations.select("region_schema", "event_id", F.col("shop_id").alias("under_shop_id"),
                               "ticket_type_id", "volume")
    j = (sold.join(names, ["region_schema", "event_id", "ticket_type_id"], "left")
         .join(alloc, ["region_schema", "event_id", "under_shop_id", "ticket_type_id"], "left"))
    name = F.coalesce("_cat_name", "_min_name")
    return j.select(
        "region_schema", F.concat("event_id", F.lit("_"), "ticket_type_id", F.lit("_"), "under_shop_id").alias("id"),
        "event_id", "ticket_type_id", "under_shop_id", name.alias("ticket_name"),
        ticket_category(name, rules).alias("ticket_category"), event_day(name).alias("ticket_event_day"),
        "shop_category", "ticket_count", F.coalesce("volume", F.lit(0)).cast("int").alias("ticket_volume"))


def _grouped(summary: DataFrame, rules: Rules) -> DataFrame:
    g = capacity_group("ticket_name", "ticket_category", rules, for_shops=True)
    return summary.where(F.col("ticket_category") != "spectator").withColumn("grp", g) \
        .where(F.col("grp").isNotNull())


def shop_breakdown(summary: DataFrame, capacity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sold against allocated per shop category and sales group."""
    rows = (_grouped(summary, rules).groupBy("region_schema", "shop_category", F.col("grp").alias("category"))
            .agg(F.sum("ticket_count").alias("sold"), F.sum("ticket_volume").cast("long").alias("allocated")))
    order = (capacity.groupBy("region_schema", F.col("ticket_group").alias("category"))
             .agg(F.min("sort_order").alias("sort_order")))
    return (rows.join(order, ["region_schema", "category"], "left")
            .select("region_schema", "shop_category", "category", "sold", "allocated",
                    F.concat_ws(" / ", F.col("sold").cast("string"), F.col("allocated").cast("string"))
                    .alias("formatted"), "sort_order"))


def shop_breakdown_by_day(summary: DataFrame, capacity: DataFrame, flags: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sold against allocated per shop category, sales group and race day."""
    g = _grouped(summary, rules).join(flags.select("region_schema", "exclude_adaptive_sunday"),
                                      "region_schema", "left")
    day = F.upper("ticket_event_day")
    grp = _sunday_relabel(F.col("grp"), day, F.coalesce("exclude_adaptive_sunday", F.lit(False)), rules)
    rows = (g.groupBy("region_schema", "shop_category", grp.alias("grp"), day.alias("event_day"))
            .agg(F.sum("ticket_count").alias("sold"), F.sum("ticket_volume").cast("long").alias("allocated")))
    order = (capacity.groupBy("region_schema", F.col("ticket_group").alias("grp"), "event_day")
             .agg(F.min("sort_order").alias("sort_order")))
    return (rows.join(order, ["region_schema", "grp", "event_day"], "left")
            .select("region_schema", "shop_category", F.concat_ws(" | ", "grp", "event_day").alias("category"),
                    "event_day", "sold", "allocated",
                    F.concat_ws(" / ", F.col("sold").cast("string"), F.col("allocated").cast("string"))
                    .alias("formatted"), "sort_order"))
