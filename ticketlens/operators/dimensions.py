"""Shared and per-tenant dimension tables: countries and capacities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def country_dimension(codes: DataFrame, tree: DataFrame) -> DataFrame:
    """code, country, region, sub_region; codes missing from the tree read Other/Other.

    The tree lists region -> sub-region -> codes in document order; a code found
    twice takes its first place.
    """
    first_code = codes.groupBy(F.col("Code").alias("code")).agg(F.first("Country").alias("country"))
    place = (tree.groupBy("code")
             .agg(F.min_by(F.struct("region", "sub_region"), F.col("position")).alias("p")))
    return (first_code.join(place, "code", "left")
            .select("code", "country",
                    F.coalesce(F.col("p.region"), F.lit("Other")).alias("region"),
                    F.coalesce(F.col("p.sub_region"), F.lit("Other")).alias("sub_region")))


def capacity_dimension(settings: DataFrame) -> DataFrame:
    """Capacity rows per tenant, group and day (ALL for the overall section), in document order.

    ``sort_order`` numbers a tenant's rows from 1, overall rows first.  A key
    listed twice keeps its later entry.
    """
    rows = settings.dropDuplicates(["region_schema", "section", "event_day", "ticket_group", "capacity", "position"])
    day = F.when(F.col("section") == "all", F.lit("ALL")).otherwise(F.upper("event_day"))
    w = Window.partitionBy("region_schema").orderBy((F.col("section") != "all").cast("int"), "position",
                                                    "ticket_group")
    numbered = rows.select("region_schema", "ticket_group", day.alias("event_day"), "capacity", "position",
                           F.row_number().over(w).alias("sort_order"))
    return (numbered.groupBy("region_schema", "ticket_group", "event_day")
            .agg(F.max_by(F.struct("capacity", "sort_order"), F.col("position")).alias("v"))
            .select("region_schema", "ticket_group", "event_day", "v.capacity",
                    F.col("v.sort_order").cast("int").alias("sort_order")))
