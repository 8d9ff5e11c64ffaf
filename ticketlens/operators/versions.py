"""The past of every ticket, from all versions that the change feed holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import instant_micros, is_blank, utc_time


def ticket_history(feed: DataFrame) -> DataFrame:
    """Periods in which a ticket kept its status and type, numbered from 1 and dated in UTC.

    Versions follow each other by the time of their change, so one that arrives
    late takes its place in the past.  Of several with the same time the last
    received stands, then the one with the greatest status and type.  Copies are
    reduced to one version per time before they are shuffled; both windows share
    one sort.
    """
    at = instant_micros("updatedAt")
    versions = (feed.where(~is_blank("_id") & at.isNotNull())
                .groupBy("region_schema", F.col("_id").alias("id"), at.alias("at"))
                .agg(F.max(F.struct("received_at", "status", "ticketTypeId")).alias("v")))
    w = Window.partitionBy("region_schema", "id").orderBy("at")
    state = F.struct("v.status", "v.ticketTypeId")
    starts = versions.withColumn("before", F.lag(state).over(w)).where(~F.col("before").eqNullSafe(state))
    return starts.select(
        "region_schema", "id", F.row_number().over(w).alias("period"), F.col("v.status").alias("status"),
        F.col("v.ticketTypeId").alias("ticket_type_id"), utc_time("at").alias("valid_from"),
        utc_time(F.lead("at").over(w)).alias("valid_to"))


def undated_versions(feed: DataFrame) -> DataFrame:
    """Versions that have no place in the history, counted by what they lack.

    ``reason`` is missing_id or unreadable_time; a row that lacks both is listed under the first.
    """
    reason = F.when(is_blank("_id"), "missing_id").when(instant_micros("updatedAt").isNull(), "unreadable_time")
    return (feed.select("region_schema", F.col("_id").alias("id"), F.col("updatedAt").alias("updated_at"), "status",
                        F.col("ticketTypeId").alias("ticket_type_id"), reason.alias("reason"))
            .where("reason IS NOT NULL").groupBy("region_schema", "id", "updated_at", "status", "ticket_type_id", "reason")
            .agg(F.count("*").alias("versions")))
