"""Daily history of category totals, rebuilt from the ticket change feed.

A ticket counts by the newest of its versions received so far.  Each change of
that version moves it between ticket types, so the history is a running sum of
such moves: the feed is read once, whatever the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.classify import ticket_category
from ticketlens.operators.ingest import version_order, with_admission
from ticketlens.rules import DEFAULT_RULES, Rules

VERSION = ("eventId", "ticketTypeId", "ticketName", "status")
TYPE = ["region_schema", "event_id", "ticket_type_id"]


def type_changes(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ticket type and day of receipt: tickets gained less tickets lost (``change``)."""
    newest = F.struct(version_order(form=False).alias("order"), *VERSION)
    daily = (feed.where("_id IS NOT NULL")
             .groupBy("region_schema", "_id", F.to_date("received_at").alias("day")).agg(F.max(newest).alias("v")))
    ticket = Window.partitionBy("region_schema", "_id").orderBy("day")
    so_far = daily.withColumn("v", F.max("v").over(ticket.rowsBetween(Window.unboundedPreceding, 0)))
    state = with_admission(so_far.select("region_schema", "_id", "day", *[F.col(f"v.{c}") for c in VERSION]), settings, rules)
    now = F.when(F.col("reason").isNull(),
                 F.struct(F.col("eventId").alias("event_id"), F.col("ticketTypeId").alias("ticket_type_id")))
    moves = (state.withColumn("now", now).withColumn("before", F.lag("now").over(ticket))
             .where(~F.col("now").eqNullSafe(F.col("before")))
             .select("region_schema", "day", F.inline(F.array(
                 F.struct(F.col("now").alias("type"), F.lit(1).alias("change")),
                 F.struct(F.col("before").alias("type"), F.lit(-1).alias("change"))))))
    return (moves.where("type IS NOT NULL").select("region_schema", "day", "type.*", "change")
            .groupBy(*TYPE, "day").agg(F.sum("change").alias("change")))


def snapshot_backfill(changes: DataFrame, catalog: DataFrame, dates: DataFrame, last: date,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals per tenant, date and category group, for each of ``dates`` (column snapshot_date) up to ``last``.

    Groups without tickets on a date have no row.
    """
    named = changes.join(catalog.select(*TYPE, "ticket_name"), TYPE, "left")
    category = ticket_category(F.coalesce("ticket_name", F.lit("")), rules)
    groups = F.create_map(*[x for g, c in rules.rollup_groups for x in (F.lit(c), F.lit(g))])
    both = F.array(groups[F.col("category")],
                   F.when(F.col("category").isin(*rules.athlete_categories), F.lit(rules.total_group)))
    per_day = (named.withColumn("category", category)
               .select("region_schema", "day", "change", F.explode(both).alias("ticket_group"))
               .where("ticket_group IS NOT NULL")
               .groupBy("region_schema", "ticket_group", "day").agg(F.sum("change").alias("change")))
    group = Window.partitionBy("region_schema", "ticket_group").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(group), 1), F.lit(last))
    return (per_day.select("region_schema", "ticket_group", "day", until.alias("until"),
                           F.sum("change").over(group).alias("total_count"))
            .where("total_count > 0")
            .withColumn("snapshot_date", F.explode(F.sequence("day", "until")))
            .join(dates, "snapshot_date", "left_semi")
            .select("region_schema", "snapshot_date", "ticket_group", "total_count"))
