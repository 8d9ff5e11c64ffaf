"""Sales reports: the ticket summary and everything that reads it.

The summary (one row per event and ticket type) is the hinge of the sales
reports: tickets are counted once with a partially aggregated ``groupBy`` and
every later report classifies ticket *types*, not tickets.  The summary is
bounded by the catalogue size, so the joins that read it are planned as
broadcast joins by Spark's own size check (and adaptive execution at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.classify import capacity_group, event_day, ticket_category
from ticketlens.functions.labels import hashed_key
from ticketlens.operators.events import with_type
from ticketlens.rules import DEFAULT_RULES, Rules

KEY = ["region_schema", "event_id", "ticket_type_id"]


def ticket_summary(tickets: DataFrame, catalog: DataFrame, events: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tickets per event and type, named from the event catalogue ('' when absent)."""
    return summary_of_counts(tickets.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_count")), catalog, events, rules)


def summary_of_counts(counts: DataFrame, catalog: DataFrame, events: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The same from the number of tickets, ``total_count``, of each event and type."""
    names = catalog.select(*KEY, F.col("ticket_name").alias("catalog_name"))
    ev = events.select("region_schema", F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    j = counts.join(names, KEY, "left").join(ev, ["region_schema", "event_id"], "left")
    name = F.coalesce(F.col("catalog_name"), F.lit(""))
    return j.select(
        "region_schema",
        F.concat("event_id", F.lit("_"), "ticket_type_id").alias("id"),
        "event_id", "event_name", "ticket_type_id",
        name.alias("ticket_name"),
        ticket_category(name, rules).alias("ticket_category"),
        event_day(name).alias("ticket_event_day"),
        "total_count",
    )


def category_rollup(summary: DataFrame, tenants: DataFrame, as_of: str,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Category totals with aligned type id and name lists, plus Total_athletes over all athlete types.

    Tenants of ``tenants`` or ``summary`` always get a Total_athletes row, with nulls if
    they have no athlete type.
    """
    groups = F.create_map(*[x for g, c in rules.rollup_groups for x in (F.lit(c), F.lit(g))])
    athlete = F.coalesce(F.col("ticket_category").isin(*rules.athlete_categories), F.lit(False))
    places = F.array(F.struct(groups[F.col("ticket_category")].alias("ticket_group"), F.lit(True).alias("member")),
                     F.struct(F.lit(rules.total_group).alias("ticket_group"), athlete.alias("member")))
    type_ = F.struct(F.col("ticket_type_id").isNull().alias("_null_id"), "ticket_type_id", "ticket_name")
    rows = summary.select("region_schema", F.inline(places), type_.alias("type"), "total_count").unionByName(
        tenants.select("region_schema", F.lit(rules.total_group).alias("ticket_group"), F.lit(False).alias("member")),
        allowMissingColumns=True)
    types = F.sort_array(F.collect_list(F.when(F.col("member"), F.col("type"))))
    return (rows.where(F.col("ticket_group").isNotNull()).groupBy("region_schema", "ticket_group")
            .agg(F.sum(F.when(F.col("member"), F.col("total_count"))).alias("total_count"), types.alias("types"))
            .withColumn("types", F.when(F.size("types") > 0, F.col("types")))
            .select("region_schema", "ticket_group", "total_count", F.col("types.ticket_type_id").alias("ticket_type_ids"),
                    F.col("types.ticket_name").alias("ticket_names"), F.to_timestamp_ntz(F.lit(as_of)).alias("created_at")))


def with_capacity_group(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return summary.withColumn("capacity_group", capacity_group("ticket_name", "ticket_category", rules))


def capacity_groups(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales capacity group of each sold ticket type."""
    return with_capacity_group(summary, rules).select(
        "region_schema", "event_id", "ticket_type_id", "ticket_name", "capacity_group")


def _percent(sold, capacity):
    pct = F.round(sold.cast("decimal(20,0)") * F.lit(100) / capacity.cast("decimal(20,0)"), 2)
    return F.when(capacity > 0, pct.cast("decimal(10,2)"))


def capacity_fill(summary: DataFrame, capacity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tickets sold against capacity per sales group, overall for the event."""
    g = with_capacity_group(summary, rules).where(F.col("ticket_category") != "extra")
    group = F.when(F.col("ticket_category") == "spectator", F.lit("Spectator")).otherwise(F.col("capacity_group"))
    sold = (g.select("region_schema", group.alias("category"), "total_count")
            .where(F.col("category").isNotNull())
            .groupBy("region_schema", "category").agg(F.sum("total_count").alias("total")))
    cap = capacity.where(F.col("event_day") == "ALL").select(
        "region_schema", F.col("ticket_group").alias("category"), "capacity", "sort_order")
    j = sold.join(cap, ["region_schema", "category"], "left")
    formatted = F.when(F.col("sort_order").isNotNull(),
                       F.concat_ws(" / ", F.col("total").cast("string"), F.col("capacity").cast("string"))
                       ).otherwise(F.col("total").cast("string"))
    return j.select("region_schema", "category", "total", "capacity", formatted.alias("formatted_total"),
                    _percent(F.col("total"), F.col("capacity")).alias("percentage_total"), "sort_order")


def _sunday_relabel(group, day, exclude_flag, rules: Rules):
    B = rules.brand.upper()
    return (F.when(exclude_flag & (day == "SUNDAY") & (group == f"{B} MEN with Adaptive"), F.lit(f"{B} MEN"))
            .when(exclude_flag & (day == "SUNDAY") & (group == f"{B} WOMEN with Adaptive"), F.lit(f"{B} WOMEN"))
            .otherwise(group))


def capacity_fill_by_day(summary: DataFrame, capacity: DataFrame, flags: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tickets sold against capacity per sales group and race day; passes for several days have a day of their own."""
    g = (with_capacity_group(summary, rules)
         .join(flags.select("region_schema", "exclude_adaptive_sunday"), "region_schema", "left"))
    lname = F.lower("ticket_name")
    day = F.upper("ticket_event_day")
    multi = F.when(F.col("capacity_group") == "SPECTATOR", F.when(lname.contains("3 days"), F.lit("SPECTATOR | 3 DAYS"))
                   .when(lname.contains("2 days"), F.lit("SPECTATOR | 2 DAYS")))
    group = F.coalesce(multi, _sunday_relabel(F.col("capacity_group"), day,
                                              F.coalesce("exclude_adaptive_sunday", F.lit(False)), rules))
    race_day = F.when(multi.isNotNull(), F.lit("MULTI_DAY")).otherwise(day)
    rows = (g.select("region_schema", group.alias("grp"), race_day.alias("event_day"),
                     F.concat_ws(" | ", group, race_day).alias("category"), "total_count")
            .where(F.col("grp").isNotNull())
            .groupBy("region_schema", "category", "grp", "event_day")
            .agg(F.sum("total_count").alias("total")))
    cap = capacity.select("region_schema", F.col("ticket_group").alias("grp"), "event_day",
                          F.col("capacity").alias("cap"))
    j = rows.join(cap, ["region_schema", "grp", "event_day"], "left")
    capacity_col = F.coalesce(F.col("cap"), F.lit(0))
    return j.select(
        "region_schema", "category", "event_day", "total", capacity_col.alias("capacity"),
        F.concat_ws(" / ", F.col("total").cast("string"), F.col("cap").cast("string")).alias("formatted_total"),
        _percent(F.col("total"), capacity_col).alias("percentage_total"))


def adaptive_summary(summary: DataFrame) -> DataFrame:
    """Adaptive-athlete tickets for women and men; other adaptive names form a null group."""
    n = F.col("ticket_name")
    group = (F.when(n.contains("ADAPTIVE WOMEN"), F.lit("Adaptive Women"))
             .when(n.contains("ADAPTIVE MEN"), F.lit("Adaptive Men")))
    return (summary.where(n.contains("ADAPTIVE"))
            .groupBy("region_schema", group.alias("ticket_group"))
            .agg(F.sum("total_count").alias("total")))


def spectator_breakdown(summary: DataFrame) -> DataFrame:
    """Spectator tickets per day; two- and three-day passes share a multi-day label."""
    lname = F.lower("ticket_name")
    p = (F.when(lname.contains("2 days"), F.lit("2_DAYS"))
         .when(lname.contains("3 days"), F.lit("3_DAYS"))
         .otherwise(F.upper("ticket_event_day")))
    rows = (summary.where(F.col("ticket_category") == "spectator")
            .groupBy("region_schema", p.alias("pass")).agg(F.sum("total_count").alias("total")))
    label = F.when(F.col("pass").isin("2_DAYS", "3_DAYS"), F.lit("SPECTATOR | MULTI DAYS")) \
        .otherwise(F.concat(F.lit("SPECTATOR | "), F.col("pass")))
    return rows.select("region_schema", "pass", label.alias("label"), "total")


def spectator_total(summary: DataFrame, events: DataFrame) -> DataFrame:
    """All spectator tickets per tenant with a configured event, 0 when none."""
    spec = (summary.where(F.col("ticket_category") == "spectator")
            .groupBy("region_schema").agg(F.sum("total_count").alias("total")))
    return (events.select("region_schema").distinct().join(spec, "region_schema", "left")
            .select("region_schema", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def addon_summary(tickets: DataFrame) -> DataFrame:
    """Tickets per first add-on, ranked per tenant by count then name.

    Distinct add-on names are bounded by the product list, so the per-tenant
    rank runs on a small aggregate.
    """
    rows = (tickets.where(F.col("addons").isNotNull())
            .groupBy("region_schema", "event_id", F.col("addons").alias("addon_name"))
            .agg(F.count(F.lit(1)).alias("total_count")))
    w = Window.partitionBy("region_schema").orderBy(F.desc("total_count"), F.asc("addon_name"), F.asc("event_id"))
    return rows.select("region_schema", hashed_key("event_id", "addon_name").alias("id"),
                       "event_id", "addon_name", "total_count", F.row_number().over(w).alias("rank"))


def athlete_types(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return summary.where(F.col("ticket_category").isin(*rules.athlete_categories))


def status_counts(tickets: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Athlete tickets per status; tickets without a type count nowhere."""
    typed = tickets.where(F.col("ticket_type_id").isNotNull()).drop("ticket_name")
    return (athlete_types(with_type(typed, catalog, rules), rules)
            .groupBy("region_schema", "status").agg(F.count(F.lit(1)).alias("count")))


def category_distribution(summary: DataFrame, event_id: str | None = None) -> DataFrame:
    """Tickets and distinct types per category, ranked per tenant by tickets."""
    s = summary if event_id is None else summary.where(F.col("event_id") == event_id)
    rows = (s.groupBy("region_schema", "ticket_category")
            .agg(F.sum("total_count").alias("tickets"), F.count_distinct("ticket_type_id").alias("types")))
    w = Window.partitionBy("region_schema").orderBy(F.desc("tickets"), F.asc("ticket_category"))
    return rows.withColumn("rank", F.row_number().over(w))


def category_details(summary: DataFrame, category: str = "double") -> DataFrame:
    """Counts per day and name for one category, with day subtotals and a tenant total."""
    rows = (summary.where(F.col("ticket_category") == category)
            .rollup("region_schema", "ticket_event_day", "ticket_name")
            .agg(F.sum("total_count").alias("count"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("day"))
             .when(F.col("_g") == 3, F.lit("total")))
    return (rows.where(F.col("_g") < 7)
            .select("region_schema", "ticket_event_day", "ticket_name", level.alias("level"), "count"))


def photo_packages(summary: DataFrame) -> DataFrame:
    """Photo-package ticket types and their counts."""
    return (summary.where(F.col("ticket_name").contains("Sportograf"))
            .select("region_schema", "ticket_type_id", "ticket_name", "total_count"))


def daily_sales(tickets: DataFrame, as_of: str = "2024-05-01 00:00:00", days: int = 7) -> DataFrame:
    """Tickets per UTC creation date from ``as_of`` minus ``days`` days on; gaps are not filled."""
    start = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    return (tickets.where(F.col("created_at") >= start)
            .groupBy("region_schema", F.to_date("created_at").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("count")))


def _in_range(tickets: DataFrame, start: str | None, end: str | None) -> DataFrame:
    t = tickets.where(F.col("created_at").isNotNull())
    if start is not None:
        t = t.where(F.col("created_at") >= F.to_timestamp_ntz(F.lit(start)))
    if end is not None:
        t = t.where(F.col("created_at") <= F.to_timestamp_ntz(F.lit(end)))
    return t


def hourly_sales(tickets: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Tickets per UTC hour of day, both bounds inclusive."""
    return (_in_range(tickets, start, end).groupBy("region_schema", F.hour("created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def weekday_sales(tickets: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Tickets per UTC weekday, Sunday = 0."""
    return (_in_range(tickets, start, end)
            .groupBy("region_schema", (F.dayofweek("created_at") - 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("count")))


def sales_trend(daily: DataFrame) -> DataFrame:
    """up, down or flat against the tenant's previous listed date; null for the first."""
    w = Window.partitionBy("region_schema").orderBy("sale_date")
    prev = F.lag("count").over(w)
    trend = (F.when(prev.isNull(), F.lit(None).cast("string")).when(F.col("count") > prev, F.lit("up"))
             .when(F.col("count") < prev, F.lit("down")).otherwise(F.lit("flat")))
    return daily.select("region_schema", "sale_date", "count", trend.alias("trend"))


def summary_with_event(summary: DataFrame, events: DataFrame) -> DataFrame:
    """Summary rows with their event, ranked by event name, ticket name and type id."""
    from ticketlens.operators.ranking import rank_within

    ev = events.select("region_schema", F.col("id").alias("event_id"), F.col("name").alias("ev_name"))
    j = summary.join(ev, ["region_schema", "event_id"], "inner").select(
        "region_schema", "event_id", F.col("ev_name").alias("event_name"), "ticket_type_id", "ticket_name",
        "total_count")
    return rank_within(j, [], [F.asc_nulls_last("event_name"), F.asc_nulls_last("ticket_name"),
                               F.asc_nulls_last("ticket_type_id"), F.asc("region_schema"), F.asc("event_id")])
