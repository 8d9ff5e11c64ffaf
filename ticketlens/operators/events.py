"""Configured events, their ticket-type catalogue, partner shops and allocations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.classify import event_day, ticket_category
from ticketlens.functions.text import is_blank, iso_utc
from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.sources.settings import configured_events


def configured_event_rows(event_feed: DataFrame, settings: DataFrame) -> DataFrame:
    """Raw event rows that are their tenant's configured event."""
    cfg = configured_events(settings)
    return event_feed.join(
        cfg, (event_feed["region_schema"] == cfg["region_schema"])
        & (event_feed["_id"] == cfg["configured_event_id"]), "left_semi")


def event_load(event_feed: DataFrame, settings: DataFrame) -> DataFrame:
    """Each tenant's configured event with parsed UTC dates and its ticket-type list."""
    ev = configured_event_rows(event_feed, settings)
    return ev.select(
        "region_schema",
        F.col("_id").alias("id"),
        "name",
        F.col("sellerId").alias("seller_id"),
        F.col("locationName").alias("location_name"),
        "timezone",
        iso_utc("start").alias("start_date"),
        iso_utc("end").alias("end_date"),
        iso_utc("sellStart").alias("sell_start"),
        iso_utc("sellEnd").alias("sell_end"),
        F.col("cartAutomationRules").alias("cart_automation_rules"),
        "groups",
        F.transform("tickets", lambda t: F.struct(t["_id"].alias("id"), t["name"].alias("name")))
        .alias("tickets"),
    )


def event_info(events: DataFrame) -> DataFrame:
    """Name, dates, place and time zone of each tenant's event."""
    return events.select("region_schema", "name", "start_date", "end_date", "location_name", "timezone")


def ticket_type_catalog(event_feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every ticket type of each configured event with its category and stored day.

    A type id listed twice keeps its first entry.
    """
    ev = configured_event_rows(event_feed, settings)
    items = ev.select("region_schema", F.col("_id").alias("event_id"),
                      F.posexplode("tickets").alias("pos", "t"))
    first = (items.groupBy("region_schema", "event_id", F.col("t._id").alias("ticket_type_id"))
             .agg(F.min_by(F.col("t.name"), F.col("pos")).alias("ticket_name")))
    return first.select(
        "region_schema", "event_id", "ticket_type_id", "ticket_name",
        ticket_category("ticket_name", rules).alias("ticket_category"),
        event_day("ticket_name").alias("ticket_event_day"),
    )


def _kept_shops(event_feed: DataFrame, settings: DataFrame, rules: Rules) -> DataFrame:
    ev = configured_event_rows(event_feed, settings)
    shops = ev.select("region_schema", F.col("_id").alias("event_id"),
                      F.posexplode("underShops").alias("pos", "s"))
    name = F.trim(F.regexp_replace(F.col("s.name"), r"(?U)\s+", " "))
    keep = (F.coalesce(F.col("s.active"), F.lit(False)) & ~is_blank(F.col("s._id"))
            & F.coalesce(name.rlike("(?i)" + rules.partner_shop_pattern), F.lit(False))
            & ~F.coalesce(F.upper(name).contains(rules.partner_shop_excluded), F.lit(False)))
    kept = shops.where(keep).select("region_schema", "event_id", "pos",
                                    F.col("s._id").alias("shop_id"), name.alias("shop_name"),
                                    F.col("s.tickets").alias("tickets"))
    return (kept.groupBy("region_schema", "event_id", "shop_id")
            .agg(F.min_by(F.struct("shop_name", "tickets"), F.col("pos")).alias("s"))
            .select("region_schema", "event_id", "shop_id", "s.shop_name", "s.tickets"))


def partner_shop_load(event_feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active partner-access shops of each configured event."""
    return _kept_shops(event_feed, settings, rules).select(
        "region_schema", "event_id", "shop_id", "shop_name",
        F.lit(rules.partner_shop_category).alias("shop_category"), F.lit(True).alias("active"))


def shop_allocation_load(event_feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ticket allocation of each partner shop per base ticket type; the later entry wins."""
    shops = _kept_shops(event_feed, settings, rules)
    items = shops.select("region_schema", "event_id", "shop_id", F.posexplode("tickets").alias("pos", "t"))
    items = items.where(F.coalesce(F.col("t.active"), F.lit(False)) & ~is_blank(F.col("t.baseTicket")))
    return (items.groupBy("region_schema", "event_id", "shop_id", F.col("t.baseTicket").alias("ticket_type_id"))
            .agg(F.max_by(F.coalesce(F.col("t.amount"), F.lit(0)), F.col("pos")).alias("volume"))
            .select("region_schema", "event_id", "shop_id", "ticket_type_id", "volume",
                    F.lit(rules.partner_shop_category).alias("ticket_shop_category"),
                    F.lit(True).alias("active")))


def with_type(tickets: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES,
              **derived: Callable[[Column], Column]) -> DataFrame:
    """Tickets with the catalogue's name, category and day of their type, and columns ``derived`` from that name.

    The catalogue is small whatever the number of tickets, and names are
    classified there once.  A type that it lacks, null included, has the empty
    name, as in the ticket summary.
    """
    keys = ["region_schema", "event_id", "ticket_type_id"]
    derived = {"ticket_category": lambda c: ticket_category(c, rules), "ticket_event_day": event_day, **derived}
    name = F.coalesce("ticket_name", F.lit(""))
    known = catalog.select(*keys, name.alias("ticket_name"), *[f(name).alias(c) for c, f in derived.items()])
    absent = F.col("ticket_name").isNull()
    filled = {c: F.when(absent, f(F.lit(""))).otherwise(F.col(c)) for c, f in derived.items()}
    return tickets.join(known, keys, "left").withColumns({**filled, "ticket_name": name})
