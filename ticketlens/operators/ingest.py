"""From the raw ticket change feed to clean tickets, rejects and form answers.

The feed is a change log: a ticket arrives in several versions, some rows are
exact repeats and some arrive late.  The newest version of each ticket is
chosen with one grouped ``max_by``, then admitted or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.classify import ticket_category
from ticketlens.functions.text import (
    age_at, clean_free_text, first_addon, instant_micros, is_blank, iso_utc, standard_gender, yes_no,
)
from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.sources.settings import configured_events
from ticketlens.functions.reuse import reusable

LONG_MIN = -(2 ** 63)

TICKET_COLUMNS = (
    "region_schema", "id", "event_id", "transaction_id", "ticket_type_id", "ticket_name", "status",
    "created_at", "updated_at", "personalized", "expired", "is_under_shop", "under_shop_id", "addons",
    "barcode", "customer_id", "currency", "city", "country",
)


@reusable
def _measures(form: bool = True) -> dict[str, Column]:
    """What the order of versions needs beside the plain fields of a row."""
    found = {"u": F.coalesce(instant_micros("updatedAt"), F.lit(LONG_MIN)),
             "n_addons": F.coalesce(F.size("addOns"), F.lit(-1)),
             "rest": F.xxhash64("addOns", "personalized", "expired")}
    if form:
        found |= {"n_form": F.coalesce(F.size("extraFields"), F.lit(-1)),
                  "form": F.xxhash64(F.map_keys("extraFields"), F.map_values("extraFields"))}
    return found


#: Those of them that are read from the registration form.
FORM_MEASURES = ("n_form", "form")


def _order(measures: dict[str, Column]) -> Column:
    u, *others = [column.alias(name) for name, column in measures.items()]
    return F.struct(u, F.col("received_at").alias("r"), F.col("page_no").alias("p"), *[F.col(c) for c in TIE_FIELDS], *others)


@reusable
def version_order(form: bool = True) -> Column:
    """Ordering of feed versions: updatedAt as an instant (unparseable is oldest), then received_at.

    Page number and then the row's own fields only make the choice
    deterministic between different rows that agree on both times.  Everything
    that a clean ticket shows comes before the form, so reports that need no
    form get the same tickets without reading it.
    """
    return _order(_measures(form))


# Fields that order two versions with equal times, in this order.
TIE_FIELDS = ("status", "ticketName", "eventId", "transactionId", "ticketTypeId", "barcode", "underShopId",
              "createdAt", "customerId", "country", "city", "currency")


def latest_versions(feed: DataFrame, form: bool = True, answers: tuple[str, ...] | None = None,
                    fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (region_schema, _id): the newest version; exact repeats count once.

    Rows without an id cannot be told apart, so each distinct raw row stands
    for itself.  Without ``form`` the registration form is neither read nor returned.
    With ``answers`` only the answers to these keys are returned: forms may be long, so
    the others are left behind before tickets are shuffled.  With ``fields`` the same
    holds for the other fields of a row, but for those that the order of versions compares.

    Spark sorts the rows of a task before it groups them.  So they are dealt out by ticket
    first, into parts that are far smaller than those in which files are read, and they hold
    every field once: the order is put together only while rows are compared.  What it needs
    beside plain fields is worked out before the shuffle only if its source stays behind.
    """
    cols = [c for c in feed.columns if form or c != "extraFields"]
    raw_key = F.when(F.col("_id").isNull(), F.to_json(F.struct(*cols)))
    measures = _measures(form)
    early = [name for name in measures if (answers if name in FORM_MEASURES else fields) is not None]
    if fields is not None:
        cols = [c for c in cols if c in ("region_schema", "_id", "extraFields", *fields)]
    compared = [c for c in ("received_at", "page_no", *TIE_FIELDS) if c not in cols]
    rows = feed.select(*cols, *compared, raw_key.alias("_raw"), *[measures[name].alias(f"_{name}") for name in early])
    if form and answers is not None:
        rows = rows.withColumn("extraFields", F.map_filter("extraFields", lambda key, _: key.isin(*answers)))
    order = _order({name: F.col(f"_{name}") for name in measures})
    ticket = ("region_schema", "_id", "_raw")
    rows = rows.repartition(*ticket).select("*", *[c.alias(f"_{name}") for name, c in measures.items() if name not in early])
    return rows.groupBy(*ticket).agg(F.max_by(F.struct(*cols), order).alias("v")).select("v.*")


def with_admission(latest: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest versions with ``reason``: null when admitted, else the first failing check."""
    cfg = configured_events(settings)
    j = latest.join(cfg, "region_schema", "left")
    other_event = (F.col("configured_event_id").isNull() | F.col("eventId").isNull()
                   | (F.col("eventId") != F.col("configured_event_id")))
    bad_status = ~F.coalesce(F.col("status").isin(*rules.admitted_statuses), F.lit(False))
    reason = (F.when(is_blank("_id"), F.lit("missing_id"))
              .when(other_event, F.lit("other_event"))
              .when(is_blank("ticketName"), F.lit("no_name"))
              .when(bad_status, F.lit("status")))
    return j.withColumn("reason", reason).drop("configured_event_id")


def checked_versions(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The newest version of every ticket with its form and ``reason``: all that tickets and rejects are made of.

    Whoever needs both stores this and hands it to the functions below, which then don't read the feed.
    """
    return with_admission(latest_versions(feed), settings, rules)


def admitted_versions(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES, form: bool = True,
                      answers: tuple[str, ...] | None = None, checked: DataFrame | None = None,
                      fields: tuple[str, ...] | None = None) -> DataFrame:
    """Raw columns of the chosen version of every admitted ticket; rows without an id are never admitted.

    With ``fields`` these are the ones named, beside the form and what admission depends on.
    """
    if checked is None:
        needed = None if fields is None else ("eventId", "ticketName", "status", *fields)
        latest = latest_versions(feed.where(F.col("_id").isNotNull()), form, answers, needed)
        checked = with_admission(latest, settings, rules)
    return checked.where(F.col("reason").isNull()).drop("reason")


@reusable
def ticket_columns(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Columns of the clean ticket row, read from an admitted raw version."""
    category = ticket_category("ticketName", rules)
    under_shop = ~is_blank("underShopId") & ~category.isin("extra", "spectator")
    return [
        F.col("region_schema"),
        F.col("_id").alias("id"),
        F.col("eventId").alias("event_id"),
        F.col("transactionId").alias("transaction_id"),
        F.col("ticketTypeId").alias("ticket_type_id"),
        F.col("ticketName").alias("ticket_name"),
        F.col("status"),
        iso_utc("createdAt").alias("created_at"),
        iso_utc("updatedAt").alias("updated_at"),
        F.coalesce("personalized", F.lit(False)).alias("personalized"),
        F.coalesce("expired", F.lit(False)).alias("expired"),
        under_shop.alias("is_under_shop"),
        F.when(under_shop, F.col("underShopId")).alias("under_shop_id"),
        first_addon("addOns").alias("addons"),
        F.col("barcode"),
        F.col("customerId").alias("customer_id"),
        F.col("currency"), F.col("city"), F.col("country"),
    ]


def ticket_table(admitted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clean ticket row of each admitted version."""
    return admitted.select(*ticket_columns(rules))


def enriched_tickets(admitted: DataFrame, as_of: str = "2024-05-01", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean ticket columns, standardised form answers and the raw form, in one projection.

    Reports that need both a ticket and its answers read this instead of
    joining the ticket table to the profile table.
    """
    return admitted.select(*ticket_columns(rules), *profile_columns(as_of, rules),
                           F.col("extraFields").alias("form"), F.col("addOns").alias("raw_addons"))


def ticket_load(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean current ticket per admitted (region_schema, id)."""
    return ticket_table(admitted_versions(feed, settings, rules, form=False), rules)


def ticket_rejects(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES,
                   checked: DataFrame | None = None) -> DataFrame:
    """Latest versions that fail admission, with the first failing reason.

    Forms are only read for the few rows without an id, to tell those apart.
    """
    if checked is None:
        named = latest_versions(feed.where(F.col("_id").isNotNull()), form=False)
        unnamed = latest_versions(feed.where(F.col("_id").isNull())).select(*named.columns)
        checked = with_admission(named.union(unnamed), settings, rules)
    return (checked.where(F.col("reason").isNotNull())
            .select("region_schema", F.col("_id").alias("id"), "reason", "status",
                    F.col("eventId").alias("event_id"), F.col("ticketName").alias("ticket_name")))


def _form(key: str) -> Column:
    return F.try_element_at(F.col("extraFields"), F.lit(key))


@reusable
def gym_affiliation_columns(rules: Rules = DEFAULT_RULES) -> tuple[Column, Column, Column]:
    """(status, gym, location) read from the membership answer of the form."""
    answer = F.lower(_form(rules.gym_answer_key))
    status = gym = loc = None
    for phrase, st, gym_key, loc_key in rules.gym_answers:
        hit = answer.contains(phrase.lower())
        g = clean_free_text(_form(gym_key), rules)
        lv = _form(loc_key) if loc_key else F.lit(None).cast("string")
        if status is None:
            status, gym, loc = F.when(hit, F.lit(st)), F.when(hit, g), F.when(hit, lv)
        else:
            status, gym, loc = status.when(hit, F.lit(st)), gym.when(hit, g), loc.when(hit, lv)
    return status, gym, loc


def gym_affiliation(admitted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    status, gym, loc = gym_affiliation_columns(rules)
    return admitted.select("region_schema", F.col("_id").alias("id"), status.alias("status"),
                           gym.alias("gym"), loc.alias("location"))


@reusable
def profile_columns(as_of: str = "2024-05-01", rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Standardised registration answers, read from an admitted raw version."""
    _, gym, loc = gym_affiliation_columns(rules)
    return [
        standard_gender(_form("gender")).alias("gender"),
        _form("birth_date").alias("birthday"),
        age_at(_form("birth_date"), F.to_date(F.lit(as_of))).alias("age"),
        _form("nationality").alias("nationality"),
        _form("region_of_residence").alias("region_of_residence"),
        yes_no(_form("returning_athlete")).alias("is_returning_athlete"),
        yes_no(_form("returning_athlete_city")).alias("is_returning_athlete_to_city"),
        _form(rules.gym_answer_key).alias("is_gym_affiliate"),
        gym.alias("gym_affiliate"),
        loc.alias("gym_affiliate_location"),
    ]


def ticket_profile(admitted: DataFrame, as_of: str = "2024-05-01", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Standardised registration answers of each admitted ticket."""
    return admitted.select("region_schema", F.col("_id").alias("id"), *profile_columns(as_of, rules))


def ingest_stats(feed: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Processed and failed raw rows per (tenant, page) plus a subtotal per tenant."""
    cfg = configured_events(settings)
    j = feed.select("region_schema", "page_no", "_id", "eventId", "ticketName", "status").join(
        cfg, "region_schema", "left")
    failed = (is_blank("_id") | F.col("configured_event_id").isNull() | F.col("eventId").isNull()
              | (F.col("eventId") != F.col("configured_event_id")) | is_blank("ticketName")
              | ~F.coalesce(F.col("status").isin(*rules.admitted_statuses), F.lit(False)))
    agg = (j.rollup("region_schema", "page_no")
           .agg(F.count(F.lit(1)).alias("processed"),
                F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("failed"),
                F.grouping_id().alias("_g")))
    return (agg.where(F.col("_g") < 3)
            .select("region_schema", "page_no", "processed", "failed",
                    (F.col("processed") - F.col("failed")).alias("ok")))


def addon_products(admitted: DataFrame) -> DataFrame:
    """Every add-on of admitted tickets with a name and a product id, counted."""
    items = admitted.select("region_schema", F.explode("addOns").alias("a"))
    return (items.where(F.col("a.name").isNotNull() & F.col("a.productId").isNotNull())
            .groupBy("region_schema", F.col("a.name").alias("addon_name"),
                     F.col("a.productId").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("total_count")))
