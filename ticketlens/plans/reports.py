"""One function per named report: ``(spark, folder) -> DataFrame``.

``folder`` holds the raw input tables as Parquet (``ticket_feed.parquet``,
``event_feed.parquet`` and so on).  Each function reads whole tables and
returns a lazy DataFrame; parameters keep the defaults an organiser uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import (
    audits, backfill, contacts, coupons, custom, demographics, events, history, ingest, orders, repair, sales, search, shops, teams,
    versions,
)
from ticketlens.plans.inputs import Inputs
from ticketlens.rules import DEFAULT_RULES
from ticketlens.sources import settings as settings_mod
from ticketlens.sources.store import written


def _in(spark: SparkSession, folder: str | Inputs, *answers: str, fields: tuple[str, ...] | None = None) -> Inputs:
    """Inputs with these form answers, or with the whole form if none is named, and with these raw fields or all.

    Inputs given in place of a folder are taken as they are, so that reports can share stored tables.
    """
    return folder if isinstance(folder, Inputs) else Inputs(spark, folder, answers=answers or None, fields=fields)


#: Form answers about gyms and clubs.
GYM_ANSWERS = (DEFAULT_RULES.gym_answer_key,
               *[key for _, _, *keys in DEFAULT_RULES.gym_answers for key in keys if key])

#: All form answers that are standardised for reports.
PROFILE_ANSWERS = ("gender", "birth_date", "nationality", "region_of_residence", "returning_athlete", "returning_athlete_city",
                   *GYM_ANSWERS)


# ingest
def ticket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean current row per admitted ticket."""
    return _in(spark, folder).tickets


def ticket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised form answers of each admitted ticket."""
    return _in(spark, folder).profile


def ticket_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ticket versions that fail admission, with the reason."""
    i = _in(spark, folder)
    return ingest.ticket_rejects(i.feed, i.settings, i.rules)


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Processed and failed raw rows per page and per tenant."""
    i = _in(spark, folder)
    return ingest.ingest_stats(i.feed, i.settings, i.rules)


def gym_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """Gym membership status, gym and location of each admitted ticket."""
    i = _in(spark, folder, *GYM_ANSWERS)
    return ingest.gym_affiliation(i.admitted, i.rules)


def custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of each admitted ticket in the extra columns that its tenant's settings name."""
    mapping = settings_mod.form_columns(_in(spark, folder).raw("field_settings"))
    keys = [r[0] for r in mapping.select("form_key").where("form_key IS NOT NULL").distinct().collect()]
    return custom.custom_fields(Inputs(spark, folder, answers=tuple(keys)).admitted, mapping)


def form_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Questions of each tenant's form, how they are answered, and which extra columns read them."""
    i = _in(spark, folder, fields=())
    return custom.form_profile(i.admitted, settings_mod.form_columns(i.raw("field_settings")))


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated periods of each ticket's status and type."""
    return versions.ticket_history(_in(spark, folder).feed)


def undated_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket versions that no history can hold: without an id or a readable time."""
    return versions.undated_versions(_in(spark, folder).feed)


def contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets grouped by shared buyers, e-mail addresses and phone numbers."""
    return contacts.contact_groups(_in(spark, folder, "email", "phone").admitted)


# events, shops and dimensions
def event_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).events


def ticket_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).catalog


def partner_shop_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).shops


def shop_allocation_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).allocations


def event_info(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_info(_in(spark, folder).events)


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).countries


def capacity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).capacity


def event_settings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return settings_mod.event_settings_pivot(_in(spark, folder).settings)


def price_tier_violations(spark: SparkSession, folder: str) -> DataFrame:
    return settings_mod.price_tier_violations(_in(spark, folder).settings)


# sales
def ticket_summary_build(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).summary


def category_rollup(spark: SparkSession, folder: str, as_of: str = "2024-05-01 00:00:00") -> DataFrame:
    i = _in(spark, folder)
    return sales.category_rollup(i.summary, i.events, as_of, i.rules)


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals as they stood on each day on which feed rows were received."""
    i = _in(spark, folder)
    dates = i.feed.select(F.to_date("received_at").alias("snapshot_date")).distinct()
    last = dates.agg(F.max("snapshot_date")).first()[0]
    changes = backfill.type_changes(i.feed, i.settings, i.rules)
    return backfill.snapshot_backfill(changes, i.catalog, dates, last, i.rules)


def capacity_groups(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.capacity_groups(i.summary, i.rules)


def capacity_fill(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.capacity_fill(i.summary, i.capacity, i.rules)


def capacity_fill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.capacity_fill_by_day(i.summary, i.capacity, i.flags, i.rules)


def adaptive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.adaptive_summary(_in(spark, folder).summary)


def spectator_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return sales.spectator_breakdown(_in(spark, folder).summary)


def spectator_total(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.spectator_total(i.summary, i.events)


def addon_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.addon_summary(_in(spark, folder).tickets)


def addon_products(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.addon_products(Inputs(spark, folder, answers=()).admitted)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.status_counts(i.tickets, i.catalog, i.rules)


def category_distribution(spark: SparkSession, folder: str, event_id: str | None = None) -> DataFrame:
    return sales.category_distribution(_in(spark, folder).summary, event_id)


def category_details(spark: SparkSession, folder: str, category: str = "double") -> DataFrame:
    return sales.category_details(_in(spark, folder).summary, category)


def photo_packages(spark: SparkSession, folder: str) -> DataFrame:
    return sales.photo_packages(_in(spark, folder).summary)


def daily_sales(spark: SparkSession, folder: str, as_of: str = "2024-05-01 00:00:00", days: int = 7) -> DataFrame:
    return sales.daily_sales(_in(spark, folder).tickets, as_of, days)


def hourly_sales(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return sales.hourly_sales(_in(spark, folder).tickets, start, end)


def weekday_sales(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return sales.weekday_sales(_in(spark, folder).tickets, start, end)


def sales_trend(spark: SparkSession, folder: str, as_of: str = "2024-05-01 00:00:00", days: int = 7) -> DataFrame:
    return sales.sales_trend(sales.daily_sales(_in(spark, folder).tickets, as_of, days))


def summary_with_event(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return sales.summary_with_event(i.summary, i.events)


# history
def current_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return history.current_summary(i.raw("group_snapshots"), settings_mod.event_settings_pivot(i.settings), i.rules)


def history_pivot(spark: SparkSession, folder: str, minutes: float = 3, as_of: str | None = None) -> DataFrame:
    return history.history_pivot(_in(spark, folder).raw("group_snapshots"), minutes, as_of)


def sales_growth(spark: SparkSession, folder: str, minutes: float = 1440, as_of: str | None = None) -> DataFrame:
    return history.sales_growth(_in(spark, folder).raw("group_snapshots"), minutes, as_of)


def sales_projection(spark: SparkSession, folder: str, minutes: float = 1440, horizon: int = 3,
                     as_of: str | None = None) -> DataFrame:
    return history.sales_projection(_in(spark, folder).raw("group_snapshots"), minutes, horizon, as_of)


# teams and age groups
def _enriched(i: Inputs) -> DataFrame:
    return ingest.enriched_tickets(i.admitted, i.as_of, i.rules)


def _athletes(i: Inputs) -> DataFrame:
    return teams.athlete_rows(_enriched(i), i.catalog, i.rules)


def athlete_divisions(spark: SparkSession, folder: str) -> DataFrame:
    return teams.athlete_divisions(_athletes(_in(spark, folder, "birth_date")))


def _entries(i: Inputs) -> DataFrame:
    return teams.team_entries(_athletes(i))


def incomplete_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose athletes aren't ready to race, with what is missing and whom to write to."""
    return orders.incomplete_orders(_athletes(_in(spark, folder, "birth_date", "email")))


def athletes_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes that belong to no order, so that no order's list can name them."""
    return orders.athletes_without_order(_athletes(_in(spark, folder, "birth_date", "email")))


def doubles_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return teams.doubles_pairs(_entries(_in(spark, folder, "birth_date")))


def relay_teams(spark: SparkSession, folder: str) -> DataFrame:
    return teams.relay_teams(_entries(_in(spark, folder, "birth_date")))


def race_entries(spark: SparkSession, folder: str) -> DataFrame:
    return teams.race_entries(_entries(_in(spark, folder, "birth_date")))


def age_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder, "birth_date").age_groups


def age_groups_combined(spark: SparkSession, folder: str) -> DataFrame:
    return teams.age_groups_combined(_in(spark, folder, "birth_date").age_groups)


def age_group_matrix(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, "birth_date")
    return teams.age_group_matrix(i.age_groups, i.flags)


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    return teams.average_age(_athletes(_in(spark, folder, "birth_date")))


def division_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return teams.division_catalog(_athletes(Inputs(spark, folder, answers=())))


def ordered_age_report(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, "birth_date")
    return teams.ordered_age_report(i.age_groups, i.capacity, i.flags, i.rules)


# audits
def team_headcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return audits.team_headcount_audit(i.summary, i.rules)


def gender_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gender_mismatch_audit(_athletes(_in(spark, folder, "gender")))


def mixed_team_audit(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, "gender")
    return audits.mixed_team_audit(_athletes(i), i.rules)


def underage_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.underage_athletes(_athletes(_in(spark, folder, "birth_date")))


# demographics
def nationality_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    i = _in(spark, folder, "nationality")
    return demographics.nationality_top_k(_enriched(i), i.catalog, i.countries, i.flags, k, i.rules)


def locality_share(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, "nationality")
    return demographics.locality_share(_enriched(i), i.catalog, i.flags, i.rules)


def residence_distribution(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, "region_of_residence")
    return demographics.residence_distribution(i.profile, i.countries)


def gym_details(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder, *GYM_ANSWERS)
    return demographics.gym_details(_enriched(i), i.countries)


def gym_membership_totals(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.gym_membership_totals(_in(spark, folder, DEFAULT_RULES.gym_answer_key).profile)


def returning_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return demographics.returning_athletes(_in(spark, folder, "returning_athlete", "returning_athlete_city").profile)


# partner shops
def shop_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return shops.shop_summary(i.tickets, i.shops, i.allocations, i.catalog, i.rules)


def shop_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return shops.shop_breakdown(shop_summary(spark, folder), i.capacity, i.rules)


def shop_breakdown_by_day(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return shops.shop_breakdown_by_day(shop_summary(spark, folder), i.capacity, i.flags, i.rules)


# coupons
def coupon_series_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).series


def tracked_code_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).tracked


def coupon_load(spark: SparkSession, folder: str) -> DataFrame:
    return _in(spark, folder).coupons


def coupon_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Active coupons the coupon table cannot hold, with the reason."""
    return coupons.rejected_coupons(_in(spark, folder).coupon_verdicts)


def coupon_series_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return coupons.coupon_series_summary(i.series, i.coupons)


def coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    return coupons.coupon_usage(_in(spark, folder).coupons)


def mark_redeemed(spark: SparkSession, folder: str) -> DataFrame:
    """The code list given to partners, with a flag for the codes that were redeemed."""
    i = _in(spark, folder)
    return custom.mark_redeemed(i.raw("partner_code_lines"), i.raw("series_export_lines"))


def untracked_used_codes(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return coupons.untracked_used_codes(i.coupons, i.tracked)


def coupon_kpis(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return coupons.coupon_kpis(i.series, coupons.coupon_series_summary(i.series, i.coupons),
                               coupons.untracked_used_codes(i.coupons, i.tracked))


def distributed_code_status(spark: SparkSession, folder: str) -> DataFrame:
    i = _in(spark, folder)
    return coupons.distributed_code_status(i.coupons, i.series)


# registrant search
def registrant_search(spark: SparkSession, folder: str, term: str = "7", limit: int = 5) -> DataFrame:
    return search.registrant_search(_enriched(_in(spark, folder, "email")), term, limit)


def registrant_lookup(spark: SparkSession, folder: str, term: str = "mail.example", limit: int = 5) -> DataFrame:
    """Write the search index of all tickets and find a term with it."""
    tickets = written(search.with_email(_enriched(_in(spark, folder, "email"))), "searched-tickets")
    return search.indexed_search(written(search.search_index(tickets), "search-index"), tickets, term, limit)


# repairs
def _candidates(i: Inputs, day: str = "Saturday") -> DataFrame:
    return repair.gender_repair_candidates(_enriched(i), day, i.rules)


def gender_repair_candidates(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    return _candidates(_in(spark, folder, "gender"), day).drop("form")


def repair_payloads(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    return repair.repair_payloads(_candidates(_in(spark, folder), day))


def repair_summary(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    return repair.repair_summary(_candidates(_in(spark, folder, "gender"), day))


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_ledger(_in(spark, folder).raw("repair_attempts"))


def repair_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_status_counts(repair_ledger(spark, folder))


def recent_repair_failures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return repair.recent_repair_failures(repair_ledger(spark, folder), k)


def repair_writeback(spark: SparkSession, folder: str, attempted_at: str = "2024-05-01 00:00:00") -> DataFrame:
    """Dry-run write-back of every payload: one outcome row per ticket, nothing sent."""
    return repair.repair_writeback(repair_payloads(spark, folder), attempted_at, dry_run=True)


def repair_cycle(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    """One dry round of gender repairs: valid payloads are logged as attempts, then every ticket's state is read.

    ``in_round`` marks the tickets that had a payload in this round.
    """
    from ticketlens.sources.store import scratch_dir

    logged = _in(spark, folder).raw("repair_attempts")
    path = scratch_dir(spark, "payloads")
    repair.write_payloads(repair_payloads(spark, folder, day), path)
    valid = repair.read_payloads(spark, path).where(repair.payload_fault().isNull())
    now = repair.next_attempt_time(logged)
    log = repair.log_attempts(repair.repair_writeback(valid, now), scratch_dir(spark, "attempts"))
    ledger = repair.repair_ledger(logged.select(log.columns).union(log))
    return ledger.select("ticket_id", (F.col("last_attempt_at") == F.to_timestamp_ntz(F.lit(now))).alias("in_round"),
                         "update_status", "response_status", "attempts", "last_success_at")


# incremental refresh
def feed_files(folder: str) -> str:
    """Glob of the raw feed files of ``folder``: the feed table and any landed feed pages."""
    return f"{folder.rstrip('/')}/ticket_feed*.parquet"


def ticket_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket table maintained by the refresh stream over the whole feed, then read back."""
    from ticketlens.sources.store import scratch_dir
    from ticketlens.streaming.refresh import current_tickets, start_ticket_refresh

    i = _in(spark, folder)
    root = scratch_dir(spark, "ticket-refresh")
    start_ticket_refresh(spark, feed_files(folder), f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return current_tickets(spark, f"{root}/state", i.settings, i.rules).select(
        "region_schema", "id", "status", "ticket_type_id", "ticket_name", "updated_at")


def snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals recorded after each batch of the feed."""
    from ticketlens.sources.store import read_snapshots, scratch_dir
    from ticketlens.streaming.refresh import start_snapshot_stream

    i = _in(spark, folder)
    root = scratch_dir(spark, "snapshot-stream")
    start_snapshot_stream(spark, feed_files(folder), i.settings, i.event_feed, root, f"{root}/checkpoint").awaitTermination()
    return read_snapshots(spark, f"{root}/totals")


# files and tables
def payload_roundtrip(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    """Repair payloads written as JSON files for review and read back with the declared schema."""
    from ticketlens.sources.store import scratch_dir

    path = scratch_dir(spark, "payloads")
    repair.write_payloads(repair_payloads(spark, folder, day), path)
    return repair.read_payloads(spark, path).select(
        "region_schema", "ticket_id", "determined_gender", "updated_extra_fields")


def payload_validation(spark: SparkSession, folder: str, day: str = "Saturday") -> DataFrame:
    """Reviewed payload files split into valid and invalid ones, with the reason."""
    from ticketlens.sources.store import scratch_dir

    path = scratch_dir(spark, "payloads")
    repair.write_payloads(repair_payloads(spark, folder, day), path)
    return repair.payload_validation(repair.read_payloads(spark, path))


REPORT_SETS = {
    "sales": ("summary_with_event", "capacity_fill", "capacity_fill_by_day", "adaptive_summary", "addon_summary", "current_summary",
              "shop_breakdown", "shop_breakdown_by_day", "sales_growth", "sales_projection"),
    "spectators": ("spectator_breakdown", "spectator_total", "nationality_top_k", "locality_share"),
    "registration": ("ordered_age_report", "age_group_matrix", "average_age", "gym_details",
                     "gym_membership_totals", "residence_distribution", "returning_athletes",
                     "team_headcount_audit", "gender_mismatch_audit", "mixed_team_audit", "underage_athletes"),
    "coupons": ("coupon_usage", "coupon_kpis", "distributed_code_status", "untracked_used_codes"),
}


def shared_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Inputs whose admitted tickets, ticket summary and age groups are stored, for many reports over the same tickets."""
    i = _in(spark, folder, *PROFILE_ANSWERS)
    i.admitted = written(i.admitted, "admitted")
    i.tickets = ingest.ticket_table(i.admitted, i.rules)
    i.summary = written(i.summary, "summary")
    i.age_groups = written(i.age_groups, "age-groups")
    return i


def report_export(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "parquet",
                  at_once: int = 4) -> DataFrame:
    """Write every report of the named sets as its own dataset; returns what was written.

    ``csv`` gives files that spreadsheets open.  The ticket feed is read and
    shuffled once: the reports share the admitted tickets with their
    standardised answers, the ticket summary and the age groups, all stored beforehand.
    ``at_once`` reports run at the same time, so that small ones don't leave the
    cluster idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    from ticketlens.sources.store import export_report, scratch_dir

    out = out or scratch_dir(spark, "reports")
    i = shared_inputs(spark, folder)

    def export(report: tuple[str, str]) -> tuple:
        path = export_report(globals()[report[1]](spark, i), f"{out}/{report[0]}/{report[1]}", fmt)
        rows = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
        return *report, path, fmt, rows.count()

    with ThreadPoolExecutor(at_once) as pool:
        done = list(pool.map(export, [(s, name) for s, names in REPORT_SETS.items() for name in names]))
    return spark.createDataFrame(done, "report_set string, report string, path string, format string, rows long")


def tenant_sql(spark: SparkSession, folder: str, tenant: str = "hk",
               text: str = ("SELECT status, count(*) AS tickets FROM {tickets} "
                            "WHERE created_at >= :since GROUP BY status"),
               params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters over one tenant's clean tables ({tickets}, {summary}, {events})."""
    from ticketlens.sources.tenant_sql import run_tenant_sql

    i = _in(spark, folder)
    tables = {"tickets": i.tickets, "summary": i.summary, "events": i.events}
    return run_tenant_sql(spark, tables, tenant, text, params or {"since": "2024-01-01"})


def config_upsert_history(spark: SparkSession, folder: str, first: str = "2024-04-01 00:00:00",
                          second: str = "2024-05-01 00:00:00") -> DataFrame:
    """Country and capacity configuration loaded twice: updated_at moves, created_at stays."""
    from ticketlens.sources.store import keyed_upsert

    i = _in(spark, folder)
    countries = keyed_upsert(None, i.countries, ["code"], as_of=first)
    countries = keyed_upsert(countries, i.countries, ["code"], as_of=second)
    caps = keyed_upsert(None, i.capacity, ["region_schema", "ticket_group", "event_day"], as_of=first)
    caps = keyed_upsert(caps, i.capacity, ["region_schema", "ticket_group", "event_day"], as_of=second)
    return (countries.select(F.lit("country_configs").alias("config"), F.col("code").alias("key"),
                             "created_at", "updated_at")
            .unionByName(caps.select(F.lit("ticket_capacity_configs").alias("config"),
                                     F.concat_ws("|", "region_schema", "ticket_group", "event_day").alias("key"),
                                     "created_at", "updated_at")))


def tenant_partition_refresh(spark: SparkSession, folder: str, tenant: str = "hk") -> DataFrame:
    """Ticket table stored per tenant, then one tenant reloaded; every other tenant is untouched."""
    from ticketlens.sources.store import TenantTable, scratch_dir

    i = _in(spark, folder)
    table = TenantTable(spark, scratch_dir(spark, "tickets"))
    table.replace_tenants(i.tickets)
    table.replace_tenants(i.tickets.where(F.col("region_schema") == tenant), [tenant])
    return table.read()
