"""The full refresh: clean tables and summaries stored once, and reports that read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import coupons, ingest, sales, shops
from ticketlens.plans.inputs import Inputs
from ticketlens.sources.settings import event_settings_pivot
from ticketlens.sources.store import TenantTable, append_snapshot, scratch_dir

#: The newest version of every ticket with its form, from which tickets, answers and rejects are read.
VERSIONS = "ticket_versions"
SHARED = ("country_configs",)
#: The tables whose rows are counted after a refresh.
TABLES = ("events", "tickets", "ticket_rejects", "ticket_summary", "summary_report", "ticket_under_shops",
          "ticket_volumes", "ticket_under_shop_summary", "ticket_addon_summary", "ticket_age_groups", "coupon_series",
          "coupons", "coupon_usage_summary", "ticket_capacity_configs", "event_capacity_configs", "country_configs")


def _rows(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    table = TenantTable(spark, path).read()
    return spark.createDataFrame([], like.schema) if table is None else table


def _checked(i: Inputs, root: str) -> DataFrame:
    """The stored versions with their ``reason``.  Tables of earlier releases lack it and hold admitted versions only."""
    versions = _rows(i.spark, f"{root}/{VERSIONS}", ingest.checked_versions(i.feed, i.settings, i.rules))
    return versions if "reason" in versions.columns else versions.withColumn("reason", F.lit(None).cast("string"))


class StoredInputs(Inputs):
    """Inputs whose tickets come from the tables that a refresh stored under ``root``, not from the feed."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        super().__init__(spark, folder)
        fresh = Inputs(spark, folder)  # for the columns of a table without rows
        self.admitted = ingest.admitted_versions(fresh.feed, fresh.settings, fresh.rules, checked=_checked(fresh, root))
        self.tickets = _rows(spark, f"{root}/tickets", fresh.tickets)


def _loads(i: Inputs, checked: DataFrame) -> dict[str, DataFrame]:
    return {
        "tickets": ingest.ticket_table(ingest.admitted_versions(i.feed, i.settings, i.rules, checked=checked)),
        "ticket_rejects": ingest.ticket_rejects(i.feed, i.settings, i.rules, checked=checked),
        "events": i.events,
        "ticket_under_shops": i.shops,
        "ticket_volumes": i.allocations,
        "coupon_series": i.series,
        "coupons": i.coupons,
        "ticket_capacity_configs": i.capacity,
        "event_capacity_configs": event_settings_pivot(i.settings),
        "country_configs": i.countries.withColumn("region_schema", F.lit("shared")),
    }


def _summaries(i: Inputs) -> dict[str, DataFrame]:
    return {
        "ticket_summary": i.summary,
        "ticket_under_shop_summary": shops.shop_summary(i.tickets, i.shops, i.allocations, i.catalog, i.rules),
        "ticket_addon_summary": sales.addon_summary(i.tickets),
        "ticket_age_groups": i.age_groups,
        "coupon_usage_summary": coupons.coupon_series_summary(i.series, i.coupons),
    }


def refresh(spark: SparkSession, folder: str, root: str, as_of: str, read_feed: bool = True,
            keep_history: bool = False) -> None:
    """Store the clean tables and summaries of ``folder`` under ``root``.

    With ``read_feed`` off, only the summaries are built, from the stored
    tickets.  ``keep_history`` adds the category totals to the snapshot history
    instead of replacing them.  A table keeps its contents if its write fails,
    and a tenant without rows in this run has none afterwards.
    """
    def store(name: str, table: DataFrame) -> None:
        TenantTable(spark, f"{root}/{name}").replace_all(table)

    if read_feed:
        raw = Inputs(spark, folder)
        store(VERSIONS, ingest.checked_versions(raw.feed, raw.settings, raw.rules))
        for name, table in _loads(raw, _checked(raw, root)).items():
            store(name, table)
    i = StoredInputs(spark, folder, root)
    for name, table in _summaries(i).items():
        store(name, table)
    totals = sales.category_rollup(_rows(spark, f"{root}/ticket_summary", i.summary), i.events, as_of, i.rules)
    store("summary_report", totals)
    if keep_history:
        append_snapshot(totals, f"{root}/summary_history", as_of.replace(":", "").replace(" ", "T"))


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored table per tenant; shared tables have an empty tenant."""
    counts = []
    for name in TABLES:
        table = TenantTable(spark, f"{root}/{name}").read()
        if table is not None:
            tenant = F.lit("") if name in SHARED else F.col("region_schema").cast("string")
            counts.append(table.groupBy(tenant.alias("region_schema")).agg(F.count("*").alias("row_count")).select(
                "region_schema", F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.union, counts)


def full_refresh(spark: SparkSession, folder: str, as_of: str = "2024-05-01 00:00:00") -> DataFrame:
    """Load every tenant into new tables in the session's shared folder, and count what each table holds."""
    root = scratch_dir(spark, "tables")
    refresh(spark, folder, root, as_of)
    return stored_counts(spark, root)
