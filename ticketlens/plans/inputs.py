"""Lazy access to the raw tables of a folder and the clean tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import coupons, dimensions, events, ingest, sales, teams
from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.sources.settings import tenant_flags
from ticketlens.sources.tables import read_table


class Inputs:
    """Raw tables of ``folder`` and the clean tables every report shares.

    Every property is a lazy DataFrame; nothing is computed until a report is
    collected or written.  ``answers`` names the answers of the registration
    form that a report needs, and so keeps the rest of it out of the shuffle;
    ``fields`` does the same for the other raw fields of a ticket.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                 as_of: str = "2024-05-01", answers: tuple[str, ...] | None = None,
                 fields: tuple[str, ...] | None = None):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.as_of = as_of
        self.answers = answers
        self.fields = fields

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # raw inputs
    @cached_property
    def feed(self) -> DataFrame:
        return self.raw("ticket_feed")

    @cached_property
    def settings(self) -> DataFrame:
        return self.raw("event_settings")

    @cached_property
    def event_feed(self) -> DataFrame:
        return self.raw("event_feed")

    # clean tables
    @cached_property
    def flags(self) -> DataFrame:
        return tenant_flags(self.settings)

    @cached_property
    def admitted(self) -> DataFrame:
        if self.answers == ():
            return ingest.admitted_versions(self.feed, self.settings, self.rules, form=False).withColumn(
                "extraFields", F.lit(None).cast("map<string,string>"))
        return ingest.admitted_versions(self.feed, self.settings, self.rules, answers=self.answers, fields=self.fields)

    @cached_property
    def tickets(self) -> DataFrame:
        return ingest.ticket_load(self.feed, self.settings, self.rules)

    @cached_property
    def profile(self) -> DataFrame:
        return ingest.ticket_profile(self.admitted, self.as_of, self.rules)

    @cached_property
    def events(self) -> DataFrame:
        return events.event_load(self.event_feed, self.settings)

    @cached_property
    def catalog(self) -> DataFrame:
        return events.ticket_type_catalog(self.event_feed, self.settings, self.rules)

    @cached_property
    def shops(self) -> DataFrame:
        return events.partner_shop_load(self.event_feed, self.settings, self.rules)

    @cached_property
    def allocations(self) -> DataFrame:
        return events.shop_allocation_load(self.event_feed, self.settings, self.rules)

    @cached_property
    def summary(self) -> DataFrame:
        return sales.ticket_summary(self.tickets, self.catalog, self.events, self.rules)

    @cached_property
    def capacity(self) -> DataFrame:
        return dimensions.capacity_dimension(self.raw("capacity_settings"))

    @cached_property
    def countries(self) -> DataFrame:
        return dimensions.country_dimension(self.raw("country_codes"), self.raw("country_tree"))

    @cached_property
    def enriched(self) -> DataFrame:
        return ingest.enriched_tickets(self.admitted, self.as_of, self.rules)

    @cached_property
    def athletes(self) -> DataFrame:
        return teams.athlete_rows(self.enriched, self.catalog, self.rules)

    @cached_property
    def entries(self) -> DataFrame:
        return teams.team_entries(self.athletes)

    @cached_property
    def age_groups(self) -> DataFrame:
        return teams.age_group_counts(self.entries, self.rules)

    @cached_property
    def series(self) -> DataFrame:
        return coupons.coupon_series_load(self.raw("coupon_series_feed"))

    @cached_property
    def tracked(self) -> DataFrame:
        return coupons.tracked_code_load(self.raw("distributed_codes"))

    @cached_property
    def coupon_verdicts(self) -> DataFrame:
        return coupons.coupon_verdicts(self.raw("coupon_feed"), self.series, self.tracked)

    @cached_property
    def coupons(self) -> DataFrame:
        return coupons.kept_coupons(self.coupon_verdicts)
