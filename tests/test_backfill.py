"""The rebuilt history against category totals of the feed as it stood on single days."""

import os

from pyspark.sql import functions as F

from ticketlens.operators import sales
from ticketlens.plans import reports
from ticketlens.plans.inputs import Inputs


def test_history_equals_totals_of_the_feed_up_to_each_day(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {}
    for r in reports.snapshot_backfill(spark, folder).collect():
        found.setdefault(r.snapshot_date, {})[r.region_schema, r.ticket_group] = r.total_count
    feed = Inputs(spark, folder).feed
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    assert set(found) <= set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        then = Inputs(spark, folder)
        then.feed = feed.where(F.to_date("received_at") <= F.lit(day))
        totals = sales.category_rollup(then.summary, then.events, "2024-05-01 00:00:00").collect()
        assert found.get(day, {}) == {(r.region_schema, r.ticket_group): r.total_count for r in totals if r.total_count}
