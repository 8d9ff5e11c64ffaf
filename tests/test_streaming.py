"""Streams over feed rows that are made up for the tests."""

import datetime as dt
import re
from types import SimpleNamespace

import pandas as pd
import pytest

from ticketlens.operators import ingest, sales
from ticketlens.operators.events import event_load, ticket_type_catalog
from ticketlens.sources.store import read_snapshots, scratch_dir
from ticketlens.streaming.refresh import _signed_changes, current_tickets, start_snapshot_stream, start_ticket_refresh
from tests.builders import events, feed, settings

BATCHES = [
    [{"_id": "a", "status": "DETAILSREQUIRED"}, {"_id": "b", "updatedAt": "2024-03-01T00:00:00Z", "ticketTypeId": "type2"},
     {"_id": None, "barcode": "x"}, *[{"_id": f"t{k}"} for k in range(200)]],
    [{"_id": "a", "status": "VALID", "updatedAt": "2024-02-02T00:00:00Z", "ticketTypeId": "type2"},
     {"_id": "b", "status": "CANCELLED", "updatedAt": "2024-03-05T00:00:00Z"}],
    # an older valid version of the cancelled ticket arrives late, and two versions differ only in their names
    [{"_id": "b", "status": "VALID", "updatedAt": "2024-03-02T00:00:00Z", "received_at": dt.datetime(2024, 4, 1)}, {"_id": "c"},
     {"_id": "t1", "ticketTypeId": None, "page_no": None}, {"_id": "t2", "ticketTypeId": "type3", "ticketName": "RACE Z"}, {"_id": None, "barcode": "x"}],
]


@pytest.fixture
def run(spark):
    """Land the batches one by one and run a stream over them, which is stopped in between."""
    def run(start):
        source = scratch_dir(spark, "landing")
        for part in (BATCHES[:1], BATCHES[1:]):
            for rows in part:
                feed(spark, rows).coalesce(1).write.parquet(f"{source}/p{BATCHES.index(rows)}")
            start(f"{source}/*").awaitTermination()
    return run


@pytest.mark.parametrize("batches_per_base", [2, 96])
def test_stream_equals_full_reload_after_restart(spark, run, batches_per_base):
    root, s = scratch_dir(spark, "stream"), settings(spark)
    run(lambda source: start_ticket_refresh(spark, source, f"{root}/state", f"{root}/checkpoint", 1, batches_per_base=batches_per_base))
    got = sorted(current_tickets(spark, f"{root}/state", s).collect(), key=str)
    assert got == sorted(ingest.ticket_load(feed(spark, sum(BATCHES, [])), s).collect(), key=str)
    assert {r["id"] for r in got} == {"a", "c", *[f"t{k}" for k in range(200)]}
    second = read_snapshots(spark, f"{root}/state/changes", labels=["0000000001"])
    assert sorted(r["_id"] for r in second.collect()) == ["a", "b"]  # and none of the tickets that did not change


def test_reading_the_ticket_table_shuffles_no_more_than_it_must(spark, capsys):
    root, s = scratch_dir(spark, "one-batch"), settings(spark)
    source, seen = scratch_dir(spark, "landing"), []
    first = [{"_id": "a", "extraFields": {"gender": "x"}}, {"_id": "a"}, {"_id": "a", "region_schema": None}, {"_id": ""}, {"_id": None}, {"_id": None},
             {"_id": "b", "status": "CANCELLED", "updatedAt": "2024-03-05T00:00:00Z"}, {"_id": "b"}]
    for rows, shuffles in ((first, 0), ([{"_id": "c"}, {"_id": "b", "updatedAt": "2024-03-06T00:00:00Z"}], 1)):
        seen += rows
        feed(spark, rows).write.mode("append").parquet(source)
        start_ticket_refresh(spark, source, f"{root}/state", f"{root}/checkpoint").awaitTermination()
        tickets = current_tickets(spark, f"{root}/state", s)
        tickets.explain()
        plan = capsys.readouterr().out
        assert len(re.findall(r"Exchange hashpartitioning\(region_schema#\d+, _id#", plan)) == shuffles
        assert plan.count("FileScan") > 0 and not re.search("FileScan.*extraFields", plan)
        assert sorted(tickets.collect(), key=str) == sorted(ingest.ticket_load(feed(spark, seen), s).collect(), key=str)


def test_totals_of_each_batch_equal_a_new_count(spark, run):
    root, s = scratch_dir(spark, "totals"), settings(spark)
    event_feed = events(spark, [("type1", "RACE MEN | Saturday"), ("type2", "RACE DOUBLES MEN | Sunday")])
    run(lambda source: start_snapshot_stream(spark, source, s, event_feed, root, f"{root}/checkpoint", 1))
    for k in range(3):
        tickets = ingest.ticket_load(feed(spark, sum(BATCHES[:k + 1], [])), s)
        evs = event_load(event_feed, s)
        summary = sales.ticket_summary(tickets, ticket_type_catalog(event_feed, s), evs)
        as_of = "2024-04-01 00:00:00" if k == 2 else "2024-02-01 00:01:00"
        found = read_snapshots(spark, f"{root}/totals", labels=[f"{k:010d}"])
        assert {r.batch_id for r in found.collect()} == {k}
        assert sorted(found.drop("batch_id").collect(), key=str) == sorted(sales.category_rollup(summary, evs, as_of).collect(), key=str)


def test_tickets_are_counted_in_groups():
    state = SimpleNamespace(exists=False)
    state.update = lambda kept: vars(state).update(get=kept, exists=True)
    columns, at = ["_id", "order", "admitted", "eventId", "ticketTypeId", "received_at"], pd.Timestamp("2024-02-01")

    def changes(*rows):
        found = pd.concat(_signed_changes(("hk", 0), iter([pd.DataFrame([(*r, at) for r in rows], columns=columns)]), state))
        return {r.ticket_type_id: r.change for r in found.itertuples() if r.change}

    assert changes(("a", "1", True, "e", "x"), ("b", "1", True, "e", "x"), ("c", "1", False, "e", "x")) == {"x": 2}
    assert changes(("a", "2", True, "e", "y"), ("b", "0", True, "e", "y"), ("c", "1", False, "e", "x")) == {"x": -1, "y": 1}
