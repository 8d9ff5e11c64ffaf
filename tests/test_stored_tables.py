"""Stored tables, ranks and joins over rows that are made up for the tests."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketlens.functions.text import iso_utc
from ticketlens.operators import events, ingest
from ticketlens.operators.components import connected_components
from ticketlens.operators.contacts import contact_groups
from ticketlens.operators.demographics import gym_details
from ticketlens.operators.ranking import rank_within
from ticketlens.plans import reports, stored
from ticketlens.plans.inputs import Inputs
from ticketlens.sources.store import TenantTable, scratch_dir


def test_ranks_of_more_rows_than_a_range_sample_holds(spark):
    df = (spark.range(0, 400_000, 1, 7).withColumn("g", F.when(F.col("id") % 3 > 0, "hot").otherwise("cold"))
          .withColumn("v", F.pmod(F.xxhash64("id"), F.lit(1000))).withColumn("payload", F.concat(F.lit("p"), "id")))
    order = [F.desc("v"), F.asc("id")]
    got = rank_within(df, ["g"], order, num_partitions=9)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.join(want, "id").where((F.col("rank") == F.col("want"))).count() == 400_000 == got.count()


def test_a_table_can_be_written_after_a_write_that_died(spark):
    table = TenantTable(spark, scratch_dir(spark, "retry"))
    rows = spark.createDataFrame([("hk", 1, "e1"), ("hk", 2, None), ("sg", 3, "e1")], "region_schema string, id int, event string")
    table.replace_tenants(rows)
    broken = rows.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken, [("hk",)])
    assert table.read().count() == 3
    table.replace_rows(spark.createDataFrame([("hk", 9, "e1")], rows.schema), "hk", F.col("event") == "e1")
    assert sorted(r.id for r in table.read().collect()) == [2, 3, 9]  # the row without an event stays


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2024-10-27T00:30:00Z",), ("2024-10-27T01:30:00.25Z",), ("1969-12-31T23:00:00+08:00",),
                                ("no date",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = [str(r[0]) for r in df.select(iso_utc("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-10-27 00:30:00", "2024-10-27 01:30:00.250000", "1969-12-31 15:00:00", "None"]


def test_gym_location_codes_are_shown_as_names(spark):
    rows = spark.createDataFrame([("hk", "yes", "G", "SG", "HK"), ("hk", "yes", "G", None, "HK"), ("hk", "yes", "G", "Kowloon", "HK"),
                                  ("hk", "yes", None, None, None)],
                                 "region_schema string, is_gym_affiliate string, gym_affiliate string, "
                                 "gym_affiliate_location string, country string")
    countries = spark.createDataFrame([("HK", "Hong Kong"), ("SG", "Singapore")], "code string, country string")
    assert sorted(r.location for r in gym_details(rows, countries).collect()) == [
        "Hong Kong", "Kowloon", "Not Specified", "Singapore"]


def test_tickets_of_unknown_and_null_types_have_the_empty_name(spark):
    tickets = spark.createDataFrame([(1, "hk", "e", "a"), (2, "hk", "e", None), (3, "hk", "e", "z")],
                                    "id int, region_schema string, event_id string, ticket_type_id string")
    catalog = spark.createDataFrame([("hk", "e", "a", "RACE DOUBLES MEN | Sunday")],
                                    "region_schema string, event_id string, ticket_type_id string, ticket_name string")
    found = {r.id: (r.ticket_name, r.ticket_category) for r in events.with_type(tickets, catalog).collect()}
    assert found[1] == ("RACE DOUBLES MEN | Sunday", "double") and found[2] == found[3] and found[2][0] == ""


def test_versions_that_differ_only_in_an_answer_have_one_winner(spark, small):
    feed = spark.read.parquet(f"{small}/ticket_feed.parquet").where("_id IS NOT NULL AND extraFields IS NOT NULL").limit(1)
    other = feed.withColumn("extraFields", F.transform_values("extraFields", lambda k, v: F.concat_ws("", v, F.lit("!"))))
    winners = {str(sorted(ingest.latest_versions(rows).first().extraFields.items()))
               for rows in (feed.union(other), other.union(feed))}
    assert len(winners) == 1


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 300)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 300)}


def test_contacts_link_over_several_steps(spark):
    rows = [("hk", "1", "c1", {"email": " A@x.org"}), ("sg", "2", " ", {"email": "a@X.org ", "phone": "+65 123-4567"}),
            ("au", "3", None, {"phone": "651234567"}), ("au", "4", "c9", {"email": "none", "phone": "123"}), ("au", "5", None, None)]
    df = spark.createDataFrame(rows, "region_schema string, _id string, customerId string, extraFields map<string,string>")
    found = {r.id: (r.group_id, r.group_size) for r in contact_groups(df).collect()}
    assert found == {"1": ("au_3", 3), "2": ("au_3", 3), "3": ("au_3", 3), "4": ("au_4", 1), "5": ("au_5", 1)}


def test_tickets_of_a_frequent_contact_are_not_brought_together(spark, capsys):
    rows = [("hk", f"{k:02d}", "c1" if k < 20 else f"c{k // 2}", None) for k in range(30)]
    df = spark.createDataFrame(rows, "region_schema string, _id string, customerId string, extraFields map<string,string>")
    groups = contact_groups(df, many=5)
    assert {r.id: (r.group_id, r.group_size) for r in groups.collect()} == {
        f"{k:02d}": ("hk_00", 20) if k < 20 else (f"hk_{k // 2 * 2:02d}", 2) for k in range(30)}
    groups.explain("extended")
    assert "group_size#" in (plan := capsys.readouterr().out) and "strategy=broadcast" in plan


def test_a_refresh_empties_a_tenant_whose_tickets_were_cancelled(spark, small, tmp_path):
    for table in Path(small).iterdir():
        if table.name != "ticket_feed.parquet":
            (tmp_path / table.name).symlink_to(table)
    feed = spark.read.parquet(f"{small}/ticket_feed.parquet")
    cancelled = feed.withColumn("status", F.when(F.col("region_schema") == "sg", F.lit("CANCELLED")).otherwise(F.col("status")))
    cancelled.write.parquet(f"{tmp_path}/ticket_feed.parquet")
    root, as_of = scratch_dir(spark, "emptied"), "2024-05-01 00:00:00"
    stored.refresh(spark, small, root, as_of)
    stored.refresh(spark, str(tmp_path), root, as_of)
    tables = {r.table_name for r in stored.stored_counts(spark, root).where("region_schema = 'sg'").collect()}
    assert not tables & {"tickets", "ticket_summary", "ticket_addon_summary", "ticket_age_groups", "ticket_under_shop_summary"}
    assert {"ticket_rejects", "events", "coupons"} <= tables


def test_a_refresh_stores_what_the_reports_return(spark, small):
    root, as_of = scratch_dir(spark, "refresh-test"), "2024-05-01 00:00:00"
    stored.refresh(spark, small, root, as_of)
    counts = {(r.region_schema, r.table_name): r.row_count for r in stored.stored_counts(spark, root).collect()}
    for name, report in {"tickets": reports.ticket_load, "ticket_rejects": reports.ticket_rejects, "ticket_summary": reports.ticket_summary_build,
                         "ticket_capacity_configs": reports.capacity_dimension, "coupons": reports.coupon_load,
                         "summary_report": reports.category_rollup, "ticket_age_groups": reports.age_group_counts}.items():
        want = {(r.region_schema, name): r["count"] for r in report(spark, small).groupBy("region_schema").count().collect()}
        assert {k: n for k, n in counts.items() if k[1] == name} == want
    tickets = stored.StoredInputs(spark, small, root).summary.agg(F.sum("total_count")).first()[0]
    assert tickets == sum(n for (_, name), n in counts.items() if name == "tickets")
    stored.refresh(spark, small, root, as_of, read_feed=False)
    assert {(r.region_schema, r.table_name): r.row_count for r in stored.stored_counts(spark, root).collect()} == counts


def test_a_refresh_reads_the_feed_and_its_summary_once(spark, small, monkeypatch):
    read, write = {}, TenantTable.replace_all

    def replace_all(table, df):
        read[table.root.rsplit("/", 1)[1]] = " ".join(df.inputFiles())
        return write(table, df)

    monkeypatch.setattr(TenantTable, "replace_all", replace_all)
    stored.refresh(spark, small, scratch_dir(spark, "read-once"), "2024-05-01 00:00:00")
    assert [name for name, files in read.items() if "ticket_feed" in files] == [stored.VERSIONS]
    assert "/ticket_summary/" in read["summary_report"] and "/tickets/" not in read["summary_report"]


def test_versions_stored_without_a_reason_are_admitted(spark, small):
    root, i = scratch_dir(spark, "earlier"), Inputs(spark, small)
    TenantTable(spark, f"{root}/{stored.VERSIONS}").replace_all(i.admitted)
    assert stored.StoredInputs(spark, small, root).admitted.count() == i.tickets.count()
