import datetime as dt

from pyspark.sql import functions as F

from ticketlens.operators import audits, coupons, demographics, history, sales, teams
from ticketlens.sources.settings import tenant_flags
from tests.builders import settings


def test_nationality_top_k_tail(spark):
    enriched = spark.createDataFrame(
        [("hk", "ev1", "t", f"C{i:02d}", "X") for i in range(12)] + [("hk", "ev1", "t", None, "X")] * 5
        + [("hk", "ev1", "t", "HK", None)] * 3 + [("hk", "ev1", "t", c, None) for c in ("JP", "jp", "Japan")]
        + [("hk", "ev1", None, "JP", "JP"), ("hk", "ev1", "t", None, None), ("hk", "ev1", "towel", "JP", "JP"), ("sg", "ev1", "towel", "SG", None)],
        "region_schema string, event_id string, ticket_type_id string, country string, nationality string")
    catalog = spark.createDataFrame([("hk", "ev1", "t", "RACE MEN | Saturday"), ("hk", "ev1", "towel", "Sportograf photos"), ("sg", "ev1", "towel", "Sportograf photos")],
                                    "region_schema string, event_id string, ticket_type_id string, "
                                    "ticket_name string")
    countries = spark.createDataFrame([("HK", "Hong Kong"), ("JP", "Japan")], "code string, country string")
    got = demographics.nationality_top_k(enriched, catalog, countries, tenant_flags(settings(spark)))
    found = sorted(tuple(r) for r in got.collect())
    rows = [r[2:] for r in found if r[:2] == ("hk", "athletes")]
    assert rows[:2] == [(0, "Hong Kong", 3), (1, "Japan", 3)]
    assert [r[1] for r in rows[2:11]] == [f"C{i:02d}" for i in range(9)]
    assert rows[-1] == (11, "Other Countries", 8)
    assert [r for r in found if r[:2] != ("hk", "athletes")] == [
        (t, a, 11, "Other Countries", 0) for t, a in (("hk", "spectators"), ("sg", "athletes"), ("sg", "spectators"))]
    share = demographics.locality_share(enriched, catalog, tenant_flags(settings(spark))).collect()
    assert [tuple(r) for r in share] == [("hk", "athletes", 3, 20, 13, 87)]


def test_growth_and_projection(spark):
    t0 = dt.datetime(2024, 4, 1, 10, 0)
    snaps = spark.createDataFrame(
        [("hk", "All_singles", v, t0 + dt.timedelta(minutes=i), [], []) for i, v in enumerate([100, 110, 121])],
        "region_schema string, ticket_group string, total_count bigint, created_at timestamp_ntz, "
        "ticket_type_ids array<string>, ticket_names array<string>")
    g = history.sales_growth(snaps, minutes=10).collect()[0]
    assert (g["change"], round(g["percent"], 6)) == (21, 21.0)
    p = {r["minute"]: r["value"] for r in history.sales_projection(snaps, minutes=10).collect()}
    assert round(p[1], 6) == 133.1
    two = snaps.where(F.col("total_count") < 121).withColumn(
        "created_at", F.when(F.col("total_count") == 110, F.lit(t0 + dt.timedelta(minutes=15)))
        .otherwise(F.col("created_at")))
    p2 = {r["minute"]: r["value"] for r in history.sales_projection(two, minutes=60).collect()}
    assert round(p2[1], 6) == 121.0


def test_capacity_fill_text_and_percent(spark):
    summary = spark.createDataFrame(
        [("hk", "ev1", "a", "RACE MEN | Saturday", "single", "saturday", 50),
         ("hk", "ev1", "b", "RACE PRO MEN | Saturday", "single", "saturday", 50),
         ("hk", "ev1", "c", "RACE PRO WOMEN | Saturday", "single", "saturday", 50)],
        "region_schema string, event_id string, ticket_type_id string, ticket_name string, "
        "ticket_category string, ticket_event_day string, total_count bigint")
    capacity = spark.createDataFrame(
        [("hk", "RACE MEN with Adaptive", "ALL", 200, 1), ("hk", "RACE PRO MEN", "ALL", 0, 2)],
        "region_schema string, ticket_group string, event_day string, capacity int, sort_order int")
    got = {r["category"]: (r["formatted_total"], r["percentage_total"])
           for r in sales.capacity_fill(summary, capacity).collect()}
    assert got["RACE MEN with Adaptive"][0] == "50 / 200" and float(got["RACE MEN with Adaptive"][1]) == 25.0
    assert got["RACE PRO MEN"] == ("50 / 0", None)
    assert got["RACE PRO WOMEN"] == ("50", None)


SUMMARY = ("region_schema string, event_id string, ticket_type_id string, ticket_name string, ticket_category string, "
           "ticket_event_day string, total_count bigint")


def test_capacity_by_day_names_groups_and_passes(spark):
    summary = spark.createDataFrame(
        [("hk", "ev1", "a", "Spectator 2 Days and 3 Days", "spectator", "saturday", 20), ("hk", "ev1", "b", "Spectator 2 DAYS", "spectator", "friday", 7),
         ("hk", "ev1", "c", "RACE MEN Spectator 2 days | Saturday", "spectator", "saturday", 5), ("hk", "ev1", "d", "Towel", "extra", "sunday", 9)], SUMMARY)
    capacity = spark.createDataFrame([("hk", "SPECTATOR | 3 DAYS", "MULTI_DAY", 80), ("hk", "SPECTATOR | 2 DAYS", "MULTI_DAY", 0)],
                                     "region_schema string, ticket_group string, event_day string, capacity int")
    got = sales.capacity_fill_by_day(summary, capacity, tenant_flags(settings(spark)))
    assert sorted((r.category, r.event_day, r.capacity, r.formatted_total) for r in got.collect()) == [
        ("RACE MEN with Adaptive | SATURDAY", "SATURDAY", 0, "5"), ("SPECTATOR | 2 DAYS | MULTI_DAY", "MULTI_DAY", 0, "7 / 0"),
        ("SPECTATOR | 3 DAYS | MULTI_DAY", "MULTI_DAY", 80, "20 / 80")]


def test_category_rollup_lists_all_athlete_types(spark):
    summary = spark.createDataFrame(
        [("hk", "ev1", "b", "B", "single", "friday", 2), ("hk", "ev1", None, "N", "double", "friday", 3), ("hk", "ev1", "a", "A", "double", "friday", 4),
         ("hk", "ev1", "x", "X", "extra", "friday", 50), ("my", "ev9", "x", "X", "extra", "friday", 1)], SUMMARY)
    tenants = spark.createDataFrame([("hk",), ("hk",), ("jp",)], "region_schema string")
    got = {tuple(r[:2]): tuple(r[2:5]) for r in sales.category_rollup(summary, tenants, "2024-05-01 00:00:00").collect()}
    none = (None, None, None)
    assert got == {("hk", "All_singles"): (2, ["b"], ["B"]), ("hk", "All_doubles"): (7, ["a", None], ["A", "N"]),
                   ("hk", "Total_athletes"): (9, ["a", "b", None], ["A", "B", "N"]), ("my", "Total_athletes"): none, ("jp", "Total_athletes"): none}


def test_coupon_usage_sorts_numerically(spark):
    rows = [("hk", f"a{i}", f"c{i}", "Nine", True, 1 if i < 9 else 0, True, True, None, "s") for i in range(100)]
    rows += [("hk", f"b{i}", f"d{i}", "Eighty", True, 1 if i < 8 else 0, True, True, None, "s") for i in range(10)]
    df = spark.createDataFrame(rows, "region_schema string, id string, code string, name string, active boolean, "
                                     "used int, is_used boolean, is_tracked boolean, category string, "
                                     "coupon_series_id string").withColumn("is_used", F.col("used") > 0)
    got = sorted((r["rank"], r["name"], r["usage_text"]) for r in coupons.coupon_usage(df).collect())
    assert got == [(1, "Eighty", "80.00%"), (2, "Nine", "9.00%")]


def test_team_headcount_audit(spark):
    summary = spark.createDataFrame(
        [("hk", "ev1", "r", "RACE MENS RELAY | Friday", "relay", "friday", 2),
         ("hk", "ev1", "rm", "RACE MENS RELAY TEAM MEMBER | Friday", "relay", "friday", 5),
         ("hk", "ev1", "d", "RACE DOUBLES MIXED | Friday", "double", "friday", 1),
         ("hk", "ev1", "dm", "RACE DOUBLES MIXED ATHLETE2 | Friday", "double", "friday", 1)],
        "region_schema string, event_id string, ticket_type_id string, ticket_name string, "
        "ticket_category string, ticket_event_day string, total_count bigint")
    got = {r["ticket_type_id"]: (r["member_count"], r["status"])
           for r in audits.team_headcount_audit(summary).collect()}
    assert got == {"r": (5, "MISMATCH"), "d": (1, "OK")}


def test_mixed_team_and_gender_audits(spark):
    cols = ("region_schema string, id string, transaction_id string, ticket_name string, role string, "
            "gender string, barcode string")
    rows = [("hk", "m", "o", "RACE MIXED RELAY | Friday", "MAIN", "Male", "b1")]
    rows += [("hk", f"x{i}", "o", "RACE MIXED RELAY TEAM MEMBER | Friday", "MEMBER", g, "b")
             for i, g in enumerate(["Male", "Male", "Female"])]
    rows += [("hk", "w", "o2", "RACE WOMEN | Thursday", "MAIN", "Male", "b9")]
    df = spark.createDataFrame(rows, cols)
    mixed = audits.mixed_team_audit(df).collect()
    assert [(r["members"], r["males"], r["females"], r["wrong_members"], r["wrong_ratio"]) for r in mixed] == \
        [(3, 3, 1, False, True)]
    mism = audits.gender_mismatch_audit(df).collect()
    assert [(r["id"], r["day"], r["count"]) for r in mism] == [("w", "THURSDAY", 1)]


def test_underage_rank_and_band_order(spark):
    df = spark.createDataFrame([("hk", f"i{a}", a, "RACE MEN", "single", "B") for a in (18, 16, 17, 15, 40)],
                               "region_schema string, id string, age int, ticket_name string, "
                               "ticket_category string, barcode string")
    got = sorted((r["age_group"], r["rank"], r["age"]) for r in audits.underage_athletes(df).collect())
    assert got == [("17_to_18", 1, 17), ("17_to_18", 2, 18), ("under_16", 1, 15), ("under_16", 2, 16)]
    bands = [r["age_range"] for r in teams.band_table(spark).where(F.col("ticket_category") == "double")
             .orderBy("band_rank").collect()]
    assert bands == ["U29", "30-39", "40-49", "50-59", "60-69", "70+", "Incomplete", "Total"]
