import datetime as dt

from pyspark.sql import functions as F

from ticketlens.operators import repair
from ticketlens.sources.settings import price_tier_violations, write_settings
from ticketlens.sources.store import (
    TenantTable, append_snapshot, keyed_upsert, read_snapshots, scratch_dir,
)


def test_tenant_table_replaces_only_named_tenants(spark):
    t = TenantTable(spark, scratch_dir(spark, "t"))
    df = spark.createDataFrame([("hk", 1), ("hk", 2), ("sg", 3)], "region_schema string, x int")
    t.replace_tenants(df)
    t.replace_tenants(spark.createDataFrame([("hk", 9)], "region_schema string, x int"))
    assert sorted((r["region_schema"], r["x"]) for r in t.read().collect()) == [("hk", 9), ("sg", 3)]
    t.replace_tenants(spark.createDataFrame([], "region_schema string, x int"), ["sg"])
    assert sorted((r["region_schema"], r["x"]) for r in t.read().collect()) == [("hk", 9)]
    t.replace_rows(spark.createDataFrame([("hk", 5)], "region_schema string, x int"), "hk", F.col("x") == 9)
    assert sorted(r["x"] for r in t.read().collect()) == [5]


def test_upsert_moves_updated_at_and_keeps_created_at(spark):
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    first = keyed_upsert(None, a, ["k"], as_of="2024-01-01 00:00:00")
    b = spark.createDataFrame([("k2", 20), ("k3", 3)], "k string, v int")
    second = {r["k"]: r for r in keyed_upsert(first, b, ["k"], as_of="2024-02-01 00:00:00").collect()}
    jan, feb = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    assert (second["k1"]["v"], second["k1"]["created_at"], second["k1"]["updated_at"]) == (1, jan, jan)
    assert (second["k2"]["v"], second["k2"]["created_at"], second["k2"]["updated_at"]) == (20, jan, feb)
    assert (second["k3"]["created_at"], second["k3"]["updated_at"]) == (feb, feb)
    again = keyed_upsert(keyed_upsert(None, a, ["k"]), a, ["k"])
    assert sorted(again.collect()) == sorted(a.collect())


def test_snapshot_append_is_replay_safe(spark):
    root = scratch_dir(spark, "snaps")
    s1 = spark.createDataFrame([("hk", 1)], "region_schema string, n int")
    append_snapshot(s1, root, "0001")
    append_snapshot(s1.withColumn("n", F.lit(2)), root, "0001")
    append_snapshot(s1.withColumn("n", F.lit(3)), root, "0002")
    assert sorted(r["n"] for r in read_snapshots(spark, root).collect()) == [1, 3]
    assert [r["n"] for r in read_snapshots(spark, root, keep_history=False).collect()] == [3]


def test_payload_round_trip_and_validation(spark):
    form = {"gender": None, "marketing_consent": "true", "first_name": "Ana"}
    cand = spark.createDataFrame(
        [("hk", "t1", "RACE WOMEN | Saturday", None, "Female", True, form),
         ("hk", "t2", "RACE MIXED RELAY | Saturday", "Female", None, True, {"gender": "Female"})],
        "region_schema string, id string, ticket_name string, current_gender string, determined_gender string, "
        "needs_update boolean, form map<string,string>")
    payloads = repair.repair_payloads(cand)
    rows = payloads.collect()
    assert len(rows) == 1 and rows[0]["updated_extra_fields"] == {**form, "gender": "Female"}
    path = scratch_dir(spark, "payloads")
    repair.write_payloads(payloads, path)
    back = repair.read_payloads(spark, path).select(*payloads.columns)
    assert sorted(back.collect()) == sorted(rows)
    # a reviewed file with a made-up broken line and a payload without a body
    odd = scratch_dir(spark, "odd")
    spark.createDataFrame([('{"ticket_id": "x"}',), ("{broken",)], "value string").write.text(odd)
    reasons = sorted(r["reason"] for r in repair.payload_validation(repair.read_payloads(spark, odd)).collect())
    assert reasons == ["malformed", "missing_update_data"]


def test_price_tier_guard(spark):
    s = spark.createDataFrame([("EVENT_CONFIGS__th__price_tier", "L5"), ("EVENT_CONFIGS__hk__price_tier", "EB")],
                              "key string, value string")
    assert [tuple(r) for r in price_tier_violations(s).collect()] == [("th", "L5")]
    try:
        write_settings(s, scratch_dir(spark, "settings"))
        raise AssertionError("a bad price tier was written")
    except ValueError:
        pass
