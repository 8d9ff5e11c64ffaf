import datetime as dt
import re


from ticketlens.operators import ingest
from tests.builders import feed, settings


def test_latest_version_wins_and_repeats_count_once(spark):
    rows = feed(spark, [
        {"_id": "a", "status": "DETAILSREQUIRED", "updatedAt": "2024-02-01T00:00:00Z"},
        {"_id": "a", "status": "VALID", "updatedAt": "2024-02-01T09:00:00+08:00",
         "received_at": dt.datetime(2024, 2, 2)},
        {"_id": "a", "status": "VALID", "updatedAt": "2024-02-01T09:00:00+08:00",
         "received_at": dt.datetime(2024, 2, 2)},
        {"_id": "b", "status": "VALID", "updatedAt": "2024-03-01T00:00:00Z"},
        # a cancellation, then an older valid version arriving late
        {"_id": "b", "status": "CANCELLED", "updatedAt": "2024-03-05T00:00:00Z"},
        {"_id": "b", "status": "VALID", "updatedAt": "2024-03-02T00:00:00Z", "received_at": dt.datetime(2024, 4, 1)},
        # an unparseable time is the oldest version
        {"_id": "c", "status": "VALID", "updatedAt": "not a date", "received_at": dt.datetime(2024, 5, 1)},
        {"_id": "c", "status": "DETAILSREQUIRED", "updatedAt": "2024-01-01T00:00:00Z"},
    ])
    latest = {r["_id"]: r["status"] for r in ingest.latest_versions(rows).collect()}
    assert latest == {"a": "VALID", "b": "CANCELLED", "c": "DETAILSREQUIRED"}
    tickets = ingest.ticket_load(rows, settings(spark))
    assert sorted(r["id"] for r in tickets.collect()) == ["a", "c"]


def test_rejects_reasons_and_conservation(spark):
    rows = feed(spark, [
        {"_id": "ok"},
        {"_id": " ", "ticketName": "x"},
        {"_id": None, "barcode": "n1"},
        {"_id": None, "barcode": "n2"},
        {"_id": None, "barcode": "n2"},
        {"_id": "other", "eventId": "ev2"},
        {"_id": "noname", "ticketName": "  "},
        {"_id": "cancel", "status": "CANCELLED"},
        {"_id": "lost", "region_schema": "sg"},
    ])
    s = settings(spark)
    rejects = {(r["id"], r["reason"]) for r in ingest.ticket_rejects(rows, s).collect()}
    assert rejects == {(" ", "missing_id"), (None, "missing_id"), ("other", "other_event"),
                       ("noname", "no_name"), ("cancel", "status"), ("lost", "other_event")}
    n_rejects = ingest.ticket_rejects(rows, s).count()
    assert n_rejects == 7
    assert ingest.ticket_load(rows, s).count() == 1


def test_tickets_and_rejects_can_share_their_checked_versions(spark):
    rows = feed(spark, [{"_id": "ok"}, {"_id": "ok"}, {"_id": "ok", "extraFields": {"gender": "x"}}, {"_id": ""}, {"_id": "cancel", "status": "CANCELLED"},
                        {"_id": "late", "status": None}, {"_id": None}, {"_id": None}, {"_id": None, "extraFields": {"gender": "x"}},
                        {"_id": "a", "region_schema": None}, {"_id": "other", "eventId": None}])
    s = settings(spark)
    checked = ingest.checked_versions(rows, s)
    for made in (ingest.admitted_versions, ingest.ticket_rejects):
        alone, shared = made(rows, s), made(rows.limit(0), s, checked=checked)
        assert alone.columns == shared.columns
        assert sorted(alone.collect(), key=str) == sorted(shared.collect(), key=str) != []


def test_ticket_columns(spark):
    rows = feed(spark, [
        {"_id": "s1", "underShopId": "shop", "addOns": [(" ", "p"), (" Shirt ", "q")], "personalized": None},
        {"_id": "s2", "underShopId": "shop", "ticketName": "Spectator | Friday"},
        {"_id": "s3", "underShopId": " "},
    ])
    t = {r["id"]: r for r in ingest.ticket_load(rows, settings(spark)).collect()}
    assert t["s1"]["is_under_shop"] and t["s1"]["under_shop_id"] == "shop" and t["s1"]["addons"] == "Shirt"
    assert t["s1"]["personalized"] is False and t["s1"]["expired"] is False
    assert not t["s2"]["is_under_shop"] and t["s2"]["under_shop_id"] is None
    assert not t["s3"]["is_under_shop"]


def test_rerun_changes_nothing(spark):
    rows = feed(spark, [{"_id": str(i), "status": ["VALID", "CANCELLED"][i % 2]} for i in range(20)])
    s = settings(spark)
    once = sorted(ingest.ticket_load(rows, s).collect())
    twice = sorted(ingest.ticket_load(rows.unionByName(rows), s).collect())
    assert once == twice


def test_ingest_stats_subtotals(spark):
    rows = feed(spark, [{"_id": "a", "page_no": 1}, {"_id": "a", "page_no": 1}, {"_id": None, "page_no": 2},
                        {"_id": "c", "page_no": 2, "status": "CANCELLED"}])
    got = {(r["page_no"], r["processed"], r["failed"], r["ok"])
           for r in ingest.ingest_stats(rows, settings(spark)).collect()}
    assert got == {(1, 2, 0, 2), (2, 2, 2, 0), (None, 4, 2, 2)}


def test_profile_answers(spark):
    # made-up registration form answers
    form = {"gender": "Female 女性", "birth_date": "1990-5-2", "returning_athlete": "Yes,",
            "returning_athlete_city": "no", "race_training_clubs": "I'm a member of another territory's club",
            "race_training_club_other_territory_name": "Iron-Gym #1", "region_training": "NL"}
    rows = feed(spark, [{"_id": "p", "extraFields": form}])
    p = ingest.ticket_profile(ingest.admitted_versions(rows, settings(spark)), "2024-05-01").collect()[0]
    assert (p["gender"], p["age"], p["is_returning_athlete"], p["is_returning_athlete_to_city"]) == \
        ("Female", 33, None, False)
    assert (p["gym_affiliate"], p["gym_affiliate_location"]) == ("IronGym 1", "NL")
    status = ingest.gym_affiliation(ingest.admitted_versions(rows, settings(spark))).select("status").first()[0]
    assert status == "MEMBER_OTHER"


def test_rows_that_are_grouped_hold_each_field_once(spark, capsys):
    for form, answers in ((True, None), (True, ("gender",)), (False, None)):
        ingest.latest_versions(feed(spark, [{"_id": "a"}]), form, answers).explain("extended")
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        grouping, grouped = plan.split("Aggregate [")[1].split("\n", 1)
        assert "struct(u, " in grouping and "struct(u, " not in grouped


def test_versions_are_dealt_out_by_ticket_before_a_task_sorts_them(spark, capsys):
    for form in (True, False):
        ingest.latest_versions(feed(spark, [{"_id": "a"}]), form).explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange hashpartitioning") == 1 and "Sort [" not in plan.split("Exchange hashpartitioning")[1]


def test_fields_that_are_not_needed_stay_behind(spark, capsys):
    at = {"updatedAt": "2024-02-01T00:00:00Z"}
    rows = feed(spark, [{"_id": "a", "extraFields": {"gender": g}, **at, **more} for g, more in (
        ("x", {}), ("y", {"addOns": [("Shirt", "q")]}), ("z", {"addOns": [("Shirt", "q")], "expired": None}))]
        + [{"_id": "b", "extraFields": None}, {"_id": "b", "extraFields": {}}, {"_id": ""}, {"_id": None}, {"_id": None, "barcode": "n"}, {"_id": None}])
    some = ingest.latest_versions(rows, fields=("status",))
    assert some.columns == [c for c in rows.columns if c in ("region_schema", "_id", "extraFields", "status")]
    some.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(shuffled) == 1 and "extraFields#" in shuffled[0]
    assert not re.search("addOns#|categoryName#|updatedAt#|personalized#", shuffled[0])
    assert sorted(some.collect(), key=str) == sorted(ingest.latest_versions(rows).select(*some.columns).collect(), key=str)


def test_hashes_of_fields_that_come_along_are_not_shuffled(spark, capsys):
    for form, answers, hashes in ((True, None, 0), (False, None, 0), (True, ("gender",), 1)):
        ingest.latest_versions(feed(spark, [{"_id": "a"}]), form, answers).explain("extended")
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        assert plan.split("RepartitionByExpression")[1].count("xxhash64(") == hashes
