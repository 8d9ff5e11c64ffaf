"""Orders that aren't ready, ticket histories and form profiles; all values are made up for the tests."""

import datetime as dt

from ticketlens.operators import custom, events as event_ops, ingest, orders, teams, versions
from tests.builders import events, feed, settings

TYPES = [("pair", "RACE DOUBLES MEN | Saturday"), ("pair2", "RACE DOUBLES MEN ATHLETE 2 | Saturday"), ("team", "RACE MENS RELAY | Sunday"),
         ("team2", "RACE MENS RELAY TEAM MEMBER | Sunday"), ("one", "RACE MEN | Sunday"), ("see", "SPECTATOR | Sunday")]


def athletes(spark, rows):
    """Athletes of (id, order, type) with optional birth date, e-mail address and status."""
    tickets = []
    for ident, order, kind, *rest in rows:
        birth, email, status = (*rest, *["1990-01-01", None, "VALID"][len(rest):])
        tickets.append({"_id": ident, "transactionId": order, "ticketTypeId": kind, "ticketName": dict(TYPES)[kind], "status": status,
                        "extraFields": {"birth_date": birth, "email": email}})
    cfg = settings(spark)
    catalog = event_ops.ticket_type_catalog(events(spark, TYPES), cfg)
    return teams.athlete_rows(ingest.enriched_tickets(ingest.admitted_versions(feed(spark, tickets), cfg)), catalog)


def test_orders_name_what_is_missing(spark):
    rows = athletes(spark, [
        ("a1", "ready", "pair"), ("a2", "ready", "pair2"), ("a3", "ready", "one"),
        ("b1", "lone", "pair", "1990-01-01", " B@x.example "), ("b2", "lone", "pair", "2024-05-01", "a@x.example"),
        ("b3", "lone", "one", None, "b@x.example"),
        ("c1", "team", "team"), *[(f"c{k}", "team", "team2") for k in range(2, 7)],
        ("d1", "short", "team", "1990-01-01", "no address", "DETAILSREQUIRED"), ("d2", "short", "team2"), ("d3", "short", "pair2"),
        ("e1", " ", "one"), ("e2", None, "pair2"), ("f1", "show", "see", None, None, "DETAILSREQUIRED")])
    found = {r.transaction_id: tuple(r)[2:] for r in orders.incomplete_orders(rows).collect()}
    assert found == {"lone": (3, 2, 0, 2, 0, ["a@x.example", "b@x.example"]), "team": (6, 0, 2, 0, 0, []), "short": (3, 2, 1, 0, 1, [])}
    assert sorted(r.id for r in orders.athletes_without_order(rows).collect()) == ["e1", "e2"]


def test_late_and_repeated_versions_take_their_place_in_the_history(spark):
    def version(updated, status="VALID", kind="one", hour=0, ident="t"):
        return {"_id": ident, "updatedAt": updated, "status": status, "ticketTypeId": kind, "received_at": dt.datetime(2024, 3, 1, hour)}

    rows = [version("2024-01-03T00:00:00Z", "CANCELLED"), version("2024-01-01T08:00:00+08:00"), version("2024-01-01T12:00:00Z"),
            version("2024-01-02T00:00:00Z", kind=None, hour=5), version("2024-01-02T00:00:00Z", kind="old", hour=4),
            version("2024-01-02T06:00:00Z", kind=None), version("2024-01-04T00:00:00Z", "A"), version("2024-01-04T00:00:00Z", "B"),
            version("soon"), version(None), version("2024-01-01T00:00:00Z", ident=" "), version("soon", ident=None)]
    got = [tuple(r)[2:] for r in versions.ticket_history(feed(spark, rows + rows)).orderBy("period").collect()]
    days = [dt.datetime(2024, 1, k) for k in range(1, 5)] + [None]
    assert got == [(1, "VALID", "one", *days[0:2]), (2, "VALID", None, *days[1:3]), (3, "CANCELLED", "one", *days[2:4]),
                   (4, "B", "one", *days[3:5])]
    aside = sorted((r.reason, r.id or "", r.versions) for r in versions.undated_versions(feed(spark, rows + rows)).collect())
    assert aside == [("missing_id", "", 2), ("missing_id", " ", 2), ("unreadable_time", "t", 2), ("unreadable_time", "t", 2)]
    assert versions.ticket_history(feed(spark, [])).count() == 0


def test_form_profile_lists_questions_and_columns_that_no_form_answers(spark):
    forms = [("hk", "1", {"club": " A ", "size": "M"}), ("hk", "2", {"club": "B"}), ("hk", "3", {"club": "a", "size": " "}), ("hk", "4", None),
             ("hk", "5", {}), ("sg", "6", None)]
    admitted = spark.createDataFrame(forms, "region_schema string, _id string, extraFields map<string,string>")
    mapping = spark.createDataFrame([("hk", "gym", "club"), ("hk", "gone", "old"), ("hk", "alsogym", "club"), ("hk", "empty", None),
                                     ("sg", "gym", "club"), ("jp", "gym", "club")], "region_schema string, column string, form_key string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in custom.form_profile(admitted, mapping).collect()}
    assert found == {("hk", "club"): (5, 3, 3, "A", 1, ["alsogym", "gym"]), ("hk", "size"): (5, 1, 1, "M", 1, []),
                     ("hk", "old"): (5, 0, 0, None, 0, ["gone"]), ("sg", "club"): (1, 0, 0, None, 0, ["gym"])}
