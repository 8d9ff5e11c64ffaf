"""Small raw inputs built by the tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from ticketlens.sources.tables import EVENT_FEED, TICKET_FEED

EVENT = "ev1"


def feed(spark, rows: list[dict]):
    base = {
        "_id": None, "eventId": EVENT, "transactionId": "t1", "ticketTypeId": "type1", "ticketName": "RACE MEN | Saturday",
        "categoryName": "Athletes", "barcode": "BC", "customerId": "c1", "currency": "HKD", "status": "VALID",
        "city": "Harbour", "country": "HK", "underShopId": None, "createdAt": "2024-02-01T00:00:00Z",
        "updatedAt": "2024-02-01T00:00:00Z", "personalized": None, "expired": None, "addOns": None,
        "extraFields": None, "region_schema": "hk", "received_at": dt.datetime(2024, 2, 1, 0, 1), "page_no": 0,
    }
    out = []
    for r in rows:
        x = dict(base)
        x.update(r)
        out.append(tuple(x[f] for f in TICKET_FEED.fieldNames()))
    return spark.createDataFrame(out, TICKET_FEED)


def settings(spark, tenants=("hk",), extra: dict | None = None):
    rows = [(f"EVENT_CONFIGS__{t}__event_id", EVENT) for t in tenants]
    rows += [(f"EVENT_CONFIGS__{t}__schema_name", t) for t in tenants]
    rows += list((extra or {}).items())
    return spark.createDataFrame(rows, "key string, value string")


def events(spark, types: list[tuple[str, str]], tenant: str = "hk"):
    row = {"_id": EVENT, "name": "RACE TEST 2024", "sellerId": "s", "locationName": "Hall", "timezone": "Asia/Hong_Kong",
           "start": "2024-05-03T00:00:00Z", "end": "2024-05-05T00:00:00+08:00", "sellStart": None, "sellEnd": None,
           "cartAutomationRules": None, "groups": None, "tickets": [{"_id": i, "name": n} for i, n in types],
           "underShops": None, "region_schema": tenant}
    return spark.createDataFrame([tuple(row[f] for f in EVENT_FEED.fieldNames())], EVENT_FEED)
