import json

from ticketlens.sources.paged import (
    PageRequest, coupon_scan, read_coupon_pages, read_event_pages, read_ticket_pages, stream_ticket_pages,
)
from ticketlens.sources.tables import COUPON_FEED, EVENT_FEED, TICKET_FEED

# Made-up ticket records for the test: seven in one tenant, one in another, one with a malformed form.
TICKETS = {
    "hk": [json.dumps({"_id": f"t{i}", "ticketName": "RACE MEN | SATURDAY", "status": "VALID",
                       "extraFields": {"gender": "Male"}, "addOns": [{"name": "Towel", "productId": "p1"}]})
           for i in range(7)],
    "sg": [json.dumps({"_id": "s1", "status": "DETAILSREQUIRED", "extraFields": "not a map"})],
}
COUPONS = {"hk": [json.dumps({"_id": "c1", "code": "ABC", "active": True, "used": 2})]}
EVENTS = {"hk": [json.dumps({"_id": "e1", "name": "Race Day", "tickets": [{"_id": "tt1", "name": "RACE MEN"}]}),
                json.dumps({"_id": "e2", "name": "Other"})]}
REQUESTS = []


def fake_transport(req: PageRequest):
    rows = {"tickets": TICKETS, "coupons": COUPONS, "events": EVENTS}[req.resource].get(req.tenant, [])
    return len(rows), rows[req.offset:req.offset + req.limit]


def test_ticket_pages_arrive_once_in_the_feed_schema(spark):
    df = read_ticket_pages(spark, fake_transport, ["hk", "sg", "jp"], page_size=3)
    assert df.schema == TICKET_FEED
    rows = df.collect()
    assert sorted((r["region_schema"], r["_id"]) for r in rows) == \
        sorted([("hk", f"t{i}") for i in range(7)] + [("sg", "s1")])
    pages = {r["_id"]: r["page_no"] for r in rows if r["region_schema"] == "hk"}
    assert pages == {"t0": 0, "t1": 0, "t2": 0, "t3": 1, "t4": 1, "t5": 1, "t6": 2}
    t0 = next(r for r in rows if r["_id"] == "t0")
    assert t0["extraFields"] == {"gender": "Male"} and t0["addOns"][0]["productId"] == "p1"
    assert t0["received_at"] is not None
    assert next(r for r in rows if r["_id"] == "s1")["extraFields"] is None


def test_coupon_pages(spark):
    df = read_coupon_pages(spark, fake_transport, ["hk", "sg"], page_size=2)
    assert df.schema == COUPON_FEED
    assert [(r["_id"], r["code"], r["used"], r["region_schema"]) for r in df.collect()] == [("c1", "ABC", 2, "hk")]


class CouponService:
    """Made-up coupons of two events; any other request than for active ones of an event fails."""

    def __call__(self, req: PageRequest):
        if req.resource == "series":
            return [json.dumps({"_id": f"s{k}", "name": f"Series {k}", "active": None if k else True}) for k in range(2)]
        filters = dict(req.filters)
        assert set(filters) == {"event_id", "active"} and filters["active"] is True and req.resource == "coupons"
        rows = [json.dumps({"_id": f"{req.tenant}{k}", "code": "C", "used": k, "couponSeriesId": "s0" if k else "gone"})
                for k in range(5 if (req.tenant, filters["event_id"]) == ("hk", "e1") else 0)]
        return len(rows), rows[req.offset:req.offset + req.limit]


def test_the_request_asks_for_active_coupons_of_one_event(spark):
    found = sorted((r.region_schema, r.series_id, r.id or "", r.used, r.series_name, r.series_active)
                   for r in coupon_scan(spark, CouponService(), ["hk", "sg"], "e1", page_size=2).collect())
    assert found == [("hk", "gone", "hk0", 0, None, None), *[("hk", "s0", f"hk{k}", k, "Series 0", True) for k in range(1, 5)],
                     ("hk", "s1", "", None, "Series 1", None), ("sg", "s0", "", None, "Series 0", True),
                     ("sg", "s1", "", None, "Series 1", None)]


def test_event_pages(spark):
    df = read_event_pages(spark, fake_transport, ["hk"])
    assert df.schema == EVENT_FEED
    got = sorted((r["_id"], r["region_schema"], [t["_id"] for t in r["tickets"] or []]) for r in df.collect())
    assert got == [("e1", "hk", ["tt1"]), ("e2", "hk", [])]


class GrowingService:
    """Made-up tickets listed from a folder, one file for each tenant; remembers every request for records."""

    def __init__(self, root):
        self.root = str(root)

    def __call__(self, req: PageRequest):
        with open(f"{self.root}/{req.tenant}") as f:
            rows = f.read().splitlines()
        if req.limit > 1 or req.offset:
            with open(f"{self.root}/requests", "a") as f:
                f.write(f"{req.tenant} {req.offset} {req.limit}\n")
        return len(rows), rows[req.offset:req.offset + req.limit]


def test_a_restarted_stream_neither_repeats_nor_skips_records(spark, tmp_path):
    def add(tenant, numbers):
        with open(tmp_path / tenant, "a") as f:
            f.writelines(json.dumps({"_id": f"{tenant}{k}", "status": "VALID"}) + "\n" for k in numbers)

    def run():
        feed = stream_ticket_pages(spark, GrowingService(tmp_path), ["hk", "sg"], page_size=4)
        assert feed.isStreaming and feed.schema == TICKET_FEED
        (feed.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint")
         .trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination())
        return sorted((r._id, r.page_no) for r in spark.read.schema(TICKET_FEED).parquet(f"{tmp_path}/out").collect())

    add("hk", range(6))
    add("sg", [])
    expected = [(f"hk{k}", k // 4) for k in range(6)]
    assert run() == expected
    add("hk", range(6, 9))
    add("sg", range(2))
    expected += [(f"hk{k}", k // 4) for k in range(6, 9)] + [("sg0", 0), ("sg1", 0)]
    assert run() == expected
    assert run() == expected
    requests = (tmp_path / "requests").read_text().splitlines()
    assert sorted(requests) == ["hk 0 4", "hk 4 2", "hk 6 2", "hk 8 1", "sg 0 2"]
