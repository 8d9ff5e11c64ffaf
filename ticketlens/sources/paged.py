"""Paged reads of the ticketing API as a Spark data source.

The service lists tickets (and coupons) in offset pages.  The reader asks
once per tenant for the total with a one-row page, plans
``ceil(total / page_size)`` pages, and reads every page as its own input
partition, so executors fetch pages in parallel and a lost task only fetches
its page again.  Records stay JSON text until Spark parses them with the
declared schema, so the parsing runs JVM-side.

The HTTP call is injected: a ``transport`` takes a :class:`PageRequest` and
returns ``(total, records)`` with each record as JSON text, or only the records
where the service lists all of them at once.  It must be picklable, since it
runs on the executors.

Conditions on ``event_id`` and ``active`` become part of the request, so the
service sends no other records.

The same source can be read as a stream.  Its offsets are the numbers of records
read of each tenant, which Spark keeps in the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, InputPartition

from ticketlens.sources.tables import COUPON_FEED, COUPON_SERIES_FEED, EVENT_FEED, TICKET_FEED

# Ticket statuses the ticket listing asks for.
LISTED_STATUSES = ("VALID", "DETAILSREQUIRED")


@dataclass(frozen=True)
class PageRequest:
    resource: str  # "tickets", "coupons" or "events"
    tenant: str
    offset: int
    limit: int
    statuses: tuple[str, ...] = ()
    filters: tuple[tuple[str, object], ...] = ()  # such as ("event_id", "e1") and ("active", True)


Transport = Callable[[PageRequest], tuple[int, list[str]] | list[str]]

PAGE_ROWS = ("region_schema string, page_no int, received_at timestamp_ntz, event_id string, active boolean, "
             "record string")
#: Columns that the service can filter by, with their names in a record.
FILTERED = {"event_id": "eventId", "active": "active"}


@dataclass(frozen=True)
class _Page(InputPartition):
    tenant: str
    page_no: int
    offset: int
    limit: int


class _Pages:
    """Asks for records and hands out pages; shared by the reader of all pages and that of new ones."""

    def __init__(self, transport: Transport, resource: str, tenants: list[str], page_size: int,
                 statuses: tuple[str, ...]):
        self.transport = transport
        self.resource = resource
        self.tenants = tenants
        self.page_size = page_size
        self.statuses = statuses
        self.filters: dict[str, object] = {}

    def _ask(self, tenant: str, offset: int, limit: int) -> tuple[int | None, list[str]]:
        """Number of records and those of a page; no number if the service lists all at once."""
        answer = self.transport(PageRequest(self.resource, tenant, offset, limit, self.statuses, tuple(self.filters.items())))
        return answer if isinstance(answer, tuple) else (None, answer)

    def read(self, partition: _Page) -> Iterator[tuple]:
        _, records = self._ask(partition.tenant, partition.offset, partition.limit)
        received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        for r in records:
            own = {} if len(self.filters) == len(FILTERED) else json.loads(r)
            event, active = [self.filters.get(c, own.get(name)) for c, name in FILTERED.items()]
            yield partition.tenant, partition.page_no, received, event, active, r


class _PageReader(_Pages, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the equality conditions that the service knows; Spark applies the others."""
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute[0] in FILTERED and f.attribute[0] not in self.filters:
                self.filters[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[_Page]:
        pages = []
        for tenant in self.tenants:
            total, _ = self._ask(tenant, 0, 1)
            pages += [_Page(tenant, p, p * self.page_size, self.page_size)
                      for p in range(1 if total is None else math.ceil(total / self.page_size))]
        return pages


class _NewPageReader(_Pages, DataSourceStreamReader):
    """Pages that were added since the last batch, for listings that only grow at their end."""

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return {tenant: self._ask(tenant, 0, 1)[0] or 0 for tenant in self.tenants}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[_Page]:
        pages = []
        for tenant, last in end.items():
            at = start.get(tenant, 0)
            if last < at:
                raise ValueError(f"the {self.resource} of {tenant} shrank from {at} to {last} records, so new ones can't be told from old ones")
            while at < last:
                page = at // self.page_size
                upto = min((page + 1) * self.page_size, last)
                pages.append(_Page(tenant, page, at, upto - at))
                at = upto
        return pages


def register_page_source(spark: SparkSession, transport: Transport, name: str = "ticketing_pages") -> str:
    """Register a data source ``name`` that reads pages through ``transport``; returns the name.

    Options: ``resource`` (tickets, coupons or events), ``tenants`` (comma-separated),
    ``page_size`` (default 1000) and ``statuses`` (comma-separated, tickets
    default to VALID and DETAILSREQUIRED).  Turns on the session's setting for
    conditions that Python data sources take over.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")

    class PageSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return PAGE_ROWS

        def reader(self, schema: T.StructType) -> _PageReader:
            return self._pages(_PageReader)

        def streamReader(self, schema: T.StructType) -> _NewPageReader:
            return self._pages(_NewPageReader)

        def _pages(self, kind: type[_Pages]) -> _Pages:
            o = self.options
            resource = o.get("resource", "tickets")
            default = ",".join(LISTED_STATUSES) if resource == "tickets" else ""
            statuses = tuple(s for s in o.get("statuses", default).split(",") if s)
            tenants = [t for t in o.get("tenants", "").split(",") if t]
            return kind(transport, resource, tenants, int(o.get("page_size", "1000")), statuses)

    spark.dataSource.register(PageSource)
    return name


FETCH_COLUMNS = ("region_schema", "received_at", "page_no")


def _records(pages: DataFrame, schema: T.StructType) -> DataFrame:
    record = T.StructType([f for f in schema.fields if f.name not in FETCH_COLUMNS])
    rows = pages.select(F.from_json("record", record).alias("r"), *FETCH_COLUMNS)
    return rows.select(*[F.col(n) if n in FETCH_COLUMNS else F.col(f"r.{n}") for n in schema.fieldNames()])


def read_pages(spark: SparkSession, transport: Transport, resource: str, schema: T.StructType,
               tenants: list[str], page_size: int = 1000, where: Column | None = None) -> DataFrame:
    """Records of ``resource`` for ``tenants``, read page by page and parsed into ``schema``.

    ``schema`` may hold region_schema, received_at and page_no; they are
    filled from the fetch, every other field from the record.  ``where`` is a
    condition on ``event_id`` and ``active``.
    """
    name = register_page_source(spark, transport)
    pages = (spark.read.format(name).option("resource", resource).option("tenants", ",".join(tenants))
             .option("page_size", str(page_size)).load())
    return _records(pages if where is None else pages.where(where), schema)


def read_ticket_pages(spark: SparkSession, transport: Transport, tenants: list[str],
                      page_size: int = 1000) -> DataFrame:
    """The ticket feed of ``tenants`` read page by page, in the ticket feed's schema."""
    return read_pages(spark, transport, "tickets", TICKET_FEED, tenants, page_size)


def stream_ticket_pages(spark: SparkSession, transport: Transport, tenants: list[str], page_size: int = 1000) -> DataFrame:
    """The ticket feed of ``tenants`` as a stream: each batch reads the records that were added since the last one.

    The service must list changes in the order in which they happened.  A page that
    was not full is continued where it ended, and a stream that is restarted from its
    checkpoint goes on after the last record of its last batch.
    """
    name = register_page_source(spark, transport)
    pages = spark.readStream.format(name).option("tenants", ",".join(tenants)).option("page_size", str(page_size)).load()
    return _records(pages, TICKET_FEED)


def read_coupon_pages(spark: SparkSession, transport: Transport, tenants: list[str],
                      page_size: int = 1000, event_id: str | None = None) -> DataFrame:
    """Coupons of ``tenants`` as the listing returns them, page by page, in the coupon feed's schema.

    With ``event_id``, only the active coupons of that event are asked for.
    """
    where = None if event_id is None else (F.col("event_id") == event_id) & (F.col("active") == F.lit(True))
    return read_pages(spark, transport, "coupons", COUPON_FEED, tenants, page_size, where)


def read_coupon_series(spark: SparkSession, transport: Transport, tenants: list[str]) -> DataFrame:
    """Coupon series of ``tenants``, which the service lists all at once, in the schema of the series feed."""
    return read_pages(spark, transport, "series", COUPON_SERIES_FEED, tenants)


def coupon_scan(spark: SparkSession, transport: Transport, tenants: list[str], event_id: str,
                page_size: int = 1000) -> DataFrame:
    """The active coupons of one event with their series, and the series without such coupons.

    A coupon of an unknown series has no ``series_name``; a series without coupons has a row
    with null coupon columns.
    """
    coupons = read_coupon_pages(spark, transport, tenants, page_size, event_id).select(
        "region_schema", F.col("couponSeriesId").alias("series_id"), F.col("_id").alias("id"), "code", "name", "used")
    series = read_coupon_series(spark, transport, tenants).select(
        "region_schema", F.col("_id").alias("series_id"), F.col("name").alias("series_name"), F.col("active").alias("series_active"))
    return coupons.join(series, ["region_schema", "series_id"], "full")


def read_event_pages(spark: SparkSession, transport: Transport, tenants: list[str],
                     page_size: int = 1000) -> DataFrame:
    """Events of ``tenants`` in the event feed's schema; ``events.event_load`` keeps the configured one."""
    return read_pages(spark, transport, "events", EVENT_FEED, tenants, page_size)
