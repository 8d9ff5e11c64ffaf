"""Keep the ticket table and its category totals current from the change feed, one micro-batch at a time.

A batch chooses the newest raw version of each ticket that it touched, admitted
or not, and adds these to a log of changes.  The ticket table is the newest
change of each ticket, so:

* a ticket whose newest version is cancelled leaves the ticket table even if
  an older valid version arrives later: no change is too late;
* replaying a batch changes nothing, as its part of the log is already there;
* after any stop, the checkpointed stream resumes where it was and the final
  table equals a full reload of the feed.

From time to time the log is summed up in a base, which readers take instead of
the changes before it.

Category totals have a stream of their own.  Its state says for each ticket
which product it counts for, and a batch passes on what this adds to or takes
from each product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketlens.operators import events as events_op
from ticketlens.operators import ingest, sales
from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.sources.store import append_snapshot, read_snapshots, snapshot_labels
from ticketlens.sources.tables import TICKET_FEED

#: Batches after which the log of changes is summed up: once a day at four an hour.
BATCHES_PER_BASE = 96


def read_state(spark: SparkSession, state_root: str, form: bool = True) -> DataFrame:
    """Newest raw version of every ticket seen so far (feed columns), with or without its registration form.

    A base or a batch's changes hold a ticket once, so versions are only compared where there are several of these.
    """
    bases, changes = snapshot_labels(spark, f"{state_root}/base"), snapshot_labels(spark, f"{state_root}/changes")
    parts = [read_snapshots(spark, f"{state_root}/base", labels=bases[-1:])] if bases else []
    later = [x for x in changes if not bases or x > bases[-1]]
    if later:
        parts.append(read_snapshots(spark, f"{state_root}/changes", labels=later))
    rows = spark.createDataFrame([], TICKET_FEED)
    for part in parts:
        rows = rows.union(part.select(*TICKET_FEED.fieldNames()))
    if len(bases[-1:] + later) > 1:
        return ingest.latest_versions(rows, form)
    return rows if form else rows.drop("extraFields")


def current_tickets(spark: SparkSession, state_root: str, settings: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ticket table: admitted newest versions, as a full reload would give."""
    latest = read_state(spark, state_root, form=False)
    admitted = ingest.with_admission(latest, settings, rules).where(F.col("reason").isNull()).drop("reason")
    return ingest.ticket_table(admitted, rules)


def _feed_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(TICKET_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(changes: DataFrame, each_batch, checkpoint_location: str, available_now: bool) -> StreamingQuery:
    writer = changes.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def start_ticket_refresh(spark: SparkSession, source: str | DataFrame, state_root: str, checkpoint_location: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         batches_per_base: int = BATCHES_PER_BASE) -> StreamingQuery:
    """Start the refresh stream over raw feed files under ``source`` (Parquet, feed schema), or over a stream of feed rows.

    The log of changes holds all that later batches need, so executors keep no tickets in memory between batches.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_snapshot(ingest.latest_versions(batch), f"{state_root}/changes", f"{batch_id:010d}")
        if batch_id % batches_per_base == batches_per_base - 1:
            append_snapshot(read_state(spark, state_root), f"{state_root}/base", f"{batch_id:010d}")

    return _start(_feed_stream(spark, source, max_files_per_trigger), each_batch, checkpoint_location, available_now)


# ----------------------------------------------------------------------------------------------
# category totals

def _sortable(order: DataFrame) -> Column:
    """The struct ``_order`` as text that sorts like it: nulls first, whole numbers by value."""
    parts = []
    for field in order.schema["_order"].dataType.fields:
        value = F.col(f"_order.{field.name}")
        if isinstance(field.dataType, T.TimestampNTZType):
            value = F.unix_micros(value.cast("timestamp"))
        if not isinstance(field.dataType, T.StringType):
            value = F.lpad((value.cast("decimal(20,0)") + F.lit(str(2 ** 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
        parts.append(F.coalesce(F.concat(F.lit("\x02"), value), F.lit("\x01")))
    return F.concat_ws("\x01", *parts)


CHANGE = "region_schema string, event_id string, ticket_type_id string, change long, received_at timestamp_ntz"

#: What is kept of each ticket: its id, then its newest version.
COUNTED = "ids array<string>, orders array<string>, admitted array<boolean>, events array<string>, types array<string>"

#: Groups into which a tenant's tickets are dealt.  A Python call for each ticket would take far longer than its work.
TICKET_GROUPS = 1 << 10


def _signed_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new versions of a group of tickets take from their old products and add to the new ones."""
    newest = {ticket: version for ticket, *version in zip(*state.get)} if state.exists else {}
    changes, received = Counter({(None, None): 0}), []
    for rows in batches:
        received.append(rows["received_at"].max())
        columns = [rows[c].tolist() for c in ("_id", "order", "admitted", "eventId", "ticketTypeId")]
        for ticket, *version in zip(*columns):
            before = newest.get(ticket, ("", False, None, None))
            if version[0] > before[0]:
                newest[ticket] = version
                changes[tuple(before[2:])] -= before[1]
                changes[tuple(version[2:])] += version[1]
    state.update(tuple(map(list, zip(*[(ticket, *version) for ticket, version in newest.items()]))))
    yield pd.DataFrame([(key[0], *product, change, max(received)) for product, change in changes.items()],
                       columns=["region_schema", "event_id", "ticket_type_id", "change", "received_at"])


def product_changes(versions: DataFrame, settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Signed changes of the number of tickets per product, from a stream of raw feed rows.

    Each touched group of tickets also has a row without a product, which tells when it was received.
    """
    rows = ingest.with_admission(versions.where(F.col("_id").isNotNull()), settings, rules)
    rows = rows.withColumn("_order", ingest.version_order(False))
    rows = rows.select("region_schema", F.pmod(F.xxhash64("_id"), F.lit(TICKET_GROUPS)).alias("part"), "_id",
                       _sortable(rows).alias("order"), F.col("reason").isNull().alias("admitted"),
                       "eventId", "ticketTypeId", "received_at")
    return rows.groupBy("region_schema", "part").applyInPandasWithState(
        _signed_changes, CHANGE, COUNTED, "update", GroupStateTimeout.NoTimeout)


def start_snapshot_stream(spark: SparkSession, source: str | DataFrame, settings: DataFrame, event_feed: DataFrame,
                          snapshot_root: str, checkpoint_location: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Record the category totals after every batch of the feed under ``snapshot_root/totals``.

    A snapshot's time is the newest ``received_at`` seen, so a replayed batch
    has the same snapshot, and an existing one is kept.  A batch reads its own
    rows and the sums of earlier changes, which are as many as products.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        label, product = f"{batch_id:010d}", ["region_schema", "event_id", "ticket_type_id"]
        done = [x for x in snapshot_labels(spark, f"{snapshot_root}/products") if x < label]
        changes = batch.select(*product, F.col("change").alias("total_count"), "received_at")
        if done:
            changes = changes.unionByName(read_snapshots(spark, f"{snapshot_root}/products", labels=done[-1:]).select(*changes.columns))
        append_snapshot(changes.groupBy(*product).agg(F.sum("total_count").alias("total_count"), F.max("received_at").alias("received_at")),
                        f"{snapshot_root}/products", label)
        products = read_snapshots(spark, f"{snapshot_root}/products", labels=[label])
        as_of = products.agg(F.max("received_at")).first()[0]
        evs = events_op.event_load(event_feed, settings)
        summary = sales.summary_of_counts(products.where("total_count > 0").select(*product, "total_count"),
                                          events_op.ticket_type_catalog(event_feed, settings, rules), evs, rules)
        append_snapshot(sales.category_rollup(summary, evs, str(as_of), rules).withColumn("batch_id", F.lit(batch_id).cast("long")),
                        f"{snapshot_root}/totals", label)

    changes = product_changes(_feed_stream(spark, source, max_files_per_trigger), settings, rules)
    return _start(changes, each_batch, checkpoint_location, available_now)
