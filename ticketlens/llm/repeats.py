"""Removal of long byte strings that occurred before, anywhere in a corpus.

The order that a suffix array would give is only needed where strings repeat.
Positions are put in buckets by the 32 bytes that follow, and a bucket is
refined by the bucket identifiers found at later offsets until its members agree
on the whole length.  Identifiers double their reach from one byte to 32, each
level made from two of the level below.

Not every position is entered: of the buckets that begin inside a string, the
one with the least identifier stands for it.  Equal strings choose equally, so
all their places meet in one bucket.  Neighbouring strings with the same choice
are entered together, as a run.

A bucket grows with the corpus where many texts share a phrase shorter than the
strings.  The strings of such a bucket are dealt out one by one and sorted by
Spark, which needs no room in memory for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import in_slices, sorted_groups, text_bytes, with_keys
from ticketlens.llm.words import mixed
from ticketlens.sources.store import written

LENGTH = 100
GRAM = 32
#: Kinds of runs in a bucket up to which one task compares their strings in memory.
BUCKET_RUNS = 10_000
#: Bytes of text handled at once.  Places within them take the low bits when identifiers are compared.
PART = 1 << 20
PLACE_BITS = 24

_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_STEPS = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def _parts(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Rows and bounds of stretches to handle at once; a long row comes in several that overlap."""
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART, "right")) - 1)
        last = min(last, n)
        if last == row + 1:
            for at in range(int(offsets[row]), max(int(offsets[last]) - length + 1, int(offsets[row]) + 1), PART):
                yield row, last, np.array([at, min(at + PART + length - 1, int(offsets[last]))])
        else:
            yield row, last, offsets[row:last + 1]
        row = last


def _buckets(data: np.ndarray) -> np.ndarray:
    """Identifier of the ``GRAM`` bytes that begin at each position."""
    ids, reach = _BYTES[data], 1
    while reach < GRAM:
        ids = ids[:-reach] * _STEPS[reach] + ids[reach:]
        reach *= 2
    return mixed(ids)


def _strings(buckets: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` bytes from each of the positions, by the buckets at later offsets."""
    steps = [*range(0, length - GRAM, GRAM), length - GRAM]
    return mixed(sum((buckets[at + step] * _STEPS[k] for k, step in enumerate(steps)), np.uint64(0)))


def _least_places(buckets: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the least identifier is among ``width`` from there on."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (buckets & ~low) | np.arange(len(buckets), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    return (least & low).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings: bucket, identifier of the run, key, first position and number of strings, whether repeated."""
    names = ["bucket", "run", "key", "start", "n", "known"]
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        found: list[list[np.ndarray]] = []
        for row, last, bounds in _parts(offsets, length):
            if bounds[-1] - bounds[0] < length:
                continue
            buckets = _buckets(data[bounds[0]:bounds[-1]])
            place = _least_places(buckets, length - GRAM + 1)
            own = np.repeat(np.arange(row, last), np.diff(bounds))[:len(place)]
            inside = np.arange(len(place)) + length <= (bounds - bounds[0])[own - row + 1]
            new = np.append(True, (place[1:] != place[:-1]) | (own[1:] != own[:-1])) & inside
            start = np.flatnonzero(new)
            if not len(start):
                continue
            # A run ends before the next one or where its row has no more whole strings.
            limit = (bounds - bounds[0])[own[start] - row + 1] - length
            end = np.minimum(np.append(start[1:] - 1, len(place) - 1), limit)
            run = mixed(_strings(buckets, start, length) * _STEPS[40] + _strings(buckets, end, length) * _STEPS[41]
                        + (end - start).astype(np.uint64))
            found.append([buckets[place[start]], run, own[start], start + bounds[0] - offsets[own[start]],
                          end - start + 1])
        if not found:
            continue
        bucket, run, row, start, n = map(np.concatenate, zip(*found))
        key = keys[row]
        order = np.lexsort((start, key, run))
        bucket, run, key, start, n = bucket[order], run[order], key[order], start[order], n[order]
        # What repeats within the batch is settled here, and dealt out evenly.
        known = np.append(False, run[1:] == run[:-1])
        bucket = np.where(known, mixed(run + start.astype(np.uint64) + key.astype(np.uint64) * _STEPS[42]), bucket)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64)), pa.array(key), pa.array(start, pa.int64()),
             pa.array(n, pa.int16()), pa.array(known)], names)


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of documents (key, text, runs) with the identifiers of all their strings."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        columns: list[list] = [[], [], [], []]
        for k, runs in enumerate(batch.column(2).to_pylist()):
            text, key = data[offsets[k]:offsets[k + 1]], batch.column(0)[k].as_py()
            for run in runs:
                part = text[run["start"]:run["start"] + run["n"] + length - 1]
                if len(part) >= length:
                    ids = _strings(_buckets(part), np.arange(len(part) - length + 1), length)
                    for column, value in zip(columns, (run["bucket"], key, run["start"], ids.tobytes())):
                        column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["bucket", "key", "start", "strings"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of the runs: its identifier, key and start."""
    for batch in in_slices(batches):
        strings = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column(3)]
        if strings:
            size = [len(s) for s in strings]
            at = np.concatenate([start + np.arange(n) for start, n in zip(batch.column(2).to_pylist(), size)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(strings)), pa.array(np.repeat(batch.column(1).to_numpy(), size)), pa.array(at)],
                ["string", "key", "start"])


def _repeated_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of the strings in each bucket, the stretches that those with an earlier equal cover."""
    for group in sorted_groups(batches):
        strings = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column(3)]
        size = [len(s) for s in strings]
        ids = np.concatenate(strings)
        key = np.repeat(group.column(1).to_numpy(), size)
        at = np.concatenate([start + np.arange(n) for start, n in zip(group.column(2).to_pylist(), size)])
        order = np.lexsort((at, key, ids))
        again = order[1:][ids[order[1:]] == ids[order[:-1]]]
        if len(again):
            again = again[np.lexsort((at[again], key[again]))]
            key, at = key[again], at[again]
            new = np.append(True, (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1]))
            last = np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(at[new]), pa.array(at[last] + length)],
                                             ["key", "start", "end"])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` (bytes) of stretches whose every ``length`` bytes occurred before.

    Stretches of one document may overlap.  ``bucket_runs`` bounds what a task
    holds in memory and has no influence on the result.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    runs = docs.mapInArrow(lambda b: _runs(b, length),
                           "bucket long, run long, key long, start long, n short, known boolean")
    bucket = Window.partitionBy("bucket")
    before = F.lag("run").over(bucket.orderBy("run", "key", "start"))
    # Equal runs follow each other.  The first of each kind is looked at more closely if its bucket holds other kinds.
    sorted_runs = (runs.withColumn("again", F.col("known") | F.coalesce(before == F.col("run"), F.lit(False)))
                   .withColumn("kinds", F.count_if(~F.col("again")).over(bucket))
                   .where("again OR kinds > 1")
                   .select("bucket", "key", "start", "n", "again", (F.col("kinds") > bucket_runs).alias("full")))
    runs = written(sorted_runs, "string-runs")

    def strings(chosen: DataFrame) -> DataFrame:
        chosen = written(chosen.groupBy("key").agg(F.collect_list(F.struct("bucket", "start", "n")).alias("runs")),
                         "open-runs")
        return (with_keys(docs, chosen, "key").join(chosen, "key").select("key", "text", "runs")
                .mapInArrow(lambda b: _single_strings(b, length), "bucket long, key long, start long, strings binary"))

    parts = (strings(runs.where("NOT again AND NOT full")).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda b: _repeated_strings(b, length), "key long, start long, `end` long"))
    full = runs.where("NOT again AND full")
    if not full.isEmpty():
        earlier = F.lag("key").over(Window.partitionBy("string").orderBy("key", "start"))
        parts = parts.union(strings(full).mapInArrow(_spread, "string long, key long, start long")
                            .withColumn("earlier", earlier).where("earlier IS NOT NULL")
                            .select("key", "start", F.col("start") + length))
    return runs.where("again").select("key", "start", (F.col("start") + F.col("n") + length - 1).alias("end")).union(
        parts).withColumnRenamed("key", key)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Return ``key``, ``n_bytes``, the ``kept`` bytes and ``removed``, the (start, end) of what went.

    A byte goes if it lies in ``length`` bytes of its text that also begin
    earlier: in a document with a smaller key, or further ahead in the same one.
    Strings are judged on the input.  ``kept`` is binary, as a cut may part the
    bytes of a character.

    There is one row per input row.  Keys should be unique integers; rows
    without one stay whole.  Null texts count as empty.  Other columns are ignored.
    """
    docs = docs.select(key, text)
    spans = written(repeated_spans(docs, key, text, length).groupBy(key).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            kept, removed = [], []
            for k, spans in enumerate(batch.column(2).to_pylist()):
                whole, parts, gone, last = data[offsets[k]:offsets[k + 1]], [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if gone and start <= gone[-1]["end"]:
                        gone[-1]["end"] = max(end, gone[-1]["end"])
                    else:
                        gone.append({"start": start, "end": end})
                for span in gone:
                    parts.append(whole[last:span["start"]].tobytes())
                    last = span["end"]
                kept.append(b"".join([*parts, whole[last:].tobytes()]))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [key, "n_bytes", "kept", "removed"])

    cut = with_keys(docs, spans, key).join(spans, key).select(key, text, "spans").mapInArrow(
        run, f"`{key}` {kind}, n_bytes long, kept binary, removed array<struct<start long, `end` long>>")
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    whole = with_keys(docs, spans, key, "left_anti").select(
        key, F.octet_length(body).cast("long").alias("n_bytes"), body.alias("kept"),
        F.array().cast("array<struct<start long, `end` long>>").alias("removed"))
    return cut.union(whole)
