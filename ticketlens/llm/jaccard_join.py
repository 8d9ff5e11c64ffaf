"""Jaccard similarity join of texts by their word shingles, with a heavy and a light side.

Small sets enumerate their subsets of the size that a similar set must share:
all sets under one subset are similar, without a further check.  Large sets are
entered in inverted lists under the rarer part of their shingles, the lists are
scanned, and the candidates are compared.  The size that parts the two is the
one with the least estimated cost.

Equal sets are joined as one.  As groups are wanted and not all pairs, each
list first links its sets to one leader; only sets whose groups are still apart
are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import row_slices, text_bytes, with_keys
from ticketlens.llm.words import mixed, shingles, split
from ticketlens.operators.components import connected_components
from ticketlens.sources.store import written

WORDS = 5
PERCENT = 75
#: Largest set for which subsets are considered at all, and what a list entry costs compared with a subset.
MAX_SMALL = 16
LIST_COST = 4
#: Frequent shingles that are told to all tasks; they only decide the order in which lists are used.
MAX_FREQUENT = 100_000


def least_overlap(a: int, b: int, percent: int = PERCENT) -> int:
    """Shingles that sets of sizes ``a`` and ``b`` must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def partners(size: int, percent: int = PERCENT) -> range:
    """Sizes that a set similar to one of ``size`` can have."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def boundary(counts: dict[int, int], percent: int = PERCENT) -> int:
    """The largest size to enumerate, given how many sets there are of each size up to ``MAX_SMALL``."""

    def cost(limit: int) -> int:
        subsets = sum(n * comb(s, least_overlap(s, p, percent))
                      for s, n in counts.items() if s <= limit for p in partners(s, percent) if p <= limit)
        lists = sum(n * _prefix(s, percent) for s, n in counts.items() if 100 * s > percent * limit)
        return subsets + LIST_COST * lists

    return min(range(MAX_SMALL + 1), key=cost)


def _prefix(size: int, percent: int) -> int:
    """Similar sets share one of this many shingles, if both are sorted in one order."""
    return size - -(-percent * size // 100) + 1


def _text_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    data, offsets = text_bytes(column)
    return [s for a, b in row_slices(offsets, 1 << 20) for s in shingles(split(data, offsets[a:b + 1]), words)]


def _set_id(tokens: np.ndarray) -> int:
    return int(mixed(np.array([mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def text_sets(docs: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """Per row: ``key``, set size ``n``, an id shared by equal sets, their sketch, and the shingles of small sets.

    ``common`` names shingles that several sets of a batch have, on one of its rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _text_sets(batch.column(1), words)
            ids = [_set_id(s) if len(s) else None for s in sets]
            different = {i: s for i, s in zip(ids, sets) if i is not None}
            common: list = [None] * len(sets)
            if different:
                token, n = np.unique(np.concatenate(list(different.values())), return_counts=True)
                common[0] = token[n > 2].view(np.int64)
            small = [s.view(np.int64) if len(s) <= MAX_SMALL else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                 pa.array([_sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array(small, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int64()))],
                ["key", "n", "set", "sketch", "small", "common"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text)).mapInArrow(
        run, f"key {kind}, n long, set long, sketch binary, small array<long>, common array<long>")


def _subset_links(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links among sets of at most ``limit`` shingles, by the subsets that they share."""
    salts = mixed(np.arange((MAX_SMALL + 1) ** 2, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            for one, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spread, size = mixed(np.array(tokens, np.int64).view(np.uint64)), len(tokens)
                for other in partners(size, percent):
                    if other <= limit:
                        low, high = sorted((size, other))
                        chosen = np.array(list(combinations(range(size), least_overlap(size, other, percent))))
                        group = mixed(spread[chosen].sum(axis=1, dtype=np.uint64) ^ salts[low * MAX_SMALL + high])
                        rows += [(g, one, int(size == low), int(size == high)) for g in group.view(np.int64).tolist()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["subset", "set", "low", "high"])

    small = sets.where((F.col("n") > 0) & (F.col("n") <= limit)).select("set", "small").dropDuplicates(["set"])
    entries = written(small.mapInArrow(run, "subset long, set long, low long, high long"), "subsets")
    # Every smaller set of a group is similar to every larger one, so one of each side links them all.
    ends = entries.groupBy("subset").agg(F.min(F.when(F.col("low") == 1, F.col("set"))).alias("least_low"),
                                         F.min(F.when(F.col("high") == 1, F.col("set"))).alias("least_high")
                                         ).where("least_low IS NOT NULL AND least_high IS NOT NULL")
    other = F.when(F.col("low") == 1, F.col("least_high")).otherwise(F.col("least_low"))
    return entries.join(ends, "subset").select(F.col("set").alias("a"), other.alias("b")).where("a <> b").distinct()


def _list_entries(docs: DataFrame, key: str, text: str, words: int, limit: int, percent: int,
                  frequent: np.ndarray) -> DataFrame:
    """List entries of the sets too large for subsets, in lists with more than one set.

    ``place`` is where the token stands among those of its set, in an order that all sets share: rare ones come first.
    ``rare`` counts the tokens of the whole set that are not frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = shared.value
        for batch in batches:
            seen: set[int] = set()
            tokens, sizes, ids, often, places, rare = [], [], [], [], [], []
            for s in _text_sets(batch.column(1), words):
                if 100 * len(s) <= percent * limit or not len(s) or (one := _set_id(s)) in seen:
                    continue
                seen.add(one)
                is_usual = np.zeros(len(s), bool)
                if len(usual):
                    is_usual = usual[np.minimum(np.searchsorted(usual, s), len(usual) - 1)] == s
                first = np.argsort(is_usual, kind="stable")[:_prefix(len(s), percent)]  # the rest stays in hash order
                tokens.append(s[first])
                often.append(is_usual[first])
                places.append(np.arange(len(first), dtype=np.int32))
                rare.append(len(s) - np.count_nonzero(is_usual))
                sizes.append(len(s))
                ids.append(one)
            if ids:
                count = [len(t) for t in tokens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(places)),
                     pa.array(np.repeat(ids, count)), pa.array(np.repeat(sizes, count), pa.int32()),
                     pa.array(np.repeat(rare, count), pa.int32()), pa.array(np.concatenate(often))],
                    ["token", "place", "set", "n", "rare", "often"])

    entries = docs.select(key, text).mapInArrow(run, "token long, place int, set long, n int, rare int, often boolean")
    # Lists of frequent shingles are known to be shared: they are spread over many tasks.
    same = Window.partitionBy("token", "part")
    return (entries.withColumn("part", F.when(F.col("often"), F.pmod("set", F.lit(1024))).otherwise(0))
            .select("*", F.min("set").over(same).alias("least"), F.max("set").over(same).alias("most"))
            .where("often OR least < most")
            # With ``part``, copies are found where the window has put them, without another shuffle.
            .select("token", "part", "place", "set", "n", "rare").distinct().drop("part"))


def _shingles_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Ids and shingles of the wanted sets, each from one of its texts."""
    one = written(sets.where("key IS NOT NULL").join(wanted, "set", "left_semi").groupBy("set").agg(F.min("key").alias("key")),
                  "wanted-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                found = [s for s in _text_sets(batch.column(1).slice(start, 1000), words) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in found], pa.int64()),
                                                  pa.array([s.tobytes() for s in found], pa.binary())], ["set", "value"])

    return written(with_keys(docs, one, "key").mapInArrow(run, "set long, value binary"), "set-shingles")


def _sketch(tokens: np.ndarray) -> np.ndarray:
    bins = 1 << max(3, (len(tokens) // 3).bit_length())
    return np.minimum(np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8)


def _may_be_similar(a: bytes, b: bytes, m: int, n: int, percent: int) -> bool:
    """False only if the bins show that too many shingles differ."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    if len(x) > len(y):
        x, y = y, x
    if x.max(initial=0) < 255 and y.max(initial=0) < 255:
        y = y.reshape(-1, len(x)).sum(axis=0)
    elif len(x) != len(y):
        return True
    return (m + n - np.abs(x - y).sum()) // 2 >= least_overlap(m, n, percent)


def _are_similar(a: bytes, b: bytes, m: int, n: int, percent: int) -> bool:
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort(kind="stable")
    return np.count_nonzero(both[1:] == both[:-1]) >= least_overlap(m, n, percent)


def _tested(pairs: DataFrame, values: DataFrame, percent: int, test: Callable[..., bool]) -> DataFrame:
    """Those of the pairs (a, b, m, n: ids and sizes) whose values (set, value) pass a test."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m, n = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            same = [test(memoryview(x.as_buffer()), memoryview(y.as_buffer()), i, j, percent)
                    for x, y, i, j in zip(batch.column(4), batch.column(5), m, n)]
            yield batch.select([0, 1, 2, 3]).filter(pa.array(same, pa.bool_()))

    sides = [values.select(F.col("set").alias(s), F.col("value").alias(f"of_{s}")) for s in "ab"]
    return written(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "m", "n", "of_a", "of_b")
                   .mapInArrow(run, "a long, b long, m int, n int"), "similar-sets")


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The similar ones of the pairs: first by their sketches, then by their shingles."""
    sketches = sets.where("set IS NOT NULL").groupBy("set").agg(F.first("sketch").alias("value"))
    likely = _tested(pairs, sketches, percent, _may_be_similar)
    wanted = likely.select(F.col("a").alias("set")).union(likely.select("b"))
    return _tested(likely, _shingles_of(docs, sets, wanted, words), percent, _are_similar).select("a", "b").distinct()


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Different candidate pairs whose sizes allow them to be similar, from columns set, n, other, other_n."""
    first: Column = F.col("set") < F.col("other")
    return rows.where("set <> other").where(
        100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")).select(
        F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b"),
        F.when(first, F.col("n")).otherwise(F.col("other_n")).alias("m"),
        F.when(first, F.col("other_n")).otherwise(F.col("n")).alias("n")).distinct()


def _meetings(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Sets of different groups that meet in a list early enough to share as much as similar sets of their sizes do.

    If the shared tokens of two sets must number ``o``, the first of them is among the first ``n - o + 1`` of either.
    For the smaller set that is a short part, which edits fill with rare tokens: so copies with different edits
    seldom meet.
    """

    def reach(size: Column, other: Column) -> Column:
        return size - F.ceil(F.lit(percent) * (size + other) / F.lit(100 + percent)) + 1

    n, other_n = F.col("n"), F.col("other_n")
    other = larger.select("token", F.col("place").alias("other_place"), F.col("set").alias("other"), n.alias("other_n"),
                          F.col("component").alias("other_component"))
    return smaller.where(F.col("place") < reach(n, n)).join(other, "token").where(
        (n <= other_n) & (F.col("component") != F.col("other_component"))
        & (F.col("place") < reach(n, other_n)) & (F.col("other_place") < reach(other_n, n))
    ).select("set", "n", "other", "other_n")


def _list_links(lists: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the sets of the inverted lists, enough of them to connect all that similarity connects."""
    # First each set against the leader of its list among sets of about its size.  Edits bring in rare shingles, so
    # the set with the fewest is the likely original of a group of edited copies, and the nearest to all of them.
    scale = F.floor(F.log("n") / float(np.log(100 / percent)))
    sized = lists.withColumn("scale", scale)
    leaders = sized.groupBy("token", "scale").agg(F.min(F.struct("rare", "set", "n")).alias("leader"))
    led = sized.join(leaders, ["token", "scale"]).select(
        "set", "n", F.col("leader.set").alias("other"), F.col("leader.n").alias("other_n"))
    tried = written(_pairs(led, percent), "led-pairs")
    links = _links(tried, docs, sets, words, percent)

    # Then, in lists that hold several groups still, every set outside of the largest group against all others.
    groups = connected_components(links)
    placed = written(lists.join(groups.withColumnRenamed("id", "set"), "set", "left").select(
        "token", "place", "set", "n", F.coalesce("component", "set").alias("component")), "placed-sets")
    largest = placed.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")
    ).where("groups > 1")
    mixed_lists = written(placed.join(largest, "token").select(
        "token", "place", "set", "n", "component", (F.col("component") != F.col("largest")).alias("outside")), "mixed-lists")
    outside = mixed_lists.where("outside")
    apart = _pairs(_meetings(outside, mixed_lists, percent).union(
        _meetings(mixed_lists.where("NOT outside"), outside, percent)), percent)
    apart = apart.join(tried.select("a", "b"), ["a", "b"], "left_anti")
    return links.union(_links(apart, docs, sets, words, percent))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for each row.

    Texts are linked if the shingles that both have are at least ``percent`` of
    those that either has.  ``component_id`` is the least key that links lead
    to.  Words are what white space parts, in lower case for A-Z.  A text of
    fewer than ``words`` words is one shingle.

    Null and empty texts have no shingles and no links.  Rows without a key have
    no group either; repeated keys are taken as documents of their own that
    share an id.  Other columns are ignored.
    """
    sets = written(text_sets(docs, key, text, words), "text-sets")
    counts = {r["n"]: r["count"] for r in sets.where(F.col("n").between(1, MAX_SMALL)).groupBy("n").agg(
        F.count_distinct("set").alias("count")).collect()}
    limit = boundary(counts, percent)
    often = (sets.select(F.explode("common").alias("token")).groupBy("token").count()
             .orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).select("token").toPandas()["token"])
    frequent = np.sort(often.to_numpy(np.int64).view(np.uint64))

    lists = written(_list_entries(docs.where(F.col(key).isNotNull()), key, text, words, limit, percent, frequent), "lists")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    links = _list_links(lists, texts, sets, words, percent).union(_subset_links(sets, limit, percent))

    groups = connected_components(links).withColumnRenamed("id", "set")
    named = (sets.where("set IS NOT NULL AND key IS NOT NULL").groupBy("set").agg(F.min("key").alias("least"))
             .join(groups, "set", "left").withColumn("component", F.coalesce("component", "set")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (sets.select("key", "n", "set").join(named.join(least, "component").select("set", "component_id"), "set", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")))
