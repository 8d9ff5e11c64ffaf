"""Benchmark decontamination: find test items, also edited ones, inside training texts.

Each item is known by its word trigrams that are rare in the corpus.  Texts
that hold such a seed are aligned with the item around it by the
Smith-Waterman method, and the share of the item that aligns is its score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import row_slices, text_bytes
from ticketlens.llm.words import PUNCTUATION, Words, split

SEED_WORDS = 3
#: A seed is rare if chance would bring it about at most once in this many words of text.
RARE_WORDS = 1e9
#: Share of an item that must align, after deductions for edits.
MIN_SCORE = 0.5
EDIT_COST = 0.5
#: Items searched for in one pass over the texts; more are dealt into several passes.
ITEMS_PER_PASS = 50_000


@dataclass(frozen=True)
class Items:
    """Test items as word numbers, with an index from seeds to their places in items."""

    ids: list
    words: list[np.ndarray]
    known: np.ndarray
    seeds: np.ndarray
    places: list[list[tuple[int, int]]]


def _numbers(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word hash in the sorted ``known`` ones, from 1; 0 for other words."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at + 1, 0)


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Number of the word trigram at each position; -1 where a word is in no item."""
    a, b, c = words[:-2], words[1:-1], words[2:]
    return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, -1)


def align(item: np.ndarray, text: np.ndarray, cost: float = EDIT_COST) -> tuple[float, int]:
    """Best Smith-Waterman score of word sequences (a match counts 1) and where it ends in ``text``."""
    best, end = 0.0, 0
    along = cost * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    for word in item:
        step = np.maximum(row - cost, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, 1.0, -cost))
        row = np.maximum.accumulate(step + along) - along  # words left out of the text
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """The words of a text column, some rows at a time: first row, all bytes, the rows' offsets there, words."""
    data, offsets = text_bytes(column)
    for a, b in row_slices(offsets, 1 << 20):
        yield a, data, offsets[a:b + 1], split(data, offsets[a:b + 1], PUNCTUATION)


def _word_shares(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """Share of each item word among all words of the corpus, after that of all other words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for *_, words in _parts(batch.column(0)):
                total += np.bincount(_numbers(words.hash, known), minlength=len(total))
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.int32()), pa.array(total[word])], ["word", "n"])

    found = docs.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    shares = np.zeros(len(known) + 1)
    shares[found["word"]] = found["n"]
    return np.maximum(shares, 1) / max(shares.sum(), 1)


def _prepare(rows: list, docs: DataFrame) -> Items | None:
    data, offsets = text_bytes(pa.array([text for _, text in rows], pa.string()))
    found = split(data, offsets, PUNCTUATION)
    sizes = np.diff(found.rows)
    ids = [item for (item, _), n in zip(rows, sizes) if n >= SEED_WORDS]
    if not ids:
        return None
    known = np.unique(found.hash)
    number = _numbers(found.hash, known)
    words = [number[a:a + n] for a, n in zip(found.rows, sizes) if n >= SEED_WORDS]
    shares = np.log(_word_shares(docs, known))
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for k, w in enumerate(words):
        chance = shares[w[:-2]] + shares[w[1:-1]] + shares[w[2:]]
        grams = _grams(w, len(known) + 1).tolist()
        # An item made of common words keeps the rarer half of its trigrams.
        for at in np.flatnonzero(chance <= max(-np.log(RARE_WORDS), np.median(chance))).tolist():
            index[grams[at]].append((k, at))
    seeds = np.array(sorted(index), np.int64)
    return Items(ids, words, known, seeds, [index[s] for s in seeds.tolist()])


def _matches(words: np.ndarray, hits: list[int], grams: np.ndarray, items: Items,
             min_score: float) -> Iterator[tuple[int, float, int, int]]:
    """Item, score, and first and last-plus-one word of each place where an item is found in a text."""
    starts: dict[int, list[int]] = defaultdict(list)
    for at in hits:
        for k, place in items.places[int(np.searchsorted(items.seeds, grams[at]))]:
            starts[k].append(at - place)
    for k, found in starts.items():
        item, done = items.words[k], -1
        slack = len(item) // 2 + 2
        for start in sorted(found):
            if start + len(item) // 2 < done:
                continue  # in the stretch that was just aligned
            first = max(0, start - slack)
            part = words[first:start + len(item) + slack]
            score, end = align(item, part)
            if score >= min_score * len(item):
                _, back = align(item[::-1], part[:end][::-1])
                done = first + end
                yield k, score / len(item), done - back, done


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Return a row for each place where a test item occurs in a text.

    Columns: ``key``, ``item``, ``score`` (share of the item that aligns, less
    half a word for each edit), ``start`` and ``end`` (characters of the text).
    Case (of A-Z) and ASCII punctuation don't matter.

    Null and empty texts match nothing, and items of fewer than three words are
    not looked for.  Items with equal text are each reported, as are repeated
    rows of ``docs``.  With an empty table on either side the result is empty.
    Other columns are ignored.
    """
    key_type, item_type = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"`{key}` {key_type}, `{item}` {item_type}, score double, start long, `end` long"
    texts = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    wanted = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    passes = -(-wanted.count() // ITEMS_PER_PASS)
    found = docs.sparkSession.createDataFrame([], schema)
    for n in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).collect()
        if items := _prepare([tuple(r) for r in rows], texts.select("text")):
            found = found.union(texts.mapInArrow(_search(items, min_score, docs, item, key), schema))
    return found


def _search(items: Items, min_score: float, docs: DataFrame, item: str, key: str):
    shared = docs.sparkSession.sparkContext.broadcast(items)
    item_type = pa.array(items.ids).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            rows, ids, scores, starts, ends = [], [], [], [], []
            for first, data, offsets, found in _parts(batch.column(0)):
                words = _numbers(found.hash, items.known)
                grams = _grams(words, len(items.known) + 1)
                slot = np.minimum(np.searchsorted(items.seeds, grams), len(items.seeds) - 1)
                hits = np.flatnonzero(items.seeds[slot] == grams)
                row = np.searchsorted(found.rows, hits, "right") - 1
                whole = hits + SEED_WORDS <= found.rows[row + 1]
                hits, row = hits[whole], row[whole]
                for r in np.unique(row).tolist():
                    a, b = int(found.rows[r]), int(found.rows[r + 1])
                    own = hits[row == r] - a
                    begin = int(offsets[r])
                    for k, score, w, last in _matches(words[a:b], own.tolist(), grams[a:b], items, min_score):
                        rows.append(first + r)
                        ids.append(items.ids[k])
                        scores.append(score)
                        starts.append(_chars(data, begin, int(found.start[a + w])))
                        ends.append(_chars(data, begin, int(found.end[a + last - 1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(rows, pa.int64())), pa.array(ids, item_type),
                 pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                [key, item, "score", "start", "end"])

    return run


def _chars(data: np.ndarray, start: int, end: int) -> int:
    """Number of characters among UTF-8 bytes."""
    return int(np.count_nonzero((data[start:end] & 0xC0) != 0x80))
