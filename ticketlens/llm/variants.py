"""Spelling variants: words that differ from a much more frequent word by one character.

Two words are one edit apart if their common beginning and their common end
together reach the length of the longer one less one.  Words are laid out as
padded matrices of code points, once from the left and once from the right, and
compared tile by tile.

Only words that can be so near are put side by side.  The edit lies somewhere in
the longer word; cut that into stretches, and both words agree on all that is
before and after the stretch with the edit.  So words meet in buckets of equal
length, stretch and surroundings.  Buckets that are too full are dealt out again
by stretches of half the length, down to single characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import with_keys
from ticketlens.sources.store import written

#: Runs of letters of the Latin script, in lower case but for those beyond ASCII.
LETTERS = "[a-zÀ-ÿ]"
#: Stretches that a word is cut into at first.
STRETCHES = 4
#: Words of a bucket up to which they are compared without finer stretches.
BUCKET_WORDS = 2000
#: Rows of a tile, and code points of its matrix that may be compared at once.
TILE, CELLS = 256, 1 << 20


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` of at least ``min_chars`` letters and its count ``n``, from ``min_count`` on.

    Words are the longest runs of letters; A-Z count as a-z.  Null texts have none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(f"{LETTERS}{{{min_chars},}}+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def _in_buckets(entries: DataFrame) -> DataFrame:
    """Number the buckets of words by ``longer``, the length of the longer word of a pair, and a stretch from ``a`` to ``b``."""
    after = F.col("longer") - F.col("b")
    return entries.withColumn("bucket", F.xxhash64("longer", "a", "b", F.substring("word", F.lit(1), F.col("a")),
                                                   F.substring("word", F.char_length("word") - after + 1, after)))


def _cut(entries: DataFrame, parts: int) -> DataFrame:
    """Deal out each entry by the stretches that its own is cut into, without empty ones."""
    at = [F.col("a") + F.floor((F.col("b") - F.col("a")) * k / parts).cast("int") for k in range(parts + 1)]
    stretches = F.filter(F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in zip(at, at[1:])]), lambda s: s["a"] < s["b"])
    return _in_buckets(entries.withColumn("s", F.explode(stretches)).select("word", "n", "longer", "s.a", "s.b"))


def _bucketed(words: DataFrame) -> DataFrame:
    """Entries in buckets of BUCKET_WORDS at most, or whose stretch is a single character."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    entries, finished = _cut(whole.select("*", F.lit(0).alias("a"), F.col("longer").alias("b")), STRETCHES), []
    while True:
        full = written(entries.where("b - a > 1").groupBy("bucket").count().where(F.col("count") > BUCKET_WORDS), "full")
        if full.isEmpty():
            break
        finished.append(with_keys(entries, full, "bucket", "left_anti"))
        entries = _cut(with_keys(entries, full, "bucket"), 2)
    for part in finished:
        entries = entries.unionByName(part)
    return entries


class _Tile:
    """Rows of consecutive entries, with their words as matrices aligned to the left and to the right."""

    def __init__(self, batch: pa.RecordBatch):
        self.words, self.n = batch.column("word"), batch.column("n").to_numpy()
        self.longer, self.a, self.b, self.bucket = [batch.column(c).to_numpy() for c in ("longer", "a", "b", "bucket")]
        codes = np.frombuffer("".join(self.words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.length = pc.utf8_length(self.words).to_numpy()
        inside = np.arange(int(self.longer.max())) < self.length[:, None]
        self.left = np.zeros(inside.shape, np.uint32)
        self.right = self.left.copy()
        self.left[inside] = codes
        self.right[inside[:, ::-1]] = codes

    def near(self, other: _Tile) -> tuple[np.ndarray, np.ndarray]:
        """Rows of both tiles whose words are one edit apart; within one tile, each pair once."""
        same = self.bucket[:, None] == other.bucket
        i, j = np.nonzero(np.triu(same, 1) if other is self else same)
        width = min(self.left.shape[1], other.left.shape[1])  # words of one bucket are no longer
        start = (self.left[i, :width] != other.left[j, :width]).argmax(1)
        end = (self.right[i, -width:] != other.right[j, -width:])[:, ::-1].argmax(1)
        longer = self.longer[i]
        one_edit = (start + end >= longer - 1) & (np.maximum(self.length[i], other.length[j]) == longer)
        at = np.minimum(start, longer - 1)  # the pair also meets in the buckets of other stretches
        found = one_edit & (self.a[i] <= at) & (at < self.b[i])
        return i[found], j[found]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    for batch in batches:
        longer, at = batch.column("longer"), 0
        while at < batch.num_rows:
            widest = longer[min(at + TILE, batch.num_rows) - 1].as_py()
            size = max(1, min(TILE, math.isqrt(CELLS // widest)))
            yield _Tile(batch.slice(at, size))
            at += size


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with each near one, from entries that are sorted by length and bucket."""
    open_: list[_Tile] = []  # tiles that end with the bucket that the next one may go on with
    for tile in _tiles(batches):
        open_ = [t for t in open_ if t.bucket[-1] == tile.bucket[0]]
        for other in [*open_, tile]:
            i, j = other.near(tile)
            for x, rows, y, near in ((other, i, tile, j), (tile, j, other, i)):
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [x.words.take(pa.array(rows)), pa.array(x.n[rows]), y.words.take(pa.array(near)), pa.array(y.n[near])],
                        ["word", "n", "near", "near_n"])
        open_.append(tile)


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word``, ``n``, ``near`` and ``near_n`` for all two words that differ by one character.

    One of them has a character more, less or another in one place.  ``words``
    has distinct ``word`` and their count ``n``.
    """
    entries = _bucketed(words.select("word", F.col("n").cast("long").alias("n")))
    return entries.repartition("bucket").sortWithinPartitions("longer", "bucket").mapInArrow(
        _near_words, "word string, n long, near string, near_n long")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Return ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each word.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them, or the first in code-point order of several, if it is at least
    ``ratio`` times as frequent as the word, and else null.  ``root`` is where
    the forms lead to: the form's form and so on, or the word itself.  ``words``
    has distinct words and their counts, as ``count_words`` gives them, and a
    ``ratio`` over 1 keeps forms from leading back.
    """
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    likely = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(likely).alias("best"))
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.order")).alias("form_n")), "forms")

    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, least = found.agg(F.max("n"), F.min("n")).first()
    steps = math.log(most / least, ratio) if most else 0  # each form is so many times as frequent
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):  # twice as far each time
        roots = written(roots, "roots")
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
