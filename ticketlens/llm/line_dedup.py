"""Removal of passages that repeat across a corpus, by hashing lines and sentences.

Texts are cut at line breaks and at the ends of sentences.  The pieces are
normalised and hashed, and of all pieces with one hash the first by document and
position stays.  A single repeated sentence is often chance, so only runs of
repeated neighbours that are long enough together are removed.  Their offsets in
the original text are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.sources.store import written

#: Least length of a removed run, in words.
MIN_WORDS = 25
#: The same for scripts without spaces, in characters.  Such a run has over UNSPACED characters a word.
MIN_CHARS, UNSPACED = 50, 15
#: A piece ends after a line break, after the mark that ends a sentence, or with the text.
PIECE = re.compile(r".*?(?:\n|[.!?]+[\"')\]]*\s+|[。！？]+|$)", re.DOTALL)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, number of words and hash of each piece that holds a word; ``at`` counts these."""
    for batch in batches:
        rows, places, starts, ends, words, hashes = [], [], [], [], [], []
        for n, text in enumerate(batch.column(1)):
            at = 0
            for piece in PIECE.finditer(text.as_py() or ""):
                normal = piece[0].lower().split()
                if normal:
                    rows.append(n)
                    places.append(at)
                    starts.append(piece.start())
                    ends.append(piece.end())
                    words.append(len(normal))
                    hashes.append(int.from_bytes(hashlib.blake2b(" ".join(normal).encode(), digest_size=8).digest(), "big", signed=True))
                    at += 1
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(ends, pa.int64()), pa.array(words, pa.int32()), pa.array(hashes, pa.int64())],
            ["key", "at", "start", "end", "words", "hash"])


def _long_runs(pieces: list[dict], min_words: int) -> list[dict]:
    """Runs of pieces that follow each other and are long enough together, as ``start`` and ``end``."""
    runs: list[dict] = []
    for p in pieces:
        if runs and p["at"] <= runs[-1]["at"] + 1:
            if p["at"] > runs[-1]["at"]:  # else a document of the same key has the same piece
                runs[-1] |= {"at": p["at"], "end": p["end"], "words": runs[-1]["words"] + p["words"]}
        else:
            runs.append(dict(p))
    return [{"start": r["start"], "end": r["end"]} for r in runs if r["words"] >= min_words
            or r["end"] - r["start"] >= max(MIN_CHARS, UNSPACED * r["words"])]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``key``, the remaining ``text``, and ``removed``, the (start, end) of what went, in characters.

    Pieces are equal if they are so in lower case and with single spaces.  A run
    is removed if each of its pieces occurs earlier, in this document or another,
    and it has ``min_words`` words, or MIN_CHARS characters in a script without
    spaces.  Shorter repeats stay, such as a greeting or a single sentence.  The
    white space after a run goes with it.

    There is one row per input row.  Rows with one key and one text count as one
    document, of which all are kept; different texts must have different keys.
    Rows without a key are left as they are.  Null texts stay null.  Other
    columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    pieces = written(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
                     .mapInArrow(_pieces, f"key {kind}, at int, start long, `end` long, words int, hash long"), "pieces")
    place = F.struct("key", "at")
    # a piece's words are compared with its hash, which makes chance matches rarer still
    first = written(pieces.groupBy("hash", "words").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first < last").select("hash", "words", "first"), "repeated")
    spans = pieces.join(first, ["hash", "words"]).where(place > F.col("first")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("at", "start", "end", "words"))).alias("removed"))
    joined = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(spans, "key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone = [], []
            for value, repeated in zip(batch.column(1), batch.column(2)):
                value, parts, last = value.as_py(), [], 0
                gone.append(_long_runs(repeated.as_py() or [], min_words))
                for span in gone[-1]:
                    parts.append(value[last:span["start"]])
                    last = span["end"]
                kept.append("".join([*parts, value[last:]]) if parts else value)
            spans = pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), spans], [key, text, "removed"])

    offsets = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    return joined.mapInArrow(run, T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField(text, T.StringType()),
                                                T.StructField("removed", offsets)]))
