"""Quality rules whose limits follow the texts of each language and source.

A fixed cutoff suits one kind of text: chat has shorter words than law, and a
price list more symbols than both.  Here each measure of a text is held against
the values that are usual for its language and source.  What is usual comes
from quantile sketches: counts of values in bins whose width is a fixed share of
the value.  Sketches are plain rows, so those of several runs are merged by
adding their counts, and a source's sketches add up to its language's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import in_slices, row_slices, text_bytes
from ticketlens.llm.words import WHITE_SPACE, mixed, split
from ticketlens.sources.store import written

#: Width of a sketch's bins as a share of the value.
ACCURACY = 0.02
#: Texts that a source, or else its language, must have before its own limits are used.
MIN_TEXTS = 100
#: How far a value may lie from the median, in distances between the tenths at both ends.
SPREADS = 3.0
#: Measures with the distance from the median that is usual in any text.
MEASURES = {"chars_per_word": 1.0, "symbols_per_word": 0.2, "repeated_lines": 0.4, "repeated_words": 0.3}

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STEPS = np.random.default_rng(11).integers(0, 2**64, WINDOW + 1, np.uint64) | np.uint64(1)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of flags set between each two neighbours of ``at``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def _measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The values of COUNTS for each row."""
    words = split(data, offsets, exact=True)
    n, data, at = len(words.hash), data[offsets[0]:offsets[-1]], offsets - offsets[0]
    repeated = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        first, row = np.arange(n - WINDOW + 1), np.repeat(np.arange(len(at) - 1), np.diff(words.rows))
        first = first[row[first] == row[first + WINDOW - 1]]
        window = sum((words.hash[first + k] * _STEPS[k] for k in range(WINDOW)), np.uint64(0))
        window = mixed(window + row[first].astype(np.uint64) * _STEPS[WINDOW])
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + WINDOW, -1)
    lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return [np.diff(words.rows), _sums(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data], at), _sums(SYMBOLS[data], at),
            np.array([len(x) for x in lines]), np.array([len(x) - len(set(x)) for x in lines]),
            _sums(np.cumsum(repeated)[:n] > 0, words.rows)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        data, offsets = text_bytes(batch.column(batch.num_columns - 1))
        parts = [_measures(data, offsets[a:b + 1]) for a, b in row_slices(offsets, 1 << 22)]
        counts = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], [*batch.schema.names[:-1], *COUNTS])


def measure(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and the counts that the rules judge, one row per input row.

    Words are parted by ASCII white space.  ``word_chars`` are their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines that hold a
    word, ``n_dup_lines`` those that equal an earlier line, and
    ``n_repeat_words`` the words that lie in a window of eight words found
    twice or more in the text.  Null and empty texts have zeros.
    """
    kept = docs.select(*[F.col(c) for c in keep], F.col(text).alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]
                       + [f"{c} long" for c in COUNTS])
    return kept.mapInArrow(_measured, schema)


def _shares() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return dict(zip(MEASURES, [F.col("word_chars") / words, F.col("n_symbols") / words,
                               F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words]))


def sketch(measured: DataFrame, *by: str) -> DataFrame:
    """Quantile sketches: the number of texts ``n`` in each ``bin`` of each ``measure``, for each group of ``by``.

    Sketches of several tables are merged by ``union`` and a sum of ``n``.
    """
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in _shares().items()]))
    bin_ = F.when(F.col("v.value") > 0, F.ceil(F.log("v.value") / math.log1p(ACCURACY)))  # null: zero
    return (measured.select(*by, values.alias("v")).groupBy(*by, F.col("v.measure").alias("measure"), bin_.alias("bin"))
            .agg(F.count("*").alias("n")))


def limits(sketches: DataFrame, *by: str) -> DataFrame:
    """Least and largest usual value of each measure, for each group of ``by`` with enough texts."""
    merged = sketches.groupBy(*by, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    ranked = merged.select("*", F.sum("n").over(group).alias("total"),
                           F.sum("n").over(group.orderBy(F.col("bin").asc_nulls_first())).alias("upto"))
    value = F.coalesce(F.pow(F.lit(1 + ACCURACY), F.col("bin") - 0.5), F.lit(0.0))
    tenth, median, ninth = [F.min(F.when(F.col("upto") >= q * F.col("total"), value)) for q in (0.1, 0.5, 0.9)]
    usual = F.create_map(*[F.lit(x) for item in MEASURES.items() for x in item])[F.col("measure")]
    apart = F.greatest(SPREADS * (F.col("ninth") - F.col("tenth")), usual)
    each = (ranked.where(F.col("total") >= MIN_TEXTS).groupBy(*by, "measure")
            .agg(tenth.alias("tenth"), median.alias("median"), ninth.alias("ninth"))
            .select(*by, "measure", (F.col("median") - apart).alias("low"), (F.col("median") + apart).alias("high")))
    return each.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias(
        "limits"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          source: str = "source") -> DataFrame:
    """Return ``key``, the counts of ``measure``, ``base_failed``, ``unusual`` and ``kept``, one row per input row.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in repeated windows.  The others are held against the limits of
    their source within their language.  A source with under MIN_TEXTS of them
    takes the limits of the language.  In a language with fewer nothing is
    unusual, as other languages say little about it.  ``unusual`` lists the
    measures outside the limits.  A text is kept if it passes the base rules and
    is usual in everything.

    A null language or source is a group of its own.  Rows with a null or
    repeated key are judged like any other.  Null and empty texts fail the base
    rules.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                       F.col(text).alias("text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = written(measure(rows, "key", "lang", "source").withColumn("base_failed", failed), "measures")
    sketches = written(sketch(measured.where("NOT base_failed"), "lang", "source"), "sketches")

    of_source, of_language = limits(sketches, "lang", "source"), limits(sketches, "lang")
    groups = sketches.select("lang", "source").distinct().alias("g")
    own = (groups.join(of_source.alias("s"), F.expr("g.lang <=> s.lang AND g.source <=> s.source"), "left")
           .join(of_language.alias("l"), F.expr("g.lang <=> l.lang"), "left")
           .select("g.lang", "g.source", F.coalesce("s.limits", "l.limits").alias("limits")))
    outside = [F.when(~v.between(F.col(f"limits.{k}.low"), F.col(f"limits.{k}.high")), F.lit(k))
               for k, v in _shares().items()]
    return (measured.alias("m").join(own.alias("o"), F.expr("m.lang <=> o.lang AND m.source <=> o.source"), "left")
            .withColumn("unusual", F.array_compact(F.array(*outside)))
            .select(F.col("key").alias(key), *COUNTS, "base_failed", "unusual",
                    (~F.col("base_failed") & (F.size("unusual") == 0)).alias("kept")))
