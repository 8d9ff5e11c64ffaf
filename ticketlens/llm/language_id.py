"""Language identification that fuses the text with what its page and host say about it.

For every document the evidence is multiplied in Bayes' manner: how likely its
letters are under each language, the language that the markup declares, the
suffix of the address, and a prior for its host.  Host priors are counts over
all documents, smoothed towards the domain and that towards the whole corpus,
so a host with few documents leans on what is known above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import in_slices, row_slices, text_bytes
from ticketlens.sources.store import written

UNKNOWN = "und"
#: Trigrams of bytes are counted in this many buckets.
BUCKETS = 1 << 16
#: Rows from which a language is learned if it has as many, however many other languages there are.
LEAST_ROWS = 200
#: Neighbouring trigrams repeat each other's evidence: a text weighs as much as this many independent ones at most.
MAX_EVIDENCE = 60.0
#: Probability that a declared language, or the language of a country suffix, is the text's own.
DECLARED_TRUE, SUFFIX_TRUE = 0.9, 0.7
#: Prior of text in none of the languages, and the documents' worth of trust in the level above a host.
UNKNOWN_PRIOR, SMOOTHING = 1e-3, 10.0
#: Languages of address suffixes that belong to a country with one main language.
SUFFIX_LANGUAGES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "it": "it", "jp": "ja", "kr": "ko",
                    "mx": "es", "nl": "nl", "pl": "pl", "pt": "pt", "uk": "en", "us": "en"}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that begins at each byte but the last two."""
    b = _LOWER[data]
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets, one row per language."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For texts given as bytes: each language's log-likelihood less that of unknown text, weighed down."""
        scores = np.zeros((len(offsets) - 1, len(self.languages)))
        for a, b in row_slices(offsets, 1 << 21):
            part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            if len(part) < 3:
                continue
            bucket = _buckets(part)
            size = np.maximum(np.diff(at) - 2, 0)
            own = np.append(0, np.clip(at[1:-1], 0, len(bucket)))
            for k, table in enumerate(self.log_likelihood):
                total = np.append(0.0, np.cumsum(table[bucket], dtype=np.float64))
                scores[a:b, k] = total[np.minimum(own + size, len(bucket))] - total[own]
            scores[a:b] *= np.minimum(1, MAX_EVIDENCE / np.maximum(size, 1))[:, None]
        return scores


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample_rows: int = 20_000) -> LanguageModel:
    """Learn trigram frequencies from about ``sample_rows`` rows that name their language.

    Every language among the rows is learned, however rare: each gets an equal
    share of the sample, but ``LEAST_ROWS`` at least, and one with fewer rows is
    learned from all of them.  Rows without text or language are left out.  A
    language is learned under the name that the rows give it.
    """
    rows = labelled.select(F.col(text).alias("text"), F.lower(F.trim(language)).alias("language")).where(
        "text IS NOT NULL AND language > ''")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    share = max(LEAST_ROWS, sample_rows / max(len(sizes), 1))
    rows = rows.sampleBy("language", {name: min(1.0, share / n) for name, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(0))
            totals: dict[str, np.ndarray] = {}
            for k, language in enumerate(batch.column(1).to_pylist()):
                if at[k + 1] - at[k] > 2:
                    found = np.bincount(_buckets(data[at[k]:at[k + 1]]), minlength=BUCKETS)
                    totals[language] = totals.get(language, 0) + found
            for language, total in totals.items():
                bucket = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(bucket), pa.string()),
                                                  pa.array(bucket, pa.int32()), pa.array(total[bucket], pa.int64())],
                                                 ["language", "bucket", "n"])

    # Languages times buckets rows at most, whatever the size of the corpus.
    found = (rows.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket")
             .agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(found["language"].unique()))
    table = np.full((len(languages), BUCKETS), 0.05)
    if languages:
        table[np.searchsorted(languages, found["language"].to_numpy(str)), found["bucket"].to_numpy()] += found["n"]
    unknown = 1 / BUCKETS
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True) / unknown).astype(np.float32))


def _softmax(logs: Column) -> Column:
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _believed(name: Column, languages: tuple[str, ...], true: float) -> Column:
    """Log-evidence of a named language: it is right with probability ``true``, else any other."""
    other = (1 - true) / max(len(languages), 1)
    return F.when(name.isin(*languages), F.array(*[
        F.when(name == x, F.lit(float(np.log(true)))).otherwise(float(np.log(other))) for x in languages])
    ).otherwise(F.array(*[F.lit(0.0)] * len(languages)))


def _domain(host: Column) -> Column:
    return F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
             declared: Column | None = None, host: Column | None = None) -> DataFrame:
    """Return ``key``, ``language``, ``confidence`` and ``kept`` for each row.

    ``declared`` is the language that the markup names (``fr-CA`` counts as
    ``fr``); ``host`` the host of the address.  Either may be left out or null.
    ``kept`` is false where the text is in none of the model's languages, then
    ``language`` is ``und``.  That holds for null and empty texts and for those
    without letters.  There is one row per input row; other columns are ignored.
    """
    languages = model.languages
    none = F.lit(None).cast("string")
    named = F.lower(F.regexp_extract(F.trim(declared), "^[A-Za-z]+", 0)) if declared is not None else none
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), named.alias("declared"),
                       F.lower(host if host is not None else none).alias("host"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = model.score(*text_bytes(batch.column(1)))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(scores) + 1) * len(languages), pa.int32()), pa.array(scores.ravel()))
            letters = pa.compute.match_substring_regex(pa.compute.fill_null(batch.column(1), ""), r"\p{L}")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), lists, letters],
                                             ["key", "declared", "host", "scores", "letters"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = written(rows.mapInArrow(
        score, f"key {kind}, declared string, host string, scores array<double>, letters boolean"), "language-scores")
    if not languages:
        return scored.select(F.col("key").alias(key), F.lit(UNKNOWN).alias("language"),
                             F.lit(1.0).alias("confidence"), F.lit(False).alias("kept"))

    # Documents per language at each level: host, domain, everything.
    by_text = _softmax(F.col("scores"))
    sums = [F.sum(F.col("p")[k]).alias(f"n{k}") for k in range(len(languages))]
    hosts = (scored.where("letters AND host IS NOT NULL").select("host", by_text.alias("p"))
             .groupBy("host").agg(*sums).withColumn("domain", _domain(F.col("host"))))
    every = scored.where("letters").select(by_text.alias("p")).agg(*sums).first()
    total = sum(x or 0 for x in every)
    world = [((x or 0) + 1) / (total + len(languages)) for x in every]
    domains = hosts.groupBy("domain").agg(*[F.sum(f"n{k}").alias(f"d{k}") for k in range(len(languages))])

    def smoothed(level: str, above: list[Column]) -> list[Column]:
        n = [F.col(f"{level}{k}") for k in range(len(languages))]
        return [(x + SMOOTHING * up) / (sum(n, F.lit(SMOOTHING))) for x, up in zip(n, above)]

    # written, so that the rows of a host with very many of them can be split in the join
    prior = written(hosts.join(domains, "domain").select(
        "host", F.array(*[F.log(x) for x in smoothed("n", smoothed("d", [F.lit(w) for w in world]))]).alias("prior")), "hosts")

    country = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    suffix = F.try_element_at(country, F.coalesce(F.regexp_extract("host", r"\.([a-z]+)$", 1), F.lit("")))
    usual = F.array(*[F.lit(float(np.log(w))) for w in world])
    logs = F.coalesce("prior", usual)
    for evidence in (F.col("scores"), _believed(F.col("declared"), languages, DECLARED_TRUE),
                     _believed(suffix, languages, SUFFIX_TRUE)):
        logs = F.zip_with(logs, evidence, lambda a, b: a + b)
    chances = _softmax(F.concat(logs, F.array(F.lit(float(np.log(UNKNOWN_PRIOR))))))
    names = F.array(*[F.lit(x) for x in (*languages, UNKNOWN)])
    best = F.array_max(F.col("chances"))
    return (scored.join(prior, "host", "left").withColumn("chances", chances)
            .withColumn("language", F.when(F.col("letters"), names[F.array_position("chances", best).cast("int") - 1])
                        .otherwise(UNKNOWN))
            .select(F.col("key").alias(key), "language",
                    F.when(F.col("letters"), best).otherwise(1.0).alias("confidence"),
                    (F.col("language") != UNKNOWN).alias("kept")))
