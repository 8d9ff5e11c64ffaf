"""Secret scan: patterns of known credentials, and random strings shown by poor token efficiency.

A vocabulary learned from text spends few tokens on words but many on random
characters.  Long strings that yield few characters per token are therefore
reported as ``random``, with or without digits, unless they are digests of a
known length or identifiers made of words and numbers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.bpe import WORDS
from ticketlens.llm.tables import in_slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_PLAIN_PART = re.compile(r"[A-Z]?[a-z]*|[A-Z]*|[0-9]*")

#: Characters per token below which a string counts as random.
MAX_CHARS_PER_TOKEN = 2.0

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("scan", pat_str=WORDS.pattern, mergeable_ranks=table, special_tokens={})


def is_identifier(string: str) -> bool:
    """Whether a string is a known kind of harmless identifier: a digest, a UUID or words and numbers joined."""
    if _UUID.fullmatch(string) or len(string) in _DIGEST_LENGTHS and _DIGEST.fullmatch(string):
        return True
    return all(_PLAIN_PART.fullmatch(p) for p in re.split(r"[+/_=-]", string))


def find_secrets(text: str, vocabulary: tiktoken.Encoding,
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a text in characters, by start and then by kind."""
    assigned = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGN_WORDS):
        assigned = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found, n = [*assigned], 0
    for run in _LONG.finditer(text):  # holds every access key and long hex string as well
        at, string = run.start(), run[0]
        base = [("access", at + m.start(), at + m.end()) for m in _ACCESS.finditer(string) if len(m[0]) >= 20]
        base += [("hex", at + m.start(), at + m.end()) for m in _HEX.finditer(string) if len(m[0]) >= 24]
        found += base
        while n < len(assigned) and assigned[n][2] <= at:
            n += 1
        covered = base or n < len(assigned) and assigned[n][1] < run.end()
        if (not covered and not is_identifier(string)
                and len(string) < max_ratio * len(vocabulary.encode_ordinary(string))):
            found.append(("random", at, run.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scanner(df: DataFrame, ranks_file: str, max_ratio: float):
    with open(ranks_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(_vocabulary(f.read()))
    return lambda text: find_secrets(text or "", shared.value, max_ratio)


def scan(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text",
         max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Return ``key`` and ``secrets``, the spans found in each text as (kind, start, end).

    There is one row per input row, repeated rows and null keys included.  Null
    and empty texts have an empty list.  Other columns are ignored.
    ``ranks_file`` is a tiktoken rank file, read on the driver.
    """
    find = _scanner(docs, ranks_file, max_ratio)
    docs = docs.select(F.col(key), F.col(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in in_slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [key, "secrets"])

    return docs.mapInArrow(run, T.StructType([docs.schema[key], T.StructField("secrets", SPANS)]))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, ranks_file: str, text: str = "text", mark: str = "[SECRET]",
           max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Replace every secret in the texts by ``mark``; all rows and columns stay.

    Overlapping spans become one mark.  Null texts stay null.
    """
    find = _scanner(docs, ranks_file, max_ratio)

    def clean(value: str | None) -> str | None:
        parts, last = [], 0
        for _, start, end in find(value):
            if start >= last:
                parts += [value[last:start], mark]
            last = max(last, end)
        return "".join([*parts, value[last:]]) if parts else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array([clean(t.as_py()) for t in batch.column(at)], pa.string()))

    return docs.mapInArrow(run, docs.schema)
