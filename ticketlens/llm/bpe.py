"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a partition are laid out in one symbol array.  An index
maps each mergeable pair to all its positions there.  Merges are applied in
ascending rank, each to every listed position at once, and the neighbouring
pairs that a merge creates are added to the lists of their own ranks.  Every
document is then put together from the ids of its words.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticketlens.llm.tables import in_slices

#: How byte-level vocabularies cut text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct words a task remembers before it starts afresh, which bounds its memory.
MAX_WORDS = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    shown = set(printable)
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Applies the merges of one vocabulary to many words at once."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab = spec["model"]["vocab"]
        characters = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.byte_ids = np.array([vocab[c] for c in characters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        pairs = self.left * self.base + self.right
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = np.append(pairs[self.rank_of], np.iinfo(np.int64).max)
        byte_of = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after the other, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        n, ends = len(data), np.cumsum(size)
        starts = ends - size
        # The extra last slot is what lies beyond a word: its symbol fits no pair.
        symbol = np.append(self.byte_ids[data], -1)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        after[ends - 1], before[starts], after[n], before[n] = n, n, n, n

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """List the positions under the ranks of the pairs that begin there."""
            first, second = symbol[at], symbol[after[at]]
            pair = first * self.base + second
            slot = np.searchsorted(self.pairs, pair)
            fits = (self.pairs[slot] == pair) & (first >= 0) & (second >= 0)
            at, rank = at[fits], self.rank_of[slot[fits]]
            if len(at) > 1:
                order = np.argsort(rank, kind="stable")
                at, rank = at[order], rank[order]
                cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                bounds = [0, *cuts.tolist(), len(at)]
            else:
                bounds = [0, 1] if len(at) else [0]
            for a, b in zip(bounds, bounds[1:]):
                r = int(rank[a])
                if r in places:
                    places[r].append(at[a:b])
                else:
                    places[r] = [at[a:b]]
                    heapq.heappush(active, r)

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:
                at = self._apart(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at], before[following] = following, at
            add(np.concatenate([at, before[at]]))
        alive = symbol[:n] >= 0
        counts = np.diff(np.append(0, np.cumsum(alive))[np.append(starts, n)])
        return symbol[:n][alive].astype(np.uint32), counts

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping places of a doubled symbol, those taken from the left."""
        taken, last = [], -1
        for p, q in zip(at.tolist(), after[at].tolist()):
            if p != last:
                taken.append(p)
                last = q
        return np.array(taken, np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of token ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class _Words(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class TextEncoder:
    """Encodes whole texts; ids of words seen before in the partition are reused."""

    def __init__(self, encoder: PairIndexEncoder):
        self.encoder = encoder
        self.cut = regex.compile("(" + "|".join(map(regex.escape, encoder.special)) + ")") if encoder.special else None
        self._forget()

    def _forget(self) -> None:
        self.words, self.done = _Words(), 0
        self.ids, self.first, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _word_numbers(self, text: str) -> np.ndarray:
        number = self.words.__getitem__
        if self.cut is None or not self.cut.search(text):
            return np.fromiter(map(number, WORDS.findall(text)), np.int64)
        found: list[int] = []
        for k, part in enumerate(self.cut.split(text)):
            found += [number((part,))] if k % 2 else map(number, WORDS.findall(part))
        return np.array(found, np.int64)

    def _encode_new(self) -> None:
        new = list(self.words)[self.done:]
        if not new:
            return
        plain = [w.encode() for w in new if isinstance(w, str)]
        ids, counts = self.encoder.encode_words(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        special = [k for k, w in enumerate(new) if not isinstance(w, str)]
        if special:  # a special token is one id of its own, put after the others
            every = np.ones(len(new), np.int64)
            first = np.empty(len(new), np.int64)
            ordinary = np.setdiff1d(np.arange(len(new)), special)
            every[ordinary] = counts
            first[ordinary] = np.cumsum(counts) - counts
            first[special] = len(ids) + np.arange(len(special))
            ids = np.append(ids, [self.encoder.special[new[k][0]] for k in special]).astype(np.uint32)
            counts = every
        else:
            first = np.cumsum(counts) - counts
        self.first = np.append(self.first, first + len(self.ids))
        self.count = np.append(self.count, counts)
        self.ids = np.append(self.ids, ids)
        self.done = len(self.words)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        if len(self.words) > MAX_WORDS:
            self._forget()
        numbered = [self._word_numbers(t) for t in texts]
        self._encode_new()
        for words in numbered:
            count = self.count[words]
            ends = np.cumsum(count)
            shift = np.repeat(self.first[words] - (ends - count), count)
            yield self.ids[shift + np.arange(len(shift))]


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``tokens`` (ids packed as little-endian unsigned 32-bit integers) and ``n_tokens`` to each row.

    The ids are those of the vocabulary's own library without special tokens
    being added; special tokens written in a text are recognised.  With
    ``decoded``, a column of that name holds the text decoded from the ids.

    Null and empty texts have no tokens.  Rows, repeated ones too, are kept as
    they are, in any number; other columns pass through, but existing columns
    with the names of the new ones are replaced.  ``vocabulary_file`` is read on
    the driver; the tasks get the encoder made of it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(PairIndexEncoder(f.read()))
    added = ["tokens", "n_tokens", *([decoded] if decoded else [])]
    rest = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c not in added or c == text])
    schema = T.StructType([f for f in rest.schema if f.name not in added] + [
        T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
        + ([T.StructField(decoded, T.StringType())] if decoded else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        texts = TextEncoder(encoder)
        for batch in in_slices(batches, 250):
            ids = list(texts.encode([t or "" for t in batch.column(text).to_pylist()]))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in added}
            columns["tokens"] = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            columns["n_tokens"] = pa.array([len(x) for x in ids], pa.int64())
            if decoded:
                columns[decoded] = pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rest.mapInArrow(run, schema)
