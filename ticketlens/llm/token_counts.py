"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves at places where white space follows another
character.  Words of a byte-level vocabulary never reach across such a place,
so the tokens of a text are the sum over its leaves.  A segment tree keeps the
sums of lengths and tokens.  An edit finds its leaves through the length sums,
encodes only those (and a neighbour when the edit changes the boundary), and
updates the sums above them.

The leaves and their counts are columns of a table.  Write it after each round
of edits: the next one reads it and encodes only what that round changes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.secret_scan import _vocabulary
from ticketlens.llm.tables import in_slices

#: Characters after which a leaf ends at the next boundary.
LEAF_CHARS = 250

_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


class TokenTree:
    """Segment tree over the leaves of one text, with sums of characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], leaf_chars: int = LEAF_CHARS):
        self.count, self.encoded_chars, self.leaf_chars = count, 0, leaf_chars
        leaves = self._cut(text)
        self._grow(leaves, [self._tokens(leaf) for leaf in leaves])

    @classmethod
    def of_leaves(cls, leaves: list[str], tokens: list[int], count: Callable[[str], int],
                  leaf_chars: int = LEAF_CHARS) -> TokenTree:
        """The tree of leaves whose tokens are known; encodes nothing."""
        tree = cls("", count, leaf_chars)
        tree._grow(leaves, tokens)
        return tree

    def _cut(self, text: str) -> list[str]:
        leaves, at = [], 0
        while at < len(text):
            cut = _BOUNDARY.search(text, at + self.leaf_chars)
            end = cut.start() if cut else len(text)
            leaves.append(text[at:end])
            at = end
        return leaves

    def _grow(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = list(leaves) or [""]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        if leaves:
            self.sums[self.size:self.size + len(leaves)] = np.column_stack([[len(leaf) for leaf in leaves], tokens])
        below = self.size
        while below > 1:
            self.sums[below // 2:below] = self.sums[below:2 * below:2] + self.sums[below + 1:2 * below:2]
            below //= 2

    def counted_leaves(self) -> tuple[list[str], list[int]]:
        """The leaves that hold text and their tokens; those that edits made long are cut again."""
        leaves, tokens = [], []
        for leaf, n in zip(self.leaves, self.sums[self.size:, 1].tolist()):
            parts = self._cut(leaf) if len(leaf) > 4 * self.leaf_chars else [leaf] * bool(leaf)
            leaves += parts
            tokens += [n] if len(parts) == 1 else [self._tokens(part) for part in parts]
        return leaves, tokens

    def _tokens(self, text: str) -> int:
        self.encoded_chars += len(text)
        return self.count(text) if text else 0

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the position there; the end of the text is in the last leaf."""
        at, node = min(max(at, 0), self.chars), 1
        while node < self.size:
            node *= 2
            if at >= self.sums[node, 0] and self.sums[node + 1, 0]:
                at -= int(self.sums[node, 0])
                node += 1
        return node - self.size, at

    def _set(self, leaf: int, text: str) -> None:
        node = self.size + leaf
        new = np.array([len(text), self._tokens(text)], np.int64)
        change, self.leaves[leaf] = new - self.sums[node], text
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` (exclusive) by ``new``; both are cut to the text."""
        start = min(max(start, 0), self.chars)
        (first, a), (last, b) = self._find(start), self._find(min(max(end, start), self.chars))
        text = self.leaves[first][:a] + new + self.leaves[last][b:]
        for k in range(first + 1, last + 1):
            self._set(k, "")
        # A neighbour joins in where white space no longer begins the right one after another character.
        while (k := next((k for k in range(first - 1, -1, -1) if self.leaves[k]), None)) is not None and (
                not text or text[0] not in " \n"):
            text = self.leaves[k] + text
            self._set(first, "")
            first = k
        while (k := next((k for k in range(last + 1, len(self.leaves)) if self.leaves[k]), None)) is not None and (
                not text or text[-1].isspace()):
            text += self.leaves[k]
            self._set(k, "")
            last = k
        self._set(first, text)


EDITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                  T.StructField("text", T.StringType())]))


COUNTS = ("n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded")
_LEAVES = [T.StructField("leaves", T.ArrayType(T.StringType())), T.StructField("leaf_tokens", T.ArrayType(T.LongType()))]
_ARROW_LEAVES = (pa.list_(pa.string()), pa.list_(pa.int64()))


def _counter(df: DataFrame, ranks_file: str) -> Callable[[], Callable[[str], int]]:
    with open(ranks_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(_vocabulary(f.read()))

    def counter() -> Callable[[str], int]:
        encode = shared.value.encode_ordinary
        return lambda text: len(encode(text))

    return counter


def token_trees(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Put ``leaves`` and ``leaf_tokens`` in place of each text: its parts in order, and the tokens of each.

    One row per input row, with all its other columns, but for columns that have
    these two names already.  Null and empty texts have no leaves.
    ``ranks_file`` is a tiktoken rank file, read on the driver.
    """
    counter = _counter(docs, ranks_file)
    kept = [c for c in docs.columns if c not in (text, "leaves", "leaf_tokens")]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter()
        for batch in in_slices(batches):
            rows = [TokenTree(value.as_py() or "", count).counted_leaves() for value in batch.column(len(kept))]
            leaves = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(_ARROW_LEAVES)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *leaves], [*kept, "leaves", "leaf_tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields[:-1], *_LEAVES]))


def edit_trees(trees: DataFrame, ranks_file: str, key: str = "doc_id", edits: str = "edits") -> DataFrame:
    """Apply a round of edits to the leaves of ``token_trees`` or of an earlier round.

    ``edits`` is an array of (start, end, text), applied one after the other;
    positions are characters of the text as the edits before it left it.
    Returns ``key``, ``n_tokens`` (before), ``n_tokens_edited``,
    ``n_chars_edited``, ``n_chars_encoded`` (the characters that the edits made
    it encode) and the new ``leaves`` and ``leaf_tokens``.

    One row per input row.  Null edit lists count as no edits, null parts of an
    edit as 0 or the empty text, null leaves as the empty text; positions beyond
    the text mean its end.  Other columns are ignored.
    """
    counter = _counter(trees, ranks_file)
    trees = trees.select(F.col(key), "leaves", "leaf_tokens", F.col(edits).cast(EDITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter()
        for batch in in_slices(batches):
            rows = []
            for leaves, tokens, changes in zip(*batch.columns[1:]):
                tree = TokenTree.of_leaves(leaves.as_py() or [], tokens.as_py() or [], count)
                before = tree.tokens
                for e in changes.as_py() or []:
                    if e:
                        tree.edit(e["start"] or 0, e["end"] or 0, e["text"] or "")
                new = tree.counted_leaves()
                rows.append((before, tree.tokens, tree.chars, tree.encoded_chars, *new))
            kinds = [pa.int64()] * len(COUNTS) + [*_ARROW_LEAVES]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *COUNTS, "leaves", "leaf_tokens"])

    return trees.mapInArrow(run, T.StructType([trees.schema[key], *[T.StructField(n, T.LongType()) for n in COUNTS], *_LEAVES]))


def count_tokens(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text",
                 edits: str = "edits") -> DataFrame:
    """Token counts of each text before and after its edits, as ``edit_trees`` gives them, without keeping the leaves."""
    trees = token_trees(docs.select(F.col(key), F.col(edits), F.col(text)), ranks_file, text)
    return edit_trees(trees, ranks_file, key, edits).select(key, *COUNTS)
