"""Words one edit apart, against a comparison of all pairs.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from ticketlens.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:k] + a[k + (len(a) == len(b)):] == b[:k] + b[k + 1:] for k in range(len(b)))


def plain(counts, ratio=10):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root[w]) for w in counts}


@pytest.fixture(scope="module")
def counts():
    rnd = random.Random(4)
    words = Counter({"".join(rnd.choice("abé") for _ in range(rnd.choice([7, 7, 8, 9, 12]))): rnd.choice([2, 3, 30, 400, 9000])
                     for _ in range(500)})
    for w in list(words)[:150]:  # chains of variants, and insertions next to equal letters
        at = rnd.randrange(len(w))
        words.setdefault(w[:at] + w[at] + w[at:], max(2, words[w] // 15))
    for k in (5000, 5001):
        words["x" * k] = k
    return dict(words)


@pytest.mark.parametrize("bucket_words", [2, 30, 2000])
def test_variants_equal_all_pairs(spark, counts, bucket_words, monkeypatch):
    monkeypatch.setattr(variants, "BUCKET_WORDS", bucket_words)
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in variants.group_variants(df).collect()}
    assert found == plain(counts)
    assert len({r[4] for r in found.values()}) < len(found) and any(r[2] and found[r[2]][2] for r in found.values())


def test_counting_words(spark):
    texts = [None, "", "Naïveté NAïVETé naÏveté", "reading Readings reading7reading", "Reading\nréading ", "x" * 50000, "x" * 50000]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n long")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{7,}", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    assert {r.word: r.n for r in variants.count_words(df).collect()} == {w: n for w, n in expected.items() if n > 1}


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert variants.group_variants(variants.count_words(empty)).collect() == []
