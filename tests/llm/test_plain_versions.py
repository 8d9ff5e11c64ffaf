"""Benchmark leaks and languages against plain versions; all texts are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm import decontamination, language_id


def words(rnd, n):
    return ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 7))) for _ in range(n)]


def best_alignment(item, text):
    """Smith-Waterman score by the textbook's table."""
    above, best = [0.0] * (len(text) + 1), 0.0
    for a in item:
        row = [0.0]
        for k, b in enumerate(text):
            row.append(max(0.0, above[k] + (1 if a == b else -0.5), above[k + 1] - 0.5, row[k] - 0.5))
        above, best = row, max(best, *row)
    return best


def test_leaks_equal_an_alignment_of_every_item_with_every_text(spark):
    rnd = random.Random(12)
    items = [words(rnd, rnd.randint(12, 40)) for _ in range(8)]
    items.append(items[0])
    texts = []
    for k in range(60):
        part = list(rnd.choice(items))
        for _ in range(rnd.randint(0, 4)):  # edits leave some run of three words
            at = rnd.randrange(len(part))
            part[at:at + rnd.randint(0, 1)] = words(rnd, rnd.randint(0, 2))
        texts.append(words(rnd, rnd.randint(0, 80)) + part[:rnd.choice([4, len(part), len(part)])] + words(rnd, rnd.randint(0, 80)))
    texts += [texts[1], words(rnd, 20_000) + items[2], []]
    docs = spark.createDataFrame([(k, " ".join(t), "x", 1.0) for k, t in enumerate(texts)], "doc_id long, text string, item_id string, score double")
    tests = spark.createDataFrame([(k, " ".join(t), 7) for k, t in enumerate(items)], "item_id long, text string, doc_id long")
    found = {}
    for r in decontamination.find_leaks(docs.union(docs.where("doc_id = 1")), tests).collect():
        found[r.doc_id, r.item_id] = max(r.score, found.get((r.doc_id, r.item_id), 0))
    scores = {(d, k): best_alignment(item, text) / len(item) for d, text in enumerate(texts) for k, item in enumerate(items)
              if set(item) & set(text)}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.5} and len(found) > 40


def test_languages_equal_a_plain_product_of_the_evidence(spark):
    rnd = random.Random(13)
    letters = {"de": "abcdefgh", "es": "efghijkl", "fr": "ghijklmn"}

    def text(lang, n):
        return " ".join("".join(rnd.choice(letters[lang]) for _ in range(5)) for _ in range(n))

    model = language_id.fit(spark.createDataFrame([(text(x, 30), x) for x in letters for _ in range(30)], "text string, lang string"))
    hosts = [None, "", "a.example.fr", "b.example.fr", "x.example.de", "plain", "n.example.com"]
    rows = [(k, rnd.choice([None, "", "12", "a", "ж", text("es", 400), *[text(x, rnd.randint(1, 4)) for x in letters]]),
             rnd.choice([None, "", "fr-CA", " DE", "xx"]), rnd.choice(hosts)) for k in range(300)]
    found = language_id.identify(spark.createDataFrame(rows + rows[:9], "doc_id long, text string, declared string, host string"), model,
                                 declared=F.col("declared"), host=F.col("host"))
    rows += rows[:9]

    def softmax(x):
        return np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    names, likelihood = list(model.languages), []
    for _, value, *_ in rows:
        data = np.frombuffer((value or "").encode(), np.uint8)
        grams = language_id._buckets(data) if len(data) > 2 else np.zeros(0, int)
        likelihood.append(model.log_likelihood[:, grams].sum(axis=1, dtype=float) * min(1, 60 / max(len(grams), 1)))
    lettered = [bool(re.search(r"[^\W\d_]", r[1] or "")) for r in rows]

    def domain(host):
        return ".".join(host.split(".")[-2:]) if "." in host else ""

    def count(chosen):
        return sum((softmax(x) for x, r, ok in zip(likelihood, rows, lettered) if ok and chosen(r[3])), np.zeros(len(names)))

    def named(lang, sure):
        return np.log([sure if x == lang else (1 - sure) / len(names) for x in names]) if lang in names else 0

    world = (count(lambda h: True) + 1) / (count(lambda h: True).sum() + len(names))
    expected = {}
    for (k, _, declared, host), own, ok in zip(rows, likelihood, lettered):
        prior = world
        if host is not None and count(lambda h: h == host).any():
            for n in (count(lambda h: h is not None and domain(h) == domain(host)), count(lambda h: h == host)):
                prior = (n + 10 * prior) / (n.sum() + 10)
        suffix = (host or "").rpartition(".")[2] if "." in (host or "") else None
        logs = np.log(prior) + own + named((declared or "").strip().lower()[:2], 0.9) + named(suffix, 0.7)
        chances = softmax(np.append(logs, np.log(1e-3)))
        expected[k] = ([*names, "und"][int(chances.argmax())], chances.max()) if ok else ("und", 1.0)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        language, confidence = expected[r.doc_id]
        assert (r.language, r.kept) == (language, language != "und") and abs(r.confidence - confidence) < 1e-6
