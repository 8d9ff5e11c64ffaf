"""Operators on texts, checked against plain versions of what they compute.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticketlens.llm import (
    bpe, decontamination, jaccard_join, language_id, repeats, secret_scan, token_counts,
)
from ticketlens.sources.store import written

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, kept string, n long"
ODD = [None, "", " ", "\n\n", "one", "aaaaaaaaaaaaaaaa aaaa", "naïve café 東京 \U0001f600  x", "don't  we'll\t 12345 !!",
       "a<|endoftext|>b", "x" * 5000, "   y\x85z \x1c."]


def words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, equal and near copies, repeated passages, a null key and columns with clashing names."""
    rnd = random.Random(3)
    texts = ODD + [words(rnd, rnd.choice([1, 3, 5, 6, 8, 9, 12, 40, 300])) for _ in range(120)]
    passage = words(rnd, 60)
    for k in range(20, 60):
        own = texts[k].split()
        own[rnd.randrange(len(own))] = "changed"
        texts += [texts[k], " ".join(own), f"{words(rnd, 9)} {passage} {words(rnd, k)}", f"{words(rnd, 7)}\n{passage}\n"]
    return list(enumerate(texts)), spark.createDataFrame(
        [(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, texts[30], "x", 1)], SCHEMA).repartition(5)


def test_encoding_equals_the_vocabulary_library_and_decodes(spark, docs):
    rows, df = docs
    library = Tokenizer.from_file(JSON)
    for row in bpe.encode(df, JSON, decoded="back").where("doc_id IS NOT NULL").collect():
        text = rows[row.doc_id][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(row.tokens[k:k + 4], "little") for k in range(0, len(row.tokens), 4)] == ids
        assert (row.n_tokens, row.back, row.kept) == (len(ids), text, "x")


def groups_by_all_pairs(rows):
    """Number of shingles and least linked id of each text."""
    sets = {}
    for k, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {k: k for k in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(s), group[k]) for k, s in sets.items()}


def test_jaccard_groups_equal_all_pairs(spark, docs):
    rows, df = docs
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df).collect()}
    assert found.pop(None)[1] is None
    assert found == groups_by_all_pairs(rows)


@pytest.mark.parametrize("with_original", [True, False])
def test_differently_edited_copies_group_as_all_pairs_do(spark, with_original):
    rnd = random.Random(5)
    original = words(rnd, 110).split()
    texts = [" ".join(original)] * with_original
    for k in range(250):
        copy = original[:rnd.choice([110, 110, 100, 90])]
        for at in rnd.sample(range(len(copy)), k % 6):
            copy[at:at + 1] = rnd.choice([[], [words(rnd, 1)], ["often", "added"]])
        texts.append(" ".join(copy))
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = groups_by_all_pairs(rows)
    assert len({g for _, g in expected.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df).collect()} == expected


def test_boundary_moves_with_cost():
    assert jaccard_join.boundary({}) == 0
    assert jaccard_join.boundary({1: 1000, 2: 1000}) > 0
    assert jaccard_join.boundary({16: 1000}) < 16


def test_repeats_equal_a_scan_of_all_strings(spark, docs):
    rows, df = docs
    seen, expected = set(), {}
    for k, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\x01" * 100
            seen.add(data[at:at + 100])
        expected[k] = bytes(b for b, g in zip(data, gone) if not g)
    found = {r.doc_id: r for r in repeats.remove_repeats(df).collect()}
    assert bytes(found.pop(None).kept).decode() == rows[30][1]
    assert {k: bytes(r.kept) for k, r in found.items()} == expected
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found.values())


@pytest.mark.parametrize("bucket_runs", [0, 20, 1000])
def test_a_phrase_in_many_contexts_may_exceed_what_a_task_holds(spark, bucket_runs):
    rnd = random.Random(8)
    phrase, passage = words(rnd, 40)[:60], words(rnd, 40)[:110]
    texts = [f"{words(rnd, 30)}{phrase}{words(rnd, 30)}" for _ in range(60)]
    texts += [f"{words(rnd, 30)}{passage}{words(rnd, 30)}" for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    covered = {(r.doc_id, at) for r in repeats.repeated_spans(df, bucket_runs=bucket_runs).collect()
               for at in range(r.start, r.end)}
    seen, expected = set(), set()
    for k, text in enumerate(texts):
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                expected |= {(k, x) for x in range(at, at + 100)}
            seen.add(text[at:at + 100])
    assert covered == expected and len({k for k, _ in expected}) == 39


def test_edited_counts_equal_a_new_count(spark):
    encode = secret_scan._vocabulary(open(RANKS, "rb").read()).encode_ordinary
    rnd = random.Random(5)
    for _ in range(150):
        text = " ".join([words(rnd, rnd.randint(0, 40)), rnd.choice(["", "\n\n  x", "é!  ", "12 "]), words(rnd, 5)])
        tree = token_counts.TokenTree(text, lambda s: len(encode(s)), leaf_chars=12)
        for _ in range(6):
            a, b = rnd.randint(0, len(text)), rnd.randint(0, len(text) + 3)
            new = rnd.choice(["", " ", "  ", "\n", "word", " a b ", "'s", "9"])
            text = text[:a] + new + text[max(a, b):]
            tree.edit(a, b, new)
            assert (tree.text(), tree.chars, tree.tokens) == (text, len(text), len(encode(text)))
    df = spark.createDataFrame([(1, None, None), (2, "a b", [(99, None, " c")])],
                               "doc_id long, text string, edits array<struct<start: long, end: long, text: string>>")
    assert sorted(tuple(r)[:4] for r in token_counts.count_tokens(df, RANKS).collect()) == [(1, 0, 0, 0), (2, 2, 3, 5)]


def test_a_second_round_of_edits_encodes_only_what_it_changes(spark):
    encode = secret_scan._vocabulary(open(RANKS, "rb").read()).encode_ordinary
    rnd = random.Random(6)
    texts = {1: words(rnd, 5000), 2: None, 3: "", 4: "一" * 3000, 5: words(rnd, 60)}
    # The first round puts long texts in, the second changes one word of each.
    rounds = [[(10, 12, " " + words(rnd, 900))], [(3000, 3004, "word"), None, (None, 0, None)]]
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items() for _ in range(2)], "doc_id long, text string, leaves string")
    state = written(token_counts.token_trees(df, RANKS), "trees")
    for number, changes in enumerate(rounds):
        edits = spark.createDataFrame([(k, changes) for k in texts if k != 5],
                                      "doc_id long, edits array<struct<start: long, end: long, text: string>>")
        state = written(token_counts.edit_trees(state.join(edits, "doc_id", "left"), RANKS), "trees")
        assert state.count() == 2 * len(texts)
        for r in state.collect():
            text = before = texts[r.doc_id] or ""
            for start, end, new in [e for e in changes if e and r.doc_id != 5]:
                text = text[:start or 0] + (new or "") + text[max(start or 0, end):]
            assert ("".join(r.leaves), r.n_tokens, r.n_tokens_edited) == (text, len(encode(before)), len(encode(text)))
            assert r.n_tokens_edited == sum(r.leaf_tokens) and r.n_chars_edited == len(text)
            if number and r.doc_id != 4:  # text without spaces has a single leaf
                assert r.n_chars_encoded < 5 * token_counts.LEAF_CHARS
        texts = {r.doc_id: "".join(r.leaves) for r in state.collect()}
    assert token_counts.token_trees(df.where("false"), RANKS).count() == 0


def test_secrets(spark):
    random_part = hashlib.sha256(b"1").hexdigest()[:18]  # made up, opens nothing
    texts = ["password=abcdef12 and token: 'abc'", f"x AKIA{'A1' * 8} {'ab12' * 7}", f"key Zq{random_part.upper()}xV9w7",
             f"{'0f' * 16} some_long_identifier_of_2024", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan(df, RANKS).collect()}
    assert found == {0: [("assign", 0, 17)], 1: [("access", 2, 22), ("hex", 23, 51)], 2: [("random", 4, 29)],
                     3: [("hex", 0, 32)], 4: [], 5: []}
    assert [r.text for r in secret_scan.redact(df, RANKS).orderBy("doc_id").collect()][:1] == [
        "[SECRET] and token: 'abc'"]


def test_time_grows_in_proportion_to_the_finds():
    vocabulary = secret_scan._vocabulary(open(RANKS, "rb").read())
    rnd = random.Random(7)  # the strings are made up and open nothing
    text = " ".join(rnd.choice(["%032x" % rnd.getrandbits(128), "token=abcdef12", f"key {rnd.getrandbits(160):X}q"]) for _ in range(150_000))
    began = time.process_time()
    found = secret_scan.find_secrets(text, vocabulary)
    assert time.process_time() - began < 60 and len(found) > 140_000
    assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))


def test_random_strings_need_no_digit(spark):
    key = "qZtWxKjRvBnHgYpLmDcFsXkQ"  # made up, opens nothing
    texts = [f"use {key} here", "class AbstractUserAccountSettingsManager", "some-long-name-of-words-only", "-" * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan(df, RANKS).collect()}
    assert found == {0: [("random", 4, 28)], 1: [], 2: [], 3: []}


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    rnd = random.Random(11)
    items = [(k, words(rnd, 40)) for k in range(5)] + [(8, None), (9, "two words")]
    edited = items[1][1].split()
    edited[10], edited[25] = "other", "thing and"
    texts = [words(rnd, 300), f"Él: {words(rnd, 50)} {items[0][1].upper()}. {words(rnd, 9)}", " ".join(edited), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(df, tests).collect()}
    assert set(found) == {(1, 0), (2, 1)} and found[1, 0].score == 1 and 0.8 < found[2, 1].score < 1
    assert texts[1][found[1, 0].start:found[1, 0].end].lower() == items[0][1]
    assert decontamination.find_leaks(df.limit(0), tests).count() == 0
    assert decontamination.find_leaks(df, tests.limit(0)).count() == 0


def test_languages(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    train, held = df.where("doc_id % 2 = 0"), df.where("doc_id % 2 = 1")
    model = language_id.fit(train)
    found = language_id.identify(held, model).join(held, "doc_id")
    assert found.where("language = lang").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(1, None, "fr", "a.example.fr"), (2, "", None, None), (3, "1234 !!", "en", ""),
                                 (4, "on", "fr-CA", "x.example.fr")], "doc_id long, text string, lang string, host string")
    from pyspark.sql import functions as F
    marked = language_id.identify(odd, model, declared=F.col("lang"), host=F.col("host")).collect()
    assert {r.doc_id: (r.language, r.kept) for r in marked} == {
        1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("fr", True)}
    assert language_id.fit(df.limit(0)).languages == ()


def test_an_address_suffix_decides_between_close_languages(spark):
    both = "la de un"  # words of two languages
    docs = spark.createDataFrame([(k, f"{both} {own}", lang) for k in range(300) for lang, own in (("fr", "eau"), ("es", "agua"))],
                                 "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    pages = spark.createDataFrame([(1, both, "news.example.fr"), (2, both, "news.example.es")], "doc_id long, text string, host string")
    from pyspark.sql import functions as F
    assert {r.doc_id: r.language for r in language_id.identify(pages, model, host=F.col("host")).collect()} == {1: "fr", 2: "es"}


def test_rare_languages_are_learned_from_a_large_corpus(spark):
    rnd = random.Random(2)
    japanese = ["これは日本語で書かれた短い文章です。", "日本語の文章はここにもあります。"]
    rows = [(k, words(rnd, 20), "en") for k in range(4000)] + [(4000 + k, t, "ja") for k, t in enumerate(japanese)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(df, sample_rows=40)
    assert model.languages == ("en", "ja")
    found = {r.doc_id: (r.language, r.kept) for r in language_id.identify(df, model).where("doc_id >= 3999").collect()}
    assert found == {3999: ("en", True), 4000: ("ja", True), 4001: ("ja", True)}


def test_list_entries_are_shuffled_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    jaccard_join._list_entries(docs, "doc_id", "text", 5, 0, 75, np.array([], np.uint64)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
