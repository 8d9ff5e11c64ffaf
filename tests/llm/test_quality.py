"""Quality counts against a plain version, and limits that follow the texts.  All texts are made up for the tests."""

import random
import re

import pytest

from ticketlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)}
    seen, lines, again = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines, again = lines + 1, again + (line in seen)
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, again, len(repeated)]


def prose(rnd, n, longest=7):
    return " ".join("".join(rnd.choice("abcdéfgh") for _ in range(rnd.randint(2, longest))) for _ in range(n))


def test_counts_equal_a_plain_version(spark):
    rnd = random.Random(1)
    eight = prose(rnd, 8)
    texts = [None, "", " \n\t\n", "one", eight, f"{eight} {eight}", f"{eight}\n{eight}\n \n{eight} ", "a " * 30, "A a " * 9,
             "東京 #1 <b>&amp;</b> x\x85y \U0001f600", "a b\na b\n a b\n\n\n", prose(rnd, 20000), "x" * 100000]
    texts += [" ".join(rnd.choice("abc") for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    df = spark.createDataFrame([(k, t, None, None, "own") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r[0]: list(r[1:]) for r in quality.measure(df, "doc_id").collect()}
    texts[11] = None  # too long for the plain version
    assert found.pop(11)[0] == 20000
    assert found == {k: plain_counts(t) for k, t in enumerate(texts) if k != 11}


@pytest.fixture(scope="module")
def judged(spark):
    """Two sources with words of different length, each with texts of the other kind, and odd rows."""
    rnd = random.Random(2)
    rows = [(k, prose(rnd, 60, 5 if k % 2 else 25), "en", f"source{k % 2}", "own") for k in range(400)]
    rows += [(1000, prose(rnd, 60, 25), "en", "source1", ""), (1001, prose(rnd, 60, 5), "en", "source0", ""),
             (1002, prose(rnd, 60, 9), "en", "new", ""), (1003, " $$ ".join(prose(rnd, 60, 5).split()), "en", "new", ""),
             (1004, None, None, None, None), (None, prose(rnd, 60, 5), None, None, None), (1005, prose(rnd, 19), "en", "new", ""),
             (1, prose(rnd, 60, 5), "en", "source1", "")]
    return rows, quality.judge(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()


def test_limits_follow_the_source(judged):
    rows, found = judged
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[k].kept for k in range(400))
    assert by_id[1000].unusual == by_id[1001].unusual == ["chars_per_word"]
    assert not by_id[1000].kept and not by_id[1000].base_failed


def test_small_groups_take_the_limits_of_their_language(judged):
    by_id = {r.doc_id: r for r in judged[1]}
    assert by_id[1002].kept and by_id[None].kept
    assert by_id[1003].unusual == ["symbols_per_word"]
    assert by_id[1004].base_failed and by_id[1005].base_failed and not by_id[1005].kept


def test_sketches_merge(spark):
    rnd = random.Random(3)
    rows = [(k, prose(rnd, rnd.randint(5, 50)), "en", "a" if k % 3 else "b", "") for k in range(300)]
    measured = quality.measure(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", "source").cache()
    halves = [quality.sketch(measured.where(c), "lang", "source") for c in ("doc_id < 100", "doc_id >= 100")]
    merged, whole = quality.limits(halves[0].union(halves[1]), "lang"), quality.limits(quality.sketch(measured, "lang"), "lang")
    assert merged.collect() == whole.collect() != []


def test_no_documents(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).collect() == []
