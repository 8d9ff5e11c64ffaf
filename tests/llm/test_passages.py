"""Repeated passages against a plain version.  All texts are made up for the tests."""

import random
import re

import pytest

from ticketlens.llm import line_dedup

SCHEMA = "doc_id long, text string, removed string"


def plain(rows):
    """Texts without runs of 25 words or more whose sentences and lines all occurred before."""
    seen, results = set(), {}
    for key, text in sorted(rows):
        kept, run, n = [], [], 0
        for piece in re.findall(r"[^\n.]*(?:\.\s+|\n|\.?$)", text or ""):
            normal = " ".join(piece.lower().split())
            if normal and normal in seen:
                run.append(piece)
                n += len(normal.split())
                continue
            if normal:
                seen.add(normal)
                kept += [*(run if n < 25 else []), piece]
                run, n = [], 0
            else:
                (run if run else kept).append(piece)
        results[key] = "".join([*kept, *(run if n < 25 else [])])
    return results


def sentence(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    passage, common = [sentence(rnd, 10) for _ in range(6)], sentence(rnd, 24)
    rows = []
    for k in range(120):
        own = [sentence(rnd, rnd.randint(3, 20)) for _ in range(8)]
        at = rnd.randrange(8)
        own[at:at] = passage[rnd.randrange(3):rnd.randint(3, 6)] if k % 2 else [common]
        rows.append((k, "".join(s + rnd.choice([" ", "\n"]) for s in own)))
    return rows + [(500, ""), (501, None), (502, rows[3][1]), (503, f"{common} {common}\n{common}"), (504, "a. b\n" * 3000)]


def test_passages_equal_a_plain_version(spark, rows):
    df = spark.createDataFrame([(*r, "") for r in rows] + [(None, rows[1][1], "")], SCHEMA).repartition(6)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(df).collect()}
    assert found.pop(None).text == rows[1][1] and found[501].text is None
    texts, expected = dict(rows), plain(rows)
    assert {k: re.sub(r"\s+", " ", r.text or "").strip() for k, r in found.items()} == {
        k: re.sub(r"\s+", " ", t).strip() for k, t in expected.items()}
    assert all(len(texts[k] or "") == len(r.text or "") + sum(s.end - s.start for s in r.removed) for k, r in found.items())
    assert found[502].text == "" and sum(bool(r.removed) for r in found.values()) > 40


def test_scripts_without_spaces_and_repeated_keys(spark):
    paragraph = "この段落には空白がないので、文字の数で長さを測ります。二つ目の文もここにあります。三つ目の文が続いて、それで終わります。"
    df = spark.createDataFrame([(1, f"始め。\n{paragraph}", ""), (2, f"別の始め。\n{paragraph}終わり。", ""), (2, f"別の始め。\n{paragraph}終わり。", "")],
                               SCHEMA)
    assert sorted(r.text for r in line_dedup.remove_repeated_passages(df).collect()) == sorted(
        [f"始め。\n{paragraph}", "別の始め。\n終わり。", "別の始め。\n終わり。"])


def test_no_documents(spark):
    assert line_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
