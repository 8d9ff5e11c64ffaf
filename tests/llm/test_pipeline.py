"""The document pipeline on small tables; all texts and credentials are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, tokens string"
WORDS = {"en": "the and river stone walks under bright morning with seven quiet birds that sing over green hills of home".split(),
         "fr": "le et rivière pierre marche sous clair matin avec sept oiseaux calmes qui chantent sur les collines vertes du pays".split()}


def prose(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "es"]) for _ in range(n))


def stored(spark, folder, rows, items):
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_documents_pass_all_stages(spark, tmp_path):
    rnd = random.Random(8)
    texts = {k: (prose(rnd, lang, rnd.randint(60, 120)), lang) for k in range(60) for lang in [rnd.choice(["en", "fr"])]}
    item, copied = prose(rnd, "en", 45), texts[3][0]
    key = "password=Zq81xV9w7Kp"
    texts |= {
        100: (copied, "en"), 101: (f"{copied} end", None), 102: (f"{prose(rnd, 'en', 50)} {item} {prose(rnd, 'en', 9)}", "en"),
        103: (f"{prose(rnd, 'fr', 50)} {key} {prose(rnd, 'fr', 30)}", "fr"), 104: (None, "en"), 105: ("", None),
        106: ("Это короткий текст на другом языке, которого нет в корпусе. " * 3, None), 107: (prose(rnd, "en", 60_000), None),
        108: ("12345 !!", "en")}
    rows = [(k, text, lang, rnd.choice([None, "", "a.example", "b.example"]), len(text or "")) for k, (text, lang) in texts.items()]
    rows += [rows[5], (None, prose(rnd, "en", 80), "en", None, None)]
    result = stored(spark, tmp_path, rows, [(1, item), (2, None), (3, "")])
    assert set(result.columns) == {"doc_id", "text", "lang", "source", "n_chars", "score", "tokens", "n_tokens"}
    found = result.collect()
    kept = [*range(60), 5, 103, 107]
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted(kept) and len(found) == len(kept) + 1
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in found:
        text = r.text if r.doc_id is None else texts[r.doc_id][0].replace(key, "[SECRET]")
        assert r.text == text and (r.n_chars == len(text))
        assert vocabulary.decode(np.frombuffer(r.tokens, "<u4").tolist(), skip_special_tokens=False) == text


@pytest.mark.parametrize("items", [[], [(1, "one two three four five six")]])
def test_no_documents(spark, tmp_path, items):
    assert stored(spark, tmp_path, [], items).count() == 0
