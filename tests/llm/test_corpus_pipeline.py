"""All stages of the corpus pipeline on a small corpus made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(3, 8))) for _ in range(600)]
INSULTS = ["zorvex", "quimpel", "wuxnarf", "yuptoss"]  # invented, so that no real insult stands here


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts by id, the ids that should go, and the packed result."""
    os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(60) for k in range(150)}
    toxic = {k: f"{prose(20)} {' '.join(RANDOM.sample(INSULTS, 3))} {prose(20)}" for k in range(200, 260)}
    question = prose(30)
    original = prose(100)
    copies = {300: original, 301: original, 302: original.replace(original.split()[50], "changed", 1)}
    leaks = {310: f"{prose(40)} {question} {prose(40)}", 311: f"{prose(40)} {' '.join(w if k % 6 else 'edited' for k, w in enumerate(question.split()))} {prose(40)}"}
    odd = {320: f"{prose(10)} jane.doe@example.org and 10.20.30.40 {prose(10)}", 321: None, 322: "", 323: " \n"}
    texts |= toxic | copies | leaks | odd
    rows = [(k, t, "en", "s", None if t is None else len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in texts if k < 300], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    return texts, {*toxic, 301, 302, *leaks}, pieces


def test_unwanted_documents_go_and_all_others_stay(corpus):
    texts, unwanted, pieces = corpus
    assert {p.doc_id for p in pieces} == set(texts) - unwanted


def test_kept_texts_are_whole_but_for_personal_data(corpus):
    from tokenizers import Tokenizer

    texts, _, pieces = corpus
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    parts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        parts.setdefault(p.doc_id, []).append(np.frombuffer(p.token_ids, "<u4"))
    for doc, ids in parts.items():
        wanted = (texts[doc] or "").replace("jane.doe@example.org", "[EMAIL]").replace("10.20.30.40", "[IP]")
        assert np.concatenate(ids).tolist() == tokenizer.encode(wanted, add_special_tokens=False).ids + [1]
