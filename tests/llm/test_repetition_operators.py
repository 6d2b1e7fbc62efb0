"""Runs, exact copies and collocations against brute-force versions, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from vitalmerge.llm import exact_dedup, periodic_runs, phrase_mining

RANDOM = random.Random(11)
CLASHING = "doc_id long, text string, lang string, n int, batch int, row int, copies int"  # names used inside the operators


def plain_runs(words):
    """Every period tried at every place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repetitive_words():
    words, size = [], RANDOM.choice([20, 60, 300, 700])
    while len(words) < size:
        unit = RANDOM.choices("ab" if RANDOM.random() < 0.5 else "abcdefgh", k=RANDOM.randint(1, 60))
        words += (unit * 7)[: int(len(unit) * RANDOM.uniform(1, 6))]
        words += RANDOM.choices("abcdefghijkl", k=RANDOM.randint(0, 20)) + words[-RANDOM.randint(1, 90) :]
    return words


@pytest.mark.parametrize("appended", [1, 7, 64, 1 << 16])
def test_runs_equal_a_search_of_every_period(monkeypatch, appended):
    monkeypatch.setattr(periodic_runs, "SLICE", appended)
    for _ in range(60):
        words = repetitive_words()
        assert periodic_runs.find_runs([w.encode() for w in words]) == plain_runs(words)


def test_runs_of_documents(spark):
    rows = [(1, "x " + "a\tb  c " * 9 + "a d", "en", 1, 1, 1, 1), (2, None, None, 1, 1, 1, 1), (2, None, None, 1, 1, 1, 1), (3, " \n", "en", 1, 1, 1, 1), (None, "é " * 24, "en", 1, 1, 1, 1)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, CLASHING))
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == [(0, [(0, 24, 1)], "é"), (1, [(1, 28, 3)], "x a b c d"), (2, [], ""), (2, [], ""), (3, [], "")]
    best = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    assert tuple(best[1])[1:6] == (1, 1, 28, 3, 9333) and best[2].start is None
    assert best[1].runs_sha256 == hashlib.sha256(b"1,28,3\n").hexdigest() and best[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def fates(found):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str)


def test_deliveries_against_a_stored_index(spark, tmp_path):
    first = spark.createDataFrame([(i, t, "en", 1, 1, 1, 1) for i, t in [(5, "a \n b"), (3, "a b"), (7, None), (7, None), (None, ""), (None, "zz"), (8, " a b")]], CLASHING)
    second = spark.createDataFrame([(i, t, "en", 1, 1, 1, 1) for i, t in [(1, "a b"), (2, "new"), (2, "new")]], CLASHING)
    index = exact_dedup.open_index(spark, "text_index", f"{tmp_path}/index", 10)
    stored = [(3, 3, 2, True), (5, 3, 2, False), (7, 7, 3, False), (7, 7, 3, True), (8, 8, 1, True), (None, 7, 3, False), (None, None, 1, True)]
    added = [(1, 3, 1, False), (2, 2, 2, False), (2, 2, 2, True)]
    for _ in range(2):  # loading a delivery again changes nothing
        assert fates(exact_dedup.deduplicate(first, index, "monday")) == stored
        assert fates(exact_dedup.deduplicate(second, index, "tuesday's")) == added
    assert exact_dedup.deduplicate(first.limit(0), index, "empty").isEmpty()
    spark.sql(f"DROP TABLE {index}")  # the files stay, as after a restart
    again = exact_dedup.open_index(spark, "text_index", f"{tmp_path}/index", 10)
    assert not any(r[3] for r in fates(exact_dedup.deduplicate(second, again, "wednesday")))


def test_frequent_copies_are_found_like_rare_ones(spark, monkeypatch, tmp_path):
    texts = [RANDOM.choice(["same", "same", *map(str, range(40))]) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "en", 1, 1, 1, 1) for k, t in enumerate(texts)], CLASHING)
    sizes = Counter(texts)
    want = sorted([(k, texts.index(t), sizes[t], k == texts.index(t)) for k, t in enumerate(texts)], key=str)
    for share in (2, 20, 1000):
        monkeypatch.setattr(exact_dedup, "FREQUENT_SHARE", share)
        index = exact_dedup.open_index(spark, f"copies_{share}", f"{tmp_path}/{share}", 300)
        assert fates(exact_dedup.deduplicate(docs, index, "all")) == want


def plain_collocations(rows, least=10, top=2000):
    times, words, ranked = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            times.update((lang or "und", tuple(found[i : i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    often = {k: a for k, a in times.items() if len(k[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in often.items():
        for q in (p[:2], p[1:]) if len(p) == 3 else ():
            longer[lang, q] = max(a, longer[lang, q])
    for (lang, p), a in often.items():
        if len(p) == 3 or 100 * longer[lang, p] < 50 * a:
            score, cut = min((10**6 * a * a // (times[lang, p[:k]] * times[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), times[lang, p[:cut]], times[lang, p[cut:]]))
    return {(lang, k + 1, p.decode(), -a, left, right, words[lang], -s) for lang, all_ in ranked.items() for k, (s, a, p, left, right) in enumerate(sorted(all_)[:top])}


@pytest.mark.parametrize("batch_bytes", [3000, 32_000_000])
def test_collocations_equal_plain_counts(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(phrase_mining, "BATCH_BYTES", batch_bytes)
    vocabulary = ["New", "York", "city", "of", "the", "é", "the,", "end.", "a\tb", "x\nx"]
    rows = [(k, " ".join(RANDOM.choices(vocabulary, range(10, 0, -1), k=RANDOM.randint(0, 90))), RANDOM.choice(["en", "fr", None]), 1, 1, 1, 1) for k in range(200)]
    rows += [(900, None, "en", 1, 1, 1, 1), (901, "the " * 3000, "de", 1, 1, 1, 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, CLASHING).repartition(3)
    assert {tuple(r) for r in phrase_mining.collocations(docs).collect()} == plain_collocations([(r[2], r[1]) for r in rows])
    assert phrase_mining.collocations(docs, top=5).groupBy("lang").count().where("count > 5").isEmpty()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], CLASHING)
    assert periodic_runs.summarise_runs(periodic_runs.periodic_runs(empty)).isEmpty() and phrase_mining.collocations(empty).isEmpty()
