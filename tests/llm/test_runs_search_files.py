"""Periodic runs, ranked search and token files against plain versions, on small made-up rows."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tavola.llm import jobs, runs, search, token_files, token_ids

SCHEMA = "doc_id long, text string, runs string, m string, _text string"  # the last three clash with names that operators use
REST = ("x", "y", "z")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(24, 3 * period) and i > start:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    ordered = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, p in ordered for i in range(s + p, s + n)}
    return ordered, " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_texts():
    """Random words in which some stretches repeat themselves, and odd texts."""
    chosen = random.Random(4)
    texts = [None, "", " \n", "a", "a " * 24, "a " * 23, "é b ü " * 40, "one two three " * 5000, "A a " * 20]
    for size in [30, 100, 300, 700] * 12:
        letters = chosen.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
        words = [chosen.choice(letters) for _ in range(size)]
        for _ in range(chosen.randrange(4)):
            start, period = chosen.randrange(size), chosen.randrange(1, size // 4)
            for i in range(start + period, chosen.randrange(start, size)):
                words[i] = words[i - period]
        texts.append("\t".join(words))
    return texts + texts[-3:]


def test_runs_equal_a_plain_search(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(None if i == 5 else i // 2, text, *REST) for i, text in enumerate(texts)], SCHEMA)
    got = collections.Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in runs.periodic_runs(docs).collect())
    expected = collections.Counter()
    for i, text in enumerate(texts):
        found, collapsed = plain_runs(re.findall("[^\x20\x09-\x0d]+", text or "")) if i != 7 else ([(0, 15000, 3)], "one two three")
        expected[None if i == 5 else i // 2, tuple(found), collapsed] += 1
    assert got == expected
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_has_most_periods_then_comes_first(spark):
    texts = [("a " * 23 + "b", None), ("a b " * 12 + "x " + "c d " * 12, (0, 24, 2, 12000)), ("a b " * 12 + "x " + "y " * 25, (25, 25, 1, 25000))]
    rows = jobs.run_digests(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    for row in rows:
        assert tuple(row["start length period exponent_milli".split()[i]] for i in range(4)) == (texts[row["doc_id"]][1] or (None,) * 4)


def test_every_difference_is_covered():
    assert {(a - b) % runs.MODULUS for a in runs.COVER for b in runs.COVER} == {*range(runs.MODULUS)}


def plain_search(texts, queries, k):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")]

    counts = [(i, collections.Counter(terms(t))) for i, t in texts]
    counts = [(i, c) for i, c in counts if c]
    size, total = len(counts), sum(c.total() for _, c in counts)
    for item, query in queries:
        scores = []
        for i, held in counts:
            m = 50 + 50 * held.total() * size // total
            score = 0
            for term in {*terms(query)} & {*held}:
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                score += weight * (10**9 * held[term] // (1000 * held[term] + 20 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("limits", [(2000, 4_000_000, 50_000), (2, 50, 5)])  # the second divides queries, indexes and visits
def test_search_equals_a_plain_ranking(spark, monkeypatch, request, limits):
    for name, value in zip(("QUERIES", "_POSTINGS", "_VISIT"), limits, strict=True):
        monkeypatch.setattr(search, name, value)
    cloudpickle.register_pickle_by_value(search)  # so that workers use the changed module
    request.addfinalizer(lambda: cloudpickle.unregister_pickle_by_value(search))
    chosen = random.Random(2)
    vocabulary = ["Die", "die", "été", "x1", "x-2", "日本", *"abcdefgh"]
    texts = [(i, " ".join(chosen.choices(vocabulary, k=chosen.choice([1, 5, 5, 40, 300])))) for i in range(150)]
    texts += [(200 + i, texts[i][1]) for i in range(60)] + [(None, "a b"), (300, None), (301, ""), (302, "-.-")]
    queries = [(1, "DIE a"), (2, "été, x1; 日本 b b"), (2, "a"), (3, "nowhere"), (4, None), (None, "2 x h g")]
    docs = spark.createDataFrame([(*row, *REST) for row in texts], SCHEMA).repartition(3)
    found = search.search(docs, spark.createDataFrame(queries, "item_id int, text string"), k=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(texts, queries, 20), key=str)
    assert search.search(docs.limit(0), spark.createDataFrame(queries, "item_id int, text string")).count() == 0
    assert search.search(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_token_files_hold_all_texts_in_order(spark, vocabulary, tmp_folder):
    library = Tokenizer.from_file(vocabulary)
    texts = [(i, f"text {i} 日本 " * (i % 7)) for i in range(100, 0, -1)] + [(7, "again"), (None, "no id"), (None, None), (500, "long " * 300_000)]
    docs = spark.createDataFrame([(*row, *REST) for row in texts], SCHEMA).repartition(5)
    token_files.write(docs, vocabulary, f"{tmp_folder}/new")
    rows = sorted(token_files.read(spark, f"{tmp_folder}/new").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, *sorted(i for i, _ in texts if i is not None)]
    at, expected = 0, collections.Counter((i, *library.encode(t or "", add_special_tokens=False).ids, 0) for i, t in texts)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        expected[row["doc_id"], *ids] -= 1
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        at += len(ids)
    assert not any(expected.values())
    token_files.write(docs.limit(0), vocabulary, f"{tmp_folder}/none")
    assert token_files.read(spark, f"{tmp_folder}/none").count() == 0


def test_token_file_checksums(spark, vocabulary, tmp_folder):
    spark.createDataFrame([(2, "b"), (1, "a a")], "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    ids = [[*Tokenizer.from_file(vocabulary).encode(t, add_special_tokens=False).ids, 0] for t in ("a a", "b")]
    sums = [zlib.crc32(np.array(row, "<u4").tobytes()) for row in ids]
    got = sorted(map(tuple, jobs.token_file_contents(spark, tmp_folder, vocabulary).collect()))
    assert got == [(1, 0, 3, sums[0]), (2, 3, 2, sums[1])]


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b <|endoftext|>" + " " * 5000 + "<|endoftext|>  c", "acgt" * 250_000])
def test_long_stretches_encode_like_the_library(vocabulary, text):
    library = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.array_equal(token_ids.load(vocabulary).ids(text), library)
    assert np.array_equal(np.frombuffer(next(iter(jobs.bpe.load(vocabulary).encode_batch([text]))), "<u4"), library)
