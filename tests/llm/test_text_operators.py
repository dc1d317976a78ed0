"""The text operators against plain versions, on small made-up rows with missing, empty, repeated and very long texts."""

import collections
import hashlib
import math
import os

import numpy as np
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tavola.llm import bpe, embeddings, exact_dedup, importance, language_id, language_model, packing, pii, repeats, simhash

SCHEMA = "doc_id long, text string, kept string, _text string"  # the last two clash with names that operators use
PASSAGE = "This made-up passage of well over one hundred bytes stands in several of the documents, so that it has to go. "
TEXTS = [
    None, "", "  ", "a b", "A b", "a b", "one two three four", PASSAGE + "first", "second " + PASSAGE, PASSAGE * 3, "xyz " * 400,
    "é ü 😀 日本 " * 50, "word" * 5000, " ".join(f"w{i}" for i in range(3000)), "write to a.b@example.com or +1 (766) 555-4138", "a b",
]
ROWS = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_exact_duplicates_even_when_fingerprints_collide(docs):
    groups = collections.defaultdict(list)
    for i, text, *_ in ROWS:
        groups[text or ""].append(i)
    expected = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t, *_ in ROWS)
    for fingerprints in (exact_dedup.fingerprint_column, lambda text: F.lit(7).cast("long")):
        assert sorted(tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs, fingerprints=fingerprints).collect()) == expected


def test_fingerprints_combine():
    a, b = os.urandom(1_500_000), b"tail" * 3000
    whole = exact_dedup.combine(exact_dedup.fingerprint(a), len(a), exact_dedup.fingerprint(b))
    assert (whole == exact_dedup.fingerprint(a + b)).all()


def test_simhash_groups(docs):
    def plain(text):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t or "") for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    expected = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected


def test_different_texts_stay_where_ids_are_missing_or_repeat(spark, tmp_folder):
    texts = ["one two three four five", "quite another text than that", "red green blue yellow black"]
    rows = [(i, text) for i in (None, 7) for text in (f"{t} {i}" for t in texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    kept = corpus_pipeline.without_near_copies(spark, spark.read.parquet(f"{tmp_folder}/documents.parquet"), tmp_folder)
    assert {r["text"] for r in kept.collect()} == {text for _, text in rows}


def test_close_fingerprints_are_linked_in_full_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_FULL", 20)  # so that nodes are divided
    rng = np.random.default_rng(3)
    near = np.uint64(99) ^ (np.uint64(1) << rng.integers(0, 64, (300, 2), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    codes = np.unique(np.concatenate([near, rng.integers(0, 1 << 63, 200, dtype=np.uint64)]))
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in codes.astype(np.int64)], "code long"))
    place = {int(c): i for i, c in enumerate(codes.astype(np.int64))}
    found = [(place[r["a"]], place[r["b"]]) for r in links.collect()]
    true = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3)
    labels = simhash.local_components(len(codes), *np.array(found).T)
    assert (labels == simhash.local_components(len(codes), *true)).all()


def test_tokens_equal_the_library_and_decode(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in bpe.round_trip(docs, vocabulary).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_packing_is_gapless(docs, vocabulary):
    rows = packing.pack(packing.token_pieces(docs, vocabulary, capacity=64).cache(), capacity=64, group_pieces=50).collect()
    sequences, texts = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
    for pieces in (*map(sorted, sequences.values()), *map(sorted, texts.values())):
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
    assert all(sum(p[1] for p in s) <= 64 for s in sequences.values()) and len(texts) == len(ROWS)
    assert all(sum(p[1] for p in t) == t[0][2] for t in texts.values())


def check_repeats(rows, texts):
    seen = set()
    for row in sorted(rows):
        data, last, kept = (texts[row["doc_id"]] or "").encode(), -100, bytearray()
        for at in range(len(data)):
            string = data[at : at + 100]
            if len(string) == 100:
                last = at if string in seen else last
                seen.add(string)
            if at - last >= 100:
                kept.append(data[at])
        assert bytes(row["kept"]) == bytes(kept) and row["n_removed"] == len(data) - len(kept), row["doc_id"]


def test_repeated_passages(docs):
    check_repeats(repeats.remove_repeats(docs).collect(), TEXTS)


@pytest.mark.parametrize("texts", [["a" * 200], ["one " + "-" * 150, "another " + "-" * 170]])
def test_repeats_in_texts_that_end_in_equal_bytes(spark, texts):
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    check_repeats(repeats.remove_repeats(rows).collect(), texts)


def test_a_common_line_in_different_surroundings_is_shared_out(spark, monkeypatch):
    around = [hashlib.sha256(bytes([i % 256, i // 256])).hexdigest() for i in range(600)]
    texts = [f"{a} the same made-up line of over fifty bytes in every text {b}" for a, b in zip(around[::2], around[1::2], strict=True)]
    texts += texts[:3]

    def few(rows, length, compare=repeats._removed):
        if sum(map(len, rows["counts"])) > 100 * 8:
            raise ValueError("too many runs in one range")
        return compare(rows, length)

    monkeypatch.setattr(repeats, "_CROWD", 20, raising=False)
    monkeypatch.setattr(repeats, "_removed", few)
    cloudpickle.register_pickle_by_value(repeats)  # so that workers use the changed module
    try:
        check_repeats(repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect(), texts)
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)


def test_model_scores(docs):
    words = {i: (t or "").encode().lower().split() + [b""] for i, t, *_ in ROWS}
    train = [w for i, w in words.items() if i % 4]
    one = collections.Counter(x for w in train for x in w)
    two = collections.Counter(p for w in train for p in zip([b"", *w], w))
    total = one.total() + len(one) + 1
    for row in language_model.score_documents(docs, F.col("doc_id") % 4 != 0, smoothing=2.0).collect():
        w = words[row["doc_id"]]
        base = [(one[x] + 1) / total for x in w]
        score = sum(math.log10((two[p] + 2 * q) / (one[p[0]] + 2)) for p, q in zip(zip([b"", *w], w), base))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(w), sum(one[x] > 0 for x in w), one.total())
        assert math.isclose(row["base_score"], sum(map(math.log10, base))) and math.isclose(row["score"], score)


def test_languages(spark):
    rows = [("the cat and the dog with them", "en"), ("der hund und die katze mit ihnen", "de"), ("nothing", None), (None, "en")]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("the dog",), ("und die",), ("12 !?",), (None,)], "text string")
    assert [r["lang_pred"] for r in language_id.identify(texts, profiles).collect()] == ["en", "de", "und", "und"]


def test_personal_data(docs, spark):
    # Numbers and addresses are made up; those that pass a checksum are the usual examples.
    text = "IBAN DE89370400440532013000, DE88370400440532013000; 4111 1111 1111 1111, 4111 1111 1111 1112; 0.1.2.999 10.0.0.1"
    row = pii.mask(pii.find(spark.createDataFrame([(text,)], "text string"))).first()
    assert row["text"] == "IBAN [iban], DE88370400440532013000; [card], 4111 1111 1111 1112; 0.1.2.999 [ip]"
    assert {s["kind"] for r in pii.find(docs).collect() for s in r["spans"]} == {"email", "phone"}


@pytest.mark.parametrize(
    ("text", "masked"),
    [  # made-up numbers
        ("call 555-123-4567 or 555-765-4321", "call [national_phone] or [national_phone]"),
        ("555-123-4567 (mobile)", "[national_phone] (mobile)"),
        ("ssn 123-45-6789,123-45-6788,123-45-6787,123-45-6786", "ssn [social_security],[social_security],[social_security],[social_security]"),
        ("123-45-6789 123-45-6788 123-45-6787 is my SSN", "[social_security] [social_security] [social_security] is my SSN"),
        (f"call {'x' * 40} 555-123-4567 {'x' * 40} call", f"call {'x' * 40} 555-123-4567 {'x' * 40} call"),
    ],
)
def test_context_words_on_both_sides_of_personal_data(spark, text, masked):
    row = pii.mask(pii.find(spark.createDataFrame([(text,)], "text string"))).first()
    assert row["text"] == masked and len(row["spans"]) == masked.count("[")


def test_words_and_their_beginnings_have_different_ngrams():
    grams = dict(zip(*map(np.ndarray.tolist, language_id.ngram_counts("ab, a")), strict=True))
    a, b, border = ord("a"), ord("b"), 1

    def packed(*letters):
        return sum(letter << 21 * i for i, letter in enumerate(reversed(letters)))

    assert grams == {
        a: 2, b: 1, packed(border, a): 2, packed(a, b): 1, packed(b, border): 1, packed(a, border): 1,
        packed(border, a, b): 1, packed(a, b, border): 1, packed(b, border, a): 1, packed(border, a, border): 1,
    }


def test_importance_prefers_trusted_texts(spark):
    rows = [(i, "good plain words " * 5 if i % 2 else f"spam {'!' * (i % 7 + 1)} offer " * 5) for i in range(200)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = importance.learn_ratios(docs, docs.filter("doc_id % 2 = 1 and doc_id < 100"))
    result = importance.resample(docs, ratios, 0.4).collect()
    kept = [r["doc_id"] for r in result if r["kept"]]
    assert len(result) == 201 and len(kept) == 80 and all(i % 2 for i in kept)


def test_near_embeddings(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    points = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1, base[:5]])
    rows = [(i, p.tolist(), i % 40 % 3) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, points[0].tolist(), None)]
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.arange(len(points)) % 40 % 3
    label[80:] = np.arange(80, 85) % 40 % 3
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert [got[i] for i in range(len(points))] == links.tolist() and all(got[i] == 0 for i in range(900, 904))


def test_links_count_on_both_sides_when_one_search_misses_them(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_CELL_ROWS", 1)  # many small cells, so that searches miss some neighbours
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 32))
    points = np.concatenate([base, base + rng.normal(size=base.shape) * 0.19])
    rows = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id int, embedding array<double>, label int")
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicates(rows, recall=0.9).collect()}
    assert all(links[i] == links[i + 400] if links[i][0] else links[i + 400][0] == 0 for i in range(400))
    assert sum(n for n, _ in links.values()) > 500


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == simhash.near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == packing.pack(packing.token_pieces(none, vocabulary)).count() == 0
    assert importance.resample(none, importance.learn_ratios(none, none), 0.5).count() == 0 and language_id.learn_profiles(none, lang="kept") == {}


def test_pieces_of_very_long_texts_are_whole(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b " * 600_000), (2, "a"), (3, "b a " * 600_000)], "doc_id long, text string").coalesce(1)
    pieces = packing.token_pieces(docs, vocabulary).drop("ids").toPandas()
    for _, own in pieces.groupby("doc_id"):
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    assert pieces.groupby("doc_id")["doc_tokens"].first().gt([1_200_000, 1, 1_200_000]).all()
