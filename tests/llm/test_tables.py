"""The operators on small tables with odd rows: nulls, empty and repeated texts, no rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import (backoff_model, bpe, decontaminate, language, near_copies, repeats, secret_scan, shards, toxicity,
                          vector_graph)

KIND = "doc_id long, text string, score string, token_ids string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(4)]
    edited = base[0].split()
    edited[50] = "edited"
    found = [None, "", "", "123 !", "x" * 199, "y" * 200, "z" * 900, base[0], base[0], " ".join(edited), base[1] * 2]
    for _ in range(20):
        piece = rng.choice(base)
        at = rng.randint(0, 200)
        found.append(piece[at : at + rng.randint(150, 330)] + " " + " ".join(word() for _ in range(30)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that have the names of results must not get in the way."""
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], KIND)


def test_repeats_equal_brute_force(docs, texts, monkeypatch):
    data = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    expected = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((len(d), sum(gone), sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    for places in (2_000, 3):  # with 3, most anchors are settled by counting
        monkeypatch.setattr(repeats, "GROUP_PLACES", places)
        found = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()}
        assert [found[i] for i in range(len(data))] == expected


def test_near_copies(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    assert len(classes) == docs.count()
    assert classes[7] == classes[8] == classes[9] == 7
    assert classes[1] == classes[2] == 1 and classes[0] == 0 and classes[10] == 10


def test_near_copies_among_others_with_a_common_passage(spark, monkeypatch):
    """Texts 20 and 21 only share sketches that smaller and larger ids hold too, which are similar to neither."""
    passage = [f"common{i}" for i in range(60)]
    rest = [[f"text{text}word{i}" for i in range(40)] for text in range(42)]
    rest[21] = list(rest[20])
    rest[21][::4] = [f"other{i}" for i in range(10)]
    table = spark.createDataFrame([(i, " ".join(passage + words)) for i, words in enumerate(rest)], "doc_id long, text string")
    for texts in (4096, 1):  # with 1, the texts with one sketch are compared in parts
        monkeypatch.setattr(near_copies, "PART_TEXTS", texts)
        assert {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(table).collect()} == {i: i for i in range(42)} | {21: 20}


def test_word_scores(docs, texts):
    found = backoff_model.score_texts(docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3 != 0).alias("learn"))).collect()
    tokens = [[*backoff_model.words_of(t or ""), backoff_model.END] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 3 for w in words)
    total = counts.total()
    for row in found:
        words = tokens[row["id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row["score"] < 0


def test_near_copies_with_up_to_a_fifth_of_words_replaced(spark):
    """Single pairs, with replacements scattered evenly, are found at each share of edits."""
    rng = random.Random(9)
    word, rows = lambda: f"w{rng.randint(0, 10**6)}", []
    for percent in (5, 10, 15, 19, 20):
        for _ in range(100):
            words = [word() for _ in range(300)]
            rows.append(" ".join(words))
            for place in rng.sample(range(300), 3 * percent):
                words[place] = word()
            rows.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(table).collect()}
    found = [sum(classes[i] == classes[i + 1] for i in range(start, start + 200, 2)) for start in range(0, 1000, 200)]
    assert min(found) >= 96 and sum(found) >= 490


def plain_score(words, counts, total, distinct):
    """Log10 probability of a text by the model's formula, from counts of all n-grams of the training texts."""
    left = lambda before: sum(n - backoff_model.DISCOUNT for gram, n in counts.items() if gram[:-1] == before and n >= 2)
    score = 0
    for i, word in enumerate(words):
        chance = (counts[word,] + 1) / (total + distinct + 1)
        for before in (tuple(words[i - n : i]) for n in (1, 2) if i >= n):
            if counts[before] >= (1 if len(before) == 1 else 2):
                own = counts[*before, word]
                chance = ((own - backoff_model.DISCOUNT if own >= 2 else 0) + (counts[before] - left(before)) * chance) / counts[before]
        score += math.log10(chance)
    return score


def test_rare_word_pairs_count_in_a_large_table(spark, monkeypatch):
    """Pairs and triples that were read twice among 60,000 other words raise the score of a text."""
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(backoff_model, "STRETCH_KEYS", 20_000)
    rng = random.Random(8)
    rows = [" ".join(f"w{rng.randint(0, 20_000)}" for _ in range(300)) for _ in range(200)]
    rows[3] += " red green blue"
    rows[150] += " red green blue red"
    held_out = ["red green blue", "blue green red", "green blue w1 red green", "", "never read"]
    table = spark.createDataFrame([(i, t, i < 200) for i, t in enumerate(rows + held_out)], "id long, text string, learn boolean").repartition(3)
    found = {r["id"]: r for r in backoff_model.score_texts(table).collect()}
    counts = Counter()
    for text in rows:
        words = [*backoff_model.words_of(text), backoff_model.END]
        counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    single = [n for gram, n in counts.items() if len(gram) == 1]
    for i, text in enumerate(held_out, 200):
        assert found[i]["score"] == pytest.approx(plain_score([*backoff_model.words_of(text), backoff_model.END], counts, sum(single), len(single)))
    assert found[200]["score"] > found[200]["base_score"] + 4


def test_shards_are_even_and_gapless(docs):
    rows = shards.shuffle_into_shards(docs.unionByName(docs), 7, rows_per_block=3).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert len(rows) == 2 * docs.count() and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_test_items_with_edits(spark, docs, texts):
    item = texts[7][100:300]
    benchmark = spark.createDataFrame([(1, item[:90] + "?" + item[91:]), (2, None), (3, "short"), (4, "q w " * 30)], "item_id long, text string")
    found = {r["doc_id"]: [i["item_id"] for i in r["items"]] for r in decontaminate.match_items(docs, benchmark).collect()}
    assert found[7] == found[8] == [1] and found[0] == found[1] == found[6] == []


def test_languages(spark):
    rng = random.Random(6)
    words = {"aa": ["the", "and", "thing", "with"], "bb": ["der", "und", "schon", "nicht"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    some = spark.createDataFrame([(1, "the thing", "x"), (2, "nicht schon und", "x"), (3, "12 .", "x"), (4, None, "x")], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language.identify(some, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert not found[3]["accepted"] and found[4]["score"] == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(size=16) * 0.2).tolist() for c in centres for _ in range(15)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8]
    table = spark.createDataFrame(list(enumerate([*vectors, vectors[0], *odd])), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in vector_graph.link_vectors(table).collect()}
    unit = np.array([*vectors, vectors[0]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= vector_graph.LEAST_COSINE).sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i in range(len(unit))])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert all(found[len(unit) + i]["n_links"] == 0 and found[len(unit) + i]["kept"] for i in range(len(odd)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    ranks = bpe.read_ranks()
    results = [near_copies.near_copy_classes(none), repeats.remove_repeats(none), shards.shuffle_into_shards(none, 3), secret_scan.scan(none),
               bpe.decode(bpe.encode(none, ranks), ranks), toxicity.score(none, toxicity.learn_weights(none, labels)),
               language.identify(none, language.learn_languages(none.withColumn("lang", F.lit("en")))),
               backoff_model.score_texts(none.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("learn"))),
               vector_graph.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               decontaminate.match_items(none, none.select(F.col("doc_id").alias("item_id"), "text"))]
    assert [r.count() for r in results] == [0] * len(results)
