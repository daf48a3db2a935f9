"""Packing into sequences: every token has one place, and few sequences are used."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import packing


def check_ways(counts, ways):
    size, used, sequences = len(counts) - 1, np.zeros_like(counts), 0
    for repeats, pieces in ways:
        assert repeats > 0 and sum(length * n for length, n in pieces) <= size
        for length, n in pieces:
            used[length] += repeats * n
        sequences += repeats
    assert (used == counts).all()
    return sequences


def test_filling_uses_every_piece_and_little_room():
    rng = random.Random(1)
    for _ in range(200):
        counts = np.zeros(101, np.int64)
        for _ in range(rng.randint(0, 300)):
            counts[min(100, int(rng.paretovariate(0.8)))] += rng.choice([1, 1, 5])
        tokens = int((counts * np.arange(101)).sum())
        used = check_ways(counts, packing.fill(counts))
        # No packing can do better than a share of all tokens, or one long piece in each sequence.
        least = max(-(-tokens // 100), int(counts[51:].sum()))
        assert least <= used <= least * 1.1 + 1


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[7, 2, 1]] = 1, 1, 0
    counts[3] = 0
    assert packing.fill(counts) == [(1, [(7, 1), (2, 1)])]
    # 6 + 3 leaves room for one more token; 2 + 2 fill it.
    counts[:] = 0
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.fill(counts)[0] == (1, [(6, 1), (2, 2)])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["the", "Étude", "don't", "12345", "x" * 40, "…", "\n", "naïve", "<|endoftext|>"]
    found = [None, "", " ", "word " * 900, "word " * 900, "a" * 700]
    return found + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]


def test_documents_survive_packing(spark, texts):
    """Columns named like results don't get in the way; repeated and null ids are kept apart."""
    docs = spark.createDataFrame([(i // 2 if i > 1 else None, t, "clash", "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, offset string, row string")
    size, definition = 64, packing.read_tokenizer()
    placed = packing.place(packing.cut(docs, definition, size), size)
    rows = placed.collect()
    assert {r["row"] for r in rows} == {"own"}
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    expected = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts)
    whole, filled = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == r["piece"] * size
        assert len(ids) == size or r["start"] + len(ids) <= r["start"] + size
        filled.setdefault(r["sequence_id"], []).append((r["offset"], ids))
        whole.setdefault((r["doc_id"], r["piece"]), []).append(ids)
    assert sum(len(i) for v in whole.values() for i in v) == sum(map(len, expected))
    joined = {}
    for sequence, parts in filled.items():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= size
        joined[sequence] = [i for _, ids in sorted(parts) for i in ids]
    assembled = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(placed).collect()}
    assert assembled == joined
    single = [sum((i for r in sorted((r for r in rows if r["doc_id"] == d), key=lambda r: r["piece"]) for i in [np.frombuffer(r["ids"], "<u4").tolist()]), [])
              for d in [r["doc_id"] for r in rows if r["piece"] == 0] if d is not None and sum(r["doc_id"] == d and r["piece"] == 0 for r in rows) == 1]
    assert all(ids in expected for ids in single)


def test_words_encode_as_whole_texts_do(monkeypatch, texts):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    odd = ["a\x1cb", "e\u0301 e \u0301", "x\u2003y\x85z", "don 't", "ΟΔΟΣ ΟΔΟΣ.", "İstanbul", "\u0301start", "12 34a5"]
    rng = random.Random(3)
    odd += ["".join(rng.choice("aé1' .\n\u0301\u200b\xa0ΣI") for _ in range(30)) for _ in range(300)]
    odd += ["".join(rng.choice("aZé1'sT×÷ßÿǅŸİı.,_-²ſ \x1d") for _ in range(30)) for _ in range(300)]
    odd += ["".join(map(chr, range(start, start + 64))) for start in range(0, 0x2100, 64)]
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    for text in [t or "" for t in texts] + odd:
        ids = np.frombuffer(packing.encoder(definition).encode([text])[0], "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_wrong_lengths_and_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.place(packing.cut(empty, packing.read_tokenizer())).count() == 0
    for length in (0, 5, None):
        with pytest.raises(ValueError):
            packing.place(spark.createDataFrame([(length,)], "length int"), 4)


def test_a_common_length_is_numbered_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_BITS", 3)
    placed = packing.place(spark.range(1000).select(F.lit(3).alias("length")), 10)
    assert placed.distinct().count() == 1000
    assert placed.agg(F.max("sequence_id")).first()[0] == 333
