"""The operators' inner functions against plain versions, on rows made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from lodestar.llm import bpe, decontaminate, near_copies, secret_scan, shards, toxicity
from lodestar.llm.hashes import mix, stretch_hashes


def edit_rows(a, b, free_start=False):
    """Last row of the plain edit distance table."""
    row = [0] * (len(b) + 1) if free_start else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_encoding_equals_the_reference_library():
    tiktoken = pytest.importorskip("tiktoken")
    words = bpe.vocabulary(bpe.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "a" * 5000, "<|endoftext|>", "\x1c \x85\n\n x"]
    for _ in range(500):
        letters = rng.choice(["ab", "aab \n", "héà€ 12", "'s xX  ,", "的是 不了人"])
        texts.append("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))))
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert words.decode(ids) == text.encode()


def test_a_long_run_of_letters_takes_little_memory():
    tiktoken = pytest.importorskip("tiktoken")
    words = bpe.vocabulary(bpe.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefgh") for _ in range(1_000_000))
    tracemalloc.start()
    ids = words.encode([text])[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    assert most < 200_000_000


def test_encoder_appends_and_rewinds():
    words = bpe.vocabulary(bpe.read_ranks())
    encoder = bpe.PrefixEncoder(words)
    encoder.extend(b"unbeliev")
    encoder.extend(b"able")
    whole = bpe.PrefixEncoder(words)
    whole.extend(b"unbelievable")
    assert encoder.packed() == whole.packed()
    encoder.rewind(5)
    encoder.extend(b"ievable")
    assert encoder.packed() == whole.packed()


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(500):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 12)))
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 30)))
        row = edit_rows(item, text, free_start=True)
        assert decontaminate.closest_end(item, text) == (min(row), row.index(min(row)))


def test_alignment_within_a_band():
    rng = random.Random(3)
    for _ in range(1000):
        a, b = (np.array([rng.randint(0, 3) for _ in range(rng.randint(0, 9))], np.uint64) for _ in range(2))
        most = rng.randint(0, 9)
        assert near_copies.aligned_within(a, b, most) == (edit_rows(a.tolist(), b.tolist())[-1] <= most)


def test_sketches_equal_plain_ones(monkeypatch):
    """The two smallest shingles of each hash function in text order; a usual text takes one step for all functions."""
    steps = []
    monkeypatch.setattr(near_copies, "mix", lambda values: steps.append(len(values)) or mix(values))
    rng = np.random.default_rng(5)
    for size, functions in ((1, 128), (4, 128), (7, 128), (500, 128), (3000, 21), (20_000, 8)):
        words = rng.integers(0, 2**60, size).astype(np.uint64)
        starts = np.arange(max(1, size - 4))
        shingles = stretch_hashes(words, starts, np.minimum(starts + 5, size))
        expected = near_copies._SEEDS[:, 0]
        places = [np.sort(np.argsort(shingles * seed, kind="stable")[:2]) for seed in expected]
        for place in np.array(places).T:
            expected = mix(expected * np.uint64(31) + shingles[place])
        steps.clear()
        assert near_copies.sketches_of(words).tolist() == expected.view(np.int64).tolist()
        assert max(steps) == functions
    assert len(near_copies.sketches_of(words[:0])) == 0


def test_secrets_equal_plain_expressions():
    # Made-up fragments of credentials.
    parts = ["password", "PassWd", "secreTOKEN", "api_key", '"', " ", "  ", "=", ":", "abcdef12", "é", "AKIA", "AKIAABCDEFGHIJKLMN",
             "0123456789abcdef", "ABCDEF", "deadbeef" * 4, "f", "ghp_"]
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        plain = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        plain += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = [s for s in secret_scan.find_secrets(text) if s[2] in ("assign", "access", "hex")]
        assert found == sorted(plain, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_communication_matrix_is_exact():
    rows = [100, 0, 37, 5]
    matrix = np.array(shards.communication_matrix(rows, 7, seed=1))
    assert matrix.sum(axis=1).tolist() == rows
    assert matrix.sum(axis=0).max() - matrix.sum(axis=0).min() <= 1


def test_clause_patterns():
    assert toxicity.match_clause("he said you are not an idiot") == "insult at a target, denied and reported"
    assert toxicity.match_clause("what an idiot") == "insult"
    assert toxicity.match_clause("a fine day") is None
    assert toxicity.match_patterns("You idiot. You are kind.") == {"insult at a target": 1}
    assert toxicity.match_patterns("") == {}
