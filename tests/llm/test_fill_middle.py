"""Fill-in-the-middle texts against a plain version that cuts the whole string."""

import hashlib
import random
import re

import pytest

from lodestar.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(key, text):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, two, share, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or share % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if order % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = ["a", "é", "€uro", " ", "  ", "\n", "\x0b", "\x85", "\xa0", "<", "<P", ">", "😀", "word"]
    found = [None, "", " ", "\n\n", "word", " word ", "with <M> inside", "long " * 5000]
    return found + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 80))) for _ in range(400)]


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_stored_texts_are_cut_at_any_unit(texts, frame_bytes):
    for text in texts[:60]:
        text = (text or "")[:300]
        units = UNITS.findall(text)
        stored = fill_middle.StoredText.of(text.encode(), frame_bytes)
        assert stored.size == len(units)
        start = stored.seek(0)
        for k in range(len(units) + 1):
            place, before = stored.seek(k), "".join(units[:k])
            assert place[2] == len(before)
            assert b"".join(fill_middle.stream(b"".join(stored.between(start, place)))).decode() == before


def test_equals_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", "kept") for i, t in enumerate(texts)], "doc_id long, text string, frames string, own string")
    done = fill_middle.digests(fill_middle.read_outputs(fill_middle.rearrange(fill_middle.store(docs), "doc_id")))
    rows = done.collect()
    assert len(rows) == len(texts) and {r["own"] for r in rows} == {"kept"}
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        expected = plain_version(r["doc_id"], text)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output_text"]) == expected
        assert r["restored"] == text
        assert r["output_sha256"] == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, "one two three")], "doc_id long, text string")
    rows = fill_middle.rearrange(fill_middle.store(docs), "doc_id", rate=100).collect()
    assert rows[0] == rows[1] and rows[0]["form"] != "plain"
    assert fill_middle.digests(fill_middle.rearrange(fill_middle.store(docs.limit(0)), "doc_id")).count() == 0
