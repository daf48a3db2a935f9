"""Finds credentials in whole texts: keywords first, expressions only where one was found.

One Aho-Corasick pass over a folded copy of the text finds the places worth a look. In the
folded copy all hexadecimal digits are one letter, so that one keyword also finds long
digests. At each place an anchored expression decides, and formats that embed a checksum
must pass it. Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, texts_of
from lodestar.operators.tables import unused_name

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FOLDED = bytes(ord("0") if chr(c) in "0123456789abcdefABCDEF" else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def _checksum_holds(match: re.Match) -> bool:
    """Whether the last six characters of a token are the CRC32 of those before, in base 62."""
    body, digits, value = match[1], match[2], 0
    for digit in digits:
        value = value * 62 + _BASE62.index(chr(digit))
    return zlib.crc32(body) == value


# Kind: keywords, expression anchored at a keyword, and what a match must satisfy to count.
RULES = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": (("akia",), rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (("0" * 32,), rb"[0-9a-f]{32,}", lambda m: True),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])", _checksum_holds),
    "npm": (("npm_",), rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])", _checksum_holds),
}


@lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    automaton, kinds = ahocorasick.Automaton(), {}
    for kind, (words, _, _) in RULES.items():
        for word in words:
            kinds.setdefault(word.encode().translate(_FOLDED).decode(), []).append(kind)
    for word, of in kinds.items():
        automaton.add_word(word, (len(word), tuple(of)))
    automaton.make_automaton()
    return automaton


_EXPRESSIONS = {kind: re.compile(expression) for kind, (_, expression, _) in RULES.items()}


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind), by start and then in the order of ``KINDS``."""
    data = text.encode("utf-8")
    passed, found = dict.fromkeys(KINDS, 0), []
    for last, (size, kinds) in _keywords().iter(data.translate(_FOLDED).decode("latin-1")):
        start = last - size + 1
        for kind in kinds:
            if start < passed[kind] or not (match := _EXPRESSIONS[kind].match(data, start)):
                continue
            passed[kind] = match.end()
            if RULES[kind][2](match):
                found.append((match.start(), match.end(), kind))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    if len(data) == len(text):
        return found
    spans, at, points = [], 0, 0
    for start, end, kind in found:
        points, at = points + len(data[at:start].decode("utf-8")), start
        spans.append((points, points + end - start, kind))
    return spans


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in each whole text as an array of (start, end, kind).
    A null or empty text has none; every row stays, repeated ones too."""
    packed = add_columns(docs, "secrets string", lambda batch: [[
        ",".join(f"{kind}:{start}:{end}" for start, end, kind in find_secrets(t)) for t in texts_of(batch, text)]])
    part = lambda s, i: F.split(s, ":")[i]
    spans = F.filter(F.split("secrets", ","), lambda s: s != "")
    return packed.withColumn("secrets", F.transform(spans, lambda s: F.struct(
        part(s, 1).cast("int").alias("start"), part(s, 2).cast("int").alias("end"), part(s, 0).alias("kind"))))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each secret in the texts by its kind in brackets; of overlapping spans the whole
    stretch goes. Columns and rows stay as they are, a null text too."""
    def clean(value: str | None) -> str | None:
        if not value or not (spans := find_secrets(value)):
            return value
        kept, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                kept += [value[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*kept, value[at:]])

    order = docs.columns
    column, source = next(c for c in order if c.lower() == text.lower()), unused_name(docs, "_text")
    return add_columns(docs.withColumn(source, F.col(column)), f"`{column}` string",
                       lambda batch: [[clean(t) for t in batch.column(source).to_pylist()]]).select(order)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document; count the plain kinds and list all spans."""
    found = scan(documents(spark, folder).select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
