"""Byte-level BPE encoding and decoding with a published rank table.

The encoder keeps, for every prefix of a piece, the one token that a valid encoding of that
prefix ends with. A longer prefix only needs the entries before it, so bytes can be appended
and the tail after an edit re-encoded without starting again. A token may follow another if
merging the two byte strings side by side would leave the boundary between them alone, which
is read off the order in which the tokens' outer parts were merged.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, texts_of

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60
_split = regex.compile(SPLIT_PATTERN).findall
# The same pieces for texts of ASCII alone, found in half the time.
_split_ascii = re.compile(SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", "[^\\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII).findall
# Encoded pieces that a worker gathers before it forgets those not used since the last time.
REMEMBERED_PIECES = 200_000
# Token pairs whose boundary a worker remembers.
REMEMBERED_PAIRS = 1_000_000


class PrefixEncoder:
    """Encodes one piece of bytes; ``extend`` appends, ``rewind`` cuts back to a prefix.

    ``last`` has the last token of each prefix. The tokens before it are those of the prefix that
    it leaves, so memory grows with the bytes alone, and ``packed`` walks back from the end."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        # For each prefix, what is known of the tokens that may follow its last one.
        self.after: list[dict[int, bool]] = [vocabulary.first]

    def extend(self, more: bytes) -> None:
        vocabulary, longest, rank = self.vocabulary, self.vocabulary.longest, self.vocabulary.ranks.get
        done, self.data = len(self.data), self.data + more
        data, last, after = self.data, self.last, self.after
        for end in range(done + 1, len(data) + 1):
            # Only one token can end a prefix, so the order of the trials is free: most are short.
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = rank(data[start:end])
                if token is None:
                    continue
                fits = after[start].get(token)
                if fits is None:
                    fits = after[start][token] = vocabulary.follows(last[start], token)
                if fits:
                    last.append(token)
                    after.append(vocabulary.after[token])
                    break
            else:
                raise ValueError(f"the rank table lacks byte {data[end - 1]}")

    def rewind(self, size: int) -> None:
        self.data = self.data[:size]
        del self.last[size + 1 :], self.after[size + 1 :]

    def packed(self) -> bytes:
        """The packed ids of all tokens so far."""
        end, tokens, lengths, packed = len(self.data), [], self.vocabulary.lengths, self.vocabulary.packed
        while end:
            token = self.last[end]
            tokens.append(packed[token])
            end -= lengths[token]
        return b"".join(reversed(tokens))


class Vocabulary:
    """A rank table with the merge history of its tokens, worked out when first needed."""

    def __init__(self, table: bytes):
        pairs = (line.split() for line in table.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.listed = [self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)]
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.listed))]
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.longest = max(self.lengths.values())
        self.halves = lru_cache(None)(self._halves)
        self.first: dict[int, bool] = {}
        self.after: list[dict[int, bool]] = [{} for _ in self.listed]
        self.known_pairs = 0
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that
        merging never reaches."""
        data = self.tokens[token]
        for cut in range(1, len(data)):
            left, right = self.ranks.get(data[:cut], NEVER), self.ranks.get(data[cut:], NEVER)
            if left < token and right < token and self.whole(left) and self.whole(right) and self._follows(left, right, token):
                return left, right
        return None

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes encode to the token."""
        return self.lengths[token] == 1 or self.halves(token) is not None

    def follows(self, left: int, right: int) -> bool:
        """Whether an encoding can hold ``right`` after ``left``, or at the start after -1."""
        self.known_pairs += 1
        return self.whole(right) if left < 0 else self._follows(left, right)

    def forget_pairs(self) -> None:
        self.known_pairs = 0
        for known in self.after:
            known.clear()

    def _edge(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """The parts that touch one end of a token while it is merged, each with the rank of
        the merge that takes it up; the first part comes last."""
        parts = [(token, until)]
        while self.lengths[token] > 1:
            parts.append((self.halves(token)[side], token))
            token = parts[-1][0]
        return parts

    def _follows(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge below rank ``until`` joins the two tokens across their boundary."""
        if not (self.whole(left) and self.whole(right)):
            return False
        before, after = self._edge(left, 1, until), self._edge(right, 0, until)
        while True:
            (a, a_ends), (b, b_ends) = before[-1], after[-1]
            joined = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
            # Of merges with one rank, the leftmost comes first.
            if joined < a_ends and joined <= b_ends and joined < until:
                return False
            if a_ends == b_ends == until:
                return True
            (before if a_ends <= b_ends else after).pop()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        found, start = [], 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and size < 1_000_000:
                size, stop = size + len(texts[stop]), stop + 1
            pieces = [_split_ascii(t) if t.isascii() else _split(t) for t in texts[start:stop]]
            # Pieces repeat so much that a small table for these texts alone saves most of the time.
            ids = {piece: self.pieces.get(piece) or self.older.get(piece) for piece in set().union(*pieces)}
            ids |= self._learn(sorted(piece for piece, known in ids.items() if known is None))
            self.pieces |= ids
            found += [b"".join(map(ids.__getitem__, p)) for p in pieces]
            if self.known_pairs > REMEMBERED_PAIRS:
                self.forget_pairs()
            if len(self.pieces) > REMEMBERED_PIECES:
                self.older, self.pieces = self.pieces, {}
            start = stop
        return found

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode sorted pieces; each starts from the prefix it shares with the one before."""
        encoder, found = PrefixEncoder(self), {}
        for text in pieces:
            piece = text.encode("utf-8")
            token = self.ranks.get(piece)
            if token is None:
                shared = 0
                for old, new in zip(encoder.data, piece):
                    if old != new:
                        break
                    shared += 1
                encoder.rewind(shared)
                encoder.extend(piece[shared:])
            found[text] = encoder.packed() if token is None else self.packed[token]
        return found

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.listed.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def vocabulary(table: bytes) -> Vocabulary:
    return Vocabulary(table)


def read_ranks(path: str | None = None) -> bytes:
    """A rank table file (under 1 MB); by default the 50k table of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text as packed little-endian unsigned 32-bit
    integers. A null or empty text has none. Rows are kept as they are, repeated ones too."""
    return add_columns(docs, "token_ids binary",
                       lambda batch: [vocabulary(ranks).encode(texts_of(batch, text))])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids in ``token_ids`` stand for (null: none)."""
    return add_columns(encoded, "decoded binary",
                       lambda batch: [[vocabulary(ranks).decode(i or b"") for i in batch.column("token_ids").to_pylist()]])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and return count and digests of both."""
    ranks = read_ranks()
    encoded = encode(documents(spark, folder).select("doc_id", "text"), ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
