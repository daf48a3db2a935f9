"""Packing of tokenized documents into training sequences of a fixed number of tokens.

Best-two-fit: each sequence takes the longest piece left and then, again and again, the
longest that still fits. If room remains, its smallest piece gives way to two others that fill
the room more tightly. The choice depends on lengths alone, so it is made once for the number
of pieces of each length, of which there are no more than a sequence has tokens. Every way of
filling a sequence is repeated as often as its pieces last. The pieces themselves stay in Spark:
each looks its place up by its length and by its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel

from lodestar.llm.columns import add_columns, documents, texts_of, without
from lodestar.operators.tables import unused_name
from lodestar.session import materialize

SEQUENCE_TOKENS = 2048
# The token that ends each document.
END = 0
# Encoded words that a worker gathers before it forgets those not used since the last time.
REMEMBERED_WORDS = 500_000
# Pieces are numbered in stretches of up to 2**20 rows, so that a common length is spread over tasks.
STRETCH_BITS = 20
# Room for the number of a piece among those of its length, in a key that starts with the length.
RANK_BITS = 44
_words = re.compile(r"[^ \t-\r]+").findall
# Characters that Python splits words at, though they aren't white space.
_separators = re.compile(r"[\x1C-\x1F]").search
# Words that no normalization changes but for lower case, and the vocabulary's way to split them.
_plain_word = re.compile(r"[!-~\u00C0-\u012F\u0131-\u024F]+").fullmatch
_word_parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall


class WordEncoder:
    """Encodes texts word by word. No token of this kind of vocabulary spans white space, and words
    repeat so much that most are already known. New words of plain Latin letters are made of parts
    that repeat as well."""

    def __init__(self, definition: str):
        # One thread: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.parts_tokenizer = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # The strings of special tokens are ordinary text inside a document.
        self.tokenizer.encode_special_tokens = self.parts_tokenizer.encode_special_tokens = True
        # Parts come in lower case and already split.
        self.parts_tokenizer.normalizer = Sequence([])
        self.parts_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text and the end token, as little-endian unsigned 32-bit integers."""
        end, found, start = END.to_bytes(4, "little"), [], 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and size < 1_000_000:
                size, stop = size + len(texts[stop]), stop + 1
            words = [_words(t) if _separators(t) else t.split() for t in texts[start:stop]]
            if len(self.known) > REMEMBERED_WORDS:
                self.known, self.older = {}, self.known
            if len(self.parts) > 2 * REMEMBERED_WORDS:
                self.parts = {}
            new = [word for word in set().union(*words) if word not in self.known]
            self.known.update((word, self.older[word]) for word in new if word in self.older)
            self._learn([word for word in new if word not in self.older])
            found += [b"".join(map(self.known.__getitem__, w)) + end for w in words]
            start = stop
        return found

    def _learn(self, words: list[str]) -> None:
        plain = {word: _word_parts(word.lower()) for word in words if _plain_word(word)}
        parts = [part for part in set().union(*plain.values()) if part not in self.parts]
        # Printable ASCII stands for itself in the vocabulary and can go straight to the merges.
        for part in filter(str.isascii, parts):
            ids = [token.id for token in self.merge(part)]
            self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        parts = [part for part in parts if not part.isascii()]
        self.parts.update(zip(parts, _packed(self.parts_tokenizer, parts)))
        for word, split in plain.items():
            self.known[word] = b"".join(map(self.parts.__getitem__, split))
        others = [word for word in words if word not in plain]
        self.known.update(zip(others, _packed(self.tokenizer, others)))


def _packed(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    found = (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]


@lru_cache(2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition (under 2 MB); by default the 49k word vocabulary of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def cut(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """The token ids of every whole text, in pieces of at most ``size`` tokens.

    ``text`` is replaced by ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids`` (packed little-endian unsigned 32-bit integers). Only a document's last
    piece may be shorter than ``size``. A null or empty text is the end token alone. Repeated rows
    are cut each on its own; columns named like a new one are replaced."""
    added = add_columns(docs, "ids binary", lambda batch: [encoder(definition).encode(texts_of(batch, text))])
    kept = [F.col(f"`{c}`") for c in without(added, [text, "piece", "start", "length", "ids"]).columns]
    last = F.expr(f"cast((octet_length(ids) div 4 - 1) div {size} as int)")
    pieces = added.select(*kept, "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    return pieces.select(
        *kept, "piece", (F.col("piece").cast("bigint") * size).alias("start"),
        F.expr(f"substring(ids, piece * {4 * size} + 1, {4 * size})").alias("ids"),
    ).withColumn("length", F.expr("cast(octet_length(ids) div 4 as bigint)"))


def fill(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Ways to fill sequences with ``counts[n]`` pieces of each length n, the last being the size of
    a sequence: how many sequences are filled so, and the (length, number) of their pieces."""
    left, size, ways = counts.astype(np.int64), len(counts) - 1, []
    lengths = np.arange(size + 1)
    while left[1:].any():
        # The longest piece left that is no longer than each length.
        fitting = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        fitting[0] = 0
        taken, room, piece = {}, size, int(fitting[size])
        while piece:
            taken[piece] = min(room // piece, int(left[piece]))
            room -= taken[piece] * piece
            last, piece = piece, int(fitting[min(room, piece - 1)])
        if room and sum(taken.values()) > 1:
            pair = _tighter_pair(left, taken, last, last + room)
            if pair:
                taken[last] -= 1
                for piece in pair:
                    taken[piece] = taken.get(piece, 0) + 1
        taken = {piece: n for piece, n in taken.items() if n}
        repeats = min(int(left[piece]) // n for piece, n in taken.items())
        for piece, n in taken.items():
            left[piece] -= repeats * n
        ways.append((repeats, sorted(taken.items(), reverse=True)))
    return ways


def _tighter_pair(left: np.ndarray, taken: dict[int, int], smallest: int, room: int) -> tuple[int, int] | None:
    """The two unpacked pieces that fill ``room`` best, if better than the smallest piece does."""
    free = left[: room + 1].copy()
    for piece, n in taken.items():
        if piece <= room:
            free[piece] -= n
    lengths = np.arange(room + 1)
    fitting = np.maximum.accumulate(np.where(free > 0, lengths, 0))
    fitting[0] = 0
    one = np.flatnonzero(free[1:room] > 0) + 1
    two = fitting[np.minimum(room - one, one)]
    # A piece can't be its own partner unless there are two of its length.
    two = np.where((two == one) & (free[one] < 2), fitting[one - 1], two)
    sums = np.where(two > 0, one + two, 0)
    if not len(one) or sums.max() <= smallest:
        return None
    best = int(sums.argmax())
    return int(one[best]), int(two[best])


def _slots(ways: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, ...]:
    """For each length in each way of filling: a sorted key of the length and the number of its first
    piece, the first sequence, the pieces of that length per sequence and the offset of the first."""
    rows, used, sequence = [], {}, 0
    for repeats, pieces in ways:
        offset = 0
        for length, n in pieces:
            rows.append(((length << RANK_BITS) + used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + repeats * n
            offset += length * n
        sequence += repeats
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any table whose ``length`` is a number of tokens.

    Every row gets a place of its own, repeated rows too; the places of a sequence have no gaps
    and end at ``size`` or before. Columns named like the new ones are replaced. A length that is
    null, below 1 or above ``size`` is an error."""
    spark = pieces.sparkSession
    pieces = without(pieces, ["sequence_id", "offset"])
    columns = pieces.columns
    row, stretch, rank = (unused_name(pieces, name) for name in ("row", "stretch", "rank"))
    # Written once with a number for each row, so that every later pass sees the same order.
    rows = materialize(spark, pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn(stretch, F.shiftright(row, STRETCH_BITS))
    counts = materialize(spark, rows.groupBy("length", stretch).agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    histogram = np.zeros(size + 1, np.int64)
    wrong = counts.where(F.col("length").isNull() | ~F.col("length").between(1, size)).first()
    if wrong:
        raise ValueError(f"a piece has {wrong['length']} tokens, not 1 to {size}")
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    keys, sequences, shares, offsets = _slots(fill(histogram))
    before = Window.partitionBy("length").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", stretch, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(rank))
    order = Window.partitionBy("length", stretch).orderBy(row)
    ranked = rows.join(earlier, ["length", stretch]).withColumn(rank, F.col(rank) + F.row_number().over(order) - 1)

    def find(batch):
        length = batch.column(batch.schema.get_field_index("length")).to_numpy().astype(np.int64)
        number = batch.column(batch.schema.get_field_index(rank)).to_numpy().astype(np.int64)
        slot = np.searchsorted(keys, (length << RANK_BITS) + number, "right") - 1
        number = number - (keys[slot] & ((1 << RANK_BITS) - 1))
        return [sequences[slot] + number // shares[slot], offsets[slot] + number % shares[slot] * length]

    placed = add_columns(ranked.select(*[F.col(f"`{c}`") for c in columns], rank), "sequence_id bigint, offset bigint", find)
    return placed.drop(rank)


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed ids of each whole sequence, from placed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (whole, part) -> whole || part.ids)").alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents: where each piece of each document lies, with a checksum of its tokens."""
    pieces = cut(documents(spark, folder).select("doc_id", "text"), read_tokenizer())
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
