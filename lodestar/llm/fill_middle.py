"""Fill-in-the-middle training texts, made from texts stored in seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of words and characters
up to its end. To cut a text at a word, only the frame that holds the cut is decompressed. The
parts are then put in their new order by copying whole frames as they are; only cut frames are
compressed again. The result is a valid zstandard stream, and digests read it frame by frame.

A unit is a word with the white space before it; white space at the end of a text is one more.
"""

from __future__ import annotations

import hashlib
import io
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.columns import add_columns, documents, texts_of

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = re.compile(b"<[PSM]>")
# White space that separates units: tab, line feed, vertical tab, form feed, carriage return, space.
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(1)
def _codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


@lru_cache(8)
def _compressed_mark(mark: bytes) -> bytes:
    return _codecs()[0].compress(mark)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Where units start in a stretch of bytes, but for its first byte."""
    blank = _BLANK[data]
    return np.flatnonzero(blank[1:] & ~blank[:-1]) + 1


class StoredText:
    """Frames of one text, with the units that start and the characters that lie before each end."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int]):
        self.frames, self.units, self.chars = frames, units, chars
        self.opened: dict[int, bytes] = {}

    @classmethod
    def of(cls, text: bytes, frame_bytes: int = FRAME_BYTES) -> StoredText:
        frames, units, chars = [], [0], [0]
        for at in range(0, len(text), frame_bytes):
            part = text[at : at + frame_bytes]
            data = np.frombuffer(part, np.uint8)
            first = not at or bool(_BLANK[data[0]] and not _BLANK[text[at - 1]])
            frames.append(_codecs()[0].compress(part))
            units.append(units[-1] + first + len(_unit_starts(data)))
            chars.append(chars[-1] + _characters(data))
        return cls(frames, units[1:], chars[1:])

    @property
    def size(self) -> int:
        return self.units[-1] if self.units else 0

    def _open(self, frame: int) -> bytes:
        if frame not in self.opened:
            self.opened[frame] = _codecs()[1].decompress(self.frames[frame])
        return self.opened[frame]

    def seek(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in the frame and characters before the start of a unit, or the end of the text."""
        if unit >= self.size:
            return len(self.frames), 0, self.chars[-1] if self.chars else 0
        frame = bisect_right(self.units, unit)
        data = np.frombuffer(self._open(frame), np.uint8)
        starts = _unit_starts(data)
        before = self.units[frame - 1] if frame else 0
        inside = unit - before - (self.units[frame] - before - len(starts))
        byte = int(starts[inside]) if inside >= 0 else 0
        return frame, byte, (self.chars[frame - 1] if frame else 0) + _characters(data[:byte])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> Iterator[bytes]:
        """Frames with the bytes between two places; whole frames are copied as they are."""
        (frame, byte, _), (last, stop, _) = start, end
        while (frame, byte) < (last, stop):
            if byte or frame == last:
                part = self._open(frame)[byte : stop if frame == last else None]
                if part:
                    yield _codecs()[0].compress(part)
            else:
                yield self.frames[frame]
            frame, byte = frame + 1, 0


def choose(key: object, seed: int, units: int, marked: bool, rate: int, suffix_first: int) -> tuple[str, int, int]:
    """Form of a text and the two units it is cut at, drawn from its key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    one, two, share, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
    if not units or marked or share % 100 >= rate:
        return "plain", 0, 0
    cuts = sorted((one % (units + 1), two % (units + 1)))
    return ("spm" if order % 100 < suffix_first else "psm"), *cuts


def store(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its compressed ``frames``, the cumulative ``units`` and ``chars`` of each
    and ``marked``, whether the text holds a mark itself. A null or empty text has no frames."""
    def make(batch):
        texts = [t.encode("utf-8") for t in texts_of(batch, text)]
        stored = [StoredText.of(t) for t in texts]
        return [[s.frames for s in stored], [s.units for s in stored], [s.chars for s in stored],
                [_MARKS.search(t) is not None for t in texts]]

    return add_columns(docs, "frames array<binary>, units array<bigint>, chars array<bigint>, marked boolean", make).drop(text)


def rearrange(stored: DataFrame, key: str, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn ``rate`` percent of the stored texts into fill-in-the-middle texts, ``suffix_first`` percent
    of these with the suffix in front.

    Adds ``n`` (units), ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``, the new text as a zstandard stream. Empty texts and those that hold a mark
    stay plain. Rows with equal keys and texts give equal outputs; a null key counts as an empty one."""
    def turn(key_value, frames, units, chars, marked):
        text = StoredText(frames, units, chars)
        form, one, two = choose(key_value, seed, text.size, marked, rate, suffix_first)
        if form == "plain":
            return text.size, form, None, None, b"".join(frames)
        start, first, second, end = (0, 0, 0), text.seek(one), text.seek(two), text.seek(text.size)
        prefix = [_compressed_mark(PREFIX), *text.between(start, first)]
        suffix = [_compressed_mark(SUFFIX), *text.between(second, end)]
        middle = [_compressed_mark(MIDDLE), *text.between(first, second)]
        parts = suffix + prefix if form == "spm" else prefix + suffix
        return text.size, form, first[2], second[2] - first[2], b"".join(parts + middle)

    def make(batch):
        columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (key, "frames", "units", "chars", "marked")]
        rows = [turn(*row) for row in zip(*columns)]
        return [list(column) for column in zip(*rows)]

    return add_columns(stored, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary", make)


def stream(output: bytes, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The text of a zstandard stream, a bounded stretch at a time."""
    reader = _codecs()[1].stream_reader(io.BytesIO(output), read_across_frames=True)
    while part := reader.read(chunk):
        yield part


def original(output: bytes, form: str) -> bytes:
    """The text that an output was made from."""
    text = b"".join(stream(output))
    if form == "plain":
        return text
    _, one, two, middle = _MARKS.split(text)
    return two + middle + one if form == "spm" else one + middle + two


def read_outputs(rearranged: DataFrame) -> DataFrame:
    """Add ``output_text``, the new text itself, and ``restored``, the text it was made from."""
    def make(batch):
        outputs, forms = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("output", "form"))
        return [[b"".join(stream(o)).decode("utf-8") for o in outputs],
                [original(o, f).decode("utf-8") for o, f in zip(outputs, forms)]]

    return add_columns(rearranged, "output_text string, restored string", make)


def digests(rearranged: DataFrame) -> DataFrame:
    """Add the SHA-256 of each new text, read as a stream, and of the text restored from it."""
    def digest(parts) -> str:
        total = hashlib.sha256()
        for part in parts:
            total.update(part)
        return total.hexdigest()

    def make(batch):
        outputs, forms = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("output", "form"))
        return [[digest(stream(o)) for o in outputs], [digest([original(o, f)]) for o, f in zip(outputs, forms)]]

    return add_columns(rearranged, "output_sha256 string, restored_sha256 string", make)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of all documents and return the form and digests of each."""
    stored = store(documents(spark, folder).select("doc_id", "text"))
    return digests(rearrange(stored, "doc_id")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
