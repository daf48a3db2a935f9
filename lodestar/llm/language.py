"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its subwords: runs of two to four bytes within a
word, its edges included. A softmax over that mean gives the language. Both are trained by
stochastic gradient descent on a bounded sample. On rows of the sample that are kept out of
the descent, a temperature is set so that scores are honest, and a floor below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, fold, texts_of

UNKNOWN = "und"
BUCKETS = 1 << 16
_SIZES = (2, 3, 4)
# Letters as they are, everything else a word edge; bytes of other than ASCII letters count as letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each subword size, the bucket of every subword of the texts and its text's number."""
    data = [b" " + t.lower().encode("utf-8").translate(_LETTERS) + b"   " for t in texts]
    owner = np.repeat(np.arange(len(data), dtype=np.int32), [len(d) for d in data])
    codes = np.frombuffer(b"".join(data), np.uint8)
    edge, codes, found = codes == 32, codes.astype(np.uint32), []
    for size in _SIZES:
        n = len(codes) - size + 1
        mixed, inner = codes[:n].copy(), np.zeros(n, bool)
        for i in range(1, size):
            mixed = mixed * np.uint32(0x01000193) + codes[i : n + i]
            if i < size - 1:
                inner |= edge[i : n + i]
        keep = np.flatnonzero(~inner & ~(edge[:n] & edge[size - 1 :]))
        mixed = mixed[keep] * np.uint32(0x9E3779B1) + np.uint32(size)
        found.append(((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), owner[keep]))
    return found


@dataclass
class LanguageModel:
    """``table`` holds what each subword bucket adds to the languages' logits."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    floor: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        total, number = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for bucket, owner in subwords(texts):
            number += np.bincount(owner, minlength=len(texts))
            for k, column in enumerate(self.table):
                total[k] += np.bincount(owner, column[bucket], len(texts))
        return (total / np.maximum(number, 1)).T + self.bias

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and calibrated score of each text; ``und`` and 0 without a letter."""
        names, scores, start = [], [], 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and size < 500_000:
                size, stop = size + len(texts[stop]), stop + 1
            some = texts[start:stop]
            if not self.languages:
                names, scores, start = names + [UNKNOWN] * len(some), scores + [0.0] * len(some), stop
                continue
            chances = softmax(self.logits(some) / self.temperature)
            for text, row in zip(some, chances):
                known = has_letter(text)
                names.append(self.languages[int(row.argmax())] if known else UNKNOWN)
                scores.append(float(row.max()) if known else 0.0)
            start = stop
        return names, scores


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, languages: list[str], width: int = 16,
          epochs: int = 5, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on texts given as (buckets, counts); every fifth is kept for calibration."""
    if len(languages) == 0:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(texts))
    fitted, held = (order[len(order) // 5 :], order[: len(order) // 5]) if len(order) >= 50 else (order, order)
    shares = [(b, (c / c.sum()).astype(np.float32)) for b, c in texts]
    for step in range(total := epochs * len(fitted)):
        if step % len(fitted) == 0:
            rng.shuffle(fitted)
        row = fitted[step % len(fitted)]
        bucket, share = shares[row]
        mean = share @ embeddings[bucket]
        error = softmax(mean @ weights + bias)
        error[classes[row]] -= 1
        pace = rate * (1 - step / total)
        back = weights @ error
        weights -= pace * np.outer(mean, error)
        bias -= pace * 0.1 * error
        embeddings[bucket] -= np.outer(share, (pace * len(bucket) ** 0.5 * back).astype(np.float32))
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias)
    logits = np.array([shares[r][1] @ model.table.T[shares[r][0]] + bias for r in held])
    truth = classes[held]
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    chances = softmax(logits / model.temperature)
    right = chances.argmax(1) == truth
    # Right predictions hardly ever fall below the floor; an even chance is always enough.
    model.floor = float(min(0.5, np.quantile(chances[right].max(1), 0.001))) if right.any() else 0.0
    return model


def learn_languages(docs: DataFrame, rows_per_language: int = 500, seed: int = 7) -> LanguageModel:
    """Train on at most ``rows_per_language`` labelled documents of each language, those whose
    ids hash lowest. Texts without a letter, and rows without a language, teach nothing."""
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    # Only about twice the rows wanted of each language are ranked, not all of a common one.
    bounds = [F.when(F.col("lang") == name, -2.0**63 + 2.0**64 * min(1.0, 2 * rows_per_language / count))
              for name, count in labelled.groupBy("lang").count().collect()]
    low = Window.partitionBy("lang").orderBy("draw", "doc_id")
    sample = (labelled.where(F.col("draw") <= F.coalesce(*bounds, F.lit(0.0))).withColumn("place", F.row_number().over(low))
              .where(F.col("place") <= rows_per_language).select("doc_id", F.col("lang").alias("_lang")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())

    def counted(batch):
        buckets, counts = [], []
        for text in texts_of(batch):
            found = np.concatenate([b for b, _ in subwords([text])]) if has_letter(text) else np.zeros(0, np.uint32)
            bucket, count = np.unique(found, return_counts=True)
            buckets.append(bucket.astype("<u4").tobytes())
            counts.append(count.astype("<u4").tobytes())
        return [buckets, counts]

    rows = (add_columns(texts, "buckets binary, counts binary", counted).select("doc_id", "_lang", "buckets", "counts")
            .where(F.octet_length("buckets") > 0).collect())
    rows.sort(key=lambda r: (r["_lang"], r["doc_id"], bytes(r["buckets"])))
    languages = sorted({r["_lang"] for r in rows})
    number = {name: i for i, name in enumerate(languages)}
    read = lambda b: np.frombuffer(bytes(b), "<u4")
    return train([(read(r["buckets"]), read(r["counts"]).astype(float)) for r in rows],
                 np.array([number[r["_lang"]] for r in rows], int), languages, seed=seed)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted``. Null texts and texts without a
    letter are ``und`` with score 0 and rejected; so is every text if nothing could be learned."""
    def make(batch):
        names, scores = model.predict(texts_of(batch, text))
        return [names, scores, [name != UNKNOWN and s >= model.floor for name, s in zip(names, scores)]]

    return add_columns(docs, "lang_pred string, score double, accepted boolean", make)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of the ids is held out from training."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(fold("doc_id", 5) != 0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")
