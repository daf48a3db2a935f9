"""Toxicity from clauses, matched by a weighted grammar of small finite-state transducers.

Each transducer handles one thing: one marks harmful words that are denied, one gathers the harm
of a clause, one notes whether somebody is addressed, one whether somebody else's words are
reported. They are composed into a single table, which turns the words of a clause into one
pattern with a weight. A harmful word counts by the worst clause it stands in, and a text is
scored by its harmful words and its length.

How harmful a word is comes from labelled texts, in any language: words and beginnings of words
are weighed by how much more often toxic texts hold them, less what chance may explain. Short
lists of known insults and threats stand in until labels say more.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, fold, texts_of
from lodestar.sources.tables import read_table

# Words that insult a person, in English, French, German and Spanish.
INSULTS = """
    asshole bastard bitch clown coward creep cretin degenerate dimwit dirtbag disgusting dumbass
    fool freak garbage idiot idiotic idiots imbecile jerk lowlife loser losers lunatic maggot moron
    moronic morons parasite pathetic pig psycho scum scumbag stupid trash ugly vermin worthless
    abruti connard connasse cretin crétin débile imbécile minable ordure pourriture salaud salope
    abschaum arschloch blödmann dummkopf dreckskerl erbärmlich hurensohn idioten missgeburt trottel versager wertlos
    basura cabrón escoria estúpida estúpido gilipollas idiota imbécil inútil pendejo patético
""".split()
# Words that threaten harm.
THREATS = """
    kill murder strangle stab shoot hurt destroy beat crush burn
    tuer tuerai crever égorger töten umbringen erschießen verprügeln matar mataré golpear
""".split()
# Words for the person spoken to or about.
TARGETS = """
    you your youre u he she they them him her his their
    tu toi te vous il elle ils ton ta du dich dir ihr sie er dein tú ti usted ustedes él ella ellos tu
""".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't won't neither nor without ne pas jamais nicht kein keine nie nunca jamás".split()
REPORTS = "said says say told called wrote quoted claimed reported alleged accused dit écrit appelé sagte schrieb nannte dijo escribió llamó".split()

# What harmful words weigh before any label is seen.
INSULT_WEIGHT, THREAT_WEIGHT = 3.0, 1.5
# What the circumstances of a clause make of its harmful words.
AIMED, DENIED, REPORTED = 1.3, 0.3, 0.5
# A denial reaches over this many words.
DENIAL_REACH = 4
# Beginnings of words that are weighed like words: those of this many letters.
BEGINNINGS = range(4, 9)
# Words are learned if this many toxic texts hold them and if, even this many standard errors lower,
# they are e times as common in toxic texts.
LEAST_TEXTS, STANDARD_ERRORS, LEAST_WEIGHT = 4, 2.5, 1.0
# The harmful words that say most about a text.
WORST_WORDS = 6
# Weights of the worst words, of all harmful words and of the length, and the bias, before labels are seen.
START_WEIGHTS = (2.0, 2.0, 0.0, -5.0)
_TAGS = {w: tag for tag, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS)) for w in words}
_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_WORD_OR_END = re.compile(_WORD.pattern + r"|[.!?;:,\n]")
_ENDS = frozenset(".!?;:,\n")
TAGS = ("other", "target", "negation", "report", "insult", "threat", "end")
# Words whose weight a worker remembers.
REMEMBERED_WORDS = 500_000


class Transducer:
    """A finite-state machine that reads one symbol and writes one at a time.

    ``step`` gives the next state and the output for a state and a symbol. It is asked once for
    every state that can be reached; after that the machine is the table ``moves``."""

    def __init__(self, start, symbols: Iterable, step: Callable):
        self.start, self.symbols, self.moves = start, tuple(symbols), {}
        waiting = [start]
        while waiting:
            state = waiting.pop()
            for symbol in self.symbols:
                if (state, symbol) not in self.moves:
                    self.moves[state, symbol] = after, _ = step(state, symbol)
                    waiting.append(after)
        self.outputs = {output for _, output in self.moves.values()}

    def then(self, make: Callable[[Iterable], Transducer]) -> Transducer:
        """This machine and one that reads what it writes, as one machine."""
        second = make(self.outputs)

        def step(state, symbol):
            first_state, between = self.moves[state[0], symbol]
            second_state, output = second.moves[state[1], between]
            return (first_state, second_state), output

        return Transducer((self.start, second.start), self.symbols, step)


def denials(symbols: Iterable) -> Transducer:
    """Marks harmful words shortly after a negation: (kind, denied)."""
    def step(reach, symbol):
        if symbol in ("insult", "threat"):
            return max(0, reach - 1), (symbol, reach > 0)
        return (0 if symbol == "end" else DENIAL_REACH if symbol == "negation" else max(0, reach - 1)), symbol

    return Transducer(0, symbols, step)


def harms(symbols: Iterable) -> Transducer:
    """Gathers the harmful words of a clause and writes (kind, denied) at its end. An insult
    outdoes a threat, and one harmful word that isn't denied is enough."""
    def step(held, symbol):
        if isinstance(symbol, tuple):
            kinds = {symbol[0], held[0] if held else symbol[0]}
            return ("insult" if "insult" in kinds else "threat", symbol[1] and (not held or held[1])), "other"
        return (None, held or "end") if symbol == "end" else (held, symbol)

    return Transducer(None, symbols, step)


def noted(word: str) -> Callable[[Iterable], Transducer]:
    """Adds to a clause's harm whether the clause has a word of one kind."""
    def make(symbols: Iterable) -> Transducer:
        def step(seen, symbol):
            if isinstance(symbol, tuple):
                return False, (*symbol, seen)
            return (symbol != "end" and (seen or symbol == word)), symbol

        return Transducer(False, symbols, step)

    return make


@lru_cache(1)
def grammar() -> Transducer:
    """Tags of words in, and at the end of a harmful clause (kind, denied, at a target, reported) out."""
    return denials(TAGS).then(harms).then(noted("target")).then(noted("report"))


def pattern_name(kind: str, denied: bool, aimed: bool, reported: bool) -> str:
    how = ", denied and reported" if denied and reported else ", denied" if denied else ", reported" if reported else ""
    return f"{kind}{' at a target' if aimed else ''}{how}"


class Lexicon:
    """Weights of harmful words: those learned, and the known lists where nothing was learned."""

    def __init__(self, learned: dict[str, float]):
        self.learned, self.weights = learned, {}

    def weigh(self, word: str) -> float:
        weight = self.weights.get(word)
        if weight is None:
            found = [self.learned[part] for part in parts_of(word) if part in self.learned]
            known = {"insult": INSULT_WEIGHT, "threat": THREAT_WEIGHT}.get(_TAGS.get(word), 0.0)
            # A listed word that labelled texts use harmlessly is learned with no weight.
            weight = max(found) if found and (found[0] or not known) else 0.0 if found else known
            if len(self.weights) > REMEMBERED_WORDS:
                self.weights = {}
            self.weights[word] = weight
        return weight

    def read(self, text: str) -> tuple[dict[str, int], dict[str, float], int]:
        """Patterns of the harmful clauses of a whole text with their number, the weight of each harmful
        word in its worst clause, and the number of different words."""
        lower = text.lower()
        words = {w: self.weigh(w) for w in set(_WORD.findall(lower))}
        patterns, worst = {}, {}
        if not any(words.values()):
            return patterns, worst, len(words)
        moves, state, clause = grammar().moves, grammar().start, {}
        for token in (*_WORD_OR_END.findall(lower), "."):
            if token in _ENDS:
                state, harm = moves[state, "end"]
                if clause:
                    name = pattern_name(*harm)
                    patterns[name] = patterns.get(name, 0) + 1
                    scale = (DENIED if harm[1] else 1) * (AIMED if harm[2] else 1) * (REPORTED if harm[3] else 1)
                    for word, weight in clause.items():
                        worst[word] = max(worst.get(word, 0.0), weight * scale)
                    clause = {}
                continue
            tag = _TAGS.get(token.replace("’", "'"), "other")
            if words[token]:
                tag, clause[token] = "threat" if tag == "threat" else "insult", words[token]
            elif tag in ("insult", "threat"):
                tag = "other"
            state, _ = moves[state, tag]
        return patterns, worst, len(words)

    def features(self, worst: dict[str, float], words: int) -> list[float]:
        weights = sorted(worst.values(), reverse=True)
        return [math.log1p(sum(weights[:WORST_WORDS])), math.log1p(sum(weights)), math.log1p(words), 1.0]


def parts_of(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n < len(word))]


@lru_cache(1)
def _known_words() -> Lexicon:
    return Lexicon({})


def match_clause(clause: str) -> str | None:
    """The pattern of a lower-case clause by the known words, None without a harmful one."""
    return next(iter(_known_words().read(clause)[0]), None)


def match_patterns(text: str) -> dict[str, int]:
    """How many clauses of a whole text have each pattern, by the known words."""
    return _known_words().read(text)[0]


def fit_weights(rows: np.ndarray, toxic: np.ndarray, pull: float = 1.0, steps: int = 40) -> np.ndarray:
    """Logistic regression by Newton steps, drawn to the start weights where labels say little.
    Without rows the start weights are returned."""
    start = np.array(START_WEIGHTS)
    weights = start.copy()
    for _ in range(steps if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - toxic) + pull * (weights - start)
        weights -= np.clip(np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull * np.eye(len(start)), slope), -2, 2)
    return weights


def learn_words(texts: DataFrame) -> dict[str, float]:
    """Weights of words and beginnings of words from labelled ``texts`` (text, toxic)."""
    def count(batches):
        held = Counter()

        def sums():
            keys, n = list(held), list(held.values())
            return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()),
                                               pa.array(n, pa.int64())], ["part", "toxic", "n"])

        for batch in batches:
            for text, toxic in zip(texts_of(batch), batch.column(batch.schema.get_field_index("toxic")).to_pylist()):
                held.update(product({"", *(p for w in set(_WORD.findall(text.lower())) for p in parts_of(w))}, [toxic > 0]))
                if len(held) > 500_000:
                    yield sums()
                    held.clear()
        yield sums()

    # The empty part is in every text, so its counts are those of the texts.
    toxic, clean = (F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)) for label in (True, False))
    counts = texts.select("text", "toxic").mapInArrow(count, "part string, toxic boolean, n bigint").groupBy("part").agg(
        toxic.alias("toxic"), clean.alias("clean"))
    total = counts.where("part = ''").select(F.struct("toxic", "clean")).scalar()
    rate = lambda n, whole: (F.col(n) + 0.5) / (whole + 1)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    weight = F.log(rate("toxic", total["toxic"]) / rate("clean", total["clean"])) - STANDARD_ERRORS * error
    weighed = counts.where("part <> ''").select("part", "toxic", "clean", weight.alias("weight"))
    harmful = (F.col("toxic") >= LEAST_TEXTS) & (F.col("weight") > LEAST_WEIGHT)
    listed = [w + "$" for w in (*INSULTS, *THREATS)]
    harmless = F.col("part").isin(listed) & (F.col("clean") >= 5 * LEAST_TEXTS) & ~harmful
    # At most a few thousand rows, as the sample of texts is bounded.
    return {r["part"]: r["weight"] for r in weighed.select("part", F.when(harmful, F.col("weight")).when(harmless, 0.0).alias("weight")).where(
        "weight IS NOT NULL").collect()}


def learn_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> tuple[dict[str, float], np.ndarray]:
    """Learn harmful words and how to score texts from at most ``sample_rows`` labelled documents, those
    whose ids hash lowest. Rows without a label, and labels without a document, teach nothing."""
    sample = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    learned = learn_words(texts)
    read = add_columns(texts, "features array<double>", lambda batch: [_features(learned, texts_of(batch))]).select("features", "toxic")
    rows = read.collect()
    return learned, fit_weights(np.array([r["features"] for r in rows]), np.array([float(r["toxic"] > 0) for r in rows]))


def _features(learned: dict[str, float], texts: list[str]) -> list[list[float]]:
    lexicon = _lexicon(tuple(sorted(learned.items())))
    return [lexicon.features(*lexicon.read(t)[1:]) for t in texts]


@lru_cache(2)
def _lexicon(learned: tuple[tuple[str, float], ...]) -> Lexicon:
    return Lexicon(dict(learned))


def score(docs: DataFrame, model: tuple[dict[str, float], np.ndarray]) -> DataFrame:
    """Add ``patterns``, the clause counts as text, and ``score``, from 0 to 1. A text without a
    harmful clause, empty or null, is scored by its length alone."""
    learned, weights = tuple(sorted(model[0].items())), model[1]

    def make(batch):
        lexicon = _lexicon(learned)
        found = [lexicon.read(t) for t in texts_of(batch)]
        rows = np.array([lexicon.features(worst, n) for _, worst, n in found])
        scores = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        return [["; ".join(f"{n} {p}" for p, n in sorted(patterns.items())) for patterns, _, _ in found], scores]

    return add_columns(docs, "patterns string, score double", make)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of a third of the ids are held out from the fit."""
    docs = documents(spark, folder).select("doc_id", "text")
    weights = learn_weights(docs, read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1))
    return score(docs, weights).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "patterns")
