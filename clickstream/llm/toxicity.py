"""Toxicity scores from a weighted finite-state grammar over clauses.

An insult or a threat does not weigh the same in every clause: aimed at someone it counts more,
denied or quoted it counts less.  Five small transducers read the classes of a clause's
words.  Two match patterns, insults and threats against a person; three put a factor on
what the others match: targets, negations and reported speech.  Composed, they are one
machine that reads a clause once and gives its weight.

The insults are learnt: words and word beginnings that labelled toxic documents have and
clean ones don't.  Word beginnings cover inflected and compounded forms.  The other classes
are short lists.  The labelled rows that the lexicon was not learnt from calibrate the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.language_id import held_out
from clickstream.llm.resample import labelled_sample

#: Word classes that the grammar reads.  A person can suffer a threat; a subject is someone spoken about.
OTHER, BREAK, SUBJECT, PERSON, NEGATION, REPORT, INTENT, VIOLENCE, INSULT = range(9)
#: Function words and verbs of English, German, French and Spanish; a hyphen stands for any ending.
WORD_CLASSES = {
    SUBJECT: "your he she they are is du ihr er bist seid ist sind tu il elle ils es est êtes sont tú usted él ella ellos eres son",
    PERSON: "you him her them dich euch ihn sie te toi vous lui les ti os lo los las",
    NEGATION: "not no never isn aren without nicht kein keine nie ohne ne pas jamais sans non nunca jamás sin",
    REPORT: "said says wrote called quoted claimed sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó",
    INTENT: "will ll shall going gonna werde wird werden vais va allons voy vamos",
    VIOLENCE: "kill kill- hurt hurt- stab strangl- destroy murder töten umbring- verletz- zerstör- tuer blesser détruire "
              "matar matar- herir herir- destruir destruir-",
}
#: What a threat weighs, and an insult that follows another one at once, relative to the first.
THREAT_WEIGHT, REPEATED = 2.0, 0.5
#: Labelled documents that scores are learnt from, at most about this many.
LABELLED_ROWS = 30_000
BEGINNINGS = range(4, 8)
#: More weight than this does not make a text more surely toxic.
MOST_EVIDENCE = 30.0
_TOKENS = re.compile(r"[^\W\d_]+|[.!?;\n]")


@dataclass(frozen=True)
class Transducer:
    """States from 0 and moves by ``(state, class)``, else by ``otherwise``.

    A move can match a pattern: ``insults`` says how much of an insult's own weight counts in each
    state, ``threats`` what a move by ``(state, class)`` adds.  ``factors`` multiply what
    is matched in each state, and ``final`` all of the clause by the state that it ends in.
    """

    moves: dict[tuple[int, int], int]
    otherwise: tuple[int, ...]
    insults: tuple[float, ...] | None = None
    threats: dict[tuple[int, int], float] = field(default_factory=dict)
    factors: tuple[float, ...] | None = None
    final: tuple[float, ...] | None = None

    def move(self, state: int, word_class: int) -> int:
        return self.moves.get((state, word_class), self.otherwise[state])


def together(classes: tuple[int, ...], gap: int, weight: float) -> Transducer:
    """Matches when words of all ``classes`` have been read, in any order, at most ``gap`` words apart."""
    parts = [frozenset(found) for n in range(1, len(classes)) for found in combinations(classes, n)]
    states = [(frozenset(), 0), *product(parts, range(gap))]  # what was found, and the words read since
    number = {state: i for i, state in enumerate(states)}
    moves, threats = {}, {}
    for (found, _), i in number.items():
        for c in classes:
            moves[i, c] = number.get((found | {c}, 0), 0)
            if len(found | {c}) == len(classes):
                threats[i, c] = weight
    return Transducer(moves, tuple(number.get((found, since + 1), 0) for found, since in states), threats=threats)


#: Insults in a row are one insult, made stronger by each further word.
INSULTS = Transducer({(0, INSULT): 1, (1, INSULT): 1}, (0, 0), insults=(1.0, REPEATED))
#: A threat announces violence against a person; languages order the three differently.
THREATS = together((INTENT, VIOLENCE, PERSON), 3, THREAT_WEIGHT)
#: A clause with a target, before or after the insult, counts twice.
AIMED = Transducer({(0, SUBJECT): 1, (0, PERSON): 1}, (0, 1), final=(1.0, 2.0))
#: A negation covers the three words after it.
DENIED = Transducer({(state, NEGATION): 3 for state in range(4)}, (0, 0, 1, 2), factors=(1.0, 0.5, 0.5, 0.5))
#: A reporting verb makes the rest of the clause someone else's words.
REPORTED = Transducer({(0, REPORT): 1}, (0, 1), factors=(1.0, 0.7))


def compose(*machines: Transducer) -> Transducer:
    """One machine that runs all of them side by side, adds what they match and multiplies their factors."""
    states = list(product(*(range(len(m.otherwise)) for m in machines)))
    number = {state: i for i, state in enumerate(states)}
    moves, threats, insults, factors, final = {}, {}, [], [], []
    for i, state in enumerate(states):
        each = list(zip(machines, state))
        factor = math.prod(m.factors[s] for m, s in each if m.factors)
        factors.append(factor)
        insults.append(factor * sum(m.insults[s] for m, s in each if m.insults))
        final.append(math.prod(m.final[s] for m, s in each if m.final))
        for c in range(INSULT + 1):
            moves[i, c] = number[tuple(m.move(s, c) for m, s in each)]
            threats[i, c] = factor * sum(m.threats.get((s, c), 0.0) for m, s in each)
    return Transducer(moves, tuple(moves[i, OTHER] for i in range(len(states))), tuple(insults), threats,
                      tuple(factors), tuple(final))


GRAMMAR = compose(INSULTS, THREATS, AIMED, DENIED, REPORTED)


class _Lexicon(dict):
    """Word -> its class and weight, worked out once per word and task."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__()
        self.insults = insults
        self.fixed = {word: c for c, words in WORD_CLASSES.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) > 1_000_000:
            self.clear()
        forms = word_forms(word)
        weight = max(self.insults.get(form, 0.0) for form in forms)
        if weight:
            found = INSULT, weight
        elif word in ".!?;\n":
            found = BREAK, 0.0
        else:
            found = next((self.fixed[form] for form in forms if form in self.fixed), OTHER), 0.0
        self[word] = found
        return found


def word_forms(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    insults: dict[str, float]
    slope: float = 1.0
    shift: float = -3.0

    def clause_weights(self, text: str | None, lexicon: _Lexicon) -> list[float]:
        """Weight of every clause in which the grammar matches something, over the whole text."""
        read = list(map(lexicon.__getitem__, _TOKENS.findall(text.lower()))) if text else []
        classes = np.fromiter((c for c, _ in read), np.int8, len(read))
        breaks = np.flatnonzero(classes == BREAK)
        weights, done = [], -1
        for hit in np.flatnonzero(classes >= VIOLENCE).tolist():
            if hit < done:
                continue
            at = int(np.searchsorted(breaks, hit))
            start, done = int(breaks[at - 1]) + 1 if at else 0, int(breaks[at]) if at < len(breaks) else len(read)
            state, total = 0, 0.0
            for word_class, weight in read[start:done]:
                total += weight * GRAMMAR.insults[state] if word_class == INSULT else GRAMMAR.threats[state, word_class]
                state = GRAMMAR.moves[state, word_class]
            if total:
                weights.append(total * GRAMMAR.final[state])
        return weights

    def evidence(self, text: str | None, lexicon: _Lexicon) -> float:
        return min(sum(self.clause_weights(text, lexicon)), MOST_EVIDENCE)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.shift)))


def learn(labelled: DataFrame, min_documents: int = 3) -> ToxicityModel:
    """Learn from ``labelled(text, toxic)``; rows with a null label or text are left out.

    Three quarters teach the lexicon and the rest the calibration.  A text counts once
    however often it is repeated.  The number of rows must be bounded by the caller.
    """
    rows = (labelled.dropna(subset=["text", "toxic"]).select("text", F.col("toxic").cast("int").alias("toxic"))
            .dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for form in {f for word in set(_TOKENS.findall(text.lower())) for f in word_forms(word)}:
                    found.setdefault(form, [0, 0])[toxic] += 1
            yield pd.DataFrame([(form, *n) for form, n in found.items()], columns=["form", "clean", "toxic"])

    teach = rows.where("part > 0")
    totals = {r["toxic"]: r["count"] for r in teach.groupBy("toxic").count().collect()}
    if set(totals) != {0, 1}:
        return ToxicityModel({})
    # An insult is far commoner in toxic documents than chance and rare words explain.  Each form stands in
    # 0.5 % of them, so the number of forms is at most 200 times those of a mean toxic document.
    telling = (teach.select("text", "toxic").mapInPandas(count, "form string, clean long, toxic long")
               .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= F.greatest(F.lit(min_documents), F.lit(totals[1] * 0.005)))
                      & (F.col("toxic") / totals[1] > 20 * (F.col("clean") + 0.2) / totals[0]))
               .toPandas())
    odds = np.log((telling["toxic"] + 0.5) / totals[1]) - np.log((telling["clean"] + 0.5) / totals[0])
    model = ToxicityModel(dict(zip(telling["form"], odds.clip(lower=0.1).tolist())))
    return _calibrate(model, rows.where("part = 0"))


def _calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Fit slope and shift of the logistic score by Newton's method with a weak pull towards small slopes."""
    points = add_evidence(rows, model).select("evidence", "toxic").toPandas()
    if points["toxic"].nunique() < 2:
        return model
    x = np.stack([points["evidence"], np.ones(len(points))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - points["toxic"].to_numpy()) + 0.1 * weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    model.slope, model.shift = map(float, weights)
    return model


def add_evidence(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``evidence``: the weight of all clauses, up to ``MOST_EVIDENCE``."""
    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        lexicon = _Lexicon(model.insults)
        return pd.Series([model.evidence(text, lexicon) for text in texts], dtype=float)

    return docs.withColumn("evidence", evidence(F.col(text_col)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``.

    Null and empty texts have no clauses and get the lowest score.  Columns called
    ``evidence`` and ``toxicity`` are replaced.
    """
    return (add_evidence(docs, model, text_col)
            .withColumn("toxicity", 1 / (1 + F.exp(-(model.slope * F.col("evidence") + model.shift)))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").dropna()
    model = learn(labelled_sample(docs, labels.where(~held_out("doc_id", 3, 1)), LABELLED_ROWS))
    return (score_toxicity(docs, model).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
