"""Language identification with interpolated Kneser-Ney character models.

One 4-gram character model per language gives the probability of each character
after the three before it.  A text gets the language whose model needs the
fewest nats per character.  Texts that even the best model finds far more
surprising than its own language are flagged as rejected.

The models are trained on a bounded sample of labelled rows and kept as sorted
arrays of n-gram hashes, one per order, with one column of log probabilities per
language, so a lookup serves all languages at once.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
SPACE = 32
UNDETERMINED = "und"
#: Characters scored at a time, so that memory does not depend on a text's length.
PIECE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_DIRECTORY_BITS = 18


@functools.cache
def _letter_table() -> np.ndarray:
    """Code point -> lower-case letter, or a space for anything but letters."""
    table = np.full(sys.maxunicode + 1, SPACE, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_codes(text: str | None) -> np.ndarray:
    """The text's letters in lower case with single spaces between words, padded for n-grams.

    Empty for a null text and for one without letters.
    """
    codes = _letter_table()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    space = codes == SPACE
    codes = codes[~(space & np.concatenate([[True], space[:-1]]))]
    if not len(codes):
        return codes
    end = [] if codes[-1] == SPACE else [SPACE]
    return np.concatenate([[SPACE] * (ORDER - 1), codes, end]).astype(np.uint32)


def _hashes(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash for each row of character columns."""
    value = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column in columns:
        value = (value ^ column) * _FACTOR
        value ^= value >> np.uint64(29)
    return value * _FACTOR


@dataclass
class NgramTable:
    """The n-grams of one order: sorted hashes with a row of values per n-gram.

    ``logp`` has the log probability of the last character after the others and
    ``backoff`` the log weight that shorter contexts get after this n-gram.
    """

    keys: np.ndarray
    logp: np.ndarray
    backoff: np.ndarray
    starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        slots = np.arange((1 << _DIRECTORY_BITS) + 1, dtype=np.uint64)
        bounds = slots[:-1] << np.uint64(64 - _DIRECTORY_BITS)
        self.starts = np.searchsorted(self.keys, bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1.  The hash's leading bits tell where to start in the sorted array."""
        at = self.starts[hashes >> np.uint64(64 - _DIRECTORY_BITS)]
        last = len(self.keys) - 1
        at = np.minimum(at, last)
        late = np.flatnonzero(self.keys[at] < hashes)
        while len(late):
            at[late] += 1
            late = late[at[late] <= last]
            late = late[self.keys[at[late]] < hashes[late]]
        at = np.minimum(at, last)
        at[self.keys[at] != hashes] = -1
        return at


def _column_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums over the chosen rows, as a matrix product because that is faster for few columns."""
    return np.ones(len(rows)) @ values[rows]


@dataclass
class LanguageModels:
    """Character models of all languages with the figures that calibrate them."""

    languages: list[str]
    tables: list[NgramTable]  # by order, from 1
    unseen: np.ndarray  # log probability of a character that no order knows
    sharpness: float = 8.0
    limit: np.ndarray | None = None  # nats per character at which a language is still believed
    spread: np.ndarray | None = None  # how much that varies for a single character

    def surprise(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character under each language's model."""
        total = np.zeros(len(self.languages))
        count = len(codes) - ORDER + 1
        for start in range(0, count, PIECE):
            total -= self._log_probabilities(codes[start:start + PIECE + ORDER - 1])
        return total / count

    def _log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        columns = [codes[i:len(codes) - ORDER + 1 + i] for i in range(ORDER)]
        total = np.zeros(len(self.languages))
        for order in range(ORDER, 0, -1):
            rows = self.tables[order - 1].find(_hashes(columns))
            found = rows >= 0
            total += _column_sums(self.tables[order - 1].logp, rows[found])
            columns = [column[~found] for column in columns]
            if not len(columns[0]):
                return total
            if order > 1:
                context = self.tables[order - 2].find(_hashes(columns[:-1]))
                total += _column_sums(self.tables[order - 2].backoff, context[context >= 0])
            columns = columns[1:] if order > 1 else columns
        return total + len(columns[0]) * self.unseen

    def confidence(self, surprise: np.ndarray) -> np.ndarray:
        weights = np.exp(-self.sharpness * (surprise - surprise.min()))
        return weights / weights.sum()

    def identify(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, confidence, nats per character and whether the text is rejected."""
        codes = letter_codes(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0, None, True
        surprise = self.surprise(codes)
        best = int(surprise.argmin())
        allowed = self.limit[best] + 4 * self.spread[best] / np.sqrt(len(codes) - ORDER + 1)
        return (self.languages[best], float(self.confidence(surprise)[best]), float(surprise[best]),
                bool(surprise[best] > allowed))


def kneser_ney(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney models from ``grams`` (rows of ORDER characters) and their counts per language."""
    tables: list[NgramTable] = []
    by_order = {ORDER: (grams, counts.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        longer, longer_counts = by_order[order + 1]
        # A shorter n-gram counts once for each character seen before it; contexts that start a text count too.
        both = np.concatenate([longer[:, 1:], longer[:, :-1]])
        seen = np.concatenate([longer_counts > 0, np.zeros_like(longer_counts, dtype=bool)])
        shorter, inverse = np.unique(both, axis=0, return_inverse=True)
        kinds = np.zeros((len(shorter), len(languages)))
        np.add.at(kinds, inverse.ravel(), seen)
        by_order[order] = shorter, kinds
    alphabet = len(by_order[1][0]) + 1
    lower_p = np.full((1, len(languages)), 1 / alphabet)
    unseen = None
    for order in range(1, ORDER + 1):
        rows, count = by_order[order]
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        if order == 1:
            context = np.zeros(len(rows), dtype=int)
            suffix, contexts = context, 1
        else:
            previous = tables[-1].keys
            context = np.searchsorted(previous, _hashes(list(rows[:, :-1].T)))
            suffix, contexts = np.searchsorted(previous, _hashes(list(rows[:, 1:].T))), len(previous)
        total, kinds = np.zeros((contexts, len(languages))), np.zeros((contexts, len(languages)))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        probability = (np.maximum(count - discount, 0) / np.maximum(total, 1)[context]
                       + weight[context] * lower_p[suffix])
        if order == 1:
            unseen = np.log(weight[0] / alphabet)
        else:
            tables[-1].backoff = np.log(weight)
        keys = _hashes(list(rows.T))
        by_key = np.argsort(keys)
        lower_p = probability[by_key]
        tables.append(NgramTable(keys[by_key], np.log(lower_p), np.empty(0)))
    return LanguageModels(languages, tables, unseen)


def train(labelled: DataFrame, letters_per_language: int = 3_000_000, text_col: str = "text",
          lang_col: str = "lang") -> LanguageModels:
    """Train and calibrate models on a random sample of ``labelled``.

    The sample holds about ``letters_per_language`` characters of each language, or all
    of them where there are fewer; this bounds the n-grams that reach the driver.
    Rows with a null text or language are left out.  A tenth of the sample is set aside
    for calibration.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("size"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # One row per language; joined in any other way, all texts would meet on a few keys.
    sample = (rows.join(F.broadcast(sizes), "lang").where(drawn * F.col("size") < letters_per_language)
              .select("lang", "text", (F.pmod(F.hash("text"), F.lit(10)) == 0).alias("set_aside")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes = [c for c in map(letter_codes, texts) if len(c)]
                if codes:
                    windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(c, ORDER) for c in codes])
                    keys, first, n = np.unique(_hashes(list(windows.T)), return_index=True, return_counts=True)
                    grams = np.ascontiguousarray(windows[first]).view(f"<U{ORDER}").ravel()
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(object), "n": n})

    counted = (sample.where("NOT set_aside").select("lang", "text").mapInPandas(count, "lang string, gram string, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModels([], [], np.empty(0))
    wide = counted.pivot(index="gram", columns="lang", values="n").fillna(0)
    grams = np.array(wide.index.to_list(), dtype=f"<U{ORDER}").view("<u4").reshape(-1, ORDER)
    return _calibrate(kneser_ney(list(wide.columns), grams, wide.to_numpy()), sample)


def _calibrate(models: LanguageModels, sample: DataFrame) -> LanguageModels:
    """Set the rejection limits and the sharpness of confidences from the rows set aside."""
    names = models.languages

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measured = [(lang, len(c), models.surprise(c).tolist())
                        for lang, c in zip(batch["lang"], map(letter_codes, batch["text"])) if len(c)]
            yield pd.DataFrame(measured, columns=["lang", "letters", "surprise"])

    found = (sample.where("set_aside").select("lang", "text")
             .mapInPandas(measure, "lang string, letters long, surprise array<double>").toPandas())
    found = found[found["lang"].isin(names)]
    models.limit, models.spread = np.full(len(names), np.inf), np.zeros(len(names))
    if found.empty:
        return models
    surprise, truth = np.array(found["surprise"].to_list()), found["lang"].map(names.index).to_numpy()
    for lang in range(len(names)):
        own = surprise[truth == lang, lang]
        if len(own) >= 5:
            middle = np.median(own)
            root_size = np.sqrt(found["letters"].to_numpy()[truth == lang])
            models.spread[lang] = np.median(np.abs(own - middle) * root_size) * 1.5
            # Wide enough for every dialect and genre of the sample; other scripts and noise lie nats above it.
            models.limit[lang] = max(own.max(), middle + 1.0)
    losses = {}
    for sharpness in (1, 2, 4, 8, 16, 32):
        scaled = -sharpness * (surprise - surprise.min(axis=1, keepdims=True))
        chosen = scaled[np.arange(len(truth)), truth] - np.log(np.exp(scaled).sum(axis=1))
        losses[-chosen.mean()] = sharpness
    models.sharpness = float(losses[min(losses)])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred, lang_score, nats_per_char, lang_rejected`` to every row of ``docs``.

    ``lang_pred`` is a trained language, or ``und`` for a null text and for one without
    letters; such texts have score 0, no nats and are rejected, as are texts far from
    every trained language.  Whole texts are read, in pieces.  Columns of the same names
    are replaced.
    """
    # Texts are scored one by one.  Arrow would bring thousands of them at once, and so take far more memory.
    identify = F.udf(lambda text: models.identify(text),
                     "lang_pred string, lang_score double, nats_per_char double, lang_rejected boolean", useArrow=False)
    language = "language" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return (docs.withColumn(language, identify(F.col(text_col)))
            .withColumns({name: F.col(language)[name] for name in ("lang_pred", "lang_score", "nats_per_char", "lang_rejected")})
            .drop(language))


def held_out(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 4, 2))
    models = train(docs.where("NOT held_out"))
    return (identify_languages(docs.select("doc_id", "text", "held_out"), models)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "nats_per_char",
                    "lang_rejected"))
