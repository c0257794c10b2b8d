"""Benchmark passages in training documents, found by latent semantic retrieval.

Documents are read as overlapping passages of ``2 * STRIDE`` words, each a TF-IDF
vector over hashed words; the document frequencies come from the whole corpus.

1. A truncated SVD of the benchmark's passages, all of them, spans a latent space.  The
   benchmark is what is indexed; documents are the queries, and are projected into its space.
   It has as many dimensions as it takes to keep the passages' length, ``DIMENSIONS`` at most.
2. Every passage of every document is compared with the benchmark by cosine in that
   space.  Where a stretch of a document lacks so many words of every item that none could
   pass the last step, its passages are skipped before the projection; so are those whose
   words lie mostly outside the benchmark's.
3. Passages that hold enough of a benchmark passage's own words are candidates whatever
   else they hold.  An item that many documents have is made of light words, and a few
   rare words around it would otherwise outweigh it.
4. Candidates are verified on their words.  A longest common subsequence that covers
   most of the item is a copy.  One that covers over half is a paraphrase if the item's
   answer is there as well.

The benchmark is the small side: its words and passages are held by the driver and by every task.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRIDE = 16
FEATURES = 1 << 17
#: Cosine from which a passage is a candidate.
CANDIDATE = 0.4
#: Share of an item's words in the common subsequence that makes a copy, or a paraphrase with the answer.
COPY, PARAPHRASE = 0.8, 0.6
#: Share of a benchmark passage's weight from which a passage that has it is a candidate.  What a
#: document has of a benchmark passage lies in two of its passages at most, so one has half of it.
COVERED = PARAPHRASE / 2
#: Share of a benchmark passage's weight, made up of its commonest words, that counts as held without a look-up.
GRANTED = COVERED / 2
#: Passages of a document that are compared at once.
WINDOWS = 64
#: Most dimensions of the latent space.
DIMENSIONS = 384
#: Bytes of text that are hashed at once.
HASHED_BYTES = 1 << 17
#: Words, and the characters between them that take more than a byte.
_WORDS, _WIDE_GAPS = re.compile(r"[^\W_]+"), re.compile(r"[^\w\x00-\x7f]+")
#: What a byte of UTF-8 counts in a word's hash, in lower case; zero between words.
_WORD_BYTES = bytes([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def split_words(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text's words, in order.

    Words are those of :func:`split_words`.  Their hashes are polynomials in the words' bytes,
    taken as differences of running sums over a block of texts.
    """
    block, size = [], 0
    for text in texts:  # one by one, since a batch of whole texts takes much memory
        text = text.as_py() or ""
        block.append((text if text.isascii() else _WIDE_GAPS.sub(" ", text.lower())).encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= HASHED_BYTES:
            yield from _block_features(block)
            block, size = [], 0
    yield from _block_features(block)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1 and so on."""
    powers = np.full(count, base)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


@functools.cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse that do for all blocks but those with a very long text."""
    return _powers(_BASE, 2 * HASHED_BYTES), _powers(_INVERSE, 2 * HASHED_BYTES)


def _block_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    octets = np.frombuffer(b" ".join([*texts, b""]).translate(_WORD_BYTES), np.uint8)
    size = len(octets)
    powers, back = _usual_powers() if size <= 2 * HASHED_BYTES else (_powers(_BASE, size), _powers(_INVERSE, size))
    edges = np.flatnonzero(np.diff(octets > 0, prepend=False))
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(octets * powers[:size], out=sums[1:])
    features = ((sums[end] - sums[first]) * back[first] * _BASE * _BASE >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int32)
    starts = np.searchsorted(first, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return (features[a:b] for a, b in pairwise(starts))


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of every hashed feature over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES, np.int32)
        for batch in batches:
            for features in word_features(batch.column(0)):
                places = np.arange(len(features), dtype=np.int32)
                last[features] = places
                found[features[last[features] == places]] += 1  # each feature where it stands last
            found[FEATURES] += len(batch)  # the last row counts the documents
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["feature", "documents"])

    rows = (docs.select(text_col).mapInArrow(count, "feature int, documents long")
            .groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow())
    frequency = np.zeros(FEATURES + 1)
    frequency[rows["feature"].to_numpy()] = rows["documents"].to_numpy()
    return np.log((frequency[FEATURES] + 1) / (frequency[:FEATURES] + 1)) + 0.1


def _passages(length: int) -> list[slice]:
    """Overlapping passages that cover ``length`` words."""
    return [slice(start, start + 2 * STRIDE) for start in range(0, max(length - STRIDE, 1), STRIDE)]


def _windows(values: np.ndarray) -> np.ndarray:
    """Sums over each passage of a stretch of text, from one value per word."""
    blocks = np.add.reduceat(values, np.arange(0, len(values), STRIDE))
    return blocks[:-1] + blocks[1:] if len(blocks) > 1 else blocks


class _Holders:
    """Sparse matrix of benchmark features by their holders, kept by feature."""

    def __init__(self, features: np.ndarray, holders: np.ndarray, values: np.ndarray, height: int):
        order = np.argsort(features, kind="stable")
        self.places = np.searchsorted(features[order], np.arange(height + 1))  # where each feature's entries start
        self.holders, self.values = holders[order], values[order]

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of some features, and how many each has."""
        count = self.places[rows + 1] - self.places[rows]
        return np.arange(count.sum()) + np.repeat(self.places[rows + 1] - np.cumsum(count), count), count


@dataclass
class LatentIndex:
    """The benchmark in the latent space, with what verification needs."""

    item_ids: list
    words: list[list[str]]
    answers: list[list[str]]
    idf: np.ndarray
    terms: np.ndarray  # feature -> row of basis, or -1 for features that no item has
    basis: np.ndarray  # benchmark features x dimensions
    passages: np.ndarray  # benchmark passages x dimensions, for vectors of length one
    owner: np.ndarray  # item of each passage
    shares: _Holders  # share of each benchmark passage's weight that a feature has
    needed: np.ndarray  # share that makes a candidate of each benchmark passage
    counts: _Holders  # how often each item has a feature
    lengths: np.ndarray  # words of each item

    def search(self, text: pa.StringScalar, features: np.ndarray) -> list[tuple[object, float, float, str]]:
        """``item_id, cosine, overlap, kind`` of the items found in a document with these features."""
        if not len(features) or not self.item_ids:
            return []
        rows, reach, words = self.terms[features], int(self.lengths.max()), None
        found: dict[int, tuple[object, float, float, str]] = {}
        tried: set[tuple[int, tuple[str, ...]]] = set()
        for first in range(0, max(1, -(-len(features) // STRIDE) - 1), WINDOWS):
            begin, end = first * STRIDE, (first + WINDOWS + 1) * STRIDE
            possible = self._possible(rows[max(0, begin - reach):end + reach])
            if not possible.any():
                continue
            idf, at = self.idf[features[begin:end]], rows[begin:end]
            whole, inside = _windows(idf ** 2), _windows(np.where(at >= 0, idf ** 2, 0))
            passages = np.flatnonzero(possible[self.owner])
            covered = self._covered(rows[begin:end], len(whole))[:, passages]
            near = np.flatnonzero((inside >= CANDIDATE ** 2 * whole) | covered.any(axis=1))
            if not len(near):
                continue
            vectors = self._project(at, np.where(at >= 0, idf, 0), near)
            cosines = vectors @ self.passages[passages].T / np.sqrt(whole[near])[:, None]
            for row, column in zip(*np.nonzero((cosines >= CANDIDATE) | covered[near])):
                words = words or split_words(text.as_py())
                item, start = int(self.owner[passages[column]]), int(near[row] + first) * STRIDE
                reach_of = len(self.words[item])
                region = words[max(0, start - reach_of):start + 2 * STRIDE + reach_of]
                if (key := (item, tuple(region))) in tried:  # repeated text
                    continue
                tried.add(key)
                overlap, kind = self._verify(item, region)
                if kind and overlap > found.get(item, (None, 0, 0, ""))[2]:
                    found[item] = self.item_ids[item], float(cosines[row, column]), overlap, kind
        return list(found.values())

    def _possible(self, rows: np.ndarray) -> np.ndarray:
        """Whether a stretch of text has enough words of each item, in whatever order, to be verified."""
        present = np.zeros(len(self.basis), bool)
        present[rows[rows >= 0]] = True
        entries, _ = self.counts.of(np.flatnonzero(present))
        held = np.bincount(self.counts.holders[entries], self.counts.values[entries], len(self.lengths))
        return held >= PARAPHRASE * self.lengths - 1e-6

    def _covered(self, rows: np.ndarray, windows: int) -> np.ndarray:
        """Whether each of a stretch's passages has enough of each benchmark passage's weight."""
        at = np.flatnonzero(rows >= 0)
        rows, block, width = rows[at], at // STRIDE, len(self.basis)
        # A block of STRIDE words belongs to the passage that starts with it and to the one before.
        present = np.zeros((windows, width), bool)
        present[block[block < windows], rows[block < windows]] = True
        present[block[block > 0] - 1, rows[block > 0]] = True
        window, row = np.nonzero(present)
        entries, count = self.shares.of(row)
        cells = np.repeat(window * len(self.owner), count) + self.shares.holders[entries]
        return np.bincount(cells, self.shares.values[entries], windows * len(self.owner)).reshape(windows, -1) >= self.needed

    def _project(self, rows: np.ndarray, weights: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The passages ``near`` of a stretch of text in the latent space."""
        rest = -len(rows) % STRIDE
        rows, weights = np.pad(rows, (0, rest)).reshape(-1, STRIDE), np.pad(weights, (0, rest)).reshape(-1, 1, STRIDE)
        used = np.zeros(len(rows) + 1, bool)
        used[near] = used[near + 1] = True
        used = np.flatnonzero(used[:-1])
        blocks = np.zeros((len(rows) + 1, self.basis.shape[1]), np.float32)
        blocks[used] = np.matmul(weights[used].astype(np.float32), self.basis[rows[used]])[:, 0]
        return blocks[near] + blocks[near + 1]

    def _verify(self, item: int, region: list[str]) -> tuple[float, str | None]:
        words, answer = self.words[item], self.answers[item]
        overlap = common_subsequence(words, region) / len(words)
        if overlap >= COPY:
            return overlap, "copy"
        if overlap >= PARAPHRASE and common_subsequence(answer, region) >= COPY * len(answer):
            return overlap, "paraphrase"
        return overlap, None


def common_subsequence(first: list[str], second: list[str]) -> int:
    """Length of the longest common subsequence, with a bit of one number per word of ``first``."""
    places: dict[str, int] = {}
    for at, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << at
    everything = open_places = (1 << len(first)) - 1
    for word in second:
        taken = open_places & places.get(word, 0)
        open_places = (open_places + taken | open_places - taken) & everything
    return len(first) - open_places.bit_count()


def answer_words(text: str) -> list[str]:
    """Words of an item's last sentence that has any, which is where its answer stands."""
    sentences = [words for part in re.split(r"[.?!\n]+", text) if (words := split_words(part))]
    return sentences[-1] if sentences else []


def build_index(items: list[dict], idf: np.ndarray) -> LatentIndex:
    """Fit the latent space on all passages of ``items(id, text)``, with the corpus's word weights."""
    items = [item for item in items if split_words(item["text"])]
    whole = list(word_features(pa.array([item["text"] for item in items], pa.string())))
    owner = np.array([number for number, features in enumerate(whole) for _ in _passages(len(features))], int)
    cut = [features[part] for features in whole for part in _passages(len(features))]
    used = np.unique(np.concatenate(whole)) if whole else np.empty(0, int)
    terms = np.full(FEATURES, -1, np.int32)
    terms[used] = np.arange(len(used))

    def table(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, holders and counts of the features in each part."""
        counted = [np.unique(terms[part], return_counts=True) for part in parts]
        return (np.concatenate([rows for rows, _ in counted] or [np.empty(0, int)]), np.repeat(np.arange(len(parts)), [len(rows) for rows, _ in counted]),
                np.concatenate([count for _, count in counted] or [np.empty(0, int)]))

    rows, holders, count = table(cut)
    share = count * idf[used][rows] / np.array([idf[part].sum() for part in cut])[holders]
    # The commonest words of a passage are granted to every text, so that they need no look-up.
    order = np.lexsort((idf[used][rows], holders))
    sums = np.cumsum(share[order])
    before = np.concatenate([[0.0], sums])[np.searchsorted(holders[order], np.arange(len(cut)))]
    granted = np.empty(len(share), bool)
    granted[order] = sums - before[holders[order]] <= GRANTED
    needed = COVERED - np.bincount(holders[granted], share[granted], len(cut))

    def times(parts: list[np.ndarray], directions: np.ndarray, product: np.ndarray | None = None) -> np.ndarray:
        """TF-IDF vectors of length one times the directions; with ``product``, their squares' product is added to it."""
        images = np.zeros((len(parts), directions.shape[1]), np.float32)
        for number, part in enumerate(parts):
            at, weights = terms[part], (idf[part] / np.sqrt((idf[part] ** 2).sum())).astype(np.float32)
            inside = at >= 0
            images[number] = weights[inside] @ directions[at[inside]]
            if product is not None:
                np.add.at(product, at[inside], np.outer(weights[inside], images[number]))
        return images

    def power_step(directions: np.ndarray) -> np.ndarray:
        """A'A times the directions, for A the matrix of the benchmark's passages."""
        product = np.zeros(directions.shape, np.float32)
        times(cut, directions, product)
        return product

    basis = np.zeros((len(used), 0), np.float32)
    if cut:
        width = min(len(used), len(cut) + 8, DIMENSIONS)
        basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(used), width), np.float32))[0]
        for _ in range(2):
            basis = np.linalg.qr(power_step(basis))[0]
        strength, turn = np.linalg.eigh(basis.T @ power_step(basis))
        basis = basis @ turn[:, np.argsort(-strength)]
        enough = np.flatnonzero((np.cumsum(times(cut, basis) ** 2, axis=1) >= 0.9).all(axis=0))
        basis = basis[:, :enough[0] + 1 if len(enough) else width]
    words = [split_words(item["text"]) for item in items]
    return LatentIndex([item["id"] for item in items], words, [answer_words(item["text"]) for item in items], idf, terms,
                       basis, times(cut, basis), owner, _Holders(rows[~granted], holders[~granted], share[~granted], len(used)), needed,
                       _Holders(*table(whole), len(used)), np.array([len(w) for w in words]))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, item_id_col, cosine, overlap, kind`` for every benchmark item found in a document.

    ``overlap`` is the share of the item's words in the common subsequence, and ``kind``
    is ``copy`` or ``paraphrase``.  Texts without words, null ones included, match nothing.
    Rows that repeat an id are searched each; null ids are passed through.  An empty
    benchmark or corpus gives an empty result.  Other columns are ignored.  If both id columns
    have the same name, the item's is returned with ``benchmark_`` before it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    names = [id_col, item_id_col if item_id_col != id_col else f"benchmark_{item_id_col}", "cosine", "overlap", "kind"]
    kinds = [*(table.schema["id"].dataType.simpleString() for table in (texts, items)), "double", "double", "string"]
    items = items.toArrow()
    item_id = items.schema.field("id").type
    index = build_index(items.to_pylist(), inverse_frequencies(texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, *match) for row, (text, features) in enumerate(zip(batch.column(1), word_features(batch.column(1))))
                    for match in index.search(text, features)]
            if rows:
                row, item, *found = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(item, item_id), *map(pa.array, found)], names)

    return texts.mapInArrow(search, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return find_benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
