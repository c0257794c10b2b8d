r"""Byte-level BPE encoding and decoding with a public rank file.

Text is cut by the tokenizer's split pattern, and each piece is merged on its
own: starting from single bytes, the neighbouring pair that merges into the token
of lowest rank is merged, again and again, until no pair can be.

Most pieces repeat, so merging runs once per distinct piece of a task.  The task's texts
go through three steps, block by block and without a shuffle:

1. Cut the texts, number the distinct pieces, and list for each new one the ranks of the
   tokens that occur in its bytes, lowest first.  No other merge can apply to it.
2. Fold those ranked merges over every new piece with Spark's higher-order
   functions.  A literal map gives the pair of symbols that each rank merges.
3. Put the resulting token ids, and those known from earlier blocks, in the order of each text.

A symbol is one character, U+10000 plus the token's id, so that a merge is the
replacement of two characters by one.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: How the public 50k rank files expect text to be cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for texts of ASCII characters alone, in terms of Python's faster engine.
ASCII_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: Texts are gathered into blocks of about this many characters.
BLOCK_CHARS = 1_000_000
#: With more distinct pieces than this, a task forgets them all and starts again with the next block.
KNOWN_PIECES = 400_000
_FIRST_SYMBOL = 0x10000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file, which has one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _symbols(ids: list[int]) -> str:
    return "".join(chr(_FIRST_SYMBOL + i) for i in ids)


def merge_pairs(ranks: dict[bytes, int]) -> dict[int, str]:
    """For the rank of every token of two bytes or more, the two symbols that merge into it.

    They are what remains of the token's bytes after all merges of lower rank.  Raises
    ``ValueError`` if that is not two symbols: then the file does not describe a BPE.
    """
    pairs = {}
    for token, rank in ranks.items():
        if len(token) == 1:
            continue
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            lowest, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if lowest >= rank:
                raise ValueError(f"token {token!r} of rank {rank} is not a merge of two tokens of lower rank")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        pairs[rank] = _symbols([ranks[part] for part in parts])
    return pairs


def fold_merges(piece: Column, merges: Column, ranks: dict[bytes, int]) -> Column:
    """``piece`` (a string of symbols) after the merges of the given ranks, in their order."""
    pairs = merge_pairs(ranks)
    rank_map = F.from_json(F.lit(json.dumps([{"pair": pairs.get(rank, ""), "symbol": _symbols([rank])}
                                             for rank in range(max(ranks.values()) + 1)], ensure_ascii=False)),
                           "array<struct<pair:string,symbol:string>>")

    def merge(symbols: Column, rank: Column) -> Column:
        return F.replace(symbols, F.get(rank_map, rank)["pair"], F.get(rank_map, rank)["symbol"])

    return F.aggregate(merges, piece, merge)


def _token_finder(ranks: dict[bytes, int]) -> ahocorasick.Automaton:
    """Finds all tokens of two bytes or more within bytes held as characters U+0000 to U+00FF."""
    finder = ahocorasick.Automaton()
    for token, rank in ranks.items():
        if len(token) > 1:
            finder.add_word(token.decode("latin-1"), rank)
    finder.make_automaton()
    return finder


class _MergeFinder:
    """Tells which merges can apply to a piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens_in = ranks, _token_finder(ranks).iter
        self.single_bytes = {byte: _symbols([ranks[bytes([byte])]]) for byte in range(256)}

    def prepare(self, piece: str) -> dict:
        """The piece's symbols before merging, and the ranks of the merges that can apply to them, lowest first."""
        octets = piece.encode()
        whole = self.ranks.get(octets)
        if whole is not None:
            return {"piece": _symbols([whole]), "merges": []}
        chars = octets.decode("latin-1")
        return {"piece": chars.translate(self.single_bytes), "merges": sorted(set(map(itemgetter(1), self.tokens_in(chars))))}


class _Numbers(dict):
    """Piece -> its number, given in order of appearance.  ``new`` lists the pieces since the last block."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col, token_ids`` for every row of ``docs``, without special tokens.

    The ids are those that the rank file's own tokenizer gives.  A null text is encoded
    like an empty one, to an empty array.  Repeated and null ids are passed through, and
    other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, merges = regex.compile(pattern).findall, _MergeFinder(ranks)
        find_ascii = re.compile(ASCII_SPLIT_PATTERN, re.ASCII).findall if pattern == SPLIT_PATTERN else find
        ids, sizes, pieces, length, numbers = [], [], [], 0, _Numbers()

        def block() -> pa.RecordBatch:
            vocabulary, known = list(map(merges.prepare, numbers.new)), len(numbers) - len(numbers.new)
            return pa.RecordBatch.from_arrays([
                pa.array([ids], pa.list_(id_arrow)), pa.array([np.array(sizes, np.int32).tobytes()], pa.binary()),
                pa.array([np.concatenate(pieces).tobytes()], pa.binary()), pa.array([known], pa.int32()),
                pa.array([vocabulary], pa.list_(pa.struct([("piece", pa.string()), ("merges", pa.list_(pa.int32()))])))],
                names=["ids", "sizes", "pieces", "known", "vocabulary"])

        for batch in batches:
            id_arrow = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = find_ascii(text) if text.isascii() else find(text)
                ids.append(doc_id)
                sizes.append(len(found))
                pieces.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                length += len(text)
                if length >= BLOCK_CHARS:
                    yield block()
                    ids, sizes, pieces, length, numbers.new = [], [], [], 0, []
                    if len(numbers) > KNOWN_PIECES:
                        numbers = _Numbers()
        if ids:
            yield block()

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)  # of all numbered pieces
        for batch in batches:
            for row in range(batch.num_rows):
                ids, merged = batch.column("ids")[row].values, batch.column("merged")[row].values.to_pylist()
                sizes = np.frombuffer(batch.column("sizes")[row].as_py(), np.int32)
                pieces = np.frombuffer(batch.column("pieces")[row].as_py(), np.int32)
                if batch.column("known")[row].as_py() == 0:
                    tokens, lengths = tokens[:0], lengths[:0]
                tokens = np.concatenate([tokens, np.frombuffer("".join(merged).encode("utf-32-le"), np.int32) - _FIRST_SYMBOL])
                lengths = np.concatenate([lengths, np.fromiter(map(len, merged), np.int64, len(merged))])
                firsts = np.cumsum(lengths) - lengths
                ends = np.concatenate([[0], np.cumsum(lengths[pieces])])
                order = np.repeat(firsts[pieces] - ends[:-1], lengths[pieces]) + np.arange(ends[-1])
                offsets = ends[np.concatenate([[0], np.cumsum(sizes)])]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[order], pa.int32()))],
                    names=[id_col, "token_ids"])

    blocks = docs.select(id_col, text_col).mapInArrow(
        cut, f"ids array<{id_type}>, sizes binary, pieces binary, known int, vocabulary array<struct<piece:string,merges:array<int>>>")
    merged = F.transform("vocabulary", lambda entry: fold_merges(entry["piece"], entry["merges"], ranks))
    return (blocks.select("ids", "sizes", "pieces", "known", merged.alias("merged"))
            .mapInArrow(reassemble, f"`{id_col}` {id_type}, token_ids array<int>"))


def decode_tokens(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for: the tokens' own bytes, one after another.

    Null for a null array.  A null id or one outside the rank file is an error.
    """
    tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    pieces = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    unknown = F.raise_error(F.lit("token id outside the rank file"))
    return F.unhex(F.array_join(F.transform(token_ids, lambda i: F.coalesce(F.get(pieces, i), unknown)), ""))


@F.arrow_udf(StringType())
def ids_sha256(arrays: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() if ids.is_valid else None
                     for ids in arrays], pa.string())


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    ranks = read_ranks(rank_file())
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          ids_sha256("token_ids").alias("ids_sha256"),
                          F.sha2(decode_tokens(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
