"""Encoding against the tokenizer library, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from clickstream.llm import byte_bpe as bpe

ODD = [None, "", " ", "\n\n  \t x", "don't we'LL it's", "a" * 5000, "!?" * 3000 + "　 end", "Ünïcode ñandú 漢字かな 🎉🎉",
       "12345 67²½", "\x00\x1c\x1d\x85\xa0x", "<|endoftext|>", " the  the   the\r\nthe", "word " * 40_000]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    rng = random.Random(9)
    alphabet = "aeiostrnldcTHEéñß 漢'  \n\t.,-!0123🎉​́"
    return ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(n)]


@pytest.mark.parametrize("block_chars, known_pieces", [(2_000, 400_000), (2_000, 300), (30_000, 0)])
def test_same_ids_as_the_library_and_exact_round_trip(spark, ranks, library, monkeypatch, block_chars, known_pieces):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(bpe, "KNOWN_PIECES", known_pieces)
    texts = ODD + ["".join(map(chr, range(128))) * 2, "a\x1c\x1d b\x0b\x0c \r\n x'S 'll_1"] + random_texts(400)
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")
    encoded = bpe.encode_texts(docs, ranks)
    rows = encoded.withColumn("bytes", bpe.decode_tokens(encoded.token_ids, ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_digests_of_all_documents(spark, root, library):
    rows = bpe.document_token_digests(spark, f"{root}/odd").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/odd/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_table_null_ids_and_null_arrays(spark, ranks):
    schema = "doc_id string, text string"
    assert bpe.encode_texts(spark.createDataFrame([], schema), ranks).count() == 0
    assert [tuple(r) for r in bpe.encode_texts(spark.createDataFrame([(None, None)], schema), ranks).collect()] == [(None, [])]
    arrays = spark.createDataFrame([([],), (None,), ([0, 1],)], "ids array<int>")
    assert [r[0] for r in arrays.select(bpe.decode_tokens(arrays.ids, ranks)).collect()] == [b"", None, b'!"']
    for wrong in ([0, None], [max(ranks.values()) + 1], [-1]):
        with pytest.raises(Exception, match="outside the rank file"):
            spark.createDataFrame([(wrong,)], "ids array<int>").select(bpe.decode_tokens(F.col("ids"), ranks)).collect()


def test_a_file_that_is_no_bpe_is_refused():
    with pytest.raises(ValueError):
        bpe.merge_pairs({b"a": 0, b"b": 1, b"c": 2, b"abc": 3})
