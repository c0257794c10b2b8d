"""Benchmark leaks: copies, paraphrases with their answer, and texts that merely share words."""

import random

import numpy as np
import pyarrow as pa

from clickstream.llm import decontaminate
from clickstream.llm.decontaminate import (common_subsequence, document_benchmark_leaks, find_benchmark_leaks, split_words,
                                            word_features)


def slow_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.choices("abcdef", k=rng.randrange(90)) for _ in range(2))
        assert common_subsequence(a, b) == slow_subsequence(a, b)


def test_leaks_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    common = [f"c{i}" for i in range(20)]

    def prose(n):
        return [rng.choice(common if rng.random() < 0.5 else words) for _ in range(n)]

    items = [prose(rng.randrange(12, 150)) for _ in range(30)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        at = rng.randrange(300)
        text = prose(300)
        docs.append((i, " ".join(text[:at] + item + text[at:]).upper()))
        expected.add((i, i, "copy"))
    for i, item in enumerate(items[:15]):  # every fourth word replaced; the answer is the last sentence
        body, answer = item[:-4], item[-4:]
        body = [w if k % 4 else "other" for k, w in enumerate(body)]
        docs.append((100 + i, " ".join(prose(50) + body + answer + prose(50))))
        docs.append((200 + i, " ".join(prose(50) + body + ["not", "the", "same", "answer"] + prose(50))))
    docs += [(300 + i, " ".join(prose(400))) for i in range(200)] + [(600, None), (601, ""), (602, "?"), (603, "w1 " * 50_000)]
    benchmark = [(i, " ".join(item[:-4]) + ". " + " ".join(item[-4:])) for i, item in enumerate(items)] + [(98, None), (99, "")]
    found = find_benchmark_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                 spark.createDataFrame(benchmark, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.kind) for r in found if r.doc_id < 100} == expected
    paraphrases = {(r.doc_id - 100, r.item_id) for r in found if 100 <= r.doc_id < 200}
    assert paraphrases == {(i, i) for i in range(15)}
    assert not [r for r in found if r.doc_id >= 200]


def test_an_item_that_a_third_of_all_rows_hold_is_found_among_rare_words(spark):
    rng = random.Random(5)
    items = [[f"i{i}x{k}" for k in range(n)] for i, n in enumerate((15, 20, 27, 34))]
    filler = " ".join(f"f{k}" for k in range(40))
    docs = [(i, " ".join(word for item in items for word in item) + " " + filler) for i in range(300)]
    docs += [(i, filler) for i in range(300, 900)]
    expected = {(i, item) for i in range(300) for item in range(4)}
    # Rare words that other items have too, so that they weigh in the comparison.
    rare = [[f"r{i}x{k}" for k in range(30)] for i in range(4)]
    for doc_id in range(1000, 1060):
        at, item = rng.randrange(60), doc_id % 4
        around = [f"own{doc_id}x{k}" if k % 3 else rng.choice(rare[k % 4]) for k in range(100)]
        docs.append((doc_id, " ".join(around[:at] + items[item] + around[at:])))
        expected.add((doc_id, item))
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items + rare)]
    found = find_benchmark_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                 spark.createDataFrame(benchmark, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.kind == "copy"} == expected


def test_cosines_do_not_depend_on_how_the_corpus_is_dealt(spark):
    rng = random.Random(6)
    items = [" ".join(f"w{i}x{rng.randrange(30)}" for _ in range(40)) for i in range(20)]
    docs = [(i, " ".join(f"w{rng.randrange(20)}x{rng.randrange(30)}" for _ in range(20)) + " " + items[i % 20] * (i < 40)) for i in range(1500)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    corpus = spark.createDataFrame(docs, "doc_id int, text string")
    one, other = ({(r.doc_id, r.item_id): r.cosine for r in find_benchmark_leaks(corpus.repartition(n), benchmark).collect()}
                  for n in (2, 7))
    assert one == other and len(one) == 40


def test_planted_items_of_the_corpus(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet").collect()
    items = {r.item_id: f" {' '.join(split_words(r.text))} " for r in spark.read.parquet(f"{root}/sf0.01/benchmark.parquet").collect()}
    planted = {(d.doc_id, i) for d in docs for i, item in items.items() if item in f" {' '.join(split_words(d.text))} "}
    assert {(r.doc_id, r.item_id) for r in document_benchmark_leaks(spark, f"{root}/sf0.01").collect()} == planted


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id int, text string"), spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert find_benchmark_leaks(none, items).count() == 0
    assert find_benchmark_leaks(one, items.limit(0)).count() == 0
    assert find_benchmark_leaks(one, items).count() == 1


def test_id_columns_of_one_name(spark):
    one = spark.createDataFrame([(1, "a b c", 0.5)], "id int, text string, cosine double")
    found = find_benchmark_leaks(one, one, id_col="id", item_id_col="id")
    assert found.columns == ["id", "benchmark_id", "cosine", "overlap", "kind"]
    assert [tuple(r)[:2] for r in found.collect()] == [(1, 1)]


def test_features_follow_the_words():
    texts = [None, "", "Ünï  x_y", "a'b-A", "²½ 漢字 ΑΣ ασ", "x" * 3000, "\x85a\xa0b"]
    found = list(word_features(pa.array(texts, pa.string())))
    assert [len(f) for f in found] == [len(split_words(t)) for t in texts]
    assert found[3][0] == found[3][2] == found[6][0] and found[3][1] == found[6][1] != found[3][0]


def test_texts_without_candidates_are_not_split(monkeypatch):
    words = [f"item{n}" for n in range(32)]
    index = decontaminate.build_index([{"id": 1, "text": " ".join(words)}], np.ones(decontaminate.FEATURES))
    scattered = " ".join(f"{word} {word} {word} " + " ".join(f"other{n}" for n in range(13)) for word in words)
    texts = pa.array([scattered, " ".join(words)], pa.string())
    features = list(word_features(texts))
    assert [match[0] for match in index.search(texts[1], features[1])] == [1]

    def split(text):
        raise AssertionError("no passage is near the item")

    monkeypatch.setattr(decontaminate, "split_words", split)
    assert index.search(texts[0], features[0]) == []


def test_features_do_not_depend_on_the_size_of_a_block(monkeypatch):
    texts = pa.array(["Some words, and «ünï» words — again_and again " * n for n in range(1, 9)], pa.string())
    whole = [f.tolist() for f in word_features(texts)]
    monkeypatch.setattr(decontaminate, "HASHED_BYTES", 50)
    decontaminate._usual_powers.cache_clear()
    try:
        assert [f.tolist() for f in word_features(texts)] == whole
    finally:
        decontaminate._usual_powers.cache_clear()
