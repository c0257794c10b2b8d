"""Boilerplate line removal against a plain count of sites per line."""

import random
from collections import Counter, defaultdict

from clickstream.llm.line_dedup import documents_without_boilerplate, remove_widespread_lines


def slow(rows, min_sites):
    """With ``min_sites`` None, what a line's length asks for."""
    sites, first, found = defaultdict(set), {}, defaultdict(set)
    for doc_id, site, text in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                if site is not None:
                    sites[line.strip()].add(site)
                found[line.strip()].add(doc_id)
                first[line.strip()] = min(doc_id, first.get(line.strip(), doc_id))
    goes = {line for line in sites if len(sites[line]) >= (min_sites or 10)}
    if min_sites is None:
        goes = {line for line in goes if len(line.split()) > 2 or len(found[line]) >= 0.01 * len(rows)}
        goes |= {line for line in found if len(line.split()) > 50 and len(found[line]) > 1}
    return {doc_id: None if text is None else
            "\n".join(line for line in text.split("\n") if line.strip() not in goes or first[line.strip()] == doc_id)
            for doc_id, _, text in rows}


def test_equals_exact_site_counts_around_the_threshold(spark):
    rng = random.Random(2)
    rows = [(0, "a", None), (1, "a", ""), (2, None, "spread 7\n\nown"), (3, "b", "same\nsame\n  same \n" * 2000)]
    shared = [f"spread {k}" for k in range(1, 40)]
    for doc_id in range(4, 700):
        site = rng.randrange(60)
        lines = [s for k, s in enumerate(shared, 1) if site < k] + [f"own {doc_id}", "", f"  {rng.randrange(9)}\t"]
        rows.append((doc_id, f"site{site}", "\n".join(lines)))
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows],
                                 "doc_id long, source string, text string, line string, removed_lines int")
    for min_sites in (1, 8, 20):
        out = remove_widespread_lines(docs, min_sites).collect()
        assert {r.doc_id: r.text for r in out} == slow(rows, min_sites)
        assert len(out) == len(rows) and {r.line for r in out} == {"kept"}


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, source string, text string"
    assert remove_widespread_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a", "x"), (2, "b", "x"), (1, "c", "x")]
    out = remove_widespread_lines(spark.createDataFrame(rows, schema), min_sites=2).collect()
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in out) == [(0, "x", 0), (1, "x", 0), (2, "", 1)]


def test_all_documents_come_back(spark, root):
    rows = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "source", "text").collect()
    out = documents_without_boilerplate(spark, f"{root}/sf0.01").select("doc_id", "text").collect()
    assert {r.doc_id: r.text for r in out} == slow([tuple(r) for r in rows], None)


def test_repetition_asked_for_depends_on_length_at_any_table_size(spark):
    passages = [" ".join(f"p{k}x{i}" for i in range(60)) for k in range(2)]
    for size in (3000, 12000):
        rows = []
        for doc_id in range(size):
            lines = [f"a line of document {doc_id}"]
            lines += ["The."] * (doc_id % 250 == 0)  # 0.4 % of all documents, on 12 sites or more
            lines += ["Home"] * (doc_id % 20 < 10)
            lines += ["All rights are reserved"] * (doc_id % 250 == 1)
            lines += [passages[0]] * (doc_id in (5, 6, 7)) + [passages[1]] * (doc_id in (40, 80))
            rows.append((doc_id, f"site{doc_id % 40 if doc_id % 250 > 1 else doc_id // 250}", "\n".join(lines)))
        out = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
        left = Counter(line for r in out for line in r.text.split("\n"))
        assert left["The."] == size // 250
        assert [left[line] for line in ("Home", "All rights are reserved", *passages)] == [1, 1, 1, 1]
        assert sum(left.values()) == size + size // 250 + 4


def test_columns_named_like_inner_ones_are_kept(spark):
    docs = spark.createDataFrame([(1, "a", "x", "one", 2)], "doc_id long, source string, text string, _id string, _surplus int")
    out = remove_widespread_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"] and [tuple(r) for r in out.collect()] == [(1, "a", "x", "one", 2, 0)]
