"""SimHash groups against a plain comparison of all pairs, on small made-up rows."""

import random
import re

import xxhash

from clickstream.llm.components import connected_components
from clickstream.llm.simhash import link_fingerprints, simhash_groups


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def slow_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    rest = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    links = chain[::-1] + star + rest + [(5, 4), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert set(got) == {n for a, b in links if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_all_pairs_with_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"Word{i}É" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c\x85d e f", "x " * 30_000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=120)
        texts.append(" ".join(words))
        for _ in range(4):  # near copies: one word changed
            words = list(words)
            words[rng.randrange(120)] = "changed"
            texts.append("\n".join(words))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, bits string, component_id int")
    rows = simhash_groups(docs).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(prints, links)


def test_crowded_buckets_are_split_without_losing_links(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64)]
    while len(set(prints)) < 400:  # a cloud of fingerprints that share most blocks
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(64)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(set(prints)))]
    table = spark.createDataFrame(rows, "bits long, rep long")
    by_chunks = connected_components(link_fingerprints(table, 4, bucket_rows=30)).collect()
    links = [(i, j) for p, i in rows for q, j in rows if i < j and ((p ^ q) & (2**64 - 1)).bit_count() <= 4]
    want = smallest_reachable(range(len(rows)), links)
    assert {r.node: r.component for r in by_chunks} == {n: want[n] for n in {n for link in links for n in link}}


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0
    rows = simhash_groups(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "c d e f g")], schema))
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows.collect()) == [(-1, -1), (-1, 3), (3, 3), (3, 3)]
