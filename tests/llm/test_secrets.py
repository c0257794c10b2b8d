"""Secret scanning against Python's regular expressions.  All credentials here are made up."""

import hashlib
import re

import pytest

from clickstream.llm import secrets

ODD = [None, "", "token=", "TOKEN = 'abc123'", "🎉 password:hunter22 api_key=\"x.y/z+1\" apikey=short ApI_KeY : longer1",
       "AKIA" + "Z9" * 8 + " AKIAshort " + "AKIA" * 6, "deadbeef" * 3 + "g" + "0" * 23 + "h" + "1" * 24, "secretsecret=abcdefg" * 50,
       "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "https://me:pa55word@host.example/x", "passwd = = x" * 3,
       "xoxb-1234567890-abcdefghij", "x" * 200_000 + " secret=zzzzzzz"]


def slow(text, rules):
    found = []
    for number, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.min_length:
                found.append((m.start(), number, f"{rule.kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def test_conditions_derived_from_patterns():
    derive = secrets.trigram_alternatives
    assert derive("abcd") == [frozenset({"abc", "bcd"})]
    assert derive(r"(?i)(API_?Key|tok)\s*x") == sorted(
        [frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"tok"})], key=sorted)
    assert derive("[0-9a-f]+") is derive("ab|abcd") is derive("(abcd)?x") is derive("(abc|d+)") is None
    assert derive("x*(abc)+y") is None or derive("x*(abc)+y") == [frozenset({"abc"})]


@pytest.mark.parametrize("source", ["made up", "table"])
def test_same_spans_as_python(spark, root, source):
    rules = secrets.BASE_RULES + secrets.EXTRA_RULES
    if source == "table":
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/odd/documents.parquet").collect()]
        out = secrets.document_secrets(spark, f"{root}/odd").collect()
        for row in out:
            base = slow(dict(rows)[row.doc_id], secrets.BASE_RULES)
            assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
            assert row.n_hex == sum(s.startswith("hex:") for s in base)
        assert sum(r.n_assign + r.n_access for r in out) > 0
    else:
        rows = list(enumerate(ODD))
        table = spark.createDataFrame([(i, t, ["x"]) for i, t in rows], "doc_id int, text string, kinds array<string>")
        out = secrets.find_secrets(table, rules).withColumn("spans", secrets._listed(secrets.F.col("spans"))).collect()
    assert {r.doc_id: r.spans for r in out} == {i: ",".join(slow(t, rules)) for i, t in rows}


def test_empty_table_and_null_ids(spark):
    schema = "doc_id int, text string"
    assert secrets.find_secrets(spark.createDataFrame([], schema), secrets.BASE_RULES).count() == 0
    rows = secrets.find_secrets(spark.createDataFrame([(None, "token=abcdefg")], schema), secrets.BASE_RULES).collect()
    assert [len(r.spans) for r in rows] == [1]
