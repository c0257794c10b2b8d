"""The four line validity rules on hand-made lines, in UTC and in a non-UTC session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstream.sources.logs import ingest

# Made-up balancer line for the test; tokens are the classic layout.
BASE = ['2020-03-01T10:00:00.123456Z', 'lb', '192.0.2.1:4000', '10.0.0.1:80', '0.1', '0.1', '0.1', '200', '200',
        '0', '10', '"GET', 'https://shop.example/a?x=1', 'HTTP/1.1"', '"UA', 'x"', 'C', 'TLSv1.2']


def line(tokens=None, sep=" ", **swap):
    toks = list(BASE if tokens is None else tokens)
    for i, v in swap.items():
        toks[int(i[1:])] = v
    return sep.join(toks)


CASES = [
    (line(), None),
    (line(sep="\t"), None),
    (" ".join(BASE[:13]), None),
    (" ".join(BASE[:12]), "too_few_tokens"),
    (" ".join(BASE[:12]) + " ", "too_few_tokens"),
    ("", "too_few_tokens"),
    (" " + line(), "bad_timestamp"),
    (line(t0="2020-03-01T10:00:00.123Z"), "bad_timestamp"),
    (line(t0="2020-02-30T10:00:00.123456Z"), "bad_timestamp"),
    (line(t0="2020-03-01T10:00:00.12345Z"), "bad_zone"),
    (line(t0="2020-03-01T10:00:00.123456+05:30"), "bad_zone"),
    (line(t0="2020-03-01T10:00:00.12345xZjunk"), None),
    (line(t2="192.0.2.1:PORT"), None),
    (line(t2="192.0.2.1"), "bad_client"),
    (line(t2="192.0.2.1:"), "bad_client"),
    (line(t2=":4000"), None),
    (line(t2="192.0.2.1:4000:"), None),
    (line(t2="2001:db8::1:4000"), "bad_client"),
    (line(t12="-"), None),
    (line() + "\r", None),
    (line(t0="2020-03-01T24:00:00.123456Z"), "bad_timestamp"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_rules(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(f"f{i}", i, text) for i, (text, _) in enumerate(CASES)],
                                   "log_file string, line_no int, line string")
        parsed = ingest(df).withColumn("t", F.unix_micros("ts"))
        rows = {r["line_no"]: r for r in parsed.collect()}
        for i, (text, reason) in enumerate(CASES):
            assert rows[i]["reject_reason"] == reason, (text, rows[i])
        kept = rows[0]
        assert kept["client"] == "192.0.2.1"
        assert kept["uri"] == "https://shop.example/a?x=1"
        expected = dt.datetime(2020, 3, 1, 10, 0, 0, 123450, tzinfo=dt.timezone.utc)
        assert kept["t"] == int(expected.timestamp()) * 1_000_000 + 123450
        assert rows[15]["client"] == ""
        assert rows[18]["uri"] == "-"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("sep", [" ", "\t"])
def test_fields_are_found_by_position(spark, sep):
    cases = []
    for ts_slot in (0, 1, 5, 6, 7):
        for client_slot in (2, 3, 4, 9, 10):
            toks = list(BASE[:15])
            toks[3] = "-"  # a failed backend, so no other token looks like ip:port
            toks[0], toks[ts_slot] = toks[ts_slot], toks[0]
            if client_slot != 2:
                toks[2], toks[client_slot] = toks[client_slot], toks[2]
            cases.append((ts_slot == 0 and client_slot == 2, sep.join(toks)))
    df = spark.createDataFrame([(f"f{i}", i, text) for i, (_, text) in enumerate(cases)],
                               "log_file string, line_no int, line string")
    got = {r["line_no"]: r["reject_reason"] is None for r in ingest(df).collect()}
    assert [got[i] for i in range(len(cases))] == [ok for ok, _ in cases]
