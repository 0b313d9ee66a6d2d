import datetime
import random

import pytest
from pyspark.sql import functions as F

from handlog.llm.warc import PERMITTED, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured timestamp, status int, headers map<string,string>, payload string"
START = datetime.datetime(2024, 5, 1)


def at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def expected(rows):
    """One URL per row is given in canonical form already."""
    out = []
    for i, url, t, status, headers, _ in rows:
        if status != 304:
            continue
        before = [r for r in rows if r[3] == 200 and r[5] is not None and None not in (t, r[2], url) and r[1] == url and r[2] < t]
        found = max(before, key=lambda r: (r[2], r[0])) if before else None
        names = [k for k in ("etag", "last-modified") if k in (headers or {})]
        outcome = "no earlier response" if not found else "unverifiable" if not names else (
            "resolved" if (found[4] or {}).get(names[0]) == headers[names[0]] else "changed"
        )
        good = outcome == "resolved"
        merged = {**found[4], **{k: v for k, v in headers.items() if k in PERMITTED}} if good else None
        out.append((i, outcome, found and found[0], merged, found[5] if good else None))
    return sorted(out, key=repr)


def compare(spark, rows, **more):
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(3), **more).collect()
    got = sorted(((r.record_id, r.outcome, r.refers_to, r.headers, r.payload) for r in got), key=repr)
    assert got == expected(rows)
    return {r[1] for r in got}


@pytest.mark.parametrize("span", [86_400, 7])
def test_matches_brute_force(spark, span):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        headers = {"etag": rng.choice("ab")} if rng.random() < 0.7 else {"last-modified": rng.choice("xy")}
        headers |= {"content-length": str(i), "expires": str(i)}
        full = rng.random() < 0.4
        rows.append((i, rng.choice(["a.org/hot"] * 8 + ["b.org", "c.org"]), at(rng.randrange(200)), 200 if full else 304, headers, f"p{i}" if full else None))
    assert len(compare(spark, rows, span_seconds=span)) > 1


def test_odd_rows(spark):
    full = (1, "a.org", at(0), 200, {"etag": "x"}, "page")
    rows = [full, full, (2, "a.org", at(1), 304, {"etag": "x"}, None), (2, "a.org", at(1), 304, {"etag": "x"}, None)]
    rows += [(3, None, at(1), 304, {"etag": "x"}, None), (4, "a.org", None, 304, {"etag": "x"}, None), (5, "a.org", at(2), 304, None, None)]
    rows += [(6, "a.org", at(0), 304, {"etag": "x"}, None), (7, "a.org", at(1), 200, {"etag": "y"}, None), (8, "a.org", at(1), 404, None, "gone")]
    compare(spark, rows)
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_url(spark):
    pairs = {
        "HTTP://WWW.Site.org:80/A/?b=2&utm_source=x&a=1#top": "site.org/A?a=1&b=2",
        "https://site.org": "site.org",
        "site.org/p?fbclid=1": "site.org/p",
        "https://site.org:8080/p//": "site.org:8080/p",
    }
    rows = spark.createDataFrame([(u,) for u in pairs], "url string")
    assert [r[0] for r in rows.select(canonical_url(rows.url)).collect()] == list(pairs.values())


def test_long_payloads_and_clashing_columns(spark):
    page = "<p>é</p>" * 1_000_000
    rows = [(1, "a.org", at(0), 200, {"etag": "x"}, page, 7), (2, "a.org", at(1), 304, {"etag": "x"}, None, 7), (3, "a.org", at(1), 304, None, None, 7)]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA + ", size int")).collect()}
    assert got[2].payload == page and (got[3].outcome, got[3].payload) == ("unverifiable", None)
    binary = spark.createDataFrame(rows[:2], SCHEMA + ", size int").withColumn("payload", F.col("payload").cast("binary"))
    assert resolve_revisits(binary).first().payload == page.encode()
