"""The URL filter against plain Python, on invented URLs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ratewise.llm import urls

RULES = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("www.b.com", "/x/", "allow"), ("org", "/", "block")]


def canonical(url):
    if "://" not in (url or ""):
        return None
    host, path, query = re.match(r"([^/?#]*)([^?#]*)\??([^#]*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub(r"\.?(:80|:443)?\Z", "", host.lower().removeprefix("www."))
    kept = sorted(p for p in query.split("&") if p and not re.match(r"(utm_[a-z]+|gclid|fbclid)(=|\Z)", p))
    return host + path.rstrip("/") + ("?" + "&".join(kept) if kept else "") if host else None


def verdict(url, listed):
    if "://" not in (url or ""):
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = host.lower()
    fits = [r for r in RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
    if fits:
        best = max(fits, key=lambda r: len(r[0] + r[1]))
        return host, path, best[0] + best[1], best[2]
    return host, path, None, "block" if canonical(url) in listed else "allow"


@pytest.fixture(scope="module")
def addresses():
    rng = random.Random(1)
    made = ["".join([rng.choice(["http", "HTTPS"]), "://", rng.choice(["", "www.", "WWW.", "m."]), rng.choice("abc"),
                     rng.choice([".com", ".org", ".net", ".net:80", ".net."]), rng.choice(["", "/", "/x/", "/x/1", "/y"]),
                     rng.choice(["", "?", "?b=2&a=1", "?a=1&utm_source=f&b=2"]), rng.choice(["", "#top"])]) for _ in range(400)]
    return [None, "", "no host", "://", "http:///x", "http://a.net/" + "é" * 50_000, "x\ny://a.net/\n?q", *made, made[0], made[0]]


def test_verdicts_equal_plain_python(spark, addresses):
    rows = [(i, u, "mine", "x", 7) for i, u in enumerate(addresses)]
    df = spark.createDataFrame(rows, "page_id long, url string, verdict string, canonical string, block int")
    listed = df.where("page_id % 3 = 0")
    known = {canonical(u) for u in addresses[::3]} - {None}
    want = [(i, *verdict(u, known)) for i, u in enumerate(addresses)]
    # One block makes the filter pass nearly everything; the exact join puts it right.
    for blocks in (urls.MAX_BLOCKS, 1):
        assert sorted(map(tuple, urls.filter_urls(df, listed, RULES, blocks).collect())) == want
    assert {w[4] for w in want if w[3] is None} == {"allow", "block"}
    assert urls.filter_urls(df.limit(0), listed, RULES).count() == 0
    unlisted = urls.filter_urls(df, listed.limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in unlisted] == [(None, "allow")]


def test_bloom_filter_keeps_every_member_and_few_others(spark):
    df = spark.range(20_000).select(F.concat(F.lit("a.net/"), "id").alias("canonical"))
    blocks = 10_000 * urls.BITS_PER_URL // 256
    bloom = urls.bloom_blocks(df.limit(10_000), blocks)
    asked = df.select("canonical", urls._block("canonical", blocks), *[m.alias(f"m{i}") for i, m in enumerate(urls._masks("canonical"))])
    hits = asked.join(bloom, "block").where(" and ".join(f"word{i} & m{i} != 0" for i in range(urls.WORDS)))
    found = {r.canonical for r in hits.collect()}
    assert {r.canonical for r in df.limit(10_000).collect()} <= found and len(found) < 10_200


def test_canonical_urls_ignore_what_does_not_name_the_page(spark):
    df = spark.createDataFrame([("HTTP://www.A.com:80/x/?utm_source=f&b=2&a=1#t",)], "url string")
    assert df.select(urls.canonical_url()).first()[0] == "a.com/x?a=1&b=2"
