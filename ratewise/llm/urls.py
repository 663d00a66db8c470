"""URL filter: a few hand-written rules, then a block list of any size.

Listed URLs are compared in a canonical spelling.  A blocked Bloom filter of the
list, one row a block, is broadcast and joined to the URLs by block number, so a
URL is tested with one lookup.  Only URLs that may be listed are shuffled, to an
exact join with the list that removes the filter's false positives.

The filter has a fixed largest size.  A longer list fills it up and sends more
URLs on to the exact join; the verdicts stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.common import join_sized
from ratewise.session import shared_dir

ALLOW, BLOCK = "allow", "block"

# A block is eight words of 32 bits; each URL sets one bit of every word.
WORDS = 8
BITS_PER_URL = 16
# As rows of a broadcast table, a block takes about 80 bytes.
MAX_BLOCKS = 1 << 20

_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
# Query parameters that follow a visitor and don't change the page.
_TRACKING = r"\A(utm_[a-z]+|gclid|fbclid)(=|\z)"


def _part(url: str | Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def url_host(url: str | Column = "url") -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty
    for null and for texts without ``://``."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column = "url") -> Column:
    """What follows the host, up to a query or fragment."""
    return _part(url, 2)


def canonical_url(url: str | Column = "url") -> Column:
    """One spelling for the URLs of a page: without scheme, leading ``www.``,
    usual port, last slashes, fragment and tracking parameters, and with the
    other parameters sorted.  Null where there is no host."""
    host = F.regexp_replace(url_host(url), r"\Awww\.|\.?(:80|:443)?\z", "")
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING))), "&")
    path = F.regexp_replace(url_path(url), r"/+\z", "")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def fitting_rule(host: str, path: str, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules(host, path, verdict)`` that fits, as ``(rule,
    verdict)``, or null.  A rule fits its host and all subdomains, where the
    path starts with the rule's.  Of rules equally long, the longer host wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col(host) == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).alias("block")


def _masks(url: str) -> list[Column]:
    """The bit that a URL sets in each word of its block."""
    bits = F.xxhash64(url, F.lit(WORDS))
    place = [F.shiftrightunsigned(bits, 5 * i).bitwiseAND(31).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1), at).alias(f"word{i}") for i, at in enumerate(place)]


def bloom_blocks(urls: DataFrame, blocks: int) -> DataFrame:
    """``(block, word0, ..., word7)``: the filter of ``urls(canonical)``, without
    its empty blocks."""
    marks = urls.select(_block("canonical", blocks), *_masks("canonical"))
    return marks.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def filter_urls(urls: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = (),
                max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``urls(page_id,
    url)``.

    The longest fitting rule decides.  Where none fits, URLs in ``listed(url)``
    are blocked and others allowed.  Null URLs and texts without ``://`` have an
    empty host and path, fit no rule and are never listed.  Repeated rows are
    judged as often as they come; other columns are ignored.  An empty list
    blocks nothing."""
    shared_dir(urls.sparkSession)
    listed = listed.select(canonical_url().alias("canonical")).where("canonical is not null").distinct().checkpoint()
    blocks = min(max_blocks, max(1, listed.count() * BITS_PER_URL // (32 * WORDS)))
    bloom = bloom_blocks(listed, blocks)

    parts = urls.select("page_id", url_host().alias("host"), url_path().alias("path"), canonical_url().alias("canonical"))
    parts = parts.withColumn("fit", fitting_rule("host", "path", rules))
    open_url = F.when(F.col("fit").isNull(), F.col("canonical"))
    marked = parts.withColumn("canonical", open_url).withColumn("block", _block("canonical", blocks))
    # Blocks are at most max_blocks rows.
    marked = marked.join(F.broadcast(bloom.withColumnsRenamed({f"word{i}": f"set{i}" for i in range(WORDS)})), "block", "left")
    possible = F.col("canonical").isNotNull()
    for i, mask in enumerate(_masks("canonical")):
        possible &= F.coalesce(F.col(f"set{i}").bitwiseAND(mask) != 0, F.lit(False))
    marked = marked.select("page_id", "host", "path", "fit", "canonical", possible.alias("possible"))

    hits = marked.where("possible").drop("possible").checkpoint()
    found = hits.select("canonical").distinct().join(listed.hint("shuffle_hash"), "canonical", "left_semi")
    hits = join_sized(hits, found.withColumn("listed", F.lit(True)).checkpoint(), "canonical", "left")
    others = marked.where("not possible").drop("possible").withColumn("listed", F.lit(None).cast("boolean"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW))
    return hits.unionByName(others).select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
