"""Allow and block lists for URLs.

A listed URL is a host and the start of a path. It fits a page's URL if the
page's host is that host or a subdomain of it and its path starts alike; the
longest listed URL that fits decides. So a page has one canonical URL to look
up for each parent domain and each listed path length.

Most of them are on no list. A blocked Bloom filter, one word of 64 bits for
each block, drops these; what passes is joined with the list itself, which
removes the filter's false positives. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never has more blocks, so it takes 16 MB at most; a longer list lets more URLs pass on to the join.
MAX_BLOCKS = 1 << 20
BITS_PER_URL = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty if there is no "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _bits(url: Column) -> Column:
    """The bits of a URL in its block's word."""
    places = [F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS_PER_URL)]
    word = F.lit(0).cast("long")
    for place in places:
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``listed(host, path, verdict)`` holds the rules; of equal ones, the
    smallest verdict counts. A page that none fits has no rule and gets the
    ``default`` verdict, as has one whose URL is null. Repeated rows are
    judged alike.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    listed = listed.groupBy(F.concat("host", "path").alias("rule")).agg(F.min("verdict").alias("verdict"), F.min(F.length("path")).alias("length"))
    count, lengths = listed.agg(F.count("*"), F.sort_array(F.collect_set("length"))).first()
    blocks = min(MAX_BLOCKS, max(1, count // 4))
    block = lambda u: F.pmod(F.xxhash64(u, F.lit("block")), F.lit(blocks))
    bloom = listed.groupBy(block(F.col("rule")).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(F.split("host", r"\."), i, F.size(F.split("host", r"\."))), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    canonical = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    lookups = pages.select("host", "path").distinct().select("host", "path", F.explode(canonical).alias("rule"))
    possible = lookups.withColumn("block", block(F.col("rule"))).join(F.broadcast(bloom), "block").where(F.col("word").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
    fits = possible.join(listed, "rule").groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
    judged = pages.join(fits, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
