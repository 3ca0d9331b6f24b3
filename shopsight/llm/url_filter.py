"""URL filtering: allow and block rules first, then a list of blocked addresses.

Rules name a host with a path prefix and hold for the host's subdomains too; the longest rule that
fits a URL decides. URLs that no rule covers are compared with a list of canonical addresses. A
blocked Bloom filter of the list is broadcast and lets possible hits through to an exact join, which
removes the false positives; the other URLs, nearly all of them, never shuffle.

The canonical form drops the scheme, a leading ``www.``, the default port, query, fragment and
trailing slashes, and lower-cases the host. Defined results: a null URL or one without ``://`` has
an empty host and path, fits no rule and is allowed; repeated rows are judged one by one; a null or
repeated entry of the list changes nothing; of equally long rules the one given last decides; long URLs
are compared whole; an empty table stays empty, an empty list blocks nothing; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm import bloom
from shopsight.llm.scratch import stored

BITS_PER_KEY = 12
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for all URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.translate(_part(url, r"^(?s:.*?)://([^/?#]*)"), ASCII_UPPER, ASCII_UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return _part(url, r"^(?s:.*?)://[^/?#]*([^?#]*)")


def _part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def canonical(host: Column, path: Column) -> Column:
    """The form in which addresses are listed and compared."""
    return F.concat(F.regexp_replace(host, r"^www\.|:(80|443)$", ""), F.regexp_replace(path, "/+$", ""))


def _decision(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """An attribute of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def filtered(pages: DataFrame, rules: Sequence[Rule], blocked_urls: DataFrame, url: str = "url") -> DataFrame:
    """Every row of pages as ``row``, with its host, path, rule and verdict.

    blocked_urls is a table whose first column holds URLs in any spelling.
    """
    listed = blocked_urls.select(F.col(blocked_urls.columns[0]).alias("url")).where(F.col("url").contains("://"))
    listed = listed.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("address")).distinct()
    # Stored, so that no aggregation precedes the join and a frequent address can be split over tasks.
    listed = stored(listed, "listed-addresses")
    hashes = listed.select(F.xxhash64("address").alias("hash"))
    blocks = bloom.blocks_for(listed.count(), BITS_PER_KEY)

    judged = pages.select(F.struct("*").alias("row"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumns(
        {
            "rule": _decision(rules, host, path, "name"),
            "verdict": _decision(rules, host, path, "verdict"),
            "address": canonical(host, path),
        }
    ).withColumn("hash", F.when(F.col("verdict").isNull() & (host != ""), F.xxhash64("address")))
    probed = bloom.with_hits(judged, "hash", bloom.built(hashes, "hash", blocks), blocks, "possible")
    possible = probed.where("possible").join(listed.withColumn("is_listed", F.lit(True)), "address", "left")
    clear = probed.where("NOT possible").withColumn("is_listed", F.lit(None).cast("boolean"))
    verdict = F.coalesce("verdict", F.when(F.col("is_listed"), F.lit("block")).otherwise(F.lit("allow")))
    return possible.unionByName(clear).select("row", "host", "path", "rule", verdict.alias("verdict"))
