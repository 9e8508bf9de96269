"""Allowing and blocking web pages by address.

Rules name a host and the start of a path; the longest rule that fits decides.
Every other page is looked up in a list of addresses: a Bloom filter in blocks
passes the few that may be listed, and a join on the addresses themselves
removes its false positives.  A filter that is too large for every task stays
divided into its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.contamination import LOWER, UPPER
from transitlens.session import materialize

WORDS = 8        # a block is eight 64-bit words, one line of a processor's cache
PROBES = 6       # bits set for each address, all in one block
PER_BLOCK = 32   # addresses for each block: 16 bits each
COLUMNS = [f"w{k}" for k in range(WORDS)]


class Rule(NamedTuple):
    """Decide for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _without_fragment(url: Column) -> Column:
    """What follows the first ``://`` up to a hash; null without it."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    return F.substring_index(rest, "#", 1)


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://`` up to a question mark or hash; null without it."""
    return F.substring_index(_without_fragment(url), "?", 1)


def url_host(url: Column) -> Column:
    """The host with its port, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.substring_index(_after_scheme(url), "/", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash; empty without one."""
    rest = _after_scheme(url)
    return F.coalesce(F.when(F.instr(rest, "/") > 0, rest.substr(F.instr(rest, "/"), F.length(rest))), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its question mark and its parameters in order; empty without any."""
    rest = _without_fragment(url)
    query = F.when(F.instr(rest, "?") > 0, rest.substr(F.instr(rest, "?") + 1, F.length(rest)))
    given = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.coalesce(F.when(given != "", F.concat(F.lit("?"), given)), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query without ``www.``, a closing slash, ``.html`` or fragment; null without a host."""
    path = F.regexp_replace(url_path(url), r"(\.html?)?/?$", "")
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    return F.when(host != "", F.concat(host, path, url_query(url)))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its mask of eight words."""
    hashes = hashes.view(np.uint64)
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    mask = np.zeros((len(hashes), WORDS), np.uint64)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    for k in range(PROBES):
        bit = mixed >> np.uint64(9 * k + 4) & np.uint64(64 * WORDS - 1)
        mask[np.arange(len(hashes)), (bit >> np.uint64(6)).astype(int)] |= np.uint64(1) << (bit & np.uint64(63))
    return block.astype(np.int64), mask


def filter_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of the ``key`` values: ``block`` and its words, for every block that is not empty."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, mask = _bits(batch["hash"].to_numpy(), blocks)
            order = np.argsort(block, kind="stable")
            some, first = np.unique(block[order], return_index=True)
            words = np.bitwise_or.reduceat(mask[order], first) if len(some) else mask
            yield pd.DataFrame({"block": some} | {c: words[:, k].view(np.int64) for k, c in enumerate(COLUMNS)})

    return (keys.select(F.xxhash64("key").alias("hash"))
            .mapInPandas(fill, "block long, " + ", ".join(f"{c} long" for c in COLUMNS))
            .groupBy("block").agg(*[F.bit_or(c).alias(c) for c in COLUMNS]))


def listed_urls(pages: DataFrame, listed: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """Rows of ``pages(key)`` whose key is in ``listed(key)``, exactly; nulls are in no list.

    Every task gets the filter if it has at most ``most_bytes``.  A larger one
    stays divided: each distinct hash of a page goes to its block instead.
    """
    listed = materialize(listed.where("key IS NOT NULL").select("key").distinct())
    blocks = listed.count() // PER_BLOCK + 1
    filled, pages = filter_blocks(listed, blocks), pages.where("key IS NOT NULL")
    if blocks * WORDS * 8 <= most_bytes:
        rows = filled.toPandas()
        table = np.zeros((blocks, WORDS), np.uint64)
        table[rows["block"].to_numpy(np.int64)] = rows[COLUMNS].to_numpy(np.int64).view(np.uint64)
        shared = pages.sparkSession.sparkContext.broadcast(table)

        @F.pandas_udf("boolean")
        def possible(hashes: pd.Series) -> pd.Series:
            block, mask = _bits(hashes.to_numpy(), len(shared.value))
            return pd.Series(((shared.value[block] & mask) == mask).all(1))

        pages = pages.where(possible(F.xxhash64("key")))
    else:
        @F.pandas_udf("boolean")
        def in_block(hashes: pd.Series, words: pd.DataFrame) -> pd.Series:
            mask = _bits(hashes.to_numpy(), blocks)[1]
            return pd.Series(((words.to_numpy(np.int64).view(np.uint64) & mask) == mask).all(1))

        hashes = pages.select(F.xxhash64("key").alias("hash")).distinct()
        hashes = hashes.withColumn("block", F.shiftrightunsigned("hash", 32) % blocks)
        hits = materialize(hashes.join(filled, "block").where(in_block("hash", F.struct(*COLUMNS))).select("hash"))
        pages = pages.join(hits, F.xxhash64("key") == F.col("hash"), "left_semi")
    return pages.join(listed, "key", "left_semi")


def judge_pages(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages(page_id, url)``.

    ``rule`` is the host and path of the longest rule that fits, else null.
    Without a rule, a page is blocked if its canonical address is among those
    of ``listed(url)``.  A null url, or one without ``://``, has empty host and
    path, fits no rule and is allowed.  Repeated rows are judged alike.
    """
    found = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         canonical_url(F.col("url")).alias("key"))
    rule = verdict = F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest comes last and wins
        fits = ((F.col("host") == one.host) | F.col("host").endswith("." + one.host)) & F.col("path").startswith(one.path)
        rule, verdict = F.when(fits, one.host + one.path).otherwise(rule), F.when(fits, one.verdict).otherwise(verdict)
    found = found.select("*", rule.alias("rule"), verdict.alias("ruled"))
    hits = listed_urls(found.where("rule IS NULL").select("key"), listed.select(canonical_url(F.col("url")).alias("key")))
    hits = hits.distinct().withColumn("hit", F.lit(True))
    return found.join(hits, "key", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("hit") & F.col("rule").isNull(), "block"), F.lit("allow")).alias("verdict"))
