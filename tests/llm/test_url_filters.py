"""Listed addresses, with a filter in every task and with one that stays divided."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlens.llm import url_filters
from transitlens.llm.url_filters import judge_pages, listed_urls


@pytest.mark.parametrize("most_bytes", [64 << 20, 0])
def test_listed_addresses_are_found_exactly(spark, monkeypatch, most_bytes):
    seen = []
    blocks = url_filters.filter_blocks
    monkeypatch.setattr(url_filters, "filter_blocks", lambda keys, n: seen.append(n) or blocks(keys, n))
    pages = spark.range(4000).select(F.concat(F.lit("host.example/"), F.col("id") % 3000).alias("key"))
    pages = pages.union(spark.createDataFrame([(None,), ("",)], "key string")).union(pages.where("key = 'host.example/7'"))
    listed = spark.range(0, 9000, 7).select(F.concat(F.lit("host.example/"), "id").alias("key"))
    found = [r.key for r in listed_urls(pages, listed.union(listed), most_bytes).collect()]
    keys = [f"host.example/{k % 3000}" for k in range(4000)] + ["host.example/7"] * 2
    assert sorted(found) == sorted(k for k in keys if int(k.split("/")[1]) % 7 == 0)
    assert seen == [listed.count() // url_filters.PER_BLOCK + 1]
    assert listed_urls(pages, listed.limit(0), most_bytes).count() == 0
    assert listed_urls(pages.limit(0), listed, most_bytes).count() == 0


def test_odd_pages(spark):
    long = "http://long.example/" + "a" * 200_000
    pages = spark.createDataFrame([(1, long, "x"), (1, long, "x"), (None, None, "y")], "page_id long, url string, verdict string")
    assert sorted(r.verdict for r in judge_pages(pages, [], pages).collect()) == ["allow", "block", "block"]
    assert judge_pages(pages.limit(0), [], pages).count() == 0
