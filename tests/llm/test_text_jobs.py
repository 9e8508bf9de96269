"""Text jobs against plain versions, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest
from plain_text import components, overlap
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from transitlens.llm import (contamination, fingerprints, languages, licences, packing, personal_data,
                             preferences, similar_sets, token_archive, url_filters)
from transitlens.llm.graph import connected_components
from transitlens.llm.membership import split_by_ids
from transitlens.llm.tokenizing import default_tokenizer, encoder

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north opal pine".split()
ODD = [None, "", "   \n\t", "word", "two words", "a  b\n\n c ", "É é ß 東京 😀", "same same same same same same"]


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: odd ones, copies, near copies that chain, and one very long."""
    found = dict(enumerate(ODD))
    for k in range(6):
        words = prose(k, 60 + 10 * k).split()
        for c in range(8):  # each copy changes one more word
            found[len(found)] = " ".join(words)
            words[(7 * c + k) % len(words)] = f"new{c}"
    found[len(found)] = found[20]
    found[len(found)] = prose(99, 20_000)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names clash with those of results."""
    rows = [(k, t, "x", k) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, set_id string, n long").repartition(3)


@pytest.mark.parametrize("block_size", [4_000_000, 150])
def test_components_match_all_pairs(docs, texts, block_size):
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar_sets.similar_documents(docs, block_size=block_size).collect()}
    assert got == components(texts)


def linked_sets(links: list[tuple[str, str]], order: list[str]) -> pd.DataFrame:
    """A block of sets in which two have a shingle in common exactly if they are linked."""
    shingles = [np.array([k for k, link in enumerate(links) if name in link], np.int64) for name in order]
    ids = range(len(order))
    return pd.DataFrame({"set_id": ids, "family": 0, "comp": ids, "asks": True, "n": [len(s) for s in shingles], "shingles": shingles})


def test_links_survive_a_change_of_the_largest_component():
    links = [x.split("-") for x in "a1-a2 c1-c2 c1-c3 b1-b2 b1-b3 b1-b4 a2-c2 c3-b2".split()]
    found = similar_sets._links(linked_sets(links, "a2 a1 c1 c2 c3 b1 b2 b3 b4".split()), percent=10)
    assert found["b"].nunique() == 1


def test_no_task_compares_more_than_two_blocks(spark, scratch, monkeypatch):
    """Three large groups in one family, one set of the last linked to the second."""
    sets = [(1000 * g + k, 21, [*range(100 * g, 100 * g + 20), 1000 * g + k + 500]) for g in (1, 2, 3) for k in range(150)]
    sets.append((9000, 24, [*range(200, 220), *range(300, 304)]))
    links = similar_sets._links

    def noted(block, percent):
        Path(scratch, uuid4().hex).write_text(str(block["n"].sum()))
        return links(block, percent)

    monkeypatch.setattr(similar_sets, "_links", noted)
    frame = spark.createDataFrame(sets, "set_id long, n long, shingles array<long>")
    found = similar_sets._compare(frame, frame.select("set_id", F.lit(1).cast("long").alias("family")), 75, block_size=1500)
    groups = connected_components(found).groupBy("component").agg(F.count("*").alias("size")).collect()
    assert sorted(r["size"] for r in groups) == [150, 150, 151]
    assert max(int(p.read_text()) for p in Path(scratch).iterdir()) < 2.5 * 1500


def test_one_document_of_each_group_stays(docs, texts):
    got = similar_sets.one_of_each_group(docs.union(docs.where("doc_id = 12")))
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted({c for _, c in components(texts).values()})


def test_texts_are_not_shuffled_to_find_those_with_partners(spark, docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    wanted = spark.createDataFrame([(8, 1), (9, 2)], "doc_id long, set_id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many for every task
    try:
        plan = similar_sets._full_sets(docs, wanted, 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(set_id" in plan
    assert "hashpartitioning(doc_id" not in plan


@pytest.mark.parametrize("most_bytes", [64 << 20, 10])
def test_rows_split_by_ids_lose_none(spark, most_bytes):
    rows = spark.range(4000).selectExpr("if(id % 100 = 7, null, cast(id as int)) AS k", "id AS bits")
    ids = spark.range(0, 4000, 40).selectExpr("id AS k")
    perhaps, others = (x.toPandas() for x in split_by_ids(rows, "k", ids, most_bytes))
    assert sorted([*perhaps["bits"], *others["bits"]]) == list(range(4000))
    assert set(range(0, 4000, 40)) <= set(perhaps["k"]) and others["k"].isna().sum() == 40
    assert most_bytes == 10 or len(perhaps) < 600


def test_documents_that_stay_are_not_shuffled(spark, docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = similar_sets.one_of_each_group(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    way = plan.split("Union", 1)[1].split("Scan", 1)[0]  # from most of the result down to the documents
    assert "BroadcastHashJoin" in way and "SortMergeJoin" not in way


def test_benchmark_overlap_matches_every_window(spark, docs, texts):
    long = texts[9].split()
    items = [(1, " ".join(long[5:30]).upper()), (2, "word"), (3, None), (4, "--"), (5, " ".join(long[30:43])), (1, "two, words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.benchmark_overlap(docs, bench).collect()}
    assert got == {k: overlap(t, items) for k, t in texts.items()}
    clean = contamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, (n, hit, _) in got.items() if not hit or 20 * hit < n}


def ids_of(texts: dict[int, str | None], end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for k, t in texts.items()}


def as_bytes(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_encoding_by_word_equals_the_plain_tokenizer():
    parts = ["a", "don", "'s", "'", "'ll", " ", "\n", ".", "&&", "é", "ß", "中", "1", "42", "_", "<|endoftext|>", "<|",
             "\u0301", "\t", "-", "it", "\u00a0", "$", "x", "😀", "\\", '"']
    pick = random.Random(1)
    texts = {k: "".join(pick.choices(parts, k=pick.randint(1, 12))) for k in range(5000)}
    for key, ids in ids_of(texts, 2).items():
        assert encoder(default_tokenizer()).encode(texts[key]) == as_bytes(ids[:-1]), texts[key]


def test_token_archive_returns_every_id(spark, docs, texts, scratch):
    path = f"{scratch}/archive"
    token_archive.write_token_archive(docs, path, default_tokenizer(), shard_tokens=5000)
    want, start = ids_of(texts, 2), 0
    got = {r.doc_id: r for r in token_archive.read_token_archive(spark, path).collect()}
    for key in sorted(want):
        assert (got[key].start, got[key].n_tokens, bytes(got[key].ids)) == (start, len(want[key]), as_bytes(want[key]))
        start += len(want[key])
    some = token_archive.read_token_archive(spark, path, doc_ids=[3, 30]).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in some} == {k: (got[k].start, bytes(got[k].ids)) for k in (3, 30)}


def test_packing_places_every_piece_without_gaps(docs, texts):
    want = {k: as_bytes(ids) for k, ids in ids_of(texts, 0).items()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, default_tokenizer(), capacity=512, rows_per_rank_task=20).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    for key, coded in want.items():
        assert sum(n for _, _, n in pieces[key]) * 4 == len(coded)
        assert all(n == 512 for piece, _, n in pieces[key] if piece)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.03 * sum(map(len, want.values())) / 4 / 512 + 1


def test_languages_of_held_out_documents(spark, sf001):
    found = languages.language_query(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_mixed_and_odd_texts(spark):
    english, german = "the water of the river and the stone ", "der fluss und das wasser mit dem stein "
    rows = [(k, t * 20, lang) for k, (t, lang) in enumerate([(english, "en"), (german, "de")])]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = model.mixture(english * 30 + german * 10)
    assert abs(mixed["en"] - 0.75) < 0.1 and abs(mixed["de"] - 0.25) < 0.1
    odd = languages.identify_languages(spark.createDataFrame([(None,), ("",), ("12 ?!",), ("der fluss",)], "text string"), model)
    assert [(r.lang_pred, r.score > 0) for r in odd.collect()] == [("und", False)] * 3 + [("de", True)]


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_whatever_the_labels(spark, label):
    texts = ["der fluss", None, "", "12 ?!", "東京", "the river"]
    frame = spark.createDataFrame([(k, t, label) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, frame, "")
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_fingerprints_follow_the_order_of_ids(spark, docs, texts):
    parts = fingerprints.in_parts(docs.select("doc_id", "text"))
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(parts, ["text"]).collect()}
    assert got == {k: texts[k - 1] if k else texts[max(texts)] for k in texts}


def test_similar_fingerprints_match_all_pairs(spark):
    pick = random.Random(4)
    sets = {k: sorted(pick.sample(range(12), pick.randrange(1, 9))) for k in range(60)}
    got = fingerprints.similar_fingerprints(spark.createDataFrame(list(sets.items()), "doc_id long, signatures array<long>"))
    first: dict[tuple, int] = {}
    for k, s in sets.items():
        first.setdefault(tuple(s), k)
    want = {(min(a, b), max(a, b)) for s, a in first.items() for t, b in first.items()
            if a != b and len({*s} & {*t}) >= 0.75 * len({*s} | {*t})}
    assert {(r.a, r.b) for r in got.collect()} == want


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [(1, "mail a.b@c.example.org or 10.0.0.7, card 4111 1111 1111 1111 and +1 (811) 555-3281."),
            (2, 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'), (3, None), (4, ""), (5, "In 2021, 14 of 300 (5%) @home"),
            (6, "999.1.1.1 and 4111 1111 1111 1112 are neither"), (7, "9" * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in personal_data.find_personal_data(frame).collect()}
    assert kinds == {1: ["email", "ip", "card", "phone"], 2: ["secret"], 3: [], 4: [], 5: [], 6: [], 7: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert masked[1] == "mail [EMAIL] or [IP], card [CARD] and [PHONE]."
    assert masked[2] == 'token = "[SECRET]"'
    assert [masked[k] for k in (3, 4, 5, 6, 7)] == [t for k, t in rows if k > 2]


def test_licences():
    model = licences.learn_licences([prose(k, 200).replace("3 ", "3\n") for k in range(40)])
    text = f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}\nLicensed under CC BY-NC 4.0."
    assert [n[:2] for n in model.paragraphs(text)] == [(1, "MIT"), (3, "CC BY-NC")]
    assert [model.paragraphs(t) for t in (None, "", "\n\n", prose(77, 500))] == [[]] * 4


@pytest.mark.parametrize(("family", "notice"), [
    ("GPL", """# This program is free software: you can redistribute it and/or modify
               # it under the terms of the GNU General Public License as published by
               # the Free Software Foundation, either version 3 of the License, or
               # (at your option) any later version."""),
    ("BSD", """ * Redistribution and use in source and binary forms, with or without
                * modification, are permitted provided that the following conditions are met:"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
               of this software and associated documentation files (the "Software"), to deal"""),
    ("Apache", """// Licensed under the Apache License, Version 2.0 (the "License");
                  // you may not use this file except in compliance with the License.""")])
def test_licence_notices_wrapped_over_lines(family, notice):
    model = licences.learn_licences([prose(k, 200).replace("3 ", "3\n") for k in range(40)])
    text = f"{prose(1, 30)}\n\n{notice}\n\n{prose(2, 30)}"
    assert [n[:2] for n in model.paragraphs(text)] == [(2, family)]


def test_preferences_share_the_longest_prefix(spark):
    # Invented chat turns.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (2, 0, "user", None), (3, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "go"), (2, 0, None, "")]
    got = {r.conv_id: r for r in preferences.preference_examples(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2} and got[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [r.chosen[m.start:m.stop] for r in [got[1]] for m in r.chosen_mask] == ["hello<|end|>"]
    assert [r.rejected[m.start:m.stop] for r in [got[1]] for m in r.rejected_mask] == ["go<|end|>"]
    assert (got[2].n_shared, got[2].chosen, got[2].rejected_mask) == (1, "", [])


def test_pages_are_judged_by_rule_then_list(spark):
    urls = ["https://A.example.org/es/1?q", "http://org", "https://www.bad.example/x/", "bad.example/x", None, "http://good.example/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filters.Rule("allow", "org", "/"), url_filters.Rule("block", "example.org", "/es/")]
    listed = spark.createDataFrame([("http://bad.example/x.html",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(pages, rules, listed).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("org", "", None, "allow"),
                   2: ("www.bad.example", "/x/", None, "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("good.example", "/x", None, "allow")}


def test_a_listed_query_blocks_only_its_own_page(spark):
    urls = ["http://forum.example/thread?id=7&p=1", "http://forum.example/thread/?p=1&id=7#last", "http://forum.example/thread?id=8&p=1",
            "http://forum.example/thread", "http://forum.example/thread?", "http://forum.example/thread#a?id=7&p=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filters.judge_pages(pages, [], pages.where("page_id = 0"))
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {0, 1}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert similar_sets.similar_documents(none).count() == 0
    assert contamination.benchmark_overlap(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert languages.identify_languages(none, languages.learn_languages(none)).count() == 0
    assert fingerprints.with_next(fingerprints.in_parts(none), ["text"]).count() == 0
    token_archive.write_token_archive(none, f"{scratch}/none", default_tokenizer())
    assert token_archive.read_token_archive(spark, f"{scratch}/none").count() == 0
