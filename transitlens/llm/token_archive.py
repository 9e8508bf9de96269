"""A compressed archive of token ids: one grammar per shard, readable at any document.

The archive is a Parquet table.  A row is a shard of about a million ids.
Within it, frequent neighbouring ids are replaced by new symbols again and
again (Re-Pair), and the row keeps the rules, how many ids each rule expands
to, and the remaining symbols.  No rule crosses the end of a document, so one
document decodes without the rest of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tokenizing import default_tokenizer, encoder
from transitlens.session import fresh_dir
from transitlens.sources.tables import read_table

SHARD_SCHEMA = """part long, block long, n_tokens long, base int, doc_id array<long>,
    doc_tokens array<long>, doc_symbols array<long>, rule_left binary, rule_right binary,
    rule_tokens binary, wide boolean, symbols binary"""


def build_grammar(ids: np.ndarray, last: np.ndarray, base: int, rounds: int = 4,
                  min_count: int = 8, max_symbols: int = 1 << 16, slot_bits: int = 18):
    """Replace frequent pairs of neighbours, the most frequent first.

    ``last`` marks ids that end a document; no pair starts there.  ``base`` is
    the first free symbol number.  Returns the symbols left, their ``last``
    marks, the rules as two arrays, and how many ids each rule stands for.
    """
    none = np.zeros(0, np.uint32)
    left, right, tokens, free = [none], [none], np.ones(base, np.uint32), base
    room = max(max_symbols, base + base // 4) - base
    slots = 1 << slot_bits
    for step in range(rounds):
        if len(ids) < 2 or not room:
            break
        floor = max(min_count, len(ids) >> (10 + 3 * step)) if step < rounds - 1 else min_count
        pair = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
        # Pairs are counted by a hash.  Of pairs that share a slot one is replaced now; a later
        # round, which hashes differently, can take the others.
        slot = (pair * np.uint64(0x9E3779B97F4A7C15 + 2 * step) >> np.uint64(64 - slot_bits)).astype(np.int64)
        at = np.flatnonzero((np.bincount(slot, minlength=slots) >= floor)[slot] & ~last[:-1])
        pair, slot = pair[at], slot[at]
        kind = np.zeros(slots, np.uint64)
        kind[slot] = pair
        same = kind[slot] == pair
        at, slot = at[same], slot[same]
        count = np.bincount(slot, minlength=slots)
        frequent = np.flatnonzero(count >= floor)
        frequent = frequent[np.argsort(-count[frequent], kind="stable")[:room]]
        if not len(frequent):
            continue
        symbol = np.zeros(slots, np.uint32)
        symbol[frequent] = np.arange(free, free + len(frequent))
        new = symbol[slot]
        at, new = at[new > 0], new[new > 0]
        # Of pairs that overlap in a row, every second one is replaced.
        order = np.arange(len(at))
        starts = np.diff(at, prepend=-2) > 1
        keep = (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0
        at, new = at[keep], new[keep]
        left.append((kind[frequent] >> np.uint64(32)).astype(np.uint32))
        right.append((kind[frequent] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        tokens = np.concatenate([tokens, tokens[left[-1]] + tokens[right[-1]]])
        ids[at] = new
        last[at] = last[at + 1]
        stay = np.ones(len(ids), bool)
        stay[at + 1] = False
        ids, last = ids[stay], last[stay]
        free += len(frequent)
        room -= len(frequent)
    return ids, last, np.concatenate(left), np.concatenate(right), tokens[base:]


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    ids = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(ids >= base)):
        rule = ids[at] - base
        ids[at] = left[rule]
        ids = np.insert(ids, at + 1, right[rule])
    return ids


def _shard(part: int, block: int, doc_ids: list, coded: list[bytes], base: int) -> dict:
    ids = np.frombuffer(b"".join(coded), "<u4").copy()
    tokens = np.array([len(x) // 4 for x in coded], np.int64)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(tokens) - 1] = True
    symbols, ends, left, right, rule_tokens = build_grammar(ids, last, base)
    wide = base + len(left) > 1 << 16
    return {"part": part, "block": block, "n_tokens": int(tokens.sum()), "base": base,
            "doc_id": doc_ids, "doc_tokens": tokens.tolist(),
            "doc_symbols": np.diff(np.flatnonzero(ends), prepend=-1).tolist(),
            "rule_left": left.astype("<u4").tobytes(), "rule_right": right.astype("<u4").tobytes(),
            "rule_tokens": rule_tokens.astype("<u4").tobytes(), "wide": wide,
            "symbols": symbols.astype("<u4" if wide else "<u2").tobytes()}


def write_token_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                        shard_tokens: int = 1 << 20) -> None:
    """Encode ``text`` of every row, append ``end_id``, and write shards in doc_id order.

    A null text counts as empty and holds the end id alone; a null doc_id
    comes first and is kept.  Rows that repeat a doc_id stay separate
    documents, ordered by their text.  An empty table gives an empty archive.
    """
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, ids, coded, size = TaskContext.get().partitionId(), 0, [], [], 0
        encode = encoder(tokenizer)
        base = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        for batch in batches:
            known = batch["doc_id"].notna().tolist()
            for doc, there, code in zip(batch["doc_id"].tolist(), known,
                                        map(encode.encode, batch["text"]), strict=True):
                ids.append(int(doc) if there else None)
                coded.append(code + end)
                size += len(code) // 4 + 1
                if size >= shard_tokens:
                    yield pd.DataFrame([_shard(part, block, ids, coded, base)])
                    block, ids, coded, size = block + 1, [], [], 0
        if ids:
            yield pd.DataFrame([_shard(part, block, ids, coded, base)])
        encode.rest()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(shards, SHARD_SCHEMA).write.parquet(path))


def read_token_archive(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Decode an archive to ``doc_id, start, n_tokens, ids``, or only some documents of it.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    little-endian unsigned 32-bit integers.  With ``doc_ids``, shards without
    any of them are skipped and only these documents are expanded.
    """
    table = spark.read.parquet(path)
    # Shard totals are summed per task first, so the one ordered window sees a row per task.
    per_part = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = per_part.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    own = Window.partitionBy("part").orderBy("block")
    starts = (table.select("part", "block", "n_tokens").withColumn("before", F.sum("n_tokens").over(own) - F.col("n_tokens"))
              .join(before, "part").select("part", "block", (F.col("before") + F.col("part_start")).alias("shard_start")))
    if doc_ids is not None:
        table = table.where(F.arrays_overlap("doc_id", F.array(*[F.lit(int(i)).cast("long") for i in doc_ids])))
    wanted = None if doc_ids is None else set(doc_ids)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                symbols = np.frombuffer(row.symbols, "<u4" if row.wide else "<u2")
                tokens, pieces = np.asarray(row.doc_tokens), np.asarray(row.doc_symbols)
                ids = [None if i is None or i != i else int(i) for i in row.doc_id]
                take = np.array([wanted is None or i in wanted for i in ids])
                left, right = np.frombuffer(row.rule_left, "<u4"), np.frombuffer(row.rule_right, "<u4")
                raw = expand(symbols[np.repeat(take, pieces)], left, right, row.base).astype("<u4").tobytes()
                stop = np.cumsum(tokens[take]) * 4
                begin = row.shard_start + np.cumsum(tokens) - tokens
                yield pd.DataFrame({
                    "doc_id": pd.array([i for i, t in zip(ids, take, strict=True) if t], "Int64"), "start": begin[take],
                    "n_tokens": tokens[take],
                    "ids": [raw[b - 4 * n:b] for b, n in zip(stop.tolist(), tokens[take].tolist(), strict=True)]})

    return (table.join(starts, ["part", "block"])
            .mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive of ``documents``, read it back and describe every document in it."""
    path = fresh_dir(spark, "token-archive")
    write_token_archive(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_archive(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
