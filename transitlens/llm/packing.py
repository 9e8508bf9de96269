"""Packing tokenised documents into fixed-length training sequences.

Piece lengths are whole numbers up to the capacity, so the number of pieces of
each length describes the whole problem in a table that never outgrows the
capacity.  The plan is made on that table, in runs of equal sequences, and the
pieces then look up their places in parallel.

The plan groups the large lengths into groups of equal cardinality, rounds each
up to the largest of its group, and fills sequences with the best combinations
of these few sizes.  Actual pieces then take the places, and the small pieces
go wherever the least room that holds them is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tokenizing import default_tokenizer, encoder
from transitlens.session import materialize
from transitlens.sources.tables import read_table

#: A run of equal sequences: its pieces' lengths in order, and how many sequences there are.
Run = tuple[tuple[int, ...], int]


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The fullest combination of sizes that holds ``sizes[first]``: index to count."""
    room = capacity - sizes[first]
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for k in range(first, len(sizes)):
        count = min(left[k] - (k == first), room // sizes[k])
        if count <= 0:
            continue
        steps.append((k, count, reached))
        for _ in range(count):
            more = reached | (reached << sizes[k]) & within
            if more == reached:
                break
            reached = more
        if reached >> room & 1:
            break
    total, combination = reached.bit_length() - 1, defaultdict(int, {first: 1})
    for k, _, before in reversed(steps):
        while not before >> total & 1:
            total -= sizes[k]
            combination[k] += 1
    return combination


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 2000,
                   small: float = 0.3) -> list[Run]:
    """Place ``counts[length]`` pieces of every length; lengths are 1 to ``capacity``."""
    large = sorted((n for n in counts if n > small * capacity and counts[n]), reverse=True)
    total = sum(counts[n] for n in large)
    # Linear grouping: runs of the descending lengths with about total / groups pieces each.
    members: list[list[list[int]]] = []
    for n in large:
        there = counts[n]
        while there:
            if not members or sum(c for _, c in members[-1]) >= -(-total // groups):
                members.append([])
            take = min(there, -(-total // groups) - sum(c for _, c in members[-1]))
            members[-1].append([n, take])
            there -= take
    sizes = [group[0][0] for group in members]
    left = [sum(c for _, c in group) for group in members]
    runs: list[Run] = []
    for first in range(len(sizes)):
        while left[first]:
            combination = _fullest(sizes, left, first, capacity)
            times = min(left[k] // c for k, c in combination.items())
            for k, c in combination.items():
                left[k] -= c * times
            # Actual lengths replace the rounded ones, as many sequences at a time as have equal ones.
            places = [k for k, c in combination.items() for _ in range(c)]
            while times:
                drawn, same = [], times
                for k in set(places):
                    need = places.count(k)
                    head = members[k][-1]
                    if head[1] >= need:
                        same = min(same, head[1] // need)
                    else:
                        same = 1
                for k in places:
                    while not members[k][-1][1]:
                        members[k].pop()
                    head = members[k][-1]
                    take = same if head[1] >= same else 1
                    drawn.append(head[0])
                    head[1] -= take
                    if not head[1]:
                        members[k].pop()
                runs.append((tuple(drawn), same))
                times -= same
    return _best_fit(runs, {n: c for n, c in counts.items() if n not in set(large) and c}, capacity)


def _best_fit(runs: list[Run], small: dict[int, int], capacity: int) -> list[Run]:
    """Put small pieces, the longest first, where the least room is left that holds them."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[capacity - sum(run[0])].append(run)
    rooms = sorted(by_room)

    def put(run: Run) -> None:
        room = capacity - sum(run[0])
        if room not in by_room or not by_room[room]:
            by_room[room] = []
            if room not in rooms:
                insort(rooms, room)
        by_room[room].append(run)

    for n in sorted(small, reverse=True):
        count = small[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                fit = capacity // n
                if count >= fit:
                    put(((n,) * fit, count // fit))
                if count % fit:
                    put(((n,) * (count % fit), 1))
                break
            room = rooms[at]
            if not by_room[room]:
                rooms.pop(at)
                continue
            held, times = by_room[room].pop()
            fit = min(room // n, count)
            used = min(times, count // fit)
            put((held + (n,) * fit, used))
            if times > used:
                by_room[room].append((held, times - used))
            count -= fit * used
    return [run for group in by_room.values() for run in group]


def _places(runs: list[Run]) -> pd.DataFrame:
    """For pieces of each length, in order: the sequences and offsets they take."""
    rows, sequence, taken = [], 0, defaultdict(int)
    for lengths, times in runs:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "from", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "from"], ignore_index=True)


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every row's ids and the end id.

    A document longer than ``capacity`` is cut into full pieces after a first
    piece that takes the remainder.  A null text is the end id alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"]):
                coded = memoryview(words.encode(text) + end)
                size = len(coded) // 4
                stops = range(size % capacity or capacity, size + 1, capacity)
                begin = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc, piece, begin, stop - begin, zlib.crc32(coded[4 * begin:4 * stop])))
                    begin = stop
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].astype("Int64").take(out["doc_id"]).array
            yield out
        words.rest()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   rows_per_rank_task: int = 500_000) -> DataFrame:
    """Assign every piece of ``docs(doc_id, text)`` a ``sequence_id`` and an ``offset`` in it.

    Sequences hold at most ``capacity`` ids and have no gaps.  Every row of the
    input is packed: null and empty texts as their end id, repeated rows each
    for itself.  An empty table gives an empty result.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer, end_id, capacity))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    key = places["length"].to_numpy() << 44 | places["from"].to_numpy()
    begin, sequence, offset = (places[c].to_numpy() for c in ("from", "sequence", "offset"))

    # Pieces of one length are numbered from 0 in separate lots, as one length may hold most pieces.
    lots = 1 + sum(counts.values()) // rows_per_rank_task
    lot = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lots))
    pieces = pieces.withColumn("lot", lot)
    sizes = pieces.groupBy("length", "lot").count()
    before = sizes.select("length", "lot", (F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1)
              .join(before, ["length", "lot"]).withColumn("rank", F.col("rank") + F.col("before")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            at = np.searchsorted(key, batch["length"].to_numpy() << 44 | rank, side="right") - 1
            yield batch.assign(sequence_id=sequence[at] + rank - begin[at], offset=offset[at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def sequence_packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
