"""Nearest neighbours of vectors by inner product, through a graph of neighbours.

Building the graph (NN-descent): every vector starts with the best neighbours in
a few regions around sampled vectors.  Then each round joins every vector with
its neighbours, in both directions, and lets these get to know each other: a
neighbour of a neighbour is likely to be a neighbour.  Rounds end when few
neighbours are new.

Searching: a query starts at sampled vectors, and at its own place if it is in
the graph, then again and again looks at the neighbours of the best vectors found
so far, until it has seen those of all of them.

Checking: where vectors differ much in length or form tight groups, such a walk
can end far from the best ones.  So every query is compared with all vectors,
block by block, for those that beat what it has found.

The graph is built with components rounded to 8 bits, which makes the joins
small.  Scores come from the vectors as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.session import materialize
from transitlens.sources.tables import read_table

EDGES = "node long, ids array<long>, scores array<float>, fresh array<boolean>"
SAMPLE_BYTES = 16_000_000     # sampled vectors that every task gets
LOT = 500                     # vectors whose neighbours meet at a time
BLOCK_ROWS = 65_536           # vectors, of up to 64 components, that are compared with queries at a time


@dataclass
class Index:
    """``nodes(node, vec, members)``: different vectors and the smallest ids of their copies; ``graph``: their neighbours."""

    nodes: DataFrame
    graph: DataFrame
    sample_ids: np.ndarray
    sample: np.ndarray


def matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind) if len(column) else np.zeros((0, 1), kind)


def codes(column: pa.Array) -> np.ndarray:
    """A column of binary codes of equal length as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)


def pieces(column: pa.Array, flat: np.ndarray) -> list[np.ndarray]:
    """The part of ``flat``, a column's flattened values, that belongs to each row."""
    ends = np.cumsum(np.diff(column.offsets.to_numpy()))
    return [flat[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]


def best_edges(node: np.ndarray, ids: np.ndarray, scores: np.ndarray, fresh: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best different neighbours of each node; one that is known and new counts as known."""
    order = np.lexsort((fresh, ids, -scores, node))
    node, ids, scores, fresh = node[order], ids[order], scores[order], fresh[order]
    other = np.r_[True, (node[1:] != node[:-1]) | (ids[1:] != ids[:-1])][:len(node)]
    node, ids, scores, fresh = node[other], ids[other], scores[other], fresh[other]
    begin = np.flatnonzero(np.r_[True, node[1:] != node[:-1]][:len(node)])
    size = np.diff(begin, append=len(node))
    keep = np.arange(len(node)) - np.repeat(begin, size) < k
    offsets = pa.array(np.r_[0, np.cumsum(np.minimum(size, k))], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[keep])) for x in (ids, scores.astype(np.float32), fresh.astype(bool))]
    return pa.RecordBatch.from_arrays([pa.array(node[begin], pa.int64()), *lists], names=["node", "ids", "scores", "fresh"])


def merged(edges: DataFrame, k: int) -> DataFrame:
    """One row for each node, with the best of all its neighbours."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["ids"].offsets.to_numpy())
            flat = [batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "scores", "fresh")]
            yield best_edges(np.repeat(batch["node"].to_numpy(), size), *flat, k)

    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("ids", "scores", "fresh")]
    return edges.groupBy("node").agg(*lists).mapInArrow(merge, EDGES)


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vec`` without vectors that are null, all zero, or have components that are null or not finite."""
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def start_edges(nodes: DataFrame, sample: np.ndarray, k: int, near: int, region_size: int) -> tuple[DataFrame, DataFrame]:
    """Neighbours within the regions of the ``near`` closest sampled vectors, and the rounded vectors."""
    square = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    longest, shortest, largest = nodes.agg(F.max(square), F.min(square), F.max(F.array_max(F.transform("vec", F.abs)))).first()

    def lifted(x: np.ndarray) -> np.ndarray:
        """With one more component, which makes all equally long: then the best inner product is the closest vector."""
        level = np.sqrt(np.maximum(longest - (x.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([x, level]).astype(np.float32)

    near, centres = min(near, len(sample)), lifted(sample)
    largest = max(largest, (longest - shortest) ** 0.5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lifted(matrix(batch["vec"]))
            regions = np.argpartition(-(x @ centres.T), near - 1, axis=1)[:, :near]
            rounded = np.rint(x * (127 / largest))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([r.tobytes() for r in rounded.astype(np.int8)], pa.binary()),
                 pa.array(regions.astype(np.int32).tolist(), pa.list_(pa.int32()))], names=["node", "code", "regions"])

    placed = materialize(nodes.select("node", "vec").mapInArrow(place, "node long, code binary, regions array<int>"))
    each = placed.select("node", "code", F.explode("regions").alias("region"))
    parts = each.groupBy("region").agg(F.greatest(F.round(F.count("*") / region_size).cast("long"), F.lit(1)).alias("parts"))  # a row for each sampled vector

    def meet(region: pa.Table) -> pa.Table:
        region = region.combine_chunks()
        ids, x = region["node"].to_numpy(), codes(region["code"])
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        most = min(k, len(ids) - 1)
        best = np.argpartition(-scores, max(most - 1, 0), axis=1)[:, :most]
        found = np.take_along_axis(scores, best, axis=1).ravel()
        return pa.Table.from_batches([best_edges(np.repeat(ids, most), ids[best].ravel(), found, np.ones(len(found), bool), k)])

    lots = each.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("node", "region"), "parts"))
    return lots.groupBy("region", "part").applyInArrow(meet, EDGES), placed.select("node", "code")


def introduced(graph: DataFrame, coded: DataFrame, k: int, most: int) -> DataFrame:
    """Edges found by letting up to ``most`` neighbours of each node meet, new ones first."""
    known = graph.select("node", F.explode(F.arrays_zip("ids", "fresh")).alias("e")).select("node", F.col("e.ids").alias("id"), "e.fresh")
    both = known.union(known.select("id", "node", "fresh"))
    turn = Window.partitionBy("node").orderBy(F.desc("fresh"), F.xxhash64("node", "id"))
    some = both.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= most)
    limit = F.when(F.size("scores") >= k, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")).cast("float"))
    guests = coded.join(graph.select("node", limit.alias("limit")), "node").withColumnRenamed("node", "id")
    parties = (some.join(guests, "id").groupBy("node").agg(F.collect_list(F.struct("id", "fresh", "limit", "code")).alias("guests"))
               .where(F.exists("guests", lambda g: g["fresh"])))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            found = []
            for start in range(0, len(whole), LOT):
                column = whole["guests"].slice(start, LOT)
                size, flat = np.diff(column.offsets.to_numpy()), column.flatten()
                row = np.repeat(np.arange(len(size)), size)
                seat = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                x = codes(flat.field("code"))
                table = np.zeros((len(size), size.max(), x.shape[1]), np.float32)
                ids, fresh = np.full(table.shape[:2], -1), np.zeros(table.shape[:2], bool)
                limits = np.full(table.shape[:2], np.inf, np.float32)
                table[row, seat], ids[row, seat] = x, flat.field("id").to_numpy()
                fresh[row, seat] = flat.field("fresh").to_numpy(zero_copy_only=False)
                limits[row, seat] = flat.field("limit").to_numpy()
                scores = table @ table.transpose(0, 2, 1)
                good = (scores > limits[:, :, None]) & (fresh[:, :, None] | fresh[:, None, :])
                good &= (ids[:, :, None] != ids[:, None, :]) & (np.arange(ids.shape[1]) < size[:, None])[:, None, :]
                a, b, c = np.nonzero(good)
                found.append((ids[a, b], ids[a, c], scores[a, b, c]))
            if found:
                node, other, score = map(np.concatenate, zip(*found))
                yield best_edges(node, other, score, np.ones(len(node), bool), k)

    return parties.mapInArrow(meet, EDGES)


def build_index(vectors: DataFrame, k: int = 32, copies: int = 21, near: int = 10, region_size: int = 2500,
                most_meeting: int = 48, most_rounds: int = 6, settled: float = 0.05) -> Index:
    """Index of ``vectors(id, vec)``; equal vectors are one node with the ``copies`` smallest ids.

    Regions form around a random sample of the vectors, one for each
    ``region_size / near`` of them and up to 16 MB in all; every vector is indexed.
    """
    first = Window.partitionBy("vec").orderBy("id")   # repeated rows share a rank
    nodes = materialize(usable(vectors).select("id", "vec").withColumn("turn", F.dense_rank().over(first)).where(F.col("turn") <= copies)
                        .groupBy("vec").agg(F.min("id").alias("node"), F.sort_array(F.collect_set("id")).alias("members")))
    count, width = nodes.agg(F.count("*"), F.max(F.size("vec"))).first()
    size = max(1, min(count * near // region_size, SAMPLE_BYTES // (4 * (width or 1))))
    rows = nodes.select("node", "vec").orderBy(F.xxhash64("node")).limit(size).collect()
    sample_ids, sample = np.array([r["node"] for r in rows], np.int64), np.array([r["vec"] for r in rows], np.float32)
    if not rows:
        return Index(nodes, nodes.sparkSession.createDataFrame([], EDGES), sample_ids, sample)
    edges, coded = start_edges(nodes, sample, k, near, region_size)
    graph = materialize(merged(edges, k))
    for _ in range(most_rounds):
        known = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        graph = materialize(merged(known.union(introduced(graph, coded, k, most_meeting)), k))
        new, total = graph.agg(F.sum(F.size(F.filter("fresh", lambda x: x))), F.sum(F.size("fresh"))).first()
        if not total or new <= settled * total:
            break
    return Index(nodes, graph, sample_ids, sample)


def missed(nodes: DataFrame, searches: DataFrame, most: int, width: int) -> DataFrame:
    """``search, node, score`` of all vectors that belong to the ``most`` best of ``searches(search, vec, limit)``.

    ``limit`` is the score that a vector must reach.  Vectors and searches are
    dealt into blocks of bounded size, and every two blocks meet once.
    """
    rows = max(1, BLOCK_ROWS * 64 // max(width, 64))
    blocks, lots = 8 + nodes.count() // rows, 1 + searches.count() // rows

    def compare(block: pa.Table, lot: pa.Table) -> pa.Table:
        order = np.argsort(block["node"].to_numpy())
        ids, found = block["node"].to_numpy()[order], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(lot):
            x, q = (matrix(side["vec"].combine_chunks(), float) for side in (block, lot))
            x, searched, limits = x[order], lot["search"].to_numpy(), lot["limit"].to_numpy()
            step = max(1, 4_000_000 // len(x))
            for start in range(0, len(q), step):
                scores = q[start:start + step] @ x.T
                good = scores >= limits[start:start + step, None]
                many = np.flatnonzero(good.sum(axis=1) > most)
                if len(many):   # keep the best, and of equally good ones the smallest ids
                    some = scores[many]
                    last = np.partition(some, -most, axis=1)[:, -most, None]
                    above, level = some > last, some == last
                    good[many] = above | (level & (level.cumsum(axis=1) <= most - above.sum(axis=1, keepdims=True)))
                a, b = np.nonzero(good)
                found.append((searched[start + a], ids[b], scores[a, b]))
        return pa.table(dict(zip(("search", "node", "score"), map(np.concatenate, zip(*found)))))

    def dealt(rows: DataFrame, key: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))).groupBy("block", "lot")

    return (dealt(nodes.select("node", "vec"), "node", "block", blocks, "lot", lots)
            .cogroup(dealt(searches, "search", "lot", lots, "block", blocks))
            .applyInArrow(compare, "search long, node long, score double"))


STATE = "search long, vec array<double>, best array<long>, scores array<double>, seen array<long>, opened array<long>, open array<long>"


def search(index: Index, queries: DataFrame, k: int = 20, beam: int = 30, at_once: int = 12, most_rounds: int = 40) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best vectors for each of ``queries(id, vec)``.

    A query does not find the vector that has its own id.  Best come first, and of
    equally good ones the smallest id.  Queries with a vector that can't be used
    find nothing.  A search ends when the neighbours of its ``beam`` best vectors
    have been looked at, those of up to ``at_once`` in a round.  Then the vectors
    that it missed are added, so that none of the best is left out.
    """
    queries, beam = usable(queries), max(beam, k + 1)
    nodes, sample_ids, sample = index.nodes, index.sample_ids, index.sample
    if not len(sample):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for q, own in zip(matrix(batch["vec"], float), batch["node"].to_pylist()):
                doors = sample_ids[np.argsort(-(sample @ q), kind="stable")[:at_once]]
                rows.append(np.unique(np.r_[doors, own]).tolist() if own is not None else doors.tolist())
            yield pa.RecordBatch.from_arrays([batch["search"], batch["vec"], pa.array(rows, pa.list_(pa.int64()))], names=["search", "vec", "new"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the vectors met in this round, and choose the next ones to open."""
        for batch in batches:
            met = batch["met"].flatten()
            met_ids = pieces(batch["met"], met.field("id").to_numpy())
            met_vecs = pieces(batch["met"], matrix(met.field("vec"), float))
            lists = {c: pieces(batch[c], batch[c].flatten().to_numpy()) for c in ("best", "scores", "seen", "opened")}
            out = {c: [] for c in ("best", "scores", "seen", "opened", "open")}
            for row, q in enumerate(matrix(batch["vec"], float)):
                best, scores, seen, opened = (lists[c][row] for c in lists)
                ids, scores = np.r_[best, met_ids[row]], np.r_[scores, met_vecs[row] @ q if len(met_ids[row]) else []]
                order = np.lexsort((ids, -scores))[:beam]
                ids, scores = ids[order], scores[order]
                after = ids[~np.isin(ids, opened)][:at_once]
                for c, x in zip(out, (ids, scores, np.r_[seen, met_ids[row]], np.r_[opened, after], after)):
                    out[c].append(x)
            columns = [pa.array(x, pa.list_(pa.float64() if c == "scores" else pa.int64())) for c, x in out.items()]
            yield pa.RecordBatch.from_arrays([batch["search"], batch["vec"], *columns], names=["search", "vec", *out])

    def step(state: DataFrame, new: DataFrame) -> DataFrame:
        """``state`` after looking at the vectors that ``new(search, id)`` names."""
        vecs = nodes.select(F.col("node").alias("id"), F.col("vec").cast("array<double>").alias("vec"))
        met = new.join(vecs, "id").groupBy("search").agg(F.collect_list(F.struct("id", "vec")).alias("met"))
        none = F.array().cast("array<struct<id:bigint,vec:array<double>>>")
        return materialize(state.join(met, "search", "left").withColumn("met", F.coalesce("met", none)).mapInArrow(look, STATE))

    # Equal vectors are searched for once, and start at their own place in the graph.
    searches = queries.groupBy("vec").agg(F.min("id").alias("search"))
    started = materialize(searches.join(nodes.select("vec", "node"), "vec", "left")
                          .select("search", F.col("vec").cast("array<double>").alias("vec"), "node")
                          .mapInArrow(begin, "search long, vec array<double>, new array<long>"))
    nothing = {c: F.array().cast(f"array<{kind}>") for c, kind in (("best", "long"), ("scores", "double"), ("seen", "long"), ("opened", "long"))}
    state = step(started.drop("new").withColumns(nothing), started.select("search", F.explode("new").alias("id")))
    for _ in range(most_rounds):
        going = state.where(F.size("open") > 0).select("search", "seen", "open")
        if going.isEmpty():
            break
        near = (going.select("search", F.explode("open").alias("node")).join(index.graph.select("node", "ids"), "node")
                .groupBy("search").agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")))
        new = near.join(going, "search").select("search", F.explode(F.array_except("ids", "seen")).alias("id"))
        state = step(state, new)
    walked = state.select("search", F.explode(F.arrays_zip("best", "scores")).alias("b")).select("search", "b.best", "b.scores").toDF("search", "node", "score")
    limit = F.when(F.size("scores") > k, F.element_at("scores", k + 1)).otherwise(F.lit(float("-inf")))
    rest = missed(nodes, state.select("search", "vec", limit.alias("limit")), k + 1, sample.shape[1])
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "node"))
    best = (walked.union(rest).groupBy("search", "node").agg(F.max("score").alias("score"))
            .withColumn("place", place).where(F.col("place") <= k + 1))   # one may be the query itself
    found = (best.join(nodes.select("node", F.explode("members").alias("id")), "node").groupBy("search")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("id").alias("query_id"), "vec").join(searches, "vec").join(found, "search")
            .select("query_id", F.posexplode(others).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "f.id", (-F.col("f.below")).alias("score")))


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth of them."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    found = search(build_index(vectors), vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
