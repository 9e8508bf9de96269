"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Steps, each a Spark job over all documents:

1. Every text becomes a set of shingle hashes; equal sets become one.
2. Sets that cannot have a partner leave.  Two sets that are similar enough
   share a known number of the smallest hashes of each, so a set with too few
   hashes that any other set has is alone.
3. Sets that stay meet by common keys.  Small ("light") sets enumerate pairs of
   their rarest shingles; large ("heavy") ones are found through the inverted
   lists of single shingles.  The boundary is where enumerating would cost more
   than scanning the lists.
4. Sets joined by keys are compared exactly, group by group, counting common
   shingles through inverted lists.  Members already connected are not compared
   again, and very large groups are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.graph import connected_components
from transitlens.llm.membership import split_by_ids
from transitlens.llm.memory import give_back_memory
from transitlens.llm.shingles import shingle_set
from transitlens.session import materialize
from transitlens.sources.tables import read_table

SPREAD = 8        # an eighth of a set's hashes are looked at beyond the necessary prefix
COMMON = 32       # a hash with more sets than this in one batch is settled there


def _needed(n: np.ndarray | int, percent: int):
    """Common shingles that a set of ``n`` needs with any partner."""
    return -(-percent * n // 100)


def _set_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, probe``: the set's size, identity and smallest hashes."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, ids, probes = [], [], []
            for text in batch["text"]:
                found = shingle_set(text, words)
                n = len(found)
                sizes.append(n)
                ids.append(_identity(found))
                probes.append(found[:n - _needed(n, percent) + -(-n // SPREAD)].tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": ids, "probe": probes})
        give_back_memory()

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(build, "doc_id long, n_shingles long, set_id long, probe binary"))


def _identity(found: np.ndarray) -> int:
    """A number that equal sets share."""
    with np.errstate(over="ignore"):
        mixed = (found ^ found >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        return int((mixed ^ mixed >> np.uint64(27)).sum(dtype=np.uint64).astype(np.int64)) if len(found) else 0


def _with_partners(sets: DataFrame, percent: int, lot_size: int = 3_000_000) -> DataFrame:
    """``set_id`` of the sets that share enough of their smallest hashes with other sets."""
    total = sets.agg(F.sum(F.length("probe")) / 8).first()[0] or 0
    lots = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // lot_size) + 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, batch in enumerate(batches):
            batch = batch.drop_duplicates("set_id")
            if not len(batch):
                continue
            hashes = np.frombuffer(b"".join(batch["probe"]), np.uint64)
            owner = np.repeat(batch["set_id"].to_numpy(), batch["probe"].str.len().to_numpy() // 8)
            lot = (hashes % np.uint64(lots)).astype(np.int64)
            order = np.argsort(hashes, kind="stable")
            hashes, owner, lot = hashes[order], owner[order], lot[order]
            begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            count = np.diff(begins, append=len(hashes))
            rank = np.arange(len(hashes)) - np.repeat(begins, count)
            # Very common hashes stay together in some other lot, and two of their sets tell the usual one.
            common = np.repeat(count > COMMON, count)
            away = np.where(common, (lot + 1 + turn + int(batch["set_id"].iloc[0]) % lots) % lots, lot)
            told = common & (rank < 2)
            hashes, owner = np.r_[hashes, hashes[told]], np.r_[owner, owner[told]]
            away = np.r_[away, lot[told]]
            order = np.argsort(away, kind="stable")
            hashes, owner = hashes[order], owner[order]
            stops = np.cumsum(np.bincount(away, minlength=lots))
            rows = [(k, hashes[a:b].tobytes(), owner[a:b].tobytes())
                    for k, (a, b) in enumerate(zip(np.r_[0, stops[:-1]].tolist(), stops.tolist(), strict=True)) if b > a]
            yield pd.DataFrame(rows, columns=["lot", "hashes", "sets"])
        give_back_memory()

    def shared(lot: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(lot["hashes"]), np.uint64)
        owner = np.frombuffer(b"".join(lot["sets"]), np.int64)
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        same = hashes[1:] == hashes[:-1]
        near = np.r_[False, same] | np.r_[same, False]
        some = pd.DataFrame({"hash": hashes[near], "set_id": owner[near]}).drop_duplicates()
        some = some[some.duplicated("hash", keep=False)]
        return some.groupby("set_id").size().rename("shared").reset_index()

    dealt = sets.where("n_shingles > 1").select("set_id", "probe").mapInPandas(deal, "lot long, hashes binary, sets binary")
    counts = dealt.groupBy("lot").applyInPandas(shared, "set_id long, shared long")
    return counts.groupBy("set_id").agg(F.sum("shared").alias("shared"))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, n, shingles`` of the ``wanted(doc_id, set_id)``, each once."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [_identity(x) for x in found], "n": [len(x) for x in found],
                                "shingles": [x.view(np.int64) for x in found]})
        give_back_memory()

    # Texts stay where they are: only the sets made of them are joined.
    rows, _ = split_by_ids(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", wanted)
    sets = rows.select("text").mapInPandas(build, "set_id long, n long, shingles array<long>")
    return sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _meeting_keys(sets: DataFrame, percent: int, light_most: int = 40) -> DataFrame:
    """``set_id, key``: two sets that are similar enough have a key in common."""
    each = sets.select("set_id", "n", F.explode("shingles").alias("h"))
    often = each.groupBy("h").agg(F.count("*").alias("often")).where("often > 1")
    rare = (each.join(often, "h").groupBy("set_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("often", "h"))).alias("common")))
    need = F.ceil(F.col("n") * percent / 100)
    alone = F.col("n") - F.size("common")     # these come first in the order by rarity
    prefix = (F.col("n") - need - alone).cast("int")
    rare = materialize(rare.where(F.size("common") >= need)
                       .select("set_id", "n", F.slice("common", 1, prefix + 2).alias("top"), prefix.alias("prefix")))
    # Enumerate pairs for small sets as long as that makes fewer rows than their inverted lists have.
    single = F.expr("slice(top, 1, prefix + 1)")
    cost = (rare.where(F.col("n") <= light_most).groupBy("n")
            .agg(F.sum(F.size("top") * (F.size("top") - 1) / 2).alias("pairs"),
                 F.sum(F.aggregate(single, F.lit(0).cast("long"), lambda t, x: t + x["often"])).alias("scans"))
            .orderBy("n").collect())
    light, pairs, scans = 0, 0.0, 0.0
    for row in cost:
        pairs, scans = pairs + row["pairs"], scans + row["scans"]
        if pairs < scans:
            light = row["n"]
    heavy = rare.where(F.col("n") * 100 > light * percent).select("set_id", F.explode(single["h"]).alias("key"))
    subsets = F.expr("""flatten(transform(top, (x, i) -> transform(slice(top, i + 2, size(top)),
                        y -> xxhash64(least(x.h, y.h), greatest(x.h, y.h)))))""")
    return heavy.union(rare.where(F.col("n") <= light).select("set_id", F.explode(subsets).alias("key")))


def _links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact links within a block, as ``a, b`` with one row for each set that joins another.

    Rows with ``asks`` are compared with all rows of the block.
    """
    if not block["asks"].any():
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    size = block["n"].to_numpy()
    hashes = np.concatenate(block["shingles"].to_numpy())
    owner = np.repeat(np.arange(len(block)), size)
    kinds, which = np.unique(hashes, return_inverse=True)
    members = owner[order := np.argsort(which, kind="stable")]
    begin = np.r_[0, np.cumsum(np.bincount(which[order], minlength=len(kinds)))]
    first = np.r_[0, np.cumsum(size)]
    parent, weight = list(range(len(block))), [1] * len(block)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(i: int, j: int) -> int:
        i, j = root(i), root(j)
        if i != j:
            if weight[i] < weight[j]:
                i, j = j, i
            parent[j] = i
            weight[i] += weight[j]
        return i

    for rows in block.groupby("comp").indices.values():  # links known from before
        for i in rows[1:]:
            join(rows[0], i)
    asks = block["asks"].to_numpy()
    for rows in block.groupby("family").indices.values():
        todo = [i for i in rows if asks[i]]
        whole = len(todo) == len(rows)
        top = max((root(i) for i in rows), key=weight.__getitem__)
        while any(root(i) != top for i in todo) or not whole and todo:
            later = []
            for i in todo:
                if whole and root(i) == top:  # any link out of here is found from its other end
                    later.append(i)
                    continue
                mine = which[first[i]:first[i + 1]]
                count = begin[mine + 1] - begin[mine]
                at = np.repeat(begin[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(members[at], minlength=len(block))
                for j in np.flatnonzero(100 * common >= percent * (size + size[i] - common)).tolist():
                    both = join(i, j)
                    if weight[both] > weight[top]:
                        top = both
            todo = later  # all that were not compared: the largest component may be another one by now
    ids = block["set_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[[root(i) for i in range(len(block))]]})


def _compare(sets: DataFrame, families: DataFrame, percent: int, block_size: int) -> DataFrame:
    """``a, b`` links that connect all similar sets; ``families(set_id, family)`` must hold any two together."""
    link = lambda block: _links(block, percent)
    total = families.join(sets.select("set_id", "n"), "set_id")
    sizes = total.groupBy("family").agg(F.sum("n").alias("size"))
    bins = 1 + (total.agg(F.sum("n")).first()[0] or 0) // block_size
    # Large families take several blocks of their own, small ones share a block.
    sizes = materialize(sizes.withColumn("blocks", F.ceil(F.col("size") / block_size)))
    places = (families.join(sizes, "family")
              .withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("set_id"), "blocks")).otherwise(-1))
              .withColumn("bin", F.when(F.col("blocks") > 1, F.xxhash64("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins)))))
    rows = split_by_ids(sets, "set_id", families)[0].join(places, "set_id")
    columns = ["bin", "block", "set_id", "family", "n", "shingles"]
    whole = rows.select(*columns, F.col("set_id").alias("comp"), F.lit(True).alias("asks"))
    found = whole.groupBy("bin", "block").applyInPandas(link, "a long, b long")
    if sizes.where("blocks > 1").isEmpty():
        return found
    # Across the blocks of a large family: a few members of its first block ask every block, which
    # connects most; then those outside the largest component ask every block.  Those that ask are
    # dealt into lots no larger than a block, and each lot meets each block in a task of its own.
    found = materialize(found)
    split = materialize(rows.where("blocks > 1").select(*columns, "blocks"))
    few = Window.partitionBy("family").orderBy("set_id")
    asking = split.where("block = 0").select("set_id", "family", "n", F.row_number().over(few).alias("k")).where("k <= 50").drop("k")
    for _ in range(2):
        comps = connected_components(found)
        own = split.join(comps.withColumnsRenamed({"node": "set_id", "component": "known"}), "set_id", "left") \
            .withColumn("comp", F.coalesce("known", "set_id")).drop("known")
        if asking is None:
            largest = (own.groupBy("family", "comp").count().groupBy("family")
                       .agg(F.max_by("comp", F.struct("count", "comp")).alias("top")))
            asking = own.join(largest, "family").where("comp <> top").select("set_id", "family", "n")
        lots = materialize(asking.groupBy("family").agg(F.ceil(F.sum("n") / block_size).alias("lots")))
        asked = (own.join(asking.select("set_id"), "set_id").join(F.broadcast(lots), "family")
                 .withColumn("lot", F.pmod(F.xxhash64("set_id", F.lit("lot")), "lots"))
                 .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("to <> block")
                 .select("bin", F.col("to").alias("block"), "lot", *columns[2:], "comp", F.lit(True).alias("asks")))
        met = (own.join(F.broadcast(lots), "family")
               .withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)))
               .select("bin", "block", "lot", *columns[2:], "comp", F.lit(False).alias("asks")))
        more = met.union(asked).groupBy("bin", "block", "lot").applyInPandas(link, "a long, b long")
        found = materialize(found.union(more))
        asking = None
    return found


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75, block_size: int = 4_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs(doc_id, text)``.

    Two documents are linked when their common shingles are at least
    ``percent`` of all that either has; a component is all that links reach,
    named by its smallest doc_id.  Shingles are compared by 64-bit hashes.
    Texts without words (null, empty, white space) have no shingles and stay
    alone.  Repeated rows come back as often as they came.  A row without
    doc_id has the component of its copies, if any have an id.
    """
    sets = materialize(_set_rows(docs, words, percent))
    small = sets.select("doc_id", "n_shingles", "set_id")
    classes = small.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    least = F.ceil(F.col("n_shingles") * percent / 100 / SPREAD)
    # Stored first, so that the hashes dealt out to find them are off the disks before texts are moved.
    wanted = materialize(classes.join(_with_partners(sets, percent), "set_id").where(F.col("shared") >= least)
                         .select("doc_id", "set_id"))
    full = materialize(_full_sets(docs, wanted, words))
    keys = materialize(_meeting_keys(full, percent))
    leaders = keys.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c")).where("b <> c").select("key", "b")
    families = connected_components(keys.join(leaders, "key").select(F.col("set_id").alias("a"), "b"))
    families = materialize(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")))
    linked = connected_components(_compare(full, families, percent, block_size))
    named = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (small.join(named.select("set_id", "n_shingles", "component"), ["set_id", "n_shingles"], "left")
            .join(names, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, the one with the smallest doc_id.

    All columns stay.  Rows that repeat both doc_id and text count once; rows
    without doc_id stay.
    """
    named = similar_documents(docs, words, percent).where("doc_id IS NOT NULL")
    # Most documents are kept as they are, so only the others are looked up.
    other = materialize(named.groupBy("doc_id").agg(F.count_if(F.expr("doc_id = component_id")).alias("times")).where("times <> 1"))
    perhaps, kept = split_by_ids(docs, "doc_id", other)
    repeated = other.where("times > 1").select("doc_id")
    copies = split_by_ids(docs, "doc_id", repeated)[0].join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(perhaps.join(other.select("doc_id"), "doc_id", "left_anti")).union(copies).select(*docs.columns)


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return similar_documents(read_table(spark, folder, "documents"))
