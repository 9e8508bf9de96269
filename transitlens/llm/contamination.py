"""Finding benchmark passages in documents, with DataFrame operations only.

A benchmark item is searched as windows of consecutive words.  A window can
only occur where its rarest pair of neighbouring words does, so these pairs (few,
and seldom in the documents) are joined first.  Each meeting fixes how item and document would
line up; an alignment with room for a window is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.naming import free_name
from transitlens.session import materialize
from transitlens.sources.tables import read_table

#: Words are runs of letters, digits and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct ``item_id, own, need``: an item's words and how many make a window."""
    own = _words(F.translate("text", UPPER, LOWER))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), own.alias("own"))
    return items.where(F.size("own") > 0).distinct().withColumn("need", F.least(F.lit(window), F.size("own")))


def _pairs(words: DataFrame, *keep: str) -> DataFrame:
    """``place, word, after``: each of the ``words`` with its place and the word after it, if any."""
    both = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("after"))
    return words.select(*keep, F.posexplode(both).alias("place", "pair")).select(
        *keep, "place", F.lower("pair.word").alias("word"), F.lower("pair.after").alias("after"))


def _rarest_pairs(items: DataFrame) -> DataFrame:
    """``word, after, item, at``: the rarest pair of each window; of equally rare pairs the longest.

    A window of one word has that word alone, and ``after`` is null.
    """
    each = _pairs(items.withColumnRenamed("own", "words"), "item", "need") \
        .withColumn("after", F.when(F.col("need") > 1, F.col("after")))
    often = each.groupBy("word", "after").agg(F.count("*").alias("often"))
    often = often.withColumnsRenamed({"word": "w", "after": "a"})
    ranked = (each.join(often, (F.col("word") == F.col("w")) & F.col("after").eqNullSafe(F.col("a")))
              .groupBy("item", "need").agg(F.sort_array(F.collect_list(F.struct("place", F.struct(
                  "often", -F.length(F.concat_ws("", "word", "after")), "word", "after", F.col("place").alias("at")).alias("rank")))).alias("row")))
    windows = ranked.select("item", F.explode(F.expr("""
        transform(sequence(1, size(row) - need + 1),
                  s -> array_min(transform(slice(row, s, greatest(need - 1, 1)), x -> x.rank)))""")).alias("least"))
    return windows.select("least.word", "least.after", "item", "least.at").distinct()


def _hits(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, n_words, n_hit, items`` of the ``rows`` with any window, stored."""
    items = materialize(_benchmark_items(benchmark, window).withColumn("item", F.xxhash64("item_id", "own")))
    # Stored first, so that Spark knows its size when it chooses the join.
    rarest = materialize(_rarest_pairs(items.select("item", "own", "need"))).withColumnRenamed("after", "next")
    each = _pairs(rows.select("doc_id", "version", _words(F.col("text")).alias("words")), "doc_id", "version")
    pairs = rarest.where("next IS NOT NULL").withColumnRenamed("word", "first")
    together = each.join(pairs, (F.col("word") == F.col("first")) & (F.col("after") == F.col("next"))).drop("first")
    single = rarest.where("next IS NULL")
    if not single.isEmpty():  # items of one word
        together = together.unionByName(each.join(single, "word"))
    met = (together.select("doc_id", "version", "item", (F.col("place") - F.col("at")).alias("shift")).distinct())
    met = materialize(met.groupBy("doc_id", "version").agg(F.collect_list(F.struct("item", "shift")).alias("met")))

    found = (rows.join(met, (rows["doc_id"].eqNullSafe(met["doc_id"])) & (rows["version"] == met["version"]))
             .select(rows["doc_id"], rows["version"], "met", _words(F.translate("text", UPPER, LOWER)).alias("words"))
             .select("doc_id", "version", "words", F.explode("met").alias("m"))
             .select("doc_id", "version", "words", "m.item", "m.shift").join(items, "item")
             .withColumn("from", F.greatest("shift", F.lit(0)))
             .withColumn("length", F.least(F.size("words") - F.col("from"), F.size("own") + F.col("shift") - F.col("from")))
             .where(F.col("length") >= F.col("need"))
             .withColumn("same", F.expr("""zip_with(slice(words, from + 1, length),
                                                    slice(own, from - shift + 1, length), (a, b) -> a = b)"""))
             .withColumn("hits", F.expr("""filter(sequence(0, length - need),
                                                  s -> same[s] AND forall(slice(same, s + 1, need), x -> x))"""))
             .where(F.size("hits") > 0)
             .select("doc_id", "version", F.size("words").alias("n_words"), "item_id", F.expr(
                 "array_distinct(flatten(transform(hits, s -> sequence(from + s, from + s + need - 1))))").alias("places")))
    hits = found.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return materialize(hits)


def _with_version(docs: DataFrame) -> DataFrame:
    """Rows that repeat a doc_id are told apart by a hash of their text."""
    return docs.withColumn("version", F.xxhash64("text"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, n_hit, items``.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one.  ``n_hit`` counts the document's words inside any occurrence of a
    window, and ``items`` lists the item_ids with one, sorted as text.  A-Z
    match a-z.  Texts without words have no hits and match no item; repeated
    rows each get their result.  An item_id that names several texts counts once.
    """
    rows = _with_version(docs.select("doc_id", "text"))
    hits = _hits(rows, benchmark, window).drop("n_words")
    sizes = rows.select("doc_id", "version", F.size(_words(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"))
    return (sizes.join(hits, sizes["doc_id"].eqNullSafe(hits["doc_id"]) & (sizes["version"] == hits["version"]), "left")
            .select(sizes["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without its contaminated rows; all columns stay."""
    hits = _hits(_with_version(docs.select("doc_id", "text")), benchmark, window)
    hits = hits.where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    version = free_name(docs, "version")
    rows = docs.withColumn(version, F.xxhash64("text"))
    return rows.join(hits, rows["doc_id"].eqNullSafe(hits["doc_id"]) & (rows[version] == hits["version"]),
                     "left_anti").drop(version)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
