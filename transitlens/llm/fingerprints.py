"""Document fingerprints from the words that follow common words.

Function words ("the", "der", "que") run through natural prose but not through
menus and boilerplate.  Each one, together with the next content words, is a
signature; the set of them is the document's fingerprint.  Everything here is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.sources.tables import read_table

#: Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was were with
au aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von zu zum
aux avec ce dans de du elle en est et il la le les ne pas par plus pour qui sur un une
al como con del el las lo los más no para pero por que se su sus una y""".split()

SPLIT = r"[\s\p{Punct}]+"


def spot_signatures(words: DataFrame, column: str, chain: int = 3) -> DataFrame:
    """Replace ``column``, an array of lower-case words, by its sorted distinct signatures.

    A signature hashes an anchor and the ``chain`` content words after it,
    fewer at the end.  Words without any anchor form one signature together;
    no words, none.
    """
    at = lambda array, i: F.get(array, i)
    is_anchor = lambda word: word.isin(ANCHORS)
    raw = F.col(column)
    # Each content word carries the anchor before it, then anchors drop out.
    carried = F.transform(raw, lambda w, i: F.when(is_anchor(w), None).when(
        is_anchor(at(raw, i - 1)), F.concat(at(raw, i - 1), F.lit("~"), w)).otherwise(w))
    content = words.withColumn("_whole", F.when(F.size(raw) > 0, F.xxhash64(F.array_join(raw, " ")))) \
        .withColumn(column, F.array_compact(carried))
    spots = F.array_compact(F.transform(raw, lambda w, i: F.when(
        w.contains("~"), F.xxhash64(w, *[at(raw, i + k) for k in range(1, chain)]))))
    return (content.withColumn(column, F.sort_array(F.array_distinct(spots)))
            .withColumn(column, F.when((F.size(column) == 0) & F.col("_whole").isNotNull(), F.array("_whole"))
                        .otherwise(F.col(column))).drop("_whole"))


def text_words(text: Column) -> Column:
    """Lower-case words of a text; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPLIT), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def fingerprint_text(signatures: Column) -> Column:
    """Signatures as one string of hexadecimal numbers."""
    return F.array_join(F.transform(signatures, F.hex), " ")


def similar_fingerprints(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs ``a, b, likeness`` of different fingerprints at least ``least`` alike, and no others.

    ``prints(doc_id, signatures)``.  Equal fingerprints count as one, named by
    the smallest doc_id.  Sets are divided by length so that only neighbouring
    classes meet, and only over the rarest signatures that a similar pair must
    share.  Documents without signatures have no partners.
    """
    sets = prints.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("doc_id")) \
        .withColumn("n", F.size("signatures"))
    each = sets.select("doc_id", "n", F.explode("signatures").alias("s"))
    often = each.groupBy("s").agg(F.count("*").alias("often")).where("often > 1")
    rare = each.join(often, "s").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("often", "s"))).alias("r"))
    alone = F.col("n") - F.size("r")
    prefix = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1 - alone).cast("int")
    # A class of lengths spans the factor that two similar sets can differ by at most.
    kind = F.floor(F.log("n") / F.log(F.lit(1 / least))).cast("int")
    keys = rare.where(prefix > 0).select("doc_id", "n", kind.alias("kind"), F.explode(F.slice("r", 1, prefix)["s"]).alias("s"))
    other = keys.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), "s",
                        F.explode(F.array("kind", F.col("kind") + 1)).alias("kind"))
    pairs = (keys.withColumnRenamed("doc_id", "a").join(other, ["s", "kind"])
             .where((F.col("m") <= F.col("n")) & (F.col("m") >= F.col("n") * least)
                    & ((F.col("m") < F.col("n")) | (F.col("a") < F.col("b")))).select("a", "b").distinct())
    full = sets.select("doc_id", "signatures")
    return (pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    likeness(F.col("x"), F.col("y")).alias("likeness")).where(F.col("likeness") >= least))


def in_parts(docs: DataFrame, rows_per_part: int = 50_000) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into parts of neighbouring ids, for ``with_next``.

    Each part also gets, as a ``guest``, the first row of the part after it by
    descending doc_id, and the last part the first row of all.  Rows that
    repeat a doc_id follow each other by a hash of their text; rows without
    doc_id come last.
    """
    docs = docs.withColumn("version", F.xxhash64("text"))
    size = docs.count()
    parts = max(60, size // rows_per_part)
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts) if size else []
    part = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>"),
                           lambda c: F.coalesce(F.col("doc_id"), F.lit(-(1 << 62))) < c))
    docs = docs.withColumn("part", part).withColumn("order", F.struct(
        F.col("doc_id").isNull().alias("none"), (-F.col("doc_id")).alias("down"), "version"))
    first = docs.select("part", "order").groupBy("part").agg(F.min("order").alias("order")).orderBy("part").collect()
    before = {row["part"]: first[k - 1]["part"] for k, row in enumerate(first)}
    heads = docs.sparkSession.createDataFrame(
        [(row["order"]["version"], row["part"], before[row["part"]]) for row in first], "version long, part int, into int")
    guests = (docs.join(F.broadcast(heads), ["version", "part"])  # a row per part
              .withColumn("k", F.row_number().over(Window.partitionBy("part").orderBy("order"))).where("k = 1")
              .drop("k", "part").withColumnRenamed("into", "part").withColumn("guest", F.lit(True)))
    return docs.withColumn("guest", F.lit(False)).unionByName(guests)


def with_next(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the row after this one by descending doc_id.

    ``parts`` comes from ``in_parts``, with any columns added since.  The last
    row is followed by the first.
    """
    follow = F.lead(F.struct(*columns)).over(Window.partitionBy("part").orderBy("guest", "order"))
    kept = [c for c in parts.columns if c not in ("part", "order", "version", "guest")]
    return (parts.withColumn("follow", follow).where("NOT guest")
            .select(*kept, *[F.col(f"follow.{c}").alias(f"next_{c}") for c in columns]))


def fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all ``documents``, and each again with its last third replaced by its successor's start."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = spot_signatures(in_parts(docs).withColumn("spots", text_words(F.col("text"))), "spots")
    pairs = with_next(prints, ["text", "spots"])
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - cut), F.col("next_text").substr(F.lit(1), cut))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "spots", "next_spots", edited.alias("edited"))
    pairs = pairs.select("doc_id", "n_chars", "spots", "next_spots", F.sha2("edited", 256).alias("edited_sha256"),
                         text_words(F.col("edited")).alias("edited_spots"))
    pairs = spot_signatures(pairs, "edited_spots")
    return pairs.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("spots")).alias("fingerprint"),
                        fingerprint_text(F.col("edited_spots")).alias("edited_fingerprint"),
                        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
                        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
