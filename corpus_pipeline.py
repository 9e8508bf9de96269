"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and all but the
last return them with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.contamination import remove_contaminated
from transitlens.llm.languages import identify_languages, learn_languages
from transitlens.llm.packing import pack_documents
from transitlens.llm.personal_data import mask_personal_data
from transitlens.llm.similar_sets import one_of_each_group
from transitlens.llm.tokenizing import default_tokenizer
from transitlens.session import fresh_dir
from transitlens.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be found: those that are null or have no letter."""
    model = learn_languages(docs)
    if not model.names:  # without a label to learn from, letters alone decide
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))  # keeps columns apart from those of the result
    return identify_languages(rows, model).where("score > 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its shingles."""
    return one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [("languages", keep_languages), ("near duplicates", drop_near_duplicates),
          ("benchmark copies", drop_benchmark_copies), ("personal data", mask_personal), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
