"""Documents rearranged so that a model learns to fill in the middle.

A text is a row of units: runs of letters and single other characters.  Two
counts of units, drawn from the document's id, cut it into prefix, middle and
suffix, and the middle moves behind the two others.  ``regexp_count`` gives the
number of units, and a pattern made for the row repeats the unit exactly as often
as needed, so one match finds all three parts.  The repetitions are possessive:
they never step back, and run in a loop, whatever the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.tables import read_table

UNIT = "[A-Za-z]+|[^A-Za-z]"
MARKERS = "<[PSM]>"                                # before prefix, suffix and middle
LAYOUTS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, text, n, form, output`` of every row of ``docs(doc_id, text)``.

    ``n`` is the number of units and ``form`` the layout: ``psm`` has the prefix
    first, ``spm`` the suffix, and ``plain`` texts stay as they are.  These are
    ``plain_percent`` of all, empty ones, and those that spell a marker themselves.
    The draw depends on ``seed`` and doc_id alone: repeated rows come out alike,
    and so do all rows without doc_id.  A null text counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"),
                       *[h.alias(f"h{k}") for k, h in enumerate(draw)])
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (F.col("h2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h0", "h1")]
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(f"(?s)^((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)", "a", F.col("b") - F.col("a"))
    layout = F.when(F.col("form") == "spm", LAYOUTS["spm"]).otherwise(LAYOUTS["psm"])
    return rows.select("doc_id", "text", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                       .otherwise(F.regexp_replace("text", pattern, layout)).alias("output"))


def middle_parts(output: Column, form: Column) -> dict[str, Column]:
    """Prefix, middle and suffix of an arranged text; null for a plain one."""
    parts = F.when(form != "plain", F.split(output, MARKERS, -1))
    first, second = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    return {"prefix": F.when(form == "spm", second).otherwise(first), "middle": F.get(parts, F.lit(3)),
            "suffix": F.when(form == "spm", first).otherwise(second)}


def original_text(output: Column, form: Column) -> Column:
    """The text that an arranged one was made from."""
    parts = middle_parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))


def infilling_query(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` rearranged: sizes of the parts, and checksums of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    parts = middle_parts(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", F.char_length(parts["prefix"]).cast("long").alias("prefix_chars"),
                       F.char_length(parts["middle"]).cast("long").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
