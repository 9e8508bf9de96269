"""Language identification that allows for texts in several languages.

Each language is a distribution over hashed runs of three characters.  A text
is a mixture of languages; expectation-maximisation finds the proportions, and
a language joins the mixture only if the likelihood rises by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.memory import give_back_memory
from transitlens.session import materialize
from transitlens.sources.tables import read_table

BITS = 16  # runs of characters are hashed to this many bits


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of three characters and their counts; anything but letters is one space."""
    none = np.zeros(0, np.int64)
    if not text:
        return none, none
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    if len(codes) < 3:
        return none, none
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)
    return np.unique(hashed.astype(np.int64), return_counts=True)


@dataclass
class LanguageModel:
    """``chance[gram, k]`` is the probability of a hashed run of characters in ``names[k]``."""

    names: list[str]
    chance: np.ndarray

    def mixture(self, text: str | None, most_steps: int = 40) -> dict[str, float]:
        """Proportions of the languages of a text; none without a letter."""
        grams, counts = text_grams(text)
        if not len(grams) or not self.names:
            return {}
        chance, total = self.chance[grams], counts.sum()
        penalty = np.log(total + 1) + 0.01 * total
        alone = counts @ np.log(chance)
        members, share = [int(alone.argmax())], np.ones(1)
        best, mixed = alone.max(), chance[:, members[0]]
        while len(members) < len(self.names):
            # The second-order estimate of what a language could add spares most trials.
            ratio = chance / mixed[:, None] - 1
            slope = counts @ ratio
            gain = np.where(slope > 0, slope ** 2 / np.maximum(2 * (counts @ ratio ** 2), 1e-12), 0)
            gain[members] = 0
            new = int(gain.argmax())
            if gain[new] < penalty / 2:
                break
            trial = [*members, new]
            parts, weight = chance[:, trial], np.r_[share * 0.8, 0.2]
            for _ in range(most_steps):
                joint = parts * weight
                after = counts @ (joint / joint.sum(1, keepdims=True)) / total
                settled = np.abs(after - weight).max() < 1e-3
                weight = after
                if settled:
                    break
            likelihood = counts @ np.log(parts @ weight)
            if likelihood - best < penalty:
                break
            members, share, best, mixed = trial, weight, likelihood, parts @ weight
        return {self.names[k]: float(s) for k, s in zip(members, share, strict=True)}


def learn_languages(labelled: DataFrame, per_language: int = 1500, smoothing: float = 0.3) -> LanguageModel:
    """Fit a model on up to ``per_language`` rows for each value of ``lang`` in ``labelled(doc_id, text, lang)``.

    Rows without text or label are not used.  Which rows are taken depends on
    a hash of their ids, not on their order.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    # About twice as many as needed are picked by hash first, so that no task ranks a whole language.
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sizes = materialize(known.groupBy("lang").agg(F.count("*").alias("size")))  # a few rows: joined without a shuffle
    some = known.select("doc_id", "lang", lot.alias("lot")).join(sizes, "lang").where(
        F.col("lot") * F.col("size") <= 2 * per_language + 50)
    order = Window.partitionBy("lang").orderBy("lot", "doc_id")
    taken = materialize(some.withColumn("k", F.row_number().over(order))
                        .where(F.col("k") <= per_language).select("doc_id").distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, counts = text_grams(text)
                totals.setdefault(lang, np.zeros(1 << BITS, np.int64))[grams] += counts
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": some, "n": total[some]})

    counts = (known.select("doc_id", "lang", "text").join(taken, "doc_id").select("lang", "text")
              .mapInPandas(count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(names)), smoothing)
    table[counts["gram"], np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"]
    return LanguageModel([str(name) for name in names], table / table.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, languages, shares`` to every row of ``docs``, from ``text`` alone.

    ``lang_pred`` is the language with the largest share, which is ``score``;
    ``languages`` and ``shares`` list the whole mixture, the largest first.  A
    text that is null or has no letter is ``und`` with score 0.  All other
    columns stay; columns with the new names are replaced.
    """
    added = "lang_pred string, score double, languages array<string>, shares array<double>"
    names = ["lang_pred", "score", "languages", "shares"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        give_back_memory()  # of the batch before
        rows = []
        for text in texts:
            found = sorted(shared.value.mixture(text).items(), key=lambda x: (-x[1], x[0]))
            langs, shares = [x for x, _ in found], [min(1.0, s) for _, s in found]
            rows.append((langs[0] if langs else "und", shares[0] if langs else 0.0, langs, shares))
        return pd.DataFrame(rows, columns=names)

    predicted = F.pandas_udf(predict, added)
    kept = [c for c in docs.columns if c not in names]
    return docs.select(*kept, predicted("text").alias("_found")).select(*kept, "_found.*")


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
