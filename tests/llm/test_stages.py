"""Every stage of the pipeline keeps all columns, whatever their names, and accepts an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

NAMES = "score languages shares lang_pred row times version n_words n_hit items spans set_id component_id n_shingles word place".split()
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a benchmark of one text, and documents of which each stage keeps some."""
    folder = str(tmp_path_factory.mktemp("run-corpus"))
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item), (2, "alone")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    long = " ".join(f"other{k % 37}x{k}" for k in range(400))
    texts = [long, long, None, "", "42", f"so {item}", "the river and the stone", "der fluss und der stein"]
    return folder, [(k, t, "de" if t and "der" in t else "en", len(t or ""), *[f"{n} {k}" for n in NAMES]) for k, t in enumerate(texts)]


@pytest.mark.parametrize(("stage", "left"), [
    ("languages", {0, 1, 5, 6, 7}), ("near duplicates", {0, 2, 3, 4, 5, 6, 7}), ("benchmark copies", {0, 1, 2, 3, 4, 6, 7}),
    ("personal data", set(range(8)))])
def test_stages_keep_all_columns(spark, corpus, stage, left):
    folder, rows = corpus
    work = dict(corpus_pipeline.STAGES)[stage]
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = work(spark, frame, folder)
    assert kept.columns == frame.columns
    got = {r.doc_id: tuple(r)[4:] for r in kept.collect()}
    assert got == {r[0]: r[4:] for r in rows if r[0] in left}
    assert work(spark, frame.limit(0), folder).count() == 0


def test_packing_an_empty_table(spark, corpus):
    assert dict(corpus_pipeline.STAGES)["packing"](spark, spark.createDataFrame([], SCHEMA), corpus[0]).count() == 0
