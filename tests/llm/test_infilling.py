"""Fill-in-the-middle texts against a plain version, and back to the text they came from."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from transitlens.llm.infilling import fill_in_middle, middle_parts, original_text


def plainly(doc_id: int | None, text: str | None) -> tuple[int, str, str]:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", text
    if h4 % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_match_a_plain_version_and_can_be_restored(spark):
    pick = random.Random(3)
    pieces = ["a", "Word", " ", "\n", "$1", "\\", "<", ">", "<P", "S>", "é", "😀", "\r\n", " ", "{2}", "9"]
    texts = [None, "", " ", "<M>", "a<P>b", "x", "\n", "word " * 200_000, "😀" * 3000]
    texts += ["".join(pick.choices(pieces, k=pick.randrange(1, 30))) for _ in range(400)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "no id here", "x"), (7, texts[7], "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, form string")
    parts = middle_parts(F.col("output"), F.col("form"))
    got = fill_in_middle(frame).select("*", original_text(F.col("output"), F.col("form")).alias("back"),
                                       F.concat("doc_id", *parts.values()).isNull().alias("whole")).collect()
    assert len(got) == len(rows)
    given = {k: t or "" for k, t, _ in rows}
    for r in got:
        assert (r.n, r.form, r.output) == plainly(r.doc_id, given[r.doc_id])
        assert r.back == given[r.doc_id]
        assert r.doc_id is None or r.whole == (r.form == "plain")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
