"""Personal data that only the trained model finds.  All numbers and passwords are made up."""

from __future__ import annotations

import pytest

from transitlens.llm.personal_data import KINDS, find_personal_data, learn_spans, mask_personal_data, model_spans


@pytest.mark.parametrize(("text", "kind", "found"), [
    ('password = "correct-horse-battery"', "secret", "correct-horse-battery"),
    ("the pwd: hunter2 was changed", "secret", "hunter2"),
    ("Tel. 030 / 1234567", "phone", "030 / 1234567"),
    ("phone 811-555-3281", "phone", "811-555-3281"),
    ("IBAN DE89 3704 0044 0532 0130 00", "account", "DE89 3704 0044 0532 0130 00"),
    ("GB29 NWBK 6016 1331 9268 19 is mine", "account", "GB29 NWBK 6016 1331 9268 19"),
    ("see 3 / 4 of 2010 - 2012", None, None), ("password: required", None, None), ("password:", None, None),
    ("Table 12 | 345 | 6789 | 12345", None, None)])
def test_model_spans(text, kind, found):
    assert [(KINDS[k], text[a:b]) for a, k, b in model_spans(text, learn_spans())] == ([(kind, found)] if kind else [])


def test_odd_tables(spark):
    rows = [(1, "12 34 / " * 5000, 0), (1, "pwd: hunter2", 0), (1, "pwd: hunter2", 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [0, 0, 1, 1]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(r.text or "" for r in masked.collect()) == sorted(["", "12 34 / " * 5000, "pwd: [SECRET]", "pwd: [SECRET]"])
    assert find_personal_data(docs.limit(0)).count() == mask_personal_data(docs.limit(0)).count() == 0
