"""Very long runs of text that resembles private values are read through without failing."""

import pytest

from fleetfold.llm import pseudonyms

# Made up for the test: how a value begins, and what then repeats.
RUNS = {
    "mail": ("a@b", ".bc"),
    "secret": ("", "0a"),
    "address": ("1.1.1.1", ".1"),
    "phone": ("+49", "/1"),
    "card": ("", "4-"),
}


@pytest.mark.parametrize("kind", RUNS)
def test_a_long_run(spark, kind):
    start, part = RUNS[kind]
    text = start + part * 300_000
    row = pseudonyms.pseudonymise(spark.createDataFrame([(text,)], "text string"), "key").first()
    assert len(row.pseudonyms) <= 1
    if kind == "mail":
        assert row.text == row.pseudonyms[0].pseudonym
