"""Fingerprints locate edits in any script; texts without a letter have no language."""

import random
from collections import Counter

import pytest

from fleetfold.llm import language, merkle


def _passages(text):
    edges = [0, *merkle.passage_ends(text), len(text)]
    return Counter(text[a:b] for a, b in zip(edges, edges[1:]))


@pytest.mark.parametrize("letters", ["abcdefghij .", "的一是不了人我在有他这", "אבגדהוזחט ", "\U0001f600\U0001f601\U0001f602 "])
def test_an_inserted_character_changes_few_passages(letters):
    rng = random.Random(5)
    text = "".join(rng.choices(letters, k=6000))
    before = _passages(text)
    assert before.total() > 20 and max(map(len, before)) < 2000
    changed = []
    for at in [0, 1, 2999, 5999, 6000, *rng.sample(range(6000), 40)]:
        after = _passages(text[:at] + "x" + text[at:])
        changed.append((after - before).total())
    assert max(changed) <= 3 and sum(c <= 2 for c in changed) >= 0.9 * len(changed)
    assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint("x" + text)) > 0.9


def test_passages_end_far_apart_and_not_in_repeated_text():
    rng = random.Random(6)
    for text in ["", "a", "ab" * 500, "a" * 1000, "".join(rng.choices("abc \n", k=900))]:
        ends = merkle.passage_ends(text)
        assert all(b - a > merkle._REACH for a, b in zip(ends, ends[1:])) and all(0 < e <= len(text) for e in ends)
        assert "".join(_passages(text).elements()) if text else not ends
    assert merkle.passage_ends("ab" * 500) == [] == merkle.passage_ends("a" * 1000)


def test_different_passages_of_long_texts_are_told_apart():
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefgh ", k=1_000_000)) for _ in range(2)]
    assert merkle.likeness(*map(merkle.fingerprint, texts)) == 0


def test_only_letters_have_a_language(spark):
    rows = [("½ ²",), ("12 _ ٣",), (None,), ("x½",), ("文",)]
    labelled = spark.createDataFrame([("en", "some words here"), ("de", "ein paar Worte")] + [("en", "copied")] * 50, "lang string, text string")
    network = language.train_network(labelled, rows=100)
    found = language.identify_languages(spark.createDataFrame(rows, "text string"), network).collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]
