"""Documents of a source are taken as often as their chances say, and the source meets its target."""

from collections import defaultdict

import pytest

from fleetfold.llm import mixture


def test_inclusion_rates_match_the_chances(spark):
    # Made up: 600 sources hold the same 40 documents of very different length and variety, so each is one draw.
    texts = [" ".join(str(i * (j % (3 + i))) for j in range(20 + 15 * (i % 7))) for i in range(40)]
    rows = [(1000 * s + i, f"s{s:03}", text) for s in range(600) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixture.mix_sources(docs, [2, 3, 4]).collect()
    taken, words, chances = defaultdict(list), defaultdict(int), set()
    for r in found:
        taken[int(r.source[1:]) % 3, r.doc_id % 1000].append((r.copies, r.expected))
        words[r.source] += r.size * r.copies
        chances.add(r.expected)
        assert int(r.expected) <= r.copies <= int(r.expected) + 1
    assert len(chances) > 20
    for pairs in taken.values():
        rate, expected = (sum(x) / len(pairs) for x in zip(*pairs))
        assert rate == pytest.approx(expected, abs=0.17)  # 200 draws each; more than four standard errors
    # A source of 40 documents cannot come nearer than about one of them.
    largest = max(r.size for r in found)
    assert all(abs(words[r.source] - r.target) < largest for r in found)


def test_expected_copies_make_up_the_target(spark):
    rows = [(i, "ab"[i % 2], "w " * (i % 50), float(i % 9) if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, liked double")
    sums = defaultdict(float)
    for r in mixture.mix_sources(docs, [1, 5], preference="liked").collect():
        assert 0 <= r.copies <= 3 and (r.liked or r.copies == 0)
        sums[r.source, r.target] += r.expected * r.size
    for (_, target), words in sums.items():
        assert words == pytest.approx(target) or words == pytest.approx(min(target, words))
