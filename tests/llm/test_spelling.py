"""Usual forms of words against a comparison of all words with each other."""

from __future__ import annotations

import random

import pytest

from kpiforge.llm.spelling import spelling_forms, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("ranges", ["1", "8", "40"])
def test_forms_equal_a_comparison_of_all_words(spark, ranges):
    rng = random.Random(int(ranges))
    counts = {"": 9, "a": 4, "aa": 8, "aaa": 16, "aaaa": 32, "z" * 3000: 1, "z" * 2999: 2, "😀a": 3, "😀b": 7, "￿a": 5}
    while len(counts) < 700:
        counts["".join(rng.choices("abé", k=rng.randint(2, 9)))] = rng.choice([1, 2, 3, 5, 8, 20, 20, 70, 400])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        rows = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(counts)
    assert {tuple(row) for row in rows} == _plain(counts)


def test_words_of_texts(spark):
    texts = ["Straße STRASSE straße, Über-über über", "ab1cdefg Cdefg cdefg", None, "", "ÀÀÀÀÀ " * 2 + "ààààà " * 3, "x" * 100_000, "long " * 5000]
    rows = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), shortest=4, rarest=2).collect()
    assert {tuple(r) for r in rows} == {("straße", 2), ("über", 2), ("cdefg", 3), ("ààààà", 3), ("ÀÀÀÀÀ", 2), ("long", 5000)}


def test_repeated_null_and_no_words(spark):
    counts = spark.createDataFrame([("ab", 1), ("ab", 1), (None, 5), ("abc", 4)], "word string, n long")
    assert {tuple(r) for r in spelling_forms(counts).collect()} == {("ab", "abc", "abc", 2, 1, 4), ("abc", None, "abc", 4, 1, None)}
    assert spelling_forms(counts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(counts, times=1)
