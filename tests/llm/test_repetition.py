"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from burstwatch.llm.repetition import collapse_runs, find_runs


def all_runs(words):
    """Start, length and smallest period of the runs of at least six words and four periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(words[at : at + length - p] == words[at + p : at + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_every_period():
    draw = random.Random(5)
    for _ in range(2000):
        kinds = draw.choice([1, 2, 3, 5])
        words = [draw.randrange(kinds) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            phrase = [draw.randrange(kinds) for _ in range(draw.randint(1, 13))]
            at = draw.randint(0, len(words))
            words[at:at] = (phrase * 7)[: draw.randint(len(phrase), 6 * len(phrase) + 2)]
        assert find_runs(np.array(words, np.int64)) == all_runs(words), words


def test_long_texts_and_runs_of_many_words():
    phrase = [f"w{i}" for i in range(5000)]
    words = ["start", *phrase * 4, "w0", "end"]
    numbers = np.unique(words, return_inverse=True)[1]
    assert find_runs(numbers) == [(1, 20_001, 5000)]
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_collapsed_texts_keep_one_period(spark):
    rows = [
        (1, "say a b  a b a b\ta b a end", "x"),
        (2, None, "x"),
        (3, "", None),
        (4, "la " * 9, "x"),
        (5, "la la la la la", "x"),
        (5, "la la la la la", "x"),
        (6, "no break space", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [
        (1, [(1, 9, 2)], "say a b end"),
        (2, [], ""),
        (3, [], ""),
        (4, [(0, 9, 1)], "la"),
        (5, [], "la la la la la"),
        (5, [], "la la la la la"),
        (6, [], "no break space"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
