"""Runs of repeated words against a search of all periods, on texts made up for the tests."""

import hashlib
import random

import numpy as np

from tests.llm.test_operators import corpus
from tokoflow.llm import periodic_runs


def all_runs(words, shortest=12):
    """Every maximal stretch of every period; one passage counts with its smallest."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                smallest.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_random_sequences():
    rng = random.Random(1)
    for _ in range(400):
        texts = [[rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.choice([0, 1, 5, 30, 130]))] for _ in range(rng.randint(0, 4))]
        if texts:
            texts[0] += ([rng.randint(1, 6) for _ in range(rng.randint(1, 30))] * 9)[: rng.randint(10, 100)]
        offsets = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), offsets, shortest=3)
        want = [(start + begin, start + begin + length, period) for text, begin in zip(texts, offsets.tolist()) for start, length, period in all_runs(text, 3)]
        assert list(zip(*(part.tolist() for part in found))) == want


def test_only_words_that_come_again_are_searched(monkeypatch):
    searched = []
    caught = periodic_runs._caught
    monkeypatch.setattr(periodic_runs, "_caught", lambda names, offsets: searched.append(offsets[-1]) or caught(names, offsets))
    plain, run = list(range(1000)), [*range(7)] * 3
    starts, ends, periods = periodic_runs.find_runs(np.array(plain + plain + run + plain, np.int64), np.array([0, 1000, 2021, 3021]))
    assert (starts.tolist(), ends.tolist(), periods.tolist()) == ([2000], [2021], [7])
    assert searched == [28]  # the run, and the seven words of its text that it repeats


def test_a_sequence_that_misleads_power_sums():
    codes = np.array([i.bit_count() % 2 + 1 for i in range(1 << 13)], np.int64)  # Thue-Morse: never three times the same
    starts, ends, periods = periodic_runs.find_runs(codes, np.array([0, len(codes)]))
    assert all((codes[a : b - p] == codes[a + p : b]).all() and b - a < 3 * p for a, b, p in zip(starts, ends, periods))
    assert len(starts) > 1000


def test_described_runs(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["a", "bé", "c,", "d", "e"], k=n))  # a random text
    texts = [None, "", " \t", "one", "a " * 40, "a b " * 30, f"{say(9)} {' '.join([say(7)] * 5)}\n{say(30)}", "x y " * 5 + "x", "x y " * 6 + say(50) + " x y" * 9, say(500)]
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        digests = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode(), b" ".join(word for at, word in enumerate(words) if at not in gone)
        longest = (best[1], -best[0], best[2], -best[0] * 1000 // best[2]) if best else (None,) * 4
        want.append((i, len(runs), *longest, *(hashlib.sha256(data).hexdigest() for data in digests)))
    found = periodic_runs.describe_runs(corpus(spark, texts)).collect()
    assert sorted(map(tuple, found)) == want
    assert periodic_runs.describe_runs(corpus(spark, [])).collect() == []


def test_repeated_rows_and_null_ids_keep_their_runs(spark):
    rows = spark.createDataFrame([(None, "a " * 20, "r"), (2, "a " * 20, "r"), (2, "a " * 20, "r")], "doc_id long, text string, runs string")
    assert [(row.doc_id, row.n_runs, row.length) for row in periodic_runs.describe_runs(rows).collect()] == [(None, 1, 20), (2, 1, 20), (2, 1, 20)]


def test_words_end_only_at_spaces_and_control_characters_9_to_13(spark):
    texts = ["\x0ba\x1cb\tc\x0c" * 8, "a\u00a0b\u2003c " * 12, "\r\n", " a\x85b  c\n"]
    found = {row.doc_id: row for row in periodic_runs.collapse_runs(corpus(spark, texts)).collect()}
    assert [found[i].collapsed for i in range(4)] == ["a\x1cb c", "a\u00a0b\u2003c", "", "a\x85b c"]
    assert [[tuple(run) for run in found[i].runs] for i in range(4)] == [[(0, 16, 2)], [(0, 12, 1)], [], []]
