"""Shards against their laws and a plain best fit, on small texts made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np

from tests.llm.test_operators import corpus
from tokoflow.llm import sharding


def plain_best_fit(sizes, capacity):
    rooms, found = [], {}
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, shard) for shard, room in enumerate(rooms) if room >= sizes[item]]
        if not fitting:
            rooms.append(max(capacity, sizes[item]))
        shard = min(fitting)[1] if fitting else len(rooms) - 1
        rooms[shard] -= sizes[item]
        found[item] = shard
    return [found[item] for item in range(len(sizes))]


def test_best_fit_decreasing(monkeypatch):
    rng = random.Random(2)
    tree = sharding.RoomTree
    monkeypatch.setattr(sharding, "RoomTree", lambda: tree(leaf=4))  # many leaves
    for _ in range(200):
        sizes = [rng.randint(1, rng.choice([5, 50, 130])) for _ in range(rng.randint(0, 120))]
        assert sharding.best_fit_decreasing(np.array(sizes, np.int64), 100).tolist() == plain_best_fit(sizes, 100)


def test_even_shards():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 1000, 20000)
    loads = np.bincount(sharding.even_shards(sizes, 24), sizes, 24)
    assert len(loads) == 24 and loads.max() / loads.min() < 1.01
    # A group with a third of everything has a shard of its own; the others stay even.
    loads = np.sort(np.bincount(sharding.even_shards(np.append(sizes, sizes.sum() // 2), 24), np.append(sizes, sizes.sum() // 2), 24))
    assert loads[-1] == sizes.sum() // 2 and loads[-2] / loads[0] < 1.01


def check_places(texts, rows, capacity=None):
    places, shard_of, loads = defaultdict(list), {}, defaultdict(int)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert shard_of.setdefault(data, row.shard) == row.shard
        places[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    return loads


def test_documents_in_shards(spark, monkeypatch):
    rng = random.Random(6)
    texts = [None, "", "", "é" * 30, "x" * 5000] + ["copy of a text"] * 300 + ["".join(rng.choices("abc é", k=rng.randint(0, 90))) for _ in range(900)]
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 100)
    monkeypatch.setattr(sharding, "PARCELS", 20)
    found = sharding.assign_shards(corpus(spark, texts), shards=8).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    loads = sorted(check_places(texts, found).values())
    assert len(loads) == 8 and loads[-3] / loads[0] < 1.2  # the long text and the many copies take more
    loads = check_places(texts, sharding.assign_shards(corpus(spark, texts), capacity=9000).collect())
    assert max(loads.values()) <= 9000 and len(loads) <= sum(loads.values()) // 9000 + 2


def test_odd_rows_in_shards(spark):
    assert sharding.assign_shards(corpus(spark, [])).collect() == []
    odd = spark.createDataFrame([(1, "a", 9, 9), (1, "a", 9, 9), (None, "b", 9, 9), (None, None, 9, 9)], "doc_id long, text string, shard int, row int")
    found = sharding.assign_shards(odd, shards=2).collect()
    assert sorted((row.doc_id or 0, row.size) for row in found) == [(0, 8), (0, 9), (1, 9), (1, 9)]
    assert len({(row.shard, row.slot) for row in found}) == 4
