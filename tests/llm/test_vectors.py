"""Hard negatives, near duplicates and codes of vectors against brute force on small made-up tables."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as mining
from tidewater.llm import vector_codes
from tidewater.llm.hard_negatives import hard_negatives
from tidewater.llm.vector_codes import compressed_vectors, hilbert_order
from tidewater.llm.vector_dedup import key_shape, near_duplicate_vectors

# Extra columns bear names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, node string, vector string, row string"


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def _rows(n=600, width=20, seed=3):
    """Noise, groups of near copies and exact copies, and odd rows."""
    draw = np.random.default_rng(seed)
    vectors = draw.standard_normal((n, width)).astype(np.float32)
    vectors[50:250] = vectors[50] + 0.1 * draw.standard_normal((200, width))    # a third are near copies
    vectors[250:280] = vectors[250] + 0.45 * draw.standard_normal((30, width))  # some of these miss the bound
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(n, None, 1), (n + 1, [None] * width, 1), (n + 2, [math.nan] * width, None), (n + 3, [0.0] * width, 2),
             (n + 4, [math.inf] + [0.0] * (width - 1), 2), (n + 5, rows[5][1], None), (n + 6, rows[6][1][:width - 3], 3)]
    return rows


def _usable(rows, width=20):
    fine = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [r[0] for r in fine], np.array([r[1] + [0.0] * (width - len(r[1])) for r in fine]), [r[2] for r in fine]


@pytest.mark.parametrize("group_rows", [100, 1 << 15])
def test_hard_negatives(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mining, "GROUP_ROWS", group_rows)
    rows = _rows()
    got = sorted(tuple(r) for r in hard_negatives(_table(spark, rows + rows[:9] + [(None, rows[0][1], 1)]),
                                                  anchors=F.col("vec_id") % 10 == 0).collect())
    ids, vectors, labels = _usable([r for r in rows if r[2] is not None])
    numbers, want = np.floor(256 * vectors).astype(int), []
    for a, anchor in enumerate(ids):
        if anchor % 10:
            continue
        scores = (numbers @ numbers[a]).tolist()
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(anchor, ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:5])]
    assert got == sorted(want) and len(got) > 500


def test_intervals_hold_every_score():
    numbers = np.floor(256 * _usable(_rows())[1])
    codes = mining.Codes(numbers, mining.rotation(20, 11))
    for i in range(0, len(numbers), 7):
        low, high = codes.intervals(codes, i)
        scores = numbers @ numbers[i]
        assert (low <= scores).all() and (scores <= high).all()


def test_near_duplicate_vectors(spark):
    rows = _rows()
    got = {r.vec_id: r for r in near_duplicate_vectors(_table(spark, rows + rows[:9])).collect()}
    assert sorted(got) == [r[0] for r in rows]
    ids, vectors, _ = _usable([r for r in rows if r[1] and any(r[1])])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    smallest = np.array(ids)
    while True:  # each takes the smallest id among those it is linked with, until nothing changes
        spread = np.where(linked, smallest, len(rows)).min(axis=1)
        if (spread == smallest).all():
            break
        smallest = spread
    want = dict(zip(ids, zip((linked.sum(axis=1) - 1).tolist(), smallest.tolist())))
    for i, row in got.items():
        n_links, component = want.get(i, (0, i))
        assert (row.n_links, row.component_id, row.kept) == (n_links, component, component == i)


def test_keys_grow_with_the_table():
    for n in (2, 10_000, 10 ** 9):
        bits, keys = key_shape(n, 0.9)
        same = (1 - math.acos(0.9) / math.pi) ** bits
        assert 2 ** bits >= n and (1 - same) ** keys <= 0.0011


@pytest.mark.parametrize("page_rows", [90, 1 << 14])
def test_compressed_vectors(spark, monkeypatch, page_rows):
    monkeypatch.setattr(vector_codes, "PAGE_ROWS", page_rows)
    rows = _rows()
    got = {r.vec_id: r for r in compressed_vectors(_table(spark, rows + rows[:9])).collect()}
    ids, vectors, labels = _usable(rows)
    parts = np.floor(1024 * vectors).astype(int).reshape(len(ids), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for p in range(4 if turn < 4 else 0):
            for entry in set(nearest[:, p].tolist()):
                books[p, entry] = parts[nearest[:, p] == entry, p].sum(axis=0) // (nearest[:, p] == entry).sum()
    errors = distances.min(axis=2).sum(axis=1).tolist()
    by_label = defaultdict(int)
    for label, error in zip(labels, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(got) == ids
    for i, codes, label, error in zip(ids, nearest.tolist(), labels, errors):
        assert tuple(got[i]) == (i, "".join(f"{c:02x}" for c in codes), error, by_label[label], digest)


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(16) for y in range(16) for z in range(16)])
    steps = np.diff(cells[hilbert_order(cells)], axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1), (2, [1.0], 1)]])
def test_tables_with_little_in_them(spark, rows):
    table = _table(spark, rows)
    assert hard_negatives(table, anchors=F.col("vec_id") > 0).count() == 0
    assert [r.n_links for r in near_duplicate_vectors(table).collect()] == [0] * len(rows)
    assert compressed_vectors(table).count() == sum(r[1] is not None for r in rows)
