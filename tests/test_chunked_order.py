"""Chunked order-dependent operators against brute-force Python, with chunks of a few rows.

Keys are skewed on purpose (one key holds about half the rows), and chunks
are tiny so every chunk-boundary path runs.
"""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators.order import (chunk_of, positions, prefix_max_before, ranked,
                                       running_per_key, step_max_before, with_next, with_previous)
from tidewater.operators.stateful import rising_alarm
from tidewater.operators.windows import sessions
from tidewater.plans import text as text_jobs


def _rows(seed, n=60):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", "d", "e", "f"]
    out = []
    for i in range(n):
        out.append((i * 3 + rng.randint(0, 2), rng.choice(keys), rng.randint(0, 40), float(rng.randint(0, 9))))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "o long, k string, t long, v double").withColumn(
        "ts", F.timestamp_seconds(F.col("t")))


def test_prefix_max_before(spark):
    for seed in range(3):
        rows = _rows(seed)
        got = {r.o: r.m for r in prefix_max_before(_frame(spark, rows), "o", "v", "m", chunk_rows=7).collect()}
        ordered = sorted(rows)
        for i, r in enumerate(ordered):
            prev = [x[3] for x in ordered[:i]]
            assert got[r[0]] == (max(prev) if prev else None)


def test_step_max_before_sees_what_sorted_rows_see(spark):
    for seed, gap, rare in ((0, 1, True), (1, 5, True), (2, 1 << 33, True), (3, 5, False)):  # ids may leave large gaps
        rows = [(o * gap, k, t, v) for o, k, t, v in _rows(seed)]
        got = {r.o: r.m for r in step_max_before(_frame(spark, rows), "o", "t", "m", chunk_rows=7, rare=rare).collect()}
        ordered = sorted(rows)
        assert len(got) == len(rows)
        for i, r in enumerate(ordered):
            assert got[r[0]] == max((x[2] for x in ordered[:i]), default=None)


def test_running_per_key(spark):
    rows = _rows(7)
    out = running_per_key(_frame(spark, rows), "k", "o", chunk_of(F.col("o"), 5),
                          {"n": ("count", None), "s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v")})
    got = {r.o: (r.n, r.s, r.mx, r.mn) for r in out.collect()}
    for r in rows:
        mine = [x[3] for x in rows if x[1] == r[1] and x[0] <= r[0]]
        assert got[r[0]] == (len(mine), sum(mine), max(mine), min(mine))


def test_running_per_key_leaves_rows_that_lie_by_chunk(spark):
    rows = [(o, None if k == "a" else k, t, v) for o, k, t, v in _rows(7)]
    chunk = chunk_of(F.col("o"), 5)
    aggs = {"n": ("count", None), "s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v")}
    want = running_per_key(_frame(spark, rows), "k", "o", chunk, aggs)
    got = running_per_key(_frame(spark, rows).repartition(3, chunk), "k", "o", chunk, aggs, 3)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=lambda r: r.o) == sorted(want.collect(), key=lambda r: r.o)


def test_word_counts_over_chunk_edges(spark, tmp_path):
    rng = random.Random(3)
    texts = {i * 400 - 900: rng.choice([None, "", "  ", "a", "a b a", "b  c\na", "a b \n\nd"]) for i in range(20)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = []  # (position of the document, doc_id, line_no, pos, word)
    for at, (doc, text) in enumerate(sorted(texts.items())):
        for line_no, line in enumerate(text.split("\n") if text is not None else []):
            words = line.rstrip(" ").split(" ") if line.strip(" ") or not line else []
            found += [(at, doc, line_no, pos, w) for pos, w in enumerate(words)]
    running = {tuple(r) for r in text_jobs.word_running_counts(spark, str(tmp_path)).collect()}
    assert running == {(*x[1:], sum(y[4] == x[4] for y in found[:i + 1])) for i, x in enumerate(found)}
    windows = Counter((b, x[4]) for b in (1, 3, 5) for x in found if b - 2 <= x[0] // 3 <= b)
    assert {(r.window_batch, r.word): r.n for r in text_jobs.word_window_counts(spark, str(tmp_path), 3).collect()} == windows


def test_previous_and_next(spark):
    rows = _rows(11)
    df = _frame(spark, rows)
    prev = {r.o: (r.prev.v if r.prev else None)
            for r in with_previous(df, "k", "o", chunk_of(F.col("o"), 4), ["v"]).collect()}
    nxt = {r.o: (r.next.v if r.next else None)
           for r in with_next(df, "k", "o", chunk_of(F.col("o"), 4), ["v"]).collect()}
    for r in rows:
        same = sorted(x for x in rows if x[1] == r[1])
        i = same.index(r)
        assert prev[r[0]] == (same[i - 1][3] if i > 0 else None)
        assert nxt[r[0]] == (same[i + 1][3] if i + 1 < len(same) else None)


def test_positions_and_ranks(spark):
    rows = _rows(5)
    pos = {r.o: r.position for r in positions(_frame(spark, rows), "o", chunk_rows=6).collect()}
    assert pos == {o: i for i, o in enumerate(sorted(x[0] for x in rows))}
    rk = {r.o: r.rn for r in ranked(_frame(spark, rows), "v", "o", buckets=4).collect()}
    expected = sorted(rows, key=lambda x: (-x[3], x[0]))
    assert rk == {x[0]: i + 1 for i, x in enumerate(expected)}


def test_sessions_across_chunks(spark):
    for seed in range(3):
        rows = _rows(seed)
        out = sessions(_frame(spark, rows), "k", "ts", 5, chunk_seconds=7)
        got = sorted((r.k, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.n)
                     for r in out.collect())
        want = []
        for k in sorted({x[1] for x in rows}):
            ts = sorted(x[2] for x in rows if x[1] == k)
            start, n, last = ts[0], 1, ts[0]
            for t in ts[1:]:
                if t - last > 5:
                    want.append((k, start, n))
                    start, n = t, 0
                n += 1
                last = t
            want.append((k, start, n))
        assert got == sorted(want)


def test_rising_alarm_across_chunks(spark):
    for seed in range(3):
        rows = _rows(seed + 20)
        out = rising_alarm(_frame(spark, rows), "k", "ts", "o", "v", 5, chunk_seconds=6)
        got = sorted((r.k, int(r.run_start.replace(tzinfo=dt.timezone.utc).timestamp())) for r in out.collect())
        want = []
        for k in sorted({x[1] for x in rows}):
            seq = sorted((x[2], x[0], x[3]) for x in rows if x[1] == k)
            starts = [seq[0][0]] + [seq[i][0] for i in range(1, len(seq)) if seq[i][2] <= seq[i - 1][2]]
            for j, s in enumerate(starts):
                if j + 1 == len(starts) or starts[j + 1] > s + 5:
                    want.append((k, s))
        assert got == sorted(want)


def test_sliding_top_n_equals_brute_force(spark):
    from collections import Counter

    from tidewater.operators.windows import sliding_top_n
    # Rows of the last case are dense, so that rare keys are dropped before windows are filled.
    for seed, step in ((0, 2), (1, 2), (2, 2), (3, 0.1)):
        rng = random.Random(seed)
        keys = ["k%02d" % i for i in range(29)] + [None]  # null keys are counted too, and ranked before equal others
        weights = [40, 25, 12] + [1] * 27
        rows = []
        for i in range(400):
            t = int(i * step) + rng.randint(0, 30)
            wm = t + rng.choice([-40, -5, 0, 0, 0, 10])
            rows.append((rng.choices(keys, weights)[0], t, wm))
        df = spark.createDataFrame(rows, "k string, t long, w long").select(
            "k", F.timestamp_seconds("t").alias("ts"), F.timestamp_seconds("w").alias("wm"))
        for size, slide in ((60, 10), (25, 10), (60, 2)):
            got = sliding_top_n(df, "k", "ts", size, slide, 3, watermark=F.col("wm"))
            counts = {}
            for k, t, wm in rows:
                for end in range(t // slide * slide + size, t, -slide):
                    if end > wm:
                        counts.setdefault(end, Counter())[k] += 1
            want = [(end, rn, k, n) for end, of in counts.items()
                    for rn, (k, n) in enumerate(sorted(of.items(), key=lambda i: (-i[1], i[0] or ""))[:3], 1)]
            found = got.select(F.unix_seconds("window_end"), "rn", "k", "clicks").collect()
            assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_rare_keys_are_not_copied_into_windows(spark):
    from tidewater.operators.windows import possible_leaders
    # Two frequent keys and a hundred rare ones in each pane; a window has three panes.
    views = [("often", 29), ("also", 17)] + [("rare%d" % i, 1 + i % 2) for i in range(100)]
    panes = spark.createDataFrame([(k, p, p - 2, p, n) for p in range(12) for k, n in views],
                                  "k string, _pane long, _lo long, _hi long, clicks long")
    kept = possible_leaders(panes, "k", "clicks", width=3, n=2).collect()
    assert {r.k for r in kept if r._lo >= 0} == {"often", "also"}
    # Windows -2 and -1 share a block with one that has no views, so nothing is dropped there.
    assert len({r.k for r in kept if r._lo < 0}) == len(views)
    counts = {}
    for r in kept:
        for k in range(r._lo, r._hi + 1):
            counts[r.k, k] = counts.get((r.k, k), 0) + r.clicks
    panes_in = lambda k: min(k + 2, 11) - max(k, 0) + 1
    assert all(counts[key, k] == n * panes_in(k) for key, n in views[:2] for k in range(-2, 12))


def test_ranked_breaks_frequent_ties_across_ranges(spark):
    from tidewater.operators.order import ranked
    scores = [1.0] * 400 + [float(i % 7) for i in range(200)]
    df = spark.createDataFrame([(i * 31 % 601, s) for i, s in enumerate(scores)], "id long, score double")
    rows = ranked(df, "score", "id", buckets=8).orderBy("rn").collect()
    assert [(r.id, r.rn) for r in rows] == [
        (r.id, i + 1) for i, r in enumerate(sorted(df.collect(), key=lambda r: (-r.score, r.id)))]
