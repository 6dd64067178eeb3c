"""Mixing, quality, decontamination, licences, token counts and token files on small corpora."""

import os
import zlib

import numpy as np
import pytest

from tests.llm.corpus import ODD, documents, sentence
from tidewater.llm import token_files
from tidewater.llm.decontamination import leaked_items, without_leaks
from tidewater.llm.licences import licence_mentions
from tidewater.llm.mixing import mix_sources
from tidewater.llm.quality import labelled_sample, scores, train
from tidewater.llm.token_counts import token_counts
from tidewater.llm.token_files import read_token_files, token_index, tokenizer_json, write_token_files


def test_mix_meets_targets(spark):
    docs = documents(spark, [*ODD[:8], *[sentence(i, 40 + 60 * (i % 3)) for i in range(60)]])
    rows = mix_sources(docs, block_words=4, shard_words=900).collect()
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert set(target) == {"s0", "s1", "s2", None} and len(rows) == 68
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 8 for s in target)
    assert sorted(map(tuple, mix_sources(docs, block_words=4, shard_words=900).collect()), key=str) == sorted(
        map(tuple, rows), key=str)
    assert mix_sources(documents(spark, [])).count() == 0


def test_small_source_stops_at_three_times_its_size(spark):
    docs = spark.createDataFrame([(1, "a b", "a"), (2, sentence(1, 400), "b"), (3, sentence(2, 400), "c")],
                                 "doc_id long, text string, source string")
    found = {r.source: r for r in mix_sources(docs, block_words=1).collect()}
    assert found["a"].target == 6 and found["a"].taken == 6
    assert found["b"].target == pytest.approx(2 * found["c"].target)


def test_quality_on_held_out_texts(spark):
    """Made-up junk: words set in punctuation, and one word over and over."""
    def text(i):
        words = sentence(i, 60).split()
        return [" ".join(words), " ".join(w + "***" for w in words), " ".join([words[0]] * 60)][i % 3]

    docs = documents(spark, [*map(text, range(300)), None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, label int")
    found = {r.doc_id: r.score for r in scores(docs, train(labelled_sample(docs, labels))).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values()) and found[300] == found[301]
    assert np.mean([(found[i] > 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.95


def test_leaks_in_long_documents(spark):
    items = [sentence(1000 + i, n) for i, n in enumerate([5, 9, 14, 33, 60, 120])] + [None, "too short"]
    texts = [sentence(i, 700) + " " + item.upper().replace(" ", ", ") + ". " + sentence(50 + i, 700)
             for i, item in enumerate(items[:6])]
    cut = items[4].split()
    texts += [" ".join(cut[:50]), " ".join(cut[:40]), sentence(99, 900), *ODD]
    docs = documents(spark, texts)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(i, i) for i in range(6)} | {(6, 4)}
    for at_once in (100, 3):
        assert {(r.doc_id, r.item_id) for r in leaked_items(docs, table, at_once=at_once).collect()} == want
    clean = without_leaks(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(7, len(texts)))
    assert leaked_items(docs, table.limit(0)).count() == 0


def test_licences(spark):
    grant = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and\n'
             'associated documentation files (the "Software"), to deal in the Software without restriction, including\n'
             'without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n'
             'copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the\n'
             'following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\n'
             'copies or substantial portions of the Software.')
    docs = documents(spark, [*ODD, "Text without end\nReleased under the MIT license\nmore", grant,
                             "One. All rights reserved. Two! Licensed under CC BY-NC 4.0.", "the MIT License is short"])
    found = [(r.doc_id, r.licence, r.first_word) for r in licence_mentions(docs).orderBy("doc_id", "first_word").collect()]
    assert found == [(11, "MIT", 3), (12, "MIT", 0), (13, "all-rights-reserved", 1), (13, "CC-BY-NC-4.0", 5)]


def test_token_counts_equal_plain_dynamic_programming(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.5, "a": -3.2, "abc": -2.7, "c": -4.1, "▁ab": -4.0, "bc": -3.9}

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[i][0] + pieces[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in pieces]
            if word[end - 1] not in pieces:
                ways.append((best[-1][0] - 14.1, best[-1][1] + len(word[end - 1].encode())))
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    texts = ["abc abcab cab", "a aé ébc", None, "", "abcabcabcab " * 50]
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(documents(spark, texts), pieces).collect()}
    assert found == {i: (len((t or "").split()), sum(count("▁" + w) for w in (t or "").split())) for i, t in enumerate(texts)}


def test_encoder_with_little_room(monkeypatch):
    """A table with room for few pieces forgets them, and texts are encoded all the same."""
    monkeypatch.setattr(token_files, "PIECES", 20)
    encoder = token_files.PieceEncoder(tokenizer_json())
    for seed in range(4):
        text = sentence(seed, 40) + ", it's 12% of x9."
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ids = encoder.encode(np.array([0, len(data)]), data)
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert starts.tolist() == [0, len(ids)] and encoder.known.size <= 20


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [*ODD, "It's  double  spaced,  isn't it?! x.y,z", "a<|endoftext|>b, c", "日本語　です。 next", "tab\t\n end \n", "don't we'll x''s 'sx abc123d4 12.5e3 a|b a_b-c%%% é's",
             "\u0085 x　\n y", *[sentence(i, 50).title() + "." for i in range(20)]]
    folder = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts), folder, tokenizer_json())
    tokenizer = Tokenizer.from_str(tokenizer_json())
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert {r.doc_id: r.tokens for r in read_token_files(spark, folder).collect()} == dict(enumerate(want))
    assert [r.tokens for r in read_token_files(spark, folder, [12]).collect()] == [want[12]]
    start = 0
    for row, ids in zip(token_index(spark, folder).orderBy("doc_id").collect(), want, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_mix_cuts_a_long_document(spark):
    """A source of one document keeps its share even if that is less than half of the document."""
    import corpus_pipeline

    texts = {source: " \n" + sentence(i, 4000).replace(" ", " \t", 9) for i, source in enumerate("abc")}
    docs = spark.createDataFrame([(i, text, source) for i, (source, text) in enumerate(texts.items())],
                                 "doc_id long, text string, source string")
    words = dict.fromkeys("abc", 0)
    for row in corpus_pipeline.mixed(spark, docs, "").collect():
        assert texts[row.source].startswith(row.text)
        words[row.source] += len(row.text.split())
    assert words == pytest.approx({"a": 7500, "b": 3000, "c": 1500}, abs=32)


def test_without_labels_all_documents_stay(spark, tmp_path):
    import corpus_pipeline

    docs = documents(spark, [sentence(i, 30) for i in range(5)])
    labels = spark.createDataFrame([(100, 1), (101, 0), (1, None)], "doc_id long, quality int")
    for name, rows in (("none", labels.limit(0)), ("others", labels)):
        rows.write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.good_quality(spark, docs, str(tmp_path / name)).count() == 5


def test_near_dedup_of_repeated_and_missing_ids(spark):
    import corpus_pipeline

    a, b, c, d = (sentence(i, 40) for i in range(4))
    docs = documents(spark, [(None, a), (5, a), (5, a), (None, b), (None, b), (9, a), (9, c), (7, d)])
    kept = corpus_pipeline.one_of_each_kind(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, b), (5, a), (7, d), (9, c)]


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.5 * docs.count(), name
        docs = corpus_pipeline.stored(kept, "test")
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert rows.count() == docs.count()
