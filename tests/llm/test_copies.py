"""Exact, line, substring and near dedup against brute force on small corpora."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD, documents, sentence
from tidewater.llm import near_dedup, substring_dedup
from tidewater.llm.components import connected_components
from tidewater.llm.exact_dedup import exact_duplicates
from tidewater.llm.line_dedup import LineRuns, drop_repeated_lines
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.substring_dedup import remove_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = sentence(1, 120)
TEXTS = ODD + [BASE, BASE.replace(" ", "\n", 3), BASE + " end", BASE.upper(), sentence(2, 90),
               sentence(2, 40) + " " + sentence(3, 50), sentence(3, 50) + "\nshared footer line\nrest",
               "Shared footer line \nshort\nshort", " shared FOOTER line\nshared footer line"]


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, weak):
    """A weak hash puts different texts in one group; comparing bytes keeps them apart."""
    hashed = {"hashed": lambda text: F.substring(F.md5(text), 1, 1)}
    got = _by_id(exact_duplicates(documents(spark, TEXTS), **(hashed if weak else {})))
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i))
    for bare, members in groups.items():
        for _, i in members:
            want = (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, [(5, "a b"), (5, "a b"), (None, "ab"), (None, "ab"), (7, "c")])
    rows = sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert rows == [(-1, 5, 4, False)] * 2 + [(5, 5, 4, True)] * 2 + [(7, 7, 1, True)]
    assert drop_repeated_lines(docs).count() == remove_repeated_passages(docs).count() == near_duplicates(docs).count() == 5


def test_a_block_of_linked_components_needs_few_links():
    """Sixty sets that are all linked, each a component of its own."""
    sets = [np.arange(i, 200 + i, dtype=np.uint64).tobytes() for i in range(12) for _ in range(5)]
    block = pa.table({"node": range(60), "component": range(60), "few": [True] * 60, "shingles": sets,
                      "signature": [bytes(200)] * 60})
    a, b = near_dedup._missing_links(block, 80)
    assert len(a) == 59 and set(a) | set(b) == set(range(60))


def test_empty_tables(spark):
    none = documents(spark, [])
    for operator in (exact_duplicates, drop_repeated_lines, remove_repeated_passages, near_duplicates):
        assert operator(none).count() == 0


@pytest.mark.parametrize("batches, fanout", [(1, 2), (5, 2)])
def test_repeated_lines(spark, batches, fanout):
    got = _by_id(drop_repeated_lines(documents(spark, TEXTS), batches=batches, fanout=fanout))
    first = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or first.setdefault(key, i) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_runs_are_merged_by_level(spark):
    runs = LineRuns(fanout=2)
    for batch in range(3):
        new = runs.add(spark.createDataFrame([(batch, "old"), (batch, f"line {batch}")], "doc_id long, line string"))
        assert new.count() == (2 if batch == 0 else 1)
    assert [len(level) for level in runs.levels] == [1, 1]


@pytest.mark.parametrize("frequent", [1000, 1])
def test_repeated_passages(spark, monkeypatch, frequent):
    """With ``frequent`` at 1, all windows take the way of very frequent ones."""
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    texts = [*TEXTS, *[f"{i} {sentence(9, 45)} {i}" for i in range(6)]]
    got = _by_id(remove_repeated_passages(documents(spark, texts), window=35))
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for doc, own in enumerate(words):
        covered = {i + k for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in covered)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].text) == (len(own), len(covered), kept)


@pytest.mark.parametrize("block", [250_000, 300])
def test_near_duplicates(spark, monkeypatch, block):
    """A group of edited copies, some linked only through others; small blocks cut it into parts."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    base = sentence(4, 80).split()
    copies = [" ".join(base[:i] + [f"new{i}"] * n + base[i + n:]) for i in range(0, 60, 4) for n in (1, 5, 9)]
    texts = [*TEXTS, *copies]
    got = _by_id(near_duplicates(documents(spark, texts), shingle_words=2))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words)} if len(words) == 1 else set(zip(words, words[1:])))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(sets))] == [
        (len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_one_outsider_does_not_multiply_a_large_group(spark, monkeypatch):
    """However many blocks a group fills, its linked nodes are read twice at most to find the last link."""
    monkeypatch.setattr(near_dedup, "BLOCK", 300)
    compared, search = spark.sparkContext.accumulator(0), near_dedup._missing_links

    def counted(block, percent):
        compared.add(len(block))
        return search(block, percent)

    monkeypatch.setattr(near_dedup, "_missing_links", counted)
    base = sentence(5, 30)
    texts = documents(spark, [*[f"{base} end{i}" for i in range(200)], f"{base} end199 a b c d e f"])
    sets = near_dedup.stored(near_dedup.shingle_tables(texts, 2), "test")
    followers = spark.range(201).selectExpr("0L AS leader", "id AS node", "false AS tried")
    labels = spark.range(200).selectExpr("id AS node", "0L AS component")
    links = near_dedup.missing_links(followers, labels, sets, 80).collect()
    assert links and {r.a for r in links} == {200}
    assert compared.value <= 2 * 201 + 30


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}
