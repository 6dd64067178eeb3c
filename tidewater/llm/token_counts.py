"""Token counts under a unigram vocabulary.

A word's best segmentation is the one of highest total score, found from the
best segmentations of its prefixes.  Words share prefixes, so a task keeps them
in a trie: a node is scored once, when the first word passes it, and the node
where a word ends tells its number of tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import word_blocks
from tidewater.sources.files import read_table

SPACE = "▁"  # marks the start of a word in the vocabulary
NODES = 500_000  # size at which a task starts a new trie
WORDS = 1_000_000  # words whose counts a task remembers


def unigram_scores(path: str | None = None) -> dict[str, float]:
    """Scores of the pieces in a SentencePiece model; by default the one in ``TOKENIZER_DIR``.

    The file ranks its pieces; a piece's score is the log of its frequency by
    Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces.sort(key=lambda i: -model.get_score(i))
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(pieces, 2)}


class Trie:
    """Best segmentations of all prefixes of the words inserted."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10  # of a character that no piece holds
        self.next: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Number of tokens of ``word``, adding its prefixes to the trie."""
        path = [0]
        for end, char in enumerate(word, 1):
            node = self.next.get((path[-1], char))
            if node is None:
                node = self.next[path[-1], char] = len(self.best)
                # a character without a piece of its own becomes one token for each of its bytes
                score = -math.inf if char in self.scores else self.best[path[-1]] + self.unknown
                tokens = self.tokens[path[-1]] + len(char.encode())
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[start:end])
                    if piece is not None:
                        total = self.best[path[start]] + piece
                        if total > score:
                            score, tokens = total, self.tokens[path[start]] + 1
                self.best.append(score)
                self.tokens.append(tokens)
            path.append(node)
        return self.tokens[path[-1]]


def token_counts(docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row of ``docs``; a null text has none of either."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = Trie(shared.value), {}
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                distinct, first, place = np.unique(block.hashes(), return_index=True, return_inverse=True)
                if len(known) > WORDS:
                    known.clear()
                counts = np.zeros(len(distinct), np.int64)
                for i, (word, at) in enumerate(zip(distinct.tolist(), first.tolist())):
                    tokens = known.get(word)
                    if tokens is None:
                        if len(trie.best) > NODES:
                            trie = Trie(shared.value)
                        text = block.data[block.starts[at]:block.ends[at]].tobytes().decode()
                        tokens = known[word] = trie.count(SPACE + text)
                    counts[i] = tokens
                sums = np.concatenate([[0], np.cumsum(counts[place])])[block.first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.row, len(block)), pa.array(np.diff(block.first)),
                     pa.array(np.diff(sums))], ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of a data folder's ``documents``."""
    return token_counts(read_table(spark, data_dir, "documents"), unigram_scores(model_path))
