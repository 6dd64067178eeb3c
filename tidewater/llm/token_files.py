"""Token ids of documents in ORC files, sorted by document id.

A file holds a range of ids in stripes, whose token ids ORC writes with its
integer run-length encoding.  Row indexes and Bloom filters on ``doc_id`` let a
reader skip the stripes and row groups without the documents it looks for, and
stripes can be read in parallel.

Encoding is fast because texts fall apart into pieces (white space and the word
after it, or the punctuation and digits behind letters) that a byte-level
tokenizer encodes independently, and a Python worker encodes each distinct piece
only once.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import new_folder, stored
from tidewater.llm.words import byte_blocks, range_hashes
from tidewater.sources.files import read_table

END = 0  # id written after each document
PIECES = 2_000_000  # distinct pieces that a Python worker remembers
CELLS = 1 << 22  # of the table that finds them; at most about half are in use

_space = np.zeros(256, bool)
_space[list(b" \t\n\x0b\x0c\r")] = True
_letter = np.zeros(256, bool)
_letter[list(string.ascii_letters.encode())] = True


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file of the ``tokenizers`` library; by default the byte-level BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _after_character(data: np.ndarray) -> np.ndarray:
    """Whether a piece may end before each byte: not behind white space, ASCII or other.

    All white space beyond ASCII is written C2 xx, or E1, E2 or E3 and two bytes.
    """
    may = np.ones(len(data) + 1, bool)
    may[0] = False
    may[1:] = ~_space[data]
    may[2:] &= ~((data[1:] >= 0x80) & (data[:-1] == 0xC2))
    may[3:] &= ~((data[2:] >= 0x80) & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    return may


class PieceTable:
    """Numbers of pieces by 64-bit hash, looked up for whole arrays: each hash lies at its cell or soon after."""

    def __init__(self):
        self.hashes, self.numbers = np.zeros(CELLS, np.uint64), np.zeros(CELLS, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 where it is not in the table."""
        found = np.full(len(hashes), -1, np.int64)
        left, cell = np.arange(len(hashes)), (hashes & np.uint64(CELLS - 1)).astype(np.int64)
        while len(left):
            held = self.hashes[cell]
            same = held == hashes
            found[left[same]] = self.numbers[cell[same]]
            more = ~same & (held != 0)
            left, hashes, cell = left[more], hashes[more], (cell[more] + 1) & (CELLS - 1)
        return found

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Add distinct new pieces, as far as there is room; the others stay unknown."""
        hashes, numbers = hashes[:PIECES - self.size], numbers[:PIECES - self.size]
        self.size += len(hashes)
        cell = (hashes & np.uint64(CELLS - 1)).astype(np.int64)
        while len(hashes):
            free = self.hashes[cell] == 0
            self.hashes[cell[free]] = hashes[free]
            placed = self.hashes[cell] == hashes
            self.numbers[cell[placed]] = numbers[placed]
            hashes, numbers, cell = hashes[~placed], numbers[~placed], (cell[~placed] + 1) & (CELLS - 1)


class PieceEncoder:
    """Encodes blocks of text with a byte-level tokenizer, remembering the pieces it has met."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        lengths = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes_of = np.zeros(max(lengths) + 1, np.int64)  # a byte-level token has a character for each byte
        self.bytes_of[list(lengths)] = list(lengths.values())
        # Letters and what follows them are encoded apart, unless both belong to a special token.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.stop = np.zeros(256, bool)
        self.stop[list(set((string.punctuation + string.digits).encode()) - set(special.encode()))] = True
        self._forget()

    def _forget(self) -> None:
        self.known = PieceTable()
        self.starts = np.zeros(1, np.int64)  # of each piece's ids, and the end of the last
        self.ids = np.zeros(0, np.int32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode new pieces, most of them in one text, and return their numbers."""
        may_end = _after_character(data)
        joined = _space[data[starts]] & may_end[ends]
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        many = int(joined.sum())
        ids = self._ids(b"".join(pieces[:many]).decode())
        cuts = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum((ends - starts)[order[:many]])) + 1
        rest = [self._ids(piece.decode()) for piece in pieces[many:]]
        counts = np.concatenate([np.diff(cuts, prepend=0), [len(r) for r in rest]]).astype(np.int64)
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.arange(len(order)) + len(self.starts) - 1
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids, *rest])
        return numbers

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts in a block: where each text's ids begin, and all ids."""
        if self.known.size >= PIECES:
            self._forget()
        begins = _space[data] & _after_character(data)[:-1]
        begins[1:] |= self.stop[data[1:]] & _letter[data[:-1]]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)).astype(np.int64)[:len(starts)]
        hashes = range_hashes(data, starts, ends)
        pieces = self.known.find(hashes)
        new = np.flatnonzero(pieces < 0)
        if len(new):
            distinct, first, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            numbers = self._learn(data, starts[at], ends[at])
            self.known.add(distinct, numbers)
            pieces[new] = numbers[place]
        counts = self.starts[pieces + 1] - self.starts[pieces]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[pieces] - total[:-1], counts)]
        return total[np.searchsorted(starts, offsets)], ids


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder that a Python worker keeps from task to task.

    Tasks name this function and so share its cache; a module's dictionary would be copied into each of them.
    """
    return PieceEncoder(tokenizer)


def token_ids(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, tokens``: the ids of each whole text and the end id; a null text has the end id only."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in batches:
            for row, offsets, data in byte_blocks(batch.column("text"), 2 << 20):
                starts, ids = encoder.encode(offsets, data)
                tokens = np.insert(ids, starts[1:], END)
                lists = pa.ListArray.from_arrays(
                    pa.array((starts + np.arange(len(starts))).astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(offsets) - 1), lists],
                                                 ["doc_id", "tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, tokens array<int>")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode documents and write them to ORC files in ``folder``, by ascending id; rows without an id come last."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = F.col("doc_id").asc_nulls_last()
    texts = texts.repartitionByRange(order).sortWithinPartitions(order)
    (token_ids(texts, tokenizer).write.format("orc")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("compression", "zstd").save(folder))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, tokens`` of all documents, or of some; for those most stripes are skipped unread."""
    rows = spark.read.schema("doc_id long, tokens array<int>").orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the files' whole sequence.

    ``doc_id, start, n_tokens, ids_crc32``: ``start`` counts the ids of all
    documents before it, and the checksum is that of the ids as little-endian
    32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            ids = memoryview(tokens.flatten().to_numpy().astype("<u4"))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends, prepend=0).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, folder).withColumn("file", F.xxhash64(F.input_file_name()))
    rows = stored(rows.mapInArrow(measure, "file long, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    order = [F.col("doc_id").asc_nulls_last(), F.col("ids_crc32")]
    # Files hold ranges of ids, so sums run within a file and over the short list of files.
    files = rows.groupBy("file").agg(F.min("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_file"))
    before = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_file").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file")
    return rows.select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of a data folder's ``documents`` and read back where each stands."""
    folder = os.path.join(new_folder(spark, "tokens"), "orc")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_json(tokenizer_path))
    return token_index(spark, folder)
