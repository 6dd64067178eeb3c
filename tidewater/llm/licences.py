"""Licence scan: which licences a document names or quotes.

Texts are cut into sentences, and each normalised sentence (lower case, no
punctuation) that belongs to a known licence becomes that sentence's
identifier.  Ordered rules then turn sequences of identifiers into licences.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.words import Block, sequences, word_blocks
from tidewater.sources.files import read_table

# Sentences of well-known licences and licence notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-terms": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                 'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                 'furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                      "published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc0-notice": "Released into the public domain under CC0 1.0.",
    "reserved": "All rights reserved.",
}

# Licences with the sentences that show them, in order.  Where several rules fit, the longest counts.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-terms", "apache-compliance"]),
    ("Apache-2.0", ["apache-terms", "apache-compliance", "apache-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", ["reserved", "bsd-grant", "bsd-endorse"]),
    ("BSD-2-Clause", ["reserved", "bsd-grant"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-or-later"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("all-rights-reserved", ["reserved"]),
]

PUNCTUATION = string.punctuation.encode()
_closing = np.zeros(256, bool)
_closing[list(b".!?:;")] = True
_space = np.zeros(256, bool)
_space[list(b" \t\n\x0b\x0c\r")] = True


def _blocks(texts: pa.Array) -> Iterator[Block]:
    return word_blocks(texts, fold_case=True, separators=PUNCTUATION)


def _sentences(block: Block, newlines: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of sentences, which end at closing punctuation before white space or at so many newlines."""
    closing = _closing[block.data]
    closing[:-1] &= _space[block.data[1:]]
    closings = np.concatenate([[0], np.cumsum(closing)])
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])
    behind, ahead = block.ends[:-1], block.starts[1:]
    ends = (closings[ahead] > closings[behind]) | (lines[ahead] - lines[behind] >= newlines)
    cuts = np.union1d(np.flatnonzero(ends) + 1, block.first)
    return cuts[:-1], cuts[1:]


class LicenceRules:
    """Known sentences by hash, and rules by their first sentence, longest first."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        hashes = [int(sequences(block.hashes(), block.first[:1], block.first[-1:])[0])
                  for text in sentences.values() for block in _blocks(pa.array([text]))]
        self.names = dict(zip(hashes, sentences))
        self.hashes = np.array(sorted(hashes), np.uint64)
        self.rules: dict[str, list[tuple[str, list[str]]]] = {}
        for licence, names in sorted(rules, key=lambda rule: -len(rule[1])):
            self.rules.setdefault(names[0], []).append((licence, names))

    def known_sentences(self, block: Block) -> list[tuple[int, int, str]]:
        """First word, end and identifier of each known sentence, whether lines are wrapped or end sentences."""
        if not len(block.starts):
            return []
        words, found = block.hashes(), set()
        for newlines in (1, 2):
            starts, ends = _sentences(block, newlines)
            hashes = sequences(words, starts, ends)
            for i in np.flatnonzero(np.isin(hashes, self.hashes)).tolist():
                found.add((int(starts[i]), int(ends[i]), self.names[int(hashes[i])]))
        return sorted(found)

    def match(self, names: list[str]) -> Iterator[tuple[int, int, str]]:
        """Licences in a text's sequence of identifiers: first, end and licence, from left to right."""
        at = 0
        while at < len(names):
            licence, rule = next(((licence, rule) for licence, rule in self.rules.get(names[at], ())
                                  if names[at:at + len(rule)] == rule), (None, names[at:at + 1]))
            if licence:
                yield at, at + len(rule), licence
            at += len(rule)


def licence_mentions(docs: DataFrame, sentences: dict[str, str] | None = None,
                     rules: list[tuple[str, list[str]]] | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Licences found in texts: ``doc_id, licence, first_word, n_words, sentences``.

    One row for each place where a rule's sentences follow each other, other
    text in between allowed; ``first_word`` counts words from 0, with punctuation
    dividing them.  Texts that name no licence, and null ones, have no row.
    """
    scan = docs.sparkSession.sparkContext.broadcast(LicenceRules(sentences or SENTENCES, rules or RULES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for block in _blocks(batch.column("text")):
                known = scan.value.known_sentences(block)
                of_row = np.searchsorted(block.first, [start for start, _, _ in known], "right") - 1
                for row in sorted(set(of_row.tolist())):
                    own = [sentence for sentence, r in zip(known, of_row) if r == row]
                    for a, b, licence in scan.value.match([name for _, _, name in own]):
                        start, end = own[a][0], own[b - 1][1]
                        rows.append(block.row + row)
                        out.append((licence, start - int(block.first[row]), end - start, [n for _, _, n in own[a:b]]))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *[pa.array(values, kind) for values, kind in zip(columns, kinds)]],
                ["doc_id", "licence", "first_word", "n_words", "sentences"])

    texts = docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text")
    return texts.mapInArrow(find, "doc_id long, licence string, first_word long, n_words long, sentences array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in a data folder's ``documents``."""
    return licence_mentions(read_table(spark, data_dir, "documents"))
