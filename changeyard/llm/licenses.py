"""License notices inside documents, found by MinHash and confirmed by containment.

Texts are read in overlapping windows of word shingles.  Windows of documents and
of license templates that agree in one band of their MinHash signature make a
candidate.  A pair of windows with Jaccard similarity s agrees in some band with
probability 1 - (1 - s**ROWS)**BANDS, above 0.99 from s = 0.5 on.  The share of
the template's shingles that the document contains then decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import pick
from changeyard.llm.shingles import WORDS, mix, shingle_runs

BANDS, ROWS = 16, 2
CONTAINMENT = 0.75

# Shingles per window; a template is read in the largest windows that fit into it.
WINDOWS = (1, 4, 16)

# Short notices and the core passages of common licenses.
TEMPLATES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    "All rights reserved": ("All rights reserved.", "All rights reserved"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-2.0": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_FLAG_BITS = 20


def scan_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in every text: doc_id, license, notice, containment and position.

    ``notice`` numbers the license's templates from 0, ``containment`` is the
    share of its distinct five-word shingles found in the text, and ``position``
    is the word where the first of them starts.  A template of fewer words is one
    shingle of its own length.  Texts without a notice, and
    null or empty texts, give no row; repeated rows are scanned each.  The
    templates are a short list that every task holds.
    """
    known: dict[int, list[tuple]] = {}
    for name, texts in templates.items():
        for i, text in enumerate(texts):
            (_, _, words), = shingle_runs(pa.array([text]), 1)
            length = min(WORDS, max(1, int(words[0])))
            known.setdefault(length, []).append((name, i, *_template(text, length)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {length: _Index([(windows, size) for _, _, _, windows, size in own]) for length, own in known.items()}
        for batch in batches:
            rows = []
            for length, index in indexes.items():
                for first, hashes, counts in shingle_runs(batch["text"], length):
                    starts = np.cumsum(counts) - counts
                    for doc, number in index.candidates(hashes, starts):
                        name, notice, shingles, _, _ = known[length][number]
                        own = hashes[starts[doc]:starts[doc] + counts[doc]]
                        found = np.isin(own, shingles)
                        share = len(np.unique(own[found])) / len(shingles)
                        if share >= containment:
                            rows.append((first + doc, name, notice, share, int(np.argmax(found))))
            at, *values = zip(*rows) if rows else ((),) * 5
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), *map(pa.array, values, kinds)],
                ["doc_id", "license", "notice", "containment", "position"])

    rows = pick(docs, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(scan, "doc_id long, license string, notice int, containment double, position long")


def _template(text: str, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A template's distinct shingles, the band keys of all its windows, and their size."""
    (_, hashes, _), = shingle_runs(pa.array([text]), length)
    size = max(w for w in WINDOWS if w + w // 4 <= max(len(hashes), 1))
    return np.unique(hashes), np.stack(list(_band_keys(hashes, {size})[size])), size


def _band_keys(hashes: np.ndarray, sizes: set[int]) -> dict[int, list[np.ndarray]]:
    """For each window size, one array per band with the key of the window from each shingle on."""
    keys: dict[int, list[np.ndarray]] = {size: [] for size in sizes}
    for band in range(BANDS):
        least = {}
        for row in range(ROWS):
            low, width = mix(hashes * _SEEDS[band * ROWS + row]), 1
            while True:
                if width in sizes:
                    least.setdefault(width, []).append(low)
                if width >= max(sizes) or len(low) <= width:
                    break
                low = np.minimum(low[:-width], low[width:])
                width *= 2
        for size, rows in least.items():
            keys[size].append(mix(rows[0] + rows[1] * np.uint64(3) + np.uint64(band)))
    return keys


class _Index:
    """Band keys of all templates by window size."""

    def __init__(self, templates: list[tuple[np.ndarray, int]]):
        self.sizes = {size for _, size in templates}
        self.keys, self.owners, self.flags = {}, {}, {}
        for size in self.sizes:
            keys = np.concatenate([w.ravel() for w, s in templates if s == size])
            owners = np.concatenate([np.full(w.size, i) for i, (w, s) in enumerate(templates) if s == size])
            order = np.argsort(keys, kind="stable")
            self.keys[size], self.owners[size] = keys[order], owners[order]
            self.flags[size] = np.zeros(1 << _FLAG_BITS, bool)
            self.flags[size][keys >> np.uint64(64 - _FLAG_BITS)] = True

    def candidates(self, hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a text and a template that share a band key.

        Windows that run into the next text only add candidates.
        """
        found: set[tuple[int, int]] = set()
        for size, bands in _band_keys(hashes, self.sizes).items():
            step = max(1, size // 4)
            for keys in bands:
                at = np.flatnonzero(self.flags[size][keys[::step] >> np.uint64(64 - _FLAG_BITS)]) * step
                low = np.searchsorted(self.keys[size], keys[at], "left")
                high = np.searchsorted(self.keys[size], keys[at], "right")
                docs = np.searchsorted(starts, at, "right") - 1
                for doc, a, b in zip(docs[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                    found.update((doc, owner) for owner in self.owners[size][a:b].tolist())
        return sorted(found)
