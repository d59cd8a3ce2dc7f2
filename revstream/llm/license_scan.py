"""Licences of files: notices and licence texts found by TF-IDF cosine, the rest inherited by directory.

Every stretch of a text as long as a template is compared with it, term
weights coming from the document frequencies of the whole collection. Licences
that differ in a version or a name alone have templates of the same wording, so
that this word decides between them. A file without a licence of its own takes
that of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream.llm import words as W
from revstream.llm.scratch import Scratch

_GNU = (("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("GPL-1.0", "", "1"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-2.0", "Lesser ", "2"), ("LGPL-2.0", "Library ", "2"), ("AGPL-3.0", "Affero ", "3"))
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))
_NAMED = (("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
          ("BSD-4-Clause", "BSD 4-Clause"), ("BSL-1.0", "Boost Software"))

# Notices by SPDX identifier: short statements and the openings of standard headers.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    # All BSD licences open with these words; what follows tells them apart.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice"),
    *((spdx, text.format(kind, version)) for spdx, kind, version in _GNU for text in (
        "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {}",
        "under the terms of the GNU {}General Public License version {} as published by the Free Software Foundation",
        "This work is licensed under the GNU {}General Public License, version {}")),
    *((f"GFDL-{version}", f"under the terms of the GNU Free Documentation License, Version {version}") for version in ("1.1", "1.2", "1.3")),
    *((f"CC-{short}-{version}", text.format(short=short, name=name, version=version, scope=scope))
      for short, name in _CC for version, scope in _CC_VERSIONS for text in (
          "Licensed under CC {short} {version}", "licensed under a Creative Commons {name} {version} {scope} License")),
    # The licence text itself names its kind in this sentence.
    *((f"CC-{short}-4.0", f"the terms and conditions of this Creative Commons {name} 4.0 International Public License") for short, name in _CC),
    *((f"MPL-{version}", text.format(version)) for version in ("2.0", "1.1", "1.0") for text in (
        "subject to the terms of the Mozilla Public License, v. {}", "subject to the Mozilla Public License Version {}")),
    *((f"EPL-{version}", text.format(version)) for version in ("2.0", "1.0") for text in (
        "under the terms of the Eclipse Public License v. {}", "under the terms of the Eclipse Public License v{}")),
    *((f"CDDL-{version}", f"subject to the terms of the Common Development and Distribution License, Version {version}") for version in ("1.0", "1.1")),
    *((spdx, f"Released under the {name} License") for spdx, name in _NAMED),
)
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([._-].*)?$"


def _hashes(text: str) -> np.ndarray:
    (_, data, offsets), = W.text_slices(pa.array([text]))
    return W.word_hashes(data, offsets, bare=True)[0]


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifier and terms of each licence whose text is in the folder ``licenses``."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))]
    # Preambles and instructions are often left out of copies.
    terms = re.compile(r"TERMS AND CONDITIONS\b.*END OF TERMS AND CONDITIONS", re.DOTALL)
    return [(name, found[0] if (found := terms.search(text)) else text) for name, text in texts]


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, or its size for another word."""
    at = np.searchsorted(vocabulary, hashes)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes, at, len(vocabulary))


def _best_cosine(words: np.ndarray, squares: np.ndarray, dots: np.ndarray, size: int) -> float:
    """The largest cosine, times the template's length, of any ``size`` words in a row.

    ``squares`` and ``dots`` hold, for each word, its squared weight and that times its count in the template.
    """
    n, at = len(words), np.arange(len(words) - size)
    places = np.sort(words * n + np.arange(n))

    def count(word: np.ndarray, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(places, word * n + end) - np.searchsorted(places, word * n + start)

    first = (squares[:size] * count(words[:size], 0, size)).sum()
    # A step drops one word and takes in another, which changes the square of its count.
    steps = squares[size:] * (2 * count(words[size:], at + 1, at + size) + 1) - squares[:n - size] * (2 * count(words[:n - size], at, at + size) - 1)
    sums = np.concatenate([[0], np.cumsum(dots)])
    return float(((sums[size:] - sums[:-size]) / np.sqrt(first + np.concatenate([[0], np.cumsum(steps)]))).max())


def scan_licenses(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = 0.8,
                  path_col: str = "path", text_col: str = "text", texts: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of each file.

    Returns the path, ``own_license`` and ``similarity`` of the best template in the file
    (null below ``threshold``), ``license`` (its own, or else that of the nearest
    licence file in its directory or one above) and ``inherited_from`` (that
    directory, "" for the top; null for a file with its own). Whole licence
    ``texts`` (by default ``license_texts()``) go before ``notices``, as they hold
    notices of other licences too. A null text has no licence, a null path no directory
    to inherit from. Repeated paths keep their rows. Of several licence files
    in a directory the most similar counts, then the first licence by name.
    """
    whole = license_texts() if texts is None else list(texts)
    names, templates = zip(*((name, _hashes(text)) for name, text in [*whole, *notices]))
    vocabulary = np.unique(np.concatenate(templates))
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in W.text_slices(batch.column("text")):
                hashes, firsts, _, _ = W.word_hashes(data, offsets, bare=True)
                term, text = _known(hashes, vocabulary), np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                inside = term < len(vocabulary)
                pairs = np.unique(text[inside] * len(vocabulary) + term[inside])
                counts[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                counts[-1] += len(offsets) - 1  # all texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["term", "n"])

    found = np.zeros(len(vocabulary) + 1)
    for term, n in rows.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    weights = np.log((1 + found[-1]) / (1 + found[:-1])) + 1
    weights = np.append(weights, weights.max())  # a word of no notice counts like the rarest

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = weights ** 2
        counts = np.stack([np.bincount(_known(template, vocabulary), minlength=len(weights)) for template in templates])
        norms = np.sqrt((counts ** 2 * squares).sum(axis=1))
        shares = np.ascontiguousarray((counts ** 2 * squares / norms[:, None] ** 2).T)
        for batch in batches:
            best = [(False, 0.0, None)] * batch.num_rows
            for first, data, offsets in W.text_slices(batch.column("text")):
                hashes, firsts, _, _ = W.word_hashes(data, offsets, bare=True)
                terms = _known(hashes, vocabulary)
                for i in np.flatnonzero(np.diff(firsts)):
                    term = terms[firsts[i]:firsts[i + 1]]
                    # No stretch comes closer to a template than the part of it whose words the text has.
                    near = np.flatnonzero(shares[np.unique(term)].sum(axis=0) >= threshold ** 2 - 1e-9)
                    if not len(near):
                        continue
                    words = np.unique(hashes[firsts[i]:firsts[i + 1]], return_inverse=True)[1]
                    for t in near:
                        is_whole, size = bool(t < len(whole)), len(templates[t])
                        if len(term) < size and not is_whole:
                            continue
                        cosine = _best_cosine(words, squares[term], (counts[t] * squares)[term], min(size, len(term))) / norms[t]
                        cosine = min(1.0, round(cosine, 9))
                        if cosine >= threshold and (is_whole, cosine) > best[first + i][:2]:
                            best[first + i] = (is_whole, cosine, names[t])
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([name for _, _, name in best], pa.string()),
                 pa.array([score if name else None for _, score, name in best], pa.float64())], ["path", "own_license", "similarity"])

    # Written, as three steps below read it.
    own = Scratch(files.sparkSession, "license_scan").keep(rows.mapInArrow(scan, "path string, own_license string, similarity double"), "own")
    own = own.withColumn("directory", F.regexp_extract("path", r"^(?:(.*)/)?[^/]*$", 1))
    by_directory = (own.where(F.col("own_license").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
                    .groupBy(F.col("directory").alias("above"))
                    .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "own_license"))["own_license"].alias("its_license")))
    parts = F.split("directory", "/")
    above = own.select("directory").where("directory is not null").distinct().select(
        "directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = (above.join(by_directory, "above").groupBy("directory")
               .agg(F.max(F.struct(F.length("above").alias("n"), "above", "its_license")).alias("nearest")))
    inherits = F.col("own_license").isNull()
    return own.join(nearest, "directory", "left").select(
        F.col("path").alias(path_col), "own_license", "similarity",
        F.coalesce("own_license", "nearest.its_license").alias("license"), F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
