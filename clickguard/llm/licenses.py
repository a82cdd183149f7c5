"""Licences of files: by their own words, else by the nearest licence file above.

A licence tag (``SPDX-License-Identifier``) names the licence.  Otherwise runs of
whole lines, and every licence file as a whole, are compared with licence texts
and notices by the cosine of their TF-IDF weighted words.  A file that states no
licence takes that of the closest directory, its own first, that has a licence
file.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.common import bounded_batches, stored

TEXTS = {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
"""Whole licences by SPDX identifier."""

_GNU = "it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
_GNU_HEADERS = [
    (f"{short}-{version}", start + _GNU.format(name, number))
    for short, name, versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",)),
    )
    for version in versions
    for number in {version, version.removesuffix(".0")}
    for start in ("This program is free software: you can redistribute it and/or modify ", "This library is free software; you can redistribute it and/or modify ")
]

#: Whole licences and common notices by SPDX identifier.
NOTICES = [
    *TEXTS.items(),
    # The Affero licence differs from the GPL mainly by its name.
    ("AGPL-3.0", re.sub("(?i)GNU General", "GNU Affero General", TEXTS["GPL-3.0"])),
    *_GNU_HEADERS,
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *(
        (f"CC-{short}-4.0", text)
        for short, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for text in (
            f"Licensed under CC {short} 4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
            f"Creative Commons {name} 4.0 International Public License",
        )
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

LEAST_COSINE = 0.75
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

WHOLE_LICENSE = 80
"""Notices of at least so many words are whole licences; a shorter one counts only where none of them is found."""

LINES_AT_ONCE = 1 << 16

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][\w.+:-]*\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)")


def _words(text: str) -> Iterator[str]:
    """The words one by one, as a list of all would take many times a long text's size."""
    return map(itemgetter(0), _WORD.finditer(text.lower()))


class Matcher:
    """Finds the notice that a text, or a run of its lines, resembles most."""

    def __init__(self, notices: list[tuple[str, str]], lines: int, with_word: dict[str, int], least: float):
        self.names, self.least = [name for name, _ in notices], least
        counts = [Counter(_words(text)) for _, text in notices]
        self.column = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        # The notices' own lines count too, so that common words weigh little also among few files.
        own = [words for _, text in notices for line in text.split("\n") if (words := set(_words(line)))]
        lines, with_word = lines + len(own), Counter(with_word) + Counter(w for words in own for w in words)
        self.other = float(np.log(1.0 + lines)) + 1.0
        self.idf = np.array([np.log((1.0 + lines) / (1.0 + with_word[w])) + 1.0 for w in self.column])
        self.sizes = np.array([count.total() for count in counts])
        self.notices = np.zeros((len(notices), len(self.column)))
        for row, count in zip(self.notices, counts):
            for w, n in count.items():
                row[self.column[w]] = n * self.idf[self.column[w]]
        self.notices /= np.maximum(1e-9, np.linalg.norm(self.notices, axis=1, keepdims=True))
        self.shares = np.ascontiguousarray((self.notices**2).T)

    def best(self, text: str, whole: bool) -> tuple[float, str | None]:
        """The highest cosine and its licence; ``whole`` also compares the text as a whole.

        A word of no notice weighs as much as the rarest.  Passages that cannot
        reach the least cosine, as their words show, are left out; the cosine is
        0 if none is left.
        """
        if tag := _TAG.search(text):
            return 1.0, tag[1]
        present = [i for w in set(_words(text)) if (i := self.column.get(w)) is not None]
        # A passage's cosine is at most the length of the notice's part that it has words of.
        possible = np.flatnonzero(self.shares[present].sum(axis=0) >= self.least**2 - 1e-9)
        if not len(possible):
            return 0.0, None
        lines = _Lines(self, text)
        found = (0.0, None)
        for group in (possible[self.sizes[possible] >= WHOLE_LICENSE], possible[self.sizes[possible] < WHOLE_LICENSE]):
            cosine, notice = lines.best(group, whole)
            if cosine > found[0]:
                found = cosine, self.names[notice]
            if found[0] >= self.least:
                break
        return found


class _Lines:
    """The lines of one text that have words, as numbered words in one row.

    Arrays hold a few numbers for each word of the text, at any time for one
    notice only.
    """

    def __init__(self, matcher: Matcher, text: str):
        self.matcher, self.known = matcher, len(matcher.column)
        numbers = defaultdict(count(self.known).__next__, matcher.column)
        ids, starts = array("i"), array("q", [0])
        for line in re.finditer("[^\n]+", text):
            ids.extend(map(numbers.__getitem__, _words(line[0])))
            if len(ids) > starts[-1]:
                starts.append(len(ids))
        self.ids, self.starts = np.array(ids, np.int32), np.array(starts, np.int64)
        self.weights = np.append(matcher.idf, np.full(len(numbers) - self.known, matcher.other))
        self.squares = self._sums(self.weights**2)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Running totals of the words' values; words beyond the last value have that value."""
        sums = np.zeros(len(self.ids) + 1)
        np.cumsum(values[np.minimum(self.ids, len(values) - 1)], out=sums[1:])
        return sums

    def _runs(self, notice: int, whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of lines, as first words and ends, with the most that their cosine can be.

        Runs are single lines, and from each line on those just shorter and just
        longer than the notice.
        """
        dots = self._sums(np.append(self.matcher.notices[notice] * self.matcher.idf, 0.0))
        last = len(self.starts) - 1
        for at in range(0, last, LINES_AT_ONCE):
            first = np.arange(at, min(at + LINES_AT_ONCE, last))
            longer = np.minimum(np.searchsorted(self.starts, self.starts[first] + self.matcher.sizes[notice]), last)
            ends = first + 1, longer, np.maximum(longer - 1, first + 1)
            a, b = np.tile(self.starts[first], 3), self.starts[np.concatenate(ends)]
            # Repeated words only make a run's vector longer than this.
            yield (dots[b] - dots[a]) / np.sqrt(self.squares[b] - self.squares[a]), a, b
        if whole:
            yield dots[-1:] / np.sqrt(self.squares[-1:]), self.starts[:1], self.starts[-1:]

    def _cosine(self, notice: int, a: int, b: int) -> float:
        x = np.bincount(self.ids[a:b], minlength=self.known)
        x = x * self.weights[: len(x)]
        return min(1.0, float(self.matcher.notices[notice] @ x[: self.known] / np.sqrt(x @ x)))

    def best(self, notices: np.ndarray, whole: bool) -> tuple[float, int]:
        """The highest cosine of a run of lines with one of the notices, and that notice."""
        best = (0.0, -1)
        if len(self.starts) < 2:
            return best
        least = self.matcher.least - 1e-9
        most = {notice: max(bound.max() for bound, _, _ in self._runs(notice, whole)) for notice in notices.tolist()}
        for notice in sorted(most, key=most.get, reverse=True):
            if most[notice] < max(least, best[0]):
                break
            for bound, a, b in self._runs(notice, whole):
                likely = np.flatnonzero(bound >= least)
                for i in likely[np.argsort(-bound[likely], kind="stable")]:
                    if bound[i] <= best[0]:
                        break
                    cosine = self._cosine(notice, a[i], b[i])
                    if cosine > best[0]:
                        best = cosine, notice
        return best


def _line_counts(notices: list[tuple[str, str]]):
    """Counts, per word of the notices, the lines that have it; under "" all lines."""
    known = frozenset(w for _, text in notices for w in _words(text))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                lines = (text or "").split("\n")
                found[""] += len(lines)
                for line in lines:
                    found.update(known.intersection(_words(line)))
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return counted


def scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` and ``text``; other columns are kept, unless called
    like those added: ``own_license`` and ``cosine`` of the file's own licence
    tag (as it stands, with cosine 1) or best passage, null and a lower cosine
    if no passage reaches ``least``;
    ``license``, its own or inherited one; ``license_dir``, the directory that
    it was inherited from.  Null texts count as empty.  Files without a path
    inherit nothing.  If a directory has several licence files that state
    different licences, the one with the first name decides.
    """
    spark = files.sparkSession
    bounded_batches(spark)
    counts = files.select("text").mapInArrow(_line_counts(notices), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with_word = {r["word"]: r["n"] for r in counts.collect()}  # words of the notices only
    matcher = Matcher(notices, with_word.get("", 0), with_word, least)

    @F.pandas_udf("license string, cosine double")
    def own(texts: pd.Series, whole: pd.Series) -> pd.DataFrame:
        rows = []
        for text, is_license in zip(texts, whole):
            cosine, name = matcher.best(text if isinstance(text, str) else "", bool(is_license))
            rows.append((name if cosine >= least else None, cosine))
        return pd.DataFrame(rows, columns=["license", "cosine"])

    added = ("own_license", "cosine", "license", "license_dir")
    rest = [c for c in files.columns if c not in (*added, "text")]
    name = F.substring_index("path", "/", -1)
    found = files.select(
        *rest,
        F.when(F.contains("path", F.lit("/")), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "").alias("_dir"),
        name.alias("_name"),
        F.coalesce(name.rlike(LICENSE_FILES), F.lit(False)).alias("_is_license"),
        own("text", F.coalesce(name.rlike(LICENSE_FILES), F.lit(False))).alias("_own"),
    )
    found = stored(found.select("*", F.col("_own.license").alias("own_license"), F.col("_own.cosine").alias("cosine")).drop("_own"), "licenses")

    stated = found.filter("_is_license AND own_license IS NOT NULL").groupBy("_dir").agg(F.min_by("own_license", F.struct("_name", "own_license")).alias("_inherited"))
    # Directories, not files, look upwards: a/b/c asks for a/b/c, a/b, a and the top.
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    dirs = found.filter("_dir IS NOT NULL").select("_dir").distinct()
    asked = dirs.select("_dir", F.explode(F.array_distinct(above)).alias("license_dir"))
    nearest = (
        asked.join(stated.withColumnRenamed("_dir", "license_dir"), "license_dir")
        .groupBy("_dir")
        .agg(F.max_by(F.struct("license_dir", "_inherited"), F.length("license_dir")).alias("_near"))
    )
    none = F.col("own_license").isNull()
    return found.join(nearest, "_dir", "left").select(
        *rest,
        "own_license",
        "cosine",
        F.coalesce("own_license", "_near._inherited").alias("license"),
        F.when(none, F.col("_near.license_dir")).alias("license_dir"),
    )
