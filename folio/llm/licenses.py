"""Finds license notices in documents.

Hashes of word triples, thinned out by winnowing, look up candidate templates in an inverted index. Short templates
are looked up by so many of their words, at every place, that no notice with enough of the template lacks them all.
Around each candidate a banded alignment counts the template's words that follow each other in the text,
which tolerates changed, missing and inserted words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import ALPHANUMERIC_LOWER, chunks, ragged, rolling, words_of

#: Public license notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": (
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software '
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND'
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0-or-later": (
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MIT": "Released under the MIT License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GRAM = 3
WINDOW = 3
#: Templates of at most so many words are looked up by single words.
SHORT = 24
BAND = 8
ONE = 1 << 32
#: Places that are aligned at once.
TOGETHER = 4096


def winnow(grams: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash of every ``window`` consecutive ones; of equal ones the last."""
    if len(grams) <= window:
        return np.array([len(grams) - 1 - grams[::-1].argmin()]) if len(grams) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))


def align(
    template: np.ndarray, words: np.ndarray, bounds: np.ndarray, places: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most words of ``template`` that follow each other around each of ``places``: number, first and last place.

    Word ``anchors[k]`` of the template stands at ``places[k]``, and the others up to ``BAND`` places from where they
    would stand in an exact copy, inside the same text. Of equally long matches the one with the fewest inserted words
    counts.
    """
    column = np.arange(2 * BAND + 1)
    text = np.searchsorted(bounds, places, "right")
    low, high = bounds[text - 1, None], bounds[text, None]
    begin, anchors = (places - anchors - BAND)[:, None], anchors[:, None]
    # A value is the number of matched words times ONE, plus the place of the first of them after ``begin``.
    table = np.zeros((len(places), len(column) + 1), np.int64)
    best, last = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    for i, word in enumerate(template):
        at = begin + i + column
        same = (at >= low) & (at < high) & (words[at.clip(0, len(words) - 1)] == word)
        same &= (anchors != i) | (column == BAND)
        before = table[:, :-1]
        hit = np.where(same & ((before > 0) | (anchors >= i)), np.where(before > 0, before, i + column) + ONE, 0)
        table[:, :-1] = np.maximum.accumulate(np.where(anchors == i, hit, np.maximum(hit, table[:, 1:])), 1)
        ends = np.where((hit > 0) & (anchors <= i), hit - i - column, 0)
        end = ends.argmax(1)
        value = ends[np.arange(len(ends)), end]
        last = np.where(value > best, begin[:, 0] + i + end, last)
        best = np.maximum(best, value)
    most = -(-best // ONE)
    return most, last - (most * ONE - best), last


def matched(template: np.ndarray, words: np.ndarray) -> tuple[int, ...]:
    """Places in ``words`` of the most words of ``template`` that follow each other there."""
    words, best = words.tolist(), [()] * (len(words) + 1)
    for word in template.tolist():
        row = [()]
        for place, other in enumerate(words):
            row.append(max(best[place] + (place,) if other == word else (), best[place + 1], row[-1], key=len))
        best = row
    return best[-1]


def best_notices(found: Iterable[tuple[int, int, int, int]], notices: list[np.ndarray], words: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Leaves out matches that owe half of their words or more to better ones.

    Templates contain each other, so one notice can match several. ``found`` has the first and last place, the number of
    matched words and the template of each match. Better ones have more matched words less the inserted ones, then a higher
    share of the template.
    """
    kept, taken = [], set()
    for first, last, most, i in sorted(set(found), key=lambda x: (x[1] - x[0] - 2 * x[2], -x[2] / len(notices[x[3]]), x)):
        free = [place not in taken for place in range(first, last + 1)]
        own = matched(notices[i], words[first : last + 1]) if any(free) and not all(free) else range(len(free))
        if 2 * sum(free[place] for place in own) > len(own):
            kept.append((first, last, most, i))
            taken.update(range(first, last + 1))
    return sorted(kept)


def telling_words(notices: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Template and place of the words that look up short templates.

    A notice may lack some words of its template. One word more than that is taken, those in the fewest templates first.
    """
    common = Counter(word for notice in notices for word in set(notice.tolist()))
    chosen = []
    for i, notice in enumerate(notices):
        if len(notice) <= SHORT:
            lacking = len(notice) - math.ceil(least * len(notice))
            chosen += [(i, place) for place in sorted(range(len(notice)), key=lambda x: common[int(notice[x])])[: lacking + 1]]
    return chosen


def lookup(keys: np.ndarray, entries: np.ndarray, asked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rows of template, place in it and place in the text, for each of the sorted ``keys`` that is equal to an asked hash."""
    low, high = (np.searchsorted(keys, asked, side) for side in ("left", "right"))
    return np.column_stack((entries[ragged(low, high - low)], np.repeat(places, high - low)))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Notices in ``docs`` (``doc_id, text``) that cover at least the share ``least`` of a template's words.

    Returns ``doc_id, license, coverage, first_word, last_word`` for every place where a notice stands,
    with words counted from 0. Where several templates match the same words, only the best counts. Null and empty texts have none, repeated rows repeat theirs, and null ids
    are kept.
    """
    named = sorted((templates or TEMPLATES).items())
    words = words_of(pa.array([text for _, text in named], pa.string()), ALPHANUMERIC_LOWER)
    hashes = words.hashes()
    notices = [hashes[low:high] for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    grams = [(gram, i, place) for i, x in enumerate(notices) if len(x) > SHORT for place, gram in enumerate(rolling(x, GRAM).tolist())]
    single = [(int(notices[i][place]), i, place) for i, place in telling_words(notices, least)]
    (gram_keys, gram_entries), (word_keys, word_entries) = (
        (np.array([x[0] for x in rows], np.uint64), np.array([x[1:] for x in rows], np.int64).reshape(-1, 2))
        for rows in (sorted(grams), sorted(single))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = words_of(batch["text"], ALPHANUMERIC_LOWER)
            hashes, text = words.hashes(), words.text_of()
            grams = rolling(hashes, GRAM)
            marks = winnow(grams)
            marks = marks[text[marks] == text[marks + GRAM - 1]] if len(marks) else marks
            known = np.flatnonzero(np.isin(hashes, word_keys))
            which, anchors, places = np.concatenate((
                lookup(gram_keys, gram_entries, grams[marks], marks), lookup(word_keys, word_entries, hashes[known], known)
            )).T
            found = []
            for i in np.unique(which).tolist():
                own = np.flatnonzero(which == i)
                for part in np.split(own, range(TOGETHER, len(own), TOGETHER)):
                    most, one, other = align(notices[i], hashes, words.bounds, places[part], anchors[part])
                    good = most >= least * len(notices[i])
                    found += [(*x, i) for x in np.column_stack((one, other, most))[good].tolist()]
            one, other, most, which = np.array(best_notices(found, notices, hashes), np.int64).reshape(-1, 4).T
            doc = text[one]
            name = [named[i][0] for i in which.tolist()]
            share = most / np.array([len(notices[i]) for i in which.tolist()], np.int64)
            one, other = one - words.bounds[doc], other - words.bounds[doc]
            columns = [
                batch["doc_id"].take(pa.array(doc, pa.int32())),
                pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(one, pa.int64()), pa.array(other, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, coverage double, first_word long, last_word long"
    )
