"""Removes passages that occur more than once in a corpus.

A window is a run of consecutive words. Each window is led by its minimiser, the smallest hash among its
runs of a few words, so equal windows share one, and consecutive windows of a text mostly do too.
They travel together, as one packed string, to the bucket of their minimiser, where sorting counts equal
windows exactly.

Most minimisers of a corpus occur once, and then so do their windows: they are counted first, as plain
numbers, and only the text around repeated ones travels. A minimiser with very many places is dealt out
over several buckets, which then settle by a digest of each window what they could not see alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.text import SPACED, Words, chunks, ragged, raw, rolling, signed, store, words_of

#: Words of the runs from which minimisers are chosen.
RUN = 8
#: Packed strings in one bucket, and those of one minimiser that stay together.
BUCKET = 16_384
TOGETHER = 4_096
KEY = ["id", "digest"]


def keyed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``keep`` with two numbers that name a row by its id and text."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    return rows.select(
        F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(F.isnull("doc_id"), "text").alias("digest"), "doc_id", "text", *keep
    )


def leftmost_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of every ``span`` consecutive values, of equal ones the first."""
    place, size = np.arange(len(values)), 1
    while size < span:
        hop = min(size, span - size)
        left, right = place[: max(0, len(place) - hop)], place[hop:]
        place, size = np.where(values[right] < values[left], right, left), size + hop
    return place


def super_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: its hash, the text, the first window's place there and their number."""
    run = min(RUN, width)
    grams = rolling(words.hashes(), run)
    place = leftmost_minimum(grams, width - run + 1)
    text = words.text_of()[: len(place)]
    whole = np.flatnonzero(words.bounds[1:][text] >= np.arange(len(place)) + width)
    place, text = place[whole], text[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return grams[place[first]], text[first], whole[first] - words.bounds[text[first]], np.diff(np.append(first, len(whole)))


def packed(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Runs of words as strings, with one space between words."""
    lengths = words.stops - words.starts + 1
    data = words.data[np.minimum(ragged(words.starts, lengths), len(words.data) - 1)]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    data[ends[1:] - 1] = 0x20
    spans = ends[starts + sizes] - ends[starts] - 1
    offsets = np.concatenate(([0], np.cumsum(spans))).astype(np.int32)
    letters = data[ragged(ends[starts], spans)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie between any start and its end."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def window_ranks(words: Words, width: int) -> np.ndarray:
    """A number for every run of ``width`` words that is equal for equal runs and no others.

    Numbers of runs of 1, 2, 4, ... words are found by sorting pairs of the numbers before.
    """
    lengths = words.stops - words.starts
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    letters = words.data[ragged(words.starts, lengths)]
    each = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    ranks, size = np.asarray(each.dictionary_encode().indices).astype(np.int64), 1
    while size < width:
        hop = min(size, width - size)
        pairs = ranks[: max(0, len(ranks) - hop)] << 32 | ranks[hop:]
        ranks, size = np.unique(pairs, return_inverse=True)[1], size + hop
    return ranks


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Stretches of windows that occur more than once: ``id, digest``, the first word and the end, from 0."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            minimiser, text, start, windows = super_windows(words_of(batch["text"], SPACED), width)
            key = batch.select(KEY).take(pa.array(text))
            columns = [*key.columns, pa.array(signed(minimiser)), pa.array(start, pa.int32()), pa.array(windows, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "minimiser", "start", "windows"])

    places = store(docs.select(*KEY, "text").mapInArrow(lead, "id long, digest long, minimiser long, start int, windows int"))
    # stored, so that the join below has a shuffle of its own, which Spark can split at frequent minimisers
    often = store(places.groupBy("minimiser").agg(F.count("*").alias("places")).where("places > 1"))
    parts = F.ceil(F.col("places") / TOGETHER)
    marked = store(
        places.join(often, "minimiser").select(
            *KEY, "start", "windows", (parts > 1).alias("shared"),
            F.xxhash64("minimiser", F.pmod(F.xxhash64(*KEY, "start"), parts)).alias("bucket"),
        )
    )
    buckets = max(1, marked.count() // BUCKET)
    taken = F.struct("start", "windows", "shared", F.pmod("bucket", F.lit(buckets)).cast("int").alias("bucket"))
    taken = marked.groupBy(*KEY).agg(F.collect_set(taken).alias("taken"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, lists = words_of(batch["text"], SPACED), batch["taken"]
            text = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
            start, windows, shared, bucket = lists.flatten().flatten()
            strings = packed(words, np.asarray(start) + words.bounds[text], np.asarray(windows) + width - 1)
            key = batch.select(KEY).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*key.columns, bucket, start, shared, strings], [*KEY, "bucket", "start", "shared", "words"])

    def count(bucket: pa.Table) -> pa.Table:
        words = words_of(bucket["words"].combine_chunks(), SPACED)
        ranks, string = window_ranks(words, width), words.text_of()
        at = np.flatnonzero(words.bounds[1:][string[: len(ranks)]] >= np.arange(len(ranks)) + width)
        _, first, group, copies = np.unique(ranks[at], return_index=True, return_inverse=True, return_counts=True)
        string, more = string[at], copies[group] > 1
        start = np.asarray(bucket["start"])[string] + at - words.bounds[string]
        follows = np.zeros(len(at) + 1, bool)
        follows[1:-1] = more[1:] & more[:-1] & (string[1:] == string[:-1])
        begin, last = np.flatnonzero(more & ~follows[:-1]), np.flatnonzero(more & ~follows[1:])
        shared = np.asarray(bucket["shared"])[string]
        known = np.zeros(len(at), bool)
        known[first] = True
        lone = np.flatnonzero(shared & (~more | known))
        texts = packed(words, at[lone], np.full(len(lone), width)).to_pylist()
        row = np.concatenate((string[begin], string[lone]))
        columns = {
            **{name: bucket[name].take(pa.array(row)) for name in KEY},
            "first": pa.array(np.concatenate((start[begin], start[lone])), pa.int32()),
            "end": pa.array(np.concatenate((start[last] + width, start[lone] + width)), pa.int32()),
            "window": pa.array([None] * len(begin) + [hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary()),
            "settled": pa.array(np.concatenate((np.ones(len(begin), bool), more[lone]))),
        }
        return pa.table(columns)

    strings = docs.join(taken, KEY).select(*KEY, "text", "taken").mapInArrow(
        cut, "id long, digest long, bucket int, start int, shared boolean, words binary"
    )
    found = store(
        strings.groupBy("bucket").applyInArrow(
            count, "id long, digest long, first int, end int, window binary, settled boolean"
        )
    )
    stretches = found.where("window is null").select(*KEY, "first", "end")
    lone = found.where("window is not null")
    again = lone.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return stretches.union(lone.where("not settled").join(again, "window").select(*KEY, "first", "end"))


def remove_repeated_passages(docs: DataFrame, width: int = 35, keep: Sequence[str] = ()) -> DataFrame:
    """Takes every word out of ``docs`` (``doc_id, text``) that stands in a repeated run of ``width`` words.

    A run is repeated if the same words also start anywhere else, in the same text or another; all of its
    places are cleared. Returns ``doc_id``, ``text`` (the rest of the text as it was), ``n_words`` and
    ``n_removed`` for each row. Null texts stay null; a row that occurs twice is a copy of itself, so
    both lose their repeated words; null ids are kept. The columns named in ``keep`` follow unchanged.
    """
    # packed, so that no name clashes with the columns used here
    packed_too = ["kept"] if keep else []
    rows = keyed(docs.withColumn("kept", F.struct(*keep)) if keep else docs, packed_too)
    stretches = repeated_windows(rows, width).groupBy(*KEY).agg(F.collect_set(F.struct("first", "end")).alias("stretches"))

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, lists = words_of(batch["text"], SPACED), batch["stretches"]
            data, bounds = raw(batch["text"])
            text = words.text_of()
            numbers = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
            first, end = (np.asarray(x) for x in lists.flatten().flatten())
            begin = words.bounds[np.repeat(np.arange(len(lists)), numbers)]
            gone = np.flatnonzero(covered(begin + first, begin + end, len(text)))
            until = np.minimum(np.append(words.starts, len(data))[gone + 1], bounds[text[gone] + 1])
            stays = ~covered(words.starts[gone], until, len(data))
            offsets = np.concatenate(([0], np.cumsum(stays)))[bounds].astype(np.int32)
            left = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data[stays]))
            left = pc.if_else(batch["text"].is_null(), pa.scalar(None, pa.string()), left)
            removed = np.bincount(text[gone], minlength=batch.num_rows)
            columns = [batch["doc_id"], left, pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64())]
            columns += [batch[name] for name in packed_too]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed", *packed_too])

    joined = rows.join(stretches, KEY, "left").select("doc_id", "text", "stretches", *packed_too)
    schema = T.StructType.fromDDL("doc_id long, text string, n_words long, n_removed long")
    cleared = joined.mapInArrow(clear, T.StructType([*schema, *(rows.schema[name] for name in packed_too)]))
    return cleared.select("doc_id", "text", "n_words", "n_removed", *(F.col("kept")[name].alias(name) for name in keep))
