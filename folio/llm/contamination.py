"""Finds passages of benchmark items in training documents with a positional inverted index.

The documents are cut into segments, each with the posting lists of its terms: for every term, the
positions at which it stands. A phrase is looked up from its rarest term on: that term's list,
shifted by the term's place in the phrase, gives the possible starts, and the lists of the other
terms, in order of rising frequency, strike out starts until only real occurrences are left.

The index is stored, so it serves any number of phrase blocks. Phrases travel to the segments in
blocks of bounded size; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import ALPHANUMERIC_LOWER, chunks, list_array, ragged, signed, store, words_of

#: Free positions between two documents of a segment, so that no phrase can reach from one into another.
GAP = 1 << 10
#: Phrases that travel to every segment at once (of ten terms: about 20 MB).
BLOCK = 250_000

INDEX = "segment long, doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary"
FOUND = "segment long, place int, doc_id long, n_words long, hits array<int>, item_ids array<long>"


@dataclass
class Phrases:
    """Distinct phrases. Row p of ``terms`` has the terms of phrase p from the rarest to the most
    frequent and ``shifts`` their places in it; unused columns are beyond ``lengths[p]``. The items
    that hold phrase p are ``items[bounds[p]:bounds[p + 1]]``."""

    terms: np.ndarray
    shifts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def windows_of(items: DataFrame, width: int) -> DataFrame:
    """Each run of ``width`` words of each item, or all words of a shorter one: ``item_id, words``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = words_of(batch["text"], ALPHANUMERIC_LOWER)
            counts = words.counts()
            many = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
            sizes = np.repeat(np.minimum(counts, width), many)
            starts = ragged(words.bounds[:-1], many)
            found = list_array(signed(words.hashes())[ragged(starts, sizes)], sizes, pa.int64())
            ids = batch["item_id"].take(pa.array(np.repeat(np.arange(len(many)), many)))
            yield pa.RecordBatch.from_arrays([ids, found], ["item_id", "words"])

    kept = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    return kept.mapInArrow(cut, "item_id long, words array<long>").distinct()


def build_index(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """The positional index of ``docs`` (``doc_id, text``), one row for each segment of about 4 MB.

    ``terms`` (sorted term hashes) limits the posting lists to terms that can be asked for.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in chunks(batches):
            words = words_of(batch["text"], ALPHANUMERIC_LOWER)
            hashes = words.hashes()
            positions = (np.arange(len(hashes)) + (words.text_of() + 1) * GAP).astype(np.int32)
            if terms is not None:
                at = np.searchsorted(terms, hashes)
                known = terms[np.minimum(at, len(terms) - 1)] == hashes if len(terms) else np.zeros(len(at), bool)
                hashes, positions = hashes[known], positions[known]
            order = np.argsort(hashes, kind="stable")
            own, counts = np.unique(hashes[order], return_counts=True)
            columns = [
                pa.array([segment], pa.int64()),
                list_array(batch["doc_id"], [batch.num_rows], pa.int64()),
                list_array(words.counts(), [batch.num_rows], pa.int64()),
                *(pa.array([x.tobytes()], pa.binary()) for x in (own, counts.astype(np.int32), positions[order])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "n_words", "terms", "counts", "positions"])
            segment += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX)


def term_counts(index: DataFrame) -> DataFrame:
    """How often each term of the index stands in the documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                columns = [np.frombuffer(terms, np.int64), np.frombuffer(counts, np.int32).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["term", "n"])

    return index.select("terms", "counts").mapInArrow(read, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def phrase_block(windows: pa.Table, counts: pa.Table) -> Phrases:
    """Phrases with their terms in order of rising frequency; those with a term that no document has are left out."""
    lists = windows["words"].combine_chunks()
    lengths = np.diff(np.asarray(lists.offsets))
    width = int(lengths.max(initial=1))
    table = np.zeros((len(lengths), width), np.int64)
    inside = np.arange(width) < lengths[:, None]
    table[inside] = np.asarray(lists.flatten())
    order = np.lexsort((*table.T, lengths))
    table, lengths, items = table[order], lengths[order], np.asarray(windows["item_id"])[order]
    new = np.ones(len(order), bool)
    new[1:] = (table[1:] != table[:-1]).any(1) | (lengths[1:] != lengths[:-1])
    bounds = np.append(np.flatnonzero(new), len(order))
    table, lengths = table[new], lengths[new]

    terms, n = np.asarray(counts["term"]), np.asarray(counts["n"])
    by_term = np.argsort(terms)
    at = np.minimum(np.searchsorted(terms, table, sorter=by_term), max(0, len(terms) - 1))
    often = np.full(table.shape, np.iinfo(np.int64).max)
    if len(terms):
        often = np.where(terms[by_term][at] == table, n[by_term][at], 0)
    often[np.arange(width) >= lengths[:, None]] = np.iinfo(np.int64).max
    shifts = np.argsort(often, 1, kind="stable")
    terms_by_rarity = np.take_along_axis(table, shifts, 1).view(np.uint64)
    found = often.min(1) > 0
    many = np.diff(bounds)[found]
    return Phrases(
        terms_by_rarity[found], shifts[found], lengths[found],
        items[ragged(bounds[:-1][found], many)], np.concatenate(([0], np.cumsum(many))),
    )


def occurrences(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int = 0) -> tuple[np.ndarray, ...]:
    """Where phrases occur in one segment: phrase number, first and last position of each occurrence.

    With ``slop``, each further term may stand up to that many positions from its place after the rarest one.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.lengths):
        return none, none, none
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    used = np.arange(at.shape[1]) < phrases.lengths[:, None]
    phrase = np.flatnonzero(((terms[at] == phrases.terms) | ~used).all(1))
    lists = np.cumsum(counts) - counts
    keys = np.repeat(np.arange(len(terms)) << 32, counts) | positions
    rarest = at[phrase, 0]
    start = positions[ragged(lists[rarest], counts[rarest])].astype(np.int64)
    phrase = np.repeat(phrase, counts[rarest])
    start -= phrases.shifts[phrase, 0]
    low, high = start + phrases.shifts[phrase, 0], start + phrases.shifts[phrase, 0]
    for k in range(1, at.shape[1]):
        more = phrases.lengths[phrase] > k
        want = (at[phrase, k] << 32) + start + phrases.shifts[phrase, k]
        hit = keys[np.minimum(np.searchsorted(keys, want - slop), len(keys) - 1)]
        keep = ~more | (hit >= want - slop) & (hit <= want + slop)
        place = np.where(more, hit & 0xFFFFFFFF, low)
        low, high = np.minimum(low, place)[keep], np.maximum(high, place)[keep]
        phrase, start = phrase[keep], start[keep]
    return phrase, low, high


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """One row for each document: the places of words inside phrase occurrences and the items they come from."""
    sent = index.sparkSession.sparkContext.broadcast(tuple(vars(phrases).values()))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Phrases(*sent.value)
        for batch in batches:
            for row in range(batch.num_rows):
                terms, counts, positions = (
                    np.frombuffer(batch[name][row].as_py(), kind)
                    for name, kind in (("terms", np.uint64), ("counts", np.int32), ("positions", np.int32))
                )
                doc_ids, n_words = (batch[name][row].values for name in ("doc_ids", "n_words"))
                total, size = len(doc_ids), np.asarray(n_words)
                first = np.cumsum(size) - size + (np.arange(total) + 1) * GAP
                phrase, low, high = occurrences(block, terms, counts, positions, slop)
                doc = np.searchsorted(first, low, "right") - 1
                change = np.zeros(int(size.sum()) + (total + 2) * GAP, np.int32)
                np.add.at(change, low, 1)
                np.add.at(change, high + 1, -1)
                hit = np.flatnonzero(np.cumsum(change))
                hit_doc = np.searchsorted(first, hit, "right") - 1
                pairs = np.unique(doc * len(block.lengths) + phrase) if len(doc) else np.zeros(0, np.int64)
                pair_doc, pair_phrase = np.divmod(pairs, max(1, len(block.lengths)))
                many = np.diff(block.bounds)[pair_phrase]
                items = block.items[ragged(block.bounds[pair_phrase], many)]
                item_doc = np.repeat(pair_doc, many)
                order = np.lexsort((items, item_doc))
                items, item_doc = items[order], item_doc[order]
                new = np.ones(len(items), bool)
                new[1:] = (items[1:] != items[:-1]) | (item_doc[1:] != item_doc[:-1])
                columns = [
                    pa.array(np.full(total, batch["segment"][row].as_py())),
                    pa.array(np.arange(total, dtype=np.int32)),
                    doc_ids,
                    n_words,
                    list_array((hit - first[hit_doc]).astype(np.int32), np.bincount(hit_doc, minlength=total), pa.int32()),
                    list_array(items[new], np.bincount(item_doc[new], minlength=total), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "place", "doc_id", "n_words", "hits", "item_ids"])

    return index.mapInArrow(look, FOUND)


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, block: int = BLOCK) -> DataFrame:
    """Marks the words of ``docs`` that stand in a passage of ``items``.

    A passage is a run of ``width`` consecutive words of an item, or the whole of a shorter one. With
    ``slop`` 0 only exact occurrences count; a larger one also finds passages whose words have moved
    apart or changed places by that many words.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (places of the words
    inside occurrences, from 0) and ``item_ids`` (ascending). Null and empty texts have no words;
    repeated rows and null ids are kept as they are; items without an id or text are ignored.
    """
    if not 0 < width + slop < GAP:
        raise ValueError(f"width and slop may come to at most {GAP - 1} words")
    windows = store(windows_of(items, width))
    parts = -(-windows.count() // block)
    if parts <= 1:
        blocks = [windows.toArrow()]
        terms = np.unique(np.asarray(blocks[0]["words"].combine_chunks().flatten()).view(np.uint64))
        index = store(build_index(docs, terms))
    else:
        part = F.pmod(F.xxhash64("words"), F.lit(parts))
        blocks = (windows.where(part == k).toArrow() for k in range(parts))
        index = store(build_index(docs))
    counts, found = term_counts(index), None
    if parts > 1:
        counts = store(counts)
    for rows in blocks:
        asked = windows if parts <= 1 else index.sparkSession.createDataFrame(rows)
        own = asked.select(F.explode("words").alias("term")).distinct()
        result = search(index, phrase_block(rows, counts.join(own, "term").toArrow()), slop)
        found = result if found is None else found.union(result)
    if parts > 1:
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
    return found.select("doc_id", "n_words", "hits", "item_ids")
