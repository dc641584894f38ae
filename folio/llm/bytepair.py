"""Byte-level BPE ids of texts, computed once for each distinct word of the corpus, and the way back.

Texts are cut into words by the usual pattern of such vocabularies. A block of texts keeps the order of its
words as small numbers, and only its distinct words travel: Spark finds the distinct words of all blocks,
each is encoded once, and a join brings the ids back to the blocks, which put them in order.

Merging never crosses a word, so the ids are those that the tokenizer library gives for the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from folio.llm.text import Words, chunks, ragged, raw, store

#: Contractions; letters, numbers or other characters, each with a space before them; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = range(4)
#: Texts whose distinct words travel together.
BLOCK_BYTES = 16 << 20
#: Ids that are decoded at a time.
DECODED = 1 << 18
#: Texts of a block with the places of their words, and its words by buckets.
PIECES = pa.schema(
    [
        ("block", pa.int64()), ("bucket", pa.int32()), ("size", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())), ("packed", pa.binary()), ("letters", pa.binary()),
    ]
)
#: The ids of the words of one bucket and block.
ENCODED = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int32()), ("size", pa.int32()), ("packed", pa.binary()), ("total", pa.int32()), ("ids", pa.binary())]
)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ids of all tokens from a ``.tiktoken`` file; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _in_words_of(lead: str, characters: list[str]) -> np.ndarray:
    """Whether the tokenizer puts each character into one word with ``lead``, seen by a merge of ``lead`` and a byte."""
    merges = {bytes([i]): i for i in range(256)} | {lead.encode() + bytes([i]): 256 + i for i in range(128, 256)}
    ids = np.array(encoding(merges).encode_ordinary("".join(f"\n{lead}{c}" for c in characters) + "\n"))
    return np.diff(np.flatnonzero(ids == 10)) == [1 + len(c.encode()) for c in characters]


@functools.cache
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point.

    Python may know an older Unicode version than the tokenizer, which is therefore asked about the code
    points that have no meaning in Python's. There are no letters beyond the first four planes.
    """
    known = {"L": LETTER, "N": NUMBER}
    categories = [unicodedata.category(chr(code)) for code in range(0x110000)]
    kinds = np.array([known.get(category[0], OTHER) for category in categories], np.uint8)
    kinds[[*range(9, 14), 32, *(code for code in range(128, 0x3001) if chr(code).isspace())]] = SPACE
    new = [code for code in range(0x40000) if categories[code] == "Cn"]
    for lead, kind in (("a", LETTER), ("1", NUMBER)):
        kinds[np.array(new)[_in_words_of(lead, list(map(chr, new)))]] = kind
    return kinds


def code_points(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that begin at ``first``."""
    codes = data[first].astype(np.int32)
    wide = np.flatnonzero(codes >= 0xC0)
    if len(wide):
        lead, at = codes[wide], first[wide]
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        value = lead & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            value[more] = value[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
        codes[wide] = np.minimum(value, 0x10FFFF)
    return codes


def cut_words(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order as a binary array, and the number of words of each text."""
    data, offsets = raw(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    codes = code_points(data, first)
    kind = kinds[codes]
    fresh = np.zeros(len(first) + 1, bool)
    fresh[np.searchsorted(first, offsets)] = True
    fresh = fresh[:-1]
    run = fresh.copy()
    run[1:] |= kind[1:] != kind[:-1]
    begins = run.copy()
    # the last of several white space characters stands alone, or leads the next word if it is a space
    after = np.flatnonzero(run & ~fresh & (np.concatenate(([OTHER], kind[:-1])) == SPACE))
    begins[after - 1] = True
    begins[after[codes[after - 1] == 32]] = False
    # an apostrophe that begins a word takes the ending of a contraction with it
    padded = np.concatenate((codes, np.zeros(3, np.int32)))
    runs_on = np.concatenate((~run, np.zeros(3, bool)))
    quote = np.flatnonzero(begins[:-1] & (codes[:-1] == ord("'")) & run[1:] & ~fresh[1:])
    one, two = padded[quote + 1], padded[quote + 2]
    size = np.isin(one, [*map(ord, "stmd")]).astype(np.int64)
    for ending in ("re", "ve", "ll"):
        size[(one == ord(ending[0])) & (two == ord(ending[1])) & runs_on[quote + 2]] = 2
    quote, size = quote[size > 0], size[size > 0]
    begins[quote + 1] = False
    ends = quote + 1 + size
    begins[ends[ends < len(begins)]] = True

    starts = first[begins]
    bounds = np.append(starts, len(data)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(starts, offsets))


def compressed(data: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^32 in little space: the lowest byte of all, then the next ones, compressed."""
    return compressed(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T))


def expand(squeezed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(squeezed, 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel().astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], kinds: np.ndarray) -> Iterator[tuple[list[tuple[pa.RecordBatch, np.ndarray]], list[pa.Array]]]:
    """Rows with the number of words of their texts, and these words, for every ``BLOCK_BYTES`` of text or more."""
    held, words, size = [], [], 0
    for batch in chunks(batches):
        found, counts = cut_words(batch["text"], kinds)
        held.append((batch, counts))
        words.append(found.dictionary_encode())
        size += int(raw(batch["text"])[1][-1])
        if size >= BLOCK_BYTES:
            yield held, pa.chunked_array(words).unify_dictionaries().chunks
            held, words, size = [], [], 0
    if held:
        yield held, pa.chunked_array(words).unify_dictionaries().chunks


def encode_words(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` for each row of ``docs`` (``doc_id, text``).

    A null text has null ids and an empty one none. Repeated rows and null ids of documents are kept.

    Every distinct word of a block travels once, in the bucket of its hash, and all blocks meet there. Words and
    places are packed, because as Spark rows of their own they would take several times the space of the texts.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast((ranks or load_ranks(), character_kinds()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (held, words) in enumerate(blocks(batches, sent.value[1])):
            distinct = words[0].dictionary
            times = sum(np.bincount(np.asarray(part.indices), minlength=len(distinct)) for part in words)
            letters, bounds = raw(distinct)
            lengths = np.diff(bounds)
            bucket = (Words(letters, bounds[:-1], bounds[1:], bounds).hashes() % np.uint64(buckets)).astype(np.int64)
            # the most frequent words of every bucket come first, which keeps most places small; others ascend
            alphabetical = np.empty(len(distinct), np.int64)
            alphabetical[np.asarray(pc.array_sort_indices(distinct))] = np.arange(len(distinct))
            order = np.lexsort((alphabetical, -times, bucket))
            sizes = np.bincount(bucket, minlength=buckets)
            ends = np.cumsum(sizes)
            place = np.empty(len(distinct), np.int64)
            place[order] = (np.arange(len(order)) - np.repeat(ends - sizes, sizes)) * buckets + bucket[order]
            rows = []
            for (batch, counts), part in zip(held, words, strict=True):
                own = np.where(np.asarray(batch["text"].is_null()), -1, counts).tolist()
                rows.append({"doc_ids": batch["doc_id"].to_pylist(), "counts": own, "packed": squeeze(place[np.asarray(part.indices)])})
            for k in np.flatnonzero(sizes):
                own = order[ends[k] - sizes[k] : ends[k]]
                text = letters[ragged(bounds[own], lengths[own])]
                rows.append({"bucket": int(k), "size": len(own), "packed": squeeze(lengths[own]), "letters": compressed(text)})
            yield pa.RecordBatch.from_pylist([{"block": task + number, **row} for row in rows], PIECES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = encoding(sent.value[0]), {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            lengths = expand(row["packed"], row["size"])
            ends = np.cumsum(lengths)
            letters = pa.decompress(row["letters"], int(ends[-1]), "zstd", asbytes=True)
            found = []
            for low, high in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
                word = letters[low:high]
                if word not in known:
                    known[word] = tokenizer.encode_ordinary(word.decode("utf-8", "replace"))
                found.append(known[word])
            numbers, ids = np.array([*map(len, found)]), np.array([*itertools.chain.from_iterable(found)])
            own = {"block": row["block"], "bucket": row["bucket"], "size": row["size"], "packed": squeeze(numbers), "total": len(ids), "ids": squeeze(ids)}
            yield pa.RecordBatch.from_pylist([own], ENCODED)

    def order(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket").to_pylist()
        start = np.zeros(buckets, np.int64)
        start[[row["bucket"] for row in words]] = np.cumsum([0, *(row["size"] for row in words)])[:-1]
        numbers = np.concatenate([np.zeros(0, np.int64), *(expand(row["packed"], row["size"]) for row in words)])
        ids = np.concatenate([np.zeros(0, np.int64), *(expand(row["ids"], row["total"]) for row in words)]).astype(np.int32)
        first, found = np.cumsum(numbers) - numbers, []
        for row in texts.to_pylist():
            counts = np.array(row["counts"])
            place = expand(row["packed"], int(counts.clip(0).sum()))
            own = start[place % buckets] + place // buckets
            ends = np.cumsum(np.append(0, numbers[own]))[np.cumsum(np.append(0, counts.clip(0)))].astype(np.int32)
            flat = pa.array(ids[ragged(first[own], numbers[own])])
            lists = pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array(counts < 0))
            found.append(pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "ids"]))
        return pa.Table.from_batches(found, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = "block long, bucket int, size int, doc_ids array<long>, counts array<int>, packed binary, letters binary"
    pieces = store(texts.mapInArrow(cut, pieces))
    words = pieces.where("bucket is not null").select("block", "bucket", "size", "packed", "letters").repartition(buckets, "bucket")
    words = words.mapInArrow(encode, "block long, bucket int, size int, packed binary, total int, ids binary")
    texts = pieces.where("bucket is null").select(F.col("block").alias("own"), "doc_ids", "counts", "packed")
    return texts.groupBy("own").cogroup(words.groupBy("block")).applyInArrow(order, "doc_id long, ids array<int>")


def _spelled(spell: Callable[[pa.Array], pa.Array], ids: Column, digest: bool) -> Column:
    """The bytes that ``spell`` makes of the ids, or only their SHA-256 in hex, which spares sending them to Spark."""
    if not digest:
        return arrow_udf(spell, "binary")(ids)

    def digests(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in spell(lists)], pa.string())

    return arrow_udf(digests, "string")(ids)


def id_bytes(ids: Column, digest: bool = False) -> Column:
    """Ids as little-endian 32-bit numbers, one after the other, or the SHA-256 of these bytes."""

    def spell(lists: pa.Array) -> pa.Array:
        flat = np.asarray(lists.flatten()).astype("<i4")
        bounds = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)) * 4))).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(flat)])

    return _spelled(spell, ids, digest)


def decoded_bytes(spark: SparkSession, ids: Column, ranks: dict[bytes, int] | None = None, digest: bool = False) -> Column:
    """The UTF-8 text that ids stand for, or its SHA-256: a join with the table of token bytes, which is as large as
    the vocabulary and is therefore sent to every task. Null ids give no bytes."""
    tokens = sorted((rank, token) for token, rank in (ranks or load_ranks()).items())
    letters = [b""] * (tokens[-1][0] + 1)
    for rank, token in tokens:
        letters[rank] = token
    sent = spark.sparkContext.broadcast((np.frombuffer(b"".join(letters), np.uint8), np.cumsum([0, *map(len, letters)])))

    def spell(lists: pa.Array) -> pa.Array:
        # some rows at a time: the places of all letters take many times the space of the text
        ends = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))
        cuts = np.flatnonzero(np.diff(ends // DECODED, prepend=-1))
        return pa.concat_arrays([pa.array([], pa.binary()), *(letters_of(lists[a:b]) for a, b in zip(cuts, [*cuts[1:], len(lists)], strict=True))])

    def letters_of(lists: pa.Array) -> pa.Array:
        data, bounds = sent.value
        flat = np.asarray(lists.flatten())
        sizes = bounds[flat + 1] - bounds[flat]
        own = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))))
        ends = np.concatenate(([0], np.cumsum(sizes)))[own].astype(np.int32)
        text = data[ragged(bounds[flat], sizes)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(text)])

    return _spelled(spell, ids, digest)
