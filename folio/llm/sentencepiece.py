"""Encodes texts to SentencePiece ids and back, exactly.

Texts are handled as bytes. A space is the vocabulary's word mark, every byte has an id of its own to
fall back on, and decoding an encoded text returns it byte for byte, whatever it holds.

A text is first cut wherever no piece of the vocabulary could span the cut, which loses nothing, and
every distinct part of a batch is segmented once: parts of equal length advance together through one
dynamic programme, in which hashes of substrings are looked up among the sorted hashes of all pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import BASE, chunks, list_array, ragged, raw

#: The byte that stands for the word mark. It occurs in no UTF-8 text.
MARK = 0xFF
#: What a byte without a piece of its own costs, beyond the rarest piece.
BYTE_COST = 10.0
#: Rows of one dynamic programme; bounds its memory.
ROWS = 1 << 15
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)


@dataclass
class Vocabulary:
    """Pieces sorted by hash, with their ids and scores, and the bytes of every id.

    ``present`` tells for the first 20 bits of a hash whether any piece has them; ``joined`` tells for
    two bytes whether they stand side by side in any piece.
    """

    keys: np.ndarray
    present: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    joined: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    longest: int


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a SentencePiece model with byte pieces; by default the 32k model in ``TOKENIZER_DIR``.

    Models of merge rules score a piece by its rank alone. A rank r then counts as the
    log-probability of a Zipf distribution, -log(r * H), so that scores of pieces can be added up.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    own = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in own])
    if (scores <= 0).all() and (scores == np.round(scores)).all():
        ranks = np.empty(len(own))
        ranks[np.argsort(own, kind="stable")] = np.arange(1, len(own) + 1)
        scores = -np.log(ranks * (1 / np.arange(1, len(own) + 1)).sum())
    best: dict[bytes, tuple[float, int]] = {}
    letters = [b""] * size
    for i in range(size):
        if model.is_byte(i):
            letters[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            best[letters[i]] = (float(scores.min()) - BYTE_COST, i)
    if len(best) < 256:
        raise ValueError("the vocabulary has no pieces for single bytes")
    for i, score in zip(own, scores, strict=True):
        letters[i] = model.id_to_piece(i).encode().replace("▁".encode(), bytes([MARK]))
        best[letters[i]] = max(best.get(letters[i], (-np.inf, i)), (float(score), i))

    pieces = list(best)
    keys = np.array([_key(piece) for piece in pieces], np.uint64)
    order = np.argsort(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("two pieces share a hash")
    joined = np.zeros(1 << 16, bool)
    for piece in pieces:
        one = np.frombuffer(piece, np.uint8)
        joined[one[:-1].astype(np.uint16) << 8 | one[1:]] = True
    present = np.zeros(1 << 20, bool)
    present[keys >> np.uint64(44)] = True
    return Vocabulary(
        keys[order],
        present,
        np.array([best[p][1] for p in pieces], np.int32)[order],
        np.array([best[p][0] for p in pieces])[order],
        joined,
        np.frombuffer(b"".join(letters), np.uint8),
        np.concatenate(([0], np.cumsum([len(x) for x in letters]))),
        max(map(len, pieces)),
    )


def _key(piece: bytes) -> int:
    value = 0
    for symbol in piece:
        value = (value * int(BASE) + int(SYMBOLS[symbol])) % (1 << 64)
    return value


def segment(parts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The best segmentation of each row of ``parts`` (bytes, all of one length): flat ids and their number per row."""
    rows, length = parts.shape
    prefix = np.zeros((length + 1, rows), np.uint64)
    best = np.full((length + 1, rows), -np.inf)
    best[0] = 0
    piece = np.zeros((length + 1, rows), np.int32)
    back = np.zeros((length + 1, rows), np.int32)
    powers = np.full(vocabulary.longest + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    for end in range(1, length + 1):
        prefix[end] = prefix[end - 1] * BASE + SYMBOLS[parts[:, end - 1]]
        sizes = np.arange(1, min(end, vocabulary.longest) + 1)
        wanted = (prefix[end] - prefix[end - sizes] * powers[sizes, None]).ravel()
        probed = np.flatnonzero(vocabulary.present[wanted >> np.uint64(44)])
        at = np.minimum(np.searchsorted(vocabulary.keys, wanted[probed]), len(vocabulary.keys) - 1)
        known = vocabulary.keys[at] == wanted[probed]
        probed, at = probed[known], at[known]
        total = np.full(len(wanted), -np.inf)
        total[probed] = best[end - sizes].ravel()[probed] + vocabulary.scores[at]
        found = np.zeros(len(wanted), np.int32)
        found[probed] = vocabulary.ids[at]
        total = total.reshape(len(sizes), rows)
        choice = total.argmax(0)
        row = np.arange(rows)
        best[end], back[end] = total[choice, row], sizes[choice]
        piece[end] = found.reshape(len(sizes), rows)[choice, row]
    out = np.full((rows, length), -1, np.int32)
    place, live = np.full(rows, length), np.arange(rows)
    step = length
    while len(live):
        step -= 1
        out[live, step] = piece[place[live], live]
        place[live] -= back[place[live], live]
        live = live[place[live] > 0]
    return out[out >= 0], (out >= 0).sum(1)


def encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts and the number of ids of each text."""
    data, offsets = raw(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    data = np.where(data == 0x20, np.uint8(MARK), data)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
    parts = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
    codes = np.asarray(parts.indices)
    _, starts, letters = parts.dictionary.buffers()
    starts = np.frombuffer(starts, np.int32)[: len(parts.dictionary) + 1].astype(np.int64)
    letters = np.frombuffer(letters, np.uint8)

    lengths = np.diff(starts)
    by_length = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[by_length], prepend=-1, append=-1))
    ids, numbers, order = [], [], []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        length = int(lengths[by_length[low]])
        step = max(1, min(ROWS, (1 << 20) // length))
        for first in range(low, high, step):
            own = by_length[first : min(first + step, high)]
            found, number = segment(letters[starts[own][:, None] + np.arange(length)], vocabulary)
            ids.append(found)
            numbers.append(number)
            order.append(own)
    ids, numbers, order = (np.concatenate(x) for x in (ids, numbers, order))
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    found = list_array(ids, numbers, pa.int32()).take(pa.array(place[codes]))
    ends = np.asarray(found.offsets).astype(np.int64)
    return np.asarray(found.flatten()), np.diff(ends[np.searchsorted(cuts, offsets)])


def decode(ids: np.ndarray, numbers: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The texts that the ids stand for."""
    lengths = np.diff(vocabulary.bounds)[ids]
    data = vocabulary.letters[ragged(vocabulary.bounds[ids], lengths)]
    data = np.where(data == MARK, np.uint8(0x20), data)
    ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(numbers)))]
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
    return pa.StringArray.from_buffers(len(numbers), *buffers[1:])


def encoder(model: str | None = None, check: bool = False) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns record batches of ``doc_id, text`` into batches of ``doc_id, ids``; see ``encode_texts``."""
    vocabulary = load_vocabulary(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch["text"]
            ids, numbers = encode(texts, vocabulary)
            offsets = np.concatenate(([0], np.cumsum(numbers))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=texts.is_null())
            columns = [batch["doc_id"], lists]
            if check:
                columns.append(pc.equal(decode(ids, numbers, vocabulary), texts))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "exact"][: len(columns)])

    return run


def encode_texts(docs: DataFrame, model: str | None = None, check: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` for each row of ``docs``; with ``check`` also ``exact``, whether decoding returns the text.

    A null text has null ids and an empty one none. Repeated rows and null ids of documents are kept.
    """
    schema = "doc_id long, ids array<int>" + ", exact boolean" * check
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encoder(model, check), schema)


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``encoded`` (``doc_id, ids``); null ids give a null text."""
    vocabulary = load_vocabulary(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            numbers = np.asarray(pc.fill_null(pc.list_value_length(lists), 0)).astype(np.int64)
            texts = decode(np.asarray(lists.flatten()), numbers, vocabulary)
            texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
