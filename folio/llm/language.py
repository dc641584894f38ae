"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector is the product of its letters'
vectors, each rotated by the letter's place; a text's vector is the sum over its n-grams. The sum over
all training texts of a language is its prototype, and a text belongs to the language whose prototype
lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import chunks, scramble

SIZE = 1024
GRAM = 3
#: Texts whose n-gram counts form one dense matrix.
BLOCK = 256
#: Distinct n-grams whose vectors are held at once.
GRAMS = 1 << 14


def letters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The alphabet of some texts as code points, their lower-case letters as places in it, and each text's bounds.

    Place 0 stands for a run of characters other than letters. A text begins and ends with it, and a
    text without letters is a single one.
    """
    lower = [f" {text.lower()} " if text else " " for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(text) for text in lower])))
    seen = np.flatnonzero(np.bincount(codes))
    alphabet = np.array([0, *(code for code in seen.tolist() if chr(code).isalpha())])
    place = np.zeros(int(seen[-1]) + 1, np.int64)
    place[alphabet[1:]] = np.arange(1, len(alphabet))
    letters = place[codes]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    keep[bounds[:-1]] = True
    return alphabet, letters[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def letter_vectors(codes: np.ndarray, size: int) -> np.ndarray:
    """The random vector of each code point, the same in every task."""
    words = np.arange(size // 64, dtype=np.uint64)
    bits = scramble(scramble(codes.astype(np.uint64) + np.uint64(1))[:, None] ^ scramble(words + np.uint64(1 << 32)))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def gram_vectors(grams: np.ndarray, size: int) -> np.ndarray:
    """The vector of each n-gram (a row of code points)."""
    used, place = np.unique(grams, return_inverse=True)
    vectors = letter_vectors(used, size)
    place = place.reshape(grams.shape)
    out = vectors[place[:, -1]]
    for k in range(1, grams.shape[1]):
        out *= np.roll(vectors, k, 1)[place[:, -1 - k]]
    return out


def text_vectors(texts: list[str | None], size: int = SIZE, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """The unit vector of each text, and whether it has letters."""
    alphabet, letters, bounds = letters_of(texts)
    windows = max(len(letters) - gram + 1, 0)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:windows]
    inside = bounds[1:][text] >= np.arange(windows) + gram
    key = np.zeros(windows, np.int64)
    for k in range(gram):
        key = key * len(alphabet) + letters[k : k + windows]
    key, text = key[inside], text[inside]
    if len(alphabet) ** gram <= 1 << 22:
        present = np.bincount(key, minlength=1) > 0
        distinct, place = np.flatnonzero(present), (np.cumsum(present) - 1)[key]
    else:
        distinct, place = np.unique(key, return_inverse=True)
    vectors = np.zeros((len(texts), size), np.float32)
    for low in range(0, len(distinct), GRAMS):
        own = distinct[low : low + GRAMS]
        here = slice(None) if len(distinct) <= GRAMS else (place >= low) & (place < low + GRAMS)
        counts = np.bincount(text[here] * len(own) + place[here] - low, minlength=len(texts) * len(own))
        grams = alphabet[own[:, None] // len(alphabet) ** np.arange(gram - 1, -1, -1) % len(alphabet)]
        vectors += counts.reshape(len(texts), len(own)).astype(np.float32) @ gram_vectors(grams, size)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors, np.add.reduceat(letters, bounds[:-1]) > 0


def fit_languages(labelled: DataFrame, size: int = SIZE, per_language: int = 3000) -> dict[str, np.ndarray]:
    """Prototypes from at most ``per_language`` texts of each language in ``labelled`` (``text, lang``).

    The texts are those with the smallest hashes, so the choice does not depend on how rows are dealt
    out. Each text counts alike, whatever its length.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            for low in range(0, batch.num_rows, BLOCK):
                block = batch.slice(low, BLOCK)
                vectors, letters = text_vectors(block["text"].to_pylist(), size)
                langs = np.array(block["lang"].to_pylist(), object)
                for lang in set(langs[letters]):
                    sums[lang] = sums.get(lang, 0) + vectors[letters & (langs == lang)].sum(0, np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [x.tolist() for x in sums.values()]})

    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    share = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    rate = {r["lang"]: r["share"] for r in share.collect()}
    if not rate:
        return {}
    limit = F.create_map(*(F.lit(x) for pair in rate.items() for x in pair))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit * (1 << 20))
    prototypes: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(add, "lang string, profile array<double>").toLocalIterator():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["profile"])
    return {lang: x / np.linalg.norm(x) for lang, x in sorted(prototypes.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``).

    ``score`` is the cosine between the text and the prototype, at least 0. A text that is null or has
    no letter gets ``und`` and 0, and so does every text when there is no prototype. Equal cosines go to
    the language that comes first in the alphabet.
    """
    names = np.array([*prototypes, "und"], object)
    table = np.array([*prototypes.values()], np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for low in range(0, batch.num_rows, BLOCK):
                block = batch.slice(low, BLOCK)
                best, score = np.full(block.num_rows, -1), np.zeros(block.num_rows)
                if len(table):
                    vectors, letters = text_vectors(block["text"].to_pylist(), table.shape[1])
                    cosines = vectors @ table.T
                    best = np.where(letters, cosines.argmax(1), -1)
                    score = np.where(letters, cosines.max(1).clip(0, 1), 0).astype(float)
                columns = [block["doc_id"], pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
