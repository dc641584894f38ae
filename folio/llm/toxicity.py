"""Toxicity scores from a support vector machine with a gapped-subsequence string kernel.

The kernel of two words counts the subsequences of four letters that they share, weighted by ``DECAY``
for every letter left out between the first and the last, so ``idiot`` stays close to ``idxiot``;
``i-d-i-o-t`` and ``i d i o t`` are read as one word. A linear machine is trained in the space that
landmark words span (the Nyström approximation). Its decision is a weighted sum of kernels with the
landmarks, which equals a sum of one weight for each subsequence of the word, and so the whole corpus is
scored by looking up the subsequences of its distinct words.

Labels belong to whole texts, while a toxic text holds few toxic words. The machine is therefore trained
on single words, those that mark toxic texts against those that do not, and a logistic model turns the
number, density and strength of a text's toxic words into its score.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from folio.llm.text import chunks, list_array, store

DECAY = 0.6
#: Letters that a subsequence may stretch over.
SPAN = 8
#: Longer words are scored in overlapping pieces of this length.
LONGEST = 24
#: Symbols of a word: 1 to 26 for Latin letters without accents, 27 to 30 for others, 31 for either end.
EDGE = 31


@dataclass
class ToxicityModel:
    """Weights of subsequences, and of a text's features (with the intercept last)."""

    subsequences: np.ndarray
    text: np.ndarray


def _symbol(code: int) -> int:
    """0 for a character that is left out, 32 for white space, otherwise the letter's symbol."""
    char = chr(code)
    if char.isspace():
        return 32
    if not char.isalpha():
        return 0
    base = ord(unicodedata.normalize("NFKD", char)[0].lower())
    return base - 96 if 97 <= base <= 122 else 27 + code % 4


def letter_words(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some texts as strings of symbols, and the number of the text each stands in."""
    lower = [f"{text.lower()}\n" if text else "\n" for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text) for text in lower])
    seen = np.flatnonzero(np.bincount(codes))
    table = np.zeros(int(seen[-1]) + 1, np.uint8)
    table[seen] = [_symbol(code) for code in seen.tolist()]
    symbols = table[codes]
    kept = np.flatnonzero(symbols)
    symbols = symbols[kept]
    stops = np.flatnonzero(symbols == 32)
    starts = np.concatenate(([0], stops[:-1] + 1))
    text = np.searchsorted(ends, kept[stops], "right")
    full = stops > starts
    starts, stops, text = starts[full], stops[full], text[full]
    single = stops - starts == 1
    spelled = np.zeros(len(starts), bool)
    spelled[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    first = np.flatnonzero(~spelled)
    letters = symbols[symbols != 32]
    lengths = np.add.reduceat(stops - starts, first) if len(first) else np.zeros(0, np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode(), text[first]


def subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of four letters within ``SPAN`` of each other in a word of ``length`` letters, and their weights.

    The weights are scaled to a norm of 1, which makes long and short words comparable.
    """
    places = np.array([x for x in itertools.combinations(range(length), 4) if x[3] - x[0] < SPAN], np.int64).reshape(-1, 4)
    weights = DECAY ** (places[:, 3] - places[:, 0] - 3.0)
    return places, (weights / max(np.sqrt((weights**2).sum()), 1e-9)).astype(np.float32)


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words of each length: their numbers, their subsequences as 20-bit codes (a row each) and the weights."""
    edge = bytes([EDGE])
    pieces: dict[int, tuple[list[int], list[bytes]]] = {}
    for number, word in enumerate(words):
        word = edge + word + edge
        for low in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
            piece = word[low : low + LONGEST]
            own = pieces.setdefault(len(piece), ([], []))
            own[0].append(number)
            own[1].append(piece)
    for length, (numbers, own) in pieces.items():
        places, weights = subsequences(length)
        step = max(1, (1 << 22) // max(1, len(places)))
        for low in range(0, len(own), step):
            letters = np.frombuffer(b"".join(own[low : low + step]), np.uint8).reshape(-1, length).astype(np.int32)
            codes = letters[:, places[:, 0]]
            for k in range(1, 4):
                codes = codes << 5 | letters[:, places[:, k]]
            yield np.array(numbers[low : low + step]), codes, weights


def word_scores(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The weighted sum over each word's subsequences; for a long word the largest of its pieces."""
    out = np.full(len(words), -np.inf, np.float32)
    for numbers, codes, weights in by_length(words):
        np.maximum.at(out, numbers, table[codes] @ weights)
    return out


def with_insertions(toxic: dict[bytes, int], harmless: dict[bytes, int]) -> dict[bytes, int]:
    """The most frequent toxic words with one letter put in at a third and at two thirds."""
    letters = np.random.default_rng(11)
    out = {}
    for word, texts in itertools.islice(toxic.items(), 32):
        for at in (len(word) // 3, 2 * len(word) // 3) if len(word) > 4 else ():
            changed = word[:at] + bytes([int(letters.integers(1, 27))]) + word[at:]
            if changed not in harmless:
                out[changed] = texts
    return out


def fit_words(
    toxic: dict[bytes, int], harmless: dict[bytes, int], landmarks: int = 256, rounds: int = 3, penalty: float = 0.1
) -> np.ndarray:
    """Subsequence weights, with the intercept last, that are above 0 for ``toxic`` words and below for ``harmless`` ones.

    Both give the number of texts that hold a word. Toxic words also stand with one letter inserted.
    Each round adds the harmless words that the last machine got wrong, most frequent first.
    """
    toxic = {**with_insertions(toxic, harmless), **toxic}
    toxic = dict(sorted(toxic.items(), key=lambda item: -item[1]))
    pool, negatives = np.array([*harmless, b""], object)[:-1], list(harmless)[: 2 * landmarks]
    table = np.zeros((1 << 20) + 1, np.float32)
    for _ in range(rounds):
        words = [*toxic, *negatives]
        table = _fit(words, len(toxic), np.array([toxic.get(w) or harmless[w] for w in words]), landmarks, penalty)
        wrong = pool[word_scores(pool.tolist(), table[:-1]) + table[-1] > -0.5]
        more = [word for word in wrong.tolist() if word not in set(negatives)][:2000]
        if not more:
            break
        negatives = [*more, *negatives]
    return table


def _shared(parts, used: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of words that occur among ``used``: word, code and weight."""
    known = np.zeros(1 << 20, bool)
    known[used] = True
    found = []
    for numbers, codes, weights in parts:
        row, place = np.nonzero(known[codes])
        found.append((numbers[row], codes[row, place], weights[place]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _fit(words: list[bytes], positive: int, texts: np.ndarray, landmarks: int, penalty: float) -> np.ndarray:
    where = [*range(min(landmarks, positive)), *range(positive, min(positive + landmarks, len(words)))]
    maps = [[(codes.ravel(), np.tile(w, len(codes))) for _, codes, w in by_length([words[i]])] for i in where]
    table = np.zeros((1 << 20) + 1, np.float32)
    kernel = np.empty((len(words), len(where)))
    lookups = _shared(by_length(words), np.concatenate([codes for parts in maps for codes, _ in parts]), len(words))
    for column, parts in enumerate(maps):
        for codes, weights in parts:
            np.add.at(table, codes, weights)
        kernel[:, column] = np.bincount(lookups[0], table[lookups[1]] * lookups[2], len(words))
        for codes, _ in parts:
            table[codes] = 0
    square = kernel[where]
    values, vectors = np.linalg.eigh((square + square.T) / 2)
    good = values > 1e-6 * values.max()
    basis = vectors[:, good] / np.sqrt(values[good])
    features = np.column_stack((kernel @ basis, np.ones(len(words))))
    side = np.where(np.arange(len(words)) < positive, 1.0, -1.0)
    cost = np.where(side > 0, 2, 1) * np.sqrt(texts)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        active = side * (features @ weights) < 1
        own = features[active] * cost[active, None]
        new = np.linalg.solve(own.T @ features[active] + penalty * np.eye(len(weights)), own.T @ side[active])
        if np.allclose(new, weights):
            break
        weights = new
    for share, parts in zip(basis @ weights[:-1], maps, strict=True):
        for codes, own in parts:
            np.add.at(table, codes, np.float32(share) * own)
    table[-1] = weights[-1]
    return table


def text_features(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Number, density and greatest strength of the toxic words of each text."""
    words, text = letter_words(texts)
    scores = np.zeros(0)
    if len(words):
        scores = (word_scores(words.dictionary.to_pylist(), weights[:-1]) + weights[-1])[np.asarray(words.indices)]
    total = np.bincount(text, minlength=len(texts))
    likely, sure = (np.bincount(text, scores > least, minlength=len(texts)) for least in (0, 0.7))
    most = np.full(len(texts), -1.0)
    np.maximum.at(most, text, scores)
    density = np.log((likely + 0.1) / (total + 20)), np.log((sure + 0.1) / (total + 20))
    return np.column_stack((np.log1p(likely), np.log1p(sure), *density, most.clip(-1, 1.5)))


def fit_texts(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - penalty * weights)
        weights += step
        if abs(step).max() < 1e-6:
            break
    return weights


def toxic_words(counts: list[tuple[bytes, int, int]], toxic: int, harmless: int, most: int = 1000) -> dict[bytes, int]:
    """Words far more frequent in toxic texts, with their number there, from (word, toxic texts, harmless texts)."""
    found = []
    for word, here, there in counts:
        ratio = here / (toxic + 1) * (harmless + 1) / (there + 0.5)
        if here >= max(3, toxic / 100) and ratio >= 8 and len(word) > 2:
            found.append((here * np.log(ratio), word, here))
    return {word: here for _, word, here in sorted(found, reverse=True)[:most]}


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 10_000, words: int = 60_000) -> ToxicityModel:
    """Trains on about ``texts`` documents with a label and the ``words`` most frequent harmless words.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``. The labels are chosen by a hash of the
    id, which bounds what is sent to every task. Without a label of either kind, every score is alike.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna()
    share = int(min(1, texts / max(1, labels.count())) * (1 << 30))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    rows = store(rows.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, text = letter_words(batch["text"].to_pylist())
            pairs = np.unique(text * max(1, len(found.dictionary)) + np.asarray(found.indices))
            text, word = np.divmod(pairs, max(1, len(found.dictionary)))
            toxic = np.asarray(batch["toxic"])[text]
            here, there = (np.bincount(word[toxic == k], minlength=len(found.dictionary)) for k in (1, 0))
            yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(here), pa.array(there)], ["word", "toxic", "harmless"])

    weights = np.zeros((1 << 20) + 1, np.float32)
    if sizes.get(1) and sizes.get(0):
        counts = rows.mapInArrow(count, "word binary, toxic long, harmless long").groupBy("word")
        counts = store(counts.agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")))
        candidates = counts.where(F.col("toxic") >= max(3, sizes[1] / 100)).orderBy(F.desc("toxic"), "word").limit(words)
        bad = toxic_words([(bytes(w), t, h) for w, t, h in candidates.collect()], sizes[1], sizes[0])
        common = counts.where("harmless > 0").orderBy(F.desc("harmless"), "word").limit(words).collect()
        good = {bytes(r["word"]): r["harmless"] for r in common if bytes(r["word"]) not in bad}
        if bad and good:
            weights = fit_words(bad, good)
    described = rows.select("toxic", arrow_udf(_described(rows, weights), "array<double>")("text").alias("features")).toArrow()
    if not len(described):
        return ToxicityModel(weights, np.zeros(6))
    features = np.array(described["features"].to_pylist(), float)
    return ToxicityModel(weights, fit_texts(features, np.asarray(described["toxic"])))


def _described(rows: DataFrame, weights: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def describe(texts: pa.Array) -> pa.Array:
        parts = chunks([pa.RecordBatch.from_arrays([texts], ["text"])], limit=2 << 20)
        found = [text_features(part["text"].to_pylist(), sent.value) for part in parts]
        flat = np.concatenate([np.zeros((0, 5)), *found])
        return list_array(flat.ravel(), np.full(len(flat), flat.shape[1]), pa.float64())

    return describe


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """The score (0 to 1) of the column ``text`` of ``docs``.

    Null and empty texts have no toxic word and get the score of a harmless text.
    """
    features = arrow_udf(_described(docs, model.subsequences), "array<double>")(F.col("text").cast("string"))
    weights = F.array(*(F.lit(float(x)) for x in model.text))
    products = F.zip_with(F.concat(features, F.array(F.lit(1.0))), weights, lambda x, y: x * y)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda total, x: total + x)))
