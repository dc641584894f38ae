"""Shows how text filters interact: what each removes, alone, together and in every order.

A document is described by the set of filters it fails. Counting documents by that set gives, for every
coalition of filters, how many documents it removes, and this cooperative game answers all questions
without running a filter again. A filter's fair share is its Shapley value, taken from the potential of
Hart and Mas-Colell (1989): P(S) = (v(S) + the sum of P(S without i) over i in S) / |S|. The value of
filter i is P(all) - P(all but i). Neighbouring coalitions differ by the step that a filter makes in an
order.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text import SPACED, chunks, raw, store, words_of

#: Characters that prose rarely needs.
SYMBOLS = "#$%&*|"


def text_failures(
    texts: pa.Array, fewest_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2, symbols: str = SYMBOLS
) -> np.ndarray:
    """For each text a number whose lowest bits are set where it has too few words (bit 0), too few different
    words (1), too many capitals A-Z (2) or any of ``symbols`` (3). A null text is an empty one."""
    words = words_of(texts, SPACED)
    counts, owner = words.counts(), words.text_of()
    order = np.lexsort((hashes := words.hashes(), owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(texts))
    data, offsets = raw(texts)
    listed = np.zeros(256, bool)
    listed[list(symbols.encode())] = True
    capitals, characters, held = (
        np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
        for flags in ((data >= 65) & (data <= 90), (data & 0xC0) != 0x80, listed[data])
    )
    rules = counts < fewest_words, 100 * distinct < distinct_percent * counts, 100 * capitals > capital_percent * characters, held > 0
    return sum(rule.astype(np.int32) << bit for bit, rule in enumerate(rules))


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` for each row of ``docs``: the rules of ``text_failures`` and, as bit 4, being a copy.

    A copy has the text of a row with a smaller id anywhere in the table. Rows without an id are no copies
    and have none. A null part becomes an empty string.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            failed = pa.array(text_failures(batch["text"]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["digest"], failed], ["doc_id", "part", "digest", "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    rows = store(rows.mapInArrow(judge, "doc_id long, part string, digest binary, failed int"))
    # the id is part of the key of the join, so that thousands of copies of one text do not meet in one task
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    rows = rows.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("failed"))


def potentials(removed: np.ndarray) -> tuple[np.ndarray, int]:
    """The potential of every coalition (columns, numbered by their bits) of each game (rows), times the returned scale.

    The scale makes all potentials whole numbers.
    """
    players = removed.shape[1].bit_length() - 1
    scale = math.lcm(*range(1, players + 1))
    found = np.zeros_like(removed)
    for coalition in range(1, removed.shape[1]):
        members = [coalition & ~(1 << i) for i in range(players) if coalition >> i & 1]
        found[:, coalition] = (scale * removed[:, coalition] + found[:, members].sum(1)) // len(members)
    return found, scale


def audit_filters(rows: DataFrame, filters: str, lost: Sequence[str] = ()) -> DataFrame:
    """What each step of every order of ``filters`` removes in each ``part`` of ``rows`` (``part, failed``).

    Bit i of ``failed`` tells whether a row fails filter i. Returns one row per part, ``filter_order`` and
    ``step`` with the counts ``kept``, ``removed``, ``redundant`` (fails the filter, but is gone already),
    ``unique_fails`` (fails no other filter), ``shapley`` (removed by the filter, summed over all orders), and
    ``<name>_lost`` for each 0/1 column in ``lost``, the removed rows that have a 1 there. All counts are
    exact; an empty table gives no rows.
    """
    number, games = len(filters), ["n", *lost]
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in lost))
    # v(coalition): rows that fail any of its filters; one row with 2^filters numbers for each part
    hit = [F.col("failed").bitwiseAND(coalition) != 0 for coalition in range(1 << number)]
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("total"), *(F.array(*(F.sum(F.when(h, F.col(g)).otherwise(0)) for h in hit)).alias(f"v_{g}") for g in games)
    )
    orders = np.array([*itertools.permutations(range(number))])
    names = ["".join(filters[i] for i in order) for order in orders]
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in lost), "shapley"]

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                value = {g: np.asarray(batch[f"v_{g}"].flatten()).reshape(-1, 1 << number) for g in games}
                v, everyone = value["n"], (1 << number) - 1
                potential, scale = potentials(v)
                share = (potential[:, [everyone]] - potential[:, everyone - (1 << np.arange(number))]) * math.factorial(number) // scale
                removed = v[:, after] - v[:, before]
                found = [
                    np.asarray(batch["total"])[:, None, None] - v[:, after],
                    removed,
                    v[:, 1 << orders] - removed,
                    (v[:, [everyone]] - v[:, everyone - (1 << np.arange(number))])[:, orders],
                    *(value[g][:, after] - value[g][:, before] for g in lost),
                    share[:, orders],
                ]
                own = orders.size
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["part"].take(pa.array(np.repeat(np.arange(batch.num_rows), own))),
                        pa.array(np.tile(np.repeat(names, number), batch.num_rows).tolist(), pa.string()),
                        pa.array(np.tile(np.arange(1, number + 1), len(names) * batch.num_rows), pa.int32()),
                        *(pa.array(x.ravel(), pa.int64()) for x in found),
                    ],
                    ["part", "filter_order", "step", *columns],
                )

    return parts.mapInArrow(play, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
