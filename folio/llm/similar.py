"""Groups documents whose sets of word n-grams overlap, without comparing all pairs.

Documents with equal sets count as one. Others can only be linked if their sets differ in few places:
when the n-grams are dealt into more parts than there may be differences, several parts are the same in both.
Only documents with enough parts that also occur elsewhere go on, and they meet by the rarest of these, which
leaves out those that merely share a passage or a common phrase with others.

Inside a group of possible partners an inverted index answers how often each document occurs in the lists
of another one's n-grams (the T-occurrence problem, solved by DivideSkip): the short lists are merged in
order, and only documents that come up there are looked up in the long lists by binary search.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from folio.llm.components import connected_components
from folio.llm.text import SPACED_LOWER, chunks, ragged, rolling, scramble, signed, store, words_of

#: Runs of words whose parts one task sorts by signature; they have about as many parts.
SORTED = 1_000_000
#: Sets of small groups that one task compares, on average.
TOGETHER = 512
#: Bytes of text whose sets are dealt into parts at a time; the parts take up to a hundred times this.
DEALT = 1 << 20
#: Documents of one group that are compared in one task; larger groups are compared block by block.
BLOCK = 4096
#: Largest sizes of two classes of sets have this ratio.
RATIO = 1.5
#: Bits of the table that tells which rows may have a partner in a join.
SLOTS = 1 << 25
SALT = np.uint64(0xA0761D6478BD642F)
#: The last bits of a signature have the size class of its set.
LEVELS = 64


def shared_parts(differences):
    """How many parts two linked sets have in common at least, when they may differ in so many places."""
    return 2 + differences // 10


def size_borders(largest: int) -> np.ndarray:
    """The smallest size in each class, up to two classes beyond that of the largest set."""
    borders = [1]
    while len(borders) < 3 or borders[-3] <= largest:
        borders.append(max(borders[-1] + 1, int(borders[-1] * RATIO)))
    return np.array(borders)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text as sorted hashes, and their number per text.

    A text of fewer words has one run, all of its words.
    """
    words = words_of(texts, SPACED_LOWER)
    hashes, counts, text = words.hashes(), words.counts(), words.text_of()
    grams = rolling(hashes, width)
    inside = words.bounds[1:][text[: len(grams)]] >= np.arange(len(grams)) + width
    grams, owner = grams[inside], text[: len(inside)][inside]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            grams = np.concatenate((grams, rolling(hashes, size)[words.bounds[short]]))
            owner = np.concatenate((owner, short))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def set_ids(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scramble(grams ^ SALT), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, scramble(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), np.uint64(0))


def part_signatures(grams: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the parts of each set, their number per set, and how many of them a linked set has at least.

    Sets linked at ``percent`` have at least ``shared_parts`` of them in common. Sets are classed by size, and
    a set near the upper end of its class also takes part in the next one.
    """
    borders = size_borders(int(sizes.max(initial=1)))
    own = np.searchsorted(borders, sizes, "right") - 1
    next_too = (sizes > 0) & (100 * sizes >= percent * borders[own + 1])
    row = np.concatenate((np.flatnonzero(sizes > 0), np.flatnonzero(next_too)))
    level = np.concatenate((own[sizes > 0], own[next_too] + 1))
    differences = (100 - percent) * (borders[level + 1] - 1) // percent
    common = shared_parts(differences)
    parts = differences + 2 * common - 1
    first = np.cumsum(parts) - parts
    begins = (np.cumsum(sizes) - sizes)[row]
    which = ragged(begins, sizes[row])
    entry = np.repeat(np.arange(len(row)), sizes[row])
    mixed = scramble(grams)[which]
    place = first[entry] + ((mixed >> np.uint64(33)) % parts[entry].astype(np.uint64)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed[order], dtype=np.uint64)))
    held = np.bincount(place, minlength=parts.sum())
    ends = np.cumsum(held)
    entry = np.repeat(np.arange(len(row)), parts)
    label = (level[entry] << 32 | np.arange(len(entry)) - first[entry]).astype(np.uint64)
    signature = scramble(scramble(sums[ends] - sums[ends - held] + held.astype(np.uint64)) ^ scramble(label + SALT))
    empty = np.bincount(entry, held == 0, minlength=len(row))
    signature = signature & ~np.uint64(LEVELS - 1) | level[entry].astype(np.uint64)
    used = (held > 0) | (empty >= common)[entry]
    owner = row[entry[used]]
    order = np.argsort(owner, kind="stable")
    # each difference spoils one part at most, and empty parts say nothing
    least = np.maximum(common, parts - (100 - percent) * sizes[row] // percent - empty.astype(np.int64))
    return signature[used][order], np.bincount(owner, minlength=len(sizes)), least[entry[used]][order]


def merged(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Entries of ascending lists in order, and the number of lists that have each."""
    if sum(map(len, lists)) <= 512:
        entries = np.fromiter(heapq.merge(*(x.tolist() for x in lists)), np.int64)
    else:
        entries = np.sort(np.concatenate(lists), kind="stable")
    first = np.flatnonzero(np.diff(entries, prepend=-1))
    return entries[first], np.diff(np.append(first, len(entries)))


def linked_sets(grams: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which are connected by an overlap of ``percent``, found by DivideSkip.

    Partners that are joined already are not looked up again.
    """
    by_size = np.argsort(sizes, kind="stable")
    grams = grams[ragged((np.cumsum(sizes) - sizes)[by_size], sizes[by_size])]
    size = sizes[by_size]
    bounds = np.concatenate(([0], np.cumsum(size)))
    codes = np.unique(grams, return_inverse=True)[1]
    keys = np.sort(codes << 32 | np.repeat(np.arange(len(size)), size))
    heads = np.concatenate(([0], np.cumsum(np.bincount(codes))))
    entries = keys & 0xFFFFFFFF
    group, links = np.arange(len(size)), []
    for query in range(1, len(size)):
        own = codes[bounds[query] : bounds[query + 1]]
        length = heads[own + 1] - heads[own]
        if not (length > 1).any():
            continue
        own = own[np.argsort(length, kind="stable")]
        needed = -(-percent * len(own) // 100)
        smallest = np.searchsorted(size, needed)
        short, long = own[: len(own) - needed + 1], own[len(own) - needed + 1 :]
        found, times = merged([entries[heads[x] : heads[x + 1]] for x in short.tolist()])
        ahead = (found < query) & (found >= smallest)
        found, times = found[ahead], times[ahead]
        order = np.argsort(-times, kind="stable")
        found, times = found[order], times[order]
        step = 1
        while len(found):
            now, there = found[:step], times[:step]
            wanted = long[:, None] << 32 | now
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            both = there + (keys[at] == wanted).sum(0)
            for other in now[100 * both >= percent * (size[query] + size[now] - both)].tolist():
                if group[other] != group[query]:
                    links.append((int(by_size[query]), int(by_size[other])))
                    group[group == group[other]] = group[query]
            rest = group[found[step:]] != group[query]
            found, times, step = found[step:][rest], times[step:][rest], min(2 * step, 256)
    return links


def rare_links(met: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join any two parts with ``least`` signatures in common, from ``part, signature, sets, least``.

    When two parts share so many, the rarest one that they share is still there after each has left out its
    ``least - 1`` most frequent ones. Those are phrases that thousands of texts have, which would chain unrelated
    sets to groups that grow with the table.
    """
    frequent = Window.partitionBy("part").orderBy(F.desc("sets"), F.desc("signature"))
    kept = met.withColumn("place", F.row_number().over(frequent)).where(F.col("place") >= F.col("least"))
    kept = store(kept.select("signature", F.col("part").alias("a")))
    head = kept.groupBy("signature").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return kept.join(head, "signature").select("a", "b")


def may_hold(rows: DataFrame, column: str) -> Column:
    """True where ``column`` has one of the values in ``rows``, and rarely elsewhere.

    This spares a join the shuffle of rows without a partner. The values set single bits of a table of 4 MB, which
    is all that is sent, however many rows there are; with very many it only spares less.
    """
    slot = F.pmod(F.col(column), F.lit(SLOTS))
    bits = F.bit_or(F.pow(F.lit(2), slot.bitwiseAND(31)).cast("long"))
    found = rows.groupBy(F.shiftright(slot, 5).alias("word")).agg(bits.alias("bits")).toArrow()
    table = np.zeros(SLOTS // 32, np.uint32)
    table[np.asarray(found["word"])] = np.asarray(found["bits"])
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def look(slots: pa.Array) -> pa.Array:
        at = np.asarray(slots)
        return pa.array((sent.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool))

    return arrow_udf(look, "boolean")(slot)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups ``docs`` (``doc_id, text``) by links between sets of ``width``-word runs.

    Two documents are linked when the sets share at least ``percent`` of all runs that either has; case
    counts only beyond A-Z. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached by links, for each row of ``docs``. Documents without words are linked with nothing.
    ``text_hash`` tells rows with one id apart, and ``first`` marks one text of each group, of those with the
    smallest id. A repeated row gets the same result again. Rows without an id come last in their group.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))

    def describe(signatures_too: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in chunks(batches, limit=DEALT):
            grams, sizes = shingle_sets(batch["text"], width)
            node = signed(set_ids(grams, sizes))
            if not signatures_too:
                columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes), pa.array(node)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node"])
                continue
            # a task tells of equal sets once, so that thousands of copies do not meet in one task
            new = np.array([not (x in seen or seen.add(x)) for x in node.tolist()], bool)
            grams, sizes, node = grams[np.repeat(new, sizes)], sizes[new], node[new]
            signatures, number, least = part_signatures(grams, sizes, percent)
            columns = [pa.array(signed(signatures)), pa.array(np.repeat(node, number)), pa.array(least, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["signature", "node", "least"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("signature", pa.int64()), ("node", pa.int64()), ("least", pa.int32())]))
        signature, node, least = (np.asarray(held[name]) for name in held.column_names)
        order = np.argsort(signature, kind="stable")
        same = np.diff(signature[order]) == 0
        order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        signature, node, least = signature[order], node[order], least[order]
        order = np.lexsort((node, signature))
        signature, node, least = signature[order], node[order], least[order]
        new = np.ones(len(node), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
        signature, node, least = signature[new], node[new], least[new]
        first = np.flatnonzero(np.diff(signature, prepend=signature[:1] - 1))
        number = np.diff(np.append(first, len(node)))
        number = np.repeat(number, number)
        columns = [pa.array(x[number > 1]) for x in (signature, node, least, number)]
        yield pa.RecordBatch.from_arrays(columns, ["signature", "node", "least", "sets"])

    sets = store(docs.mapInArrow(functools.partial(describe, False), "doc_id long, text_hash long, n_shingles long, node long"))
    scale = sets.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    parts = max(1, (scale[0] or 0) // SORTED)
    met = docs.mapInArrow(functools.partial(describe, True), "signature long, node long, least int")
    met = store(met.repartition(parts, "signature").mapInArrow(meet, "signature long, node long, least int, sets long"))
    met = met.withColumn("level", F.col("signature").bitwiseAND(LEVELS - 1).cast("int"))
    # a set takes part in each of its size classes on its own, so that classes are not chained to one large group
    strong = met.groupBy("node", "level").agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least")
    strong = store(strong.select("node", "level", F.xxhash64("node", "level").alias("part")))
    near = connected_components(rare_links(met.join(strong, ["node", "level"]).select("part", "signature", "sets", "least")))
    near = near.withColumnRenamed("node", "part")
    near = near.union(near.select(F.col("root").alias("part"), "root").distinct())
    near = strong.join(near, "part").select("node", "root")
    blocks = near.groupBy("root").agg(F.count("*").alias("members")).where("members > 1")
    near = near.join(blocks.select("root", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")), "root")
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    chosen = store(sets.groupBy("node").agg(F.min(row).alias("row")).join(near, "node").select("row.*", "node", "root", "blocks"))
    buckets = max(1, chosen.count() // TOGETHER)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64("root", F.least(x, block), F.greatest(x, block))
    )
    own = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("root"), F.lit(buckets)))).otherwise(pairs)
    chosen = chosen.groupBy("doc_id", "text_hash", "node").agg(F.array_distinct(F.flatten(F.collect_list(own))).alias("buckets"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            grams, sizes = shingle_sets(batch["text"], width)
            ends = np.cumsum(sizes)
            packed = [grams[end - size : end].tobytes() for end, size in zip(ends, sizes, strict=True)]
            same = signed(set_ids(grams, sizes)) == np.asarray(batch["node"])
            rows = pa.RecordBatch.from_arrays([batch["buckets"], batch["node"], pa.array(packed, pa.binary())], ["buckets", "node", "grams"])
            yield rows.filter(pa.array(same))

    def join(bucket: pa.Table) -> pa.Table:
        node = np.asarray(bucket["node"])
        packed = bucket["grams"].to_pylist()
        sizes = np.array([len(x) // 8 for x in packed], np.int64)
        links = np.array(linked_sets(np.frombuffer(b"".join(packed), np.uint64), sizes, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    wanted = chosen.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "node", "buckets")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spelled = docs.where(may_hold(chosen, "text_hash")).join(wanted, same).select("text", "node", "buckets").mapInArrow(
        spell, "buckets array<long>, node long, grams binary"
    )
    links = spelled.select(F.explode("buckets").alias("bucket"), "node", "grams").groupBy("bucket").applyInArrow(join, "a long, b long")
    roots = connected_components(links)
    named = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.where("n_shingles > 0").groupBy("root").agg(F.min(row).alias("least"))
    return named.join(smallest, "root", "left").withColumn("least", F.coalesce("least", row)).select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), "text_hash", (row == F.col("least")).alias("first")
    )
