"""Merkle manifests against a tree built in plain Python, on records made up for these tests."""

import hashlib
import zlib

from pyspark.sql import functions as F

from folio.llm.manifest import fold_proof, merkle_manifest
from folio.llm.queries import document_manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(record: tuple) -> str:
    texts = [None if x is None else str(x) for x in record]
    return digest("".join("-" if x is None else f"{len(x.encode())}:{x}" for x in texts))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings before and after it on every level."""
    ways, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for leaf, place in enumerate(at):
            run, own = runs[place // 16], place % 16
            ways[leaf].append(("".join(run[:own]), "".join(run[own + 1 :])))
        level, at = [digest("".join(run)) for run in runs], [place // 16 for place in at]
    return level[0], ways


def expected_rows(rows: list[tuple]) -> list[tuple]:
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {part: tree([leaf_of(row) for row in sorted(parts[part])]) for part in order}
    root, upper = tree([subroots[part][0] for part in order])
    found = []
    for part, above in zip(order, upper, strict=True):
        subroot, ways = subroots[part]
        for row, way in zip(sorted(parts[part]), ways, strict=True):
            way, changed = way + above, row
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                changed = (*row[:4], "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf_of(changed)
            for before, after in way:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in way))
            found.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return sorted(found)


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    texts, ids = ["Some Text", "é, NO lower É", None, "", "all low", "X" * 100_000], iter(range(10_000))
    return [(next(ids) * 7 % 5003, part, (None, "en")[i % 2], None if i % 3 else i, texts[i % 6]) for part, size in sizes.items() for i in range(size)]


def test_proofs_match_a_plain_tree(spark, save):
    # more than 16 parts, one of them with four levels, and a null beside an empty part
    rows = documents({"hot": 4200, None: 17, "": 16, "é": 1, "Z": 2, **{f"s{i}": 1 + i for i in range(20)}})
    root = save("documents", rows, "doc_id long, source string, lang string, n_chars long, text string")
    assert sorted(map(tuple, document_manifest(spark, root).collect())) == expected_rows(rows)


def test_one_record_and_none(spark, save):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(1, "a", None, 3, "One")]
    found = document_manifest(spark, save("documents", rows, schema)).collect()
    assert list(map(tuple, found)) == expected_rows(rows) and found[0]["root"] == found[0]["leaf"]
    empty = spark.createDataFrame([], "part string, id long, leaf string")
    assert merkle_manifest(empty, "part", "id").count() == 0


def test_repeated_keys_and_other_columns(spark):
    rows = [(None, 1, digest("a"), {"k": 1}, "x"), (None, 1, digest("b"), None, "y"), (None, None, digest("c"), None, "z"), (None, 1, digest("a"), None, "x")]
    table = spark.createDataFrame(rows, "node string, id long, leaf string, extra map<string,int>, digest string")
    found = merkle_manifest(table, "node", "id").withColumn("again", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["digest"] for r in found) == ["x", "x", "y", "z"]
    assert {r["again"] for r in found} == {r["root"] for r in found} == {digest("".join(map(digest, "cbaa")))}
