"""Corpus operators against brute force, exact round trips and texts made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from folio.llm import passages, similar
from folio.llm.contamination import find_contamination
from folio.llm.html import render
from folio.llm.language import fit_languages, identify_languages
from folio.llm.licenses import scan_licenses
from folio.llm.neighbours import nearest
from folio.llm.packing import pack_sequences, pack_texts, save_packed
from folio.llm.sentencepiece import decode_ids, encode_texts
from folio.llm.toxicity import fit_toxicity, toxicity

SPACED = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, words string"


def made_up_texts() -> list[tuple[int | None, str | None, str]]:
    """Random words with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(draw.randint(1, 4)))
    passage = [word() for _ in range(25)]
    texts = [[word() for _ in range(draw.randint(1, 120))] for _ in range(60)]
    texts += [texts[i] for i in (0, 0, 1, 2)]
    for i in range(20):
        near = list(texts[10]) + passage
        near[draw.randrange(len(near))] = f"x{i}"
        texts.append(near)
    rows = [(i, " ".join(x), "") for i, x in enumerate(texts)]
    odd = [None, "", " \n\t", "a", "a a " * 300, "ab", "漢字 🙂"]
    return rows + [(1000 + i, x, "clash") for i, x in enumerate(odd)] + [rows[3], (None, "no id here", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda x: (x[0] is None, [str(y) for y in x]))


def test_passages_match_brute_force(docs, monkeypatch):
    width, rows = 12, [(i, SPACED.findall(t or "")) for i, t, _ in made_up_texts()]
    seen = Counter(tuple(w[i : i + width]) for _, w in rows for i in range(len(w) - width + 1))
    expected = []
    for doc, words in rows:
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        expected.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)))
    for together in (passages.TOGETHER, 2):
        monkeypatch.setattr(passages, "TOGETHER", together)
        found = passages.remove_repeated_passages(docs, width).collect()
        assert ordered((r["doc_id"], " ".join(SPACED.findall(r["text"] or "")), r["n_removed"]) for r in found) == ordered(expected)


@pytest.mark.parametrize("block", [similar.BLOCK, 4])
def test_groups_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rows = [(i, SPACED.findall((t or "").lower())) for i, t, _ in made_up_texts() if i is not None]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                group = [group[j] if x == group[i] else x for x in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    found = similar.similar_documents(docs.where("doc_id is not null"), 4, 85).select("doc_id", "n_shingles", "component_id")
    assert ordered(found.collect()) == ordered((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def test_groups_of_rows_without_or_with_one_id(spark):
    # made-up texts
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(7, text), (None, f"{text} x"), (None, f"{text} x y"), (7, "another text altogether"), (9, f"{text} z"), (None, "alone"), (None, None)]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert ordered((r["doc_id"], r["component_id"], r["first"]) for r in found) == ordered(
        [(7, 7, True), (None, 7, False), (None, 7, False), (7, 7, True), (9, 7, False), (None, None, True), (None, None, True)]
    )


def test_contamination_finds_exact_and_loose_passages(spark):
    # made-up benchmark items and documents
    items = spark.createDataFrame([(1, "one two three four five"), (2, "Six, seven"), (3, None), (4, "")], "item_id long, text string")
    texts = ["ONE two-three four! five six seven", "one two three x four five", "five four", None, "", "six seven six seven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["hits"], r["item_ids"]) for r in find_contamination(docs, items, 4).collect()}
    assert found == {0: (7, [*range(7)], [1, 2]), 1: (6, [], []), 2: (2, [], []), 3: (0, [], []), 4: (0, [], []), 5: (4, [0, 1, 2, 3], [2])}
    loose = find_contamination(docs, items, 4, slop=1).where("doc_id = 1").first()
    assert loose["item_ids"] == [1]
    blocks = find_contamination(docs, items, 4, block=1).collect()
    assert {r["doc_id"]: (r["n_words"], r["hits"], r["item_ids"]) for r in blocks} == found


def test_encoding_is_exact_and_packing_loses_nothing(docs):
    encoded = encode_texts(docs)
    assert ordered(decode_ids(encoded).collect()) == ordered((i, t) for i, t, _ in made_up_texts())
    parts, length = {}, 64
    packed = pack_sequences(encoded, length, 4).collect()
    assert pack_texts(docs, length, 4).collect() == packed
    for row in packed:
        ids, positions, bounds = np.frombuffer(row["ids"], "<i4"), np.frombuffer(row["positions"], "<i4"), row["cu_seqlens"]
        assert len(ids) == row["n_rows"] * length == bounds[-1]
        for low, high, doc, offset in zip(bounds[:-1], bounds[1:], row["doc_ids"], row["doc_offsets"], strict=True):
            assert positions[low:high].tolist() == list(range(high - low)) and low // length == (high - 1) // length
            if offset >= 0:
                parts.setdefault(doc, []).append((offset, ids[low:high].tolist()))
    for row in encoded.where("doc_id <> 3 and size(ids) > 0").collect():
        assert sum((x for _, x in sorted(parts[row["doc_id"]])), []) == row["ids"]


def test_packed_matrices_are_stored_as_binary_files(spark, scratch_dir):
    encoded = spark.createDataFrame([(1, [5, 6, 7, 8, 9]), (2, [3, 4])], "doc_id long, ids array<int>").coalesce(1)
    packed = pack_sequences(encoded, 4, 2)
    saved = save_packed(packed, f"{scratch_dir}/packed")
    assert ordered(saved.collect()) == ordered(packed.collect())
    rows = pq.read_table(f"{scratch_dir}/packed").to_pylist()
    matrix = [np.frombuffer(row["ids"], "<i4").reshape(-1, 4).tolist() for row in rows]
    starts = [np.frombuffer(row["positions"], "<i4").tolist().count(0) for row in rows]
    assert matrix == [[[5, 6, 7, 8], [3, 4, 9, 0]]] and starts == [len(row["cu_seqlens"]) - 1 for row in rows]


def test_languages_on_held_out_texts(spark):
    # made-up sentences
    known = [("the cat sat on the mat and the dog ran with them", "en"), ("der hund und die katze sitzen auf der matte", "de")]
    model = fit_languages(spark.createDataFrame([*known, (None, "en"), ("x", None)], "text string, lang string"))
    asked = [(1, "the man and the hat"), (2, "die matte und der mann"), (3, None), (4, "12 !?"), (None, "")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(docs, model).collect()] == ["en", "de", "und", "und", "und"]
    assert {r["lang_pred"] for r in identify_languages(docs, {}).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    # made-up texts; "blarg" and "snorkle" stand for insults
    draw, rows = random.Random(3), []
    for i in range(400):
        words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(30)]
        if i % 4 == 0:
            words[3::9] = [draw.choice(("blarg", "snorkle")) for _ in words[3::9]]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    held = table.where("doc_id >= 300").select("toxic", toxicity(table, model).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in held) >= 95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "b-l-a-r-g s n o r k l e blarg")], "doc_id long, text string")
    none, empty, spelled = (r[0] for r in odd.select(toxicity(odd, model)).collect())
    assert none == empty < spelled
    assert 0 <= spark.range(1).selectExpr("'a' text").select(toxicity(odd, fit_toxicity(table, table.where("false")))).first()[0] <= 1


def test_neighbours_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    vectors[50:80] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [0.0] * 16), (640, [math.nan] * 16), (660, [None] * 16)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 5).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [x[0] for x in own] == [1, 2, 3, 4, 5] and all(abs(s - scores[i]) < 1e-9 for _, i, s in own)
        hits += len({x[1] for x in own} & set(best))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_neighbours_in_small_tables_are_complete(spark):
    draw = np.random.default_rng(4)
    for ids, others in ((range(10), 9), ([0, 0, 0, *range(1, 23)], 20)):
        rows = [(i, draw.normal(size=8).tolist()) for i in ids]
        found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "true").collect()
        counts = Counter(r["query_id"] for r in found)
        assert counts == {i: others * ids.count(i) if others < 20 else 20 for i in set(ids)}


def test_license_notices_and_their_places(spark):
    # made-up surroundings of public notices
    texts = ["x y Released under the MIT License. z", "Licensed under the new Apache License, Version 2.0", "licensed sellers", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in scan_licenses(docs).collect()]
    assert found == [(0, "MIT", 2, 6), (1, "Apache-2.0", 0, 8)]


def test_license_notices_that_contain_each_other(spark):
    # made-up surroundings of public notices
    names = {"BY": "CC-BY-4.0", "BY-NC": "CC-BY-NC-4.0", "BY-SA": "CC-BY-SA-4.0"}
    rows = [(i, f"word{i} text{i} Licensed under CC {kind} 4.0. more{i} words", names[kind]) for i in range(40) for kind in names]
    rows.append((40, "Licensed under CC BY 4.0 or licensed under CC BY-NC 4.0", "CC-BY-4.0"))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(i, name) for i, _, name in rows] + [(40, "CC-BY-NC-4.0")]


def test_short_license_notices_with_a_changed_word(spark):
    # made-up surroundings and changes of public notices
    notices = ["Released under MIT License", "Released under the MIT Licence", "Published under the MIT License", "Released by the MIT License"]
    rows = [(i, f"word{i} text{i} {notices[i % 4]}, more{i} words") for i in range(40)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in found] == [(i, "MIT", 0.8) for i in range(40)]


def test_page_layout():
    page = (
        "<title>t</title><h1>A &amp; B</h1><p>one<p>two <b>bold</b><br>next<ul><li>a<li>b<ol start=3><li>c</ol></ul>"
        "<div hidden>no</div><p style='display: none'>no</p><script>'</p>'</script>"
        "<table><tr><th>Name<th>N<tr><td>Anna<td>1</table><pre> x\n  y</pre>end"
    )
    assert render(page) == "A & B\n\none\n\ntwo bold\nnext\n\n- a\n- b\n\n  3. c\n\nName  N\nAnna  1\n\n x\n  y\n\nend"
    assert render("") == "" and render("<" * 1000 + "<p>" * 2000 + "x").endswith("x")


def test_a_head_without_end_tag_ends_before_visible_content():
    head = "<html><head>\n<meta charset=utf-8><basefont size=3><title>t</title><noscript><img alt=no></noscript>"
    assert render(f"{head}<body><p>Hello") == render(f"{head}<p>Hello") == render(f"{head}Hello") == "Hello"
    assert render(f"{head}</head><body>Hello") == "Hello"


def test_tables_keep_text_outside_of_rows_and_cells():
    whole = "Name  Age\nAnna  7"
    assert render("<table><thead><th>Name<th>Age</thead><tbody><td>Anna<td>7</table>") == whole
    assert render("<table><td>Name<td>Age<tr><form><td>Anna<td>7</form></table>") == whole
    assert render("<table><tr><th>Name<th>Age<tr><div hidden><td>Anna</td><b><td>7</table>") == whole
    loose = "<table><tr>in a row<td>Name<td>Age</tr><tbody><p>in a section</p><tr><td>Anna<td>7</table>after"
    assert render(loose) == f"in a row\n\nin a section\n\n{whole}\n\nafter"
    assert render("<table><colgroup><col>one<td>a<tr><table><td>b</table>") == "one\na\n\nb"
    assert render("<table><tr><td>a<template><tr><td>no</template><td>b</table>") == "a  b"
    assert render("<table><tr><td rowspan=2>A<td>one<tr><td>two<tr><td>B<td>three</table>") == "A  one\n   two\nB  three"
    assert render("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>") == "ab    c\n1  2  3"


def test_unfinished_tags_and_wide_cells_take_little_time_and_space():
    for tag in ("<a ", '<a href="x', "<!", "</ "):
        assert render("seen" + tag * 300_000) == "seen"
    page = f"<table><tr><td>{'w' * 50_000}<td>x{'<tr><td>a<td>b' * 2000}</table>"
    assert len(render(page)) < len(page)


def test_pages_show_what_browsers_show():
    assert render("<div style='visibility: hidden'>no <b style='visibility: visible'>yes</b></div>") == "yes"
    assert render("<details><summary>short</summary>no</details><details open><summary>s</summary>long</details>") == "short\ns\nlong"
    assert render("a<br>b<br><br>c") == "a\nb\n\nc"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert fit_languages(docs) == {}
    results = [
        find_contamination(docs, items), passages.remove_repeated_passages(docs), similar.similar_documents(docs),
        encode_texts(docs), pack_sequences(encode_texts(docs)), scan_licenses(docs), identify_languages(docs, {}),
        nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "true"),
    ]
    assert [x.count() for x in results] == [0] * len(results)
