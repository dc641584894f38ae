"""The cleaning pipeline on rows made up for these tests."""

import random

import corpus_pipeline


def test_near_duplicates_with_odd_ids_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "a"), (2, f"{text} x", "b"), (None, f"{text} y", "c"), (1, "another text", "d"), (None, None, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(row["text_hash"] for row in kept) == ["a", "d", "e", "f"] and kept[0].asDict().keys() == {"doc_id", "text", "text_hash"}


def test_all_stages_on_a_small_corpus(spark, save):
    # "blarg" stands for an insult; rows repeat, lack ids or share them, and have more columns than needed
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8)))
    texts = [[word() for _ in range(60)] for _ in range(300)]
    for i in range(0, 300, 4):
        texts[i][3::9] = ["blarg"] * len(texts[i][3::9])
    item, shared = [word() for _ in range(12)], [word() for _ in range(40)]
    texts[1] += item
    texts[2], texts[3] = texts[2] + shared, shared + texts[3]
    texts[5] = [*texts[6], "more"]
    rows = [(i, " ".join(t), "en", 1, i) for i, t in enumerate(texts)]
    rows += [rows[7], (None, rows[9][1] + " end", "en", 1, 0), (11, "another text with this id", None, None, 0), (400, None, None, None, 0), (401, "", "", 0, 0)]
    root = save("documents", rows, "doc_id long, text string, lang string, n_chars long, digest int")
    save("labels", [(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, " ".join(item))], "item_id long, text string")
    found = sorted((row["doc_id"], len(row["ids"] or [])) for row in corpus_pipeline.run(spark, root).collect())
    ids = [doc for doc, _ in found]
    assert ids == sorted([i for i in range(300) if i % 4 and i not in (1, 6)] + [11, 400, 401])
    sizes = dict(found)
    assert sizes[400] == sizes[401] == 0 and 0 < sizes[2] and 0 < sizes[3]
