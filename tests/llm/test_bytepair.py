"""Byte-pair ids against the tokenizer library on whole texts, made up for these tests."""

import hashlib
import random

import numpy as np

from folio.llm.bytepair import decoded_bytes, encode_words, encoding, load_ranks
from folio.llm.queries import document_word_pieces

PIECES = ["'", "'s", "'re", "'ll", "'d", "'ve", "'t", "'m", "s", "re", "l", "Wort", "é", "漢字", "12", "٣", " ", "  ", "\n", "\t", "　",
          "\xa0", "!", "--", "🙂", "''", "\x1c", "\x00", "Ᲊ", "<|endoftext|>", " the", " "]


def made_up_texts() -> list[str | None]:
    draw = random.Random(6)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(1, 60))) for _ in range(1500)]
    return [*texts, None, "", " ", "'", "a" * 70_000, " the" * 50_000, "\n" * 3000, texts[0], texts[0]]


def test_ids_are_those_of_the_library(spark, save):
    rows = [(i, text, "clash") for i, text in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id", "")]
    root = save("documents", rows, "doc_id long, text string, word string")
    library, expected = encoding(load_ranks()), []
    for doc, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (text or "").encode()))
        expected.append((str(doc), len(ids), *digests))
    found = [(str(doc), *rest) for doc, *rest in document_word_pieces(spark, root).collect()]
    assert sorted(found) == sorted(expected)


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    encoded = encode_words(docs)
    found = encoded.select("doc_id", "ids", decoded_bytes(spark, encoded["ids"]).alias("text")).collect()
    assert {r["doc_id"]: (r["ids"] and len(r["ids"]), bytes(r["text"])) for r in found} == {1: (None, b""), 2: ([], b""), 3: (2, b"a b")}
    assert encode_words(docs.where("false")).count() == 0
