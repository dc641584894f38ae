"""Filter interactions against filters that are run one after the other, on texts made up for these tests."""

import itertools
import random
import re

import numpy as np

from folio.llm.audit import audit_filters, potentials
from folio.llm.queries import filter_interactions

DOCUMENTS = "doc_id long, text string, source string, failed string"


def made_up_documents() -> list[tuple]:
    draw = random.Random(8)
    texts = []
    for _ in range(60):
        size = draw.choice((5, 150, 199, 200, 260))
        words = [draw.choice(("a", "B", "é", "Cd", "ee\x0bf")) if draw.random() < 0.6 else f"w{draw.randrange(999)}" for _ in range(size)]
        texts.append(draw.choice((" ", "\n ")).join(words) + draw.choice(("", "", " #", "$x", " |")))
    texts += [texts[0]] * 5 + [texts[1], None, "", None, " ", "x " * 300, "X" * 50_000]
    rows = [(i, text, draw.choice(("web", "books", None, "")), "clash") for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return [*rows, rows[0], (None, texts[0], "web", ""), (None, None, "web", "")]


def expected_rows(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good, bad = ({doc for doc, *marks in labels if doc is not None and marks[k] == 1} for k in (0, 1))
    smallest = {}
    for doc, text, *_ in rows:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    parts = {}
    for doc, text, source, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc is not None and smallest[text] < doc,
        }
        parts.setdefault(source or "", []).append(({k for k, v in fails.items() if v}, doc in good, doc in bad))
    found = []
    for part, docs in parts.items():
        steps, share = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, own in enumerate(order, 1):
                gone = [x for x in left if own in x[0]]
                left = [x for x in left if own not in x[0]]
                share[own] += len(gone)
                redundant = sum(own in x[0] for x in docs) - len(gone)
                unique = sum(x[0] == {own} for x in docs)
                steps.append(("".join(order), step, own, len(left), len(gone), redundant, unique, sum(x[1] for x in gone), sum(x[2] for x in gone)))
        found += [(part, order, step, *counts, share[own]) for order, step, own, *counts in steps]
    return sorted(found)


def test_filter_interactions_match_running_the_filters(spark, save):
    rows = made_up_documents()
    labels = [(i, i % 3 == 0, i % 5 % 2) for i in range(0, 70, 2)] + [(2, 0, 1), (None, 1, 1), (4, None, None)]
    labels = [(doc, None if a is None else int(a), b) for doc, a, b in labels]
    root = save("documents", rows, DOCUMENTS)
    save("labels", labels, "doc_id long, quality int, toxic int")
    found = filter_interactions(spark, root).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
    assert sorted(map(tuple, found.collect())) == expected_rows(rows, labels)


def test_potential_gives_whole_shares():
    removed = np.array([[0, 5, 7, 9]])
    potential, scale = potentials(removed)
    assert scale == 2 and potential.tolist() == [[0, 10, 14, 21]]


def test_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], "part string, failed int"), "AB").count() == 0
