"""The filter audit against filters applied one after the other.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from farebox.llm.filter_audit import audit_filters, positional_counts

DOCUMENTS = "doc_id long, text string, source string, word string, good string"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(text: str) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def plain_audit(docs, labels):
    """Every order applied to every part, filter by filter."""
    table = []
    for doc_id, text, source in docs:
        bad = fails(text or "")
        bad["E"] = doc_id is not None and any(
            other is not None and other < doc_id and (t or "") == (text or "") for other, t, _ in docs)
        table.append((source or "", {f for f in bad if bad[f]},
                      any(i == doc_id and q == 1 for i, q, _ in labels if i is not None),
                      any(i == doc_id and t == 1 for i, _, t in labels if i is not None)))
    out, shares = [], {}
    for part in {row[0] for row in table}:
        for order in permutations("ABCDE"):
            left = [row for row in table if row[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                failing = [row for row in table if row[0] == part and letter in row[1]]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                            sum(row[1] == {letter} for row in failing), sum(row[2] for row in gone),
                            sum(row[3] for row in gone)))
    return {(*row, shares[row[0], row[1][row[2] - 1]]) for row in out}


def test_audit_equals_filters_in_every_order(spark):
    pick = random.Random(5)
    texts = ["", None, " \n", "A", "x " * 250, "é" * 40]
    for _ in range(150):
        words = [f"w{pick.randint(0, pick.choice([20, 5000]))}" for _ in range(pick.choice([5, 199, 200, 260]))]
        text = pick.choice(["", "Aa ", "TITLE IN CAPITALS " * 4, "$ "]) + " ".join(words)
        texts += [text] * pick.choice([1, 1, 3])
    docs = [(i if pick.random() < 0.9 else pick.choice([None, 3, 7]), text, pick.choice(["a", "a", "b", "", None]))
            for i, text in enumerate(texts)]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 140, 2)] + [(None, 1, 1), (2, 1, 1)]
    docs.append(docs[9])
    rows = audit_filters(spark.createDataFrame([(*d, "x", "x") for d in docs], DOCUMENTS).repartition(3),
                         spark.createDataFrame([(*row, "x") for row in labels], LABELS))
    assert rows.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                            "good_lost", "toxic_lost", "shapley"]
    found = [tuple(row) for row in rows.collect()]
    assert len(found) == 3 * 600
    assert set(found) == plain_audit(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0


def test_positional_counts_equal_a_plain_sum():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.int64)
    for n in (0, 1, 2, 3, 1001):
        assert positional_counts(words[:n], 32).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]
