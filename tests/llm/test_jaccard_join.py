"""Groups of similar texts against a comparison of all pairs.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from farebox.llm import jaccard_join
from farebox.llm.jaccard_join import jaccard_groups

SCHEMA = "doc_id long, text string, digest string, node string, size string"


def plain_groups(rows, words=3, percent=90):
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            first[g] = min(doc_id, first.get(g, doc_id))
    return sorted((str(doc_id), len(s), str(first.get(g) if s else doc_id)) for (doc_id, _), s, g in zip(rows, sets, group))


def edited(pick, words, share):
    return " ".join(f"new{pick.randint(0, 10 ** 9)}" if pick.random() < share else word for word in words)


@pytest.mark.parametrize("small, cut_small", [(2, 6), (8, 40), (32, 2048)])
def test_groups_equal_a_comparison_of_all_pairs(spark, small, cut_small):
    pick = random.Random(small)
    texts = ["", None, " \t", "one", "ONE", "one two", "One two", "one two three", "É a b", "é a b"]
    common = [f"common{i}" for i in range(50)]
    for size in (12, 40, 200):
        base = [f"b{size}x{pick.randint(0, 300)}" for _ in range(size)]
        texts += [edited(pick, base, share) for share in (0, 0.005, 0.01, 0.02, 0.04) for _ in range(12)]
        # A chain: each text is a little further from the first.
        for i in range(0, size, 2):
            base = base[:i] + [f"changed{i}"] + base[i + 1:]
            texts.append(" ".join(base))
    # Different texts around one long passage.
    texts += [" ".join(common + [f"own{i}n{j}" for j in range(10)]) for i in range(40)]
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    rows += [rows[0], (None, texts[12]), (None, "no id here at all"), (5, "a repeated id of another text")]
    docs = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(3)
    found = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"]))
                   for r in jaccard_groups(docs, small=small, cut_small=cut_small).collect())
    assert found == plain_groups(rows)


def test_no_documents(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_only_share_a_passage_are_told_apart_by_their_sketches(spark, monkeypatch):
    def without_counters(docs, words):
        return np.zeros(1 << jaccard_join.SLOT_BITS, dtype=np.int64)

    def with_whole_sets(*args):
        raise AssertionError("whole sets were read")

    # All runs count as equally rare, so the passage brings all texts together.
    monkeypatch.setattr(jaccard_join, "run_counters", without_counters)
    monkeypatch.setattr(jaccard_join, "cut", with_whole_sets)
    passage = " ".join(f"common{i}" for i in range(60))
    rows = [(i, passage + "".join(f" own{i}n{j}" for j in range(60))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_groups(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(i, i) for i in range(100)]
