"""Product quantisation against plain Python integers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from farebox.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Codes and codebooks by loops over Python integers."""
    kept = [(i, [math.floor(256 * x) for x in np.array(v, dtype=np.float32).tolist()], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    length = max(len(v) for _, v, _ in kept)
    width = -(-length // parts)
    kept = [(i, v + [0] * (width * parts - len(v)), label) for i, v, label in kept]
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda r: (kept[r][0] is None, kept[r][0] or 0, kept[r][1]))[:entries]
    books = [[cut[r][p] for r in order] for p in range(parts)]

    def near(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            groups = {}
            for row in cut:
                groups.setdefault(near(row[p], p)[1], []).append(row[p])
            new.append([[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(books[p])])
        books = new
    found = [(i, bytes(near(row[p], p)[1] for p in range(parts)), sum(near(row[p], p)[0] for p in range(parts)), label)
             for (i, _, label), row in zip(kept, cut)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted((str(i), code, error, sum(e for _, _, e, other in found if other == label))
                  for i, code, error, label in found), hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_integers(spark):
    pick = random.Random(7)
    for length, scale, entries in ((16, 1, 5), (10, 1, 4), (8, 60_000, 300 // 30)):
        rows = [(i, [pick.gauss(0, scale) for _ in range(length)], pick.choice([None, 1, 2])) for i in range(60, 0, -1)]
        rows += [rows[3], (3, [0.5] * length, 1), (None, [0.25] * length, 2), (200, [0.1] * (length - 3), None),
                 (201, None, 1), (202, [None] * length, 1), (203, [float("nan")] * length, 1),
                 (204, [float("-inf")] + [0.0] * (length - 1), 1)]
        docs = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA).repartition(3)
        coded, books = vector_codes.compress(docs, parts=4, entries=entries)
        found = sorted((str(r["vec_id"]), bytes(r["code"]), r["error"], r["label_error"]) for r in coded.collect())
        assert (found, books.sha256()) == plain_codes(rows, 4, entries, 2)


def test_products_are_exact_for_large_integers():
    values = np.random.default_rng(2).integers(-(1 << 29), 1 << 29, (40, 5))
    expected = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in values] for a in values]
    assert vector_codes.exact_products(values, values).tolist() == expected


def test_empty_tables_and_huge_components(spark):
    coded, _ = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0
    huge = spark.createDataFrame([(i, [s * 3e38] * 4, None, "", "") for i, s in enumerate([1, -1, 1])], SCHEMA)
    rows = vector_codes.compress(huge, parts=2, entries=1)[0].collect()
    assert len(rows) == 3 and all(r["error"] >= 0 for r in rows)
