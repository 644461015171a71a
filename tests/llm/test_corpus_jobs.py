"""Corpus operators against brute force, library results and round trips.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import (
    bpe, exact_dedup, licenses, personal_data, quality, simhash, source_mixing, syncmers,
    token_counts, token_files)
from farebox.llm.components import components
from farebox.llm.token_counts import TokenCounter
from farebox.session import new_work_dir, written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_texts(n: int, seed: int = 4) -> list[str]:
    pick = random.Random(seed)
    letters = "abcdeÉΣ'st 1½\n\t<|>.,!  \x1f漢🎉İ"
    return ["", "  ", "one", "a  <|endoftext|> B", "x" * 3000, "ab " * 2000,
            *("".join(pick.choices(letters, k=pick.randint(0, 80))) for _ in range(n))]


def table(spark, texts, ids=None, sources=None):
    """Documents with a column whose name results use too."""
    ids = ids or range(len(texts))
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, "en", s, 0, "clash") for i, t, s in zip(ids, texts, sources)],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls in every column, a repeated row and a repeated id."""
    return spark.createDataFrame(
        [(1, "a b c d e", "en", "s", 9, "x"), (1, "a b c d e", "en", "s", 9, "x"), (1, "other", None, None, 5, "x"),
         (None, "a b c d e", "en", "s", 9, "x"), (None, None, None, None, None, None), (2, "", "en", "t", 0, "x")],
        SCHEMA)


def test_bpe_equals_library_and_decodes(spark):
    texts = mixed_texts(400)
    library = Tokenizer.from_file(WORDS)
    rows = bpe.decode(bpe.encode(table(spark, texts), WORDS), WORDS).collect()
    expected = library.encode_batch(texts, add_special_tokens=False)
    for row in rows:
        assert row["ids"] == expected[row["doc_id"]].ids
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does():
    # No script lies beyond these code points.
    letters = [chr(c) for c in range(0x33480) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}B{c}'s{c}1" for c in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    expected = [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    for encoder in (bpe._encoder(WORDS), token_files._encoder(WORDS)):
        for i in range(0, len(texts), 100):
            assert encoder.encode(pa.array(texts[i:i + 100])).to_pylist() == expected[i:i + 100]


def test_token_counts_do_not_depend_on_chunks():
    texts = mixed_texts(600, seed=9)
    expected = [len(e) for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    for chunk, overlap in ((30, 3), (16_384, 256)):
        assert TokenCounter(BYTES, chunk, overlap).count(pa.array(texts)).tolist() == expected


def test_token_files_round_trip(spark):
    texts = mixed_texts(60)
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, texts), folder, WORDS, end_id=2)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)
    start = 0
    for i, (row, e) in enumerate(zip(rows, expected, strict=True)):
        assert (row["doc_id"], row["start"]) == (i, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*e.ids, 2]
        start += len(e.ids) + 1


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(2)
    base = [f"w{pick.randint(0, 999)}" for _ in range(300)]
    texts = ["", None, "one two", "One\ttwo", *(" ".join(
        base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 5)), *mixed_texts(40)]

    def mark(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42)
                  for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(text) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {(r["doc_id"], r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in rows} \
        == set(zip(range(len(texts)), marks, group))


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    parts = {}
    for row in found:
        parts.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(len, parts.values())) == [2, 30, 41]


def test_exact_duplicates_and_a_second_batch(spark):
    texts = ["a  b", "a b", None, "", " ", "c", "a\nb"]
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets=4)
    rows = {r["doc_id"]: r for r in exact_dedup.deduplicate(table(spark, texts), index).collect()}
    assert [rows[i]["keep_id"] for i in range(7)] == [0, 0, 2, 2, 4, 5, 0]
    assert [rows[i]["group_size"] for i in range(7)] == [3, 3, 2, 2, 1, 1, 3]
    assert [i for i in range(7) if rows[i]["kept"]] == [0, 2, 4, 5]
    assert rows[0]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()
    later = exact_dedup.deduplicate(table(spark, ["c", "new"], ids=[50, 51]), index).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later} == {(50, 5, False), (51, 51, True)}
    assert index.rows().count() == 5


def test_a_batch_that_runs_again_keeps_the_same_documents(spark):
    before = {t.name for t in spark.catalog.listTables()}
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets=4)
    exact_dedup.deduplicate(table(spark, ["old"], ids=[1]), index, "first")
    docs = table(spark, ["old", "a", "a", "b"], ids=[2, 3, 4, 5])
    # The first run stops after the index was written: nobody reads its result.
    exact_dedup.deduplicate(docs, index, "second")
    again = exact_dedup.deduplicate(docs, index, "second").collect()
    assert {(r["doc_id"], r["keep_id"]) for r in again if r["kept"]} == {(3, 3), (5, 5)}
    assert {t.name for t in spark.catalog.listTables()} == before and index.rows().count() == 3


def test_mix_meets_targets(spark):
    pick = random.Random(8)
    texts = ["w " * pick.randint(0, 40) for _ in range(900)]
    sources = [pick.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = table(spark, texts, sources=sources)
    rows = source_mixing.mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mixing.mix(docs).collect()))
    assert len(rows) == len(texts)
    size, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["copies"] <= 2 and r["size"] == len(texts[r["doc_id"]].split())
        size[r["source"]] = size.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for name in size:
        assert target[name] <= 2 * size[name] + 1e-6
        assert abs(taken[name] - target[name]) <= 40


def plain_spans(text):
    def luhn(number):
        return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d)
                   for i, d in enumerate(reversed(number))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_personal_data_spans_equal_plain_patterns(spark):
    pick = random.Random(6)
    texts = ["", "é a@b.com_foo@c.de", "1.2.3.4.5.6.7.8 001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1111-2",
             "1" * 20_000, "a" * 20_000, "a@b.c " * 700,
             *("".join(pick.choices("ab1234567890@.+- ()_é", k=pick.randint(0, 70))) for _ in range(500))]
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        found = [tuple(s) for kind in ("email", "ip", "card", "phone") for s in row[kind]]
        assert found == plain_spans(texts[row["doc_id"]])


def test_account_numbers_and_credentials_need_confirmation(spark):
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    rows = personal_data.find_personal_data(table(spark, [
        "DE89370400440532013000", "DE88370400440532013000", f'token = "{key}"', f"commit {key}"])).collect()
    assert {r["doc_id"]: (len(r["iban"]), len(r["secret"])) for r in rows} \
        == {0: (1, 0), 1: (0, 0), 2: (0, 1), 3: (0, 0)}


def test_account_numbers_end_at_the_length_of_their_country(spark):
    number = "DE89 3704 0044 0532 0130 00"
    texts = [f"IBAN {number}{after}" for after in ("", " BIC COBADEFFXXX", " 2024-01-01", " I will", ".")]
    for row in personal_data.find_personal_data(table(spark, [*texts, f"IBAN {number}1"])).collect():
        assert [(s["start"], s["end"]) for s in row["iban"]] == ([(5, 32)] if row["doc_id"] < 5 else [])


def test_credentials_of_any_length(spark):
    # Made-up credentials.
    values = ["hunter2", "a1" * 20, "b2" * 60]
    texts = [f'{name}{value}"' for value in values for name in ('token = "', '"API_KEY": "', "commit ")]
    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        text = texts[row["doc_id"]]
        assert [text[s["start"]:s["end"]] for s in row["secret"]] \
            == ([] if text.startswith("commit") else [values[row["doc_id"] // 3]])


def test_fingerprints_follow_neighbours_and_edits(spark):
    texts = [" ".join(f"{c}{i}" for i in range(200)) for c in "abc"] + ["", "x"]
    rows = {r["doc_id"]: r for r in syncmers.compare_with_edits(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        half, after = len(text) // 2, texts[i - 1]
        assert rows[i]["edited"] == text[:len(text) - half] + after[:half]
    assert 0.2 < rows[1]["near_edited"] < 0.5 and rows[1]["near_next"] == 0


def test_fingerprints_keep_every_anchor_of_long_texts(spark):
    shared = " ".join(f"s{i}" for i in range(50))
    texts = [" ".join([*(f"{c}{i}" for i in range(3000)), shared]) for c in "ab"]
    rows = {r["doc_id"]: r for r in syncmers.compare_with_edits(table(spark, texts)).collect()}
    marks = []
    for i, text in enumerate(texts):
        hashes = [xxhash.xxh64_intdigest(w, 42) for w in text.split()]
        hashes = [h - (h >> 63 << 64) for h in hashes]
        runs = [j for j in range(len(hashes) - 2) if min(hashes[j:j + 3]) != hashes[j + 1]]
        assert [m["word"] for m in rows[i]["fingerprint"]] == runs
        marks.append({m["anchor"] for m in rows[i]["fingerprint"]})
    assert len(marks[0] & marks[1]) > 20
    assert rows[0]["near_next"] == pytest.approx(len(marks[0] & marks[1]) / len(marks[0] | marks[1]))


def test_neighbours_are_sorted_in_ranges_of_like_size(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "BLOCK", 50)
    ids = [*range(600), 10 ** 12, *[700] * 300, *[None] * 300]
    docs = table(spark, [f"t{i:04}" for i in range(len(ids))], ids=ids)
    sizes = docs.groupBy(syncmers.id_ranges(docs)).count().collect()
    assert max(r["count"] for r in sizes) < 150
    rows = syncmers.with_next(docs).collect()
    after = {r["text"]: r["next_text"] for r in rows}
    assert len(rows) == len(after) == len(set(after.values())) == len(ids)
    assert all(after[f"t{i:04}"] == f"t{i - 1:04}" for i in range(1, 600))
    walk = ["t0600"]
    while len(walk) < len(ids):
        walk.append(after[walk[-1]])
    order = [ids[int(text[1:])] for text in walk]
    assert order == sorted(order, key=lambda i: -1 if i is None else i, reverse=True)


def test_quality_is_learned_from_other_documents(spark):
    pick = random.Random(3)
    good = [" ".join(pick.choices(["river", "Stone", "walks", "home."], k=pick.randint(1, 60))) for _ in range(150)]
    junk = [" ".join(w + "$$$" for w in text.split()).upper() for text in good]
    docs = table(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    rows = quality.score(docs, quality.train(docs, labels)).collect()
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1]
    right = sum((r["score"] >= 0.5) == (r["doc_id"] < 150) for r in held)
    assert len(held) > 50 and right / len(held) > 0.95


def test_license_notices(spark):
    rows = licenses.find_licenses(table(spark, [
        "Some text.\nRELEASED under the MIT-License!\nMore.", "The license plate was released.",
        "Permission is hereby granted, free\nof charge. " + licenses.TEMPLATES[4][1][36:]])).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == {(0, "MIT"), (2, "MIT")}


def test_related_licenses_are_told_apart(spark):
    texts = {f"This work is licensed under the GNU {name}General Public License, version 3.": code
             for name, code in (("", "GPL-3.0"), ("Lesser ", "LGPL-3.0"), ("Affero ", "AGPL-3.0"))}
    texts |= {"Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Released under the ISC License.": "ISC",
              "This is free and unencumbered software released into the public domain.": "Unlicense"}
    rows = licenses.find_licenses(table(spark, list(texts))).collect()
    assert {r["doc_id"]: r["license"] for r in rows} == dict(enumerate(texts.values()))


def test_notices_among_other_words(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    lesser = "This work is licensed under the GNU Lesser General Public License, version 3."
    filler = "and so the river went on " * 40
    rows = licenses.find_licenses(table(spark, [
        f"Copyright 2020 Foo Inc. All rights reserved. {apache}", f"{filler}{apache} {filler}{lesser} {filler}",
        f"{apache}\n{filler}", filler])).collect()
    assert sorted((r["doc_id"], r["license"], r["similarity"]) for r in rows) \
        == [(0, "Apache-2.0", 1.0), (1, "Apache-2.0", 1.0), (1, "LGPL-3.0", 1.0), (2, "Apache-2.0", 1.0)]


def test_odd_and_empty_tables_give_defined_results(spark, odd_rows):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for docs, n in ((odd_rows, 6), (odd_rows.limit(0), 0)):
        index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets=2)
        found = exact_dedup.deduplicate(docs, index).collect()
        assert len(found) == n and sum(r["kept"] for r in found) == (3 if n else 0)
        for result in (
                simhash.near_duplicates(docs), bpe.decode(bpe.encode(docs, WORDS), WORDS),
                syncmers.compare_with_edits(docs), token_counts.count_tokens(docs, BYTES),
                quality.score(docs, quality.train(docs, labels)), personal_data.find_personal_data(docs),
                source_mixing.mix(docs)):
            assert len(result.collect()) == n
        folder = new_work_dir(spark, "token-files")
        token_files.write_token_files(docs, folder, WORDS, end_id=2)
        assert token_files.read_token_files(spark, folder).count() == n
        assert licenses.find_licenses(docs).count() == 0


def test_fingerprint_cells_are_not_broadcast(spark):
    """A small file of fingerprints still has 70 cells for each of them."""
    points = simhash.written(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "points")
    plan = simhash.linked(points, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_near_duplicates_broadcasts_no_table(spark, monkeypatch):
    """Each table in it grows with the documents, however small its files are."""
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for name in ("farebox.llm.simhash", "farebox.llm.components"):
        monkeypatch.setattr(f"{name}.written", lambda df, *a: written(planned(df), *a))
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 10)]
    planned(simhash.near_duplicates(table(spark, texts)))
    assert sum("SortMergeJoin" in plan for plan in plans) >= 6
    assert not any("Broadcast" in plan for plan in plans)
