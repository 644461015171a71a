"""The corpus pipeline stage by stage, and the jobs' digest columns, on small
made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import queries
from farebox.session import new_work_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "copies string, score string, row string, document string")
COLUMNS = [part.split()[0] for part in SCHEMA.split(",")]


def sample(pick: random.Random) -> list[tuple]:
    good = [" ".join(pick.choices(["river", "Stone", "walks", "home.", "light", "over"], k=pick.randint(30, 60)))
            for _ in range(120)]
    junk = [" ".join(w + "$$$" for w in text.split()).upper() for text in good[:60]]
    texts = [*good, *junk, *good[:30], "", None, " "]
    rows = [(i, text, "en", f"s{i % 3}", 0, "c", "s", "r", "d") for i, text in enumerate(texts)]
    return [*rows, (None, good[40], None, None, None, None, None, None, None), rows[5]]


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with documents in several files, and labels."""
    path = new_work_dir(spark, "sample")
    rows = sample(random.Random(1))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int") \
        .write.parquet(os.path.join(path, "labels.parquet"))
    return path


def as_text(rows) -> list[str]:
    return sorted(str(tuple(row)) for row in rows)


def test_stages_keep_whole_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = docs.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == COLUMNS, name
        after = result.collect()
        assert set(as_text(after)) <= set(as_text(before)), name
        texts = [r["text"] or "" for r in after]
        if name == "quality classifier":
            assert sum("$$$" in t for t in texts) == 0 and sum("river" in t for t in texts) >= 150
        elif name == "exact dedup":
            normal = [" " if t.isspace() else t for t in texts]
            assert len(normal) == len(set(normal)) == len({" " if (r["text"] or "").isspace() else r["text"] or ""
                                                           for r in before})
        docs = spark.createDataFrame(after, SCHEMA)
        before = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(encoded) == len(before)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_verdicts_hold_when_files_are_split_anew(spark, folder, stage):
    """Rows keep their verdict when the table is split differently after it."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    expected = as_text(stage(spark, docs, folder).collect())
    result = stage(spark, docs, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = as_text(result.select("*").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == expected


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_digest_columns_equal_plain_python(spark, folder):
    texts = {(r["doc_id"], r["text"] or "") for r in spark.read.parquet(
        os.path.join(folder, "documents.parquet")).collect()}
    path = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(os.path.join(path, "word_bpe_49k.json"))
    units = Tokenizer.from_file(os.path.join(path, "byte_bpe_50k.json"))

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {key: words.encode(key[1], add_special_tokens=False).ids for key in texts}
    found = {tuple(r) for r in queries.encoded_documents(spark, folder).collect()}
    assert found == {(key[0], len(i), sha(" ".join(map(str, i))), sha(words.decode(i, skip_special_tokens=False)))
                     for key, i in ids.items()}
    found = {tuple(r) for r in queries.document_token_counts(spark, folder)
             .select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()}
    counts = {key: len(units.encode(key[1], add_special_tokens=False).ids) for key in texts}
    assert found == {(key[0], len(key[1].encode()), n, n > 1024) for key, n in counts.items()}
    found = {(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in queries.token_file_round_trip(spark, folder).collect()}
    assert found == {(key[0], len(i) + 1, zlib.crc32(b"".join(t.to_bytes(4, "little") for t in [*i, 2])))
                     for key, i in ids.items()}
