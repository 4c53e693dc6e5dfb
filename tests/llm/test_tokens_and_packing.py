"""Token counts against the tokenizer library, and packing round trips."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from almanac.llm import packing, token_counts
from almanac.llm.text_arrays import chunks

PIECES = ["ab", "B", " ", " ", "  ", "\n", "#", "é", "\t", "'s", "1", "<|endoftext|>", "́", "中", "😀", "　", ".", ",", "don't "]
SCHEMA = "doc_id long, text string, piece string"


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, sizes=(0, 3, 40, 3000)):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.choice(sizes))), "x") for i in range(120)]
    return rows, spark.createDataFrame([*rows, (999, None, None)], SCHEMA)


def _best_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, space in enumerate(free) if space >= length]
        if fitting:
            free[min(fitting, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return len(free)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, name):
    rows, docs = _docs(spark)
    library = Tokenizer.from_file(_path(name))
    expected = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t, _ in rows} | {999: 0}
    counted = token_counts.count_tokens(docs, _path(name), count="piece")
    assert {r["doc_id"]: r["piece"] for r in counted.collect()} == expected
    assert token_counts.count_tokens(docs.limit(0), _path(name)).count() == 0


def test_many_different_words_are_encoded_once():
    encoder = token_counts.SegmentEncoder(_path("word_bpe_49k.json"))
    asked = []
    encoder._encode = lambda segments: asked.extend(segments) or [[len(s)] for s in segments]
    texts = pa.array([" ".join(f"w{k}" for k in range(start, start + 1000)) for start in range(0, 500_000, 1000)])
    for _ in range(2):
        for part in chunks(texts, token_counts.SLICE_BYTES):
            for _, entry, sizes, _ in encoder.slices(part):
                assert (sizes[entry] == 1).all()
    assert len(asked) == len(set(asked)) >= 500_000


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", 3000)
    name = _path("word_bpe_49k.json")
    monkeypatch.setattr(token_counts, "_ENCODERS", {})
    library, rng = Tokenizer.from_file(name), random.Random(7)
    for _ in range(30):
        texts = [" ".join(f"w{rng.randrange(300)}" * rng.choice([1, 1, 1, 30]) for _ in range(rng.randrange(60))) for _ in range(5)]
        ids, counts = token_counts.text_ids(pa.array(texts), name)
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(e) for e in expected]
        kept = token_counts.encoder(name)
        assert len(kept._segments) == len(kept._entries) == len(kept._hashes) < 300


def test_packed_pieces_give_back_every_document(spark):
    rows, docs = _docs(spark)
    name = _path("word_bpe_49k.json")
    library = Tokenizer.from_file(name)
    expected = {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t, _ in rows} | {999: [0]}
    placed = packing.pack(packing.cut_documents(docs, name, capacity=512), capacity=512).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == expected
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= _best_fit_decreasing([r["length"] for r in placed], 512)


def test_the_pipeline_ends_with_the_token_ids(spark):
    rows, docs = _docs(spark)
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    ids = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        ids[r["doc_id"]] += np.frombuffer(bytes(r["ids"]), "<u4").tolist()
    assert ids == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t, _ in rows} | {999: [0]}


def test_repeated_rows_and_empty_tables_are_packed(spark):
    same = spark.range(50).select(F.lit(1).alias("doc_id"), F.lit(300).alias("length"), F.lit("x").alias("offset"))
    placed = packing.pack(same, capacity=1000)
    assert placed.count() == 50 and placed.select("sequence_id").distinct().count() == 17
    assert packing.pack(same.limit(0)).count() == 0
