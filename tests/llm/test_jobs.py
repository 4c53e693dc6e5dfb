"""The columns that jobs derive for a data folder, against plain Python."""

import hashlib
import os
import random
import zlib

import corpus_pipeline
import pytest
from support import data_dir

from almanac.llm import jobs
from almanac.session import fresh_path

DOCUMENTS = "doc_id long, text string, lang string, source string"
WORDS = "river stone light paper green winter music table garden silver open quiet".split()


@pytest.fixture(scope="module")
def small(spark):
    """A data folder of made-up documents with odd rows among them."""
    rng, base = random.Random(10), fresh_path(spark, "small_documents")
    texts = [None, "", " \n ", "12: 345 --", *(" ".join(rng.choices(WORDS, k=rng.randint(5, 60))) for _ in range(296))]
    texts[20] = texts[21] = texts[22]
    rows = [(i, t, rng.choice(["en", "de", None]), "web") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, dict(enumerate(texts))


def _crc(value):
    return zlib.crc32(str(value).encode())


@pytest.mark.parametrize(
    "job,parts,part,limit", [(jobs.quality_scores_job, 3, 1, 0.5), (jobs.toxicity_scores_job, 4, 2, 0.3)], ids=["quality", "toxicity"]
)
def test_scores_say_which_documents_were_held_out(spark, small, job, parts, part, limit):
    folder, texts = small
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (_crc(r.doc_id) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)


def test_languages_of_texts_without_letters_are_undetermined(spark, small):
    folder, texts = small
    rows = {r.doc_id: r for r in jobs.languages_job(spark, folder).collect()}
    assert set(rows) == set(texts)
    assert all(r.held_out == (_crc(i) % 5 == 0) for i, r in rows.items())
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 3}


def test_fingerprints_are_hex_and_copies_share_a_component(spark, small):
    rows = {r.doc_id: r for r in jobs.near_duplicates_job(spark, small[0]).collect()}
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 and r.fingerprint == r.fingerprint.lower() for r in rows.values())
    assert {rows[i].component_id for i in (20, 21, 22)} == {20}
    assert {(rows[i].fingerprint, rows[i].component_id) for i in (0, 1, 2)} == {("0" * 16, 0)}


def test_shards_name_each_text_by_its_digest(spark, small):
    folder, texts = small
    rows = jobs.document_shards_job(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, _crc(t or "")) for i, t in texts.items()
    }
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}


def test_personal_data_digest_lists_the_strict_spans(spark, small):
    folder, texts = small
    base = fresh_path(spark, "addresses")
    # Made-up addresses and numbers.
    made = [(1, "mail a.b@example.org or 10.0.0.7 now", "en", "w"), (2, None, "en", "w"), (3, "é +1 555 010 1234 5", "en", "w")]
    spark.createDataFrame(made, DOCUMENTS).write.parquet(f"{base}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data_job(spark, base).collect()}
    strict = {1: "email:5:20,ip:24:32", 2: "", 3: "phone:2:19"}
    assert {i: r.base_sha256 for i, r in rows.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in strict.items()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 1)]
    assert all(set(strict[i].split(",")) <= set(r.spans.split(",")) for i, r in rows.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_keeps_good_documents_once_and_copes_with_none(spark):
    source, root = data_dir("sf0.01"), fresh_path(spark, "pipeline_inputs")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    copies = docs.withColumn("doc_id", docs.doc_id + 10_000_000)
    docs.union(copies).write.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{source}/labels.parquet").where("quality = 0").collect()}
    assert kept and max(kept) < 10_000_000
    assert len(kept & bad) <= 0.1 * len(bad)

    nothing = fresh_path(spark, "pipeline_without_documents")
    for name in ("labels", "benchmark", "documents"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{nothing}/{name}.parquet")
    assert corpus_pipeline.run(spark, nothing).count() == 0
