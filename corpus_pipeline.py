"""Turns raw documents into packed training sequences, stage by stage.

Low-quality documents go first, then near duplicates but for one of each
group, then documents that hold benchmark items. Personal data is replaced in
those that are left, and they are packed. The result of each stage is written
as Parquet in the shared folder and read again by the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.llm import decontamination, packing, personal_data, quality_classifier, simhash_dedup
from almanac.llm.jobs import tokenizer_path
from almanac.session import fresh_path
from almanac.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones. It learns from the
    labelled documents; those without a label are judged like all others."""
    model = quality_classifier.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.drop_low_quality(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor a slightly changed one."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs, personal_data.fit_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place."""
    return packing.pack(packing.cut_documents(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data redaction", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
