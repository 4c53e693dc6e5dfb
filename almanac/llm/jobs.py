"""The corpus operators applied to the tables of a data folder.

Each job takes (spark, data_dir), works on every whole text of its table and
returns one row per document, piece or match, with digests in place of long
texts. Labels are only ever learned from rows outside the job's held-out part.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (
    chat_format,
    collocations,
    decontamination,
    language_id,
    packing,
    personal_data,
    prefix_trie,
    quality_classifier,
    quality_rules,
    sharding,
    simhash_dedup,
    token_counts,
    toxicity,
)
from almanac.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SHARDS = 40


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(3, 1))
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels))
    return scored.select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(4, 2))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~_held_out(5, 0)))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "certain")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, and say what can be read back from the
    formatted text: its turns, and all text under the loss mask."""
    chats = chat_format.format_chats(turns).withColumn("formatted", chat_format.formatted_text(F.col("segments")))
    read = chats.withColumns(
        {"turns": chat_format.read_turns(F.col("formatted")), "learned": chat_format.loss_text(F.col("segments"))}
    )
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations, each with a digest of the
    conversations that end there."""
    paths = prefix_trie.conversation_paths(turns, conversations).checkpoint()
    ended = prefix_trie.prefix_trie(paths).join(prefix_trie.end_digests(paths), "node", "left")
    return ended.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > packing.CAPACITY).alias("over_limit"),
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The statistics are read several times, the texts once.
    stats = quality_rules.with_statistics(docs).drop("text").checkpoint()
    judged = quality_rules.judge(stats, quality_rules.fit_rules(stats, read_table(spark, data_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.fit_spans(docs)).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.strict & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s.strict)
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
