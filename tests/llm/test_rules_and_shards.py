"""Rule statistics by brute force, forest verdicts, and shard balance."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from almanac.llm import quality_rules as rules
from almanac.llm import sharding


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_statistics_equal_brute_force():
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(["a", "b", " ", " ", "\n", "#", "é", "\t"], k=rng.choice([3, 40, 90]))) for _ in range(600))]
    assert rules.text_statistics(pa.array(texts)).to_pylist() == [_statistics(t) for t in texts]


def test_pages_with_many_repeated_lines_can_be_rejected(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(400)]
    made = []  # (doc_id, text, good)
    for i in range(600):
        bad = i % 20 == 0
        lines = [" ".join(rng.sample(words, 9)) for _ in range(rng.randint(8, 12))]
        made.append((i, ("\nreply\n" if bad else "\n").join(lines), int(not bad)))
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    stats = rules.with_statistics(docs).checkpoint()
    judged = rules.judge(stats, rules.fit_rules(stats, docs.select("doc_id", "quality")))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == set(range(0, 600, 20))


def test_odd_texts_are_rejected_and_ordinary_ones_kept(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9))) for _ in range(400)]
    made = []  # (doc_id, text, good)
    for i in range(1000):
        bad = i % 20 == 0
        made.append((i, " ".join(w + ("|##" if bad else "") for w in rng.sample(words, 60)), int(not bad)))
    docs = spark.createDataFrame([*made, (2000, None, None), (2001, "few words", None)], "doc_id long, text string, quality int")
    stats = rules.with_statistics(docs).checkpoint()
    judged = rules.judge(stats, rules.fit_rules(stats, docs.select("doc_id", "quality")))
    verdicts = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert not verdicts[2000] and not verdicts[2001]
    assert sum(verdicts[i] for i, _, good in made if good) >= 940  # of 950
    assert not any(verdicts[i] for i, _, good in made if not good)
    empty = stats.limit(0)
    assert rules.judge(empty, rules.fit_rules(empty, docs.select("doc_id", "quality"))).count() == 0


def test_shards_are_even_gapless_and_whole_with_a_hot_text(spark):
    # A third of all rows are copies of one text; one text is null.
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.lit("copy " * 20)).when(F.col("id") != 1, F.repeat(F.lit("é"), (F.col("id") % 90).cast("int"))).alias("text"),
        F.lit("x").alias("shard"),
    )
    for range_bytes in (1 << 30, 5_000):
        rows = sharding.assign_shards(docs, 7, range_bytes=range_bytes).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(3000))
        assert all(r["size"] == len((r["text"] or "").encode()) + 16 for r in rows)
        sizes, slots = Counter(), {}
        for r in rows:
            sizes[r["shard"]] += r["size"]
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 400
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0


def test_groups_of_equal_texts_stay_whole(spark):
    # Groups of 1 to 60 copies, a few of them nearly as large as a shard.
    made = [(f"{group} " + "word " * (group % 7 * 9), copy) for group in range(300) for copy in range(60 if group % 50 == 3 else group % 4 + 1)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string")
    for range_bytes in (1 << 30, 2_000):
        rows = sharding.assign_shards(docs, 9, range_bytes=range_bytes).collect()
        assert sorted((r["doc_id"], r["text"]) for r in rows) == [(i, text) for i, (text, _) in enumerate(made)]
        shards, sizes, slots = {}, Counter(), {}
        for r in rows:
            shards.setdefault(r["text"], set()).add(r["shard"])
            sizes[r["shard"]] += r["size"]
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert all(len(own) == 1 for own in shards.values())
        assert max(sizes.values()) - min(sizes.values()) <= 700 and len(sizes) == 9
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
