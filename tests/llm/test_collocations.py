"""Phrase counts and scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

from support import data_dir

from almanac.llm import collocations

DOCS = "doc_id long, text string, lang string, n string"


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for m in range(1, 5):
                counts[lang or "und"].update(words[i : i + m] for i in range(len(words) - m + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        gone = set()
        for longer, f in frequent.items():
            for m in range(2, len(longer)):
                gone |= {p for i in range(len(longer) - m + 1) if 100 * f >= 80 * own[p := longer[i : i + m]]}
        scored = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_equal_to_plain_counting(spark):
    rng = random.Random(4)
    words = ["a", "B", "b", "é", "ab", "\x01", "c\x0bd", "x-y", "word"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([1, 5, 60]))) for _ in range(400)]
    texts += [None, "", " ", "...", "a b c d " * 50] + ["new york city hall is"] * 9
    rows = [(text, rng.choice(["en", "en", "de", None, "und"])) for text in texts]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], DOCS).repartition(5)
    for least, top in ((3, 10**6), (9, 15)):
        found = collocations.collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, least, top)


def test_slices_of_one_row(spark):
    # Every slice begins among phrases whose first words stand in earlier ones.
    text = "a b c d. a b c e. a b f. g b c d. a b. a"
    docs = spark.createDataFrame([(0, text, "en", "x")], DOCS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        found = collocations.collocations(docs, least=1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, found)) == plain_collocations([(text, "en")], 1, 2000)


def test_without_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(0, "a b", "en", "x")], DOCS)).collect() == []


def test_counts_that_pass_64_bits(spark):
    big = 1 << 60
    rows = [("en", "a", big + 7), ("en", "b", big + 7), ("en", "a b", big)]
    found = collocations.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert found["score"] == 2000000 * big // (2 * big + 14)


def test_given_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = [(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain_collocations(rows, 30, 2000)
