"""Fingerprints, Golay keys and components against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from almanac.llm import simhash_dedup as dedup
from almanac.llm.components import connected_components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min([found[b] for b in nodes if a == b or linked(a, b)])
            if least < found[a]:
                found[a], changed = least, True
    return found


def test_fingerprints_equal_the_definition():
    rng = random.Random(1)
    pieces = ["aB", "é", " ", "\n", "c", "\t", "Long"]
    texts = [None, "", " ", *("".join(rng.choices(pieces, k=rng.choice([2, 9, 40]))) for _ in range(300))]
    found = dedup.text_fingerprints(pa.array(texts)).to_pylist()
    assert [f & (2**64 - 1) for f in found] == [_fingerprint(t) for t in texts]


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    rng = np.random.default_rng(1)
    prints = rng.integers(-(2**63), 2**63 - 1, 500)
    for bits in (0, 1, 2, 3):
        others = prints.copy()
        for k in range(len(others)):
            for bit in rng.choice(64, bits, replace=False):
                others[k] ^= np.uint64(1 << int(bit)).astype(np.int64)
        pairs = zip(dedup._keys(prints, nearby=True), dedup._keys(others, nearby=False), strict=True)
        assert all(len(np.intersect1d(near, own)) for near, own in pairs)


def test_components_of_documents_equal_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=400)) for _ in range(6)]
    texts = {0: None, 1: "", 2: " \n"}
    for i in range(3, 80):  # copies with a word or two changed, and exact ones
        words = base[i % 6].split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "other"
        texts[i] = " ".join(words)
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    expected = _smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, simhash string")
    found = {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(docs).collect()}
    assert found == expected
    kept = dedup.drop_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values()) and kept.columns == docs.columns
    assert dedup.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_and_loops_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 91), (91, 92), (92, 90), (95, 95)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90, 92: 90}
