"""Round trips of formatted chats, and searches against brute force."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from support import data_dir

from almanac.llm import chat_format as chat
from almanac.llm import decontamination, personal_data


def test_formatted_chats_can_be_read_back(spark):
    rng = random.Random(2)
    # Invented turns full of control strings, escaped ones among them.
    bits = ["</s>", "[INST]", " ok", "\\", "<", "[", "<\\s>", "[\\\\INST]", "\n", "s>", "[/INST]", "é", "[ROLE]", "<s>"]
    roles = ["user", "assistant", "system", "tool", "a\nb[/ROLE]", "", None]
    rows, expected = [], {}
    for k in range(200):
        count = rng.randint(1, 6)
        own = [
            (k, i, rng.choice(roles) if k % 2 else ["user", "assistant"][i % 2], rng.choice([None, "", "".join(rng.choices(bits, k=5))]), "x")
            for i in range(count)
        ]
        rows += own
        expected[k] = [(r[2] or "", r[3] or "") for r in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    chats = chat.format_chats(turns).withColumn("formatted", chat.formatted_text(F.col("segments")))
    read = chats.select("conv_id", "in_order", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    found = read.collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == expected
    for r in found:
        assert r["loss"] == "".join(text for role, text in expected[r["conv_id"]] if role == "assistant")
        assert r["in_order"] or r["conv_id"] % 2
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_turn_order_follows_the_template(spark):
    orders = {"su": True, "suaua": True, "ua": True, "au": False, "uu": False, "sa": False, "usa": False}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(o, i, names[c], "x") for o in orders for i, c in enumerate(o)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r["conv_id"]: r["in_order"] for r in found} == orders


def _shingles(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def _best(document, item):
    wanted, all_, best = Counter(_shingles(item)), _shingles(document), 0
    n = sum(wanted.values())
    for i in range(max(1, len(all_) - n + 1)):
        window = Counter(all_[i : i + n])
        common = sum((wanted & window).values())
        best = max(best, common / max(1, n + sum(window.values()) - common))
    return best


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    items = {i: " ".join(rng.choices(words, k=rng.choice([20, 45, 60]))) for i in range(12)} | {50: "too short", 51: None}
    docs = {0: None, 1: ""}
    for i in range(2, 90):
        passage = items[i % 12].split()
        if i % 4 == 1:  # one word changed
            passage[rng.randrange(len(passage))] = "changed"
        if i % 4 == 2:  # the halves swapped
            passage = passage[len(passage) // 2 :] + passage[: len(passage) // 2]
        around = rng.choices(words, k=rng.choice([0, 30, 400]))
        docs[i] = " ".join([*around[:15], *(passage if i % 4 else passage[: len(passage) // 2]), *around[15:]])
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if _shingles(item) and _best(text, item) >= 0.8}
    table = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], "doc_id long, text string, similarity string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.benchmark_matches(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) > 40
    kept = decontamination.drop_contaminated(table, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(docs) - {d for d, _ in expected}
    assert decontamination.benchmark_matches(table.limit(0), benchmark).count() == 0


def test_items_with_a_changed_word_are_found_in_every_document(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choices([f"w{i}" for i in range(5000)], k=50)) for _ in range(20)]
    docs = []
    for i in range(1000):  # 41 of 51 shingles are left, a similarity just above 0.8
        passage = items[i % 20].split()
        passage[rng.randrange(4, 46)] = f"changed{i}"
        docs.append((i, " ".join(passage)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 20) for i in range(1000)}


def test_reordered_items_and_cut_ones_are_found(spark):
    rng = random.Random(4)
    items = [rng.choices([f"w{i}" for i in range(5000)], k=60) for _ in range(20)]
    around = [f"x{i}" for i in range(100)]
    docs = {}
    for i, item in enumerate(items):
        docs[i] = around + item[30:] + item[:30] + around
        docs[100 + i] = item[8:] + around  # the text starts, or ends, inside the item
        docs[200 + i] = around + item[:-8]
    table = spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.benchmark_matches(table, benchmark).collect()}
    assert set(found) == {(d, d % 100) for d in docs}
    # A window beyond the edge of the text is cut off there: 48 of 56 shingles are left.
    best = {d: _best(" ".join(words), " ".join(items[d % 100])) if d < 100 else 48 / 56 for d, words in docs.items()}
    assert all(abs(s - best[d]) < 1e-9 for (d, _), s in found.items())


_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "@", ".", "1", "25", "300", "-", " ", "+", "(", ")", "é", "a@b.c", "1234567", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
        found = [tuple(s) for s in personal_data.strict_spans(text)]
        assert [s for s in found if s[0] == "email"] == [("email", *m.span()) for m in _MAIL.finditer(text)]
        wanted = [("ip", *m.span()) for m in _ADDRESS.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in found if s[0] == "ip"] == wanted
    assert personal_data.passes_luhn("4539578763621486") and not personal_data.passes_luhn("4539578763621487")


def test_personal_data_is_found_and_replaced(spark):
    rng = random.Random(8)
    # Made-up addresses, numbers and access tokens.
    rows = [(0, None, 1), (1, "", 1), (2, "Nothing to see in version 4.0.", 1)]
    for i in range(3, 300):
        code = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, f'é write to p{i}@mail.example.com or +1 (555) 010-{i:04d}, token = "{code}" since 2019', 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    model = personal_data.fit_spans(docs)
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_spans(docs, model).collect()}
    assert [spans[i] for i in range(3)] == [[], [], []]
    # A token may hold digits that pass for a card number.
    assert all({"email", "phone", "secret"} == {s["kind"] for s in own} - {"card"} for i, own in spans.items() if i > 2)
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert [clean[i] for i in range(3)] == [None, "", rows[2][1]]
    assert clean[9] == 'é write to <email> or <phone>, token = "<secret>" since 2019'
    assert personal_data.fit_spans(docs.limit(0)).trees is None


def test_a_few_tokens_are_replaced_in_a_small_corpus(spark):
    rng = random.Random(9)
    # Made-up access tokens, and identifiers that are none.
    codes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(12)]
    rows = [(i, f'set token = "{code}" here') for i, code in enumerate(codes)]
    rows += [(i, f"see chapter-{i}-of-the-long-guide for more") for i in range(12, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.fit_spans(docs)).collect()}
    assert clean == {i: 'set token = "<secret>" here' if i < 12 else text for i, text in rows}


def test_long_tokens_are_replaced_whole(spark):
    rng = random.Random(10)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
    rows = []
    for i in range(60):  # made-up signed web tokens with payloads of up to 3,000 characters
        token = ".".join("".join(rng.choices(letters, k=k)) for k in (36, rng.choice([200, 3000]), 43))
        rows.append((i, f'token = "{token}" ends' if i % 2 else f"see chapter-{i}-of-the-long-guide for more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.fit_spans(docs)).collect()}
    assert clean == {i: 'token = "<secret>" ends' if i % 2 else text for i, text in rows}


def test_phone_numbers_without_a_plus_sign_are_replaced(spark):
    # Made-up phone numbers, and order numbers that are none.
    rows = [(i, f"please call (555) 010-{i:04d} today") for i in range(100)]
    rows += [(i, f"you can reach them under 555-010-{i:04d} today") for i in range(100, 200)]
    rows += [(i, f"order {i * 7919:09d} was sent") for i in range(200, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.fit_spans(docs)).collect()}
    assert {clean[i] for i in range(100)} == {"please call <phone> today"}
    assert {clean[i] for i in range(100, 200)} == {"you can reach them under <phone> today"}
    assert all(clean[i] == text for i, text in rows[200:])


def test_thresholds_start_from_the_usual_one():
    none, some = np.zeros(personal_data.STEPS + 1), np.zeros(personal_data.STEPS + 1)
    assert personal_data._threshold(none, none) == personal_data.USUAL_THRESHOLD
    some[700] = 10_000
    assert personal_data._threshold(none, some) <= 0.7
    assert personal_data._threshold(some, none) > 0.7


def test_same_answers_from_a_small_and_a_larger_corpus(spark):
    # Made-up number and key.
    texts = {"please call (555) 010-1234": "please call <phone>", 'export API_KEY="0123456789abcdef0123456789abcdef"': 'export API_KEY="<secret>"',
             "version 12345678 of 20210304": "version 12345678 of 20210304"}
    asked = spark.createDataFrame([(t,) for t in texts], "text string")
    for folder in ("sf0.01", "sf0.1"):
        model = personal_data.fit_spans(spark.read.parquet(f"{data_dir(folder)}/documents.parquet"))
        assert {r["text"] for r in personal_data.redact(asked, model).collect()} == set(texts.values())


def test_overlapping_spans_as_one_by_one():
    rng = random.Random(11)
    for _ in range(300):
        spans = [personal_data.Span("x", s, s + rng.randint(1, 12)) for s in rng.choices(range(60), k=25)]
        own, plain = personal_data._Taken(spans[:6]), list(spans[:6])
        for span in spans[6:]:
            met = [t for t in plain if t.start < span.end and span.start < t.end]
            fits = all(span.start <= t.start and t.end <= span.end and t[1:] != span[1:] for t in met)
            assert own.add(span) == fits
            plain += [span] if fits else []
