"""Personal data in texts: strict patterns and boosted trees over candidates.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Loose generators propose many more spans, which may overlap: runs of digits in
any grouping, anything around an @, and long codes such as access tokens.
Gradient boosted trees judge these by their form and by the words before them.
They learn from the candidates themselves: those that a strict rule, a telling
word right before them (``call``, ``token =``) or the usual form of a phone
number confirms are the positive examples, all others the negative ones.
Confirmed ones are also learned in other forms, such as a phone number without
its country code. A checksum or a number range is never a feature. Each kind has
its own threshold: it starts from a usual one, and the candidates of all
documents that the trees did not learn from move it, the more of them the further. A span above it is added unless it overlaps another one; it may hold
strict ones, as an access token may hold what looks like a card number.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

#: About how many documents the trees are fitted on for each kind and label.
TRAINING_DOCS = 3_000
#: Most examples that one document gives for each of these.
EXAMPLES = 4
ROUNDS, DEPTH, RATE = 40, 3, 0.3
#: Least share of true spans above a threshold.
PRECISION = 0.98
#: The threshold of a kind without candidates, and how many candidates weigh as much as it.
USUAL_THRESHOLD, USUAL_WEIGHT = 0.9, 30
#: Chances are counted in steps of one in so many.
STEPS = 1_000

_MAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANYTHING = re.compile(r"[0-9@]")
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])+")
_LOOSE_MAIL = re.compile(r"[^\s@<>()\[\]\"',;]{1,64}@[^\s@<>()\[\]\"',;]{1,255}")
# Of any length; the parts of a signed web token are joined by dots.
_CODE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+")
_NAMED_CODE = re.compile(r"(?:token|secret|password|passwd|api_?key|access_?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?$", re.IGNORECASE)

_LINK = r"(?:\s+(?:me|us|at|is|on|no\.?|number))*[\s:=#.]{1,3}$"
_TOLD = {
    "email": re.compile(r"\b(?:e-?)?mail" + _LINK, re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex)" + _LINK, re.IGNORECASE),
    "phone": re.compile(r"\b(?:(?:tele)?phone|tel|mobile|fax|call)" + _LINK, re.IGNORECASE),
    "secret": _NAMED_CODE,
}
_NEAR = re.compile(r"\b(?:e-?mails?|cards?|visa|(?:tele)?phones?|tel|mobile|fax|call)\b", re.IGNORECASE)
_GROUPED_PHONE = re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}")
_COUNTRY_CODE = re.compile(r"^\+[0-9]{1,3}[\x20.-]?")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _mails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _MAIL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        # Nothing before this @ can belong to a later address.
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 1) % 9 + 1 if digit else 0
    return total % 10 == 0


def _is_address(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, leftmost first within each kind."""
    found = list(_mails(text))
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if _is_address(m[0])]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Spans that might be personal data, many of them not; they may overlap."""
    found = [Span("email", *m.span()) for m in _LOOSE_MAIL.finditer(text)] if "@" in text else []
    for m in _LOOSE_NUMBER.finditer(text):
        digits = len(_digits(m[0]))
        if m[0].count(".") == 3 and digits <= 12:
            found.append(Span("ip", *m.span()))
        if 12 <= digits <= 19:
            found.append(Span("card", *m.span()))
        if 7 <= digits <= 15:
            found.append(Span("phone", *m.span()))
    found += [Span("secret", *m.span()) for m in _CODE.finditer(text) if any("0" <= c <= "9" for c in m[0])]
    return found


def _confirmed(text: str, span: Span, strict: set[Span]) -> bool:
    if span in strict:
        return True
    if span.kind == "phone" and _GROUPED_PHONE.fullmatch(text, span.start, span.end):
        return True
    return _is_told(text, span)


def _is_told(text: str, span: Span) -> bool:
    """Whether a telling word stands right before the span."""
    told = _TOLD.get(span.kind)
    return told is not None and bool(told.search(text, max(0, span.start - 32), span.start))


def _other_forms(text: str, span: Span) -> Iterator[tuple[str, Span, bool]]:
    """A confirmed span as it might also be written, with what stands around
    it, and whether it would be confirmed there. A code that is not named as a
    secret may be the number of a version."""
    before, own, after = text[max(0, span.start - 60) : span.start], text[span.start : span.end], text[span.end : span.end + 60]
    if span.kind == "phone":
        local = _COUNTRY_CODE.sub("", own)
        forms = [("", local), ("call ", local)] if len(_digits(local)) >= 7 else []
    else:
        forms = [('API_KEY="', own), ("commit ", own)] if span.kind == "secret" else []
    for name, form in forms:
        start = len(before) + len(name)
        written = f"{before}{name}{form}{after}"
        other = Span(span.kind, start, start + len(form))
        yield written, other, _confirmed(written, other, set())


def features(text: str, span: Span) -> list[float]:
    """Form of a span and what stands around it, without any checksum."""
    own = text[span.start : span.end]
    size = len(own)
    digits = sum("0" <= c <= "9" for c in own)
    letters = sum(c.isalpha() for c in own)
    groups = re.findall(r"[0-9]+", own)
    before, after = text[max(0, span.start - 2) : span.start], text[span.end : span.end + 1]
    lead, tail = text[max(0, span.start - 60) : span.start], text[span.end : span.end + 30]
    words = lead.split()
    near = bool(_NEAR.search(lead) or _NEAR.search(tail))
    return [
        KINDS.index(span.kind), size, digits, letters / size, len(set(own)) / min(size, 64),
        own.count("."), own.count("-") + own.count(" "), own.count("(") + own.count(")"), len(groups),
        max(map(len, groups), default=0), own[0] == "+", before.endswith("+"), '"' in before or "'" in before,
        before[-1:].isalnum(), after.isalnum(), own.rpartition("@")[2].count("."),
        sum(c in "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ" for c in own) / size,
        near, _is_told(text, span), bool(_GROUPED_PHONE.fullmatch(own)), len(words[-1]) if words else 0, sum("0" <= c <= "9" for c in lead), sum("0" <= c <= "9" for c in tail),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays, the children of node i at 2i+1 and 2i+2."""

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Trees:
        size = 2 ** (DEPTH + 1) - 1
        shape = (ROUNDS, size)
        trees = cls(np.zeros(shape, dtype=np.int64), np.full(shape, np.inf), np.zeros(shape))
        cuts = [np.unique(np.quantile(rows[:, k], np.linspace(0.02, 0.98, 25))) for k in range(rows.shape[1])]
        margin = np.zeros(len(rows))
        for t in range(ROUNDS):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
            node = np.zeros(len(rows), dtype=np.int64)
            for at in range(size):
                here = np.flatnonzero(node == at)
                if len(here) == 0:
                    continue
                total, weight = slope[here].sum(), bend[here].sum()
                trees.value[t, at] = RATE * total / (weight + 1)
                if at >= size // 2:
                    continue
                best = (1e-3, 0, math.inf)
                for k, options in enumerate(cuts):
                    # Sums of the rows up to each cut, by the first cut not below them.
                    bins = np.searchsorted(options, rows[here, k], side="left")
                    left = np.cumsum(np.bincount(bins, slope[here], len(options) + 1))[:-1]
                    mass = np.cumsum(np.bincount(bins, bend[here], len(options) + 1))[:-1]
                    gain = left**2 / (mass + 1) + (total - left) ** 2 / (weight - mass + 1) - total**2 / (weight + 1)
                    top = int(np.argmax(gain))
                    best = max(best, (float(gain[top]), k, float(options[top])), key=lambda option: option[0])
                trees.feature[t, at], trees.split[t, at] = best[1:]
                node[here] = 2 * at + 1 + (rows[here, best[1]] > best[2])
            margin += trees.value[t, node]
        return trees

    def chances(self, rows: np.ndarray) -> np.ndarray:
        margin, everyone = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, value in zip(self.feature, self.split, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[everyone, feature[node]] > split[node])
            margin += value[node]
        return 1 / (1 + np.exp(-margin))


@dataclass(frozen=True)
class SpanModel:
    """Trees and, by kind, the chance from which a candidate is taken."""

    trees: Trees | None
    thresholds: dict[str, float]


def _labelled(text: str | None) -> dict[tuple[int, bool], list[Span]]:
    """The candidates of a text by the number of their kind and their label."""
    found: dict[tuple[int, bool], list[Span]] = defaultdict(list)
    if text and _ANYTHING.search(text):
        strict = set(strict_spans(text))
        for span in candidates(text):
            found[KINDS.index(span.kind), _confirmed(text, span, strict)].append(span)
    return found


def fit_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_docs: int = TRAINING_DOCS) -> SpanModel:
    """Fit the trees and their thresholds.

    For each kind, the trees learn from confirmed and from other candidates of
    about ``max_docs`` documents each, chosen by the hash of their key among
    all that have some, so that rare kinds are learned too. The thresholds
    weigh the candidates of all other documents. Without any candidate only the
    strict patterns count."""
    docs = docs.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash"), F.col(text).alias("_text"))

    @F.arrow_udf("array<struct<kind: int, label: boolean>>")
    def groups(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": kind, "label": label} for kind, label in _labelled(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("label", pa.bool_())])))

    held = docs.select(F.explode(groups("_text")).alias("g")).groupBy("g.kind", "g.label").count().collect()
    if not held:
        return SpanModel(None, {})
    # Documents with a hash up to this one are examples of their group.
    last = {(r["kind"], r["label"]): int(min(1, max_docs / r["count"]) * ((1 << 64) - 1)) - (1 << 63) for r in held}

    def is_example(group: tuple[int, bool], hashed: int) -> bool:
        # Every fourth document is left for the thresholds.
        return hashed % 4 != 0 and hashed <= last[group]

    @F.arrow_udf("array<struct<row: array<double>, label: boolean>>")
    def examples(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for one, hashed in zip(texts, hashes.to_pylist(), strict=True):
            own = []
            if hashed % 4 != 0 and hashed <= max(last.values()):
                whole = one.as_py()
                for group, spans in _labelled(whole).items():
                    if is_example(group, hashed):
                        # A few of each text, spread over it, keep the sample small.
                        few = spans[:: -(-len(spans) // EXAMPLES)]
                        own += [{"row": features(whole, s), "label": group[1]} for s in few]
                        if group[1]:
                            forms = [form for s in few for form in _other_forms(whole, s)]
                            own += [{"row": features(written, s), "label": label} for written, s, label in forms]
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("row", pa.list_(pa.float64())), ("label", pa.bool_())])))

    found = sorted(docs.select("_hash", F.explode(examples("_text", "_hash")).alias("e")).select("_hash", "e.*").collect())
    if not found:
        return SpanModel(None, {})
    trees = Trees.fit(np.array([r["row"] for r in found]), np.array([r["label"] for r in found], dtype=float))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("array<struct<kind: int, step: int, label: boolean>>")
    def judged(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for one, hashed in zip(texts, hashes.to_pylist(), strict=True):
            whole = one.as_py()
            own = [(g, s) for g, spans in _labelled(whole).items() if not is_example(g, hashed) for s in spans]
            chances = shared.value.chances(np.array([features(whole, s) for _, s in own])) if own else []
            steps = [int(chance * STEPS) for chance in chances]
            out.append([{"kind": g[0], "step": step, "label": g[1]} for (g, _), step in zip(own, steps, strict=True)])
        kind = pa.struct([("kind", pa.int32()), ("step", pa.int32()), ("label", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    seen = docs.select(F.explode(judged("_text", "_hash")).alias("c")).groupBy("c.kind", "c.step", "c.label").count()
    counts = np.zeros((len(KINDS), 2, STEPS + 1))
    for r in seen.collect():
        counts[r["kind"], int(r["label"]), r["step"]] = r["count"]
    return SpanModel(trees, {kind: _threshold(*counts[number]) for number, kind in enumerate(KINDS)})


def _threshold(false: np.ndarray, true: np.ndarray) -> float:
    """The lowest chance from which on nearly all candidates are true, given
    how many of each there are at every step.

    Before any is seen, the share of true ones is taken to rise evenly with the
    chance and to be just enough at the usual threshold."""
    true_above, all_above = np.cumsum(true[::-1])[::-1], np.cumsum((true + false)[::-1])[::-1]
    expected = 1 - (1 - np.arange(STEPS + 1) / STEPS) * (1 - PRECISION) / (1 - USUAL_THRESHOLD)
    share = (true_above + USUAL_WEIGHT * expected) / (all_above + USUAL_WEIGHT)
    # The last step always is good enough: a certain one needs no evidence.
    good = np.flatnonzero(share >= PRECISION - 1e-9)
    return max(0.5, float(good[0]) / STEPS) if len(good) else 1.0


class _Taken:
    """Ranges of a text that are taken: disjoint ones, in order."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.whole = {span[1:] for span in spans}
        for _, start, end in sorted(spans, key=lambda s: s.start):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def add(self, span: Span) -> bool:
        """Take a span, unless it is taken already or cuts through another."""
        first, last = bisect_right(self.ends, span.start), bisect_left(self.starts, span.end)
        met = first < last
        if span[1:] in self.whole or met and (self.starts[first] < span.start or self.ends[last - 1] > span.end):
            return False
        self.starts[first:last], self.ends[first:last] = [span.start], [span.end]
        self.whole.add(span[1:])
        return True


def all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Strict spans, and the candidates that the model adds, by start and kind."""
    if not _ANYTHING.search(text):
        return []
    strict = strict_spans(text)
    found = [(*span, True) for span in strict]
    proposed = [s for s in candidates(text) if s.kind in model.thresholds]
    if proposed:
        taken = _Taken(strict)
        chances = model.trees.chances(np.array([features(text, s) for s in proposed], dtype=float))
        for k in np.argsort(-chances, kind="stable"):
            span = proposed[k]
            if chances[k] >= model.thresholds[span.kind] and taken.add(span):
                found.append((*span, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_spans(docs: DataFrame, model: SpanModel, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: kind, start and end (in characters, end exclusive) of all
    personal data in each whole text, by start and then kind, and whether a
    strict pattern found it. Strict spans of different kinds may overlap.

    Every row stays; a null or empty text has no spans. A column that already
    has the name ``spans`` is replaced.
    """
    return docs.withColumn(spans, _span_column(docs, model, text))


def _span_column(docs: DataFrame, model: SpanModel, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        names = kind.names
        rows = [[dict(zip(names, s, strict=True)) for s in all_spans(t.as_py() or "", shared.value)] for t in texts]
        return pa.array(rows, pa.list_(kind))

    return found(F.col(text))


def redact(docs: DataFrame, model: SpanModel, *, text: str = "text") -> DataFrame:
    """Put the kind in angle brackets, such as ``<email>``, in place of all
    personal data. Overlapping spans become one, named after the first. Every
    row and column stays, and a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for one in texts.to_pylist():
            parts, at = [], 0
            for kind, start, end, _ in all_spans(one or "", shared.value):
                if start >= at:
                    parts += [one[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, one[at:]]) if parts else one)
        return pa.array(out, pa.string())

    return docs.withColumn(text, clean(F.col(text)))
