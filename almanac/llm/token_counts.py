"""Token counts and token ids of whole texts by a given public tokenizer.

Texts are cut before single spaces, and between a letter and the sentence mark
after it, into segments such as `` word`` and ``,``. No token spans such a cut,
so the tokens of a text are those of its segments in order, and a text of any
length is encoded in small parts. Each distinct segment of a slice is encoded
once, in batches of about equal bytes, and remembered by the worker for later
slices.

Tokenizer files are the ``.json`` files of the library ``tokenizers``. Special
strings inside a text are handled as the library does by default; none of them
may hold a space or a sentence mark.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.text_arrays import chunks, range_hashes, texts_of

#: Bytes of texts looked at together, and segments of them.
SLICE_BYTES = 2 << 20
SLICE_SEGMENTS = 500_000
#: About the most memory for remembered segments, what one takes beside its text and ids, and its longest text.
REMEMBERED_BYTES = 48 << 20
ENTRY_BYTES = 13
LONGEST_REMEMBERED = 64
#: Texts encoded together, in bytes.
ENCODE_BYTES = 1 << 18

_IDS = pa.list_(pa.uint32())


def _may_follow_cut() -> np.ndarray:
    """First bytes of characters that are neither white space nor marks which
    combine with what stands before them."""
    allowed = np.zeros(256, dtype=bool)
    allowed[33:127] = True
    allowed[0xC3:0xF5] = True
    allowed[[0xCC, 0xCD, 0xE1, 0xE2, 0xE3]] = False
    return allowed


def _is_mark() -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[list(b".,!?;:")] = True
    return marks


def segment_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All places where a segment starts or a text ends, ascending."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    spaces = data[1:-1] == 32
    before, after = data[:-2], data[2:]
    solid = (before != 32) & ((before < 9) | (before > 13))
    cut[1:-2] = spaces & solid & _may_follow_cut()[after] if len(data) > 2 else False
    letters = ((data[:-1] | 32) >= 97) & ((data[:-1] | 32) <= 122)
    cut[1:-1] |= letters & _is_mark()[data[1:]]
    cut[bounds] = True
    return np.flatnonzero(cut)


def _library_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]


def _hashes(segments: pa.Array) -> np.ndarray:
    data, bounds = texts_of(segments)
    return range_hashes(data, bounds[:-1], bounds[1:])


class SegmentEncoder:
    """Encodes segments and remembers the short ones. They stay in Arrow arrays,
    which hold several times as many in the same memory as Python objects do,
    and are found by their hash."""

    def __init__(self, path: str):
        self._encode = _library_encoder(path)
        # The empty segment is always there, so that no lookup meets an empty table.
        self._segments, self._ids = pa.array([""]), pa.array([[]], _IDS)
        self._hashes, self._entries = _hashes(self._segments), np.zeros(1, dtype=np.int32)
        self._asked = np.ones(1, dtype=bool)

    def _encoded(self, segments: pa.Array) -> pa.Array:
        parts = [pa.array([], _IDS)]
        for batch in chunks(segments, ENCODE_BYTES):
            ids = self._encode(batch.to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=ends[-1])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
        return pa.concat_arrays(parts)

    def _short_ids(self, segments: pa.Array) -> pa.Array:
        hashes = _hashes(segments)
        at = np.searchsorted(self._hashes, hashes)
        entry = self._entries[np.minimum(at, len(self._entries) - 1)]
        known = pc.equal(self._segments.take(pa.array(entry)), segments).to_numpy(zero_copy_only=False)
        self._asked[entry[known]] = True

        new = np.flatnonzero(~known)
        new = new[np.argsort(hashes[new])]
        entry[new] = len(self._segments) + np.arange(len(new))
        added = segments.take(pa.array(new))
        self._segments = pa.concat_arrays([self._segments, added])
        self._ids = pa.concat_arrays([self._ids, self._encoded(added)])
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._entries = np.insert(self._entries, at[new], entry[new])
        self._asked = np.concatenate([self._asked, np.zeros(len(new), dtype=bool)])
        found = self._ids.take(pa.array(entry))
        if self._segments.nbytes + self._ids.nbytes + len(self._entries) * ENTRY_BYTES > REMEMBERED_BYTES:
            self._forget()
        return found

    def _forget(self) -> None:
        """Keep what was asked for again since the last time, half of all at most."""
        asked = np.flatnonzero(self._asked[1:]) + 1
        kept = np.concatenate([[0], asked[max(0, len(asked) - len(self._asked) // 2) :]])
        place = np.full(len(self._asked), -1, dtype=np.int32)
        place[kept] = np.arange(len(kept))
        entries = place[self._entries]
        self._hashes, self._entries = self._hashes[entries >= 0], entries[entries >= 0]
        self._segments, self._ids = self._segments.take(pa.array(kept)), self._ids.take(pa.array(kept))
        self._asked = np.zeros(len(kept), dtype=bool)

    def ids(self, segments: pa.Array) -> pa.Array:
        """The ids of each segment, as lists. The segments must differ."""
        short = pc.less_equal(pc.binary_length(segments), LONGEST_REMEMBERED)
        found = [self._short_ids(segments.filter(short)), self._encoded(segments.filter(pc.invert(short)))]
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.argsort(~short.to_numpy(zero_copy_only=False), kind="stable"))))

    def slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For slices of the segments of ``texts``: the text and the entry of
        each segment, the number of ids of each entry, and all their ids."""
        data, bounds = texts_of(texts)
        cuts = segment_cuts(data, bounds)
        text = np.searchsorted(bounds, cuts[:-1], side="right") - 1
        offsets = pa.py_buffer(cuts.astype(np.int32))
        segments = pa.StringArray.from_buffers(len(cuts) - 1, offsets, pa.py_buffer(data))
        for start in range(0, len(segments), SLICE_SEGMENTS):
            part = segments.slice(start, SLICE_SEGMENTS).dictionary_encode()
            ids = self.ids(part.dictionary)
            sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
            yield text[start : start + SLICE_SEGMENTS], part.indices.to_numpy(), sizes, pc.list_flatten(ids).to_numpy()


_ENCODERS: dict[str, SegmentEncoder] = {}


def encoder(path: str) -> SegmentEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = SegmentEncoder(path)
    return _ENCODERS[path]


def text_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    counts = np.zeros(len(texts), dtype=np.int64)
    for text, entry, sizes, _ in encoder(path).slices(texts):
        counts += np.bincount(text, weights=sizes[entry], minlength=len(texts)).astype(np.int64)
    return counts


def text_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and each text's number of ids."""
    counts = np.zeros(len(texts), dtype=np.int64)
    parts = [np.zeros(0, dtype="<u4")]
    for text, entry, sizes, pool in encoder(path).slices(texts):
        counts += np.bincount(text, weights=sizes[entry], minlength=len(texts)).astype(np.int64)
        own = sizes[entry]
        # Where each segment's ids start in the pool, less where they go.
        shift = (np.cumsum(sizes) - sizes)[entry] - (np.cumsum(own) - own)
        parts.append(pool[np.repeat(shift, own) + np.arange(own.sum())])
    return np.concatenate(parts), counts


def count_tokens(docs: DataFrame, tokenizer_path: str, *, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add ``count``, the number of tokens of each whole text, without begin,
    end or other added tokens.

    Every row stays. A null or empty text has no tokens, and a text of white
    space alone has what the tokenizer gives it. A column that already has the
    name ``count`` is replaced. The tokenizer file must be readable at the
    given path on every executor.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        parts = [text_lengths(part, tokenizer_path) for part in chunks(texts, SLICE_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return docs.withColumn(count, lengths(F.col(text)))
