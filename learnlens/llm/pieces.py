"""Cut texts into pieces that byte-level BPE encodes independently.

A space followed by a non-space always begins a new pre-token, so the pieces of a text
at those spaces have the same token ids alone as in place. Corpora repeat their words, so
a batch's distinct pieces and their pre-tokens are found by Arrow, each new pre-token is
encoded once, and the ids of pieces and then of whole texts are gathered from those.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is cut into pieces at a time.
SLICE_BYTES = 6_000_000
_PIECE_START = re.compile(r" (?=\S)")
# A space before white space or at the end, where splitting at every space would be wrong.
WIDE_GAP = (r" (?:[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\z)")
# Latin letters, ASCII marks but the apostrophe, and single line breaks between them each
# make pre-tokens of their own.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ſ", r"!-&(-/:-@\[-`{-~"
_PLAIN = rf"\A ?[{_LETTERS}{_MARKS}]+(?:\n[{_LETTERS}{_MARKS}]+)*\z"
_PRE_TOKEN = rf"( ?[{_LETTERS}]+| ?[{_MARKS}]+|\n)"
_CUT = "\x01"  # never in a plain piece


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``counts`` values from ``starts``, one after the other."""
    places = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    places += np.arange(places.size)
    return values[places]


class PieceEncoder:
    """Encodes texts through ``encode_many``, which gets distinct pre-tokens and pieces and
    returns the ids of each as little-endian uint32 bytes.

    A worker learns ``max_learned`` of them before it forgets those it has not met since the
    last time. ``specials`` maps strings that are one token wherever they stand to their id.
    """

    def __init__(self, encode_many, specials: dict[str, int], max_learned: int = 1_000_000):
        self.encode_many, self.max_learned = encode_many, max_learned
        self.specials = specials
        longest_first = sorted(specials, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if specials else None
        self.odd_text = "|".join([WIDE_GAP, *map(re.escape, longest_first)])
        self.known, self.met = pa.array([], pa.string()), np.empty(0, bool)
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text); a null text has none."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        odd = np.flatnonzero(pc.match_substring_regex(texts, self.odd_text).to_numpy(zero_copy_only=False))
        whole, whole_sizes = np.empty(0, "<u4"), np.empty(0, np.int64)
        if odd.size:
            # A text that cannot be split at every space is a piece of its own here.
            whole, whole_sizes = self._encode_odd(texts.take(pa.array(odd)).to_pylist())
            plain = np.ones(len(texts), bool)
            plain[odd] = False
            texts = pc.if_else(pa.array(plain), texts, "")
        split = pc.split_pattern(texts, " ")
        firsts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        pieces = split.flatten().dictionary_encode()
        codes, distinct = pieces.indices.to_numpy().astype(np.int64), pieces.dictionary
        heads = distinct.take(pa.array(codes[firsts]))
        codes[firsts] = len(distinct) + np.arange(len(heads))
        ids, sizes = self._encode_pieces(pa.concat_arrays([
            pc.binary_join_element_wise("", distinct, " "), heads]))
        starts = np.cumsum(sizes) - sizes
        starts[len(distinct) + odd] = ids.size + np.cumsum(whole_sizes) - whole_sizes
        sizes[len(distinct) + odd] = whole_sizes
        counts = sizes[codes]
        return gather(np.append(ids, whole), starts[codes], counts), np.add.reduceat(counts, firsts)

    def _encode_odd(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_column``, for texts that hold special strings or wide gaps."""
        pieces, firsts, special_at, special_ids = [], [], [], []
        for text in texts:
            firsts.append(len(pieces))
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                if part in self.specials:
                    special_at.append(len(pieces))
                    special_ids.append(self.specials[part])
                    pieces.append("")
                elif part:
                    head, *others = _PIECE_START.split(part)
                    pieces.append(head)
                    pieces += [" " + p for p in others]
        found = pa.array(pieces, pa.string()).dictionary_encode()
        ids, sizes = self._encode_pieces(found.dictionary)
        codes = found.indices.to_numpy()
        starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        starts[special_at], counts[special_at] = ids.size + np.arange(len(special_at)), 1
        return gather(np.append(ids, np.array(special_ids, "<u4")), starts, counts), np.add.reduceat(counts, firsts)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each), put together from their pre-tokens."""
        plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.utf8_rtrim(pc.replace_substring_regex(
            pieces.filter(pa.array(plain)), _PRE_TOKEN, rf"\1{_CUT}"), _CUT), _CUT)
        parts = pa.concat_arrays([cut.flatten(), pieces.filter(pa.array(~plain))]).dictionary_encode()
        # Pre-tokens of plain pieces stand first, then each other piece as one.
        n_parts = np.ones(len(pieces), np.int64)
        n_parts[plain] = pc.list_value_length(cut).to_numpy()
        first = np.empty(len(pieces), np.int64)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        first[order] = np.cumsum(n_parts[order]) - n_parts[order]
        codes = gather(self._learn(parts.dictionary)[parts.indices.to_numpy()], first, n_parts)

        starts, counts = np.cumsum(self.sizes) - self.sizes, self.sizes[codes]
        return gather(self.ids, starts[codes], counts), np.add.reduceat(counts, np.cumsum(n_parts) - n_parts)

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """The place of each of the distinct parts among the known ones; new ones are encoded."""
        if len(self.known) > self.max_learned:
            self.ids = self.ids[np.repeat(self.met, self.sizes)]
            self.known, self.sizes = self.known.filter(pa.array(self.met)), self.sizes[self.met]
            self.met = np.zeros(len(self.known), bool)
        places = pc.fill_null(pc.index_in(parts, self.known), -1).to_numpy().astype(np.int64)
        new = places < 0
        if new.any():
            added = parts.filter(pa.array(new))
            found = self.encode_many(added.to_numpy(zero_copy_only=False).tolist())
            places[new] = len(self.known) + np.arange(len(added))
            self.known = pa.concat_arrays([self.known, added])
            self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))
            self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64, len(found)) // 4)
            self.met = np.append(self.met, np.zeros(len(added), bool))
        self.met[places] = True
        return places


def text_slices(batch: pa.RecordBatch, column: int = 1):
    """Consecutive parts of an Arrow batch with no more than ``SLICE_BYTES`` of text, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def row_slices(batch: pa.RecordBatch, rows: int = 256):
    """Consecutive parts of an Arrow batch, so that only few rows are Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
