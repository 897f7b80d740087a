"""Byte-level BPE encoding and decoding in batched NumPy merge rounds.

The symbols of many words lie in one flat array. Each round finds every adjacent
pair's merge rank by binary search over the sorted pair keys, and merges the
lowest-ranked pair of every word, until no word has a pair left to merge.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from learnlens.llm.pieces import PieceEncoder, row_slices, text_slices

# Pre-tokens of byte-level BPE vocabularies.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable bytes stand for themselves,
    the others take the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeVocabulary:
    """Merge ranks and token bytes of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        letters = byte_letters()
        self.specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        self.width = max([*ids.values(), *self.specials.values()]) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged_ids = np.array([ids[a + b] for a, b in pairs], np.int64)
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = [b""] * self.width
        for token, i in ids.items():
            self.token_bytes[i] = (bytes(byte_of[c] for c in token)
                                   if all(c in byte_of for c in token) else token.encode())
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()

    def pair_rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that begins at each position, NO_MERGE if there is none."""
        if not at.size:
            return at
        after = np.minimum(at + 1, symbols.size - 1)
        keys = symbols[at] * self.width + symbols[after]
        slot = np.minimum(np.searchsorted(self.pair_keys, keys), self.pair_keys.size - 1)
        found = (self.pair_keys[slot] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(found, self.pair_ranks[slot], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = self.pair_rank(symbols, owner, np.arange(symbols.size))
        done = []
        while symbols.size:
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts),
                               np.diff(np.append(starts, owner.size)))
            active = lowest != NO_MERGE
            if not active.all():
                done.append((owner[~active], symbols[~active]))
                symbols, owner, ranks = symbols[active], owner[active], ranks[active]
                lowest = lowest[active]
            chosen = np.flatnonzero(ranks == lowest)
            if not chosen.size:
                break
            # of overlapping equal pairs (a a a), every second one merges, from the left
            place = np.arange(chosen.size)
            new_run = np.append(True, np.diff(chosen) != 1)
            chosen = chosen[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[chosen] = self.merged_ids[ranks[chosen]]
            stays = np.ones(symbols.size, bool)
            stays[chosen + 1] = False
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            merged = chosen - np.arange(chosen.size)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self.pair_rank(symbols, owner, changed)
        if not done:
            return symbols, np.zeros(len(words), np.int64)
        owner = np.concatenate([o for o, _ in done])
        symbols = np.concatenate([s for _, s in done])
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [WORD_PATTERN.findall(p) for p in pieces]
        ids, per_word = self.merge_words([w.encode("utf-8", "replace") for ws in split for w in ws])
        word_ends = np.cumsum([len(ws) for ws in split])
        ends = np.append(0, np.cumsum(per_word))[np.append(0, word_ends)] * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def decode(self, ids) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[BpeVocabulary, PieceEncoder]:
    """One vocabulary and word memory for each worker process."""
    vocabulary = BpeVocabulary(path)
    return vocabulary, PieceEncoder(vocabulary.encode_pieces, vocabulary.specials)


def _names(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(docs[key].alias("key"), docs[text].alias("value"))


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(key, ids array<int>) of every row, over its whole text.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every worker can
    open. A null or empty text has no ids. Repeated rows and null keys stay.
    """
    def encode(batches):
        encoder = load_encoder(vocabulary)[1]
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode_column(part.column(1))
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids.view("<i4")))], names=[key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return _names(docs, key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, key: str = "doc_id",
                     ids: str = "ids") -> DataFrame:
    """(key, ids, text) of every row; null or no ids decode to an empty text."""
    def decode(batches):
        words = load_encoder(vocabulary)[0]
        for batch in batches:
            for part in row_slices(batch):
                texts = [words.decode(p.values.to_numpy(zero_copy_only=False).tolist()
                                      if p.is_valid else ()) for p in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return _names(encoded, key, ids).mapInArrow(
        decode, f"`{key}` {kind}, ids array<int>, text string")
