"""Ids gathered from pieces against the library's ids of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from learnlens.llm import bpe, token_files
from learnlens.llm.pieces import PieceEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["to", "The", "größe", "Ñu", "don't", "it's", "'", "***", "!!", ",", ".", "7", "42x", "中文", " ", "  ", "\n", "\n\n",
         "\t", "\u00a0", "\u3000", "\u2028", "<|endoftext|>", "a\nb", "end.\nThen", "-", "_", "\x1f", "ǆ", "²"]


def test_odd_texts_match_the_library():
    library, pick = Tokenizer.from_file(VOCABULARY), random.Random(11)
    texts = ["", None, " ", " a", "a ", "\n"] + [
        pick.choice(["", " "]).join(pick.choices(PARTS, k=pick.randrange(1, 12))) for _ in range(3000)]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for encoder in (token_files.load_tokenizer(VOCABULARY), bpe.load_encoder(VOCABULARY)[1]):
        for _ in range(2):  # the second time nothing is new
            ids, counts = encoder.encode_column(pa.array(texts, pa.string()))
            got = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
            assert got == want
        assert encoder.encode_column(pa.array([], pa.string()))[0].size == 0


def test_words_are_encoded_once_whatever_marks_follow():
    asked = []

    def encode_many(parts):
        asked.extend(parts)
        return [np.frombuffer(p.encode(), np.uint8).astype("<u4").tobytes() for p in parts]

    encoder = PieceEncoder(encode_many, {}, max_learned=100)
    words, marks = [f"w{chr(97 + i)}" for i in range(26)], ["." * n for n in range(1, 21)]
    for mark in marks:
        text = " ".join(w + mark for w in words)
        assert bytes(encoder.encode_column(pa.array([text]))[0].tolist()).decode() == text
    assert len(asked) == len(set(asked))


def test_forgetting_keeps_what_was_met_since():
    encoder = PieceEncoder(lambda parts: [np.array([len(p)] if p else [], "<u4").tobytes() for p in parts], {}, max_learned=3)
    for text in ("a bb ccc dddd", "a bb", "eeeee ccc", "a ffffff bb", "ccc a"):
        ids, counts = encoder.encode_column(pa.array([text, None, text]))
        want = [len(w) + (i > 0) for i, w in enumerate(text.split(" "))]
        assert ids.tolist() == want * 2 and counts.tolist() == [len(want), 0, len(want)]
    assert " dddd" not in encoder.known.to_pylist()
