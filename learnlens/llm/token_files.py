"""Token-id files: documents in key order, entropy-coded in independent blocks.

Layout of a file (little-endian): ``MAGIC``; the sizes of documents, tokens,
table entries and blocks (uint64 each); per document its key (int64), whether the
key is set (uint8) and its number of tokens (uint64); the frequency table (symbols,
frequencies, uint32 each); per block the checkpoint (offset uint64, bytes uint64,
crc32 uint32); then the blocks. The checkpoints let a reader start at any block.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.llm.bpe import byte_letters
from learnlens.llm.binary_files import read_binary_files, write_binary_files
from learnlens.llm.pieces import PieceEncoder, text_slices
from learnlens.llm.rans import BLOCK_SYMBOLS, FrequencyTable, decode_block, encode_block

MAGIC = b"TOKRANS1"
FILE_TOKENS = 4_000_000
PRE_TOKEN = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+|[!-&(-/:-@\[-`{-~]+)|\n")
BYTE_LETTERS = {b: c for b, c in enumerate(byte_letters()) if b}  # 0 parts words
CHECKPOINT = np.dtype([("offset", "<u8"), ("bytes", "<u8"), ("crc32", "<u4")])


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PieceEncoder:
    """The tokenizers library behind a memory of pieces, one for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    model = tokenizer.model

    def encode_many(pieces: list[str]) -> list[bytes]:
        """What is one pre-token goes straight to the library's merges, which spares most of
        its work on short texts."""
        ids: list[bytes | None] = [None] * len(pieces)
        single = [i for i, piece in enumerate(pieces) if PRE_TOKEN.fullmatch(piece)]
        letters = "\0".join([pieces[i] for i in single]).encode().decode("latin-1").translate(BYTE_LETTERS).split("\0")
        for i, word in zip(single, letters):
            ids[i] = array("I", [t.id for t in model.tokenize(word)]).tobytes()
        others = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(others, tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            ids[i] = array("I", found.ids).tobytes()
        return ids

    return PieceEncoder(encode_many, specials)


def pack_file(keys: list[int | None], documents: list[bytes]) -> bytes:
    """One file of documents, each given as its ids in little-endian uint32 bytes."""
    tokens = np.frombuffer(b"".join(documents), "<u4")
    table = FrequencyTable.of(tokens)
    places = table.places()
    blocks = [encode_block(tokens[i:i + BLOCK_SYMBOLS], table, places)
              for i in range(0, tokens.size, BLOCK_SYMBOLS)]
    points = np.zeros(len(blocks), CHECKPOINT)
    points["bytes"] = [len(b) for b in blocks]
    points["offset"] = np.cumsum(points["bytes"]) - points["bytes"]
    points["crc32"] = [zlib.crc32(b) for b in blocks]
    return b"".join([
        MAGIC,
        np.array([len(keys), tokens.size, table.symbols.size, len(blocks)], "<u8").tobytes(),
        np.array([k or 0 for k in keys], "<i8").tobytes(),
        np.array([k is not None for k in keys], "u1").tobytes(),
        np.array([len(d) // 4 for d in documents], "<u8").tobytes(),
        table.symbols.tobytes(), table.frequencies.tobytes(), points.tobytes(), *blocks])


def unpack_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Keys, tokens per document and all tokens; raises when a checksum does not match."""
    if data[:len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    at = len(MAGIC)

    def take(kind, n):
        nonlocal at
        values = np.frombuffer(data, kind, n, at)
        at += values.nbytes
        return values

    n_docs, n_tokens, n_symbols, n_blocks = take("<u8", 4).tolist()
    keys, known, sizes = take("<i8", n_docs), take("u1", n_docs), take("<u8", n_docs)
    table = FrequencyTable(take("<u4", n_symbols), take("<u4", n_symbols))
    points, slots = take(CHECKPOINT, n_blocks), table.slots()
    tokens = np.empty(n_tokens, "<u4")
    for i, point in enumerate(points):
        start = at + int(point["offset"])
        block = data[start:start + int(point["bytes"])]
        if zlib.crc32(block) != point["crc32"]:
            raise ValueError(f"block {i} is damaged")
        first = i * BLOCK_SYMBOLS
        size = min(BLOCK_SYMBOLS, n_tokens - first)
        tokens[first:first + size] = decode_block(block, size, table, slots)
    return [k if s else None for k, s in zip(keys.tolist(), known)], sizes.astype(np.int64), tokens


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text",
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode whole texts and write them in ascending key order under ``path``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Null keys come first, and rows with one key follow in the order of their texts.
    A file closes once it holds ``file_tokens`` tokens.
    """
    def pack(batches):
        encoder, end = load_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        keys, documents, size = [], [], 0
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode_column(part.column(1))
                ends, data = np.cumsum(counts) * 4, ids.tobytes()
                for name, a, b in zip(part.column(0).to_pylist(), (ends - counts * 4).tolist(), ends.tolist()):
                    keys.append(name)
                    documents.append(data[a:b] + end)
                    size += (b - a) // 4 + 1
                    if size >= file_tokens:
                        yield pa.RecordBatch.from_pydict({"content": [pack_file(keys, documents)]})
                        keys, documents, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pydict({"content": [pack_file(keys, documents)]})

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    write_binary_files(ordered.mapInArrow(pack, "content binary"), path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of the files: (part, number, file_start, key, ids).

    (part, number) orders the files and ``file_start`` counts the tokens before the
    document in its file. ``ids`` holds its tokens as little-endian uint32 bytes.
    """
    def unpack(batches):
        for batch in batches:
            for part, number, content in zip(*(c.to_pylist() for c in batch.columns)):
                keys, sizes, tokens = unpack_file(content)
                ends = np.cumsum(sizes)
                for a in range(0, len(keys), 512):
                    b = min(a + 512, len(keys))
                    first = int(ends[a] - sizes[a])
                    offsets = np.append(first, ends[a:b]) - first
                    data = tokens[first:int(ends[b - 1])].tobytes()
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part] * (b - a), pa.int32()),
                        "number": pa.array([number] * (b - a), pa.int32()),
                        "file_start": ends[a:b] - sizes[a:b],
                        key: pa.array(keys[a:b], pa.int64()),
                        "ids": pa.Array.from_buffers(pa.binary(), b - a, [
                            None, pa.py_buffer((offsets * 4).astype(np.int32).tobytes()),
                            pa.py_buffer(data)])})

    return read_binary_files(spark, path).mapInArrow(
        unpack, f"part int, number int, file_start long, `{key}` long, ids binary")


def corpus_positions(rows: DataFrame, path: str) -> DataFrame:
    """Replace (part, number, file_start) by ``start``, the tokens of all documents before.

    ``rows`` has those columns and ``n_tokens``; it is stored under ``path`` first, so
    that the files are decoded once.
    """
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size")).select(
        "part", "number", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    others = [c for c in rows.columns if c not in ("part", "number", "file_start")]
    return rows.join(files, ["part", "number"]).select(
        (F.col("before") + F.col("file_start")).alias("start"), *others)
