"""Each corpus job over stored tables, compared in every column with plain code."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnlens.llm import queries
from learnlens.llm.components import UnionFind

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                      re.I | re.A)
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def stored(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def values(rows, *columns):
    """Rows as tuples in a fixed order, nulls included."""
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(keys, links):
    found = UnionFind()
    for a, b in links:
        found.union(a, b)
    return {key: found.find(key) for key in keys}


def test_quality(spark, tables):
    got = queries.document_quality(spark, tables).collect()
    expected = []
    for r in stored(spark, tables, "documents"):
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected.append((r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    assert values(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed") == sorted(expected, key=repr)
    assert not any(r.kept and r.base_failed for r in got)


def test_near_duplicate_documents(spark, tables):
    sets = []
    for r in stored(spark, tables, "documents"):
        words = WORD.findall((r.text or "").translate(UPPER))
        sets.append((r.doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    holders = {}
    for i, (key, shingles) in enumerate(sets):
        for shingle in shingles if key is not None else ():
            holders.setdefault(shingle, []).append(i)
    common = Counter((a, b) for at in holders.values() for a in at for b in at if a < b)
    links = [(sets[a][0], sets[b][0]) for (a, b), n in common.items()
             if 100 * n >= 85 * (len(sets[a][1]) + len(sets[b][1]) - n)]
    first = smallest_reachable({key for key, _ in sets if key is not None}, links) | {None: None}
    got = queries.near_duplicate_documents(spark, tables).collect()
    assert values(got, "doc_id", "n_shingles", "component_id", "kept") == sorted(
        ((key, len(s), first[key], first[key] == key) for key, s in sets), key=repr)


def test_near_duplicate_vectors(spark, tables):
    rows = stored(spark, tables, "embeddings")
    usable = [i for i, r in enumerate(rows) if r.vec_id is not None and r.label is not None and r.embedding
              and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    points = np.array([rows[i].embedding for i in usable], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([str(rows[i].label) for i in usable])
    linked = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    n_links = dict(zip(usable, linked.sum(axis=1).tolist()))
    first = smallest_reachable({r.vec_id for r in rows if r.vec_id is not None},
                               [(rows[usable[a]].vec_id, rows[usable[b]].vec_id) for a, b in np.argwhere(linked)])
    first[None] = None
    got = queries.near_duplicate_vectors(spark, tables).collect()
    assert values(got, "vec_id", "n_links", "component_id", "kept") == sorted(
        ((r.vec_id, n_links.get(i, 0), first[r.vec_id], first[r.vec_id] == r.vec_id) for i, r in enumerate(rows)),
        key=repr)


def test_secrets(spark, tables):
    expected = []
    for r in stored(spark, tables, "documents"):
        text = r.text or ""
        kinds = [[m.span() for m in ASSIGNED.finditer(text) if len(m[1]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((start, kind, end) for kind, at in enumerate(kinds) for start, end in at)
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        expected.append((r.doc_id, *map(len, kinds), sha256(listed)))
    got = queries.document_secrets(spark, tables).collect()
    assert values(got, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=repr)


def test_licences(spark, tables):
    expected = []
    for r in stored(spark, tables, "documents"):
        words = LETTERS.findall((r.text or "").translate(UPPER))
        places = [(i, label) for name, label in NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        expected.append((r.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    got = queries.document_licences(spark, tables).collect()
    assert values(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(
        expected, key=repr)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in got)
    assert all(0 <= r.score <= 1 for r in got)


def test_bpe_round_trip_and_token_files(spark, tables):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = stored(spark, tables, "documents")
    ids = [tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in rows]
    got = queries.document_bpe_round_trip(spark, tables).collect()
    assert values(got, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(
        ((r.doc_id, len(x), sha256(",".join(map(str, x))), sha256(tokenizer.decode(x, skip_special_tokens=False)))
         for r, x in zip(rows, ids)), key=repr)

    filed = [(r.doc_id, x + [queries.END_ID]) for r, x in zip(rows, ids)]
    got = queries.document_token_files(spark, tables).collect()
    assert values(got, "doc_id", "n_tokens", "ids_crc32") == sorted(
        ((key, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for key, x in filed), key=repr)
    at = 0
    for r in sorted(got, key=lambda r: r.start):  # documents follow each other without gaps, by ascending id
        assert r.start == at
        at += r.n_tokens
    keys = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert keys == sorted(keys)


def test_page_archives(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in stored(spark, sf0001, "pages")}
    newest = {}
    for key in sorted(pages):
        newest[pages[key]] = key
    expected = []
    for key, payload in pages.items():
        original = newest[payload] if len(payload) >= 1000 else key
        expected.append((key, len(payload), hashlib.sha1(payload).hexdigest(),
                         *(("response", None) if original == key else ("revisit", original))))
    got = queries.page_archive_round_trip(spark, sf0001).collect()
    assert values(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(
        expected, key=repr)
