"""Find credentials in texts: fixed patterns, and strings too random to be words.

The entropy scan takes runs of key characters, slides a window over each and
keeps the Shannon entropy of the window up to date from incremental character
counts. Hexadecimal and base64 strings have thresholds of their own. An allow
list drops strings that only look random.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
MIN_ASSIGNED, MIN_ACCESS_KEY = 6, 20

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits per character that a window must reach, by character class.
MIN_ENTROPY = {"hex": 3.0, "base64": 3.9}
HEX_ONLY = re.compile(r"[0-9a-fA-F]+\Z")
# A part of a path that looks like a word or a number: "docs", "Readme", "v2", "2nd".
PATH_WORD = r"(?:[A-Z]?[a-z]+[0-9]{0,4}|[0-9]+[a-z]{0,2})"
# Strings that are no secrets: one character class only, a UUID, a path of words, a stated placeholder.
ALLOWED = re.compile(
    r"[A-Za-z_/=-]+\Z|[0-9_/=+-]+\Z"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z"
    rf"|(?=(?:[^/]*/){{2}})(?:{PATH_WORD}?[/_-])*{PATH_WORD}?\Z"
    r"|.*(?i:example|placeholder|changeme|dummy)")
# n * log2(n) for each count a window can hold
WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_spans(string: str, threshold: float) -> list[tuple[int, int]]:
    """Spans covered by windows of at least ``threshold`` bits per character."""
    counts: dict[str, int] = {}
    total, limit = 0.0, WINDOW * (log2(WINDOW) - threshold) + 1e-9
    spans: list[tuple[int, int]] = []
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += WEIGHT[n + 1] - WEIGHT[n]
        if i >= WINDOW:
            old = string[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += WEIGHT[n - 1] - WEIGHT[n]
        if i >= WINDOW - 1 and total <= limit:
            start = i - WINDOW + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every secret, in order; ends are exclusive and ``kind``
    indexes ``KINDS``. Entropy spans inside another kind's span are left out."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text)
             if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)
              if m.end() - m.start() >= MIN_ACCESS_KEY]
    found += [(m.start(), m.end(), 2) for m in HEX_STRING.finditer(text)]
    # Candidates come in order, so the known spans that begin before one are passed once.
    known, at, reach = sorted(found), 0, 0
    for m in CANDIDATE.finditer(text):
        string = m.group()
        if ALLOWED.match(string):
            continue
        kind = "hex" if HEX_ONLY.match(string) else "base64"
        for a, b in random_spans(string, MIN_ENTROPY[kind]):
            a, b = a + m.start(), b + m.start()
            while at < len(known) and known[at][0] <= a:
                reach = max(reach, known[at][1])
                at += 1
            if b > reach:
                found.append((a, b, 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``[SECRET]``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, secrets array<struct<kind, start, end>>) of every row's whole text.

    Positions count code points. A null or empty text has none; repeated rows stay.
    """
    def scan(batches):
        for batch in batches:
            secrets = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(t or "")]
                       for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(secrets, SPAN_TYPE)], names=[key, "secrets"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("value")).mapInArrow(
        scan, f"`{key}` {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def redact_documents(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The same rows and columns with secrets replaced, and ``length`` set to the new
    number of code points where a text changed. Null texts stay null."""
    names = docs.columns

    def clean(batches):
        at = names.index(text)
        for batch in batches:
            columns = list(batch.columns)
            texts = columns[at].to_pylist()
            spans = [find_secrets(t) if t else [] for t in texts]
            if any(spans):
                texts = [redact(t, s) if s else t for t, s in zip(texts, spans)]
                columns[at] = pa.array(texts, columns[at].type)
                if length in names:
                    n = names.index(length)
                    lengths = [len(t) if s else old for t, s, old in
                               zip(texts, spans, columns[n].to_pylist())]
                    columns[n] = pa.array(lengths, columns[n].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
