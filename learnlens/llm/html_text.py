"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a union-free expression over block elements and texts. It starts as one
page and is aligned with the next: equal blocks side by side become a repeated group,
blocks that only one page has become optional, and texts that differ become slots. The
wrapper of a host decides which places are read on its pages: slots, repeated groups and
optional texts outside menus, adverts and the like. Texts that never change are left out.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.operators.joins import broadcast_if_small

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|iframe|title)\b(?:.*?</\1\s*>|.*\Z)"
    # Quotes hold a closing bracket only behind an equals sign; elsewhere they are stray.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

BLOCKS = frozenset(
    "html body div section article main nav header footer aside form p h1 h2 h3 h4 h5 h6 ul ol li dl "
    "dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address fieldset "
    "details summary dialog menu hr center head button select".split())
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
# Blocks that hold the article whatever their attributes say.
CONTENT = frozenset(["html", "body", "main", "article"])
FURNITURE_TAGS = frozenset("head nav header footer aside form menu dialog button select".split())
# Words in class, id or role attributes that mark menus, adverts, notices and comments.
FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead banner footer sidebar "
    "aside complementary contentinfo search ad ads advert adverts advertisement sponsor sponsored promo "
    "cookie cookies consent notice notices alert gdpr popup modal dialog overlay newsletter subscribe "
    "signup login share sharing social related recommended comment comments respond disqus replies "
    "pagination pager widget toolbar".split())
SLOT = True  # the text of a slot; fixed texts are kept as they are
# Deeper blocks stand at this depth, as browsers limit theirs.
MOST_DEPTH = 150
MIN_PAGES = 3  # different pages that must agree before a text counts as fixed
# A form or a block marked by a word is no furniture once it holds this part of the article.
MOST_TEXT = 0.75
GAP = re.compile(r"[^a-z]+")


@lru_cache(maxsize=10_000)
def block_label(tag: str, attributes: str, heading: bool = False) -> tuple[str, bool]:
    """The block's name in wrappers, and whether it is marked as page furniture; the
    ``heading`` of an article is not for being a header."""
    words = [w for _, *values in ATTRIBUTE.findall(attributes) for w in GAP.split("".join(values).lower()) if w]
    marked = (tag in FURNITURE_TAGS and not heading
              or tag not in CONTENT and any(w in FURNITURE_WORDS and not (heading and w == "header") for w in words))
    return ".".join([tag, *sorted(set(words))]), marked


def page_blocks(html: str):
    """(path, text) of each run of text between block tags, in page order.

    A path lists the (label, is marked) pairs of the open blocks. Inline markup
    belongs to the text; line breaks and other white space become single spaces.
    """
    path: list[tuple[str, bool]] = []
    tags: list[str] = []
    parts: list[str] = []
    at = 0

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if len(path) <= MOST_DEPTH:
            return [(tuple(path), text)] if text else []
        last = next((block for block in path[MOST_DEPTH - 1:] if block[1]), path[-1])
        return [((*path[:MOST_DEPTH - 1], last), text)] if text else []

    for m in TOKEN.finditer(html):
        parts.append(html[at:m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if tag not in BLOCKS:
            if tag in ("br", "img") or m.group(1):
                parts.append(" ")
            continue
        yield from flush()
        if m.group(2):
            if tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                del tags[depth:], path[depth:]
            continue
        if "p" in tags[-1:]:
            tags.pop(), path.pop()
        while tags and tags[-1] in ENDS.get(tag, ()):
            tags.pop(), path.pop()
        if tag != "hr":
            tags.append(tag)
            path.append(block_label(tag, m.group(4), tag == "header" and "article" in tags))
    parts.append(html[at:])
    yield from flush()


# A wrapper node: [label, repeated, optional, text, children, marked, characters]. Texts have the
# label "#", and only they count characters, over all pages.

def merge_nodes(a: list, b: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else SLOT, align(a[4], b[4]),
            a[5], a[6] + b[6]]


def align(a: list, b: list) -> list:
    """The children of two aligned nodes, as one sequence with optional and repeated parts."""
    names, others = [n[0] for n in a], [n[0] for n in b]
    if names == others:
        return [merge_nodes(x, y) for x, y in zip(a, b)]
    out: list = []
    for kind, i, i2, j, j2 in SequenceMatcher(None, names, others, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [merge_nodes(x, y) for x, y in zip(a[i:i2], b[j:j2])]
        else:
            out += [[n[0], n[1], True, *n[3:]] for n in a[i:i2] + b[j:j2]]
    return fold(out)


def fold(nodes: list) -> list:
    """Neighbours with one label become a repeated group."""
    out: list = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            out[-1] = merge_nodes(out[-1], node)
            out[-1][1] = True
        else:
            out.append(node)
    return out


def page_wrapper(html: str) -> list:
    """The page as a wrapper of itself."""
    root: list = ["", False, False, None, [], False, 0]
    last: tuple = ()
    nodes = [root]
    for path, text in page_blocks(html):
        same = 0
        while same < min(len(path), len(last)) and path[same] is last[same]:
            same += 1
        if same == len(path) and nodes[-1][4] and len(path) == len(last) and path[same - 1:same] != ():
            same -= 1  # the next element of the same kind
        del nodes[same + 1:]
        for label, marked in path[same:]:
            nodes[-1][4].append([label, False, False, None, [], marked, 0])
            nodes.append(nodes[-1][4][-1])
        nodes[-1][4].append(["#", False, False, text, [], False, len(text)])
        last = path

    def folded(node):
        node[4] = fold([folded(n) for n in node[4]])
        return node
    return folded(root)


def reading_rule(wrapper: list, pages: int) -> str:
    """What to read on the host's pages, as JSON: for each place of texts outside
    furniture, the fixed texts to leave out there. Articles keep all of their texts.

    A marked block is furniture unless the host's articles stand in it, or most of their
    text does. Fixed texts need ``MIN_PAGES`` different pages and a slot beside them.
    """
    texts: list[tuple] = []
    holders: dict[str, list[tuple]] = {"article": [], "main": []}

    def visit(node, path, marks):
        for child in node[4]:
            if child[0] == "#":
                texts.append((path, marks, child))
                continue
            place, tag = f"{path}/{child[0]}", child[0].split(".")[0]
            inside = {**marks, place: tag} if child[5] else marks
            if tag in holders:
                holders[tag].append((place + "/", inside))
            visit(child, place, inside)

    visit(wrapper, "", {})
    articles = holders["article"] or holders["main"] or [("/", {})]
    # Articles in more marked blocks than others are comments or teasers.
    least = min(len(marks) for _, marks in articles)
    articles = [(place, marks) for place, marks in articles if len(marks) == least]
    opened = {m for _, marks in articles for m in marks}
    total, held = 0, defaultdict(int)
    for path, marks, node in texts:
        closed = {m: tag for m, tag in marks.items() if m not in opened}
        if (f"{path}/".startswith(tuple(place for place, _ in articles))
                and (FURNITURE_TAGS - {"form"}).isdisjoint(closed.values())):
            total += node[6]
            for m in closed:
                held[m] += node[6]
    whole = tuple(place for place, _ in articles) if holders["article"] or holders["main"] else ()
    opened |= {m for m, size in held.items() if size >= MOST_TEXT * total}
    read = [(path, node) for path, marks, node in texts if opened.issuperset(marks)]
    varies = pages >= MIN_PAGES and any(node[3] is SLOT for _, node in read)
    places: dict[str, list[str]] = {}
    for path, node in read:
        fixed = places.setdefault(path, [])
        if varies and node[3] is not SLOT and not node[2] and not f"{path}/".startswith(whole):
            fixed.append(node[3])
    return json.dumps(places)


@lru_cache(maxsize=2000)
def load_rule(rule: str) -> dict[str, frozenset[str]]:
    return {path: frozenset(fixed) for path, fixed in json.loads(rule).items()}


def main_text(html: str, rule: str) -> str:
    """The page's texts at the places its host's rule reads, one line per block.

    A page that has none there, as its layout is unlike the host's others, is read by a
    rule of its own.
    """
    def read(places):
        found = []
        for path, text in blocks:
            fixed = places.get("".join("/" + label for label, _ in path))
            if fixed is not None and text not in fixed:
                found.append(text)
        return found

    blocks = list(page_blocks(html))
    return "\n".join(read(load_rule(rule)) or read(load_rule(reading_rule(page_wrapper(html), 1))))


def merge_pages(a: list[int], b: list[int]) -> list[int]:
    """Digests of different pages, no more than are asked for."""
    return sorted({*a, *b})[:MIN_PAGES]


def merge_wrappers(table: pa.Table) -> pa.Table:
    """One wrapper from those that several tasks inferred for a host."""
    merged, pages = None, []
    for text, n in zip(table["wrapper"].to_pylist(), table["pages"].to_pylist()):
        wrapper = json.loads(text)
        merged = merge_nodes(merged, wrapper) if merged else wrapper
        pages = merge_pages(pages, n)
    return pa.table({"host": table["host"].slice(0, 1), "wrapper": [json.dumps(merged)],
                     "pages": pa.array([pages], pa.list_(pa.int64()))})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, pages) over all rows of (host, html); ``pages`` holds digests of a
    few different pages, so copies of one page do not make its text fixed.

    Tasks align their own pages first, so a host brings one wrapper per task; these
    merge in two levels.
    """
    def infer(batches):
        found: dict[str, list] = {}
        seen: dict[str, list[int]] = defaultdict(list)
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = html.as_py() or ""
                wrapper = page_wrapper(text)
                found[host] = merge_nodes(found[host], wrapper) if host in found else wrapper
                seen[host] = merge_pages(seen[host], [crc32(text.encode("utf-8", "replace"))])
        if found:
            yield pa.RecordBatch.from_pydict({
                "host": list(found), "wrapper": [json.dumps(w) for w in found.values()],
                "pages": pa.array([seen[h] for h in found], pa.list_(pa.int64()))})

    kinds = "host string, wrapper string, pages array<long>"
    partial = pages.select("host", "html").mapInArrow(infer, kinds)
    return (partial.withColumn("part", F.spark_partition_id() % 64)
            .groupBy("host", "part").applyInArrow(merge_wrappers, kinds)
            .groupBy("host").applyInArrow(merge_wrappers, kinds))


def extract_pages(pages: DataFrame, path: str) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Blocks are joined by newlines in page order, with character references decoded. A
    null or empty page has an empty text; rows without a host share a wrapper. Repeated
    rows stay and other columns are ignored. ``path`` is a fresh shared folder for the
    hosts' reading rules.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))

    def rules(batches):
        for batch in batches:
            wrappers, counts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [reading_rule(json.loads(w), len(n)) for w, n in zip(wrappers, counts)], pa.string())],
                names=["host", "rule"])

    infer_wrappers(named).mapInArrow(rules, "host string, rule string").write.parquet(path)
    stored = pages.sparkSession.read.parquet(path)

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py() or "", rule)
                     for html, rule in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (named.join(broadcast_if_small(stored), "host", "left").select("page_id", "url", "html", "rule")
            .mapInArrow(extract, f"page_id {kind}, url string, text string"))
