"""Find licence notices with a positional index of their rare words.

The templates' words carry an inverse document frequency over the templates. A
file's words that only few templates hold point to (template, position) postings;
postings that agree on where a template would begin back the same notice. It
counts once its key phrases stand in that stretch of the file. Short names such
as "mit license" and statements such as "cc by nc" are templates too, and must stand
word for word; of statements that begin at one word the longest counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import product
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

# Words are runs of ASCII letters, digits and anything beyond ASCII, after A-Z are lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names that mention a licence, with its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short statements by label. None is a phrase of ordinary prose.
STATEMENTS = {
    "mit": ("licensed under mit", "licensed under the mit", "mit licence", "mit licensed"),
    "apache": ("apache 2 0 license", "apache 2 0 licence", "apache licence", "licensed under apache",
               "licensed under the apache"),
    "gpl": ("gpl", "gplv2", "gplv3", "general public licence"),
    "agpl": ("agpl", "agplv3", "affero general public license", "affero general public licence"),
    "lgpl": ("lgpl", "lgplv2", "lgplv3", "lesser general public license", "lesser general public licence"),
    "bsd": ("bsd license", "bsd licence", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause",
            "2 clause bsd", "3 clause bsd", "licensed under bsd"),
    "isc": ("isc license", "isc licence", "licensed under isc"),
    "mpl": ("mpl 1 1", "mpl 2 0", "mplv2", "mozilla public license", "mozilla public licence"),
    "epl": ("eclipse public license", "eclipse public licence", "epl 1 0", "epl 2 0"),
    "bsl": ("boost software license", "boost software licence", "bsl 1 0"),
    "eupl": ("european union public licence", "european union public license", "eupl"),
    "cddl": ("common development and distribution license", "common development and distribution licence", "cddl"),
    "zlib": ("zlib license", "zlib licence", "zlib libpng license"),
    "artistic": ("artistic license", "artistic licence"),
    "psf": ("python software foundation license", "python software foundation licence"),
    "unlicense": ("the unlicense",),
    "cc0": ("cc0", "creative commons zero"),
    "cc-by": ("cc by 1 0", "cc by 2 0", "cc by 2 5", "cc by 3 0", "cc by 4 0", "cc by license", "cc by licence",
              "under cc by", "under a cc by", "under the cc by", "creative commons attribution"),
}
# Conditions that follow "cc by" or "creative commons attribution", each in its spellings.
CONDITIONS = {"nc": ("nc", "noncommercial", "non commercial"), "sa": ("sa", "sharealike", "share alike"),
              "nd": ("nd", "noderivatives", "noderivs", "no derivatives", "no derivs")}
# Identifiers that stand behind "SPDX-License-Identifier:", as words.
SPDX = {"mit": ("mit", "mit 0"), "apache": ("apache 2 0", "apache 1 1"), "gpl": ("gpl 1 0", "gpl 2 0", "gpl 3 0"),
        "agpl": ("agpl 3 0",), "lgpl": ("lgpl 2 0", "lgpl 2 1", "lgpl 3 0"), "isc": ("isc",),
        "bsd": ("0bsd", "bsd 1 clause", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause"),
        "mpl": ("mpl 1 0", "mpl 1 1", "mpl 2 0"), "epl": ("epl 1 0", "epl 2 0"), "bsl": ("bsl 1 0",), "unlicense": ("unlicense",), "cc0": ("cc0 1 0",),
        "cc-by": ("cc by",)}


def statements() -> list[tuple[list[bytes], str]]:
    """(words, label) of all short statements."""
    found = [(text, label) for label, texts in STATEMENTS.items() for text in texts]
    found += [(f"spdx license identifier {text}", label) for label, texts in SPDX.items() for text in texts]
    for kinds in (("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(["cc-by", *kinds])
        for spelling in product(*(CONDITIONS[k] for k in kinds)):
            found += [(" ".join([start, *spelling]), label) for start in (
                "cc by", "under cc by", "under a cc by", "under the cc by", "spdx license identifier cc by",
                "creative commons attribution")]
    return [(text.encode().split(), label) for text, label in found]


# Opening sentences of public licence notices: label, text, phrases that must be present.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files the software to deal in the software without "
     "restriction", ("permission is hereby granted free of charge", "to deal in the software")),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this "
     "file except in compliance with the license", ("except in compliance with the license",)),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
     "terms of the gnu general public license as published by the free software foundation",
     ("redistribute it and or modify it", "gnu general public license")),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the "
     "terms of the gnu lesser general public license as published by the free software foundation",
     ("redistribute it and or modify it", "gnu lesser general public license")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met",
     ("redistribution and use in source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted provided that the above copyright notice and this permission "
     "notice appear in all copies", ("with or without fee is hereby granted",)),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license",)),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ("free and unencumbered software",)),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international "
     "license", ("creative commons attribution 4 0",)),
)
# A word is rare when at most this many notices hold it.
RARE_IN = 2
# Part of a notice's rare words that must agree on its place.
MIN_AGREEMENT = 0.5
# Words that may be missing or added before a posting no longer supports the same place.
SHIFT = 3
NAME_SCORE = 0.5
# Words of statements that are frequent in texts, and so do not point to a statement.
COMMON = frozenset(b"a the by under no non share general public style license licence licensed "
                   b"0 1 2 3 4 5 attribution creative identifier zero mit "
                   b"nc sa nd software foundation common development and distribution union european".split())


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower())


class LicenceIndex:
    """Postings of the templates' rarest words."""

    def __init__(self):
        self.names = [(n.encode().split(), label) for n, label in NAMES.items()]
        self.notices = [(label, text.encode().split(), [p.encode().split() for p in phrases])
                        for label, text, phrases in NOTICES]
        held = Counter(w for words, _ in self.names for w in set(words))
        self.name_postings = defaultdict(list)
        for t, (words, _) in enumerate(self.names):
            at = min(range(len(words)), key=lambda i: (held[words[i]], i))
            self.name_postings[words[at]].append((t, at))
        self.statements = statements()
        held = Counter(w for words, _ in self.statements for w in set(words))
        self.statement_postings = defaultdict(list)
        for t, (words, _) in enumerate(self.statements):
            at = min(range(len(words)), key=lambda i: (words[i] in COMMON, held[words[i]], i))
            self.statement_postings[words[at]].append((t, at))
        held = Counter(w for _, words, _ in self.notices for w in set(words))
        self.idf = {w: log(len(self.notices) / n) for w, n in held.items() if n <= RARE_IN}
        self.postings = defaultdict(list)
        self.weight = [0.0] * len(self.notices)
        for t, (_, words, _) in enumerate(self.notices):
            for at, word in enumerate(words):
                if word in self.idf:
                    self.postings[word].append((t, at))
                    self.weight[t] += self.idf[word]
        self.anchors = frozenset([*self.postings, *self.name_postings, *self.statement_postings])

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str], set[str], float]:
        """Starts of licence names, their labels, labels of statements and notices, and the
        best score: the part of a notice's rare-word weight in place, or ``NAME_SCORE`` for
        a name or statement."""
        anchors = self.anchors
        hits = [(i, w) for i, w in enumerate(words) if w in anchors]
        starts, base, more, score = [], set(), set(), 0.0
        votes: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        stated: dict[int, tuple[int, str]] = {}
        for i, word in hits:
            for t, at in self.name_postings.get(word, ()):
                name, label = self.names[t]
                if i >= at and words[i - at:i - at + len(name)] == name:
                    starts.append(i - at)
                    base.add(label)
                    score = max(score, NAME_SCORE)
            for t, at in self.statement_postings.get(word, ()):
                statement, label = self.statements[t]
                if i >= at and words[i - at:i - at + len(statement)] == statement:
                    stated[i - at] = max(stated.get(i - at, (0, "")), (len(statement), label))
            for t, at in self.postings.get(word, ()):
                begin = (i - at) // SHIFT
                for place in (begin, begin + 1):  # neighbours share a place, so small shifts agree
                    votes[t, place][at] = self.idf[word]
        if stated:
            more.update(label for _, label in stated.values())
            score = max(score, NAME_SCORE)
        for (t, place), backing in votes.items():
            agreement = sum(backing.values()) / self.weight[t]
            label, notice, phrases = self.notices[t]
            if agreement >= MIN_AGREEMENT:
                first = max(0, (place - 1) * SHIFT)
                stretch = b" %s " % b" ".join(words[first:first + len(notice) + 3 * SHIFT])
                if all(b" %s " % b" ".join(p) in stretch for p in phrases):
                    more.add(label)
                    score = max(score, min(1.0, agreement))
        return starts, base, more, score


@lru_cache(maxsize=1)
def licence_index() -> LicenceIndex:
    return LicenceIndex()


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named or quoted in each row's whole text.

    Returns the key, ``n_words``, ``name_starts`` (word positions of licence names),
    ``name_labels``, ``notice_labels`` and ``score``. A null or empty text has no
    words, empty lists and score 0. Repeated rows stay.
    """
    def scan(batches):
        index = licence_index()
        for batch in batches:
            found = []
            for value in batch.column(1).to_pylist():
                words = words_of(value or "")
                starts, base, more, score = index.scan(words)
                found.append((len(words), sorted(starts), sorted(base), sorted(more), score))
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()),
                     pa.list_(pa.string()), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[key, "n_words", "name_starts", "name_labels", "notice_labels", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("value")).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, name_starts array<long>, name_labels array<string>, "
              "notice_labels array<string>, score double")
