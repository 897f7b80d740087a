"""Tokens computed by Spark equal a direct Python reading of the rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from learnlens.plans import keywords

ALPHABET = st.sampled_from(list("abcXYZ \t\n\r\x0b\x0c'-,.0129éßЖ中"))


def python_tokens(text):
    kept = re.sub(r"[^A-Za-z \t\n\r\x0b\x0c]", "", text).lower()
    if not re.search(r"[^ \t\n\r\x0b\x0c]", kept):
        return []
    return [t for t in kept.split(" ") if t != ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12))
def test_tokens_match_python(spark, texts):
    rows = [(i, 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, course_id int, text string")
    got = {}
    for r in keywords.positioned_tokens(lines).collect():
        got.setdefault(r.line_id, []).append((r.position, r.token))
    for i, t in enumerate(texts):
        assert [tok for _, tok in sorted(got.get(i, []))] == python_tokens(t)
