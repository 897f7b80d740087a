"""Near copies at other similarity thresholds, on made-up texts."""

import corpus_pipeline
from learnlens.llm import near_text


def test_band_shapes():
    assert near_text.band_shape(85) == (32, 8)
    for percent in (80, 85, 90):
        bands, rows = near_text.band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 0.00004


def test_corpus_keeps_one_of_copies_from_80_percent(spark, scratch):
    rows = []
    for i in range(0, 80, 2):
        words = [f"w{i}x{n}" for n in range(104)]
        changed = words[:10] + ["new", "word"] + words[12:50] + ["end"] + words[51:]
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed))]  # 89 of 111 shingles in common
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_text.near_duplicates(docs, scratch + "/a").where("kept").count() == 80
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))
