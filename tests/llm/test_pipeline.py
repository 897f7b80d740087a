"""The corpus pipeline from end to end, and its stages on odd rows."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from learnlens.llm import mixing


def test_all_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf0001).collect()
    ids = [r.doc_id for r in got]
    assert 0 < len(got) < docs.count() and len(set(ids)) == len(ids)

    kept = corpus_pipeline.keep_good_documents(spark, docs, sf0001)
    single = corpus_pipeline.keep_one_of_each(spark, kept, sf0001)
    clean = corpus_pipeline.remove_secrets(spark, single, sf0001)
    assert kept.columns == single.columns == clean.columns == docs.columns
    assert {r.doc_id for r in single.select("doc_id").collect()} == set(ids)

    # The output says where the source mix put each document.
    mixed = [r.doc_id for r in mixing.mix_sources(clean).orderBy("mix_position").select("doc_id").collect()]
    assert [r.doc_id for r in sorted(got, key=lambda r: r.mix_position)] == mixed
    assert sorted(r.mix_position for r in got) == list(range(len(got)))

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in clean.select("doc_id", "text").collect()}
    for r in got[::20]:
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.ids)


def test_stages_keep_odd_rows_apart(spark, scratch, sf0001):
    # Made-up rows: null and empty texts, a repeated row, rows without an id or source.
    text = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, text, None), (1, text, None), (2, None, "a"), (3, "", "a"), (None, text + " more", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn(
        "n_chars", F.length("text").cast("long"))
    single = corpus_pipeline.keep_one_of_each(spark, docs, sf0001)
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "2", "3", "None"]
    corpus_pipeline.mix_by_source(spark, single, sf0001).write.parquet(f"{scratch}/m")
    tokens = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{scratch}/m"), sf0001).collect()
    assert sorted(r.mix_position for r in tokens) == [0, 1, 2, 3]
    assert {r.doc_id: r.n_tokens for r in tokens if r.doc_id in (2, 3)} == {2: 0, 3: 0}
