"""The stages of the corpus pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.materialize(stage(spark, documents, sf0001))
        assert out.schema.names == documents.schema.names and dict(out.dtypes) == dict(documents.dtypes), name
        sizes.append(out.count())
        documents = out
    assert 200 > sizes[0] == sizes[1] > sizes[2] > 100
    packed = corpus_pipeline.pack_sequences(spark, documents, sf0001)
    assert packed.where("start = 0").count() == documents.count()


def test_copies_of_a_text_leave_one_whole(spark, sf0001):
    """Made-up texts: one stands in a third of its source, another in near copies."""
    clean = "\n".join(f"line {i} of a clean text that many people copied" for i in range(12))
    near = "\n".join(f"part {i} of a longer story that was told again and again" for i in range(30))
    texts = [clean] * 20 + [f"{near}\nteller {i}" for i in range(20)] + [f"text {i} says thing {i * i} on its own\nall rights reserved" for i in range(20)]
    documents = spark.createDataFrame([(i, x, "en", "site", len(x)) for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    lines = corpus_pipeline.materialize(corpus_pipeline.drop_repeated_lines(spark, documents, sf0001))
    left = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert [left[i] for i in range(40)] == texts[:40]
    assert [left[i] for i in range(40, 60)] == [x.split("\n")[0] for x in texts[40:]]
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, lines, sf0001).collect()}
    assert kept[0] == clean and kept[20] == texts[20] and not set(kept) & {*range(1, 20), *range(21, 40)}


def test_long_passages_go_from_all_sources(spark, sf0001):
    """Made-up texts: a passage of 60 words stands in one of a source's 20 texts, a
    short greeting too. The first text keeps the passage."""
    passage = " ".join(f"word{i}" for i in range(60))
    own = [f"text {i} tells of {i * i} things\nand of {i * 7} more that nobody else has seen" * 9 for i in range(200)]
    texts = [f"{x}\n{passage}\nGood morning" if i % 20 == 0 else x for i, x in enumerate(own)]
    documents = spark.createDataFrame([(i, x, "en", f"site {i // 20}", len(x)) for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, documents, sf0001).collect()}
    assert left == {i: texts[0] if i == 0 else f"{x}\nGood morning" if i % 20 == 0 else x for i, x in enumerate(own)}


def test_extra_columns_and_empty_tables(spark, sf0001):
    """Columns whose names the stages might use themselves come through unchanged."""
    extra = ["id", "mix", "_copy", "_quality", "copies", "lines", "a.b", "row"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    documents = documents.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in extra])
    for table in (documents, documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = corpus_pipeline.materialize(stage(spark, table, sf0001))
            assert out.columns == documents.columns, name
            assert all(r[c] == f"{c}{r['doc_id']}" for r in out.collect() for c in extra), name
        corpus_pipeline.pack_sequences(spark, table, sf0001).collect()
