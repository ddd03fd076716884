"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import frame, odd_documents, sentence


def write_tables(spark, folder, rows, labels, benchmark):
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    rude = "rotten fool"
    clean = [(k, sentence(rng, 60)) for k in range(100, 200)]
    toxic = [(k, f"{sentence(rng, 20)} {rude} {sentence(rng, 9)}") for k in range(200, 240)]
    item = sentence(rng, 20)
    planted = [(300, clean[0][1]), (301, sentence(rng, 200)), (302, f"{item} {item}")]
    planted.append((303, planted[1][1] + " end"))
    rows = clean + toxic + planted + odd_documents()
    labels = [(doc_id, 1, 0) for doc_id, _ in clean] + [(doc_id, 0, 1) for doc_id, _ in toxic] + [(None, 1, None)]
    folder = write_tables(spark, tmp_path, rows, labels, [(1, item), (None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        gone.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()})
        docs = kept
    assert gone[0] == {doc_id for doc_id, _ in toxic}
    # Null, empty and blank texts are equal; the longest original of them stays.
    assert gone[1] == {300, 900, 901, 902}
    assert gone[2] == {303, 905}
    assert gone[3] == {302}
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == columns and mixed.count() > 0


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, item = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, f"{c} end"), (None, item), (3, item), (3, "other")]
    folder = write_tables(spark, tmp_path, rows, [], [(1, item)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)

    copies = [(2, a), (None, a), (None, item)]
    assert left(corpus_pipeline.drop_exact_duplicates) == sorted((r for r in rows if r not in copies), key=str)
    near = left(corpus_pipeline.drop_near_duplicates)
    assert len(near) == 5 and {(1, a), (2, b), (3, item), (3, "other")} < set(near)
    assert left(corpus_pipeline.drop_contaminated) == sorted((r for r in rows if r[1] != item), key=str)


def test_run_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count() == 0
