"""Test each pipeline stage on sample documents plus synthetic edge cases."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from shelflists.llm.queries import read_table
from shelflists.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, documents
from tests.support import collect_multiset, create_df


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    sample_docs = read_table(spark, data_dir, "documents").drop("n_chars")
    labels = read_table(spark, data_dir, "labels")
    clean_docs = sorted(
        sample_docs.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").collect()
    )
    original = next(doc for doc in clean_docs if len(doc.text) > 3000)
    # These rows are synthetic test data.
    synthetic_texts = {
        10_001: None,
        10_002: original.text.replace(" ", "### "),
        10_003: " ".join(
            "".join(chr(0x4E00 + 7 * i + k) for k in range(2)) for i in range(300)
        ),
        10_004: original.text,
        10_005: original.text + " one more",
    }
    synthetic_docs = create_df(
        spark,
        [(i, text, None, None) for i, text in synthetic_texts.items()],
        DOCUMENTS_SCHEMA,
    )
    docs = sample_docs.union(synthetic_docs).union(
        sample_docs.filter(F.col("doc_id") == original.doc_id)
    )
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("kept", "score", "row", "document")}
    )

    rows_by_stage = {"input": collect_multiset(docs)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        rows_by_stage[name] = collect_multiset(docs)
        assert docs.dtypes == input_docs.dtypes and set(rows_by_stage[name]) < set(
            collect_multiset(input_docs)
        )
    ids_by_stage = {
        name: Counter(row[0] for row in rows.elements())
        for name, rows in rows_by_stage.items()
    }

    assert not {10_001, 10_002} & set(ids_by_stage["quality_classifier"])
    assert set(synthetic_texts) & set(ids_by_stage["language_id"]) == {10_004, 10_005}
    assert sum(
        doc.doc_id in ids_by_stage["language_id"] for doc in clean_docs
    ) >= 0.99 * len(clean_docs)
    assert not set(synthetic_texts) & set(ids_by_stage["near_duplicates"])
    assert (
        ids_by_stage["near_duplicates"][original.doc_id]
        == max(ids_by_stage["near_duplicates"].values())
        == 1
    )
    assert set(ids_by_stage["source_mixing"].values()) == {1, 2}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    first_pieces = pieces.filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == ids_by_stage["source_mixing"]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_df(spark, [], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
