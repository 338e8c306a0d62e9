"""Test quality metrics and rules against hand-computed counts and SQL."""

from pyspark.sql import functions as F

from shelflists.llm import queries, sql
from shelflists.llm.quality_rules import (
    BASE,
    RULE_BITS,
    STANDARD,
    STRICT,
    compute_rule_ablations,
    apply_policy,
    build_metrics_table,
    compute_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    run_documents_sql,
)
from tests.support import to_multiset, collect_multiset, create_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_hand_computed_counts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc A b c": (10, 10, 0, 0, 6),
        "#é\U0001f600\n \n \n#é\U0001f600\n#é\U0001f600 \n<&>": (4, 12, 6, 1, 0),
    }
    rows = collect_by_id(
        compute_quality_metrics(documents(spark, list(expected))).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert [rows[i][1:] for i in range(len(expected))] == list(expected.values())


def test_sample_and_edge_case_documents_match_sql(spark, data_dir, tmp_path):
    edge_case_docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1, 100_000)])
    edge_case_docs = edge_case_docs.withColumn("doc_id", -1 - F.col("doc_id"))
    docs = edge_case_docs.union(
        queries.read_table(spark, data_dir, "documents").select(*edge_case_docs.columns)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(queries.rule_verdicts(spark, tmp_path)) == to_multiset(
        run_documents_sql(sql.RULE_VERDICTS, docs)
    )


def test_policies_apply_to_stored_metrics_table(spark, tmp_path):
    clean_text = prose(1, 100) + "."
    texts = [
        clean_text,
        clean_text[:-1],
        clean_text.upper(),
        clean_text + " ###" * 3 + "#",
        clean_text + "#" * 11,
        "few words.",
    ]
    build_metrics_table(documents(spark, texts), f"{tmp_path}/ledger")
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    passing_ids = [
        set(collect_by_id(apply_policy(metrics_df, p).filter("kept")))
        for p in (BASE, STANDARD, STRICT)
    ]
    assert passing_ids == [{0, 1, 2, 3, 4}, {0, 1, 3}, {0}]


def test_ablations_report_impact_of_each_rule(spark):
    too_short = RULE_BITS["too_short"]
    shouting = RULE_BITS["shouting"]
    unfinished = RULE_BITS["unfinished_lines"]
    rows = [
        (0, 100),
        (too_short, 1),
        (too_short, 2),
        (too_short | shouting, 4),
        (too_short | unfinished, 8),
        (unfinished, 64),
    ]
    result = collect_by_id(
        compute_rule_ablations(
            create_df(spark, rows, "failure_bits long, n_words long")
        ),
        "rule",
    )
    assert {rule: row[1:] for rule, row in result.items()} == {
        "too_short": (True, 4, 3, 11, [], ["shouting", "unfinished_lines"]),
        "shouting": (True, 1, 0, 0, ["too_short"], ["too_short"]),
        "unfinished_lines": (False, 2, 1, 64, [], ["too_short"]),
    }


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, words int, kept string"
    docs = create_df(spark, [(None, None, 5, "x")] * 2, schema)
    assert collect_multiset(
        apply_policy(build_metrics_table(docs)), "doc_id", "kept", "reasons"
    ) == {(None, False, "too_short"): 2}
    assert (
        compute_rule_ablations(build_metrics_table(documents(spark, []))).collect()
        == []
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, tiny_dir, capsys):
    compute_quality_metrics(queries.read_table(spark, tiny_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
