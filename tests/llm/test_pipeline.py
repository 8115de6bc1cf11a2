from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import char_length

import corpus_pipeline
from bursar.llm.secret_scan import REDACTION_MARKER
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def write_inputs(spark, input_dir, documents: list) -> str:
    make_documents_df(spark, documents).withColumn(
        "n_chars", char_length("text").cast("long")
    ).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 200), "ab"[n % 2]) for n in range(40)]
    # The insult and the password are synthetic test data.
    dirty_docs = [
        (100, "You stupid idiot!", "a"),
        (101, clean_docs[0][1].upper(), "b"),
        (102, "password=madeUp123456", "c"),
    ]
    work_dir = write_inputs(
        spark, tmp_path, clean_docs + dirty_docs + make_edge_case_documents()
    )
    docs_df = spark.read.parquet(f"{work_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    input_rows = docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, work_dir).write.parquet(f"{work_dir}/{name}")
        docs_df = spark.read.parquet(f"{work_dir}/{name}")
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, packed = stage_outputs

    def count_by_doc_id(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert count_by_doc_id(input_rows) - count_by_doc_id(non_toxic) == {100: 1}
    assert count_by_doc_id(non_toxic) - count_by_doc_id(deduplicated) == {
        101: 1,
        9001: 1,
        9002: 1,
        9005: 1,
        9006: 1,
        None: 1,
    }
    assert count_by_doc_id(redacted) == count_by_doc_id(deduplicated)
    assert [(row.text, row.n_chars) for row in redacted if row not in deduplicated] == [
        (f"password={REDACTION_MARKER}", 17)
    ]
    assert count_by_doc_id(mixed)[102] == 3 and all(row in redacted for row in mixed)
    assert count_by_doc_id(
        [row for row in packed if row.piece == 0]
    ) == count_by_doc_id(mixed)
    assert len({(row.doc_id, row.copy, row.piece) for row in packed}) == len(packed)
    assert sorted(row.copy for row in packed if row.doc_id == 102) == [0, 1, 2]
    assert_extra_columns_preserved(mixed)


def test_secret_scan_redacts_all_occurrences_without_requiring_length_column(
    spark, tmp_path
):
    # The key is synthetic test data.
    docs_df = make_documents_df(
        spark,
        [(1, 'signing_key = "Zq8Xv2Lm9Tb4Rk7W"\nconnect("Zq8Xv2Lm9Tb4Rk7W")', "a")],
    )
    redacted_df = corpus_pipeline.secret_scan(spark, docs_df, str(tmp_path))
    assert redacted_df.columns == docs_df.columns
    assert (
        redacted_df.first().text
        == f'signing_key = "{REDACTION_MARKER}"\nconnect("{REDACTION_MARKER}")'
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
