"""End-to-end tests for the five-stage corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import assert_extra_columns_preserved, create_edge_case_documents
from tests.support import to_multiset
from tillwatch.llm.tables import read_table
from tillwatch.storage.scratch import materialize


def run_stages(spark, docs, table_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, table_dir))
    return results


def test_each_stage_produces_expected_output(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    *stage_outputs, plan = run_stages(spark, docs, medium_tables).values()
    filtered, line_deduped, _, redacted = stage_outputs
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)

    labels = read_table(spark, medium_tables, "labels").join(
        filtered.select("doc_id", "text"), "doc_id", "left"
    )
    retention_rates = dict(
        labels.groupBy("quality").agg(F.count("text") / F.count("*")).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.98

    lines = line_deduped.select(F.explode(F.split("text", "\n")).alias("line")).filter(
        "trim(line) != ''"
    )
    assert lines.count() == lines.distinct().count()
    assert redacted.filter("text LIKE '%@mail%' OR n_chars != length(text)").isEmpty()
    assert not redacted.filter("text LIKE '%[EMAIL]%'").isEmpty()
    assert to_multiset(plan.filter("token_start = 0").select("doc_id")) == to_multiset(
        redacted.select("doc_id")
    )
    assert to_multiset(corpus_pipeline.run(spark, medium_tables)) == to_multiset(plan)


@pytest.mark.parametrize("rows", [0, 100])
def test_handles_edge_case_and_empty_input(spark, empty_labels, rows):
    results = run_stages(
        spark, create_edge_case_documents(spark).limit(rows), empty_labels
    )
    assert results["packing"].filter("token_start = 0").count() == (9 if rows else 0)
    if rows:
        assert_extra_columns_preserved(results["pii"])


@pytest.fixture
def empty_labels(spark, tmp_path) -> str:
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)
