"""Tests for the corpus pipeline stages, using synthetic cases and edge-case rows."""

import pytest
from pyspark.sql.functions import desc, length

import corpus_pipeline
from abasto.llm import stages
from abasto.llm.tables import SCHEMAS, read_table, materialize
from tests.llm.corpus import with_duplicate_and_null_ids
from tests.support import get_data_dir, frame, collect_sorted_tuples

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def collect_doc_ids(docs) -> set[int]:
    return {doc_id for doc_id, in collect_sorted_tuples(docs, "doc_id")}


def test_each_stage_removes_its_target_documents(spark):
    data_dir = get_data_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where("quality = 1")
        .select("doc_id")
    )
    base_doc = (
        docs.join(high_quality_ids, "doc_id")
        .where("lang = 'en'")
        .orderBy(desc("n_chars"))
        .first()
    )
    words = base_doc.text.split()[::-1]
    benchmark_text = (
        read_table(spark, data_dir, "benchmark")
        .orderBy(desc(length("text")))
        .first()
        .text
    )
    # Synthetic texts based on a high-quality document: cases for each stage, then clean ones.
    texts_by_stage = {
        "language": [None, "", "12 34 56", "совсем другой язык, которого здесь нет"],
        "quality": ["!! ".join(words[:40]).upper(), " ".join(sorted(words[:9] * 30))],
        "near_duplicates": [" ".join(words[:150]), " ".join(["the", *words[:149]])],
        "decontamination": [" ".join([*words[150:250], benchmark_text])],
        "mixing": [" ".join(words[:150]), " ".join(words[250:400])],
    }
    cases = [(stage, text) for stage, texts in texts_by_stage.items() for text in texts]
    rows = [(-1 - i, text, None, None, None) for i, (_, text) in enumerate(cases)]
    docs = with_duplicate_and_null_ids(
        docs.union(frame(spark, rows, SCHEMAS["documents"]))
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, data_dir), name)
        assert filtered_docs.columns == COLUMNS
        assert filtered_docs.exceptAll(docs.select(*COLUMNS).distinct()).isEmpty()
        removed_ids = collect_doc_ids(docs) - collect_doc_ids(filtered_docs) - {None}
        expected_ids = {
            -1 - i for i, (target_stage, _) in enumerate(cases) if target_stage == name
        }
        assert {doc_id for doc_id in removed_ids if doc_id < 0} == expected_ids
        assert len(removed_ids) < 0.3 * len(collect_doc_ids(docs))
        docs = with_duplicate_and_null_ids(filtered_docs)

    mixed_pdf = corpus_pipeline.mixing(spark, docs, data_dir).toArrow().to_pandas()
    assert sorted(mixed_pdf.position) == list(range(filtered_docs.count()))
    assert set(mixed_pdf.doc_id) <= collect_doc_ids(filtered_docs)
    source_stats = mixed_pdf.groupby("source", dropna=False).target_weight.agg(
        ["size", "first"]
    )
    assert (
        (source_stats["size"] - source_stats["first"] * len(mixed_pdf)).abs() < 1
    ).all()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    result = stage(
        spark, frame(spark, [], SCHEMAS["documents"]), get_data_dir("sf0.001")
    )
    assert result.columns[:5] == COLUMNS
    assert materialize(result, name).isEmpty()


def test_keeps_all_documents_when_no_language_labels_exist(spark):
    docs = frame(spark, [(1, "some words", None, None, None)], SCHEMAS["documents"])
    assert collect_doc_ids(stages.keep_identified_languages(docs)) == {1}


def test_pipeline_end_to_end(spark):
    mixed_df = corpus_pipeline.run(spark, get_data_dir("sf0.001")).where("epoch = 0")
    assert 100 < mixed_df.count() == mixed_df.select("text").distinct().count()
