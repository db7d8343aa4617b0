"""Test each stage of the corpus pipeline. The junk texts and the email address are synthetic."""

import pytest

import corpus_pipeline
from standledger.sources.files import scratch_folder
from tests.compare import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, prose
from tests.llm.test_classifiers import make_mixed_quality_texts


def test_each_stage_outputs_expected_documents(spark):
    extra_texts = [
        prose(1),
        mutate_text(prose(2), 1, 0),
        f"{prose(500)} write to kim@example.org",
        prose(3),
    ]
    texts = [*make_mixed_quality_texts(range(200)), *EDGE_CASE_TEXTS, *extra_texts]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, texts, [*range(207), 301, 302, 303, 3])
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    with scratch_folder(spark, "test") as scratch:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = scratch.keep(name, stage(spark, docs_df, ""))
            assert (
                docs_df.dtypes == input_dtypes
                and docs_df.where("score != 'own' OR topic != 'own'").isEmpty()
            )
            outputs[name] = {
                row[0]: row[1:]
                for row in collect_rows(docs_df.select("doc_id", "text", "n_chars"))
            }
        assert docs_df.count() == len(outputs["mixing"])
        packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
        assert {
            doc_id for (doc_id,) in collect_rows(packed_df.select("doc_id"))
        } == outputs["mixing"].keys()

    assert outputs["quality"].keys() - range(203, 207) == {
        n for n in range(200) if n % 5
    } | {301, 302, 303}
    assert outputs["quality"].keys() - outputs["near_duplicates"].keys() == {301, 302}
    masked = f"{prose(500)} write to <EMAIL>"
    assert outputs["personal_data"] == outputs["near_duplicates"] | {
        303: (masked, len(masked))
    }
    assert (
        set() < set(outputs["mixing"].items()) < set(outputs["personal_data"].items())
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_nulls_in_every_column(spark, stage):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS[:5], prose(1), prose(1)], [1, 2, 3, 4, 5, None, None]
    )
    nulls_df = docs_df.selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in docs_df.dtypes)
    )
    assert collect_rows(stage(spark, docs_df.union(nulls_df), ""))


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
