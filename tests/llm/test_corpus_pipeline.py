import pyarrow as pa
import pytest

import corpus_pipeline
from gaugeline.llm.token_files import read_token_files
from gaugeline.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(999, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_tokenizes(
    spark, data_dir
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "ab"[doc_id >= 8], "en")
        for doc_id in range(12)
    ]
    bad_texts = [
        "too short",
        "$$$ " + generate_text(50).replace(" ", "### "),
        generate_text(0, 100),
        apply_random_edits(generate_text(9, 100), 1, 1),
    ]
    bad_texts += [
        f"{generate_text(51)} {BENCHMARK_ITEM.upper()}",
        f"{generate_text(52)} {BENCHMARK_ITEM[40:170]}",
    ]
    rows = clean_rows + [
        (doc_id, text, "a", "en") for doc_id, text in enumerate(bad_texts, 100)
    ]
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
        .orderBy("start")
        .collect()
    ]
    assert len(set(doc_ids[:4])) == 4 and max(doc_ids[:4]) < 8
    assert doc_ids[4:] == [8, 8, 9, 9, 10, 10, 11, 11]
    assert read_token_files(spark, f"{data_dir}/out").count() == 12


@pytest.mark.parametrize(
    ("corpus", "kept"), [("odd_docs", [8, 6, 6]), ("no_docs", [0, 0, 0])]
)
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, request, data_dir, corpus, kept
):
    docs_df = input_df = request.getfixturevalue(corpus)
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        row_counts.append(docs_df.count())
    assert row_counts[:3] == kept and row_counts[3] == row_counts[4]
