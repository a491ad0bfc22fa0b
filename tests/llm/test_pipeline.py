"""End-to-end tests that each pipeline stage is applied and handles edge-case and empty input."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import sequential_dedup
from tests.llm.test_simhash import expected_groups
from walletlens.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from walletlens.operators.frames import create_small_df
from walletlens.workspace import write_out


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, sample_texts, tmp_path
):
    final_rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == DOCUMENTS.read(spark, corpus_dir).schema for df in stage_dfs
    )
    assert stage_dfs[1].filter(F.length("text") != F.col("n_chars")).isEmpty()
    filtered, line_deduped, near_deduped, decontaminated = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )

    labels = read_rows(corpus_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    assert filtered.items() <= sample_texts.items()
    assert (
        filtered
        != line_deduped
        == {doc_id: text for doc_id, (text, _) in sequential_dedup(filtered).items()}
    )
    assert (
        line_deduped
        != near_deduped
        == {
            group: line_deduped[group]
            for _, group in expected_groups(line_deduped).values()
        }
    )
    items = [row["text"] for row in read_rows(corpus_dir, "benchmark")]
    assert (
        near_deduped
        != decontaminated
        == {
            n: text
            for n, text in near_deduped.items()
            if not any(item in text for item in items)
        }
    )
    assert sorted(row.doc_id for row in final_rows) == sorted(decontaminated)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in final_rows
    )


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, corpus_dir):
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in DOCUMENTS.read(spark, corpus_dir).schema[2:]
    }
    extra_names = ("score", "removed_lines", "fingerprint", "decoded")
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumns(null_cols), *extra_names
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = write_out(stage(spark, docs, corpus_dir))
        rows = result_df.collect()
        assert result_df.columns == docs.columns or name == "tokenization"
        assert (
            len(rows) == {"near_dedup": 8}.get(name, len(EDGE_CASE_ROWS))
            or name == "quality"
        )
        assert all(row[column] == column for row in rows for column in extra_names)
        assert_conflicting_columns_preserved(rows)


def test_handles_empty_tables(spark, tmp_path, capsys):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        create_small_df(spark, [], table.schema).write.parquet(
            table.path(str(tmp_path))
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == [
        f"{name} 0" for name, _ in corpus_pipeline.STAGES
    ]
