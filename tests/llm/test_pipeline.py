from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(n, 60 + n), "xx", ("a", "b", None)[n % 3]) for n in range(90)
    ]
    # The email address is synthetic, and the pipe-separated text is deliberately corrupted.
    rows += [
        (100, f"{generate_text(100, 80)} me@mail.example"),
        (101, " | ".join(generate_text(101, 80).split())),
    ]
    rows += [
        (102, None, None, None),
        (103, rows[5][1] + " more"),
        rows[6],
        (None, generate_text(104, 70)),
    ]
    rows[89] = (89, generate_text(89, 150_000), "xx", "c")
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(table.column_names == docs_df.columns for table in stage_outputs)
    filtered, deduplicated, redacted, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert filtered == Counter([*range(90), 100, 103, 6, None])
    assert deduplicated == redacted == Counter([*range(90), 100, None])
    (row,) = [row for row in stage_outputs[2].to_pylist() if row["doc_id"] == 100]
    assert row["text"].endswith(" [EMAIL]") and row["n_chars"] == len(row["text"])
    assert mixed.keys() <= redacted.keys() and set(mixed.values()) == {1, 2}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == mixed
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


@pytest.mark.parametrize(
    "name, n_rows",
    [("quality_rules", 3), ("near_dedup", 4), ("pii", 5), ("packing", 5)],
)
def test_stage_handles_edge_case_rows_normally_dropped_upstream(spark, name, n_rows):
    rows = [
        (0, None, None, None),
        (1, ""),
        (2, generate_text(2, 30)),
        (2, generate_text(2, 30)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(3, 30))])
    )
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs_df, "").count()
        == n_rows
    )


def test_mix_sources_handles_edge_case_rows_and_samples_each_at_most_twice(spark):
    rows = [
        (0, None, None, None),
        (1, ""),
        (2, generate_text(2, 30)),
        (2, generate_text(2, 30)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(3, 30))])
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    input_counts, output_counts = (Counter(df.collect()) for df in (docs_df, mixed_df))
    assert (
        mixed_df.columns == docs_df.columns
        and output_counts <= input_counts + input_counts
    )
    assert 4 <= sum(n for row, n in output_counts.items() if row.text) <= 5


def test_deduplicate_keeps_longest_text_per_id(spark):
    rows = [(1, generate_text(1, 30)), (1, generate_text(2, 40)), (1, None)]
    deduplicated_df = corpus_pipeline.deduplicate(spark, documents(spark, rows), "")
    assert [row.text for row in deduplicated_df.collect()] == [rows[1][1]]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
