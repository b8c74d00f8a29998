import pyarrow.parquet as pq
import pytest

from marketmill.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support.frames import create_arrow_table, get_executed_plan

EXPECTED_LEADING_COLUMNS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.near_duplicate_groups: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean"
    ),
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.packed_sequences: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
        "offset:bigint"
    ),
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,"
        "spans:string"
    ),
    queries.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.chat_round_trip: (
        "conv_id:bigint,n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,"
        "formatted_chars:bigint"
    ),
    queries.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.hard_negatives: (
        "anchor_id:bigint,positive_id:bigint,rank:int,negative_id:bigint,positive_score:bigint,"
        "negative_score:bigint"
    ),
    queries.whitened_embeddings: (
        "vec_id:bigint,component:int,n:bigint,deviation:double,whitened:double,explained:double,"
        "identity_error:double"
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": queries.LABEL_SCHEMA,
        "conversations": queries.CONVERSATION_SCHEMA,
        "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        pq.write_table(create_arrow_table(schema, []), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize(
    "query", EXPECTED_LEADING_COLUMNS, ids=lambda query: query.__name__
)
def test_query_returns_expected_schema_on_empty_input(spark, tables, query):
    result_df = query(spark, tables)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.language_predictions,
        queries.personal_data_spans,
    ],
)
def test_scoring_prunes_columns_and_evaluates_python_udf_once(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert plan.count("ArrowEvalPython") == 1
