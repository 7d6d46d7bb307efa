import pandas as pd
import pytest

import corpus_pipeline
from staylift.llm.tables import read_table
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

QUESTION = generate_text("question", 20)
FOOTER = "Subscribe to our letter"

CLEAN_DOCS = [(n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(60)]
# Synthetic spam.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 60).upper().replace(" ", "!! ")) for n in range(100, 130)
]
ARTICLE = generate_text("article", 200)
DUPLICATE_DOCS = [(200, ARTICLE), (201, ARTICLE), (202, f"{ARTICLE} end")]
CONTAMINATED_DOCS = [
    (300, f"{generate_text('a', 40)} {QUESTION.title()}."),
    (9007, f"{generate_text('b', 40)} {QUESTION}"),
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = documents(
        spark, rows, "selected", "dropped_lines", "contaminated", "component_id"
    )
    labels = [
        (doc_id, int(doc_id < 100), 0)
        for doc_id, _ in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    labels += [(doc_id, 1, 0) for doc_id, _ in EDGE_CASE_DOCS]
    tables = {
        "documents": docs_df.selectExpr(
            "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_local_dataframe(
            spark, labels, "doc_id BIGINT, quality INT, toxic INT"
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, QUESTION)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("in"),
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
    )
    corpus_pipeline.run(spark, data_dir, data_dir)
    table_names = ["documents", *dict(corpus_pipeline.STAGES)]
    return {name: read_table(spark, data_dir, name).collect() for name in table_names}


def get_dropped_ids(input_rows: list, output_rows: list) -> list:
    dropped_ids = [row.doc_id for row in input_rows]
    for row in output_rows:
        dropped_ids.remove(row.doc_id)
    return sorted(dropped_ids, key=str)


def test_each_stage_drops_only_expected_documents(stages):
    raw, quality_filtered, line_deduped, deduped, decontaminated, packed = (
        stages.values()
    )
    assert get_dropped_ids(raw, quality_filtered) == [
        *dict(LOW_QUALITY_DOCS),
        9001,
        9002,
        9003,
        None,
    ]
    assert get_dropped_ids(quality_filtered, line_deduped) == []
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert get_dropped_ids(line_deduped, deduped) == [201, 202, 9006]
    assert get_dropped_ids(deduped, decontaminated) == [300, 9007]
    assert (
        get_dropped_ids(decontaminated, [chunk for chunk in packed if chunk.start == 0])
        == []
    )


def test_stages_before_packing_preserve_input_columns(stages):
    raw, *stage_outputs, _ = stages.values()
    for rows in stage_outputs:
        assert list(rows[0].asDict()) == list(raw[0].asDict())
        assert_colliding_columns_preserved(rows)
        assert all(
            row.selected == "selected" and row.n_chars == len(row.text) for row in rows
        )


@pytest.mark.parametrize(
    "name", ["line_dedup", "near_duplicates", "decontamination", "packing"]
)
def test_downstream_stages_keep_rows_with_null_or_empty_text(spark, small_data, name):
    docs_df = documents(spark, [(1, None), (2, None), (3, ""), (4, ""), (None, None)])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_data)
    assert sorted(str(row.doc_id) for row in result_df.collect()) == [
        "1",
        "2",
        "3",
        "4",
        "None",
    ]


def test_empty_corpus_produces_empty_layout(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, data_dir, data_dir).collect() == []
    assert pd.read_parquet(f"{data_dir}/decontamination.parquet").empty
