import pytest

from staylift.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_boilerplate,
)
from staylift.operators import skew
from staylift.sources.scratch import store
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    VOCABULARY,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    configured,
    disable_partition_coalescing,
    get_partition_sizes,
)


def make_page_lines(page_number: int) -> list[str]:
    """Generate three boilerplate lines, each followed by one that only resembles boilerplate."""
    author = VOCABULARY[page_number // 3]
    town = VOCABULARY[-page_number]
    return [
        f"Page {page_number} of the {page_number + 7} pages",
        f"it was the {generate_text(page_number, 9)}",
        f"  Posted to the\tforum by {author} from {town} today\r",
        f"{page_number} {page_number * 3} {page_number * 7}",
        "Home",
        "",
    ]


PAGES = [(doc_id, "\n".join(make_page_lines(doc_id))) for doc_id in range(1, 31)]
DUPLICATE_DOCS = [(100 + i, "only\ncopies hold these lines") for i in range(20)]
SHARED_LINE_DOCS = [
    (200, "two texts share this\na"),
    (201, "two texts share this\nb\ntwo texts share this"),
]


def test_templates_replace_variable_fields_with_wildcards(spark):
    assert_same_rows(
        find_boilerplate(
            documents(spark, PAGES + DUPLICATE_DOCS + SHARED_LINE_DOCS)
        ).templates,
        [
            ("Page <*> of the <*> pages", 30, 30),
            ("Posted to the forum by <*> from <*> today", 30, 30),
            ("Home", 30, 30),
        ],
    )


def test_keeps_recurring_lines_in_first_text_and_preserves_edge_cases(spark):
    unchanged_rows = [
        PAGES[0],
        (500, PAGES[0][1]),
        *DUPLICATE_DOCS,
        *SHARED_LINE_DOCS,
        *EDGE_CASE_DOCS,
    ]
    rows = [*unchanged_rows, *PAGES[1:], PAGES[1], (600, "Home\nHome")]
    cleaned = drop_recurring_lines(documents(spark, rows, "dropped_lines")).collect()
    assert_colliding_columns_preserved(cleaned)
    assert_same_rows(
        [(row.doc_id, row.text, row.dropped_lines) for row in cleaned],
        [(*row, []) for row in unchanged_rows]
        + [
            (doc_id, "\n".join(make_page_lines(doc_id)[1::2]), [0, 2, 4])
            for doc_id in [2, *range(2, 31)]
        ]
        + [(600, "", [0, 1])],
    )


def test_removes_hot_line_from_all_documents_when_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    bodies = [(i or None, generate_text(i, 8)) for i in range(300)]
    docs = documents(
        spark,
        [(doc_id, f"Please accept our cookies\n{text}") for doc_id, text in bodies],
    )
    with disable_partition_coalescing(spark):
        cleaned = drop_recurring_lines(docs, keep_first=False)
        assert_same_rows(cleaned.select("doc_id", "text"), bodies)


def test_heavily_duplicated_rows_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    docs = store(documents(spark, PAGES + [PAGES[1]] * 600).repartition(8))
    with disable_partition_coalescing(spark), configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        cleaned = drop_recurring_lines(docs)
        assert max(get_partition_sizes(cleaned)) < 400
        assert (
            cleaned.filter("doc_id = 2 AND dropped_lines = array(0, 2, 4)").count()
            == 601
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="min_texts"):
        TemplateTree(min_texts=1)
