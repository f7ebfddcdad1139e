"""Tests for removing boilerplate lines that appear across many sites."""

import re

from pyspark.sql import functions as F

from rollbook.llm import queries, sql
from rollbook.llm.lines import remove_boilerplate
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import documents, get_physical_plan

PAGES = [
    {"source": "a", "text": "Menu\nFirst\n\nOurs\nMenu"},
    {"source": "b", "text": " Menu\r\nSecond\n\nOurs"},
    {"source": "c", "text": "Menu"},
    {"source": "a", "text": "Ours\nmenu\n"},
    {"source": None, "text": "Ours\nMenu"},
    {"source": "c", "text": None},
    {"source": "c", "text": ""},
    {"source": "c", "text": "\n"},
]


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    cleaned_df = remove_boilerplate(documents(spark, PAGES), min_sites=3)
    texts = [
        "First\n\nOurs",
        "Second\n\nOurs",
        "",
        "Ours\nmenu\n",
        "Ours",
        None,
        "",
        "\n",
    ]
    expected = list(zip(range(8), texts, [2, 1, 1, 0, 1, 0, 0, 0]))
    assert_rows(cleaned_df.select("doc_id", "text", "removed_lines"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        documents(spark, PAGES[:3]), min_sites=3, keep_first=True
    )
    assert_rows(
        cleaned_df.select("text"), [(PAGES[0]["text"],), ("Second\n\nOurs",), ("",)]
    )


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [1, *range(90, 111), 399]
    pages = [
        {
            "source": f"site {site}",
            "text": "\n".join(f"on {n}" for n in site_counts if site < n),
        }
        for site in range(400)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, pages), min_sites=100, sketch_bits=5
    )
    remaining_lines_df = cleaned_df.select(F.explode(F.split("text", "\n"))).distinct()
    assert_rows(
        remaining_lines_df, [("",), *((f"on {n}",) for n in site_counts if n < 100)]
    )


def test_handles_duplicate_ids_long_texts_and_column_name_collisions(spark):
    long_page = {"source": "b", "text": "Menu\nlong\n" * 50_000}
    pages = [{"doc_id": None, "text": "Menu\nx"}] * 1200 + [
        {"doc_id": None, "text": "y\nMenu"},
        long_page,
    ]
    extra_columns = {
        name: F.lit(name) for name in ("removed_lines", "row", "lost", "a.b")
    }
    cleaned_df = remove_boilerplate(
        documents(spark, pages).withColumns(extra_columns), min_sites=2
    )
    counts_df = cleaned_df.groupBy(
        "text", "removed_lines", "row", "lost", "`a.b`"
    ).count()
    expected = [("x", 1, 1200), ("y", 1, 1), ("long\n" * 50_000, 50_000, 1)]
    assert_rows(
        counts_df, [(*row[:2], "row", "lost", "a.b", row[2]) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_boilerplate(documents(spark, [])), [])


def test_deduplicated_lines_matches_sql_on_sample_data(spark, sample_dir):
    cleaned_df = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(cleaned_df, sql.DEDUPLICATED_LINES, sample_dir)
