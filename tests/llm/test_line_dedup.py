"""Tests for per-site boilerplate line removal."""

from cartwarden.llm.html_text import url_host
from cartwarden.llm.line_dedup import remove_boilerplate_lines
from cartwarden.llm.queries import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    to_sorted_tuples,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_by_key, get_physical_plan

SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    rows = [
        (n, "shop", f"page {n}\nBuy now" if n < 3 else f"page {n}") for n in range(4)
    ]
    rows += [
        (n, "blog", f"page {n}\nBuy now" if n < 6 else f"page {n}") for n in range(4, 8)
    ]
    cleaned = remove_boilerplate_lines(
        documents(spark, rows, SCHEMA), max_ratio=0.5, min_pages=2
    )
    assert collect_by_key(cleaned, "doc_id", "text") == {
        n: f"page {n}" + "\nBuy now" * (n in (4, 5)) for n in range(8)
    }


def test_counts_repeated_line_once_per_page(spark):
    rows = [(1, "site", "chorus\n" * 50), (2, "site", "other")]
    cleaned = remove_boilerplate_lines(documents(spark, rows, SCHEMA), min_pages=2)
    assert to_sorted_tuples(cleaned, "doc_id", "source", "text") == rows


def test_returns_one_result_per_edge_case_row(scattered):
    long_page = "\n".join(f"line {n}\nmenu" for n in range(20_000))
    cases = [
        ((1, None, "menu\n\nfirst\n menu\r"), ("\nfirst", 4, 2)),
        ((2, None, "menu"), ("", 1, 1)),
        ((2, None, "menu"), ("", 1, 1)),
        ((2, None, "second\n\nmenu"), ("second\n", 3, 1)),
        ((None, None, "third\nmenu\n"), ("third\n", 3, 1)),
        ((3, None, None), (None, 0, 0)),
        ((4, None, ""), ("", 1, 0)),
        ((5, None, long_page), (long_page.replace("\nmenu", ""), 40_000, 20_000)),
    ]
    docs = with_conflicting_columns(
        documents(scattered, [row for row, _ in cases], SCHEMA),
        "kept",
        "lines",
        "site",
        "n_lines",
    )
    actual = to_sorted_tuples(
        remove_boilerplate_lines(docs),
        "doc_id",
        "text",
        "n_lines",
        "n_lines_removed",
        "kept",
        "lines",
    )
    assert actual == sort_rows(
        (row[0], *expected, "kept", "lines") for row, expected in cases
    )


def test_handles_site_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(100_000))
    cleaned = remove_boilerplate_lines(
        documents(
            spark, [(n, "site", f"own {n}\n{boilerplate}") for n in range(5)], SCHEMA
        )
    )
    assert collect_by_key(cleaned, "doc_id", "text") == {
        n: f"own {n}" for n in range(5)
    }


def test_texts_without_boilerplate_are_unchanged(spark):
    rows = [(n, "site", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    cleaned = remove_boilerplate_lines(documents(spark, rows, SCHEMA))
    assert to_sorted_tuples(cleaned, "doc_id", "source", "text") == sort_rows(rows)


def test_supports_url_host_as_site_key(spark):
    rows = [
        (1, "https://WWW.a.example/1", "x\nmenu"),
        (2, "http://a.example:80/2", "y\nmenu"),
    ]
    rows.append((3, "b.example", "menu"))
    cleaned = remove_boilerplate_lines(
        documents(spark, rows, SCHEMA), url_host("source"), min_pages=2
    )
    assert collect_by_key(cleaned, "doc_id", "text") == {1: "x", 2: "y", 3: "menu"}


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(documents(spark, [], SCHEMA)).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result = line_dedup(spark, sample_dir)
    assert_same_rows(result.collect(), run_sql("line_dedup", sample_dir))
    assert not result.filter("n_lines_removed > 0").isEmpty()
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
