"""Test the built-in report queries on the sample tables."""

import html
import re

import pyarrow.parquet as pq
import pytest

from sendledger.llm import queries, sql
from tests.llm.test_simhash import fingerprint
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("name", ["seen_bytes", "repeated_words"])
def test_dedup_report_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(getattr(sql, name.upper()), data_dir)
    assert any(expected["n_removed"].to_pylist())
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_fingerprints_are_hex_encoded(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    actual = dict(
        collect_sorted_rows(
            queries.near_duplicates(spark, sample_dir), "doc_id", "fingerprint"
        )
    )
    assert actual == {
        doc_id: f"{fingerprint(text) % 2**64:016x}" for doc_id, text in texts.items()
    }


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    texts = {
        key: extract_article(page)
        for key, page in column_by_id(sample_dir, "pages", "html").items()
    }
    actual = collect_sorted_rows(queries.page_articles(spark, sample_dir).drop("url"))
    assert actual == sorted((key, text, len(text)) for key, text in texts.items())


def test_contamination_flags_match_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = column_by_id(sample_dir, "benchmark", "text").values()
    texts = column_by_id(sample_dir, "documents", "text")
    expected = {
        key: any(item.lower() in text.lower() for item in items)
        for key, text in texts.items()
    }
    assert any(expected.values())
    contamination_df = queries.benchmark_leaks(spark, sample_dir)
    assert (
        dict(collect_sorted_rows(contamination_df, "doc_id", "contaminated"))
        == expected
    )
