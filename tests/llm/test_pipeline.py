"""Test the pipeline end to end on a corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from sendledger.llm.token_store import read_tokens
from tests.llm.corpora import make_documents, prose
from tests.support import collect_sorted_rows


def write_data_folder(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(0, prose("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    sources = enumerate(["a"] * 10 + [None] * 10)
    clean_rows = [
        (n, prose(n, 100), "en" if n % 5 else None, source) for n, source in sources
    ]
    no_language_rows = [
        (30, None, "en", "a"),
        (31, "", "en", "a"),
        (32, "1 2 3", None, None),
    ]
    duplicate_rows = [
        clean_rows[0],
        (40, clean_rows[1][1].upper(), "en", "b"),
        (None, clean_rows[2][1], "en", "b"),
    ]
    contaminated_row = (50, f"{prose(50, 20_000)} {prose('item', 30)}", "en", "a")
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*clean_rows, *no_language_rows, *duplicate_rows, contaminated_row],
    )
    token_dir = str(tmp_path / "tokens")

    manifest_df = corpus_pipeline.run_pipeline(spark, data_dir, token_dir)

    # The first source would get 5/7 of the 3,000-word budget but is capped at twice its size.
    assert Counter(collect_sorted_rows(manifest_df, "doc_id")) == {
        (n,): 2 if n < 10 else 1 for n in range(20)
    }
    token_counts_df = read_tokens(spark, token_dir).selectExpr("doc_id", "size(ids)")
    assert collect_sorted_rows(token_counts_df) == collect_sorted_rows(
        manifest_df, "doc_id", "n_tokens"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_data_folder(spark, tmp_path, [])
    ).isEmpty()
