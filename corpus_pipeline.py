"""From raw documents to token files: identify, deduplicate, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, data_dir)``. Every stage except the last returns unmodified rows
of ``docs`` with the same schema. All stages accept an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sendledger.llm import recipe
from sendledger.llm.decontamination import drop_contaminated
from sendledger.llm.language_id import filter_by_language_score
from sendledger.llm.mixing import apply_mix
from sendledger.llm.simhash import drop_near_duplicates
from sendledger.session import build_session
from sendledger.sources.scratch import materialize
from sendledger.sources.store import read_raw_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, empty or in no identifiable language. ``lang`` may be null."""
    return filter_by_language_score(docs, recipe.train_default_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_raw_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including repeated rows, and return the file manifest."""
    return recipe.export_tokens(docs, token_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet. Return the token manifest.

    Token files are written to ``token_dir``, which defaults to an application scratch directory.
    """
    docs = read_raw_table(spark, data_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return materialize(write_stage(spark, docs, data_dir, token_dir))


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_dir", help="new folder for the token files")
    args = parser.parse_args()
    manifest = run_pipeline(build_session(), args.data_dir, args.token_dir)
    manifest.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
