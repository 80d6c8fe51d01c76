"""Production operator configuration shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from sendledger.llm.corpus import resolve_tokenizer_path
from sendledger.llm.language_id import LanguageModel, train_language_model
from sendledger.llm.lattice import Vocabulary
from sendledger.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from sendledger.llm.token_store import read_tokens, build_token_manifest, write_tokens
from sendledger.sources.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out to evaluate language ID."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_default_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train a language ID model on the labelled documents, excluding the holdout set."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(LANGUAGE_PIECES, tokenizer_dir)
    )
    return train_language_model(docs.filter(~is_held_out()), vocabulary)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute copy counts for a mix 1.5 times the corpus size, capped at two per document."""
    sizes = compute_document_sizes(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to build and return their manifest.

    Without ``output_dir`` this is a dry run: the files go to a scratch directory that exists only
    for the lifetime of the Spark application.
    """
    spark = docs.sparkSession
    output_dir = output_dir or f"{scratch_folder(spark)}/tokens"
    write_tokens(docs, output_dir, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return build_token_manifest(read_tokens(spark, output_dir))
