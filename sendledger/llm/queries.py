"""Predefined report queries for the corpus operators. Each takes ``(spark, data_dir)``.

The data directory holds ``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Reports
have one row per document or page, and return counts and digests instead of full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sendledger.llm import recipe
from sendledger.llm.decontamination import detect_contamination
from sendledger.llm.html_extraction import extract_articles
from sendledger.llm.language_id import identify_languages
from sendledger.llm.personal_data import BASE_KINDS, find_personal_data
from sendledger.llm.quality import assess_quality
from sendledger.llm.simhash import find_near_duplicate_groups
from sendledger.llm.substring_dedup import remove_repeated_words
from sendledger.llm.suffix_dedup import remove_seen_bytes
from sendledger.sources.store import read_raw_table


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC and read back each document's start, length and checksum."""
    return recipe.export_tokens(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of email, IP, card and phone spans, and list all detected spans."""
    spans = col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's original and sampled word counts, and its source's total and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return recipe.build_mix_plan(_read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal, and the minimum ``doc_id`` of its group."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each page and its length in code points."""
    articles = extract_articles(read_raw_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def seen_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes each document duplicates from earlier ones, and a digest of the rest."""
    return remove_seen_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    return identify_languages(docs, recipe.train_default_language_model(docs)).select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in long duplicate spans, and a digest of the rest."""
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, and whether it passes the rules and outlier test."""
    quality_results = assess_quality(_read_documents(spark, data_dir))
    return quality_results.drop("lang", "source", "n_lines", "n_capitals")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark item count and edit distance."""
    benchmark = read_raw_table(spark, data_dir, "benchmark")
    return detect_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        "edits",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")


def _total_span_length(spans: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span.end - span.start)
