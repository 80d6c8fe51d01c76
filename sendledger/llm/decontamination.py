"""Detect and drop documents that contain exact or fuzzy matches of benchmark passages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    length,
    lit,
    sort_array,
)

from sendledger.llm.corpus import map_chunks, row_key, select_texts, with_row_key
from sendledger.llm.qgrams import QGramIndex, MatchTolerance
from sendledger.operators.ordering import with_offsets
from sendledger.sources.scratch import materialize

CHARS_PER_BLOCK = 4_000_000


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    chars_per_block: int = CHARS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, matched ``item_ids`` and ``edits`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns, and ``tolerance`` defines what counts
    as a match. Matching ignores case and whitespace. ``edits`` is the edit distance of the closest
    passage, or null for an uncontaminated document. Null or empty documents and benchmark items
    never match. Duplicate rows each get a result, and duplicate items are listed once. Either
    DataFrame may be empty.
    """
    matches = _find_benchmark_matches(docs, benchmark, tolerance, chars_per_block)
    doc_keys = select_texts(docs).select("doc_id", row_key("text").alias("row_key"))
    return doc_keys.join(matches, "row_key", "left").select(
        "doc_id",
        isnotnull("edits").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    matches = _find_benchmark_matches(docs, benchmark, tolerance, CHARS_PER_BLOCK)
    return (
        with_row_key(docs, "text").join(matches, "row_key", "left_anti").select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    chars_per_block: int,
) -> DataFrame:
    """Scan all texts once per benchmark block, collecting and broadcasting one block at a time."""
    items = benchmark.select(
        "item_id", coalesce("text", lit("")).alias("text")
    ).distinct()
    items = with_offsets(items, ["item_id", "text"], length("text"))
    items = materialize(
        items.withColumn("block", floor(col("offset") / chars_per_block))
    )
    texts = select_texts(docs).select(row_key("text").alias("row_key"), "text")
    matches = _scan(texts, items.filter("block = 0"), tolerance)
    for block in range(items.agg(F.max("block")).first()[0] or 0):
        matches = matches.union(
            _scan(texts, items.filter(col("block") == block + 1), tolerance)
        )
    return materialize(
        matches.groupBy("row_key").agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        )
    )


def _scan(texts: DataFrame, items: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    block = items.toArrow()
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (
            QGramIndex(block["text"].to_pylist(), tolerance),
            block["item_id"].combine_chunks(),
        )
    )

    def search_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        index, item_ids = broadcast_index.value
        row_idx, item_idx, edits = index.search(chunk["text"].to_pylist()).T
        keys = chunk["row_key"].take(row_idx)
        return pa.record_batch(
            {"row_key": keys, "item_id": item_ids.take(item_idx), "edits": edits}
        )

    schema = (
        texts.select("row_key").schema.add(items.schema["item_id"]).add("edits", "long")
    )
    matches = materialize(map_chunks(texts, search_chunk, schema))
    broadcast_index.destroy()
    return matches
