"""Identify languages with segmentation-marginalised unigram models (based on Kudo, 2018).

All languages share a fixed vocabulary of subword pieces but assign them different probabilities.
A text's likelihood under a language is summed over all possible segmentations. Text is lowercased
and only letters are scored. Pieces never span words, so each distinct word is scored once per
chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    collect_set,
    get,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from sendledger.llm.arrays import (
    flatten_to_bytes,
    slice_by_weight,
    split_words,
    sum_segments,
)
from sendledger.llm.corpus import map_chunks, select_texts
from sendledger.llm.lattice import Lattice, Vocabulary
from sendledger.sources.scratch import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 256
EM_STEPS = 3
MIN_SCORE = 0.65
# Smoothing weights for interpolating each language with the pooled and uniform distributions.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
_LETTER = r"\pL"
_CHUNK_BYTES = 8 << 20
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and the log probabilities of pieces (rows) per language (columns).

    Its size is bounded by the vocabulary and ``MAX_LANGUAGES``, so it can be broadcast.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the model by expectation maximisation on rows with non-null ``text`` and ``lang``.

    Samples at most ``docs_per_language`` whole documents per language by hash. If there is no
    labelled text, the returned model has no languages.
    """
    labelled_docs = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).dropna(subset=["text", "lang"])
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    vocab_size = len(vocabulary.pieces)
    log_priors = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    uniform_log_probs = np.full((vocab_size, len(doc_counts)), -np.log(vocab_size))
    model = LanguageModel(vocabulary, list(doc_counts), log_priors, uniform_log_probs)
    if doc_counts:
        word_counts = materialize(
            _count_words(
                _sample_per_language(labelled_docs, doc_counts, docs_per_language)
            )
        )
        for _ in range(EM_STEPS):
            log_probs = _smoothed_log_probs(_expected_counts(word_counts, model))
            model = LanguageModel(vocabulary, model.languages, log_priors, log_probs)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use the full text and no other columns. Null texts and texts without letters are
    labelled ``und`` with score 0, as are all texts if the model has no languages. Ties resolve to
    the first language by name. Rows are scored independently, so null ids, duplicate rows and
    empty inputs pass through.
    """
    return _with_predictions(select_texts(docs), model, keep_text=False)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, preserving all columns.

    If the model has no languages, texts can't be scored, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    aliases = {
        name: f"column_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    scored = _with_predictions(
        docs.toDF(*map(aliases.get, docs.columns, docs.columns)), model
    )
    filtered = scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered.drop("lang_pred", "score").toDF(*docs.columns)


def _with_predictions(
    df: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    base_df = df if keep_text else df.drop("text")
    passthrough_columns = base_df.columns

    def predict_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        languages, scores = _predict(chunk["text"], broadcast_model.value)
        predictions = chunk.select(passthrough_columns).append_column(
            "lang_pred", languages
        )
        return predictions.append_column("score", scores)

    schema = base_df.selectExpr(
        "*", "string(NULL) AS lang_pred", "double(NULL) AS score"
    ).schema
    return map_chunks(df, predict_chunk, schema, _CHUNK_BYTES)


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    if not model.languages:
        return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    lattices = _build_lattices(
        _extract_letter_runs(words.dictionary), model.vocabulary, len(model.languages)
    )
    batch_scores = (lattice.log_likelihoods(model.log_probs) for _, lattice in lattices)
    word_scores = np.vstack([model.log_probs[:0], *batch_scores])
    word_idx = words.indices.to_numpy().astype(np.intp)
    logits = np.column_stack(
        [sum_segments(col.take(word_idx), offsets) for col in word_scores.T]
    )
    logits += model.log_priors
    scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = pa.array(model.languages).take(logits.argmax(axis=1))
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
        has_letter, scores, 0.0
    )


def _extract_letter_runs(words: pa.Array) -> pa.Array:
    """Return the lowercased runs of letters in each word, each prefixed with a space."""
    prefixed = pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " ")
    return pc.ascii_rtrim_whitespace(
        pc.replace_substring_regex(prefixed, r" ?[^\pL\pM ]+", " ")
    )


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary, num_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for batch in slice_by_weight(
        pc.binary_length(words).to_numpy(), _LATTICE_CELLS // num_languages
    ):
        yield batch, Lattice(vocabulary, *flatten_to_bytes(words[batch]))


def _sample_per_language(
    docs: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct documents per language, taking the smallest hashes.

    Each language is first downsampled to about twice the limit, and only those hashes are ranked.
    """
    language_idx = array_position(lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    doc_hash = xxhash64("doc_id", "text", "lang")
    candidates = materialize(
        docs.select(
            language_idx.alias("language"), doc_hash.alias("draw"), "text"
        ).filter(
            pmod("draw", get(lit(list(doc_counts.values())), "language")) < 2 * limit
        )
    )
    smallest_hashes = F.slice(sort_array(collect_set("draw")), 1, limit)
    thresholds = candidates.groupBy("language").agg(
        array_max(smallest_hashes).alias("last_draw")
    )
    return (
        candidates.join(broadcast(thresholds), "language")
        .filter("draw <= last_draw")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "draw")
        .dropDuplicates(["draw"])
        .select("language", "text")
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_words(chunk["text"])
        occurrences = pa.table(
            {"language": np.repeat(chunk["language"], np.diff(offsets)), "word": words}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        language, word, count = (column.combine_chunks() for column in counts.columns)
        return pa.record_batch(
            {"language": language, "text": _extract_letter_runs(word), "count": count}
        )

    counts = map_chunks(
        sample, count_chunk, "language int, text string, count long", _CHUNK_BYTES
    )
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    by_word = counts.repartition(num_partitions, "language", "text").groupBy(
        "language", "text"
    )
    return by_word.agg(F.sum("count").alias("count"))


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(chunk: pa.RecordBatch) -> pa.RecordBatch:
        local_model = broadcast_model.value
        counts = np.zeros_like(local_model.log_probs)
        for language in chunk["language"].unique().to_pylist():
            group = chunk.filter(pc.equal(chunk["language"], language))
            log_probs = local_model.log_probs[:, language].copy()
            weights = group["count"].to_numpy()
            for batch, lattice in _build_lattices(
                group["text"], local_model.vocabulary, 1
            ):
                counts[:, language] += lattice.expected_counts(
                    log_probs, weights[batch]
                )
        nonzero_idx = np.flatnonzero(counts)
        return pa.record_batch({"cell": nonzero_idx, "count": counts.flat[nonzero_idx]})

    partial_counts = map_chunks(word_counts, run_e_step, "cell long, count double")
    # Sum as decimals so the result is order-independent. The collected result has at most one
    # row per piece and language.
    total = F.sum(F.col("count").cast("decimal(28, 9)")).cast("double").alias("count")
    totals = partial_counts.groupBy("cell").agg(total).toArrow()
    broadcast_model.destroy()
    counts = np.zeros_like(model.log_probs)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    smoothing = _POOLED_SHARE * probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM_SHARE / len(counts)
    return np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * probs + smoothing)
