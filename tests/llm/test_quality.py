"""Test text statistics against a Python reference, and robust estimates with injected outliers."""

from collections import Counter

import numpy as np
import pytest

from sendledger.llm import queries
from sendledger.llm.quality import assess_quality, compute_text_statistics
from sendledger.llm.robust_covariance import fit_robust_estimates
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b c x a b c", "ab c d a bc d"]
    texts += ["l\n \nl\n \nl\r\n<#>\n"]
    texts += [prose(0, 30_000), prose(1, 40) * 3, " ".join(prose(2, 300)[::3])]
    stats_df = compute_text_statistics(make_documents(spark, list(enumerate(texts))))
    expected = [(n, *expected_counts(text or "")) for n, text in enumerate(texts)]
    assert collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS) == expected


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(9)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    centers = {"near": np.array([0.0, 0.0]), "far": np.array([1000.0, -500.0])}
    rows = [
        (group, (center + point + [150, -150] * np.array(n % 5 == 0)).tolist())
        for group, center in centers.items()
        for n, point in enumerate(rng.multivariate_normal([0, 0], covariance, 3000))
    ]
    rows += [("all equal", [7.0, 7.0])] * 10
    points_df = spark.createDataFrame(rows, "group string, x array<double>").cache()

    estimates = {row.group: row for row in fit_robust_estimates(points_df, 2).collect()}

    for group, center in centers.items():
        assert estimates[group].center == pytest.approx(center, abs=2)
        fitted_covariance = np.linalg.inv(
            np.reshape(estimates[group].precision, (2, 2))
        )
        assert fitted_covariance == pytest.approx(covariance, rel=0.2)
    assert estimates["all equal"].precision == pytest.approx([1, 0, 0, 1])


def test_quality_is_assessed_per_language_and_source(spark):
    def make_tabular_text(seed):
        return prose(seed, 200).replace(" ", " | ")

    # The low-quality texts are synthetic. Tables are normal in one source and outliers elsewhere.
    inliers = [(n, prose(n, 60 + n), "en", "web") for n in range(150)]
    inliers += [(n, make_tabular_text(n), "en", None) for n in range(200, 230)]
    inliers += [(None, prose(1, 90), "en", "rare")] * 2 + [
        (300, prose(2, 90), None, None)
    ]
    outliers = [
        (400, make_tabular_text(0), "en", "web"),
        (401, prose(0, 200).upper(), "en", "web"),
    ]
    outliers += [
        (402, make_tabular_text(1), "en", "rare"),
        (403, make_tabular_text(2), None, None),
    ]
    base_failures = [(500, None), (501, prose(0, 49)), (502, "to and fro " * 40)]

    quality_df = assess_quality(
        make_documents(spark, inliers + outliers + base_failures)
    )

    assert quality_df.count() == len(inliers + outliers + base_failures)
    assert collect_sorted_rows(
        quality_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(row[0], row in base_failures) for row in outliers + base_failures]


def test_small_corpus_uses_only_base_rules(spark):
    docs = make_documents(spark, [(1, prose(1, 50)), (2, "")])
    assert collect_sorted_rows(assess_quality(docs), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
    assert assess_quality(make_documents(spark, [])).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    base_passed_df = queries.quality_verdicts(spark, sample_dir).filter(
        "NOT base_failed"
    )
    by_label = (
        base_passed_df.join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        by_label.avg("kept")
    )
    assert high_quality_pass_rate > 0.98
    assert low_quality_pass_rate < 0.1
