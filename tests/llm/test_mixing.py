"""Test entropy balancing against hand-computed targets."""

import math
from collections import Counter

import pytest

from sendledger.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from sendledger.llm.recipe import build_mix_plan
from tests.llm.corpora import make_documents
from tests.support import collect_sorted_rows

SIZES = range(1, 81)
# A budget of 19,440 words is split 5 : 2 : 1 : 5 across four sources of 3,240 words each. The two
# with weight 5 are capped at twice their size, which leaves 6,480 words for the others.
TARGETS = {"Z": 6480, "a": 4320, "é": 2160, None: 6480}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [("w " * size, source) for source in TARGETS for size in SIZES]
    texts += [(None, "a"), (" ", "é")]
    return make_documents(
        spark, [(n, text, None, source) for n, (text, source) in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def plan(docs):
    return build_mix_plan(docs)


def test_sources_meet_targets_within_upsampling_cap(plan):
    rows = plan.collect()
    assert len(rows) == 4 * len(SIZES) + 2
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == 3240
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(SIZES) / 2
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in rows
    )


def test_short_documents_offset_rounding_error_of_long_documents(spark):
    sizes = [*range(1, 21)] * 30 + [1500, 2300, 3100]
    texts = [("w " * size, None, source) for source in "abcd" for size in sizes]
    docs = make_documents(spark, [(n, *row) for n, row in enumerate(texts)])
    weights_df = spark.createDataFrame(
        zip("abcd", [70, 93, 111, 126]), ["source", "weight"]
    )

    plan_rows = plan_mix(
        compute_document_sizes(docs), weights_df, volume=1.0, max_copies=2
    ).collect()

    for source in "abcd":
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 10
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan_rows
    )


def test_sampling_rates_are_exponentially_tilted_by_size(plan):
    for source in ("a", "é"):
        rates = dict(
            collect_sorted_rows(plan.filter(plan.source == source), "size", "rate")
        )
        tilt = math.log(rates[40]) / 40
        expected = [min(2, math.exp(tilt * size)) for size in SIZES]
        assert [rates[size] for size in SIZES] == pytest.approx(expected, rel=1e-5)


@pytest.mark.usefixtures("as_if_large")
def test_plan_is_independent_of_partitioning(docs, plan):
    rerun_plan = build_mix_plan(docs.repartition(5))
    assert collect_sorted_rows(rerun_plan, "doc_id", "copies") == collect_sorted_rows(
        plan, "doc_id", "copies"
    )


def test_mix_resamples_whole_rows_including_duplicates(spark):
    rows = [(None, "a b", "en", "up")] * 4 + [
        (n, "c d", None, "down") for n in range(4)
    ]
    docs = make_documents(spark, [*rows, (9, "e " * 8, None, "unweighted")])
    weights_df = spark.createDataFrame([("up", 3), ("down", 1)], ["source", "weight"])

    mixed_df = apply_mix(
        docs,
        plan_mix(compute_document_sizes(docs), weights_df, volume=2 / 3, max_copies=2),
    )

    assert mixed_df.schema.names == docs.schema.names
    assert Counter(collect_sorted_rows(mixed_df, "source", "size")) == {
        ("up", "extra"): 6,
        ("down", "extra"): 2,
    }


def test_empty_input_returns_empty_plan(spark):
    assert build_mix_plan(make_documents(spark, [])).isEmpty()
