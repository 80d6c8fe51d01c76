"""Test the q-gram filter against a brute-force alignment of every passage with every text."""

import random

import numpy as np
import pytest

from sendledger.llm.decontamination import drop_contaminated, detect_contamination
from sendledger.llm.qgrams import QGramIndex, MatchTolerance, normalise
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    text_chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for passage_char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (text_chars != passage_char)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def add_typos(text, num_edits, rng):
    """Apply random single-character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(40, 7, 0.15, 4, 20)]
)
def test_qgram_filter_finds_all_matches_within_max_edit_distance(tolerance):
    rng = random.Random(10)
    items = [
        normalise(prose(n, num_words))
        for n, num_words in enumerate([2, 5, 9, 14, 22, 30])
    ]
    texts = []
    for n in range(120):
        leaked_text = add_typos(
            rng.choice(items[1:])[rng.randrange(10) :], rng.randrange(22), rng
        )
        texts.append(
            normalise(prose(-n - 1, n % 3) + leaked_text + prose(n + 99, n % 4))
        )
    expected = {}
    for item_no, item in enumerate(items[1:], 1):
        passage_len = min(len(item), tolerance.passage_chars)
        starts = [
            *range(0, len(item) - passage_len, tolerance.stride),
            len(item) - passage_len,
        ]
        for text_no, text in enumerate(texts):
            distance = min(
                min_edit_distance(item[start : start + passage_len], text)
                for start in starts
            )
            if distance <= passage_len * tolerance.error_rate:
                expected[text_no, item_no] = distance
    assert 20 < len(expected) < 115

    matches = sorted(QGramIndex(items, tolerance).search(texts).tolist(), reverse=True)

    assert {
        (text_no, item_no): distance for text_no, item_no, distance in matches
    } == expected


def test_rejects_tolerance_that_invalidates_qgram_lemma():
    with pytest.raises(ValueError, match="lower q"):
        MatchTolerance(error_rate=0.2)


def test_detects_contamination_across_benchmark_blocks(spark):
    first_text = prose("first", 30)
    second_text = prose("second", 12)
    items = [
        (1, first_text),
        (1, first_text),
        (2, second_text),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    multi_match_row = (
        None,
        f"{second_text[:30]}#{second_text[31:]} {first_text.upper().replace(' ', '  ')}",
    )
    contaminated_rows = [
        multi_match_row,
        multi_match_row,
        (20, prose(0, 40_000) + second_text[:40] + second_text[42:]),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, second_text[:45]),
        (11, second_text[45:]),
    ]
    docs_df = make_documents(spark, contaminated_rows + clean_rows)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)

    assert collect_sorted_rows(
        detect_contamination(docs_df, benchmark_df, chars_per_block=150)
    ) == [
        *[(None, True, [1, 2], 0)] * 2,
        *((doc_id, False, [], None) for doc_id, _ in clean_rows),
        (20, True, [2], 2),
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == clean_rows


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = make_documents(spark, [(1, prose(1, 30))])
    benchmark_df = docs_df.selectExpr("doc_id AS item_id", "text")
    assert collect_sorted_rows(
        detect_contamination(docs_df, benchmark_df.limit(0))
    ) == [(1, False, [], None)]
    assert detect_contamination(docs_df.limit(0), benchmark_df).isEmpty()
