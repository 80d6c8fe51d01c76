"""Test suffix-array and Lempel-Ziv deduplication against a brute-force sliding-window lookup."""

import random
import re
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendledger.llm.repeats import TaskSizing
from sendledger.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from sendledger.llm.suffix_dedup import (
    compute_lcp_array,
    remove_seen_bytes,
    build_suffix_array,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, sort_rows, prose

# Force many shards, relays and blocks, and push most repeated anchors over the hot-key threshold.
LARGE_SCALE_SIZING = TaskSizing(
    shard_bytes=20_000, block_bytes=2_000, crowded_above=3, direct_shards=4
)


@pytest.fixture(scope="module")
def rows():
    """Build rows from overlapping substrings of one source text and from small-alphabet texts."""
    rng, source = random.Random(6), prose(0, 3000)
    offset_groups = (rng.sample(range(len(source)), 3) for _ in range(60))
    spliced = [
        "".join(source[i : i + rng.randint(20, 600)] for i in offsets)
        for offsets in offset_groups
    ]
    low_entropy = [
        " ".join(rng.choices("aé", (9, 1), k=rng.randint(1, 200))) for _ in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *spliced,
        *low_entropy,
        *spliced[:5] * 3,
        "a" * 50,
        "a" * 49,
        prose(1, 20_000),
    ]
    rng.shuffle(texts)
    duplicate = (1000, prose(2, 50))
    return [
        *enumerate(texts, -9),
        duplicate,
        duplicate,
        (None, spliced[0]),
        (None, prose(3, 50)),
    ]


def remove_repeated_spans(doc_id, symbols, window, is_repeat):
    """Return the ID, original length, removed spans and remaining symbols of one document."""
    removed = [False] * len(symbols)
    for start in range(len(symbols) - window + 1):
        if is_repeat(symbols[start : start + window]):
            removed[start : start + window] = [True] * window
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(symbols)), removed.__getitem__)
        if is_removed
    )
    remaining = [
        symbol for symbol, is_removed in zip(symbols, removed) if not is_removed
    ]
    return doc_id, len(symbols), [(run[0], run[-1] + 1) for run in runs], remaining


def collect_results(result_df, to_symbols):
    rows = result_df.collect()
    return sort_rows(
        [(*row[:2], list(map(tuple, row.spans)), to_symbols(row.kept)) for row in rows]
    )


@pytest.mark.parametrize(
    ("window", "sizing"),
    [(50, TaskSizing()), (50, LARGE_SCALE_SIZING), (7, TaskSizing())],
)
def test_removes_bytes_seen_in_earlier_documents(spark, rows, window, sizing):
    seen, expected = set(), []
    for doc_id, doc_rows in groupby(rows, lambda row: row[0]):
        texts = [(text or "").encode() for _, text in doc_rows]
        expected += [
            remove_repeated_spans(doc_id, text, window, seen.__contains__)
            for text in texts
        ]
        seen |= {text[i : i + window] for text in texts for i in range(len(text))}

    result_df = remove_seen_bytes(make_documents(spark, rows), window, sizing)

    assert collect_results(result_df, list) == sort_rows(expected)


@pytest.mark.parametrize(
    ("window", "sizing"),
    [(35, TaskSizing()), (35, LARGE_SCALE_SIZING), (12, TaskSizing())],
)
def test_removes_all_occurrences_of_repeated_word_ngrams(spark, rows, window, sizing):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    counts = Counter(
        words[i : i + window] for _, words in tokenized for i in range(len(words))
    )
    expected = [
        remove_repeated_spans(*row, window, lambda ngram: counts[ngram] > 1)
        for row in tokenized
    ]

    result_df = remove_repeated_words(make_documents(spark, rows), window, sizing)

    assert collect_results(
        result_df, lambda text: text.encode().split(b" ") if text else []
    ) == sort_rows(expected)


@pytest.mark.parametrize("remove", [remove_seen_bytes, remove_repeated_words])
def test_removes_nothing_from_input_shorter_than_window(spark, remove):
    assert remove(make_documents(spark, [])).isEmpty()
    short_docs = make_documents(spark, [(1, None), (2, "a")])
    assert [row.spans for row in remove(short_docs).collect()] == [[], []]


def test_texts_are_shuffled_once(spark, rows, capsys):
    result_df = remove_seen_bytes(make_documents(spark, rows[:9]))
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\w+, text#", final_plan)) == 2
    assert final_plan.count("- Exchange ") == 5


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0aab\xff"), min_size=1, max_size=200),
    st.integers(1, 40),
)
def test_two_stage_sorting_orders_all_suffixes(symbols, depth):
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(symbols[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_factorization_takes_longest_matches_left_to_right():
    words = np.array([1, 2, 3, 4, 5, 6, 100, 1, 2, 3, 101, 2, 3, 4, 5, 102])
    starts, ends = ReferenceBlock(words, 6).factor(np.array([0]), np.array([6]))
    assert list(zip(starts, ends)) == [(0, 3), (3, 5), (5, 6)]
