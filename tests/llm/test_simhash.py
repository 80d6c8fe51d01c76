"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from sendledger.llm.gray_index import find_hamming_edges
from sendledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted_rows


def to_signed_int64(code):
    return (code + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def all_near_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(("block_size", "distance"), [(7, 2), (300, 3)])
def test_index_connected_components_match_brute_force(spark, block_size, distance):
    rng = random.Random(4)
    codes = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(150))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        codes.append(to_signed_int64(rng.choice(codes) ^ flip_mask))
    codes = set(codes)

    codes_df = spark.createDataFrame([(code,) for code in codes], "code long")
    edges = collect_sorted_rows(find_hamming_edges(codes_df, distance, block_size))

    assert connected_components(codes, edges) == connected_components(
        codes, all_near_pairs(codes, distance)
    )


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_groups_match_brute_force(spark):
    long_text = prose(1, 3000)
    variants = [f"{long_text} {prose(n, n)}" for n in range(1, 30, 3)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Ab  C",
        "aB\tc",
        "É",
        "é",
        prose(2, 30_000),
        long_text,
        long_text.upper(),
        *variants,
    ]
    codes = list(map(fingerprint, texts))
    components = connected_components(codes, all_near_pairs(codes, 2))
    assert max(map(len, components.values())) > 2

    groups_df = find_near_duplicate_groups(
        make_documents(spark, list(enumerate(texts)))
    )

    assert collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id") == [
        (n, code, min(map(codes.index, components[code])))
        for n, code in enumerate(codes)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b = prose(1, 50), prose(2, 50)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    docs = make_documents(spark, [*rows, (8, None), (9, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, text_b),
        (3, text_a),
        (8, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
