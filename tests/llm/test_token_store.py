"""Test token files against the reference tokenizer's output."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sendledger.llm.corpus import resolve_tokenizer_path
from sendledger.llm.encoding import CachedWordEncoder, encoder_for
from sendledger.llm.recipe import TOKENIZER, export_tokens
from sendledger.llm.token_store import OrcLayout, read_tokens, write_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, sort_rows, prose
from tests.support import collect_sorted_rows
from tests.support import settings as session_settings

TEXT_FRAGMENTS = [
    *" \n\ta1.,'éí<|  　\u0085\x1c\x00",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "中",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return encoder_for(resolve_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string()), 0).to_pylist() == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        CachedWordEncoder(
            resolve_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
        )


def test_token_ids_round_trip(spark, tmp_path, ids_of):
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000), *(prose(n, 30) for n in range(40))]
    rows = [(None, "no id"), *((n * 7 - 20, text) for n, text in enumerate(texts))]
    rows += rows[-2:]
    token_dir = str(tmp_path / "tokens")

    manifest_df = export_tokens(make_documents(spark, rows[::-1]), token_dir)

    expected = sort_rows([(doc_id, ids_of(text)) for doc_id, text in rows])
    assert (
        collect_sorted_rows(read_tokens(spark, token_dir), "doc_id", "ids") == expected
    )
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert collect_sorted_rows(manifest_df) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]
    orc_table = pa.concat_tables(map(orc.read_table, sorted(tmp_path.glob("*/*.orc"))))
    assert orc_table["doc_id"].to_pylist() == [doc_id for doc_id, _ in expected]


def test_stripes_are_read_in_parallel_and_indexes_prune_lookups(spark, tmp_path):
    docs = make_documents(spark, [(2 * n, prose(n, 40)) for n in range(4000)])
    token_dir = str(tmp_path / "tokens")
    layout = OrcLayout(stripe_bytes=1, bloom_error_rate=0.0001)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(docs, token_dir, resolve_tokenizer_path(TOKENIZER), layout=layout)

    def count_scanned_rows(doc_id):
        plan = (
            (lookup_df := read_tokens(spark, token_dir, [doc_id]))
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    (orc_path,) = tmp_path.glob("*/*.orc")
    assert orc.ORCFile(orc_path).nstripes >= 3
    assert count_scanned_rows(5000) <= layout.rows_per_index_entry
    assert count_scanned_rows(5001) == 0
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        partition_ids_df = (
            read_tokens(spark, token_dir).selectExpr("spark_partition_id()").distinct()
        )
        assert partition_ids_df.count() >= 3


def test_empty_input_returns_empty_manifest(spark):
    assert export_tokens(make_documents(spark, [])).isEmpty()
