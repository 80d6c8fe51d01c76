"""Test anchor expansion against reference regexes. All addresses, numbers and secrets are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendledger.llm import queries
from sendledger.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"@@..-+ ()aZ%_é٣İ\n",
    "1",
    "25",
    "256",
    "0",
    "a@b.c",
    "1.2.",
    "4111 1111 ",
    "555-010",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    weighted = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert {span for span in find_spans(text) if span.kind in BASE_KINDS} == {
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


@pytest.mark.parametrize(
    ("before", "value", "after", "kind"),
    [
        ("İ😀 <mailto:", "Ana.B@mail.example", ">.", "email"),
        ("pay with ", "4111-1111-1111-1111", ", please", "card"),
        ("write to ", "ana [at] mail [dot] example", " today", "spelt_email"),
        ("from ", "2001:db8::8a2e:370:7334", ".", "ipv6"),
        ("Tel: ", "(555) 010-4477", " or so", "local_phone"),
        ("lives at ", "221B Old Baker Street", ", upstairs", "address"),
        ("IBAN: ", "GB82 WEST 1234 5698 7654 32", " is mine", "iban"),
        ("Account number ", "0012-3456-78", ".", "account"),
        ("SSN ", "123-45-6789", "", "ssn"),
        ("ftp://", "ana:open-sesame", "@host/file", "login"),
        ('access_token = "', "f00dfeed0123456789", '"', "secret"),
    ],
)
def test_parser_finds_exact_span_offsets(before, value, after, kind):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "At 12:30:45, see std::vector and https://site.example/a:b, version 4.0.",
        "IBAN GB82 WEST 1234 5698 7654 33, card 4111 1111 1111 1112, host 1.2.3.256",
        "The hotel 5550104477 on account of 12 streets. The password: forgotten. SSN 000-12-3456",
        "1" * 100_000,
        "@" * 100_000,
        "a:" * 50_000,
    ],
    ids=["ordinary", "failed checks", "false cues", "digits", "at-signs", "colons"],
)
def test_near_matches_produce_no_false_positives(text):
    assert find_spans(text) == []


def test_masks_spans_and_preserves_edge_case_rows(spark):
    pii_row = (None, "é a@b.example or +1 555 010 4477")
    docs = make_documents(spark, [pii_row, pii_row, *enumerate(EDGE_CASE_TEXTS)])
    masked_rows = [(None, "é <EMAIL> or <PHONE>")] * 2
    result_df = mask_personal_data(docs)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        *masked_rows,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert result_df.columns == docs.columns
    assert collect_sorted_rows(result_df.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    assert mask_personal_data(make_documents(spark, [])).isEmpty()
    assert find_personal_data(docs).filter("size(spans) = 0").count() == len(
        EDGE_CASE_TEXTS
    )
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_report_lists_all_spans_and_hashes_base_spans(spark, tmp_path):
    docs = make_documents(spark, [(1, "SSN 123-45-6789 1.2.3.4@a.bc"), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "email:16:28,ip:16:23"
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"ssn:4:15,{base_spans}",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
