"""Detect and mask personal data (PII) by anchor expansion.

One Aho-Corasick pass over a text finds all anchors: at-signs, digits, URL schemes and keywords.
Parsers only inspect the text around those anchors, so ordinary prose costs a single scan.
"""

import codecs
import string
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from sendledger.llm import anchor_parsers as parsers
from sendledger.llm.corpus import map_chunks, select_texts


class DetectionRule(NamedTuple):
    """A kind of personal data, its anchor strings, and the parser that validates a match."""

    kind: str
    anchors: tuple[str, ...]
    parse: parsers.Parser


class Span(NamedTuple):
    """A detected span, with offsets in code points. The end is exclusive."""

    kind: str
    start: int
    end: int


RULES = (
    DetectionRule("email", ("@",), parsers.email),
    DetectionRule("ip", tuple(string.digits), parsers.ipv4),
    DetectionRule("card", tuple(string.digits), parsers.card),
    DetectionRule("phone", ("+",), parsers.phone),
    DetectionRule("spelt_email", ("[at]", "(at)"), parsers.spelt_email),
    DetectionRule("ipv6", (":",), parsers.ipv6),
    DetectionRule(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax", "sms"),
        parsers.local_phone,
    ),
    DetectionRule(
        "address",
        ("street", "avenue", "road", "boulevard", "lane"),
        parsers.street_address,
    ),
    DetectionRule("iban", ("iban",), parsers.iban),
    DetectionRule("account", ("account", "acct"), parsers.account_number),
    DetectionRule("ssn", ("ssn", "social security"), parsers.social_security_number),
    DetectionRule("login", ("://",), parsers.url_login),
    DetectionRule(
        "secret",
        ("token", "password", "secret", "api_key", "apikey"),
        parsers.assigned_secret,
    ),
)
KINDS = tuple(rule.kind for rule in RULES)
# These are detected by format alone. The others need context, or are alternative notations.
BASE_KINDS = KINDS[:4]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
codecs.register_error(
    __name__, lambda error: (parsers.NON_ASCII * (error.end - error.start), error.end)
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of (kind, start, end), sorted by start, then kind.

    Spans of one kind are leftmost matches and never overlap; spans of different kinds may. If a
    match fails validation, its substrings are not retried. Null and empty texts have no spans. Rows
    are processed independently, so null ids, duplicate rows and empty tables pass through as is.
    """

    def detect_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [find_spans(text or "") for text in batch["text"].to_pylist()]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_chunks(select_texts(docs), detect_batch, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``<EMAIL>``, preserving all columns.

    Overlapping spans share the tag of the first. A null text stays null.
    """

    def mask_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text and _mask_text(text) for text in batch["text"].to_pylist()]
        return pa.record_batch(
            {"row": batch["row"], "text": pa.array(texts, pa.string())}
        )

    passthrough = struct("*").withField("text", lit("")).alias("row")
    input_df = docs.select(passthrough, col("text").cast("string"))
    masked_row = col("row").withField("text", col("text")).alias("row")
    return (
        map_chunks(input_df, mask_batch, input_df.schema)
        .select(masked_row)
        .select("row.*")
    )


def find_spans(text: str) -> list[Span]:
    """Return the personal data spans in a single text."""
    # Normalise one character to one character, so that offsets match the original text.
    normalised = text.encode("ascii", __name__).lower().decode()
    min_starts = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (length, rules) in _build_anchor_automaton().iter(normalised):
        start = last_index + 1 - length
        for kind, _, parse in rules:
            if start >= min_starts[kind] and (
                match := parse(normalised, start, last_index + 1, min_starts[kind])
            ):
                min_starts[kind] = match.end
                if match.valid:
                    spans.append(Span(kind, match.start, match.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    rules_by_anchor = defaultdict(list)
    for rule in RULES:
        for anchor in rule.anchors:
            rules_by_anchor[anchor].append(rule)
    automaton = ahocorasick.Automaton()
    for anchor, rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rules))
    automaton.make_automaton()
    return automaton


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in find_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
