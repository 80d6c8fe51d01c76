"""Check column expressions against hand-picked cases and the standard library."""

import csv
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sendledger.functions.delimited import join_fields, split_fields
from sendledger.functions.emails import email_fault
from sendledger.functions.times import is_plain_report_time, parse_report_time
from sendledger.functions.values import ValueKind, kind_of

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_to_values(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply_to_values(spark, column_fn, cases))) == cases


def test_classifies_email_validation_errors(spark):
    # All email addresses are synthetic.
    emails_by_error = {
        None: [
            "ana@example.com",
            "a.b+c@mail.example.org",
            "o'neil@example.com",
            "peña@año.mx",
        ],
        "missing": [None, ""],
        "at_sign": ["sin-arroba", "a@@example.com", "-"],
        "local_part": [
            "@example.com",
            ".a@example.com",
            "a..b@example.com",
            "a b@nodot",
        ],
        "domain": [
            "a@",
            "a@nodot",
            "a@-x.com",
            "a@example.123",
            "a@example.com.",
            "a@x.com\n",
        ],
        "too_long": [
            "a" * 65 + "@example.com",
            "a" * 65 + "@host.test",
            "a@" + "b." * 9000 + "c",
        ],
        "reserved_domain": ["a@host.test", "a@host.LocalHost"],
    }
    cases = {
        email: error for error, emails in emails_by_error.items() for email in emails
    }
    assert_cases(spark, email_fault, cases)


def test_infers_value_types(spark):
    values_by_kind = {
        None: [None],
        ValueKind.INTEGER: ["0", "9", " +12 ", "-9223372036854775808"],
        ValueKind.DECIMAL: ["9223372036854775808", ".5", "5.", "1E-2"],
        ValueKind.BOOLEAN: ["true", "FALSE"],
        ValueKind.TEXT: ["-", ".", ":", "1d", "1/2", "inf", " true", "1 2", "٣", "1e"],
    }
    assert_cases(
        spark,
        kind_of,
        {text: kind for kind, texts in values_by_kind.items() for text in texts},
    )


def test_malformed_timestamps_parse_to_null(spark):
    texts = [
        "-",
        "31/02/2013 10:00",
        "08/02/2013 18:30:00",
        "08/02/13 18:30",
        "08/02/2013 24:00",
    ]
    assert_cases(spark, parse_report_time, dict.fromkeys(texts))


def test_timestamp_format_check_agrees_with_parser(spark):
    days = [f"{day:02}/{month:02}" for day in range(40) for month in range(20)]
    texts = [f"{day}/{year} 10:00" for day in days for year in ("0000", "1582", "2023")]
    texts += [
        f"10/03/2024 {hour:02}:{minute:02}"
        for hour in range(30)
        for minute in range(70)
    ]
    texts += ["10/03/2024 10:00\n", " 10/03/2024 10:00", "10/03/2024 10:00:00"]

    is_parseable = [
        ts is not None for ts in apply_to_values(spark, parse_report_time, texts)
    ]

    assert apply_to_values(spark, is_plain_report_time, texts) == is_parseable
    assert sum(is_parseable) == 2 * 365 + 24 * 60


@FEW_LARGE_EXAMPLES
@given(timestamps=st.lists(st.datetimes(), min_size=40, max_size=40))
def test_parses_timestamps_with_or_without_zero_padding(spark, timestamps):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    expected = [
        new_york_dst_gap,
        *(ts.replace(second=0, microsecond=0) for ts in timestamps),
    ]
    texts = [
        f"{ts.day:0{pad}}/{ts.month:0{pad}}/{ts.year:04} {ts.hour:0{pad}}:{ts.minute:0{pad}}"
        for pad in (1, 2)
        for ts in expected
    ]
    assert apply_to_values(spark, parse_report_time, texts) == expected * 2


@FEW_LARGE_EXAMPLES
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ ;ñ'), min_size=2), min_size=40, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    lines = apply_to_values(spark, join_fields, records)
    assert list(csv.reader(lines)) == records
    assert apply_to_values(spark, split_fields, lines) == records
