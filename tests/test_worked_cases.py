"""Check queries against hand-computed results on small inputs. All emails are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from sendledger.queries.catalog import QUERIES
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows

MONDAY = datetime(2024, 1, 1, 9)


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def day(day_offset, **timedelta_kwargs):
    return MONDAY + timedelta(days=day_offset, **timedelta_kwargs)


def table(id_column, columns, *rows, **constants):
    numbered_rows = enumerate(rows, 1)
    return [
        {id_column: n, **dict(zip(columns.split(), row)), **constants}
        for n, row in numbered_rows
    ]


def test_domain_fix_picks_valid_domain_by_edit_distance_then_frequency(result):
    emails = [
        "a@gmial.com",
        "A@GMIAL.com",
        "b@gmial.com",
        "c@xmail.com",
        "d@ymail.com",
        "e@f.org",
    ]
    lookups = [
        ("gmail.com", True),
        ("YMAIL.com", True),
        ("xmail.com", True),
        ("xmail.com", False),
    ]
    assert result(
        "suggest_domain_fixes",
        report_rows=table("row_no", "email", *zip(emails), file_name="f"),
        mail_domains=table("line", "domain_name accepts_mail", *lookups),
    ) == [("gmial.com", "gmail.com", 2, 3, 2), ("xmail.com", "ymail.com", 1, 1, 1)]


def test_late_rows_are_bucketed_by_calendar_day_lag(result):
    rows = [
        ("f", "ANA@x.y", "08/01/2024 00:00", None),
        ("g", "ana@x.y", "07/01/2024 23:59", None),
        ("f", "ana@x.y", "03/01/2024 10:00", "09/01/2024 10:00"),
        ("f", "ana@x.y", "11/01/2024 00:00", None),
        ("f", "ana@x.y", "31/02/2024 00:00", None),
    ]
    columns = "file_name email fecha_envio fecha_open"
    arrival_date = date(2024, 1, 10)
    assert result(
        "late_rows_report",
        report_rows=table("row_no", columns, *rows, arrived_at=day(9)),
        visitante=table(
            "id_visitas", "email fecha_ultima_visita", ("Ana@x.y", day(7, hours=-9))
        ),
    ) == [
        (arrival_date, "0-2", 1, 1, 0),
        (arrival_date, "3-7", 2, 2, 1),
        (arrival_date, "future", 1, 1, 0),
        (arrival_date, "undated", 1, 1, 0),
    ]


def test_cohort_retention_counts_distinct_emails_per_month(result):
    facts = [("a", day(-1), 0), ("b", day(-20), 1), ("A", day(0), 2), ("a", day(1), 1)]
    facts += [("c", day(30), 0), ("c", None, 5)]
    assert result(
        "cohort_retention",
        estadistica=table("id_estadistica", "email fecha_envio n_opens", *facts),
    ) == [
        ("2023-12", 0, 2, 2, 1, 0.5),
        ("2023-12", 1, 2, 1, 1, 0.5),
        ("2024-01", 0, 1, 1, 0, 0.0),
    ]


def test_open_delays_are_exact_percentiles_in_whole_minutes(result):
    facts = [(day(0), day(0, minutes=delay), 1) for delay in (-1, 0, 2.9, 7, 60)]
    facts += [(day(7), None, 0)] * 3 + [(day(6, hours=14), None, 0)]
    columns = "fecha_envio fecha_open n_opens"
    assert result(
        "send_time_response",
        estadistica=table("id_estadistica", columns, *facts, email="a"),
    ) == [(1, 9, 8, 0.625, 4, 2, 60), (7, 23, 1, 0.0, 0, None, None)]


def test_send_is_matched_to_latest_strictly_earlier_unsubscribe(result):
    facts = [
        ("a", day(0), "si"),
        ("a", day(0), None),
        ("A", day(2), "SI"),
        ("a", day(2), "NO"),
    ]
    facts += [("a", day(2, hours=15), None), ("a", None, None), ("b", day(5), None)]
    assert result(
        "sends_after_unsubscribe",
        estadistica=table("id_estadistica", "email fecha_envio baja", *facts),
    ) == [
        (3, "a", day(2), day(0), 2),
        (4, "a", day(2), day(0), 2),
        (5, "a", day(2, hours=15), day(2), 1),
    ]
