"""Check sketches and fitted rates against exact, brute-force results."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sendledger.queries import campaigns
from tests.support import collect_sorted_rows


@pytest.fixture(params=["odd", "large", "empty"])
def data_dir(request, odd_dir, empty_dir, data_root):
    """Return a dataset path. The large dataset has enough emails to make sketches approximate."""
    return {"odd": odd_dir, "large": str(data_root / "sf0.1"), "empty": empty_dir}[
        request.param
    ]


def read(data_dir, table_name, *columns):
    data = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(data[name].to_pylist() for name in columns)))


def read_dated_sends(data_dir):
    facts = read(data_dir, "estadistica", "email", "fecha_envio", "n_opens")
    return [
        (email.lower(), sent_at, opens > 0)
        for email, sent_at, opens in facts
        if sent_at
    ]


def approx_count(expected, tolerance_base=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (tolerance_base or expected)))


def test_adjusted_open_rates(spark, data_dir):
    send_counts, open_counts = Counter(), Counter()
    for email, sent_at, was_opened in read_dated_sends(data_dir):
        if "@" in email:
            domain, day = email.rpartition("@")[2], sent_at.date()
            send_counts[domain, day] += 1
            open_counts.update({domain: was_opened, day: was_opened})

    def sum_exposures(axis, weights):
        totals = Counter()
        for cell, sends in send_counts.items():
            totals[cell[axis]] += sends * weights.get(cell[1 - axis], 1)
        return totals

    def fit_factors(axis, weights):
        return {
            key: open_counts[key] / n if n else 0
            for key, n in sum_exposures(axis, weights).items()
        }

    day_factors = {}
    for _ in range(10):
        domain_rates = fit_factors(0, day_factors)
        day_factors = fit_factors(1, domain_rates)

    assert collect_sorted_rows(
        campaigns.adjusted_domain_open_rates(spark, data_dir)
    ) == [
        (
            domain,
            sends,
            pytest.approx(open_counts[domain] / sends),
            pytest.approx(domain_rates[domain], 1e-9),
        )
        for domain, sends in sorted(sum_exposures(0, {}).items())
    ]
