"""Check that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.crosscheck import statement
from crashlens.quality import queries as quality
from crashlens.quality.feeds import JOIN_KEYS
from crashlens.reports import queries as reports
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_dir


def assert_close_counts(result_df, data_dir, sql):
    """Compare (key, exact row count, estimate) rows to SQL; estimates may be off by 5% or by 2."""
    expected = {
        key: (row_count, distinct_count)
        for key, row_count, distinct_count in run_sql(data_dir, sql)[1]
    }
    actual = {
        key: (row_count, estimate) for key, row_count, estimate in result_df.collect()
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, distinct_count) in expected.items():
        assert actual[key] == (
            row_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_approx_accidents_per_street_name_within_tolerance(spark, data_dir):
    sql = """
        SELECT nome_logradouro, count(*), count(DISTINCT numero_boletim) FROM feed_locations
        WHERE nome_logradouro IS NOT NULL AND numero_boletim IS NOT NULL GROUP BY ALL"""
    assert_close_counts(reports.approx_street_accidents(spark, data_dir), data_dir, sql)


def test_approx_streets_per_period_within_tolerance(spark, data_dir):
    sql = statement("""
        SELECT period, count(*), count(DISTINCT num_logradouro) FROM (
            SELECT num_logradouro, unnest([
                strftime(data_hora_boletim, '%Y-%m'), strftime(data_hora_boletim, '%Y'), 'all'
            ]) AS period FROM street_rows WHERE data_hora_boletim IS NOT NULL)
        GROUP BY ALL""")
    assert_close_counts(reports.approx_streets_rollup(spark, data_dir), data_dir, sql)


def test_delay_percentiles_are_observed_values_within_rank_error(strained, data_dir):
    sql = statement("""
        SELECT cod_regional, list(floor(epoch_us(received_at - data_hora_boletim) / 1e6))
        FROM staged_bol WHERE cod_regional IS NOT NULL AND data_hora_boletim IS NOT NULL
        GROUP BY ALL
        """)
    delays_by_district = dict(run_sql(data_dir, sql)[1])
    actual = quality.approx_delivery_delay(strained, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (key, len(values)) for key, values in delays_by_district.items()
    )
    for district, count, *percentiles in actual:
        delays = np.array(delays_by_district[district])
        for quantile, delay in zip((0.5, 0.9, 0.99), percentiles):
            assert delay in delays
            assert (delays < delay).sum() <= (quantile + 0.002) * count + 1
            assert (delays <= delay).sum() >= (quantile - 0.002) * count - 1


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, data_dir):
    actual = quality.approx_heavy_keys(spark, data_dir).collect()
    for feed, columns in JOIN_KEYS.items():
        for column in columns:
            sql = (
                f"SELECT {column}::TEXT, count({column}) FROM {feed.name} GROUP BY ALL"
            )
            counts = dict(run_sql(data_dir, sql)[1])
            total = sum(counts.values())
            heavy_hitters = {
                row.key_value: row for row in actual if row[:2] == (feed.name, column)
            }
            assert {
                value for value, count in counts.items() if count > 0.01 * total
            } <= set(heavy_hitters)
            for value, row in heavy_hitters.items():
                assert counts[value] >= 0.005 * total
                assert abs(row.rows_estimate - counts[value]) <= 0.005 * total
                assert row.filled_rows == total
