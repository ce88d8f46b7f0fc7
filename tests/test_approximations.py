"""Test that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pytest

from spindrift.plans import climate, quality, skill
from spindrift.plans.climate_sql import TIMED_VALUES
from spindrift.plans.quality_sql import EXACT_NETWORK_COVERAGE
from spindrift.plans.skill_sql import EXACT_MONTHLY_AUC
from tests.support import run_sql, sample_dir, tuples


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


def _assert_near_rank(estimate, values, quantile):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target_rank = quantile * len(values)
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert (
        abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
        <= 0.001 * len(values) + 1
    )


def test_yearly_quartiles(spark, data_dir):
    groups = (
        run_sql(TIMED_VALUES, data_dir).to_pandas().groupby(["obs_year", "measure"])
    )
    actual = climate.yearly_quartiles_approx(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups.get_group((row.obs_year, row.measure)).value
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            _assert_near_rank(estimate, values, quantile)


def test_station_extremes(spark, data_dir):
    measurements = run_sql(TIMED_VALUES, data_dir).to_pandas()
    groups = measurements[measurements.measure.isin(["gst", "wvht"])].groupby(
        ["station_id", "measure"]
    )
    actual = climate.station_extremes_approx(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group((row.station_id, row.measure))
        extremes = group[group.value > row.p99]
        _assert_near_rank(row.p99, group.value, 0.99)
        assert (row.value_count, row.max_value) == (len(group), group.value.max())
        assert (row.extreme_count, row.extreme_days) == (
            len(extremes),
            extremes.obs_date.nunique(),
        )


def test_network_coverage(spark, data_dir):
    expected = sorted(tuples(run_sql(EXACT_NETWORK_COVERAGE, data_dir)))
    actual = sorted(tuples(quality.network_coverage_approx(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_monthly_auc(spark, data_dir):
    expected = sorted(tuples(run_sql(EXACT_MONTHLY_AUC, data_dir)))
    actual = sorted(tuples(skill.monthly_auc_approx(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=0.005
    )
