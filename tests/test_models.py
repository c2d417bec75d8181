"""Models and sketches against straightforward pandas and NumPy versions."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from skyledger.operators import zones
from skyledger.plans import analyses, history, models
from tests.support import (
    VARIABLE_ROWS,
    make_date_range,
    make_fact_row,
    make_df,
    get_single_run_dir,
    collect_sorted_rows,
    write_data_dir,
)

MEAN = "temperature_2m_mean"
PRECIPITATION = "precipitation_sum"
DAY_KEY = ["location_id", "date"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def readings(data_dir):
    facts = table(data_dir, "fact_weather_daily").merge(table(data_dir, "dim_variable"))
    facts = facts[
        facts.date_id.between(2015_01_01, 2030_12_31) & np.isfinite(facts.value)
    ]
    dates = pd.to_datetime(facts.date_id.astype(str), format="%Y%m%d", errors="coerce")
    return facts.assign(date=dates).dropna(subset="date")


def load_pivoted_readings(data_dir):
    return readings(data_dir).pivot(index=DAY_KEY, columns="code", values="value")


def lag_one_day(days):
    return days.rename(index=lambda day: day + pd.Timedelta(days=1), level="date")


def index_by_day(result):
    rows = result.toPandas()
    return rows.assign(date=pd.to_datetime(rows.date)).set_index(DAY_KEY).sort_index()


def fit_least_squares(inputs, target):
    return np.linalg.lstsq(np.c_[np.ones(len(inputs)), inputs], target, rcond=None)[0]


def predict_linear_baseline(training, test, features):
    intercept, *weights = fit_least_squares(training[features], training.actual)
    return intercept + test[features] @ weights


def rmse(estimate, truth):
    return np.sqrt(((estimate - truth) ** 2).mean())


def test_seasonal_trends_are_the_least_squares_fits(spark, data_dir):
    expected = []
    for location_id, rows in (
        readings(data_dir).query("code == @MEAN").groupby("location_id")
    ):
        if len(rows) >= 250:
            t = (rows.date - pd.Timestamp("2020-01-01")).dt.days / 365.25
            terms = np.c_[t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            level, *weights = fit_least_squares(terms, rows.value)
            error = rmse(level + terms @ weights, rows.value)
            expected.append(
                (
                    location_id,
                    len(rows),
                    level,
                    weights[0],
                    np.hypot(*weights[1:]),
                    error,
                )
            )

    assert expected
    np.testing.assert_allclose(
        collect_sorted_rows(models.seasonal_trend_model(spark, data_dir, 250)),
        expected,
        atol=1e-8,
    )


def test_adjusted_means_equal_twenty_alternating_steps(spark, data_dir):
    rows = readings(data_dir).merge(table(data_dir, "dim_location"))
    rows = rows.assign(month=rows.date.dt.to_period("M"), effect=0.0)
    for _ in range(20):
        rows["level"] = (
            (rows.value - rows.effect)
            .groupby([rows.location_id, rows.code])
            .transform("mean")
        )
        rows["effect"] = (
            (rows.value - rows.level)
            .groupby([rows.country, rows.code, rows.month])
            .transform("mean")
        )
    expected = rows.groupby(["location_id", "code", "country"]).agg(
        {"value": ["size", "mean"], "level": "first"}
    )

    found = collect_sorted_rows(models.coverage_adjusted_means(spark, data_dir))

    assert [row[:3] for row in found] == list(expected.index)
    np.testing.assert_allclose([row[3:] for row in found], expected, rtol=0, atol=1e-7)


def test_the_temperature_forecast_beats_a_fit_on_the_day_before(
    spark, sample_dir, tmp_path
):
    days = load_pivoted_readings(sample_dir)
    features = [MEAN, "temperature_2m_max", "temperature_2m_min", PRECIPITATION]
    examples = lag_one_day(days[features]).assign(actual=days[MEAN]).dropna()
    training = examples.query("date < '2024-10-01'")
    test = examples.query("date >= '2024-10-01'")

    found = index_by_day(
        models.forecast_next_day_temperature(
            spark, sample_dir, output_dir=str(tmp_path)
        )
    )

    assert list(found.index) == list(test.index)
    np.testing.assert_array_equal(found[["previous", "actual"]], test[[MEAN, "actual"]])
    error = rmse(found.predicted, found.actual)
    assert error < rmse(predict_linear_baseline(training, test, features), test.actual)
    assert json.loads(
        (get_single_run_dir(tmp_path) / "errors.json").read_text()
    ) == pytest.approx(
        {
            "examples": len(test),
            "model_rmse": error,
            "previous_day_rmse": rmse(found.previous, found.actual),
        }
    )


def test_the_wet_day_forecast_beats_the_overall_shares(spark, sample_dir):
    wet = load_pivoted_readings(sample_dir)[[PRECIPITATION]].dropna() >= 1
    examples = (
        lag_one_day(wet)
        .join(wet, how="inner", lsuffix="_before")
        .set_axis(["wet_before", "wet"], axis=1)
    )
    training = examples.query("date < '2024-10-01'")
    test = examples.query("date >= '2024-10-01'")
    baseline = test.wet_before.map(training.groupby("wet_before").wet.mean())

    found = index_by_day(models.forecast_wet_day(spark, sample_dir))

    assert list(found.index) == list(test.index)
    np.testing.assert_array_equal(found[["wet_before", "wet"]], test)
    assert found.probability.between(0, 1).all()
    assert rmse(found.probability, found.wet) < rmse(baseline, test.wet)


def test_apparent_temperature_is_estimated_for_every_day_not_trained_on(
    spark, data_dir
):
    features = [MEAN, "windspeed_10m_max", "shortwave_radiation_sum"]
    examples = (
        load_pivoted_readings(data_dir)
        .dropna(subset=features)
        .rename(columns={"apparent_temperature_mean": "actual"})
    )
    training = examples.query("date < '2024-12-01'").dropna(subset="actual")
    rest = examples.drop(training.index)

    found = index_by_day(models.estimate_apparent_temperature(spark, data_dir))

    assert list(found.index) == list(rest.index)
    np.testing.assert_allclose(
        found.estimated,
        predict_linear_baseline(training, rest, features),
        rtol=1e-6,
        atol=1e-6,
    )


def write_constant_readings(folder, days, last_value=4.0):
    facts = [
        make_fact_row(1, day, row[1], last_value if day == days[-1] else 4.0)
        for day in days
        for row in VARIABLE_ROWS
    ]
    return write_data_dir(folder, dim_variable=VARIABLE_ROWS, fact_weather_daily=facts)


def test_models_without_training_examples_fall_back(spark, tmp_path):
    data_dir = write_constant_readings(tmp_path, make_date_range(date(2024, 12, 5), 2))

    assert collect_sorted_rows(
        models.forecast_next_day_temperature(spark, data_dir), "predicted"
    ) == [(4.0,)]
    assert collect_sorted_rows(
        models.forecast_wet_day(spark, data_dir), "probability"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        models.estimate_apparent_temperature(spark, data_dir), "estimated"
    ) == [(4.0,), (4.0,)]


def test_a_forecast_cannot_see_its_own_day(spark, tmp_path):
    data_dir = write_constant_readings(
        tmp_path, make_date_range(date(2024, 9, 1), 31), last_value=-40.0
    )

    assert collect_sorted_rows(
        models.forecast_next_day_temperature(spark, data_dir), "actual", "predicted"
    ) == [(-40.0, 4.0)]
    assert collect_sorted_rows(
        models.forecast_wet_day(spark, data_dir), "wet", "probability"
    ) == [(False, 1.0)]


def test_every_location_is_nearest_to_its_own_zone(spark, sample_dir, tmp_path):
    year = (
        load_pivoted_readings(sample_dir)
        .query("'2024-01-01' <= date <= '2024-12-31'")
        .groupby("location_id")
    )
    expected = pd.concat(
        [year[MEAN].mean(), year[MEAN].std(ddof=0), year[PRECIPITATION].mean()], axis=1
    )
    expected = expected[(year[[MEAN, PRECIPITATION]].count() >= 300).all(axis=1)]

    found = models.climate_zones(
        spark, sample_dir, output_dir=str(tmp_path / "zones")
    ).toPandas()

    found = found.set_index("location_id").sort_index()
    np.testing.assert_allclose(found[list(zones.FEATURES)], expected)
    points = expected / expected.std(ddof=0).to_numpy()
    centres = points.groupby(found.zone).mean().to_numpy()
    nearest = (
        np.linalg.norm(points.to_numpy()[:, None] - centres, axis=2).argmin(axis=1) + 1
    )
    assert list(found.zone) == list(nearest)
    assert list(found.zone.unique()) == [1, 2, 3, 4, 5]
    assert pd.read_parquet(
        get_single_run_dir(tmp_path / "zones")
    ).locations.sum() == len(found)


@pytest.mark.parametrize(
    ("temperatures", "zone_count"),
    [
        ([7.0] * 4, 1),
        ([1.0, 2.0, 1.0, 3.0], 3),
        ([0.0] * 400 + [1e-3, 2e-3, 3e-3, 1e3], 5),
    ],
)
def test_zones_are_as_many_as_the_distinct_points_allow(
    spark, temperatures, zone_count
):
    schema = "location_id BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in zones.FEATURES
    )
    features = make_df(
        spark,
        [(number, value, 0.1, 0.1) for number, value in enumerate(temperatures)],
        schema,
    )

    found = zones.assign_zones(features, 5).select("zone").distinct()

    assert collect_sorted_rows(found) == [(zone,) for zone in range(1, zone_count + 1)]


def test_zones_that_have_not_settled_are_refused(spark, monkeypatch):
    monkeypatch.setattr(zones, "_MAX_ITERATIONS", 1)
    schema = "location_id BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in zones.FEATURES
    )
    points = np.random.default_rng(0).random((600, 3)).tolist()

    with pytest.raises(RuntimeError, match="not settled"):
        zones.assign_zones(
            make_df(
                spark, [(number, *point) for number, point in enumerate(points)], schema
            ),
            12,
        )


def test_percentiles_are_within_one_percent_in_rank(spark, data_dir):
    rows = readings(data_dir)
    both = pd.concat(
        [rows.assign(period=rows.date.dt.strftime("%Y-%m")), rows.assign(period="all")]
    )
    groups = {
        key: group.to_numpy() for key, group in both.groupby(["code", "period"]).value
    }

    found = collect_sorted_rows(analyses.approx_value_percentiles(spark, data_dir))

    assert [row[:3] for row in found] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for code, period, count, *estimates in found:
        values = groups[code, period]
        assert estimates == sorted(estimates)
        for share, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates, strict=True):
            assert (values < estimate).sum() <= (share + 0.01) * count + 1
            assert (values <= estimate).sum() >= (share - 0.01) * count - 1


def test_distinct_keys_are_within_five_percent(spark, data_dir):
    log = pq.read_table(f"{data_dir}/measurement_log.parquet").drop_null().to_pandas()
    periods = dict(list(log.groupby(log.fetched_at.dt.strftime("%Y-%m-%d")))) | {
        "all": log
    }

    found = collect_sorted_rows(history.approx_distinct_keys(spark, data_dir))

    assert [row[:2] for row in found] == [
        (period, len(rows)) for period, rows in periods.items()
    ]
    for period, _, *estimates in found:
        keys = (["city", "country"], ["city", "country", "date", "variable_code"])
        assert estimates == pytest.approx(
            [len(periods[period].drop_duplicates(key)) for key in keys], rel=0.05, abs=2
        )
