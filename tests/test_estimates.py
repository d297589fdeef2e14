"""Test that approximate quantiles, kernel density estimates and samples stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
from pytest import approx

from skyledger.plans import quality, report_tables, routes
from skyledger.plans.labelling_sql import LABEL_FLIGHTS
from skyledger.schema import MEASURES
from tests.support import brute_force as brute
from tests.support import invented
from tests.support.compare import assert_same_rows


def load_finite_values(data_dir: str, measure: str) -> np.ndarray:
    sorted_pdf = brute.query_to_pandas(
        f"SELECT {measure}::DOUBLE AS x FROM flights WHERE isfinite(x) ORDER BY x",
        data_dir,
    )
    return sorted_pdf.x.to_numpy()


def assert_near_quartiles(
    estimates, sorted_values: np.ndarray, rank_error: float
) -> None:
    for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75), strict=True):
        ranks = (
            math.floor((quantile - rank_error) * len(sorted_values)),
            math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
        )
        low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]
        assert low <= estimate <= high


def test_approximate_iqr_fences(spark, data_dir):
    rows = quality.approx_quartile_fences(spark, data_dir).collect()

    assert [row.measure for row in rows] == list(MEASURES)
    for row in rows:
        values = load_finite_values(data_dir, row.measure)
        margin = 1.5 * (row.q3 - row.q1)
        assert_near_quartiles((row.q1, row.median_value, row.q3), values, 0.001)
        assert (row.n_values, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - margin,
            row.q3 + margin,
        )
        assert row.outlier_count == np.sum(
            (values < row.lower_fence) | (values > row.upper_fence)
        )


def test_approximate_route_quartiles(spark, data_dir):
    flights = brute.load_filtered_flights(data_dir).dropna(subset="delay_minutes")
    by_route = flights.groupby(["departure_city", "arrival_city"])
    delays = {
        route: np.sort(rows.delay_minutes) for route, rows in by_route if len(rows) >= 3
    }

    rows = routes.approx_route_delay_quartiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(delays)
    for row in rows:
        values = delays[row[:2]]
        assert (row.n_values, row.min_delay, row.max_delay) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_near_quartiles((row.q1, row.median_delay, row.q3), values, 0.01)


def test_densities_match_exact_gaussian_kde(spark, data_dir):
    curves = quality.measure_densities(spark, data_dir).orderBy("point_no").toPandas()

    assert set(curves.measure) == set(quality.CHARTED_MEASURES)
    for measure, curve in curves.groupby("measure"):
        values = load_finite_values(data_dir, measure)
        grid = np.linspace(values[0], values[-1], 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert curve.x.to_numpy() == approx(grid)
        assert curve.bandwidth.to_numpy() == approx(bandwidth)
        assert curve.density.to_numpy() == approx(exact, abs=0.001 * exact.max())


def test_scatter_sample_is_uniform_within_each_label(spark, data_dir):
    flights = (
        brute.load_filtered_flights(data_dir)
        .merge(brute.query_to_pandas(LABEL_FLIGHTS, data_dir))
        .dropna(subset="revenue_usd")
    )

    sample = report_tables.scatter_sample(spark, data_dir).orderBy("row_no").toPandas()

    for label, rows in flights.groupby("status_label"):
        sampled = sample[sample.status_label == label]
        assert sampled.draw_no.tolist() == list(range(1, min(len(rows), 500) + 1))
        assert set(sampled.label_rows) == {len(rows)}
        assert len(
            sampled.merge(rows, on=["row_no", "passengers", "revenue_usd"])
        ) == len(sampled)
        for name in ("row_no", "passengers", "revenue_usd"):
            assert (
                max(
                    abs((sampled[name] <= x).mean() - (rows[name] <= x).mean())
                    for x in sampled[name]
                )
                <= 0.12
            )


def test_scatter_sample_is_independent_of_file_layout(spark, awkward_dir, tmp_path):
    reordered_dir = invented.write_tables(
        tmp_path, flights=invented.make_edge_case_tables()["flights"][::-1]
    )
    first, second = (
        report_tables.scatter_sample(spark, path, points=25)
        for path in (awkward_dir, reordered_dir)
    )
    assert_same_rows(first.collect(), second.collect())
