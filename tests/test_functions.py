"""Test column expressions on edge cases and tail probabilities against published values."""

from __future__ import annotations

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from skyledger.functions import distributions
from skyledger.functions.csv_fields import split_fields, unescape_sql
from skyledger.functions.display import format_thousands, format_dollars
from skyledger.functions.literals import number, text
from skyledger.functions.values import month_number, strict_cast
from skyledger.operators.sampling import proportional_quotas
from skyledger.plans.labelling import DELAY_BAND
from tests.support import brute_force as brute


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x`` and maps each input value to its result."""

    def evaluate(expression, values, data_type="string"):
        return dict(
            spark.createDataFrame([(x,) for x in values], f"x {data_type}")
            .select("x", expression)
            .collect()
        )

    return evaluate


@pytest.fixture
def split(spark):
    """Return a helper that parses CSV lines and maps each line to its unescaped fields."""

    def parse_lines(lines):
        df = spark.createDataFrame([(line,) for line in lines], "x string").withColumn(
            "fields", split_fields("x")
        )
        return dict(
            df.selectExpr(
                "x", f"transform(fields, field -> {unescape_sql('field')})"
            ).collect()
        )

    return parse_lines


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7},
            ["2147483648", "7.0", "1e3", "٣", "7\n", "", "\t7"],
        ),
        (
            "double",
            {"1.25E+04": 12500.0, ".5": 0.5, " 7. ": 7.0},
            ["NaN", "inf", "1e999", "1,000", "1d", "0x1p3", "."],
        ),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2025-02-29", "0000-01-01"]),
        (
            "date",
            {"2025-03-04": date(2025, 3, 4)},
            ["2025-3-04", "2025-03-04 ", "2025-03-04T00"],
        ),
    ],
)
def test_strict_cast_converts_only_valid_values(evaluate, data_type, accepted, refused):
    assert evaluate(strict_cast("x", data_type), [*accepted, *refused]) == {
        **accepted,
        **dict.fromkeys(refused),
    }


def test_month_number_parses_full_month_names(evaluate):
    expected = {
        "March": 3,
        "mARCH": 3,
        "December": 12,
        "Mar": None,
        "March ": None,
        "APRİL": None,
        None: None,
    }
    assert evaluate(month_number("x"), expected) == expected


def test_delay_band_lower_bounds_are_inclusive(evaluate):
    expected = {
        -5.0: "Sub 30 min",
        29.999: "Sub 30 min",
        30.0: "30-119 min",
        120.0: "120+ min",
        None: None,
    }
    assert evaluate(DELAY_BAND("x"), expected, "double") == expected


def test_number_formatting(evaluate):
    dollars = {1234.5: "$1,235", -80.2: "-$80", -0.4: "$0", None: None}
    minutes = {1234.25: "1,234.3", -0.04: "0.0", None: None}
    assert evaluate(format_dollars(F.col("x")), dollars, "double") == dollars
    assert evaluate(format_thousands(F.col("x"), 1), minutes, "double") == minutes


def test_csv_quoting_is_strict_on_lines_of_any_length(split):
    # The lines with malformed quoting are synthetic test data.
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c,"""d"""': ["a,b", "", "c", '"d"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        ",".join(['"x"'] * 50_000): ["x"] * 50_000,
        **dict.fromkeys(['"a', 'a"b', '"a"b', '"a" ,b', ' "a"', '"""']),
    }
    assert split(expected) == expected


def test_csv_parsing_matches_reference_for_all_short_lines(split):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    assert split(lines) == {line: brute.parse_csv_line(line) for line in lines}


def test_sql_literals_round_trip(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "line\nbreak",
        "%_",
        "\\u0041",
        "\U0001f332",
    ]
    numbers = [
        0.1,
        -5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        -(2**63),
        None,
    ]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text, strings), *map(number, numbers))
            .first()
        )
        == strings + numbers
    )


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 3.841458821), (2, 5.991464547), (9, 16.91897760), (100, 124.3421134)],
)
def test_chi_square_critical_values(df, critical):
    assert distributions.chi_square_tail(critical, df) == approx(0.05, rel=1e-8)


def test_chi_square_log_tail_preserves_order_without_underflow():
    log_tails = [
        distributions.chi_square_log_tail(statistic, df)
        for statistic, df in [(9000, 1), (9000, 8), (8000, 1)]
    ]
    assert -math.inf < log_tails[0] < log_tails[1] < log_tails[2] < -3000


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 12.70620474), (10, 2.228138852), (120, 1.979930405), (10**11, 1.959963985)],
)
def test_t_critical_values(df, critical):
    assert distributions.t_critical_value(df) == approx(critical, rel=1e-8)


@given(st.floats(0, 8), st.integers(1, 20_000))
def test_t_tail_matches_numerical_integration(statistic, df):
    assert distributions.t_two_sided_tail(statistic, df) == approx(
        brute.compute_t_p_value(statistic, df), abs=1e-9
    )


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [((5, 20), 2.710889837), ((4, 10), 3.478049691), ((5, 10**10), 2.214099539)],
)
def test_f_critical_values(degrees, critical):
    assert distributions.f_tail(critical, *degrees) == approx(0.05, rel=1e-7)


def test_omnibus_statistic_of_normal_samples_is_chi_square():
    samples = brute.standardise(np.random.default_rng(0).normal(size=(300, 8000)))
    sample_moments = zip((samples**3).mean(axis=0), (samples**4).mean(axis=0))
    statistics = [
        distributions.normality_omnibus(300, *moments) for moments in sample_moments
    ]
    assert np.mean(statistics) == approx(2, abs=0.08)
    assert math.isnan(distributions.normality_omnibus(7, 0.1, 3.0))


def test_omnibus_statistic_of_a_published_sample():
    # The weights of eleven men, from Shapiro and Wilk (1965).
    z_scores = brute.standardise(
        np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    )
    assert distributions.normality_omnibus(
        11, (z_scores**3).mean(), (z_scores**4).mean()
    ) == approx(13.034263121)


@given(st.lists(st.integers(0, 10**13), min_size=1, max_size=5), st.integers(10, 40))
def test_quotas_are_exact_and_proportional(sizes, percent):
    quotas = proportional_quotas(dict(enumerate(sizes)), percent / 100)
    sample_size = -(-sum(sizes) * percent // 100)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[level] * sum(sizes) - size * sample_size) < max(sum(sizes), 1)
        for level, size in enumerate(sizes)
    )
