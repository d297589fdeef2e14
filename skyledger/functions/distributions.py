"""Scalar tail probabilities for model test statistics, and a row-level SQL expression for the normal quantile."""

from __future__ import annotations

import math
from functools import reduce

from skyledger.functions.literals import number
from statistics import NormalDist

SIGNIFICANCE_LEVEL = 0.05
NORMAL_CRITICAL_VALUE = NormalDist().inv_cdf(1 - SIGNIFICANCE_LEVEL / 2)

# Reports show smaller p-values as 0.
MIN_REPORTED_P_VALUE = 1e-4

_LARGE_SAMPLE_DF = 1e6
_MAX_FRACTION_TERMS = 10_000

# Numerators and denominators of Acklam's rational approximations to the normal quantile, highest power first.
_QUANTILE_CENTRE = (
    (
        -39.69683028665376,
        220.9460984245205,
        -275.9285104469687,
        138.357751867269,
        -30.66479806614716,
        2.50662827745924,
    ),
    (
        -54.47609879822406,
        161.5858368580409,
        -155.6989798598866,
        66.80131188771972,
        -13.28068155288572,
        1.0,
    ),
)
_QUANTILE_TAIL = (
    (
        -0.00778489400243,
        -0.32239645804114,
        -2.40075827716184,
        -2.54973253934373,
        4.37466414146497,
        2.93816398269878,
    ),
    (0.00778469570904, 0.32246712907004, 2.445134137143, 3.75440866190742, 1.0),
)
_QUANTILE_TAIL_THRESHOLD = 0.02425


def to_reported_p_value(p_value: float) -> float:
    """Return the p-value, or 0 if it is below ``MIN_REPORTED_P_VALUE``."""
    return 0.0 if p_value < MIN_REPORTED_P_VALUE else p_value


def chi_square_log_tail(statistic: float, dof: int) -> float:
    """Return ln P(X > statistic). The log scale preserves the order of p-values that would underflow a double."""
    if math.isnan(statistic) or statistic == math.inf:
        return -statistic
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 0.0
    powers = [dof / 2 - step for step in range(1, dof // 2 + 1)]
    log_terms = [
        power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        for power in powers
    ]
    if dof % 2:
        log_terms.append(_log_erfc(math.sqrt(half_statistic)))
    max_term = max(log_terms)
    return min(
        0.0, max_term + math.log(sum(math.exp(term - max_term) for term in log_terms))
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X > statistic) for a chi-square variable, or NaN if ``dof`` is not positive."""
    return math.exp(chi_square_log_tail(statistic, dof)) if dof > 0 else math.nan


def f_tail(statistic: float, model_dof: int, error_dof: int) -> float:
    """Return P(F > statistic), or NaN if the test is undefined."""
    if math.isnan(statistic) or model_dof <= 0 or error_dof <= 0:
        return math.nan
    ratio = model_dof * statistic / error_dof
    if ratio <= 0:
        return 1.0
    if ratio == math.inf:
        return 0.0
    if error_dof > _LARGE_SAMPLE_DF:
        # Log-gamma differences lose precision here, while Bartlett's approximation has only O(1 / dof^2) error.
        return chi_square_tail(
            (error_dof + model_dof / 2 - 1) * math.log1p(ratio), model_dof
        )
    a = error_dof / 2
    b = model_dof / 2
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(a, b, x, one_minus_x)
    return 1 - _incomplete_beta(b, a, one_minus_x, x)


def t_two_sided_tail(statistic: float, dof: int) -> float:
    """Return P(|T| > |statistic|) for Student's t."""
    return f_tail(statistic * statistic, 1, dof)


def t_critical_value(dof: int, alpha: float = SIGNIFICANCE_LEVEL) -> float:
    """Return the two-sided critical value of Student's t at significance level ``alpha``."""
    if dof <= 0:
        return math.nan
    low, high = 0.0, 1 / alpha
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_two_sided_tail(middle, dof) > alpha else (low, middle)
        )
    return high


def normal_quantile_sql(p: str) -> str:
    """Return SQL for the standard normal quantile, accurate to nine digits. Requires 0 < p < 1."""

    def build_rational_sql(polynomials: tuple[tuple[float, ...], ...], x: str) -> str:
        exprs = (
            reduce(lambda acc, coef: f"({acc} * {x} + {coef})", map(number, coefs))
            for coefs in polynomials
        )
        return " / ".join(exprs)

    centre = build_rational_sql(_QUANTILE_CENTRE, f"pow({p} - 0.5D, 2)")
    tail = build_rational_sql(_QUANTILE_TAIL, f"sqrt(-2 * ln(least({p}, 1 - {p})))")
    return f"IF(least({p}, 1 - {p}) < {_QUANTILE_TAIL_THRESHOLD}D, sign(0.5D - {p}) * {tail}, ({p} - 0.5D) * {centre})"


def normality_omnibus(n: int, skewness: float, kurtosis: float) -> float:
    """Return the K-squared statistic of D'Agostino and Pearson (1973), or NaN for fewer than 8 observations.

    ``kurtosis`` is Pearson kurtosis (3 for a normal distribution), not excess kurtosis.
    """
    if n < 8:
        return math.nan
    return _skewness_z(n, skewness) ** 2 + _kurtosis_z(n, kurtosis) ** 2


def _skewness_z(n: int, skewness: float) -> float:
    standardised = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    # W^2 - 1 from the published formula, rearranged to avoid catastrophic cancellation for large n.
    w2_minus_one = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    return math.asinh(standardised * math.sqrt(w2_minus_one / 2)) / math.sqrt(
        math.log1p(w2_minus_one) / 2
    )


def _kurtosis_z(n: int, kurtosis: float) -> float:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    denominator = 1 + standardised * math.sqrt(2 / (shape - 4))
    if denominator == 0:
        return math.nan
    cube_root = math.copysign(
        ((1 - 2 / shape) / abs(denominator)) ** (1 / 3), denominator
    )
    return (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))


def _log_erfc(x: float) -> float:
    if x < 25:
        return math.log(math.erfc(x))
    inverse = 1 / (2 * x * x)
    return (
        -x * x
        - math.log(x * math.sqrt(math.pi))
        + math.log1p(inverse * (3 * inverse - 1))
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function I_x(a, b) by its continued fraction (DLMF 8.17.22)."""
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for i in range(1, _MAX_FRACTION_TERMS):
        m = i // 2
        factor = -(a + m) * (a + b + m) if i % 2 else m * (b - m)
        term = factor * x / ((a + i - 1) * (a + i))
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= lentz_c * lentz_d
        if i % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
