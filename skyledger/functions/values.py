"""Row-level conversions and derived columns. Invalid values produce null instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted, text

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def finite_sql(value: str) -> str:
    """Return SQL that casts the numeric expression ``value`` to double, replacing NaN and infinities with null."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(finite_sql(quoted(column)))


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return F.expr(f"nullif(trim({quoted(column)}), '')")


def strict_cast_sql(value: str, data_type: str) -> str:
    """Return SQL that casts the string expression ``value`` using the rules of :func:`strict_cast`."""
    if data_type == "string":
        return f"nullif({value}, '')"
    if data_type == "date":
        return (
            f"IF({value} RLIKE {text(DATE_PATTERN)}, try_cast({value} AS DATE), NULL)"
        )
    if data_type in ("int", "bigint"):
        return f"IF(trim({value}) RLIKE {text(INTEGER_PATTERN)}, try_cast({value} AS {data_type}), NULL)"
    if data_type == "double":
        parsed = f"IF(trim({value}) RLIKE {text(DECIMAL_PATTERN)}, try_cast({value} AS DOUBLE), NULL)"
        return f"nullif(nullif({parsed}, double('inf')), double('-inf'))"
    raise ValueError(
        f"Text cannot be read as {data_type}; use string, date, int, bigint or double."
    )


def strict_cast(column: str, data_type: str) -> Column:
    """Cast a string column with much stricter format validation than Spark's built-in cast.

    Dates must be valid and formatted exactly as yyyy-MM-dd. Numbers must fit their type and may have surrounding
    spaces, a sign and, for doubles, a decimal point and an exponent. Empty strings become null for every type.
    """
    return F.expr(strict_cast_sql(quoted(column), data_type))


def month_number(column: str) -> Column:
    """Map a full English month name to 1-12, ignoring ASCII case. Other values become null."""

    def build_position_sql(value: str, names: Iterable[str]) -> str:
        return (
            f"nullif(array_position(array({', '.join(map(text, names))}), {value}), 0)"
        )

    # Try an exact match first so that only the few values that miss incur the cost of case folding.
    lower = f"translate({quoted(column)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    exact = build_position_sql(quoted(column), MONTH_NAMES)
    caseless = build_position_sql(lower, map(str.lower, MONTH_NAMES))
    return F.expr(f"int(coalesce({exact}, {caseless}))")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({quoted(column)})"
    micros_per_day = number(86_400_000_000)
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
    )


def flag_equals(column: str, value: str) -> Column:
    """Return 1 if the column equals ``value``, otherwise 0 (including for null)."""
    return F.expr(f"int({quoted(column)} <=> {text(value)})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.expr(
        f"IF({quoted(denominator)} > 0, {quoted(numerator)} / {quoted(denominator)}, NULL)"
    )


def shifted_log(column: str) -> Column:
    """Return ln(x + 1), or null if x + 1 is not positive."""
    return F.expr(f"ln({quoted(column)} + 1D)")


def sum_of_roots(columns: Sequence[str]) -> Column:
    """Sum the square roots of the columns, treating negative and null values as 0."""
    return F.expr(
        " + ".join(f"sqrt(greatest({quoted(column)}, 0D))" for column in columns)
    )


def concat_strict(columns: Sequence[str], separator: str) -> Column:
    """Concatenate the columns with a separator, returning null if any value is null."""
    return F.expr(f" || {text(separator)} || ".join(map(quoted, columns)))


def concat_non_null(columns: Sequence[str], separator: str) -> Column:
    """Concatenate the non-null values with a separator, returning null if the result is empty."""
    return F.expr(
        f"nullif(concat_ws({text(separator)}, {', '.join(map(quoted, columns))}), '')"
    )


def linear_combination(
    intercept: float, columns: Sequence[str], coefficients: Sequence[float]
) -> Column:
    """Return the intercept plus the sum of each column times its coefficient."""
    terms = [
        f"{number(float(coef))} * {quoted(column)}"
        for column, coef in zip(columns, coefficients)
    ]
    return F.expr(" + ".join([number(float(intercept)), *terms]))
