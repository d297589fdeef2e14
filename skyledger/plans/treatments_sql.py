"""Shared DuckDB common table expressions (CTEs) for the loaded, cleaned and filtered flights."""

from string import ascii_lowercase, ascii_uppercase

from skyledger.schema import (
    CATEGORICAL_COLUMNS,
    LONG_TAILED_MEASURES,
    MEASURES,
    RECORD_TYPES,
)


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict yyyy-MM-dd date, yielding null if it is invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


_DOUBLES = tuple(
    name for name, data_type in RECORD_TYPES.items() if data_type == "double"
)
TEXT_COLUMNS = tuple(name for name in RECORD_TYPES if name not in MEASURES)

FINITE_COLUMNS = expand_template("CASE WHEN isfinite(@) THEN @ END AS @", _DOUBLES)
TRIMMED_COLUMNS = expand_template("nullif(trim(@, ' '), '') AS @", TEXT_COLUMNS)
IS_DELAYED = "coalesce(on_time_status = 'Delayed', false)::INT"
MONTH_ORDER = f"""list_position(
    ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november',
     'december'], translate(month_name, '{ascii_uppercase}', '{ascii_lowercase}'))"""

LOADED_CTE = f"loaded AS (SELECT * REPLACE ({FINITE_COLUMNS}, {parse_date_sql('flight_date')} AS flight_date) FROM flights)"

_IMPUTED_COLUMNS = expand_template(
    "coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM loaded)) AS @", MEASURES
)
_CLIPPED_COLUMNS = expand_template(
    """(SELECT least(greatest(@, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))
        FROM (SELECT quantile_cont(f.@, 0.25) AS q1, quantile_cont(f.@, 0.75) AS q3 FROM filled f)) AS @""",
    LONG_TAILED_MEASURES,
)

CLEANED_CTE = f"""{LOADED_CTE},
filled AS (SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM loaded),
cleaned AS (
    SELECT * REPLACE ({_CLIPPED_COLUMNS}), {IS_DELAYED} AS is_delayed, departure_city || ' -> ' || arrival_city AS route
    FROM filled)"""

_ENCODED_COLUMNS = expand_template(
    "(dense_rank() OVER (ORDER BY coalesce(@, 'nan')) - 1)::INT AS @_enc",
    CATEGORICAL_COLUMNS,
)

ENCODED_CTE = f"{CLEANED_CTE}, coded AS (SELECT *, {_ENCODED_COLUMNS} FROM cleaned)"

FILTERED_CTE = f"""
tidy AS (SELECT * REPLACE ({FINITE_COLUMNS}, {TRIMMED_COLUMNS}) FROM flights WHERE passengers > 0),
filtered AS (
    SELECT * REPLACE ({parse_date_sql("flight_date")} AS flight_date),
           coalesce(departure_city || ' -> ' || arrival_city, departure_city, arrival_city) AS route,
           CASE WHEN delay_minutes + 1 > 0 THEN ln(delay_minutes + 1) END AS delay_log,
           CASE WHEN seat_capacity > 0 THEN passengers / seat_capacity END AS load_ratio,
           {expand_template("sqrt(CASE WHEN @ > 0 THEN @ ELSE 0 END)", LONG_TAILED_MEASURES, " + ")} AS composite_ops_index,
           {IS_DELAYED} AS is_delayed
    FROM tidy)"""


def cells(table: str, measures: tuple[str, ...]) -> str:
    """Build a CTE that unpivots ``measures`` into ``measure`` (name) and ``x`` (value), keeping all source columns."""
    union_sql = expand_template(
        f"SELECT *, '@' AS measure, @::DOUBLE AS x FROM {table}",
        measures,
        " UNION ALL ",
    )
    return f"cells AS ({union_sql})"
