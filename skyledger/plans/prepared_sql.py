"""DuckDB SQL queries for the prepared tables and preprocessing parameters."""

from skyledger.plans.treatments_sql import (
    CLEANED_CTE,
    ENCODED_CTE,
    FILTERED_CTE,
    FINITE_COLUMNS,
    LOADED_CTE,
    cells,
    expand_template,
)
from skyledger.schema import CATEGORICAL_COLUMNS, LONG_TAILED_MEASURES, MEASURES

_Z_SCORES = expand_template(
    """CASE WHEN min(@) OVER () = max(@) OVER () THEN 0
            ELSE (@ - avg(@) OVER ()) / stddev_pop(@) OVER () END AS @_scaled""",
    MEASURES,
)

PREPARE_IMPUTED = f"WITH {ENCODED_CTE} SELECT * EXCLUDE (is_delayed, route), {_Z_SCORES}, is_delayed, route FROM coded"

PREPARE_FILTERED = f"WITH {FILTERED_CTE} SELECT * FROM filtered"

PREPARATION_PARAMETERS = f"""
WITH {LOADED_CTE}, {cells("loaded", MEASURES)},
medians AS (SELECT measure, median(x) AS fill_value FROM cells GROUP BY ALL),
filled AS (SELECT measure, x, fill_value, coalesce(x, fill_value) AS y FROM cells JOIN medians USING (measure)),
fences AS (
    SELECT measure, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM filled WHERE measure IN {LONG_TAILED_MEASURES} GROUP BY measure),
clipped AS (SELECT *, least(greatest(y, lower_fence), upper_fence) AS z FROM filled LEFT JOIN fences USING (measure))
SELECT measure, fill_value, count(y) - count(x) AS filled_count, lower_fence, upper_fence,
       CASE WHEN lower_fence IS NOT NULL THEN count(*) FILTER (y <> z) END AS clipped_count,
       avg(z) AS mean_value, stddev_pop(z) AS std_value
FROM unnest({list(MEASURES)}) listed(measure) LEFT JOIN clipped USING (measure)
GROUP BY measure, fill_value, lower_fence, upper_fence"""

_CATEGORY_VALUES = expand_template(
    "SELECT '@' AS column_name, coalesce(@, 'nan') AS category_value FROM flights",
    CATEGORICAL_COLUMNS,
    " UNION ALL ",
)

CATEGORY_CODES = f"""
SELECT column_name, category_value, (rank() OVER (PARTITION BY column_name ORDER BY category_value) - 1)::INT AS code,
       count(*) AS num_rows
FROM ({_CATEGORY_VALUES}) GROUP BY column_name, category_value"""

_NEW_Z_SCORES = expand_template(
    """(SELECT CASE WHEN std_value = 0 THEN 0
                    ELSE (least(greatest(coalesce(@, fill_value), lower_fence), upper_fence) - mean_value) / std_value
               END
        FROM learned WHERE measure = '@') AS @_scaled""",
    MEASURES,
)
_NEW_CODES = expand_template(
    "(SELECT code FROM codes WHERE column_name = '@' AND category_value = coalesce(@, 'nan')) AS @_enc",
    CATEGORICAL_COLUMNS,
)

PREPARE_NEW_FLIGHTS = f"""
WITH learned AS MATERIALIZED ({PREPARATION_PARAMETERS}), codes AS MATERIALIZED ({CATEGORY_CODES})
SELECT message_id, {_NEW_Z_SCORES}, {_NEW_CODES} FROM (SELECT DISTINCT * REPLACE ({FINITE_COLUMNS}) FROM flight_feed)"""

_TABLE_BY_STAGE = {
    "raw": "loaded",
    "filled": "filled",
    "clipped": "cleaned",
    "filtered": "filtered",
}

PREPARATION_RECONCILIATION = f"WITH {CLEANED_CTE}, {FILTERED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS treatment, count(*) AS num_rows, sum(revenue_usd) AS total_revenue,
               sum(passengers)::DOUBLE AS total_passengers, avg(delay_minutes) AS avg_delay,
               avg(customer_rating) AS avg_rating
        FROM {table}"""
    for stage, table in _TABLE_BY_STAGE.items()
)
