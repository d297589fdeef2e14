"""DuckDB SQL queries for the data quality reports."""

from skyledger.plans.quality import CHARTED_MEASURES
from skyledger.plans.treatments_sql import LOADED_CTE, MONTH_ORDER, cells
from skyledger.schema import LONG_TAILED_MEASURES, MEASURES, RECORD_TYPES

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS missing_count
        FROM loaded"""
    for position, (name, data_type) in enumerate(RECORD_TYPES.items(), 1)
)

DATA_QUALITY_REPORT = f"""
WITH {LOADED_CTE}
SELECT *, 100 * missing_count / nullif(row_count, 0) AS missing_pct, sum(missing_count) OVER () = 0 AS table_complete
FROM ({_COLUMN_COUNTS})"""

FIRST_ROWS_PREVIEW = f"WITH {LOADED_CTE} SELECT * FROM loaded ORDER BY row_no LIMIT 20"

_FENCED = f"""{LOADED_CTE}, {cells("loaded", MEASURES)},
boxes AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unnest({list(MEASURES)}) listed(measure) LEFT JOIN cells USING (measure) GROUP BY measure),
fenced AS (SELECT * FROM boxes LEFT JOIN cells USING (measure))"""

DESCRIBE_MEASURES = f"""
WITH {_FENCED}
SELECT measure, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       q1, median_value, q3, max(x) AS max_value
FROM fenced GROUP BY ALL"""

OUTLIER_REPORT = f"""
WITH {_FENCED}
SELECT measure, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
       count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
       100 * outlier_count / nullif(count(row_no), 0) AS outlier_pct
FROM fenced GROUP BY measure, q1, q3, lower_fence, upper_fence"""

FENCES = f"WITH {_FENCED} SELECT measure, lower_fence, upper_fence FROM boxes WHERE measure IN {LONG_TAILED_MEASURES}"

PASSED_FENCE = """measure, flight_id, x AS measure_value, CASE WHEN x < lower_fence THEN 'low' ELSE 'high' END AS side,
    CASE WHEN x < lower_fence THEN lower_fence ELSE upper_fence END AS fence"""

OUTLIER_FLIGHTS = f"""
WITH {_FENCED}
SELECT row_no, {PASSED_FENCE} FROM fenced
WHERE measure IN {LONG_TAILED_MEASURES} AND x NOT BETWEEN lower_fence AND upper_fence"""

ZSCORE_BOXPLOTS = f"""
WITH {_FENCED},
marks AS (
    SELECT measure, count(x) AS n_values, avg(x) AS centre, stddev_pop(x) AS spread, min(x) = max(x) AS is_constant,
           min(x) AS z_min, least(q1, min(x) FILTER (x >= lower_fence)) AS z_whisker_low,
           q1 AS z_q1, median_value AS z_median, q3 AS z_q3,
           greatest(q3, max(x) FILTER (x <= upper_fence)) AS z_whisker_high, max(x) AS z_max,
           count(*) FILTER (x < lower_fence) AS n_low, count(*) FILTER (x > upper_fence) AS n_high
    FROM fenced WHERE measure IN {LONG_TAILED_MEASURES} AND x IS NOT NULL GROUP BY measure, q1, median_value, q3)
SELECT measure, n_values, CASE WHEN is_constant THEN 0 ELSE (COLUMNS('^z_') - centre) / spread END, n_low, n_high
FROM marks"""

MEASURE_HISTOGRAMS = f"""
WITH {LOADED_CTE}, {cells("loaded", CHARTED_MEASURES)},
ranges AS (
    SELECT measure, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi
    FROM cells WHERE x IS NOT NULL GROUP BY measure),
bins AS (SELECT *, unnest(range(25))::INT AS bin_no FROM ranges),
binned AS (
    SELECT measure, x, least(floor((x - lo) / (hi - lo) * 25), 24) AS bin_no FROM cells JOIN ranges USING (measure))
SELECT measure, bins.bin_no, lo + bins.bin_no * (hi - lo) / 25 AS bin_low,
       lo + (bins.bin_no + 1) * (hi - lo) / 25 AS bin_high, count(x) AS n_values
FROM bins LEFT JOIN binned USING (measure, bin_no) GROUP BY ALL"""

CALENDAR_CHECK = f"""
WITH {LOADED_CTE}
SELECT month(flight_date)::INT AS date_month, {MONTH_ORDER} AS named_month, count(*) AS num_rows,
       min(flight_date) AS first_date, max(flight_date) AS last_date, date_month = named_month AS agrees
FROM loaded GROUP BY date_month, named_month"""
