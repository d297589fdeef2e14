"""DuckDB SQL queries for the batch report tables."""

from skyledger.plans.labelling_sql import DELAY_LABEL, STATUS_LABEL
from skyledger.plans.report_tables import SUMMARY_MEASURES
from skyledger.plans.treatments_sql import FILTERED_CTE, cells

INTERNATIONAL_FREQUENCIES = f"""
WITH {FILTERED_CTE},
subset AS (SELECT * FROM filtered WHERE route_type = 'International'),
levels AS (
    SELECT 'route_type' AS variable, route_type AS level_label, route_type AS raw FROM subset
    UNION ALL SELECT 'on_time_status', {STATUS_LABEL}, coalesce(on_time_status, '') FROM subset)
SELECT variable, level_label, count(*) AS frequency,
       (sum(count(*)) OVER (PARTITION BY variable ORDER BY min(raw)))::BIGINT AS cumulative_frequency
FROM levels GROUP BY variable, level_label"""

NUMERIC_SUMMARY = f"""
WITH {FILTERED_CTE}, {cells("filtered", SUMMARY_MEASURES)}
SELECT measure, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       max(x) AS max_value
FROM unnest({list(SUMMARY_MEASURES)}) listed(measure) LEFT JOIN cells USING (measure) GROUP BY ALL"""

PUNCTUALITY_REPORT = f"""
WITH {FILTERED_CTE}
SELECT route_type, {STATUS_LABEL} AS status_label, sum(revenue_usd) AS total_revenue, avg(delay_minutes) AS avg_delay,
       sum(passengers)::BIGINT AS total_passengers
FROM filtered WHERE route_type IS NOT NULL GROUP BY ALL"""

ROUTE_TYPE_DELAY_STATS = f"""
WITH {FILTERED_CTE}
SELECT route_type, {DELAY_LABEL} AS delay_label, count(*) AS num_rows, avg(revenue_usd) AS mean_revenue,
       avg(delay_minutes) AS mean_delay, avg(customer_rating) AS mean_rating, count(revenue_usd) AS n_revenue,
       min(revenue_usd) AS min_revenue, max(revenue_usd) AS max_revenue
FROM filtered WHERE route_type IS NOT NULL GROUP BY ALL"""

REVENUE_BY_ROUTE_TYPE = f"""
WITH {FILTERED_CTE}
SELECT route_type, sum(revenue_usd) AS total_revenue FROM filtered WHERE route_type IS NOT NULL GROUP BY ALL"""

REVENUE_HISTOGRAM_NORMAL = f"""
WITH {FILTERED_CTE},
binned AS (
    SELECT floor((revenue_usd + 25000) / 50000) * 50000 AS bin_mid, count(*) OVER () AS total,
           avg(revenue_usd) OVER () AS fit_mean, stddev_samp(revenue_usd) OVER () AS fit_std
    FROM filtered WHERE revenue_usd IS NOT NULL)
SELECT bin_mid, count(*) AS n_values, 100 * count(*) / total AS share_pct, fit_mean, fit_std,
       CASE WHEN fit_std > 0
            THEN 100 * 50000 * exp(-pow((bin_mid - fit_mean) / fit_std, 2) / 2) / (fit_std * sqrt(2 * pi())) END
           AS normal_pct
FROM binned GROUP BY bin_mid, total, fit_mean, fit_std"""
