"""DuckDB SQL reference implementation of the per-file CSV KPIs."""

from skyledger.plans.ingest_sql import SPLIT_LINES, TYPED_FIELDS


def _impute_sql(name: str) -> str:
    return f"coalesce({name}, quantile_cont({name}::DOUBLE, 0.5) OVER file) AS {name}"


def _clip_sql(name: str) -> str:
    q1, q3 = (f"quantile_cont({name}, {p}) OVER file" for p in (0.25, 0.75))
    return f"least(greatest({name}, {q1} - 1.5 * ({q3} - {q1})), {q3} + 1.5 * ({q3} - {q1})) AS {name}"


ANALYSIS_FROM_CSV = f"""
WITH {SPLIT_LINES},
records AS (SELECT file_id, {TYPED_FIELDS} FROM split_lines WHERE line_no <> 1 AND len(fields) = 21),
filled AS (
    SELECT file_id, {", ".join(map(_impute_sql, ["revenue_usd", "passengers", "customer_rating", "delay_minutes"]))}
    FROM records WINDOW file AS (PARTITION BY file_id)),
clipped AS (
    SELECT * REPLACE ({_clip_sql("revenue_usd")}, {_clip_sql("delay_minutes")})
    FROM filled WINDOW file AS (PARTITION BY file_id)),
files AS (SELECT file_id, count(*) FILTER (line_no <> 1) AS body_lines FROM flight_csv GROUP BY file_id)
SELECT files.file_id, count(clipped.file_id) AS total_flights, body_lines - total_flights AS skipped_lines,
       sum(revenue_usd) AS total_revenue, sum(passengers) AS total_passengers,
       avg(customer_rating) AS avg_rating, avg(delay_minutes) AS avg_delay
FROM files LEFT JOIN clipped ON files.file_id = clipped.file_id GROUP BY files.file_id, body_lines"""
