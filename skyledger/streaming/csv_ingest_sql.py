"""DuckDB SQL for the CSV ingestion audit summary after all files have arrived."""

from skyledger.plans.ingest_sql import SPLIT_LINES
from skyledger.plans.treatments_sql import parse_date_sql

STREAM_CSV_INGEST = f"""
WITH {SPLIT_LINES},
judged AS (
    SELECT file_id,
           CASE WHEN line_no = 1 THEN 'header' WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN len(fields) = 21 THEN 'record' ELSE 'rejected' END AS kind,
           CASE WHEN kind = 'record' THEN {parse_date_sql("fields[2]")} END AS flight_date
    FROM split_lines)
SELECT file_id, count(*) FILTER (kind = 'record') AS loaded_rows, count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'rejected') AS rejected_lines, loaded_rows - count(flight_date) AS undated_rows,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM judged GROUP BY file_id"""
