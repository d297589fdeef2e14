"""DuckDB SQL that fully recomputes the incrementally maintained tables from all messages."""

from skyledger.plans.fleet_sql import AIRCRAFT_PROFILE_SELECT
from skyledger.plans.routes_sql import ROUTE_SUMMARY_SELECT
from skyledger.plans.treatments_sql import FINITE_COLUMNS, TRIMMED_COLUMNS

_LATEST_MESSAGES = """
SELECT DISTINCT ON (flight_id) * EXCLUDE (sent_at) FROM flight_feed
WHERE flight_id IS NOT NULL ORDER BY sent_at DESC, message_id DESC"""

UPSERT_FLIGHTS = f"""
WITH messages AS ({_LATEST_MESSAGES}),
history AS (
    SELECT DISTINCT ON (flight_id) * EXCLUDE (row_no) FROM flights WHERE flight_id IS NOT NULL ORDER BY row_no DESC)
SELECT * REPLACE ({FINITE_COLUMNS})
FROM (SELECT *, 'kept' AS change_kind FROM history ANTI JOIN messages USING (flight_id)
      UNION ALL BY NAME SELECT *, 'updated' AS change_kind FROM messages SEMI JOIN history USING (flight_id)
      UNION ALL BY NAME SELECT *, 'inserted' AS change_kind FROM messages ANTI JOIN history USING (flight_id))"""


def _filtered_cte(source: str) -> str:
    return f"filtered AS (SELECT * REPLACE ({FINITE_COLUMNS}, {TRIMMED_COLUMNS}) FROM ({source}) WHERE passengers > 0)"


INCREMENTAL_AIRCRAFT_PROFILE = (
    f"WITH {_filtered_cte(UPSERT_FLIGHTS)} {AIRCRAFT_PROFILE_SELECT}"
)

STREAM_ROUTE_SUMMARY = f"WITH {_filtered_cte(_LATEST_MESSAGES)} {ROUTE_SUMMARY_SELECT}"
