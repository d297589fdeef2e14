"""DuckDB SQL equivalents of the aircraft profile and its joins."""

from skyledger.plans.treatments_sql import FILTERED_CTE

AIRCRAFT_PROFILE_SELECT = """
SELECT aircraft_type, count(*) AS num_rows, avg(revenue_usd) AS avg_revenue, avg(delay_minutes) AS avg_delay,
       avg(passengers) AS avg_pax, sum(revenue_usd) AS sum_revenue
FROM filtered WHERE aircraft_type IS NOT NULL GROUP BY ALL"""

AIRCRAFT_PROFILE = f"WITH {FILTERED_CTE} {AIRCRAFT_PROFILE_SELECT}"

FLEET_AVERAGE_MERGE = f"""
WITH {FILTERED_CTE}
SELECT row_no, flight_id, route, aircraft_type, revenue_usd, avg_revenue, avg_delay, avg_pax, sum_revenue,
       revenue_usd - avg_revenue AS rev_vs_fleet_avg
FROM filtered LEFT JOIN ({AIRCRAFT_PROFILE_SELECT}) USING (aircraft_type)"""

FLEET_AVERAGE_JOIN = f"""
WITH {FILTERED_CTE}
SELECT row_no, flight_id, route, revenue_usd, avg_revenue AS fleet_avg_revenue
FROM filtered JOIN ({AIRCRAFT_PROFILE_SELECT}) USING (aircraft_type)"""
