"""DuckDB SQL queries for the dashboard KPIs and statistics."""

from itertools import combinations

from skyledger.plans.treatments_sql import CLEANED_CTE, MONTH_ORDER
from skyledger.schema import MEASURES

OVERVIEW_KPIS = f"""
WITH {CLEANED_CTE}
SELECT count(*) AS total_flights, sum(revenue_usd) AS total_revenue, sum(passengers) AS total_passengers,
       avg(customer_rating) AS avg_rating, avg(delay_minutes) AS avg_delay
FROM cleaned"""

ON_TIME_COUNTS = """
SELECT on_time_status, count(*) AS num_flights, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM flights WHERE on_time_status IS NOT NULL GROUP BY on_time_status"""

MONTHLY_REVENUE = f"""
WITH {CLEANED_CTE}
SELECT month_name, {MONTH_ORDER} AS month_order, sum(revenue_usd) AS total_revenue
FROM cleaned WHERE month_order IS NOT NULL GROUP BY ALL"""

REVENUE_BY_AIRCRAFT = f"""
WITH {CLEANED_CTE}
SELECT aircraft_type, sum(revenue_usd) AS total_revenue FROM cleaned WHERE aircraft_type IS NOT NULL GROUP BY ALL"""

AIRCRAFT_STATISTICS = f"""
WITH {CLEANED_CTE}
SELECT aircraft_type, count(flight_id) AS num_flights, sum(revenue_usd) AS total_revenue,
       avg(revenue_usd) AS avg_revenue, avg(passengers) AS avg_passengers, avg(delay_minutes) AS avg_delay,
       avg(customer_rating) AS avg_rating
FROM cleaned WHERE aircraft_type IS NOT NULL GROUP BY ALL"""

ROUTE_TYPE_MONTH_STATS = f"""
WITH {CLEANED_CTE}
SELECT route_type, month_name, {MONTH_ORDER} AS month_order, sum(revenue_usd) AS total_revenue,
       avg(passengers) AS avg_passengers, count(flight_id) AS num_flights, avg(customer_rating) AS avg_rating
FROM cleaned WHERE route_type IS NOT NULL AND month_order IS NOT NULL GROUP BY ALL"""

TOP_ROUTES_BY_REVENUE = f"""
WITH {CLEANED_CTE}
SELECT route, row_number() OVER (ORDER BY round(sum(revenue_usd), 2) DESC, route)::INT AS revenue_rank,
       sum(revenue_usd) AS total_revenue
FROM cleaned WHERE route IS NOT NULL GROUP BY route QUALIFY revenue_rank <= 10"""

DELAY_CATEGORY_PROFILE = f"""
WITH {CLEANED_CTE}
SELECT delay_category, count(flight_id) AS num_flights, avg(delay_minutes) AS avg_delay,
       avg(revenue_usd) AS avg_revenue, avg(customer_rating) AS avg_rating
FROM cleaned WHERE delay_category IS NOT NULL GROUP BY ALL"""

WEATHER_DELAY_SHARE = f"""
WITH {CLEANED_CTE}
SELECT weather_condition, count(flight_id) AS num_flights, avg(delay_minutes) AS avg_delay,
       100 * sum(is_delayed) / count(*) AS delayed_pct
FROM cleaned WHERE weather_condition IS NOT NULL GROUP BY ALL"""

CORRELATION_MATRIX = f"WITH {CLEANED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson_r
        FROM cleaned""" for a, b in combinations(MEASURES, 2)
)
