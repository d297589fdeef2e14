"""DuckDB SQL queries for the per-route and per-city tables."""

from skyledger.plans.fleet_sql import AIRCRAFT_PROFILE_SELECT
from skyledger.plans.treatments_sql import FILTERED_CTE

ROUTE_SUMMARY_SELECT = """
SELECT departure_city, arrival_city, count(*) AS num_flights, sum(revenue_usd) AS total_revenue,
       avg(delay_minutes) AS avg_delay, avg(customer_rating) AS avg_rating
FROM filtered GROUP BY ALL HAVING count(*) >= 3"""

ROUTE_SUMMARY = f"""
WITH {FILTERED_CTE}
SELECT *, row_number() OVER (
    ORDER BY round(total_revenue, 2) DESC NULLS LAST, departure_city NULLS FIRST, arrival_city NULLS FIRST
) AS revenue_rank
FROM ({ROUTE_SUMMARY_SELECT})"""

ROUTE_SCORECARD = f"""
WITH {FILTERED_CTE},
hubs AS (SELECT trim(city, ' ') FROM city_roles WHERE trim(role_name, ' ') = 'Hub'),
mapped AS (SELECT trim(city, ' ') FROM city_coords)
SELECT departure_city, arrival_city, count(*) AS num_flights, sum(revenue_usd) AS total_revenue,
       100 * sum(is_delayed) / count(*) AS delayed_pct, avg(load_ratio) AS avg_load_ratio,
       avg(revenue_usd - avg_revenue) AS avg_rev_vs_fleet, departure_city IN (FROM hubs) AS from_hub,
       departure_city IN (FROM mapped) AND arrival_city IN (FROM mapped) AS is_mapped
FROM filtered LEFT JOIN ({AIRCRAFT_PROFILE_SELECT}) USING (aircraft_type)
WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL
GROUP BY departure_city, arrival_city HAVING count(*) >= 3"""

ROUTE_REVENUE_SLOPES = f"""
WITH {FILTERED_CTE}
SELECT departure_city, arrival_city, count(*) AS n_used,
       CASE WHEN count(DISTINCT passengers) > 1 THEN regr_slope(revenue_usd, passengers) END AS slope,
       avg(revenue_usd) - slope * avg(passengers) AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT revenue_usd) > 1 THEN regr_r2(revenue_usd, passengers) END
           AS r_squared
FROM filtered WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND revenue_usd IS NOT NULL
GROUP BY departure_city, arrival_city HAVING count(*) >= 3"""

CITY_ROLE_DEPARTURES = f"""
WITH {FILTERED_CTE},
roles AS (SELECT nullif(trim(city, ' '), '') AS listed, nullif(trim(role_name, ' '), '') AS role_name FROM city_roles)
SELECT coalesce(departure_city, listed) AS city, role_name, count(*) AS departures, count(row_no) AS matched_flights
FROM filtered FULL JOIN roles ON departure_city = listed GROUP BY ALL"""
