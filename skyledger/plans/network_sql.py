"""DuckDB SQL equivalents of the route map jobs."""

from skyledger.plans.treatments_sql import CLEANED_CTE

ROUTE_NETWORK_MAP = f"""
WITH {CLEANED_CTE}
SELECT departure_city, arrival_city, route, count(flight_id) AS num_flights, sum(revenue_usd) AS total_revenue,
       d.lat AS dep_lat, d.lon AS dep_lon, a.lat AS arr_lat, a.lon AS arr_lon,
       greatest(0.5, count(flight_id) / 10) AS line_width,
       concat('LINESTRING (', d.lon, ' ', d.lat, ', ', a.lon, ' ', a.lat, ')') AS line_wkt
FROM cleaned JOIN city_coords d ON d.city = departure_city JOIN city_coords a ON a.city = arrival_city
GROUP BY ALL"""

TOP_ROUTES_BY_FLIGHTS = f"""
SELECT row_number() OVER (ORDER BY num_flights DESC, departure_city, arrival_city)::INT AS flights_rank,
       route, num_flights, total_revenue
FROM ({ROUTE_NETWORK_MAP}) QUALIFY flights_rank <= 15"""

_FLOWN_CITIES_CTE = """
flown AS (
    SELECT city, count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals
    FROM (SELECT departure_city AS city, true AS is_departure FROM flights
          UNION ALL SELECT arrival_city, false FROM flights)
    WHERE city IS NOT NULL GROUP BY city)"""

CITY_POINTS = f"""
WITH {_FLOWN_CITIES_CTE}
SELECT city, lat, lon, concat('POINT (', lon, ' ', lat, ')') AS point_wkt FROM flown JOIN city_coords USING (city)"""

UNMAPPED_CITIES = f"""
WITH {_FLOWN_CITIES_CTE}
SELECT *, row_number() OVER (ORDER BY city) AS list_position FROM flown ANTI JOIN city_coords USING (city)"""

NETWORK_SIZE = f"""
WITH {_FLOWN_CITIES_CTE}, known AS (SELECT city FROM city_coords)
SELECT (SELECT count(*) FROM flown) AS flown_cities,
       (SELECT count(*) FROM flown WHERE city IN (FROM known)) AS mapped_cities,
       count(*) AS flown_routes,
       count(*) FILTER (departure_city IN (FROM known) AND arrival_city IN (FROM known)) AS mapped_routes
FROM (SELECT DISTINCT departure_city, arrival_city FROM flights)
WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL"""
