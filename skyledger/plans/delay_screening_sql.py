"""DuckDB SQL equivalents of the delay baseline jobs."""

from skyledger.plans.treatments_sql import IS_DELAYED, LOADED_CTE, cells
from skyledger.schema import MEASURES

WEATHER_BASELINE_REPORT = f"""
WITH guessed AS (
    SELECT {IS_DELAYED} AS actual, (avg({IS_DELAYED}) OVER (PARTITION BY weather_condition) > 0.5)::INT AS guess
    FROM flights),
counted AS (
    SELECT row_label, count(*) FILTER (guess = 0) AS predicted_on_time,
           count(*) FILTER (guess = 1) AS predicted_delayed,
           count(guess) AS support, count(*) FILTER (guess = actual) AS hits,
           (SELECT count(*) FROM guessed every WHERE every.guess = code) AS claims
    FROM (VALUES ('On Time', 0), ('Delayed', 1)) classes(row_label, code) LEFT JOIN guessed ON actual = code
    GROUP BY row_label, code),
scored AS (
    SELECT row_label, predicted_on_time, predicted_delayed, support, hits / greatest(claims, 1) AS precision_value,
           hits / greatest(support, 1) AS recall_value, 2 * hits / greatest(claims + support, 1) AS f1_value
    FROM counted)
SELECT *, (SELECT avg((actual = guess)::INT) FROM guessed) AS accuracy
FROM (FROM scored
      UNION ALL SELECT 'macro avg', sum(COLUMNS('predicted|support'))::BIGINT, avg(COLUMNS('_value')) FROM scored
      UNION ALL SELECT 'weighted avg', sum(COLUMNS('predicted|support'))::BIGINT,
                       sum(COLUMNS('_value') * support) / greatest(sum(support), 1) FROM scored)"""

AUC_BY_MEASURE = f"""
WITH {LOADED_CTE}, {cells("loaded", MEASURES)},
ranked AS (
    SELECT measure, {IS_DELAYED} AS is_delayed,
           rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS mid_rank
    FROM cells WHERE x IS NOT NULL)
SELECT measure, count(*) FILTER (is_delayed = 1) AS n_positive, count(*) FILTER (is_delayed = 0) AS n_negative,
       (sum(mid_rank * is_delayed) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM unnest({list(MEASURES)}) listed(measure) LEFT JOIN ranked USING (measure) GROUP BY measure"""

SCORE_ROC_CURVE = f"""
WITH tallies AS (
    SELECT fuel_consumption_liters AS threshold, sum({IS_DELAYED}) AS positives, count(*) - positives AS negatives
    FROM flights WHERE isfinite(fuel_consumption_liters) GROUP BY threshold)
SELECT threshold, (sum(positives) OVER downward)::BIGINT AS true_positives,
       (sum(negatives) OVER downward)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
FROM tallies WINDOW downward AS (ORDER BY threshold DESC)"""
