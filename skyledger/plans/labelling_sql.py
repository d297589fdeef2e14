"""DuckDB SQL equivalents of the labelling jobs."""

from skyledger.plans.treatments_sql import (
    FILTERED_CTE,
    FINITE_COLUMNS,
    TEXT_COLUMNS,
    TRIMMED_COLUMNS,
    expand_template,
)
from skyledger.schema import MEASURES, CATEGORICAL_EFFECTS

DELAY_LABEL = """CASE delay_category WHEN 'None' THEN 'Fara intarziere' WHEN 'Minor' THEN 'Intarziere minora'
    WHEN 'Moderate' THEN 'Intarziere moderata' WHEN 'Severe' THEN 'Intarziere severa' ELSE 'Necunoscut' END"""
STATUS_LABEL = "CASE on_time_status WHEN 'On Time' THEN 'La timp' WHEN 'Delayed' THEN 'Intarziat' ELSE 'Alt status' END"

LABEL_FLIGHTS = f"""
WITH {FILTERED_CTE}
SELECT row_no, {DELAY_LABEL} AS delay_label, {STATUS_LABEL} AS status_label,
       CASE WHEN delay_minutes >= 120 THEN '120+ min' WHEN delay_minutes >= 30 THEN '30-119 min'
            WHEN delay_minutes < 30 THEN 'Sub 30 min' END AS delay_band,
       CASE WHEN revenue_usd >= 200000 THEN 'Venit mare' WHEN revenue_usd >= 50000 THEN 'Venit mediu'
            WHEN revenue_usd < 50000 THEN 'Venit mic' END AS revenue_band
FROM filtered"""

_NUMBER_CELLS = expand_template(
    "SELECT row_no, '@' AS target_column, NULL::VARCHAR AS word, @::DOUBLE AS amount FROM tidy",
    MEASURES,
    " UNION ALL ",
)
_TEXT_CELLS = expand_template(
    "SELECT row_no, '@', @, NULL FROM tidy", TEXT_COLUMNS, " UNION ALL "
)

APPLY_FORMAT_RULES = f"""
WITH tidy AS (SELECT * REPLACE ({FINITE_COLUMNS}, {TRIMMED_COLUMNS}) FROM flights),
labelled AS (
    SELECT row_no, target_column, first(label_text ORDER BY is_other, rule_id) FILTER (
               is_other OR word = trim(match_text, ' ')
               OR amount >= coalesce(range_low, '-inf') AND amount < coalesce(range_high, 'inf')) AS label_text
    FROM ({_NUMBER_CELLS} UNION ALL {_TEXT_CELLS}) JOIN format_rules USING (target_column)
    GROUP BY row_no, target_column)
SELECT target_column, label_text, count(*) AS num_rows FROM labelled GROUP BY ALL"""

_LEVELS = expand_template(
    "SELECT row_no, '@' AS variable, @ AS level_name FROM complete",
    CATEGORICAL_EFFECTS,
    " UNION ALL ",
)

REFERENCE_CODING = f"""
WITH {FILTERED_CTE},
complete AS (SELECT * FROM filtered WHERE {expand_template("@ IS NOT NULL", CATEGORICAL_EFFECTS, " AND ")}),
levels AS ({_LEVELS}),
others AS (SELECT DISTINCT variable, level_name FROM levels
           QUALIFY level_name > min(level_name) OVER (PARTITION BY variable)),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY list_position({list(CATEGORICAL_EFFECTS)}, variable), level_name)::INT
              AS design_column
    FROM others)
SELECT * FROM levels LEFT JOIN numbered USING (variable, level_name)"""
