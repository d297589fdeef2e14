"""DuckDB SQL equivalents of the streaming monitors, evaluated over the complete feed."""

from skyledger.plans.quality_sql import FENCES, PASSED_FENCE
from skyledger.plans.treatments_sql import FINITE_COLUMNS, IS_DELAYED, cells
from skyledger.schema import LONG_TAILED_MEASURES

_MESSAGES_CTE = (
    f"messages AS (SELECT DISTINCT * REPLACE ({FINITE_COLUMNS}) FROM flight_feed)"
)

STREAM_DAILY_PUNCTUALITY = f"""
WITH {_MESSAGES_CTE}
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, weather_condition, count(*) AS num_messages,
       avg(delay_minutes) AS avg_delay, 100 * sum({IS_DELAYED}) / count(*) AS delayed_pct
FROM messages WHERE weather_condition IS NOT NULL GROUP BY ALL"""

STREAM_OUTLIER_ALERTS = f"""
WITH fences AS ({FENCES}), {_MESSAGES_CTE}, {cells("messages", LONG_TAILED_MEASURES)}
SELECT message_id, {PASSED_FENCE} FROM cells JOIN fences USING (measure)
WHERE x NOT BETWEEN lower_fence AND upper_fence"""
