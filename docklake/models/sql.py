"""DuckDB SQL reference implementations of the closed-form models. Fitted models are tested on accuracy instead."""

from docklake.analytics.sql import EMPTY_FULL_EPISODES, READINGS
from docklake.functions.sql import OBSERVATIONS

SEASONAL_BASELINE_BACKTEST = f"""
WITH hourly AS (
    SELECT station_id, hour(ts_utc) AS hour, bikes, ts_utc < '2024-03-01' AS is_training FROM {OBSERVATIONS}
),
by_hour AS (SELECT station_id, hour, avg(bikes) AS hour_mean FROM hourly WHERE is_training GROUP BY 1, 2),
by_station AS (SELECT station_id, avg(bikes) AS station_mean FROM hourly WHERE is_training GROUP BY 1),
errors AS (
    SELECT station_id, hour_mean,
           coalesce(hour_mean, station_mean, (SELECT avg(bikes) FROM hourly WHERE is_training)) - bikes AS error
    FROM hourly LEFT JOIN by_hour USING (station_id, hour) LEFT JOIN by_station USING (station_id)
    WHERE NOT is_training
)
SELECT station_id, count(*) AS test_rows, count(*) - count(hour_mean) AS fallback_rows,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY 1
"""

SHORTAGE_SURVIVAL = f"""
WITH spells AS (
    SELECT state, (later.ts_utc <= ended_at + INTERVAL 1 HOUR) IS TRUE AS has_recovered,
           5 * ceil(epoch_us(if(has_recovered, later.ts_utc, ended_at) - started_at) / 300e6)::BIGINT AS minutes
    FROM ({EMPTY_FULL_EPISODES}) AS spell
    ASOF LEFT JOIN {READINGS} AS later ON spell.station_id = later.station_id AND ended_at < later.ts_utc
), lengths AS (
    SELECT state, minutes, count(*) FILTER (has_recovered) AS recovered,
           count(*) FILTER (NOT has_recovered) AS censored,
           (SELECT count(*) FROM spells AS other WHERE other.state = own.state AND other.minutes >= own.minutes)
               AS at_risk
    FROM spells AS own GROUP BY 1, 2
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY state ORDER BY minutes) AS survival FROM lengths
"""
