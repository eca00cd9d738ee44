"""Reference SQL (DuckDB dialect) stating what the summary jobs return.

Each constant is an independent, deliberately unfused formulation of one job
over the landed tables registered as views under their own names. Tests run
it on DuckDB and compare with the Spark plan's rows, so a Spark-side
optimisation (fused aggregates, the single shuffle join, the pre-shuffle
group limit) is checked against a plain reading of the rules.
"""

from __future__ import annotations

from meteospark.schemas import (
    DAILY_VARIABLES, LAST_VALUE_COLUMNS, MEASURES, SUMMARY_VALUE_COLUMNS, USED_HOURLY_VARIABLES,
)


def _sql_list(names: list[str]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _parse_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def _var_list(col: str) -> str:
    return (f"list_transform(CASE WHEN trim({col}) LIKE '[%' THEN "
            f"(CASE WHEN json_valid(trim({col})) THEN from_json(trim({col}), '[\"VARCHAR\"]') END) "
            f"ELSE string_split({col}, ',') END, lambda x: trim(x))")


REQUEST_CHECKS_CTE = f"""
checked AS (
  SELECT r.*, {_parse_date('start_date')} AS ps, {_parse_date('end_date')} AS pe,
         {_var_list('hourly_vars')} AS hl, {_var_list('daily_vars')} AS dl
  FROM requests r
),
tagged AS (
  SELECT *, CASE
    WHEN ps IS NULL OR pe IS NULL THEN 'bad_date'
    WHEN pe < ps THEN 'date_order'
    WHEN coalesce(temperature_unit = 'fahrenheit' AND wind_speed_unit = 'kn'
                  AND precipitation_unit = 'inch', false) = false THEN 'unit'
    WHEN NOT (timeformat IS NULL OR timeformat = 'unixtime') THEN 'timeformat'
    WHEN coalesce(list_has_all(hl, {_sql_list(USED_HOURLY_VARIABLES)})
                  AND list_has_all(dl, {_sql_list(DAILY_VARIABLES)}), false) = false
      THEN 'variables'
  END AS reason
  FROM checked
),
valid AS (SELECT * FROM tagged WHERE reason IS NULL)
"""

# Validity of every fetch order and its first failing reason.
VALIDATE_REQUESTS_SQL = "WITH " + REQUEST_CHECKS_CTE + """
SELECT request_id, station_id, ps AS start_date, pe AS end_date,
       reason IS NULL AS is_valid, reason
FROM tagged
"""


def _day(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({expr}) / 86400) AS INTEGER))"


def _iso(expr: str) -> str:
    return f"strftime(make_timestamp(CAST({expr} AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ')"


def _metric(m) -> str:
    v = f"(CASE WHEN isnan({m.source}) THEN NULL ELSE {m.source} END)"
    return {
        "F": f"({v} - 32) * 5 / 9",
        "kn": f"{v} * 0.514444",
        "inch": f"{v} * 25.4",
        "ft": f"{v} * 0.3048",
        None: v,
    }[m.unit]


def _summary_sql(day_basis: str) -> str:
    offset = "v.utc_offset_seconds" if day_basis == "local" else "0"
    metrics = ",\n    ".join(f"CAST({_metric(m)} AS DOUBLE) AS {m.metric}" for m in MEASURES)
    whole = ",\n    ".join(
        (f"avg({m.metric})" if m.aggregate == "avg" else f"coalesce(sum({m.metric}), 0.0)")
        + f" AS {m.aggregate}_{m.source}_24h"
        for m in MEASURES if m.aggregate)
    light = ",\n    ".join(
        (f"avg({m.metric})" if m.aggregate == "avg" else f"coalesce(sum({m.metric}), 0.0)")
        + f" AS {m.aggregate}_{m.source}_daylight"
        for m in MEASURES if m.aggregate)
    last = ",\n    ".join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN time END) AS {c}"
                           for c in LAST_VALUE_COLUMNS)
    cols = ", ".join(SUMMARY_VALUE_COLUMNS)
    return "WITH " + REQUEST_CHECKS_CTE + f""",
d AS (
  SELECT s.*, {_day(f's.time + {offset}')} AS date, v.ps, v.pe, v.submitted_at
  FROM daily_sun s JOIN valid v USING (request_id)
),
bad AS (SELECT DISTINCT request_id FROM d GROUP BY request_id, date HAVING count(*) > 1),
d_ok AS (SELECT * FROM d WHERE request_id NOT IN (SELECT request_id FROM bad)
         AND date BETWEEN ps AND pe),
h AS (
  SELECT h.request_id, h.station_id, h.time, {_day(f'h.time + {offset}')} AS date,
    {metrics}
  FROM hourly_readings h JOIN valid v USING (request_id)
),
merged AS (
  SELECT h.*, d_ok.sunrise, d_ok.sunset, d_ok.daylight_duration, d_ok.submitted_at,
         coalesce(h.time BETWEEN d_ok.sunrise AND d_ok.sunset, false) AS is_daylight
  FROM h JOIN d_ok USING (request_id, date)
),
whole_day AS (
  SELECT request_id, station_id, date,
    {whole}
  FROM merged GROUP BY ALL
),
daylight AS (
  SELECT request_id, station_id, date,
    {light}
  FROM merged WHERE is_daylight GROUP BY ALL
),
last_values AS (
  SELECT request_id, station_id, date,
    {last}
  FROM merged GROUP BY ALL
),
summary AS (
  SELECT w.*, l.* EXCLUDE (request_id, station_id, date),
         dl.* EXCLUDE (request_id, station_id, date),
         d_ok.daylight_duration / 3600 AS daylight_hours,
         {_iso('d_ok.sunrise')} AS sunrise_iso, {_iso('d_ok.sunset')} AS sunset_iso,
         d_ok.submitted_at
  FROM whole_day w
  LEFT JOIN daylight dl USING (request_id, station_id, date)
  JOIN last_values l USING (request_id, station_id, date)
  JOIN d_ok USING (request_id, date)
)
SELECT request_id, station_id, date, {cols}, submitted_at FROM summary
"""


def _station_sql(day_basis: str) -> str:
    cols = ", ".join(SUMMARY_VALUE_COLUMNS)
    return f"""
WITH s AS ({_summary_sql(day_basis)})
SELECT station_id, date, {cols}, request_id FROM s
QUALIFY row_number() OVER (PARTITION BY station_id, date
                           ORDER BY submitted_at DESC, request_id DESC) = 1
"""


def _without_submitted(sql: str) -> str:
    cols = ", ".join(SUMMARY_VALUE_COLUMNS)
    return f"SELECT request_id, station_id, date, {cols} FROM ({sql})"


# The 39-column summary per request and UTC day.
DAILY_SUMMARY_SQL = _without_submitted(_summary_sql("utc"))
# The same summary with days on the request's local clock.
DAILY_SUMMARY_LOCAL_DAYS_SQL = _without_submitted(_summary_sql("local"))
# One row per station and UTC day, latest submitted request winning.
STATION_DAILY_SUMMARY_SQL = _station_sql("utc")
# One row per station and local day, latest submitted request winning.
STATION_DAILY_SUMMARY_LOCAL_SQL = _station_sql("local")


def _json_has(path: str) -> str:
    return f"coalesce(json_type(body, '{path}') NOT IN ('NULL'), false)"


def _payload_status_sql() -> str:
    from meteospark.schemas import HOURLY_VARIABLES
    hourly_needed = ["time"] + USED_HOURLY_VARIABLES
    daily_needed = ["time"] + DAILY_VARIABLES
    h_len = [f"CASE WHEN {_json_has('$.hourly.' + n)} THEN json_array_length(body, '$.hourly.{n}') END"
             for n in ["time"] + HOURLY_VARIABLES]
    d_len = [f"CASE WHEN {_json_has('$.daily.' + n)} THEN json_array_length(body, '$.daily.{n}') END"
             for n in daily_needed]
    return f"""
SELECT request_id, station_id, fetched_at, http_status, body,
  CASE
    WHEN http_status <> 200 THEN 'http_error'
    WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'bad_json'
    WHEN NOT {_json_has('$.hourly')} THEN 'no_hourly'
    WHEN NOT {_json_has('$.daily')} THEN 'no_daily'
    WHEN NOT ({' AND '.join(_json_has('$.hourly.' + n) for n in hourly_needed)}
              AND {' AND '.join(_json_has('$.daily.' + n) for n in daily_needed)}) THEN 'missing_array'
    WHEN least({', '.join(h_len)}) <> greatest({', '.join(h_len)})
      OR least({', '.join(d_len)}) <> greatest({', '.join(d_len)}) THEN 'unequal_length'
    WHEN len(list_distinct(from_json(json_extract(body, '$.daily.time'), '["BIGINT"]')))
         < json_array_length(body, '$.daily.time') THEN 'repeated_day'
    ELSE 'ok'
  END AS status
FROM payloads
"""


# Status of every landed body: the first defect that makes it unusable, or 'ok'.
PARSE_PAYLOADS_SQL = f"""
SELECT request_id, station_id, fetched_at, status,
  CASE WHEN status = 'ok' THEN CAST(json_array_length(body, '$.hourly.time') AS INTEGER) END AS n_hours,
  CASE WHEN status = 'ok' THEN CAST(json_array_length(body, '$.daily.time') AS INTEGER) END AS n_days
FROM ({_payload_status_sql()})
"""


def _hourly_rows_sql() -> str:
    from meteospark.schemas import HOURLY_VARIABLES
    arrays = ",\n  ".join(
        f"unnest(coalesce(from_json(json_extract(body, '$.hourly.{v}'), '[\"DOUBLE\"]'), "
        f"list_transform(range(n), lambda i: NULL::DOUBLE))) AS {v}"
        for v in HOURLY_VARIABLES)
    return f"""
WITH ok AS (
  SELECT DISTINCT ON (request_id, body) request_id, station_id, body,
         CAST(json_array_length(body, '$.hourly.time') AS BIGINT) AS n
  FROM ({_payload_status_sql()}) WHERE status = 'ok'
)
SELECT request_id, station_id,
  unnest(from_json(json_extract(body, '$.hourly.time'), '["BIGINT"]')) AS time,
  {arrays}
FROM ok
"""


# Hourly rows of every usable body, each distinct (request, body) once.
PAYLOAD_HOURLY_ROWS_SQL = _hourly_rows_sql()


# Hourly rows landed more than a day after their request's first row.
LATE_LANDED_HOURS_SQL = """
WITH f AS (SELECT request_id, min(landed_at) AS first_at FROM hourly_readings GROUP BY ALL)
SELECT h.request_id, h.station_id, h.time, h.landed_at,
       (epoch_us(h.landed_at) - epoch_us(f.first_at)) // 1000000 AS delay_seconds
FROM hourly_readings h JOIN f USING (request_id)
WHERE epoch_us(h.landed_at) - epoch_us(f.first_at) > 86400000000
"""


def _implausible_sql() -> str:
    from meteospark.schemas import HOURLY_VARIABLES

    def v(c):
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"

    nan_any = " OR ".join(f"coalesce(isnan({c}), false)" for c in HOURLY_VARIABLES)
    return f"""
SELECT request_id, station_id, time, issue FROM (
  SELECT *, CASE
    WHEN coalesce({v('relative_humidity_2m')} < 0 OR {v('relative_humidity_2m')} > 100, false)
      THEN 'humidity_range'
    WHEN coalesce({v('rain')} < 0, false) OR coalesce({v('showers')} < 0, false)
      OR coalesce({v('snowfall')} < 0, false) THEN 'negative_precipitation'
    WHEN coalesce({v('wind_speed_10m')} < 0, false) OR coalesce({v('wind_speed_80m')} < 0, false)
      THEN 'negative_wind'
    WHEN coalesce({v('wind_direction_10m')} < 0 OR {v('wind_direction_10m')} >= 360, false)
      OR coalesce({v('wind_direction_80m')} < 0 OR {v('wind_direction_80m')} >= 360, false)
      THEN 'direction_range'
    WHEN coalesce({v('dew_point_2m')} > {v('temperature_2m')} + 0.5, false) THEN 'dew_above_air'
    WHEN {nan_any} THEN 'nan_value'
  END AS issue
  FROM hourly_readings
) WHERE issue IS NOT NULL
"""


# Hourly rows breaking a physical bound, with the first issue found.
IMPLAUSIBLE_READINGS_SQL = _implausible_sql()

# Arrived, distinct and missing hours per valid request and local day of its period.
HOURLY_COMPLETENESS_SQL = "WITH " + REQUEST_CHECKS_CTE + f""",
days AS (
  SELECT request_id, station_id, utc_offset_seconds,
         CAST(unnest(generate_series(ps, pe, INTERVAL 1 DAY)) AS DATE) AS date
  FROM valid
),
h AS (
  SELECT h.request_id, {_day('h.time + v.utc_offset_seconds')} AS date, h.time,
         h.temperature_2m, h.rain
  FROM hourly_readings h JOIN valid v USING (request_id)
),
agg AS (
  SELECT request_id, date, count(*) AS n_rows, count(DISTINCT time) AS n_hours,
         count(*) FILTER (WHERE temperature_2m IS NULL OR isnan(temperature_2m)) AS null_temperature,
         count(*) FILTER (WHERE rain IS NULL OR isnan(rain)) AS null_rain
  FROM h GROUP BY ALL
)
SELECT d.request_id, d.station_id, d.date, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_hours, 0) AS n_hours, greatest(24 - coalesce(n_hours, 0), 0) AS missing_hours,
       coalesce(null_temperature, 0) AS null_temperature, coalesce(null_rain, 0) AS null_rain
FROM days d LEFT JOIN agg USING (request_id, date)
"""

_COVERED_DAYS = """,
covered AS (
  SELECT request_id, station_id, submitted_at,
         CAST(unnest(generate_series(ps, pe, INTERVAL 1 DAY)) AS DATE) AS date
  FROM valid
)
"""

# Station-days covered by valid requests, how often, and by which request last.
STATION_COVERAGE_CALENDAR_SQL = "WITH " + REQUEST_CHECKS_CTE + _COVERED_DAYS + """
SELECT station_id, date, count(*) AS n_requests,
       arg_max(request_id, (submitted_at, request_id)) AS latest_request_id
FROM covered GROUP BY ALL
"""

# Requested against distinct covered days per station.
REQUEST_REDUNDANCY_SQL = "WITH " + REQUEST_CHECKS_CTE + _COVERED_DAYS + """,
per AS (SELECT station_id, count(*) AS n_requests,
               CAST(sum(datediff('day', ps, pe) + 1) AS BIGINT) AS requested_days
        FROM valid GROUP BY ALL),
dist AS (SELECT station_id, count(DISTINCT date) AS distinct_days FROM covered GROUP BY ALL)
SELECT station_id, n_requests, requested_days, distinct_days,
       CAST(requested_days AS DOUBLE) / distinct_days AS redundancy
FROM per JOIN dist USING (station_id)
"""

# Runs of dates missing between each station's first and last stored day.
STORE_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_id, date FROM weather_store),
l AS (SELECT station_id, date, lag(date) OVER (PARTITION BY station_id ORDER BY date) AS prev
      FROM d)
SELECT station_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(datediff('day', prev, date) - 1 AS INTEGER) AS gap_days
FROM l WHERE datediff('day', prev, date) > 1
"""

# Per exported batch: row count, key check status and latest export time.
VALIDATE_SUMMARY_BATCHES_SQL = """
SELECT batch_id, count(*) AS n_rows,
  CASE WHEN count(*) FILTER (WHERE station_id IS NULL OR date IS NULL) > 0 THEN 'null_key'
       WHEN count(*) > count(DISTINCT (station_id, date)) THEN 'repeated_key'
       ELSE 'ok' END AS status,
  max(exported_at) AS exported_at
FROM summary_batches GROUP BY batch_id
"""
