"""Reference SQL (DuckDB dialect) for the warehouse's queries.

Each statement restates a query's meaning over the input tables, registered
as views under their own names (flight_records, landing_files, load_ledger,
airport_directory, airport_zones).  The test suite runs them with DuckDB and
compares the results with the Spark queries.  Means and percentages are
computed in integer hundredths so both engines round exactly the same way.
"""

from __future__ import annotations

# Required flight file columns (normalised header names).
_REQUIRED = (
    "['flightdate','reporting_airline','tail_number','flight_number_reporting_airline','origin','dest',"
    "'distance','crsdeptime','deptime','crsarrtime','arrtime','wheelsoff','wheelson','depdelayminutes',"
    "'arrdelayminutes','taxiout','taxiin','carrierdelay','weatherdelay','nasdelay','securitydelay',"
    "'lateaircraftdelay','cancelled','cancellationcode']"
)

_NUMERIC_RAW = [
    "distance",
    "depdelayminutes",
    "arrdelayminutes",
    "taxiout",
    "taxiin",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
    "cancelled",
]

_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _bad_numeric(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {_PLAIN}))"


_VALID_DATE = (
    "(regexp_full_match(flightdate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
    "AND try_strptime(flightdate, '%Y-%m-%d') IS NOT NULL)"
)
_BAD_LINE = "(NOT coalesce(" + _VALID_DATE + ", false) OR " + " OR ".join(_bad_numeric(c) for c in _NUMERIC_RAW) + ")"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_PLAIN}) THEN CAST({c} AS DECIMAL(12,2)) END"


# Accepted files and their typed lines.
TYPED_FLIGHTS_CTE = f"""
files AS (
  SELECT path,
         split_part(substr(path, 8), '/', 1) AS folder,
         CASE WHEN regexp_full_match(split_part(substr(path, 8), '/', 1), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(split_part(substr(path, 8), '/', 1), '%Y-%m-%d') AS DATE) END AS folder_date,
         modified_at,
         list_transform(string_split(CASE WHEN starts_with(coalesce(header_line, ''), chr(65279))
                                          THEN substr(header_line, 2) ELSE coalesce(header_line, '') END, ','),
                        lambda x: lower(trim(x, ' '))) AS names
  FROM landing_files
  WHERE starts_with(path, 'ontime/') AND ends_with(path, '.csv.gz')
),
stats AS (
  SELECT source_file, count(*) AS line_count, max(n_fields) AS max_fields,
         count(*) FILTER (WHERE {_BAD_LINE}) AS bad_lines
  FROM flight_records GROUP BY source_file
),
accepted AS (
  SELECT f.path, f.folder_date, f.modified_at
  FROM files f JOIN stats s ON s.source_file = f.path
  WHERE f.folder_date IS NOT NULL
    AND len(list_filter({_REQUIRED}, lambda x: NOT list_contains(f.names, x))) = 0
    AND s.line_count > 0 AND s.max_fields <= len(f.names) AND s.bad_lines = 0
),
typed AS (
  SELECT CAST(strptime(r.flightdate, '%Y-%m-%d') AS DATE) AS flight_dt,
         year(CAST(strptime(r.flightdate, '%Y-%m-%d') AS DATE)) AS year,
         month(CAST(strptime(r.flightdate, '%Y-%m-%d') AS DATE)) AS month,
         r.reporting_airline AS carrier_code, r.tail_number AS tail_num,
         r.flight_number_reporting_airline AS carrier_flight_number,
         r.origin AS origin_code, r.dest AS dest_code, {_dec('r.distance')} AS distance,
         r.crsdeptime AS scheduled_dep_tm, r.deptime AS actual_dep_tm, r.crsarrtime AS scheduled_arr_tm,
         r.arrtime AS actual_arr_tm, r.wheelsoff AS wheels_off_tm, r.wheelson AS wheels_on_tm,
         {_dec('r.depdelayminutes')} AS dep_delay_min, {_dec('r.arrdelayminutes')} AS arr_delay_min,
         {_dec('r.taxiout')} AS taxi_out_min, {_dec('r.taxiin')} AS taxi_in_min,
         {_dec('r.carrierdelay')} AS carrier_delay_min, {_dec('r.weatherdelay')} AS weather_delay_min,
         {_dec('r.nasdelay')} AS nas_delay_min, {_dec('r.securitydelay')} AS security_delay_min,
         {_dec('r.lateaircraftdelay')} AS late_aircraft_min,
         CASE WHEN regexp_full_match(r.cancelled, {_PLAIN}) THEN CAST(r.cancelled AS DECIMAL(38,10)) = 1 END AS cancelled,
         r.cancellationcode AS cancellation_code,
         r.source_file, r.record_no, a.folder_date, a.modified_at
  FROM flight_records r JOIN accepted a ON a.path = r.source_file
)"""


def _mean(sum_cents: str, n: str) -> str:
    """Exact mean from a cent sum and a count, rounded half away from zero."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({sum_cents}) * ((2 * abs({sum_cents}) + {n}) // (2 * {n})) AS DECIMAL(20,0)) "
        f"* 0.01 END"
    )


def _cents(c: str) -> str:
    return f"CAST({c} * 100 AS BIGINT)"


def _pct(part: str, whole: str) -> str:
    return _mean(f"(CAST({part} AS BIGINT) * 10000)", f"CAST({whole} AS BIGINT)")


STATUS_SPLIT_COUNTS_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT folder_date, count(*) AS lines, count(*) FILTER (WHERE cancelled = false) AS performed,
       count(*) FILTER (WHERE cancelled = true) AS cancelled, count(*) FILTER (WHERE cancelled IS NULL) AS neither
FROM typed GROUP BY folder_date"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT CAST(CAST(modified_at AS DATE) - flight_dt AS INTEGER) AS lag_days, count(*) AS lines,
       count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE flight_dt IS DISTINCT FROM folder_date) AS late_lines
FROM typed GROUP BY 1"""

CARRIER_MONTHLY_ON_TIME_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
g AS (
  SELECT carrier_code, year(flight_dt) AS year, month(flight_dt) AS month, count(*) AS lines,
         count(*) FILTER (WHERE cancelled = true) AS cancelled,
         count(*) FILTER (WHERE cancelled IS NULL) AS unknown_status,
         count(*) FILTER (WHERE cancelled = false AND dep_delay_min > 0) AS delayed,
         count(*) FILTER (WHERE cancelled = false AND dep_delay_min <= 0) AS on_time,
         count(*) FILTER (WHERE cancelled = false AND dep_delay_min IS NULL) AS no_delay_value
  FROM typed GROUP BY ALL
)
SELECT *, {_pct('on_time', 'on_time + delayed')} AS on_time_pct FROM g"""

DUPLICATE_FLIGHT_LINES_SQL = """
SELECT source_file, min(record_no) AS first_record_no, count(*) AS copies
FROM flight_records
GROUP BY source_file, flightdate, reporting_airline, tail_number, flight_number_reporting_airline, origin, dest,
         distance, crsdeptime, deptime, crsarrtime, arrtime, wheelsoff, wheelson, depdelayminutes,
         arrdelayminutes, taxiout, taxiin, carrierdelay, weatherdelay, nasdelay, securitydelay,
         lateaircraftdelay, cancelled, cancellationcode
HAVING count(*) > 1"""

STAGING_VOLUME_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT count(DISTINCT source_file) AS source_files_cnt, count(*) AS rows_cnt,
       min(flight_dt) AS min_flight_dt, max(flight_dt) AS max_flight_dt
FROM typed"""

LOAD_LOG_SUMMARY_SQL = """
SELECT status, count(*) AS log_rows_cnt, sum(rows_loaded) AS rows_loaded_sum,
       min(flight_dt) AS min_flight_dt, max(flight_dt) AS max_flight_dt
FROM load_ledger WHERE flow_name = 'stg_flights_raw' GROUP BY status"""


ORACLE_SQL = {
    "status_split_counts": STATUS_SPLIT_COUNTS_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "carrier_monthly_on_time": CARRIER_MONTHLY_ON_TIME_SQL,
    "duplicate_flight_lines": DUPLICATE_FLIGHT_LINES_SQL,
    "staging_volume": STAGING_VOLUME_SQL,
    "load_log_summary": LOAD_LOG_SUMMARY_SQL,
}


TYPED_FLIGHTS_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT * EXCLUDE (folder_date, modified_at), CAST(cancelled AS BOOLEAN) AS cancelled FROM typed"""


DAILY_NETWORK_SUMMARY_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT flight_dt, count(*) AS lines, count(*) FILTER (WHERE cancelled = false) AS performed,
       count(*) FILTER (WHERE cancelled = true) AS cancelled,
       count(DISTINCT carrier_code) FILTER (WHERE cancelled = false) AS carriers,
       count(DISTINCT origin_code) FILTER (WHERE cancelled = false) AS origins,
       count(DISTINCT (origin_code, dest_code)) FILTER (WHERE cancelled = false AND origin_code IS NOT NULL
                                                        AND dest_code IS NOT NULL) AS routes,
       coalesce(sum(distance) FILTER (WHERE cancelled = false), 0) AS miles
FROM typed GROUP BY flight_dt"""


ROUTE_DELAY_RANKING_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
g AS (
  SELECT origin_code, dest_code, count(*) AS flights, sum({_cents('dep_delay_min')}) AS c,
         count(dep_delay_min) AS n
  FROM typed WHERE cancelled = false AND origin_code IS NOT NULL AND dest_code IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 50 AND count(dep_delay_min) > 0
)
SELECT row_number() OVER (ORDER BY CAST(c AS DOUBLE) / n DESC, origin_code, dest_code) AS rnk,
       origin_code, dest_code, flights, {_mean('c', 'n')} AS avg_delay_mins
FROM g ORDER BY rnk LIMIT 20"""


ZONE_COVERAGE_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT origin_code, count(*) AS flights,
       origin_code IN (SELECT iata_code FROM airport_directory WHERE iata_code IS NOT NULL) AS in_directory
FROM typed
WHERE origin_code IS NOT NULL
  AND origin_code NOT IN (SELECT iata_code FROM airport_zones WHERE iata_code IS NOT NULL AND timezone IS NOT NULL)
GROUP BY origin_code"""

AIRPORT_CODE_CONFLICTS_SQL = """
WITH d AS (SELECT iata_code, count(*) AS directory_rows FROM airport_directory WHERE iata_code IS NOT NULL GROUP BY 1),
     z AS (SELECT iata_code, count(*) AS zone_rows, count(DISTINCT timezone) AS distinct_zones
           FROM airport_zones WHERE iata_code IS NOT NULL GROUP BY 1)
SELECT coalesce(d.iata_code, z.iata_code) AS iata_code, coalesce(directory_rows, 0) AS directory_rows,
       coalesce(zone_rows, 0) AS zone_rows, coalesce(distinct_zones, 0) AS distinct_zones
FROM d FULL JOIN z ON d.iata_code = z.iata_code
WHERE coalesce(directory_rows, 0) > 1 OR coalesce(zone_rows, 0) > 1 OR coalesce(distinct_zones, 0) > 1"""

LATEST_SUCCESS_SQL = """
SELECT id, flow_name, source_file, flight_dt, rows_loaded, error_message, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY flow_name, source_file ORDER BY loaded_at DESC, id DESC) AS rn
  FROM load_ledger WHERE status = 'success') WHERE rn = 1"""

DUPLICATE_LOADS_SQL = """
SELECT flow_name, source_file, count(*) AS success_rows_cnt FROM load_ledger
WHERE flow_name = 'stg_flights_raw' AND status = 'success' GROUP BY ALL HAVING count(*) > 1"""

REJECT_EMPTY_FILES_SQL = """
SELECT path, header_line FROM landing_files
WHERE starts_with(path, 'ontime/') AND ends_with(path, '.csv.gz')
  AND path NOT IN (SELECT DISTINCT source_file FROM flight_records WHERE source_file IS NOT NULL)"""


ORACLE_SQL.update(
    {
        "typed_flights": TYPED_FLIGHTS_SQL,
        "daily_network_summary": DAILY_NETWORK_SUMMARY_SQL,
        "route_delay_ranking": ROUTE_DELAY_RANKING_SQL,
        "zone_coverage": ZONE_COVERAGE_SQL,
        "airport_code_conflicts": AIRPORT_CODE_CONFLICTS_SQL,
        "latest_success": LATEST_SUCCESS_SQL,
        "duplicate_loads": DUPLICATE_LOADS_SQL,
        "reject_empty_files": REJECT_EMPTY_FILES_SQL,
    }
)


HEADER_CONTRACT_SQL = f"""
WITH h AS (
  SELECT path, coalesce(header_line, '') AS raw FROM landing_files WHERE ends_with(path, '.csv.gz')
),
n AS (
  SELECT path, starts_with(raw, chr(65279)) AS has_bom,
         list_transform(string_split(CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END, ','),
                        lambda x: lower(trim(x, ' '))) AS names
  FROM h
)
SELECT path, CAST(len(names) AS INTEGER) AS n_header_fields,
       list_sort(list_distinct(list_filter({_REQUIRED}, lambda x: NOT list_contains(names, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains({_REQUIRED}, x)))) AS extra_columns,
       has_bom,
       len(list_filter({_REQUIRED}, lambda x: NOT list_contains(names, x))) = 0 AS passed
FROM n"""

DISCOVER_FILES_SQL = """
SELECT path, split_part(substr(path, 8), '/', 1) AS folder,
       CASE WHEN regexp_full_match(split_part(substr(path, 8), '/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(split_part(substr(path, 8), '/', 1), '%Y-%m-%d') AS DATE) END AS folder_date,
       size_bytes, modified_at
FROM landing_files WHERE starts_with(path, 'ontime/') AND ends_with(path, '.csv.gz')"""

PENDING_FILES_SQL = """
WITH f AS (
  SELECT path,
         CASE WHEN regexp_full_match(split_part(substr(path, 8), '/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(split_part(substr(path, 8), '/', 1), '%Y-%m-%d') AS DATE) END AS folder_date
  FROM landing_files WHERE starts_with(path, 'ontime/') AND ends_with(path, '.csv.gz')
),
e AS (
  SELECT source_file, count(*) AS error_attempts, arg_max(error_message, (loaded_at, id)) AS last_error
  FROM load_ledger WHERE flow_name = 'stg_flights_raw' AND status = 'error' GROUP BY source_file
)
SELECT f.path, f.folder_date, coalesce(e.error_attempts, 0) AS error_attempts, e.last_error
FROM f LEFT JOIN e ON e.source_file = f.path
WHERE f.path NOT IN (SELECT source_file FROM load_ledger
                     WHERE flow_name = 'stg_flights_raw' AND status = 'success' AND source_file IS NOT NULL)"""

LOAD_RETRY_REPORT_SQL = """
SELECT source_file, count(*) AS attempts, count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'success') AS successes,
       CASE WHEN count(*) FILTER (WHERE status = 'success') >= 1 THEN 'loaded' ELSE 'failing' END AS state,
       arg_max(error_message, (loaded_at, id)) FILTER (WHERE status = 'error') AS last_error,
       min(loaded_at) AS first_at, max(loaded_at) AS last_at,
       source_file IN (SELECT path FROM landing_files) AS in_landing
FROM load_ledger WHERE flow_name = 'stg_flights_raw' GROUP BY source_file"""

RECONCILE_LOAD_LOG_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
s AS (SELECT source_file, count(*) AS staged_rows FROM typed GROUP BY source_file),
l AS (
  SELECT source_file, count(*) AS success_records, min(rows_loaded) AS r, min(error_message) AS err
  FROM load_ledger WHERE flow_name = 'stg_flights_raw' AND status = 'success' GROUP BY source_file
),
j AS (
  SELECT coalesce(s.source_file, l.source_file) AS source_file, coalesce(staged_rows, 0) AS staged_rows,
         coalesce(success_records, 0) AS success_records,
         CASE WHEN success_records = 1 THEN r END AS logged_rows, err
  FROM s FULL JOIN l ON s.source_file = l.source_file
),
p AS (
  SELECT *, CASE WHEN staged_rows = 0 THEN 'no_staged_rows' WHEN success_records = 0 THEN 'no_success'
                 WHEN success_records > 1 THEN 'many_successes' WHEN logged_rows <> staged_rows THEN 'count_mismatch'
                 WHEN err IS NOT NULL THEN 'error_text' END AS problem
  FROM j
)
SELECT source_file, staged_rows, success_records, logged_rows, problem, problem IS NULL AS passed FROM p"""

ROWS_PER_FILE_SQL = f"""
WITH {TYPED_FLIGHTS_CTE}
SELECT source_file, count(*) AS staged_rows FROM typed
WHERE starts_with(source_file, 'ontime/') AND ends_with(source_file, '.csv.gz') GROUP BY source_file"""

FOLDER_DATE_MISMATCH_SQL = """
WITH f AS (
  SELECT path, CAST(try_strptime(split_part(substr(path, 8), '/', 1), '%Y-%m-%d') AS DATE) AS folder_date
  FROM landing_files
  WHERE starts_with(path, 'ontime/') AND ends_with(path, '.csv.gz')
    AND regexp_full_match(split_part(substr(path, 8), '/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
s AS (
  SELECT source_file, flightdate FROM (
    SELECT source_file, flightdate, row_number() OVER (PARTITION BY source_file ORDER BY record_no) AS rn
    FROM flight_records) WHERE rn <= 5
)
SELECT f.path, f.folder_date, list_sort(list_distinct(list(s.flightdate) FILTER (WHERE s.flightdate IS NOT NULL))) AS sample_dates,
       'warning' AS severity
FROM f JOIN s ON s.source_file = f.path
WHERE f.folder_date IS NOT NULL
GROUP BY f.path, f.folder_date
HAVING NOT bool_or(coalesce(s.flightdate = strftime(f.folder_date, '%Y-%m-%d'), false))"""

QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
rejected AS (
  SELECT f.path, len(f.names) AS width,
         CASE WHEN len(list_filter({_REQUIRED}, lambda x: NOT list_contains(f.names, x))) > 0 THEN 'missing_columns'
              WHEN s.line_count = 0 THEN 'no_rows'
              WHEN s.max_fields > len(f.names) THEN 'long_line'
              ELSE 'bad_value' END AS reason
  FROM files f JOIN stats s ON s.source_file = f.path
  WHERE f.folder_date IS NOT NULL AND f.path NOT IN (SELECT path FROM accepted)
)
SELECT r.source_file, r.record_no, x.reason, r.n_fields > x.width OR {_BAD_LINE} AS line_bad,
       r.flightdate, r.origin, r.dest, r.depdelayminutes, r.cancelled, r.extra_fields
FROM flight_records r JOIN rejected x ON x.path = r.source_file"""

ORACLE_SQL.update(
    {
        "header_contract": HEADER_CONTRACT_SQL,
        "discover_files": DISCOVER_FILES_SQL,
        "pending_files": PENDING_FILES_SQL,
        "load_retry_report": LOAD_RETRY_REPORT_SQL,
        "reconcile_load_log": RECONCILE_LOAD_LOG_SQL,
        "rows_per_file": ROWS_PER_FILE_SQL,
        "folder_date_mismatch": FOLDER_DATE_MISMATCH_SQL,
        "quarantine_rejected_lines": QUARANTINE_REJECTED_LINES_SQL,
    }
)


MISSING_AIRPORT_CODES_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
known AS (SELECT DISTINCT iata_code AS code FROM airport_directory WHERE iata_code IS NOT NULL AND iata_code <> ''),
o AS (SELECT DISTINCT origin_code AS code FROM typed WHERE origin_code IS NOT NULL
      AND starts_with(source_file, 'ontime/') AND origin_code NOT IN (SELECT code FROM known)),
d AS (SELECT DISTINCT dest_code AS code FROM typed WHERE dest_code IS NOT NULL
      AND starts_with(source_file, 'ontime/') AND dest_code NOT IN (SELECT code FROM known))
SELECT 'origin' AS side, (SELECT count(*) FROM o) AS missing_codes,
       coalesce((SELECT list_sort(list(code)) FROM o), []) AS codes, 'warning' AS severity
UNION ALL
SELECT 'dest', (SELECT count(*) FROM d), coalesce((SELECT list_sort(list(code)) FROM d), []), 'warning'"""

CHECK_STAGED_FLIGHTS_SQL = f"""
WITH {TYPED_FLIGHTS_CTE},
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE flight_dt IS NULL) AS null_dt,
         count(*) FILTER (WHERE source_file IS NULL) AS null_file, min(flight_dt) AS lo, max(flight_dt) AS hi
  FROM typed WHERE starts_with(source_file, 'ontime/')
)
SELECT 'staged_rows' AS "check", 'ontime/' AS subject, CAST(n AS VARCHAR) AS observed, 'error' AS severity, n > 0 AS passed FROM a
UNION ALL SELECT 'null_flight_dt', 'ontime/', CAST(null_dt AS VARCHAR), 'error', null_dt = 0 FROM a
UNION ALL SELECT 'null_source_file', 'ontime/', CAST(null_file AS VARCHAR), 'error', null_file = 0 FROM a
UNION ALL SELECT 'flight_dt_range', 'ontime/',
                 CASE WHEN n > 0 THEN strftime(lo, '%Y-%m-%d') || '..' || strftime(hi, '%Y-%m-%d') ELSE '' END,
                 'info', true FROM a"""

ORACLE_SQL.update(
    {
        "missing_airport_codes": MISSING_AIRPORT_CODES_SQL,
        "check_staged_flights": CHECK_STAGED_FLIGHTS_SQL,
    }
)
