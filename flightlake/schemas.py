"""Column names and types of every layer of the flight warehouse.

Inputs arrive as text.  Staging types them, the facts enrich them and the
marts aggregate them.  Keeping the names in one place lets every job select
exactly the columns it needs, which is what lets Spark prune the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Required flight file columns, as normalised (trimmed, lower-cased) header names.
RAW_FLIGHT_COLUMNS = [
    "flightdate",
    "reporting_airline",
    "tail_number",
    "flight_number_reporting_airline",
    "origin",
    "dest",
    "distance",
    "crsdeptime",
    "deptime",
    "crsarrtime",
    "arrtime",
    "wheelsoff",
    "wheelson",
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
    "cancellationcode",
]

# Raw name -> staging name, in staging column order.  None marks the columns
# derived from flightdate (year and month).
STAGING_NAMES = {
    "flightdate": "flight_dt",
    "reporting_airline": "carrier_code",
    "tail_number": "tail_num",
    "flight_number_reporting_airline": "carrier_flight_number",
    "origin": "origin_code",
    "dest": "dest_code",
    "distance": "distance",
    "crsdeptime": "scheduled_dep_tm",
    "deptime": "actual_dep_tm",
    "crsarrtime": "scheduled_arr_tm",
    "arrtime": "actual_arr_tm",
    "wheelsoff": "wheels_off_tm",
    "wheelson": "wheels_on_tm",
    "depdelayminutes": "dep_delay_min",
    "arrdelayminutes": "arr_delay_min",
    "taxiout": "taxi_out_min",
    "taxiin": "taxi_in_min",
    "carrierdelay": "carrier_delay_min",
    "weatherdelay": "weather_delay_min",
    "nasdelay": "nas_delay_min",
    "securitydelay": "security_delay_min",
    "lateaircraftdelay": "late_aircraft_min",
    "cancelled": "cancelled",
    "cancellationcode": "cancellation_code",
}

# Raw columns that must hold a plain decimal when not NULL.
DECIMAL_RAW_COLUMNS = [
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
]
# cancelled must be a plain decimal too; it is typed as a flag.
NUMERIC_RAW_COLUMNS = DECIMAL_RAW_COLUMNS + ["cancelled"]

# The five delay causes, in the order that decides the delay reason code.
CAUSE_COLUMNS = [
    "carrier_delay_min",
    "weather_delay_min",
    "nas_delay_min",
    "security_delay_min",
    "late_aircraft_min",
]
CAUSE_CODES = ["CARRIER", "WEATHER", "NAS", "SECURITY", "LATE_AIRCRAFT"]
# Mart column names of the five cause means, in cause order.
CAUSE_MEAN_NAMES = [
    "avg_carrier_delay_min",
    "avg_weather_delay_min",
    "avg_nas_delay_min",
    "avg_security_delay_min",
    "avg_late_aircraft_min",
]

DEC = T.DecimalType(12, 2)
COORD = T.DecimalType(12, 8)

TYPED_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_dt", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("tail_num", T.StringType()),
        T.StructField("carrier_flight_number", T.StringType()),
        T.StructField("origin_code", T.StringType()),
        T.StructField("dest_code", T.StringType()),
        T.StructField("distance", DEC),
        T.StructField("scheduled_dep_tm", T.StringType()),
        T.StructField("actual_dep_tm", T.StringType()),
        T.StructField("scheduled_arr_tm", T.StringType()),
        T.StructField("actual_arr_tm", T.StringType()),
        T.StructField("wheels_off_tm", T.StringType()),
        T.StructField("wheels_on_tm", T.StringType()),
        T.StructField("dep_delay_min", DEC),
        T.StructField("arr_delay_min", DEC),
        T.StructField("taxi_out_min", DEC),
        T.StructField("taxi_in_min", DEC),
        T.StructField("carrier_delay_min", DEC),
        T.StructField("weather_delay_min", DEC),
        T.StructField("nas_delay_min", DEC),
        T.StructField("security_delay_min", DEC),
        T.StructField("late_aircraft_min", DEC),
        T.StructField("cancelled", T.BooleanType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
    ]
)
TYPED_FLIGHT_COLUMNS = TYPED_FLIGHT_SCHEMA.fieldNames()

STAGED_FLIGHT_SCHEMA = T.StructType(
    TYPED_FLIGHT_SCHEMA.fields
    + [
        T.StructField("flight_raw_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
STAGED_FLIGHT_COLUMNS = STAGED_FLIGHT_SCHEMA.fieldNames()

AIRPORT_TEXT_COLUMNS = [
    "ident",
    "type",
    "name",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "scheduled_service",
    "icao_code",
    "iata_code",
    "gps_code",
    "local_code",
    "home_link",
    "wikipedia_link",
    "keywords",
]
# Columns an airport directory file must carry (names are case-sensitive).
AIRPORT_REQUIRED_COLUMNS = [
    "id",
    "ident",
    "type",
    "name",
    "latitude_deg",
    "longitude_deg",
    "elevation_ft",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "scheduled_service",
    "icao_code",
    "iata_code",
    "gps_code",
    "local_code",
    "home_link",
    "wikipedia_link",
    "keywords",
]

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_dk", T.LongType()),
        T.StructField("airport_id", T.LongType()),
        T.StructField("ident", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude_deg", COORD),
        T.StructField("longitude_deg", COORD),
        T.StructField("elevation_ft", T.IntegerType()),
        T.StructField("continent", T.StringType()),
        T.StructField("iso_country", T.StringType()),
        T.StructField("iso_region", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("scheduled_service", T.StringType()),
        T.StructField("icao_code", T.StringType()),
        T.StructField("iata_code", T.StringType()),
        T.StructField("gps_code", T.StringType()),
        T.StructField("local_code", T.StringType()),
        T.StructField("home_link", T.StringType()),
        T.StructField("wikipedia_link", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [T.StructField("iata_code", T.StringType()), T.StructField("timezone", T.StringType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("flow_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("flight_dt", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()

_FACT_COMMON_HEAD = [
    T.StructField("carrier_code", T.StringType()),
    T.StructField("carrier_flight_number", T.StringType()),
    T.StructField("tail_num", T.StringType()),
    T.StructField("origin_airport_dk", T.LongType()),
    T.StructField("dest_airport_dk", T.LongType()),
    T.StructField("origin_country", T.StringType()),
    T.StructField("dest_country", T.StringType()),
    T.StructField("flight_type", T.StringType()),
    T.StructField("origin_airport_type", T.StringType()),
    T.StructField("distance", DEC),
]

PERFORMED_SCHEMA = T.StructType(
    [T.StructField("flight_dttm_local", T.TimestampNTZType())]
    + _FACT_COMMON_HEAD
    + [
        T.StructField("dep_delay_min", DEC),
        T.StructField("delay_reasons_code", T.StringType()),
    ]
    + [T.StructField(c, DEC) for c in CAUSE_COLUMNS]
    + [T.StructField("processed_dttm", T.TimestampType())]
)
PERFORMED_COLUMNS = PERFORMED_SCHEMA.fieldNames()

CANCELLED_SCHEMA = T.StructType(
    [T.StructField("sched_dttm_local", T.TimestampNTZType())]
    + _FACT_COMMON_HEAD
    + [
        T.StructField("cancelled", T.BooleanType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("processed_dttm", T.TimestampType()),
    ]
)
CANCELLED_COLUMNS = CANCELLED_SCHEMA.fieldNames()

PERFORMED_KEY = ["carrier_flight_number", "flight_dttm_local", "origin_airport_dk"]
CANCELLED_KEY = ["carrier_flight_number", "sched_dttm_local", "origin_airport_dk"]

CALENDAR_KEYS = ["flight_date", "flight_hour", "flight_day_of_week"]
DELAY_MART_KEYS = CALENDAR_KEYS + [
    "carrier_code",
    "origin_airport_dk",
    "origin_airport_type",
    "flight_range",
]
DELAY_MEASURES = [
    "total_flights",
    "total_delayed_flights",
    "avg_delay_mins",
    "delayed_pct",
] + CAUSE_MEAN_NAMES
CANCEL_MART_KEYS = CALENDAR_KEYS + [
    "carrier_code",
    "origin_airport_dk",
    "origin_airport_type",
    "cancellation_code",
]

DELAY_MART_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("flight_hour", T.IntegerType()),
        T.StructField("flight_day_of_week", T.IntegerType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("origin_airport_dk", T.LongType()),
        T.StructField("origin_airport_type", T.StringType()),
        T.StructField("flight_range", T.StringType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("total_delayed_flights", T.LongType()),
        T.StructField("avg_delay_mins", DEC),
        T.StructField("delayed_pct", DEC),
    ]
    + [T.StructField(c, DEC) for c in CAUSE_MEAN_NAMES]
    + [T.StructField("processed_dttm", T.TimestampType())]
)

CANCEL_MART_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("flight_hour", T.IntegerType()),
        T.StructField("flight_day_of_week", T.IntegerType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("origin_airport_dk", T.LongType()),
        T.StructField("origin_airport_type", T.StringType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("total_cancelled_flights", T.LongType()),
        T.StructField("processed_dttm", T.TimestampType()),
    ]
)

# Logical layer table name -> schema.  These are the eight warehouse tables.
STAGING_RAW_TABLE = "stg.flights_raw"
AIRPORTS_TABLE = "stg.airports"
LEDGER_TABLE = "meta.etl_load_log"
ZONES_TABLE = "dds.airports_timezones"
PERFORMED_TABLE = "dds.flights_performed"
CANCELLED_TABLE = "dds.flights_cancelled"
DELAY_MART_TABLE = "dm.flight_delays"
CANCEL_MART_TABLE = "dm.flight_cancellations"

LAYER_SCHEMAS = {
    STAGING_RAW_TABLE: STAGED_FLIGHT_SCHEMA,
    AIRPORTS_TABLE: AIRPORT_SCHEMA,
    LEDGER_TABLE: LEDGER_SCHEMA,
    ZONES_TABLE: ZONE_SCHEMA,
    PERFORMED_TABLE: PERFORMED_SCHEMA,
    CANCELLED_TABLE: CANCELLED_SCHEMA,
    DELAY_MART_TABLE: DELAY_MART_SCHEMA,
    CANCEL_MART_TABLE: CANCEL_MART_SCHEMA,
}

# Ledger flow of the staging loader, and the statuses it records.
STAGING_FLOW = "stg_flights_raw"
SUCCESS = "success"
ERROR = "error"

# Landing layout: flight files sit under <root>/<yyyy-mm-dd>/ and end with this suffix.
LANDING_PREFIX = "ontime/"
FLIGHT_FILE_SUFFIX = ".csv.gz"
