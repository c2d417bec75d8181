"""Explicit input table schemas. Schema inference is never used, so empty tables need no special handling."""

DIM_LOCATION = """
    location_id BIGINT, city STRING, country STRING, latitude DECIMAL(8,5), longitude DECIMAL(8,5),
    timezone STRING, created_at TIMESTAMP
"""

DIM_VARIABLE = """
    variable_id BIGINT, code STRING, name STRING, unit STRING, category STRING, description STRING
"""

DIM_DATE = """
    date_id BIGINT, date DATE, year SMALLINT, quarter SMALLINT, month SMALLINT, month_name STRING,
    day SMALLINT, day_of_week SMALLINT, day_name STRING, is_weekend BOOLEAN
"""

FACT_WEATHER_DAILY = """
    location_id BIGINT, date_id BIGINT, variable_id BIGINT, value DOUBLE, loaded_at TIMESTAMP
"""

VARIABLE_CATALOG = """
    entry_no BIGINT, code STRING, name STRING, unit STRING, category STRING, description STRING
"""

LOCATION_FILES = "file_id BIGINT, file_name STRING, body STRING"

LOCATION_LIST = """
    entry_no BIGINT, city STRING, country STRING, latitude DOUBLE, longitude DOUBLE, timezone STRING
"""

WEATHER_PAYLOADS = """
    payload_id BIGINT, run_id BIGINT, city STRING, country STRING, start_date DATE, end_date DATE,
    fetched_at TIMESTAMP, body STRING, error STRING
"""

MEASUREMENT_LOG = """
    seq BIGINT, batch_id BIGINT, city STRING, country STRING, date DATE, variable_code STRING,
    value DOUBLE, fetched_at TIMESTAMP
"""

FETCH_ATTEMPTS = """
    attempt_id BIGINT, city STRING, country STRING, start_date DATE, end_date DATE, sent_at TIMESTAMP,
    elapsed_ms INT, http_status INT, body STRING
"""

DASHBOARD_REQUESTS = """
    request_id BIGINT, requested_at TIMESTAMP, locations ARRAY<STRING>, variables ARRAY<STRING>,
    start_date DATE, end_date DATE, aggregation STRING
"""

INPUT_TABLES = {
    "dim_location": DIM_LOCATION,
    "dim_variable": DIM_VARIABLE,
    "fact_weather_daily": FACT_WEATHER_DAILY,
    "variable_catalog": VARIABLE_CATALOG,
    "location_files": LOCATION_FILES,
    "location_list": LOCATION_LIST,
    "weather_payloads": WEATHER_PAYLOADS,
    "measurement_log": MEASUREMENT_LOG,
    "fetch_attempts": FETCH_ATTEMPTS,
    "dashboard_requests": DASHBOARD_REQUESTS,
}

# Natural keys. String comparison is exact: sensitive to case, whitespace and Unicode normalization form.
PLACE_KEY = ("city", "country")
REQUEST_KEY = (*PLACE_KEY, "start_date", "end_date")
MEASUREMENT_KEY = (*PLACE_KEY, "date", "variable_code")

# Identifies a time series. Each series has at most one fact row per day, so it always fits in a single task.
SERIES_KEY = ("location_id", "variable_id")
