"""Data model: topic names, allowed values, API response schemas and table schemas.

This library never infers a schema. All reads and writes use the definitions in this module.
"""

from gaugeflow.functions.documents import NUMBER_OR_TEXT, columns_ddl

# Topics that the feeds are published to.
STATIONS_TOPIC = "stations"
LIVE_READINGS_TOPIC = "water-levels"
HISTORICAL_READINGS_TOPIC = "historical-readings"
WARNINGS_TOPIC = "flood-warnings"
AREAS_TOPIC = "flood-areas"
TOPICS = (
    STATIONS_TOPIC,
    LIVE_READINGS_TOPIC,
    HISTORICAL_READINGS_TOPIC,
    WARNINGS_TOPIC,
    AREAS_TOPIC,
)

# Severities of an active warning, most severe first.
SEVERITIES = ("Severe Flood Warning", "Flood Warning", "Flood Alert")

# Severity value of a withdrawn warning.
STOOD_DOWN = "Stood Down"

# Monitoring station types.
STATION_TYPES = (
    "SingleLevel",
    "MultiTraceLevel",
    "Coastal",
    "Groundwater",
    "Meteorological",
)

# Range of physically possible water levels, in metres.
LEVEL_BOUNDS = (-10.0, 50.0)

# Lineage columns, in the sort order used to pick the latest delivery of an item.
DELIVERY_ORDER = (
    "kafka_timestamp",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "item_pos",
)

# Core columns of a cleaned reading.
READING_COLUMNS = ("station_id", "reading_datetime", "water_level")

# API response schemas: JSON key -> (column name, type). See `gaugeflow.functions.documents`.

READING_ITEM_SCHEMA = {
    "station": ("station_uri", "string"),
    "measure": ("measure_uri", "string"),
    "dateTime": ("date_time", "string"),
    "value": ("level_value", "double"),
}

STAGE_SCALE_SCHEMA = {
    "@id": ("scale_uri", "string"),
    "typicalLow": ("typical_low", "double"),
    "typicalHigh": ("typical_high", "double"),
    "maxOnRecord": ("max_on_record", "double"),
}

MEASURE_SCHEMA = {
    "@id": ("measure_uri", "string"),
    "periodSeconds": ("period_seconds", "int"),
    "unitName": ("unit_name", "string"),
}

STATION_ITEM_SCHEMA = {
    "@id": ("station_uri", "string"),
    "label": ("station_label", "string"),
    "riverName": ("river_name", "string"),
    "town": ("town", "string"),
    "catchmentName": ("catchment_name", "string"),
    "lat": ("lat", "double"),
    "long": ("lon", "double"),
    "easting": ("easting", NUMBER_OR_TEXT),
    "northing": ("northing", NUMBER_OR_TEXT),
    "stageScale": ("stage_scale", STAGE_SCALE_SCHEMA),
    "type": ("type_uris", ["string"]),
    "measures": ("measure_list", [MEASURE_SCHEMA]),
    "status": ("status_uri", "string"),
    "dateOpened": ("date_opened", "string"),
    "notation": ("notation", "string"),
    "stationReference": ("station_reference", "string"),
    "RLOIid": ("rloi_id", "string"),
    "wiskiID": ("wiski_id", "string"),
}

WARNING_AREA_SCHEMA = {
    "@id": ("area_uri", "string"),
    "county": ("county", "string"),
    "description": ("description", "string"),
}

WARNING_ITEM_SCHEMA = {
    "@id": ("warning_uri", "string"),
    "severity": ("severity", "string"),
    "severityLevel": ("severity_level", "int"),
    "description": ("description", "string"),
    "eaAreaName": ("ea_area_name", "string"),
    "floodArea": ("flood_area", WARNING_AREA_SCHEMA),
    "isTidal": ("is_tidal", "boolean"),
    "message": ("message_text", "string"),
    "timeRaised": ("time_raised", "string"),
    "timeMessageChanged": ("time_message_changed", "string"),
}

VERTEX_SCHEMA = {"long": ("lon", "double"), "lat": ("lat", "double")}

AREA_ITEM_SCHEMA = {
    **WARNING_AREA_SCHEMA,
    "riverName": ("river_name", "string"),
    "lat": ("lat", "double"),
    "long": ("lon", "double"),
    "boundary": ("boundary", [VERTEX_SCHEMA]),
}

ITEM_SCHEMA_BY_TOPIC = {
    STATIONS_TOPIC: STATION_ITEM_SCHEMA,
    LIVE_READINGS_TOPIC: READING_ITEM_SCHEMA,
    HISTORICAL_READINGS_TOPIC: READING_ITEM_SCHEMA,
    WARNINGS_TOPIC: WARNING_ITEM_SCHEMA,
    AREAS_TOPIC: AREA_ITEM_SCHEMA,
}

RESPONSE_META_SCHEMA = {
    "publisher": ("publisher", "string"),
    "licence": ("licence", "string"),
    "documentation": ("documentation", "string"),
}


def build_response_schema(topic: str) -> dict:
    """Build the schema of a full API response for the given topic."""
    return {
        "@context": ("context", "string"),
        "meta": ("meta", RESPONSE_META_SCHEMA),
        "items": ("items", [ITEM_SCHEMA_BY_TOPIC[topic]]),
    }


def build_envelope_schema(item_schema: dict) -> dict:
    """Build the schema of a message that wraps a single item with its extraction metadata."""
    return {
        "extraction_timestamp": ("extraction_timestamp", "string"),
        "source": ("source", "string"),
        "api_endpoint": ("api_endpoint", "string"),
        "data": ("data", item_schema),
    }


# Inputs.

MESSAGES = """
    msg_offset bigint, topic string, msg_partition int, broker_time timestamp,
    msg_key binary, payload binary"""

API_CALLS = """
    call_id bigint, request_id bigint, attempt int, called_at timestamp, endpoint string,
    query_string string, http_status int, latency_ms int, retry_after_s int, response_body string"""

CATCHMENT_REGIONS = "catchment_name string, region_name string"

ARCHIVE_LINES = "file_id bigint, line_no bigint, file_name string, line_text string"

LEGACY_READINGS = """
    reading_id bigint, station_id string, reading_datetime timestamp, water_level double,
    quality_flag string, entered_at timestamp"""

CHECK_LOG = """
    check_id bigint, layer string, table_name string, check_name string, check_status string,
    record_count bigint, null_count bigint, error_count bigint, check_timestamp timestamp"""

# Bronze.

MONTH = "year int, month int"

MESSAGE_LINEAGE = """
    kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp"""

ITEM_LINEAGE = f"{MESSAGE_LINEAGE}, item_pos int"

BRONZE = f"{MESSAGE_LINEAGE}, json_data string, processing_timestamp timestamp, {MONTH}, day int"

BRONZE_LEGACY = f"{LEGACY_READINGS}, {MONTH}"

JSON_ARCHIVE = (
    f"{MESSAGE_LINEAGE}, date_str string, json_data string, continued array<string>"
)

READING_ITEMS = f"{ITEM_LINEAGE}, {columns_ddl(READING_ITEM_SCHEMA)}"
STATION_ITEMS = f"{ITEM_LINEAGE}, {columns_ddl(STATION_ITEM_SCHEMA)}"
WARNING_ITEMS = f"{ITEM_LINEAGE}, {columns_ddl(WARNING_ITEM_SCHEMA)}"
AREA_ITEMS = f"{ITEM_LINEAGE}, {columns_ddl(AREA_ITEM_SCHEMA)}"

ARCHIVE_READINGS = """
    station_id string, reading_datetime timestamp, water_level double, remark string,
    source_file string, loaded_at timestamp, load_no bigint"""

REJECTED_LINES = (
    "raw_line string, source_file string, loaded_at timestamp, load_no bigint"
)

# Silver. Each row keeps the lineage of its source message so that merges can determine
# whether an incoming record is newer.

SILVER_READINGS = f"""
    station_id string, reading_datetime timestamp, water_level double, {ITEM_LINEAGE}, {MONTH}"""

SILVER_STATIONS = f"""
    station_id string, latitude double, longitude double, station_name string, river_name string,
    town string, easting int, northing int, catchment_name string, station_types array<string>,
    typical_low double, typical_high double, max_on_record_value double, period_seconds int,
    measure_list array<struct<{columns_ddl(MEASURE_SCHEMA)}>>, processed_at timestamp, {ITEM_LINEAGE}"""

SILVER_WARNINGS = f"""
    flood_id string, severity string, severity_level int, description string, ea_area_name string,
    area_id string, county string, area_description string, is_tidal boolean, message_text string,
    time_raised timestamp, time_message_changed timestamp, {ITEM_LINEAGE}"""

SILVER_AREAS = f"""
    area_id string, county string, description string, river_name string, latitude double,
    longitude double, boundary array<struct<lon double, lat double>>, {ITEM_LINEAGE}"""

MEASURE_SERIES = f"""
    station_id string, measure_id string, reading_datetime timestamp, water_level double,
    level_change double, is_declared boolean, period_seconds int, unit_name string, {MONTH}"""

MONTH_ENDS = (
    f"station_id string, reading_datetime timestamp, water_level double, {MONTH}"
)

ML_FEATURES = f"""
    station_id string, reading_datetime timestamp, water_level double, previous_level double,
    level_change double, rolling_avg_3h double, rolling_std_3h double, hour int, day_of_week int,
    is_weekend int, {MONTH}"""

# Gold.

DIM_TIME = """
    time_key int, full_date date, year int, month int, day int, quarter int, month_name string,
    day_name string, is_weekend boolean, season string"""

DIM_STATIONS = """
    station_key string, station_id string, station_name string, latitude double, longitude double,
    river_name string, town string, region string, station_type string, flood_risk_category string,
    typical_low double, typical_high double, max_on_record_value double"""

FACT_WATER_LEVELS = f"""
    station_key string, time_key int, water_level double, reading_datetime timestamp,
    is_high_risk int, is_low_risk int, risk_score double, {MONTH}, loaded_at timestamp"""

FACT_DAILY_SUMMARY = f"""
    station_key string, time_key int, reading_count bigint, avg_water_level double,
    max_water_level double, min_water_level double, stddev_water_level double,
    high_risk_readings bigint, avg_risk_score double, {MONTH}"""

FACT_FLOOD_EVENTS = f"""
    station_key string, event_start timestamp, event_end timestamp, event_duration_hours double,
    reading_count bigint, peak_water_level double, event_severity string, {MONTH}"""

DASHBOARD_SUMMARY = """
    region string, full_date date, avg_level double, max_level double, risk_events bigint"""

RISK_ASSESSMENTS = """
    station_key string, region string, flood_risk_category string, reading_datetime timestamp,
    water_level double, is_high_risk int, risk_score double, level_change double, trend string"""

STATION_SUMMARIES = """
    station_key string, station_name string, river_name string, region string, first_date date,
    last_date date, days_reported bigint, reading_count bigint, min_level double, avg_level double,
    max_level double, high_risk_readings bigint, flood_event_count bigint, flood_hours double"""

RISK_METRICS = f"""
    region string, {MONTH}, stations_reporting bigint, stations_at_risk bigint,
    reading_count bigint, high_risk_percentage double, avg_risk_score double"""

FLOOD_PREDICTIONS = """
    station_id string, hours_ahead int, forecast_hour timestamp, predicted_level double,
    training_pairs bigint"""

LEVEL_FORECASTS = """
    station_id string, reading_datetime timestamp, water_level double, predicted_level double"""

LEVEL_PREDICTIONS = f"""
    station_id string, reading_datetime timestamp, water_level double, next_level double,
    predicted_level double, {MONTH}"""

WARNING_FORECASTS = """
    station_key string, reading_datetime timestamp, warning_probability double,
    predicted_warning int"""

# Operations: logs, metrics and alerts.

FETCH_LOG = f"{API_CALLS}, error string, topic string, outcome string, due_at timestamp"

OUTBOX = """
    response_id string, request_id bigint, endpoint string, due_at timestamp, called_at timestamp,
    queued_at timestamp, topic string, payload binary"""

PUBLISH_LOG = """
    response_id string, request_id bigint, topic string, attempt int, is_sent boolean, error string,
    run_started timestamp"""

LAST_SUCCESSES = "endpoint string, last_success timestamp"

LAYER_RUNS = """
    layer string, rows_in bigint, rows_out bigint, has_failed boolean, started_at timestamp,
    duration_seconds double, rows_per_second double, target_seconds int, within_target boolean,
    error string"""

JOB_RUNS = "job string, started_at timestamp, seconds double, error string"

QUALITY_LOG = f"{CHECK_LOG}, observed double"

INGEST_PROGRESS = """
    topic string, batch_id bigint, row_count bigint, duration_ms bigint, rows_per_second double,
    is_active boolean, error string, recorded_at timestamp"""

INGEST_RATE = f"""
    topic string, window_start timestamp, message_count bigint, payload_bytes bigint, {MONTH}"""

CALL_HEALTH = f"""
    window_start timestamp, call_count bigint, failed_count bigint, rate_limited_count bigint,
    failure_percentage double, avg_latency_ms double, failure_alert boolean,
    rate_limit_alert boolean, {MONTH}"""

FEED_SILENCES = (
    "topic string, silent_from timestamp, silent_until timestamp, silent_minutes double"
)

ACTIVE_INTERVALS = "topic string, start timestamp, end timestamp"

INCIDENTS = """
    alert_kind string, subject string, started_at timestamp, ended_at timestamp,
    duration_minutes double"""

LEVEL_ALERTS = """
    kafka_partition int, kafka_offset bigint, item_pos int, station_id string,
    reading_datetime timestamp, water_level double, threshold double, batch_no bigint"""

LATEST_READINGS = """
    station_id string, reading_datetime timestamp, water_level double, kafka_timestamp timestamp"""

ROUTED_MESSAGES = f"{MESSAGES}, reason string, route string"
