"""Input schemas and column groups shared across modules."""

YELLOW_TRIPS_SCHEMA = """
    vendorid BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
    passenger_count BIGINT, trip_distance DOUBLE, store_and_fwd_flag STRING,
    pulocationid BIGINT, dolocationid BIGINT, payment_type BIGINT, fare_amount DOUBLE,
    file_month STRING
"""
FHVHV_TRIPS_SCHEMA = """
    hvfhs_license_num STRING, dispatching_base_num STRING, request_datetime TIMESTAMP_NTZ,
    pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ,
    pulocationid BIGINT, dolocationid BIGINT, trip_miles DOUBLE, base_passenger_fare DOUBLE,
    shared_request_flag STRING, file_month STRING
"""

TABLE_SCHEMAS = {
    "weather_responses": """
        response_id BIGINT, location_id STRING, latitude DOUBLE, longitude DOUBLE,
        fetched_at TIMESTAMP_NTZ, start_epoch_s BIGINT, end_epoch_s BIGINT,
        temperature_2m ARRAY<FLOAT>, precipitation ARRAY<FLOAT>
    """,
    "api_requests": "request_id STRING, received_at TIMESTAMP_NTZ, zone_id BIGINT, body STRING",
    "form_entries": """
        entry_id BIGINT, submitted_at TIMESTAMP_NTZ, preset STRING,
        elasticity_text STRING, lag_der_1_text STRING, lag_der_2_text STRING,
        velocity_text STRING, lag_velocity_text STRING,
        temp_text STRING, precip_text STRING, hour_text STRING
    """,
    "scheduled_events": """
        event_id BIGINT, zone_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
        venue STRING, title STRING, expected_crowd INT
    """,
    "zones": "zone_id BIGINT, zone_name STRING, district STRING, location_id STRING",
    "zone_borders": "zone_id BIGINT, neighbour_id BIGINT",
}

PANEL_SCHEMA = """
    zone BIGINT, time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT,
    supply_elasticity DOUBLE, der DOUBLE
"""
LAG_FEATURES_SCHEMA = "lag_der_1 DOUBLE, lag_der_2 DOUBLE, demand_velocity BIGINT, lag_demand_velocity_1 BIGINT"

PANEL_KEY = ["zone", "time_bin"]
COUNT_COLUMNS = ["demand", "supply"]
PANEL_VALUE_COLUMNS = [*COUNT_COLUMNS, "supply_elasticity", "der"]
LABEL_COLUMN = "target_der"
LAG_FEATURES = ["lag_der_1", "lag_der_2", "demand_velocity", "lag_demand_velocity_1"]
DEMAND_LAGS = ["lag_demand_1", "lag_demand_2"]
FEATURE_VALUE_COLUMNS = [*PANEL_VALUE_COLUMNS, LABEL_COLUMN, *LAG_FEATURES]

# The model's nine features, in feature vector order.
FEATURE_GROUPS = {
    "market": ["supply_elasticity", *LAG_FEATURES],
    "weather": ["temp", "precip"],
    "time": ["hour_sin", "hour_cos"],
}
MODEL_FEATURES = [name for group in FEATURE_GROUPS.values() for name in group]
