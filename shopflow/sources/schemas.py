"""Fixed schemas of the landed inputs, for streaming reads."""

APP_LOG_DDL = ("log_id BIGINT, received_at TIMESTAMP, landed_at TIMESTAMP, collector STRING, "
               "body STRING")

DB_CHANGELOG_DDL = (
    "seq BIGINT, arrival_ts TIMESTAMP, execute_ts TIMESTAMP, schema_name STRING, table_name STRING, "
    "entry_type STRING, event_type STRING, rows ARRAY<STRUCT<before: ARRAY<STRUCT<name: STRING, "
    "value: STRING>>, after: ARRAY<STRUCT<name: STRING, value: STRING>>>>")
