"""Shared pieces of the expected-result SQL (DuckDB dialect) that tests compare jobs with.

The statements run over views named like the landed tables.  They state
each result the plain way, independent of how the Spark jobs compute it.
"""

# Usable app log lines, one per log_id, with the typed body fields, the
# receive time in epoch ms and its UTC date and hour.
USABLE_LOGS = """
logs AS (
    SELECT log_id, any_value(received_at) AS received_at, any_value(landed_at) AS landed_at,
           any_value(body) AS body
    FROM app_log GROUP BY log_id
),
checked AS (
    SELECT *,
        CASE
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_extract_string(body, '$.type'), '') = '' THEN 'no_type'
            WHEN coalesce(json_extract_string(body, '$.mid'), '') = '' THEN 'no_mid'
        END AS reason,
        epoch_us(received_at) // 1000 AS ts
    FROM logs
),
usable AS (
    SELECT log_id, received_at, landed_at, ts,
        json_extract_string(body, '$.type') AS type,
        json_extract_string(body, '$.mid') AS mid,
        json_extract_string(body, '$.uid') AS uid,
        json_extract_string(body, '$.os') AS os,
        json_extract_string(body, '$.appid') AS appid,
        json_extract_string(body, '$.area') AS area,
        json_extract_string(body, '$.ch') AS ch,
        json_extract_string(body, '$.vs') AS vs,
        json_extract_string(body, '$.evid') AS evid,
        json_extract_string(body, '$.pgid') AS pgid,
        json_extract_string(body, '$.npgid') AS npgid,
        json_extract_string(body, '$.itemid') AS itemid,
        CASE WHEN json_extract_string(body, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic,
        DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
        lpad(CAST(CAST(floor((ts % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour
    FROM checked WHERE reason IS NULL
),
startups AS (SELECT * FROM usable WHERE topic = 'startup'),
events AS (SELECT * FROM usable WHERE topic = 'event')
"""

# The daily-active-device table: earliest launch per (log_date, mid).
DAU = """
dau AS (
    SELECT log_date, mid, uid, os, appid, area, ch, vs, ts, log_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) AS rn
          FROM startups)
    WHERE rn = 1
)
"""

# Routed row changes of the change log, each (seq, pos) once, with values
# of the after-image looked up by column name.
ROW_CHANGES = """
entries AS (
    SELECT seq, any_value(arrival_ts) AS arrival_ts, any_value(table_name) AS table_name,
           any_value(entry_type) AS entry_type, any_value(event_type) AS event_type,
           any_value(rows) AS rows
    FROM db_changelog GROUP BY seq
),
changes AS (
    SELECT seq, arrival_ts, table_name, event_type, u.pos::INTEGER AS pos,
           rows[u.pos].before AS before, rows[u.pos].after AS after
    FROM entries, unnest(generate_series(1, len(rows))) AS u(pos)
    WHERE entry_type = 'ROWDATA'
),
routed AS (
    SELECT *, CASE
        WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
        WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
        WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
    END AS topic
    FROM changes
)
"""


def after(name: str, image: str = "after") -> str:
    """SQL for the value of column ``name`` in a row image."""
    return f"list_filter({image}, lambda c: c.name = '{name}')[1].value"


# Typed orders of the 'order' topic and the order table (latest usable row per id).
ORDERS = f"""
order_rows AS (
    SELECT seq, pos, arrival_ts,
        {after('id')} AS id, {after('user_id')} AS user_id, {after('province_id')} AS province_id,
        {after('order_status')} AS order_status, {after('payment_way')} AS payment_way,
        {after('consignee_tel')} AS consignee_tel, {after('total_amount')} AS total_amount,
        {after('create_time')} AS create_time
    FROM routed WHERE topic = 'order'
),
order_checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(create_time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             THEN TRY_CAST(create_time AS TIMESTAMP) END AS create_ts
    FROM order_rows
),
order_usable AS (
    SELECT * FROM order_checked
    WHERE create_ts IS NOT NULL
      AND (total_amount IS NULL OR total_amount = ''
           OR regexp_full_match(total_amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
),
orders AS (
    SELECT id, user_id, province_id, order_status, payment_way,
        CASE WHEN consignee_tel IS NOT NULL
             THEN substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) END AS consignee_tel,
        CASE WHEN regexp_full_match(total_amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
             THEN TRY_CAST(total_amount AS DECIMAL(16,2)) END AS total_amount,
        create_ts AS create_time, CAST(create_ts AS DATE) AS create_date,
        strftime(create_ts, '%H') AS create_hour, seq
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
          FROM order_usable)
    WHERE rn = 1
)
"""


def with_(*parts: str) -> str:
    """A WITH clause joining the given CTE parts."""
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"
