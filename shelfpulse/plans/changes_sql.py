"""DuckDB SQL equivalents of the CDC queries."""


def _parse_integer_sql(text: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


_ORDER = "order_id, product_id, quantity, total_amount, order_timestamp"

_PARSED = """
SELECT *, document -> '$.payload' AS payload,
       CASE WHEN json_type(payload, '$.op') = 'VARCHAR' THEN payload ->> '$.op' END AS op,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$.after') IS DISTINCT FROM 'OBJECT' THEN 'no_after'
            ELSE 'ok' END AS status
FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM order_messages)
"""

AUDIT_CHANGE_TOPIC = f"""
SELECT partition_no, msg_offset, status, op,
       {_parse_integer_sql("payload ->> '$.after.order_id'")} AS order_id,
       {_parse_integer_sql("payload ->> '$.after.quantity'", "INT")} AS quantity
FROM ({_PARSED})
"""

COUNT_CHANGE_MESSAGES = f"""
SELECT status, op, count(*) AS message_count FROM ({_PARSED}) GROUP BY ALL
"""

STREAM_TOPIC_HEALTH = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, status, count(*) AS message_count,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM ({_PARSED}) GROUP BY ALL
"""

TRACK_MESSAGE_SCHEMA = f"""
WITH fields AS (
    SELECT arrived_at, payload -> '$.after' AS new_row,
           count(*) OVER (PARTITION BY arrived_at::DATE) AS messages,
           unnest(list_distinct(json_keys(new_row) || string_split('{_ORDER}', ', '))) AS field_name
    FROM ({_PARSED}) WHERE status = 'ok'
)
SELECT arrived_at::DATE AS message_day, field_name,
       CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, count(*) / max(messages) AS day_share,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT *, json_type(new_row, '/' || field_name) AS kind FROM fields) GROUP BY ALL
"""

DECODE_ORDER_CHANGES = f"""
SELECT partition_no, msg_offset, arrived_at, op,
       {_parse_integer_sql("payload ->> '$.source.lsn'")} AS lsn,
       {_parse_integer_sql("changed ->> '$.order_id'")} AS order_id,
       {_parse_integer_sql("changed ->> '$.product_id'")} AS product_id,
       {_parse_integer_sql("changed ->> '$.quantity'", "INT")} AS quantity,
       CASE WHEN isfinite(amount) THEN amount END AS total_amount,
       CASE WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(micros) END AS order_timestamp
FROM (
    SELECT *, payload -> (CASE op WHEN 'd' THEN '$.before' ELSE '$.after' END) AS changed,
           try_cast(changed ->> '$.total_amount' AS DOUBLE) AS amount,
           {_parse_integer_sql("changed ->> '$.order_timestamp'")} AS micros
    FROM ({_PARSED}) WHERE op IN ('r', 'c', 'u', 'd')
)
"""

INSERTS = f"FROM ({DECODE_ORDER_CHANGES}) WHERE op = 'c'"

CAPTURE_LAGS = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start,
       epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, arrived_at)) - committed AS lag
FROM (SELECT *, {_parse_integer_sql("payload ->> '$.source.ts_ms'")} AS committed FROM ({_PARSED}))
WHERE op IN ('c', 'u', 'd') AND committed >= 0
"""

_LAST_CHANGES = f"""
SELECT {_ORDER}, op AS last_op, lsn AS last_lsn FROM ({DECODE_ORDER_CHANGES})
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY lsn DESC NULLS LAST, msg_offset DESC, partition_no DESC
) = 1
"""

REPLAY_ORDERS_FROM_TOPIC = f"FROM ({_LAST_CHANGES}) WHERE last_op <> 'd'"

RECONCILE_TOPIC_WITH_SOURCE = f"""
SELECT order_id, CASE
    WHEN t.order_id IS NULL THEN 'not_in_topic'
    WHEN s.order_id IS NOT NULL AND last_op = 'd' THEN 'deleted_in_topic'
    WHEN last_op = 'd' THEN NULL
    WHEN s.order_id IS NULL THEN 'not_in_source'
    WHEN t.product_id IS DISTINCT FROM s.product_id OR t.quantity IS DISTINCT FROM s.quantity
      OR t.order_timestamp IS DISTINCT FROM s.order_timestamp OR t.total_amount IS NULL
      OR abs(t.total_amount - s.total_amount::DOUBLE) > 0.005 THEN 'differs'
    END AS problem, last_op, last_lsn
FROM ({_LAST_CHANGES}) t FULL JOIN source_orders s USING (order_id)
WHERE problem IS NOT NULL
"""

_LOGGED = """
SELECT DISTINCT * FROM change_log
WHERE source_schema = 'public' AND source_table = 'orders' AND op IN ('c', 'u', 'd')
"""

ORDER_CHANGES = f"{_LOGGED} AND order_id IS NOT NULL"

CAPTURE_ORDER_CHANGES = f"""
SELECT 'dbserver1.public.orders' AS topic, order_id, op IS NULL AS tombstone, lsn, op, product_id,
       quantity, total_amount::DOUBLE AS total_amount,
       epoch_us(order_timestamp) AS order_timestamp_us
FROM (
    SELECT 0::BIGINT AS lsn, 'r' AS op, * FROM source_orders
    UNION ALL BY NAME SELECT lsn, op, {_ORDER} FROM ({_LOGGED}) WHERE op <> 'd'
    UNION ALL BY NAME SELECT lsn, op, order_id FROM ({_LOGGED}) WHERE op = 'd'
    UNION ALL BY NAME SELECT order_id FROM ({_LOGGED}) WHERE op = 'd'
)
"""

DIFF_ORDER_SNAPSHOTS = """
SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'c' WHEN n.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.product_id AS before_product_id, o.quantity AS before_quantity,
       o.total_amount AS before_total_amount, o.order_timestamp AS before_order_timestamp,
       n.product_id AS after_product_id, n.quantity AS after_quantity,
       n.total_amount AS after_total_amount, n.order_timestamp AS after_order_timestamp
FROM (
    SELECT DISTINCT * FROM bronze_orders
    WHERE _loaded_at = (SELECT max(_loaded_at) FROM bronze_orders)
) o FULL JOIN source_orders n USING (order_id)
WHERE o.order_id IS DISTINCT FROM n.order_id OR o.product_id IS DISTINCT FROM n.product_id
   OR o.quantity IS DISTINCT FROM n.quantity OR o.total_amount IS DISTINCT FROM n.total_amount
   OR o.order_timestamp IS DISTINCT FROM n.order_timestamp
"""

_ENTRIES = f"""
SELECT *, 'r' AS op FROM source_orders
UNION ALL BY NAME SELECT lsn, committed_at, op, {_ORDER} FROM ({ORDER_CHANGES})
"""

MERGE_CHANGES_INTO_ORDERS = f"""
SELECT {_ORDER}, lsn AS last_lsn FROM ({_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'd'
"""

ORDER_VERSION_HISTORY = f"""
SELECT order_id, (count(*) FILTER (op <> 'd') OVER entries)::INT AS version, op, product_id,
       quantity, total_amount, order_timestamp, committed_at AS valid_from,
       lead(committed_at) OVER entries AS valid_to, lead(op) OVER entries IS NULL AS is_current
FROM ({_ENTRIES})
WINDOW entries AS (PARTITION BY order_id ORDER BY lsn NULLS FIRST)
QUALIFY op <> 'd'
"""

TOPIC_PARTITION_HEALTH = """
SELECT partition_no, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (behind > 0) AS late_messages,
       max(behind) // 1000 AS max_lateness_ms
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER stored AS step,
           epoch_us(max(arrived_at) OVER stored) - epoch_us(arrived_at) AS behind
    FROM order_messages WINDOW stored AS (PARTITION BY partition_no ORDER BY msg_offset)
) GROUP BY ALL
"""
