"""Encode and decode JSON envelopes for change data capture (CDC) events.

A message value is ``{"payload": {"before", "after", "source", "op", "ts_ms"}}``. The op is ``r``
for a snapshot read, ``c`` for an insert, ``u`` for an update and ``d`` for a delete, which is
followed by a tombstone: the same key with a null value.

Decoding supports batch and streaming DataFrames and never fails on malformed messages. Valid
messages are parsed once, reading only the requested fields.
"""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.rows import any_of
from shelfpulse.functions.times import epoch_micros, epoch_millis, from_epoch_micros
from shelfpulse.schemas import DOUBLE, ID, INT, TEXT, TIME, schema_of

CHANGE_OPS = ("r", "c", "u", "d")
CHANGE_METADATA = (
    "lsn",
    "committed_at",
    "source_schema",
    "source_table",
    "op",
    "topic",
)
MESSAGE_ID = ("partition_no", "msg_offset")
ORDER_FIELDS = schema_of(
    order_id=ID, product_id=ID, quantity=INT, total_amount=DOUBLE, order_timestamp=TIME
)

_WIRE_TYPES = {
    **{
        field.name: ID if field.dataType == TIME else field.dataType
        for field in ORDER_FIELDS
    },
    "lsn": ID,
    "ts_ms": ID,
}
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# The insert op has two JSON encodings. Messages containing neither can be skipped before parsing.
_INSERT_OP_LITERALS = ('"c"', r'"\u0063"')
_KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Messages are parsed inside a wrapper object. Random field names prevent them from spoofing it.
_FRAME, _END_MARK = (f"{name}_{uuid4().hex[:16]}" for name in ("frame", "end"))
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_SNAPSHOT_POSITION = -(2**62)


def encode_envelope(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize routed changes as keyed JSON messages, with a tombstone after each delete.

    Decimals are encoded as doubles and timestamps as epoch microseconds. Messages use the commit
    timestamp, and ``position`` defines the publish order: snapshot rows, then log changes.
    """
    fields = [f for f in changes.schema if f.name not in CHANGE_METADATA]
    values = {f.name: _to_wire(f) for f in fields}
    is_delete = col("op") == "d"
    commit_ts_ms = epoch_millis(col("committed_at")).alias("ts_ms")
    key = struct(*(values[name].alias(name) for name in keys))
    key_only_row = struct(
        *(when(lit(n in keys), v).alias(n) for n, v in values.items())
    )
    payload = struct(
        when(is_delete, key_only_row).alias("before"),
        when(~is_delete, struct(*(v.alias(n) for n, v in values.items()))).alias(
            "after"
        ),
        struct(
            col("source_schema").alias("schema"),
            col("source_table").alias("table"),
            "lsn",
            commit_ts_ms,
        ).alias("source"),
        "op",
        commit_ts_ms,
    )
    position = when(
        col("op") == "r", monotonically_increasing_id() + _SNAPSHOT_POSITION
    )
    tombstone_flags = when(is_delete, lit([False, True])).otherwise(lit([False]))
    return changes.withColumn("tombstone", explode(tombstone_flags)).select(
        "topic",
        position.otherwise(2 * col("lsn") + col("tombstone").cast("int")).alias(
            "position"
        ),
        col("committed_at").alias("arrived_at"),
        _to_message(key).alias("msg_key"),
        when(~col("tombstone"), _to_message(payload)).alias("msg_value"),
    )


def _to_wire(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DecimalType):
        return value.cast("double")
    return epoch_micros(value) if field.dataType == TIME else value


def _to_message(payload: Column) -> Column:
    return to_json(struct(payload.alias("payload")), _KEEP_NULLS).cast("binary")


def unwrap_payload(messages: DataFrame, **parts: Sequence[str]) -> DataFrame:
    """Add ``readable``, ``op``, and a struct of numeric fields for each requested payload part.

    ``unwrap_payload(messages, after=["quantity"])`` reads ``payload.after.quantity``. A message is
    readable if it is valid UTF-8 containing exactly one JSON object. A field is null unless it is
    a quoted or unquoted number of the expected type. A part is null if it is missing or not an
    object. All payload columns are null for unreadable messages.
    """

    def extract_message(parsed: Column) -> Column:
        # Type mismatches also mark a record as corrupt, so reparse those few messages leniently.
        is_valid = parsed["damaged"].isNull()
        return when(is_valid, _extract_single_object(parsed)).otherwise(
            _parse_leniently(parts)
        )

    message = _evaluate_once(_parse_message(parts, _WIRE_TYPES), extract_message)
    # The generator blocks predicate pushdown, which would duplicate the parsing in every filter.
    return messages.withColumn("_message", explode(array(message))).select(
        *messages.columns,
        col("_message").isNotNull().alias("readable"),
        "_message.payload.*",
    )


def _parse_leniently(parts: Mapping[str, Sequence[str]]) -> Column:
    """Parse fields as strings and cast them individually. Return null for invalid JSON."""

    def cast_fields(message: Column) -> Column:
        payload = message["payload"]
        typed_parts = (
            _cast_payload_part(payload[part], names).alias(part)
            for part, names in parts.items()
        )
        typed_payload = struct(payload["op"].alias("op"), *typed_parts)
        return when(message.isNotNull(), struct(typed_payload.alias("payload")))

    is_json = from_json(_wrap_with_sentinel(), schema_of(damaged=TEXT), _STRICT_JSON)[
        "damaged"
    ].isNull()
    untyped_message = _evaluate_once(
        _parse_message(parts, dict.fromkeys(_WIRE_TYPES, TEXT)), _extract_single_object
    )
    return when(is_json, _evaluate_once(untyped_message, cast_fields))


def _cast_payload_part(raw_part: Column, names: Sequence[str]) -> Column:
    def parse_number(name: str) -> Column:
        text = raw_part[name]
        return when(
            text.rlike(_NUMBER_PATTERN), text.try_cast(_WIRE_TYPES[name])
        ).alias(name)

    return when(raw_part.isNotNull(), struct(*map(parse_number, names)))


def _parse_message(
    parts: Mapping[str, Sequence[str]], types: Mapping[str, DataType]
) -> Column:
    part_schemas = {
        part: schema_of(**{n: types[n] for n in names}) for part, names in parts.items()
    }
    element_schema = schema_of(
        payload=schema_of(op=TEXT, **part_schemas), **{_END_MARK: INT}
    )
    wrapper_schema = schema_of(**{_FRAME: ArrayType(element_schema)}, damaged=TEXT)
    return from_json(_wrap_with_sentinel(), wrapper_schema, _STRICT_JSON)


def _wrap_with_sentinel() -> Column:
    """Wrap the message in a JSON array, followed by a sentinel element.

    Spark's parser ignores content after the first value. Wrapping forces it to parse every byte.
    """
    return concat(
        lit(f'{{"{_FRAME}":['), _message_text(), lit(f',{{"{_END_MARK}":1}}]}}')
    )


def _extract_single_object(parsed: Column) -> Column:
    elements = parsed[_FRAME]
    is_single_value = (size(elements) == 2) & get(elements, 1)[_END_MARK].isNotNull()
    return when(is_single_value, get(elements, 0).dropFields(_END_MARK))


def _message_text() -> Column:
    return try_validate_utf8(col("msg_value").cast("string"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def filter_ops(events: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Return events whose op exactly matches one of ``ops`` (inserts by default)."""
    return events.filter(col("op").isin(*ops))


def order_fields(
    row: Column, names: Sequence[str] = tuple(ORDER_FIELDS.names)
) -> list[Column]:
    """Return typed order columns from an unwrapped ``before`` or ``after`` struct."""
    return [
        _from_wire(row[name], ORDER_FIELDS[name].dataType).alias(name) for name in names
    ]


def _from_wire(value: Column, data_type: DataType) -> Column:
    if data_type == TIME:
        return from_epoch_micros(value)
    return finite_or_null(value) if data_type == DOUBLE else value


def extract_after(events: DataFrame) -> DataFrame:
    """Select the message ID, arrival time and typed ``after`` fields of each unwrapped event."""
    names = events.schema["after"].dataType.names
    return events.select(*MESSAGE_ID, "arrived_at", *order_fields(col("after"), names))


def extract_inserted_orders(
    messages: DataFrame, fields: Sequence[str] = ("product_id", "quantity")
) -> DataFrame:
    """Return one row with ``fields`` per insert message, skipping all other messages."""
    text = col("msg_value").cast("string")
    candidates = messages.filter(any_of(map(text.contains, _INSERT_OP_LITERALS)))
    return extract_after(filter_ops(unwrap_payload(candidates, after=fields)))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode each change event into a typed row, using the ``before`` image for deletes."""
    names = ORDER_FIELDS.names
    events = unwrap_payload(messages, before=names, after=names, source=["lsn"])
    row = when(col("op") == "d", col("before")).otherwise(col("after"))
    changes = filter_ops(events, CHANGE_OPS)
    return changes.select(
        *MESSAGE_ID, "arrived_at", "op", "source.lsn", *order_fields(row)
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode each message into its key's order ID, its ``after`` fields and a tombstone flag."""
    names = [name for name in ORDER_FIELDS.names if name != "order_id"]
    key = from_json(
        col("msg_key").cast("string"), schema_of(payload=schema_of(order_id=ID))
    )
    return unwrap_payload(messages, after=names, source=["lsn"]).select(
        "topic",
        key["payload"]["order_id"].alias("order_id"),
        col("msg_value").isNull().alias("tombstone"),
        "source.lsn",
        "op",
        *order_fields(col("after"), names),
    )


def audit_changes(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``op``, ``order_id`` and ``quantity`` to every message, even if malformed.

    The status is ``tombstone``, ``malformed``, ``no_after`` (no ``after`` image) or ``ok``.
    """
    fields = ["order_id", "quantity"]
    status = (
        when(col("msg_value").isNull(), "tombstone")
        .when(~col("readable"), "malformed")
        .when(col("after").isNull(), "no_after")
        .otherwise("ok")
    )
    # 5 and "5" parse to the same string, so check the JSON type of unrecognized ops separately.
    raw_op = from_json(_message_text(), "payload struct<op variant>")["payload"]["op"]
    is_string_op = col("op").isin(*CHANGE_OPS) | (schema_of_variant(raw_op) == "STRING")
    return unwrap_payload(messages, after=fields).select(
        *messages.columns,
        status.alias("status"),
        when(is_string_op, col("op")).alias("op"),
        *order_fields(col("after"), fields),
    )


def count_changes(audit: DataFrame) -> DataFrame:
    """Count audited messages by status and op."""
    return audit.groupBy("status", "op").agg(count("*").alias("message_count"))


def infer_field_types(messages: DataFrame) -> DataFrame:
    """Return ``arrived_at``, ``field_name`` and ``json_type`` per message and ``after`` field.

    For duplicate keys, the last value is used. Missing order fields have the type ``absent``.
    """
    with_after = unwrap_payload(messages, after=["order_id"]).filter(
        col("after").isNotNull()
    )
    # Prefix every key and string with "s" so a value's first character identifies its JSON type.
    prefixed_json = regexp_replace(_message_text(), _JSON_STRING, '"s$1"')
    after_map = from_json(prefixed_json, "spayload struct<safter map<string, string>>")[
        "spayload"
    ]["safter"]
    reversed_entries = with_after.select(
        "arrived_at", reverse(map_entries(after_map)).alias("fields")
    )

    expected_keys = lit([f"s{name}" for name in ORDER_FIELDS.names])
    exploded = reversed_entries.withColumn(
        "name", explode(array_union("fields.key", expected_keys))
    )
    position = array_position("fields.key", col("name")).cast("int")
    value = get("fields.value", position - 1)
    json_type = when(position == 0, "absent").when(value.isNull(), "null")
    for first_char, name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(value.startswith(first_char), name)
    field_name = substr("name", lit(2)).alias("field_name")
    return exploded.select(
        "arrived_at", field_name, json_type.otherwise("number").alias("json_type")
    )
