"""Tests for CDC envelope encoding and decoding. All malformed messages are synthetic."""

import json
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfpulse.operators import envelopes
from shelfpulse.operators.changes import route_changes
from shelfpulse.schemas import CHANGE_LOG, MESSAGES
from tests.support import (
    NOON,
    assert_rows_equal,
    make_envelope,
    create_df,
    message,
    to_epoch_micros,
)

INSERT = make_envelope(
    "c", 5, order_id=4, product_id=1, quantity=10, total_amount=250.0
)

EDGE_CASE_VALUES = [
    INSERT,
    b" \n" + INSERT + b"\t",
    None,
    *(
        b"",
        b" ",
        b"{bad",
        b"\xff\xfe",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{}",
        b"{},{}",
    ),
    *(
        INSERT + suffix
        for suffix in (b"x", b"}", b"]", b"]}", b",", b',"more":1', b'],"x":[1', INSERT)
    ),
    b"[" + INSERT + b"]",
    b"\xef\xbb\xbf" + INSERT,
    INSERT.replace(b'"', b"'"),
    INSERT.replace(b"250.0", b"NaN"),
    INSERT.replace(b"source", b"sour\xc3"),
    INSERT.replace(b"source", b"sour\nce"),
    INSERT.replace(b"payload", b"Payload"),
    *(
        INSERT.replace(b": 10,", b": %b," % quantity)
        for quantity in (
            b'"10"',
            b"10.0",
            b"1e1",
            b"010",
            b"true",
            b"tru",
            b"[10]",
            b"2147483648",
        )
    ),
    *(
        INSERT.replace(b'"c"', op)
        for op in (b'"C"', b'"5"', b"5", b'["c"]', b"null", b'"\\u0063"')
    ),
    b'{"payload": {"after": [1, {"quantity": 2}], "op": "c"}}',
    b'{"payload": {"after": "", "op": "u"}}',
    b'{"payload": "{\\"op\\": \\"c\\"}"}',
    b'{"op": "d", "after": {"quantity": 9}, "payload": {"op": "c", "after": {}}}',
    b'1],"values":[' + INSERT,
    INSERT + b',{"_end_of_message":1}]} junk',
    b'{"x": 1, "x": 2, "payload": {"op": "C", "after": {}}}',
    b'{"payload": {"op": {"x": 1, "x": 2}, "after": {}}}',
]


def audit_with_python(value: bytes | None) -> tuple:
    """Return the expected status, op, order ID and quantity using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def get_field(parent, name):
        return parent.get(name) if isinstance(parent, dict) else None

    def parse_int(raw, bits):
        if type(raw) in (int, str) and re.fullmatch("-?[0-9]+", str(raw)):
            return (
                int(raw) if -(2 ** (bits - 1)) <= int(raw) < 2 ** (bits - 1) else None
            )
        return None

    if value is None:
        return "tombstone", None, None, None
    try:
        document = json.loads(value.decode(), parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "malformed", None, None, None
    op, after = (get_field(document.get("payload"), name) for name in ("op", "after"))
    return (
        "ok" if isinstance(after, dict) else "no_after",
        op if isinstance(op, str) else None,
        parse_int(get_field(after, "order_id"), 64),
        parse_int(get_field(after, "quantity"), 32),
    )


def make_messages(spark, values):
    return create_df(
        spark,
        [message(offset, 0, value) for offset, value in enumerate(values)],
        MESSAGES,
    )


def assert_audit_matches_reference(spark, values):
    audit_rows = envelopes.audit_changes(make_messages(spark, values)).collect()
    actual = {
        row.msg_offset: (row.status, row.op, row.order_id, row.quantity)
        for row in audit_rows
    }
    for offset, value in enumerate(values):
        assert actual[offset] == audit_with_python(value), value
    inserts = envelopes.extract_inserted_orders(make_messages(spark, values)).collect()
    assert {row.msg_offset for row in inserts} == {
        n for n, row in actual.items() if row[1] == "c"
    }


def test_audit_matches_strict_parser_on_edge_cases(spark):
    assert_audit_matches_reference(spark, EDGE_CASE_VALUES)


def test_audit_handles_truncation_and_single_byte_corruption(spark):
    positions = range(len(INSERT))
    truncated = [INSERT[:pos] for pos in positions]
    replacements = [bytes([byte]) for byte in b'{}[]",:\\x0'] + [b""]
    corrupted = [
        INSERT[:pos] + replacement + INSERT[pos + 1 :]
        for pos in positions
        for replacement in replacements
    ]
    assert_audit_matches_reference(spark, truncated + corrupted)


FIELD_NAMES = st.sampled_from(
    ["payload", "after", "op", "order_id", "quantity", "other"]
)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.sampled_from(["c", "", "12"])
)
ANY_JSON = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(FIELD_NAMES, inner),
    max_leaves=6,
)
PAYLOADS = st.dictionaries(
    FIELD_NAMES, ANY_JSON | st.dictionaries(FIELD_NAMES, ANY_JSON)
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        ANY_JSON | st.fixed_dictionaries({"payload": PAYLOADS}),
        min_size=10,
        max_size=30,
    )
)
def test_audit_handles_arbitrary_json(spark, documents):
    assert_audit_matches_reference(
        spark, [json.dumps(document).encode() for document in documents]
    )


def test_counts_cover_every_message(spark):
    values = [INSERT, INSERT, make_envelope("d", order_id=4), None, b"{bad", b"{}"]
    assert_rows_equal(
        envelopes.count_changes(envelopes.audit_changes(make_messages(spark, values))),
        [
            ("ok", "c", 2),
            ("no_after", "d", 1),
            ("tombstone", None, 1),
            ("malformed", None, 1),
            ("no_after", None, 1),
        ],
    )


def test_inferred_field_types_match_python_parser(spark):
    edge_case_json = rb"""{"a": 1, "\u0061": "1", "": [{"b": 1, "b": 2}], "q\"\\": "{\"", "o": {"s": "x"},
        "quantity": null, "t": true, "f": false, "n": -1e999,
        "Order_id": "%b"}""" % (
        b"\\n" * 40_000
    )
    values = [
        *EDGE_CASE_VALUES,
        b'{"after": {"no": 1}, "payload": {"after": %b}}' % edge_case_json,
    ]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = []
    for value in (value for value in values if audit_with_python(value)[0] == "ok"):
        row = json.loads(value)["payload"]["after"]
        field_types = {
            name: type_names.get(type(field), "number") for name, field in row.items()
        }
        expected += (
            dict.fromkeys(envelopes.ORDER_FIELDS.names, "absent") | field_types
        ).items()
    assert_rows_equal(
        envelopes.infer_field_types(make_messages(spark, values)).drop("arrived_at"),
        expected,
    )


def test_invalid_or_out_of_range_fields_decode_to_null(spark):
    values = [
        make_envelope(
            "u",
            "7",
            order_id="1",
            total_amount="1.5e2",
            order_timestamp=to_epoch_micros(NOON),
        ),
        make_envelope(
            "r", 2**63, order_id=2**63 - 1, total_amount="NaN", order_timestamp=2**62
        ),
        make_envelope(
            "c", 1.5, order_id=2**63, total_amount="5d", order_timestamp="soon"
        ),
        make_envelope("d", 9, order_id=3, total_amount=10**400),
        b'{"payload": {"op": "c", "before": {"order_id": 8}, "source": 5}}',
    ]
    decoded_df = envelopes.decode_changes(make_messages(spark, values))
    assert_rows_equal(
        decoded_df.select("op", "lsn", "order_id", "total_amount", "order_timestamp"),
        [
            ("u", 7, 1, 150.0, NOON),
            ("r", None, 2**63 - 1, None, None),
            ("c", None, None, None, None),
            ("d", 9, 3, None, None),
            ("c", None, None, None, None),
        ],
    )


def encode_changes(spark, changes):
    log_rows = [
        (lsn, NOON, "public", "orders", op, *row)
        for lsn, (op, *row) in enumerate(changes)
    ]
    return envelopes.encode_envelope(
        route_changes(create_df(spark, log_rows, CHANGE_LOG)), ["order_id"]
    )


def test_delete_contains_only_key_and_is_followed_by_tombstone(spark):
    changes = [
        ("c", 4, None, 2, Decimal("99999999.99"), NOON),
        ("d", 4, 1, 2, None, NOON),
    ]
    insert, delete, tombstone = (
        encode_changes(spark, changes).orderBy("position").collect()
    )
    ts_ms = to_epoch_micros(NOON) // 1000
    key_only = dict.fromkeys(envelopes.ORDER_FIELDS.names) | {"order_id": 4}
    row = key_only | {
        "quantity": 2,
        "total_amount": 99999999.99,
        "order_timestamp": to_epoch_micros(NOON),
    }
    source = {"schema": "public", "table": "orders", "lsn": 0, "ts_ms": ts_ms}
    assert json.loads(insert.msg_value) == {
        "payload": {
            "before": None,
            "after": row,
            "source": source,
            "op": "c",
            "ts_ms": ts_ms,
        }
    }
    payload = json.loads(delete.msg_value)["payload"]
    assert (payload["before"], payload["after"]) == (key_only, None)
    assert tombstone.msg_value is None
    assert (
        insert.msg_key
        == delete.msg_key
        == tombstone.msg_key
        == b'{"payload":{"order_id":4}}'
    )


IDS = st.integers(-(2**63), 2**63 - 1)
CHANGES = st.tuples(
    st.sampled_from("cu"),
    IDS,
    st.none() | IDS,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.decimals("-99999999.99", "99999999.99", places=2),
    st.none() | st.datetimes(),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(CHANGES, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, changes):
    broker_columns = {"msg_offset": col("position"), "partition_no": lit(0)}
    decoded_df = envelopes.decode_changes(
        encode_changes(spark, changes).withColumns(broker_columns)
    ).orderBy("lsn")
    rows = decoded_df.select("op", *envelopes.ORDER_FIELDS.names).collect()
    assert [tuple(row) for row in rows] == [
        (*leading_fields, None if amount is None else float(amount), timestamp)
        for *leading_fields, amount, timestamp in changes
    ]
