"""Schemas for the shop tables. Timestamps are timezone-naive and interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BYTES = BinaryType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_ORDER = dict(
    order_id=ID, product_id=ID, quantity=INT, total_amount=MONEY, order_timestamp=TIME
)

PRODUCTS = schema_of(product_id=ID, name=TEXT, base_price=MONEY, category=TEXT)
ORDERS = schema_of(**_ORDER)
BRONZE_ORDERS = schema_of(**_ORDER, _loaded_at=TIME)
PRODUCT_INTAKE = schema_of(
    line_id=ID, product_id=ID, name=TEXT, base_price=TEXT, category=TEXT
)
ORDER_INTAKE = schema_of(
    line_id=ID,
    order_id=ID,
    product_id=ID,
    quantity=TEXT,
    total_amount=TEXT,
    order_timestamp=TIME,
)
CHANGE_LOG = schema_of(
    lsn=ID, committed_at=TIME, source_schema=TEXT, source_table=TEXT, op=TEXT, **_ORDER
)
MESSAGES = schema_of(
    msg_offset=ID,
    partition_no=ID,
    topic=TEXT,
    arrived_at=TIME,
    msg_key=BYTES,
    msg_value=BYTES,
)
PRODUCT_STATS = schema_of(
    product_id=ID, avg_quantity=DOUBLE, window_start=TIME, window_end=TIME
)
FEATURE_REQUESTS = schema_of(
    request_id=ID, order_id=ID, product_id=ID, event_timestamp=TIME
)
PRICE_REQUESTS = schema_of(
    request_id=ID,
    product_id=ID,
    requested_at=TIME,
    avg_quantity=DOUBLE,
    hour_of_day=INT,
)
TRAINING_BASELINE = schema_of(product_id=ID, avg_quantity=DOUBLE, hour_of_day=INT)
MODEL_RUNS = schema_of(
    run_id=TEXT,
    experiment=TEXT,
    run_name=TEXT,
    start_time=TIME,
    status=TEXT,
    params=ArrayType(schema_of(name=TEXT, setting=TEXT)),
    metrics=ArrayType(schema_of(name=TEXT, score=DOUBLE)),
    model_path=TEXT,
)

SHOP_TABLES = {
    "products": PRODUCTS,
    "source_orders": ORDERS,
    "product_intake": PRODUCT_INTAKE,
    "order_intake": ORDER_INTAKE,
    "change_log": CHANGE_LOG,
    "order_messages": MESSAGES,
    "product_stats": PRODUCT_STATS,
    "bronze_orders": BRONZE_ORDERS,
    "feature_requests": FEATURE_REQUESTS,
    "price_requests": PRICE_REQUESTS,
    "training_baseline": TRAINING_BASELINE,
    "model_runs": MODEL_RUNS,
}
