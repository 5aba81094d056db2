"""SQL predicates for partitioned JDBC reads. Every row matches exactly one predicate."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_TIME_TYPES = (TimestampNTZType, TimestampType)

# Reducing modulo a prime first avoids skew from strided values, like even ids or 10-second windows.
_PRIME = 1009

# 1-based positions of the day, hour, minute and second in a timestamp string -> seconds per unit.
_TIME_FIELDS = {9: 86_400, 12: 3600, 15: 60, 18: 1}
_LAST_LETTERS = "0123456789abcdefghijklmnopqrstuvwxyz"


def build_modulo_predicates(
    columns: Mapping[str, DataType], num_partitions: int
) -> list[str]:
    """Build ``num_partitions`` predicates on a database-side hash of all ``columns``."""
    int_exprs = (_as_integer(name, data_type) for name, data_type in columns.items())
    hash_expr = " + ".join(
        f"COALESCE(ABS(MOD({expr}, {_PRIME})), 0)" for expr in int_exprs
    )
    return [
        f"MOD({hash_expr}, {num_partitions}) = {bucket}"
        for bucket in range(num_partitions)
    ]


def build_range_predicates(
    column: str, data_type: DataType, bounds: Sequence
) -> list[str]:
    """Build one predicate per inclusive upper bound, plus one for remaining values and nulls.

    Each predicate excludes all earlier ranges, so they stay disjoint even if the database sorts
    ``bounds`` differently.
    """
    literals = [_sql_literal(str(bound), data_type) for bound in bounds]
    gt_exprs = [f"{column} > {literal}" for literal in literals]
    predicates = [
        " AND ".join([*gt_exprs[:i], f"{column} <= {upper}"])
        for i, upper in enumerate(literals)
    ]
    return [*predicates, f"{' AND '.join(gt_exprs)} OR {column} IS NULL"]


def _as_integer(column: str, data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return column
    if isinstance(data_type, NumericType):
        return f"CASE WHEN ABS({column}) < 1E15 THEN CAST({column} * 100 AS BIGINT) ELSE 0 END"
    if isinstance(data_type, (DateType, *_TIME_TYPES)):
        fields = {9: 1} if isinstance(data_type, DateType) else _TIME_FIELDS
        text = f"CAST({column} AS VARCHAR(32))"
        return " + ".join(
            f"{weight} * CAST(SUBSTR({text}, {pos}, 2) AS INT)"
            for pos, weight in fields.items()
        )
    if isinstance(data_type, StringType):
        last_char = f"LOWER(SUBSTR(' ' || {column}, LENGTH({column}) + 1))"
        return f"LENGTH({column}) + {{fn LOCATE({last_char}, '{_LAST_LETTERS}')}}"
    raise ValueError(
        f"A read cannot be divided by {column}, which is {data_type.simpleString()}"
    )


def _sql_literal(text: str, data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return str(Decimal(text))
    if isinstance(data_type, _TIME_TYPES):
        return f"CAST('{datetime.fromisoformat(text)}' AS TIMESTAMP)"
    if isinstance(data_type, DateType):
        return f"CAST('{date.fromisoformat(text)}' AS DATE)"
    return "'" + text.replace("'", "''") + "'"
