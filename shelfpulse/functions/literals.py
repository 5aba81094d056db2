"""Helpers for converting small Python collections to Spark literals.

Values are serialized to a single JSON string that the optimizer constant-folds, which avoids both
a Python worker and a JVM call per value.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def struct_array(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build an array literal with one struct per row. Pass nested structs as dicts."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records, default=str)), ArrayType(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of literal rows."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(rows, schema)))
