"""Helpers for locating and reading the shop tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.schemas import SHOP_TABLES
from shelfpulse.sources.topics import replay_changes


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read_shop_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a shop table with its declared schema."""
    return spark.read.schema(SHOP_TABLES[table_name]).parquet(
        path(data_dir, table_name)
    )


def read_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the orders CDC topic."""
    return replay_changes(spark, path(data_dir, "order_messages"))


def union_table_results(**results: DataFrame) -> DataFrame:
    """Union per-table results, using each keyword as the ``table_name`` column value."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
