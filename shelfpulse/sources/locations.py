"""Read and write tables stored as Parquet or in a database."""

import logging
import re
import time
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfpulse.functions.rows import all_not_null
from shelfpulse.sources import files
from shelfpulse.sources.database import DatabaseTable
from shelfpulse.sources.tables import KEY_RANGE, KeyedTable
from shelfpulse.sources.workspace import cached

log = logging.getLogger(__name__)

Location = str | DatabaseTable
"""The path of a Parquet file or folder, or a database table."""

_TABLE_ENTRY_PATTERN = (
    r".*\.(parquet|crc)|\w+=.*|_SUCCESS|_temporary|_(common_)?metadata"
)
_CANCELLATION_MARKERS = (
    "InterruptedException",
    "ClosedByInterruptException",
    "SPARK_JOB_CANCELLED",
)


def read_table(
    spark: SparkSession, location: Location, schema: StructType | None = None
) -> DataFrame:
    """Read the table at ``location``, projecting and casting it to ``schema`` if one is given."""
    if isinstance(location, DatabaseTable):
        df = location.read(spark)
    else:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(location).drop(KEY_RANGE)
    return df.select([col(f.name).cast(f.dataType) for f in schema]) if schema else df


def materialize_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the Parquet table at ``location`` with ``df``.

    Raises ``ValueError`` if the folder contains anything other than a Parquet table, or if ``df``
    reads from it. The overwrite is not atomic: rerun the job after a failure.
    """
    spark = df.sparkSession
    _validate_overwrite(df, location)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(location)
    if partition_by and not any(
        "=" in name for name in files.list_names(spark, location)
    ):
        # An empty DataFrame writes no partitions, but readers still need a file with the schema.
        df.limit(0).write.mode("append").parquet(location)


def _validate_overwrite(df: DataFrame, location: str) -> None:
    spark = df.sparkSession
    names = files.list_names(spark, location)
    if files.is_file(spark, location) or not all(
        re.fullmatch(_TABLE_ENTRY_PATTERN, n) for n in names
    ):
        raise ValueError(
            f"{location} holds other files; give the table a folder of its own"
        )
    path_prefix = files.qualify_path(spark, location) + "/"
    if any(
        unquote(uri).replace(":///", ":/").startswith(path_prefix)
        for uri in df.inputFiles()
    ):
        raise ValueError(f"{location} cannot be replaced by rows that are read from it")


def open_upsert_target(
    spark: SparkSession, location: Location, keys: Sequence[str]
) -> KeyedTable | DatabaseTable:
    """Return the table at ``location`` as a target for upserts on ``keys``."""
    if not isinstance(location, DatabaseTable):
        return KeyedTable(spark, location, keys)
    if set(location.keys) != set(keys):
        raise ValueError(
            f"{location.name} must have the key {list(keys)}, not {location.keys}"
        )
    return location


def upsert(
    df: DataFrame, target: KeyedTable | DatabaseTable, max_retries: int = 3
) -> None:
    """Upsert ``df`` into ``target``, replacing rows with matching keys and inserting the rest.

    Raises ``ValueError`` on null or duplicate keys, since the row to keep would be ambiguous.
    """
    keys = list(target.keys)
    with cached(df) as batch_df:
        key_counts = batch_df.groupBy(keys).count()
        if invalid_key := key_counts.filter(
            (col("count") > 1) | ~all_not_null(*keys)
        ).first():
            raise ValueError(
                f"The batch has a null or repeated key: {invalid_key.asDict()}"
            )
        with_retries(lambda: target.merge(batch_df), max_retries)


def with_retries(
    write: Callable[[], None], max_retries: int = 3, pause: float = 0.5
) -> None:
    """Run an idempotent write, retrying failures with exponential backoff.

    Analysis errors and job cancellations are raised immediately.
    """
    for attempt in range(max_retries + 1):
        try:
            return write()
        except (Py4JJavaError, PySparkException, OSError) as error:
            is_cancelled = any(marker in str(error) for marker in _CANCELLATION_MARKERS)
            if (
                attempt == max_retries
                or is_cancelled
                or isinstance(error, AnalysisException)
            ):
                raise
            log.warning(
                "Write failed, retry %d of %d: %s", attempt + 1, max_retries, error
            )
            time.sleep(pause * 2**attempt)
