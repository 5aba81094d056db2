"""Streaming reads and exactly-once writes for append-only Parquet directories."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.sources import files

# Roughly the amount of Parquet data one core can process in a few seconds.
BATCH_BYTES_PER_CORE = 1 << 24


def stream_folder(
    spark: SparkSession, location: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream existing and newly added Parquet files from a directory, or stream a single file.

    Each micro-batch is limited to ``max_files`` if set, and otherwise to the number of bytes the
    available cores can process in a few seconds.
    """
    reader = spark.readStream.schema(schema)
    if max_files is None:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, location):
        # The file stream source only accepts directories and globs, so match the file with a glob.
        location = re.sub(r"([^/]+)$", r"{\1}", location)
    return reader.parquet(location)


def is_append_committed(spark: SparkSession, location: str, label: str) -> bool:
    """Return whether the append ``label`` is committed. If so, publish any files still staged."""
    commit_marker = f"{location}/_appends/{label}"
    if not files.is_file(spark, commit_marker):
        return False
    _publish(
        spark, f"{location}/_appends/{files.read_text(spark, commit_marker)}", location
    )
    return True


def append_once(
    rows: DataFrame, location: str, label: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``rows`` to a Parquet directory, using ``label`` as the idempotency key.

    Files are written to a hidden staging directory, committed with a marker file, and only then
    moved into place. Retrying after a failure at any step publishes each row exactly once,
    including to streams that are reading the directory.
    """
    spark = rows.sparkSession
    if is_append_committed(spark, location, label):
        return
    staging_dir = files.make_unique_path(f"{location}/_appends", "files")
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    files.create_text(
        spark, f"{location}/_appends/{label}", staging_dir.rpartition("/")[2]
    )
    _publish(spark, staging_dir, location)


def _publish(spark: SparkSession, staged: str, location: str) -> None:
    for name in files.list_names(spark, staged):
        if name.endswith(".parquet"):
            files.move(spark, f"{staged}/{name}", f"{location}/{name}")
        elif "=" in name:
            files.make_folder(spark, f"{location}/{name}")
            _publish(spark, f"{staged}/{name}", f"{location}/{name}")
    files.discard(spark, staged)
