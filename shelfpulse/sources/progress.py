"""Track job progress with one empty marker file per timestamp reached."""

from datetime import datetime

from pyspark.sql import SparkSession

from shelfpulse.sources import files


def read_recorded_times(spark: SparkSession, folder: str) -> list[datetime]:
    """Return recorded timestamps in ascending order, or an empty list if the folder is missing."""
    names = files.list_names(spark, folder)
    return sorted(
        datetime.fromisoformat(n.replace("_", ":")) for n in names if n[0].isdigit()
    )


def record_time(spark: SparkSession, folder: str, timestamp: datetime) -> None:
    """Write the marker file for ``timestamp``. This is idempotent."""
    files.write_text(spark, f"{folder}/{timestamp.isoformat().replace(':', '_')}", "")
