"""CDC topics backed by Kafka or by one folder of Parquet files per topic.

Both backends are read with the ``schemas.MESSAGES`` schema.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from shelfpulse.functions.times import timestamp_to_ntz
from shelfpulse.schemas import MESSAGES
from shelfpulse.sizing import ensure_parallelism
from shelfpulse.sources import files
from shelfpulse.sources.folders import append_once, stream_folder, is_append_committed

MAX_KAFKA_MESSAGES_PER_TASK = 250_000

# Number of low bits that monotonically_increasing_id() uses for the row number in a partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. A stream's ``batch_size`` is measured in files."""

    location: str

    def replay(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGES).parquet(self.location)

    def stream(
        self, spark: SparkSession, state: str, start: str, batch_size: int | None
    ) -> DataFrame:
        messages = stream_folder(spark, self.location, MESSAGES, batch_size)
        if skipped_files := ", ".join(
            map(repr, self._files_when_joined(spark, state, start))
        ):
            messages = messages.filter(f"_metadata.file_name NOT IN ({skipped_files})")
        # Unlike a folder, a single file cannot grow, so its size is known up front.
        is_single_file = files.is_file(spark, self.location)
        return (
            ensure_parallelism(messages, "msg_offset", self.replay(spark))
            if is_single_file
            else messages
        )

    def _files_when_joined(
        self, spark: SparkSession, state: str, start: str
    ) -> list[str]:
        """Return the pre-existing files to skip if the job first started from ``latest``."""
        manifest_path = f"{state}/joined-after.json"
        if not files.exists(spark, manifest_path):
            if start != "latest" or _has_started(spark, state):
                return []
            names = [uri.rpartition("/")[2] for uri in self.replay(spark).inputFiles()]
            files.create_text(spark, manifest_path, json.dumps(names))
        return json.loads(files.read_text(spark, manifest_path))

    def has_published(self, spark: SparkSession, state: str, batch_label: str) -> bool:
        return is_append_committed(spark, self.location, batch_label)

    def publish(self, messages: DataFrame, state: str, batch_label: str) -> None:
        """Append ``messages`` exactly once.

        ``partition_no`` identifies a message's file, and ``msg_offset`` its row within that file.
        """
        id_cols = {
            "partition_no": xxhash64(lit(batch_label), spark_partition_id()),
            "msg_offset": monotonically_increasing_id() % 2**_ROW_NUMBER_BITS,
        }
        output_df = messages.sortWithinPartitions("position").withColumns(id_cols)
        append_once(output_df.select(MESSAGES.names), self.location, batch_label)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. ``batch_size`` is measured in messages."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, start: str, batch_size: int | None = None
    ) -> dict[str, str]:
        """Build Kafka source options. Spark joins no shared consumer group and commits no offsets.

        A partition with a large backlog is split across multiple tasks.
        """
        rate_limit = (
            {} if batch_size is None else {"maxOffsetsPerTrigger": str(batch_size)}
        )
        return {
            "maxRecordsPerPartition": str(MAX_KAFKA_MESSAGES_PER_TASK),
            **self._client_options(),
            "subscribe": self.name,
            "startingOffsets": start,
            **rate_limit,
        }

    def replay(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options("earliest")
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(
        self, spark: SparkSession, state: str, start: str, batch_size: int | None
    ) -> DataFrame:
        default_batch_size = (
            MAX_KAFKA_MESSAGES_PER_TASK * spark.sparkContext.defaultParallelism
        )
        options = self.reader_options(start, batch_size or default_batch_size)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def has_published(self, spark: SparkSession, state: str, batch_label: str) -> bool:
        return files.is_file(spark, f"{state}/sent/{self.name}/{batch_label}")

    def publish(self, messages: DataFrame, state: str, batch_label: str) -> None:
        """Send each message to the topic in its ``topic`` column, preserving per-key order.

        Delivery is at-least-once: an interrupted send is retried, so consumers may see duplicates.
        """
        spark = messages.sparkSession
        if not self.has_published(spark, state, batch_label):
            records = to_kafka_records(messages)
            records.write.format("kafka").options(**self._client_options()).save()
            files.create_text(spark, f"{state}/sent/{self.name}/{batch_label}", "")

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``schemas.MESSAGES`` schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        "topic",
        timestamp_to_ntz(col("timestamp")).alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, partitioned by key and sorted by position."""
    sorted_df = messages.repartition("msg_key").sortWithinPartitions("position")
    return sorted_df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def _has_started(spark: SparkSession, state: str) -> bool:
    return files.exists(spark, f"{state}/checkpoint")


def open_topic(location: str) -> FolderTopic | KafkaTopic:
    """Open the topic at a path or at ``kafka://host:port,host:port/name?option=value``."""
    parts = urlsplit(location)
    if parts.scheme != "kafka":
        return FolderTopic(location)
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def topic_location(base_uri: str, name: str) -> str:
    """Return the location of topic ``name`` under a folder or ``kafka://host:port?options``."""
    root, separator, query = base_uri.partition("?")
    return f"{root.rstrip('/')}/{name}{separator}{query}"


def replay_changes(spark: SparkSession, topic: str) -> DataFrame:
    """Batch-read all messages currently in the topic without affecting consumer offsets."""
    return ensure_parallelism(open_topic(topic).replay(spark), "msg_offset")


def read_change_stream(
    spark: SparkSession,
    topic: str,
    state: str,
    start: str = "latest",
    batch_size: int | None = None,
) -> DataFrame:
    """Stream the topic's messages from its ``earliest`` or ``latest`` offsets.

    ``start`` only applies to a job's first run. Later runs resume from the checkpoint in
    ``state``, so messages that arrive while the job is stopped are not lost.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    return open_topic(topic).stream(spark, state, start, batch_size)
