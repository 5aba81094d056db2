"""Read from and upsert into a relational database over JDBC.

Timestamps are transferred as strings because JDBC shifts them by each machine's time zone.
Identifiers are unquoted, and statements use standard SQL supported by both PostgreSQL 15 and Derby.
"""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfpulse.sources.splits import build_range_predicates, build_modulo_predicates

_TRANSFER_SETTINGS = {"fetchsize": "10000", "batchsize": "10000"}
_TIME_TYPES = (TimestampNTZType, TimestampType)
_TIME_AS_TEXT = "VARCHAR(32)"
_KEY_RANGE = "uploaded_range"
_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "string": "VARCHAR(32672)",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Connection:
    """A JDBC URL, properties such as ``user`` and ``password``, and a connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @contextmanager
    def opened(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection on the Spark driver and close it on exit."""
        jvm = spark._jvm
        # Spark's DriverRegistry also finds JDBC drivers supplied with --jars.
        if "driver" in self.properties:
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows in its own transaction."""
        with self.opened(spark) as connection:
            connection.createStatement().executeUpdate(statement)

    def fetch(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read the result of ``query``, using one partition and connection per predicate."""
        return spark.read.jdbc(
            self.url,
            f"({query}) fetched",
            predicates=predicates,
            properties={**_TRANSFER_SETTINGS, **self.properties},
        )


def scan_query(
    spark: SparkSession,
    connection: Connection,
    query: str,
    split_by: Sequence[str] = (),
    bounds: Sequence[str] = (),
) -> DataFrame:
    """Push ``query`` down to the database and read the result with lowercase column names.

    The read is partitioned across ``max_connections`` by a modulo of the ``split_by`` columns,
    which needs no count or sort. Individual columns may be skewed or contain nulls as long as
    their combined cardinality is high. If ``bounds`` is given, the read is instead
    range-partitioned on the first column, which lets the database use an index.
    """
    types = {f.name.lower(): f.dataType for f in connection.fetch(spark, query).schema}
    timestamp_flags = {
        name: isinstance(dtype, _TIME_TYPES) for name, dtype in types.items()
    }
    select_list = ", ".join(
        f"CAST({name} AS {_TIME_AS_TEXT}) AS {name}" if is_timestamp else name
        for name, is_timestamp in timestamp_flags.items()
    )
    split_types = {name: types[name.lower()] for name in split_by}
    if bounds:
        predicates = build_range_predicates(
            split_by[0], split_types[split_by[0]], bounds
        )
    else:
        predicates = (
            build_modulo_predicates(split_types, connection.max_connections)
            if split_types
            else None
        )
    raw_df = connection.fetch(
        spark, f"SELECT {select_list} FROM ({query}) asked", predicates
    )
    return raw_df.select(
        [
            (col(name).cast("timestamp_ntz") if is_timestamp else col(name)).alias(name)
            for name, is_timestamp in timestamp_flags.items()
        ]
    )


def scan_table(
    spark: SparkSession,
    connection: Connection,
    table: str,
    split_by: Sequence[str] = (),
    bounds: Sequence[str] = (),
) -> DataFrame:
    """Read a full table. See ``scan_query`` for how the read is partitioned."""
    return scan_query(spark, connection, f"SELECT * FROM {table}", split_by, bounds)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the primary key ``keys``."""

    connection: Connection
    name: str
    keys: Sequence[str]

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the database."""
        with self.connection.opened(spark) as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            pattern = name.replace("_", metadata.getSearchStringEscape() + "_")
            schema, _, table = pattern.rpartition(".")
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), table, None
            )
            try:
                return result_set.next()
            finally:
                result_set.close()

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether the table has no rows."""
        query = f"SELECT {self.keys[0]} FROM {self.name} FETCH FIRST ROW ONLY"
        return not self.connection.fetch(spark, query).collect()

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        column_defs = ", ".join(
            f"{f.name} {_sql_type(f)}{' NOT NULL' if f.name in self.keys else ''}"
            for f in schema
        )
        self.connection.execute(
            spark,
            f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({', '.join(self.keys)}))",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table in parallel, partitioned on all primary key columns."""
        return scan_table(spark, self.connection, self.name, split_by=self.keys)

    def insert(self, rows: DataFrame) -> None:
        """Insert rows atomically. Their keys must not already exist."""
        with self._uploaded(rows) as staging_query:
            statement = (
                f"INSERT INTO {self.name} ({', '.join(rows.columns)}) {staging_query}"
            )
            self.connection.execute(rows.sparkSession, statement)

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows. Their keys must be unique and non-null.

        Each connection merges one key range in a separate transaction. The merge is idempotent,
        so it is safe to retry after a partial failure.
        """
        spark = rows.sparkSession
        num_connections = self.connection.max_connections
        types = {f.name: _sql_type(f) for f in rows.schema}
        merge_condition = " AND ".join(
            f"stored.{key} = batch.{key}" for key in self.keys
        )
        set_clause = ", ".join(
            f"{name} = batch.{name}" for name in types if name not in self.keys
        )

        def merge_range(partition_id: int, batch_table: str) -> None:
            partition_query = f"{staging_query} WHERE {_KEY_RANGE} = {partition_id}"
            self.connection.execute(
                spark, f"INSERT INTO {batch_table} {partition_query}"
            )
            self.connection.execute(
                spark,
                f"MERGE INTO {self.name} stored USING {batch_table} batch ON {merge_condition} "
                + (f"WHEN MATCHED THEN UPDATE SET {set_clause} " if set_clause else "")
                + f"WHEN NOT MATCHED THEN INSERT ({', '.join(types)}) "
                + f"VALUES ({', '.join(f'batch.{name}' for name in types)})",
            )

        with self._uploaded(rows) as staging_query, ExitStack() as stack:
            staging_contexts = (
                self._staging_table(spark, types) for _ in range(num_connections)
            )
            batch_tables = [
                stack.enter_context(context) for context in staging_contexts
            ]
            with ThreadPoolExecutor(num_connections) as pool:
                list(pool.map(merge_range, range(num_connections), batch_tables))

    @contextmanager
    def _uploaded(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a staging table from the executors and yield a query that reads them.

        A task retried after executor loss writes its rows twice, so the query deduplicates them.
        Null strings are encoded as a random sentinel because not every database accepts the JDBC
        type that Spark uses for them.
        """
        null_sentinel = uuid4().hex
        types = {_KEY_RANGE: "INT"}
        encoded_cols = {}
        select_exprs = []
        for column in rows.schema:
            name = column.name
            is_timestamp = isinstance(column.dataType, _TIME_TYPES)
            types[name] = _TIME_AS_TEXT if is_timestamp else _sql_type(column)
            if is_timestamp or isinstance(column.dataType, StringType):
                encoded_cols[name] = coalesce(
                    col(name).cast("string"), lit(null_sentinel)
                )
                select_exprs.append(
                    f"CAST(NULLIF({name}, '{null_sentinel}') AS {_sql_type(column)})"
                )
            else:
                select_exprs.append(name)
        with self._staging_table(rows.sparkSession, types) as staging_table:
            # Repartition rather than coalesce to preserve upstream parallelism.
            partitioned_df = rows.repartitionByRange(
                self.connection.max_connections, *self.keys
            )
            partitioned_df.withColumns(
                {**encoded_cols, _KEY_RANGE: spark_partition_id()}
            ).write.jdbc(
                self.connection.url,
                staging_table,
                mode="append",
                properties={**_TRANSFER_SETTINGS, **self.connection.properties},
            )
            yield f"SELECT DISTINCT {', '.join(select_exprs)} FROM {staging_table}"

    @contextmanager
    def _staging_table(
        self, spark: SparkSession, types: Mapping[str, str]
    ) -> Iterator[str]:
        name = f"{self.name}_{uuid4().hex[:16]}"
        column_defs = ", ".join(
            f"{column} {sql_type}" for column, sql_type in types.items()
        )
        self.connection.execute(spark, f"CREATE TABLE {name} ({column_defs})")
        try:
            yield name
        finally:
            self.connection.execute(spark, f"DROP TABLE {name}")


def _sql_type(column: StructField) -> str:
    type_name = column.dataType.simpleString()
    return _SQL_TYPES.get(type_name, type_name.upper())
