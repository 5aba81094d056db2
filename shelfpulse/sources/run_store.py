"""Store training run metadata and model artifacts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.literals import create_literal_df
from shelfpulse.functions.times import utc_now
from shelfpulse.schemas import MODEL_RUNS
from shelfpulse.sources import files
from shelfpulse.sources.folders import append_once


@dataclass(frozen=True)
class Run:
    """Metadata for a single training run."""

    experiment: str
    run_name: str
    start_time: datetime
    status: str
    params: Mapping[str, object]
    metrics: Mapping[str, float]
    model_path: str | None
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def as_row(self) -> list:
        """Convert the run to a row matching ``schemas.MODEL_RUNS``."""
        nested_fields = {
            "params": [
                {"name": name, "setting": str(v)} for name, v in self.params.items()
            ],
            "metrics": [
                {"name": name, "score": float(v)} for name, v in self.metrics.items()
            ],
        }
        return [
            nested_fields.get(name, getattr(self, name)) for name in MODEL_RUNS.names
        ]


class RunStore:
    """A folder with an append-only ``runs`` Parquet table and model artifacts under ``models``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._runs = f"{location}/runs"
        self._models = f"{location}/models"

    def runs(self) -> DataFrame:
        """Return all recorded runs, or an empty DataFrame for a new store."""
        if not files.exists(self.spark, self._runs):
            return create_literal_df(self.spark, [], MODEL_RUNS)
        return self.spark.read.schema(MODEL_RUNS).parquet(self._runs)

    def start_with(self, runs_df: DataFrame) -> None:
        """Seed the store with runs recorded elsewhere. Subsequent calls are no-ops."""
        append_once(runs_df, self._runs, "initial")

    def next_start_time(self) -> datetime:
        """Return the current time, or just after the latest run's start in case of clock skew."""
        latest_start = self.runs().agg(F.max("start_time")).first()[0] or datetime.min
        return max(utc_now(), latest_start + timedelta(microseconds=1))

    def save_model(self, content: str) -> str:
        """Save a serialised model and return its path."""
        path = f"{files.make_unique_path(self._models, 'model')}.json"
        files.create_text(self.spark, path, content)
        return files.qualify_path(self.spark, path)

    def record(self, runs: Sequence[Run]) -> None:
        """Append runs. Save their models first so that no run references a missing file."""
        runs_df = create_literal_df(
            self.spark, [run.as_row() for run in runs], MODEL_RUNS
        )
        append_once(runs_df, self._runs, runs[0].run_id)
