"""Materialized streaming aggregates that support arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from tabflow.operators.tallies import AdditiveAggregation
from tabflow.sources.files import Location
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.tables import SnapshotStore
from tabflow.sources.workspace import Workspace
from tabflow.streaming.queries import start_stream

_MANIFEST_FILE = "_contents.json"
_COMPACTED_DIR = "merged"


class LiveTable:
    """A materialized `AdditiveAggregation` over all events so far, maintained without streaming state.

    Each micro-batch writes its partial aggregates exactly once, and they are merged on read. Every `compact_every`
    micro-batches, they are compacted into the affected time partitions; other partitions are not rewritten. The cost
    of a micro-batch therefore depends on its own size, not on the length of the history. Compacted data is partitioned
    by period on the aggregation's first timestamp key, if any.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        aggregation: AdditiveAggregation,
        compact_every: int = 64,
        period_seconds: int = 3600,
    ):
        self.workspace = workspace
        self.name = name
        self.tally = aggregation
        self.compact_every = compact_every
        self.period_seconds = period_seconds
        self._snapshots = SnapshotStore(workspace.root / "panels" / name)

    def follow(
        self, events_df: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that aggregates `events_df` into the table with exactly-once semantics."""
        if not self._snapshots.exists():
            schema = self.tally.sums(events_df).schema.toNullable().jsonValue()
            with self._snapshots.publishing_next() as staging_dir:
                (staging_dir / _MANIFEST_FILE).write_json(
                    {"schema": schema, "through": -1, "periods": {}}
                )
        return start_stream(
            self.workspace, self.name, events_df, self._store, poll_seconds
        )

    def read(self) -> DataFrame:
        """Return the current aggregates. Filters on the grouping keys are pushed down to the file scan."""
        snapshot = self._snapshots.current()
        manifest = (snapshot / _MANIFEST_FILE).read_json()
        partials_df = self._recent(snapshot, manifest).union(
            self._settled(manifest, list(manifest["periods"]))
        )
        return self.tally.figures(self.tally.merged(partials_df))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self._snapshots.current()
        manifest = (snapshot / _MANIFEST_FILE).read_json()
        batch_dir = snapshot / "batches" / str(batch_id)
        if batch_id > manifest["through"] and not batch_dir.exists():
            with batch_dir.publishing() as staging_dir:
                self.tally.sums(batch_df).write.parquet(staging_dir.path)
        if batch_id >= manifest["through"] + self.compact_every:
            self._compact(snapshot, manifest, batch_id)

    def _compact(self, snapshot: Location, manifest: dict, last_batch_id: int) -> None:
        uncompacted_df = self._recent(snapshot, manifest)
        timestamp_keys = [
            key
            for key in self.tally.keys
            if isinstance(uncompacted_df.schema[key].dataType, TimestampType)
        ]
        period_col = expr(
            f"zeroifnull(unix_seconds({timestamp_keys[0]}) div {self.period_seconds:d})"
            if timestamp_keys
            else "0L"
        )
        affected_periods = [
            str(period)
            for (period,) in uncompacted_df.select(period_col).distinct().collect()
        ]
        merged_df = self.tally.merged(
            uncompacted_df.union(self._settled(manifest, affected_periods))
        ).withColumn("period", period_col)
        with self._snapshots.publishing_next() as staging_dir:
            merged_df.write.partitionBy("period").parquet(
                (staging_dir / _COMPACTED_DIR).path
            )
            period_versions = manifest["periods"] | dict.fromkeys(
                affected_periods, self._snapshots.next_name()
            )
            (staging_dir / _MANIFEST_FILE).write_json(
                manifest | {"through": last_batch_id, "periods": period_versions}
            )

    def _recent(self, snapshot: Location, manifest: dict) -> DataFrame:
        return self._scan(
            manifest,
            [
                snapshot / "batches" / batch_id
                for batch_id in (snapshot / "batches").names()
            ],
        )

    def _settled(self, manifest: dict, periods: list[str]) -> DataFrame:
        period_versions = {
            period: manifest["periods"][period]
            for period in periods
            if period in manifest["periods"]
        }
        root = self._snapshots.location
        return self._scan(
            manifest,
            [
                root / version / _COMPACTED_DIR / f"period={period}"
                for period, version in period_versions.items()
            ],
        )

    def _scan(self, manifest: dict, locations: list[Location]) -> DataFrame:
        spark = self.workspace.spark
        schema = StructType.fromJson(manifest["schema"])
        if not locations:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(location.path for location in locations)
        )
