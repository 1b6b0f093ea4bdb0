"""A raw table with one row per event that supports upserting corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.operators.corrections import (
    get_latest_reports,
    merge_corrections,
    to_baseline_records,
)
from blotter.operators.dedup import EVENT_KEY
from blotter.operators.frames import union_parts
from blotter.sources.files import HadoopFileSystem, escape_glob_path
from blotter.sources.parquet import write_parquet
from blotter.sources.snapshots import ProgressJournal, Snapshot, SnapshotTable

# The directory and size in bytes of each delta layer.
LayerList = list[tuple[int, int]]


class CorrectedTable:
    """A table of raw events in which each event's latest report replaces its entire row.

    The base snapshot is bucketed by event key, so merges and reads never shuffle it. ``merge`` writes a
    new snapshot (copy-on-write). ``append`` writes only a delta layer with the batch's reports, which
    ``read`` applies to the snapshot (merge-on-read). Two compaction rules bound read and write amplification:

    - There are at most ``max_layers`` layers. At the limit, the next batch compacts them into its own layer.
    - Once the layers exceed ``max_share`` of the snapshot's size in bytes, they are merged into it.

    A layer is visible only once committed to the journal, so a failed write leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        max_layers: int = 32,
        max_share: float = 0.25,
    ):
        self.spark = spark
        self.path = path
        self.max_layers = max_layers
        self.max_share = max_share
        self._table = SnapshotTable(spark, path, EVENT_KEY, buckets)
        self._journal = ProgressJournal(spark, f"{path}/layers/_live")
        self._files = HadoopFileSystem(spark)

    def is_started(self) -> bool:
        return self._table.current() is not None

    def start(self, raw_df: DataFrame) -> None:
        """Overwrite the table with the deduplicated rows of ``raw_df``."""
        self._table.commit(
            to_baseline_records(raw_df).withColumn("change_kind", lit("kept"))
        )

    def merge(self, *feed_dfs: DataFrame) -> None:
        """Merge all layers and the given feeds into a new snapshot. Stale or duplicate reports have no effect."""
        self._table.commit(self._current(*feed_dfs))

    def append(self, feed_df: DataFrame) -> None:
        """Upsert the feed as a delta layer. The snapshot is not read or rewritten unless compaction is due."""
        snapshot = self._table.require()
        active_layers = self._live(snapshot)
        retained_layers, layers_to_compact = (
            (active_layers, [])
            if len(active_layers) < self.max_layers
            else ([], active_layers)
        )
        layer_dir = self._free_folder(active_layers)
        reports_df = union_parts(feed_df, *self._reports(snapshot, layers_to_compact))
        if write_parquet(get_latest_reports(reports_df), f"{self.path}/{layer_dir}"):
            retained_layers = [
                *retained_layers,
                (layer_dir, self._files.size(f"{self.path}/{layer_dir}")),
            ]
            self._journal.record(snapshot=snapshot.version, layers=retained_layers)
        if sum(size for _, size in retained_layers) > self.max_share * self._files.size(
            snapshot.path
        ):
            self.merge()

    def read(self) -> DataFrame:
        """Return each event's raw columns, latest ``report_id`` (if any) and ``change_kind``."""
        return self._current().drop(EVENT_KEY, "received_at")

    def _current(self, *feed_dfs: DataFrame) -> DataFrame:
        snapshot = self._table.require()
        snapshot_df = self._table.read(snapshot)
        update_dfs = [*feed_dfs, *self._reports(snapshot, self._live(snapshot))]
        return (
            merge_corrections(snapshot_df, union_parts(*update_dfs))
            if update_dfs
            else snapshot_df
        )

    def _live(self, snapshot: Snapshot) -> LayerList:
        """Return the snapshot's active layers. Committing the next snapshot invalidates them atomically."""
        journal_entry = self._journal.latest()
        return (
            journal_entry["layers"]
            if journal_entry and journal_entry["snapshot"] == snapshot.version
            else []
        )

    def _reports(self, snapshot: Snapshot, layers: LayerList) -> list[DataFrame]:
        paths = [
            escape_glob_path(f"{self.path}/{layer_dir}") for layer_dir, _ in layers
        ]
        return (
            [self.spark.read.schema(snapshot.schema).parquet(*paths)] if paths else []
        )

    def _free_folder(self, active_layers: LayerList) -> str:
        """Pick the next free directory round-robin, which bounds storage and keeps old layers readable for a while."""
        journal_entry = self._journal.latest()
        used_dirs = {layer_dir for layer_dir, _ in active_layers}
        start_slot = journal_entry["version"] + 1 if journal_entry else 0
        num_slots = 2 * max(self.max_layers, len(active_layers), 1)
        candidate_dirs = (
            f"layers/{(start_slot + offset) % num_slots}" for offset in range(num_slots)
        )
        return next(
            layer_dir for layer_dir in candidate_dirs if layer_dir not in used_dirs
        )
