"""A fact table that is updated incrementally from new and corrected reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, sha2, struct, to_json, unhex
from pyspark.sql.types import StructType

from blotter.functions.dates import month_label, utc_date
from blotter.functions.text import map_values
from blotter.operators.cleaning import (
    VALIDATED_COLUMNS,
    standardize_rows,
    with_failed_rule,
)
from blotter.operators.corrections import (
    REPORT_ORDER,
    get_latest_per_event,
    upsert_latest,
    to_baseline_records,
    supersedes,
)
from blotter.operators.dedup import EVENT_KEY, prune_dedup_columns, with_event_key
from blotter.operators.facts import INCIDENT_COUNT, count_incidents
from blotter.operators.frames import union_parts
from blotter.sources.files import HadoopFileSystem, escape_glob_path
from blotter.sources.snapshots import ProgressJournal, Snapshot, SnapshotTable
from blotter.spec import CleaningSpec
from blotter.vocabulary import DIMENSIONS, MEASURES, NO, YES

log = logging.getLogger(__name__)

# One (load ID, changes folder) pair per delta layer.
LayerList = list[tuple[int, str]]

_CELL_KEY = "cell_key"
_MAX_PUSHDOWN_KEYS = 200


class LiveFact:
    """Incident counts based on the latest record of each event.

    To retract an event's previous contribution, a ledger stores every event's dimensions, excluding
    the note. The layout under ``path`` is:

    ``ledger``   a snapshot of the events, bucketed so that lookups do not shuffle it
    ``changes``  one delta layer per later load, with inserted (weight 1) and retracted (weight -1) entries
    ``counts``   a snapshot of the fact table, bucketed so that merging the layers does not shuffle it
    ``loads``    a journal that lists the layers; writing a journal entry commits a load

    A load therefore writes only its changes, or just the journal entry if nothing changed. Once there
    are ``max_layers`` layers, they are compacted into the ledger and the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: CleaningSpec,
        dimensions: Sequence[str] = DIMENSIONS,
        max_layers: int = 32,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.dimensions = list(dimensions)
        self.max_layers = max_layers
        self._ledger = SnapshotTable(spark, f"{path}/ledger", EVENT_KEY, buckets)
        self._counts = SnapshotTable(spark, f"{path}/counts", _CELL_KEY, buckets)
        self._journal = ProgressJournal(spark, f"{path}/loads")

    def is_started(self) -> bool:
        return self._journal.latest() is not None

    def start(self, raw_df: DataFrame) -> None:
        """Initialize the ledger and the fact table from ``raw_df``, which may be empty."""
        if self.is_started():
            raise ValueError(f"{self.path} already holds a fact table")
        events = to_baseline_records(
            prune_dedup_columns(
                raw_df, [*VALIDATED_COLUMNS, *self.dimensions, "attempted"]
            )
        )
        ledger_snapshot = self._ledger.commit(self._entries(events), loads=0)
        fact = self._with_cell_key(
            count_incidents(
                self._ledger.read(ledger_snapshot).filter("is_valid"), self.dimensions
            )
        )
        self._counts.commit(
            fact.repartition(ledger_snapshot.buckets, _CELL_KEY), loads=0
        )
        self._journal.record(settings=self._settings(), loads=0, layers=[], done={})

    def read(self) -> DataFrame:
        """Return the fact table as of the last committed load."""
        return self._current_counts(self._progress()["layers"]).drop(_CELL_KEY)

    def done(self) -> dict:
        """Return the merged metadata of all committed loads."""
        return self._progress()["done"]

    def apply(self, reports: DataFrame) -> None:
        """Apply reports as a single load. Loads are idempotent and may arrive in any order."""
        self.apply_loads(reports.withColumn("load", lit(1)), [{}])

    def apply_loads(self, reports: DataFrame, load_metadata: Sequence[dict]) -> None:
        """Apply reports grouped by ``load`` (numbered from 1), committing each load with its metadata.

        The changes for all loads are computed together, so a backlog reads the ledger only once.
        """
        settings, last_load_id, layers, committed_metadata = map(
            self._progress().get, ("settings", "loads", "layers", "done")
        )
        if settings != self._settings():
            raise ValueError(
                f"{self.path} was started with {settings}, which later loads must keep"
            )
        changes_dir = f"{self.path}/changes/after-{last_load_id:08d}"
        changes = self._changes(with_event_key(reports), self._known(layers))
        changes.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("load").parquet(changes_dir)

        written_partitions = {
            entry.name for entry in HadoopFileSystem(self.spark).entries(changes_dir)
        }
        for load_index, metadata in enumerate(load_metadata, start=1):
            if f"load={load_index}" in written_partitions:
                layers.append(
                    (
                        last_load_id + load_index,
                        f"after-{last_load_id:08d}/load={load_index}",
                    )
                )
            committed_metadata = {**committed_metadata, **metadata}
            self._journal.record(
                settings=settings,
                loads=last_load_id + load_index,
                layers=layers,
                done=committed_metadata,
            )
        if len(layers) >= self.max_layers:
            self._fold(layers, last_load_id + len(load_metadata))
            self._journal.record(
                settings=settings,
                loads=last_load_id + len(load_metadata),
                layers=[],
                done=committed_metadata,
            )

    def publish(self) -> None:
        """Merge the delta layers into the stored ``counts``, so that direct readers of the files see current data."""
        last_load_id, layers = map(self._progress().get, ("loads", "layers"))
        published_load_id = self._counts.require().progress["loads"]
        if any(load_id > published_load_id for load_id, _ in layers):
            self._counts.commit(self._current_counts(layers), loads=last_load_id)

    def _fold(self, layers: LayerList, last_load_id: int) -> None:
        """Compact the delta layers into the ledger and the counts.

        Each table records its last load, so a failure between the two commits never applies a layer twice.
        """
        ledger_df, *delta_dfs = self._known(layers)
        if delta_dfs:
            self._ledger.commit(
                upsert_latest(ledger_df, get_latest_per_event(delta_dfs[0])).select(
                    "record.*"
                ),
                loads=last_load_id,
            )
        self.publish()

    def _progress(self) -> dict:
        progress = self._journal.latest()
        if progress is None:
            raise FileNotFoundError(f"No fact table has been started at {self.path}")
        return progress

    def _settings(self) -> str:
        return f"{self.spec} and the dimensions {self.dimensions}"

    def _entries(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Build ledger entries. The ``REPORT_ORDER`` columns come first, so an event's maximum entry is its latest."""
        validated_df = with_failed_rule(records, self.spec).withColumn(
            "is_valid", isnull("rule_name")
        )
        columns = [
            *REPORT_ORDER,
            EVENT_KEY,
            "is_valid",
            "attempted",
            *self.dimensions,
            *passthrough_columns,
        ]
        return standardize_rows(validated_df, self.spec).select(*columns)

    def _known(self, layers: LayerList) -> list[DataFrame]:
        """Return the ledger, followed by the entries inserted by later loads, if any."""
        snapshot = self._ledger.require()
        changes = self._changes_since(snapshot, layers)
        ledger_df = self._ledger.read(snapshot)
        return (
            [ledger_df]
            if changes is None
            else [ledger_df, changes.filter("weight = 1").drop("weight")]
        )

    def _changes(
        self, reports: DataFrame, existing_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the new entry and the entry it supersedes, if any, for each event that a load inserts or updates."""
        entry = struct(*existing_dfs[0].columns).alias("entry")
        affected_keys_df = reports.select(EVENT_KEY).distinct()
        pushdown_keys = [
            key for (key,) in affected_keys_df.take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS:
            # Pushing the keys down as a filter lets Spark prune the ledger's buckets and row groups.
            stored_df = union_parts(*existing_dfs).filter(
                col(EVENT_KEY).isin(pushdown_keys)
            )
        else:
            stored_df = union_parts(
                *[
                    df.join(affected_keys_df, EVENT_KEY, "left_semi")
                    for df in existing_dfs
                ]
            )
        incoming_df = self._entries(reports, "load")
        candidates = incoming_df.unionByName(
            stored_df.withColumn("load", lit(0))
        ).select(EVENT_KEY, "load", entry)
        # Deduplicate first, so the window sees one row per event and load however often the event is reported.
        latest_df = candidates.groupBy(EVENT_KEY, "load").agg(
            F.max("entry").alias("entry")
        )
        prior_loads_window = (
            Window.partitionBy(EVENT_KEY)
            .orderBy("load")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous_df = latest_df.withColumn(
            "old", F.max("entry").over(prior_loads_window)
        )
        upserts_df = with_previous_df.filter(
            (col("load") > 0) & supersedes("entry", "old")
        )
        weighted_df = upserts_df.selectExpr(
            "load", "explode(map(1, entry, -1, old)) AS (weight, change)"
        )
        return weighted_df.filter("change IS NOT NULL").select(
            "change.*", "weight", "load"
        )

    def _current_counts(self, layers: LayerList) -> DataFrame:
        snapshot = self._counts.require()
        fact = self._counts.read(snapshot)
        changes = self._changes_since(snapshot, layers)
        if changes is None:
            return fact
        weights = [
            expr(f"IF(attempted = '{flag}', weight, 0)") for flag in (YES, NO)
        ] + [col("weight")]
        sum_exprs = [
            F.sum(weight).alias(measure) for measure, weight in zip(MEASURES, weights)
        ]
        deltas = self._with_cell_key(
            changes.filter("is_valid").groupBy(*self.dimensions).agg(*sum_exprs)
        )
        joined = fact.alias("old").join(deltas.alias("new"), _CELL_KEY, "full")
        return joined.selectExpr(
            *[
                f"coalesce(old.{name}, new.{name}) AS {name}"
                for name in self.dimensions
            ],
            *[
                f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0) AS {name}"
                for name in MEASURES
            ],
            _CELL_KEY,
        ).filter(f"{INCIDENT_COUNT} != 0")

    def _with_cell_key(self, fact: DataFrame) -> DataFrame:
        """Add a non-null surrogate join key, since a null-safe join on the dimensions cannot use bucketing."""
        return fact.withColumn(
            _CELL_KEY, unhex(sha2(to_json(struct(*self.dimensions)), 224))
        )

    def _changes_since(self, snapshot: Snapshot, layers: LayerList) -> DataFrame | None:
        newer_layers = [
            layer for load_id, layer in layers if load_id > snapshot.progress["loads"]
        ]
        if not newer_layers:
            return None
        schema = StructType([*self._ledger.require().schema]).add("weight", "integer")
        paths = [
            escape_glob_path(f"{self.path}/changes/{layer}") for layer in newer_layers
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def apply_monthly_loads(fact_table: LiveFact, feed: DataFrame) -> list[str]:
    """Apply the feed as one load per UTC month of ``received_at`` and return the months applied.

    A month is skipped if it was already applied with the same reports, so an interrupted run resumes
    at its first unfinished month, and a month with late-arriving reports is reapplied. On completion,
    the stored counts include every load.
    """
    feed_with_month = feed.withColumn("month", month_label(utc_date("received_at")))
    fingerprint = expr(
        "count(*) || ':' || sum(CAST(xxhash64(report_id) AS DECIMAL(38, 0)))"
    )
    fingerprints = dict(feed_with_month.groupBy("month").agg(fingerprint).collect())
    applied_fingerprints = fact_table.done()
    pending_months = sorted(
        month
        for month in fingerprints
        if applied_fingerprints.get(month) != fingerprints[month]
    )
    if pending_months:
        loads_df = feed_with_month.withColumn(
            "load",
            map_values(
                "month", {month: i for i, month in enumerate(pending_months, start=1)}
            ),
        )
        fact_table.apply_loads(
            loads_df.dropna(subset="load"),
            [{month: fingerprints[month]} for month in pending_months],
        )
    fact_table.publish()
    log.info("Applied the months %s to %s", pending_months, fact_table.path)
    return pending_months
