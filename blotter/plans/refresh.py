"""Full refresh of a data lake, from landing files to the raw, clean and refined tables and the CSV export."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blotter.functions.ratios import total
from blotter.operators.facts import INCIDENT_COUNT
from blotter.operators.frames import union_parts
from blotter.plans import stages
from blotter.sources.exports import read_export
from blotter.sources.files import HadoopFileSystem
from blotter.sources.landing import select_incident_columns
from blotter.sources.parquet import read_parquet
from blotter.spec import CleaningSpec

log = logging.getLogger(__name__)

ZONES = ("raw", "clean", "refined", "export")
_COMPLETION_MARKER = "_refresh.json"


class LakeRefresh:
    """Rebuilds the four zones of ``lake`` in order, each from the previous zone's stored output.

    A finished zone gets a completion marker with the run ID and the stage's metrics. Overwriting a zone
    also deletes its marker, so a partially written zone never appears complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        lake: str,
        spec: CleaningSpec,
        pad_columns: bool = True,
    ):
        self.spark = spark
        self.landing = landing
        self.lake = lake
        self.spec = spec
        self.pad_columns = pad_columns
        self._files = HadoopFileSystem(spark)

    def path(self, zone: str) -> str:
        return f"{self.lake}/{zone}"

    def read(self, zone: str) -> DataFrame:
        """Read a zone's stored rows. The export zone is read from its CSV files."""
        if zone == "export":
            return read_export(self.spark, self.path(zone), self.read("refined").schema)
        return read_parquet(self.spark, self.path(zone))

    def ingest(self) -> dict:
        return {
            "rows_out": stages.ingest(
                self.spark, self.landing, self.path("raw"), self.pad_columns
            )
        }

    def clean(self) -> dict:
        return asdict(
            stages.write_clean_table(
                select_incident_columns(self.read("raw")), self.path("clean"), self.spec
            )
        )

    def count(self) -> dict:
        return {
            "rows_out": stages.write_fact_table(
                self.read("clean"), self.path("refined")
            )
        }

    def export(self) -> dict:
        return {
            "rows_out": stages.export_fact(self.read("refined"), self.path("export"))
        }

    def run(self, resume: bool = False, retries: int = 1) -> dict[str, dict]:
        """Run the stages and return each zone's metrics. A failed stage is retried up to ``retries`` times.

        With ``resume``, stages completed by the previous run are skipped, provided that it used the same
        landing folder and settings.
        """
        settings = repr((self.landing, self.spec, self.pad_columns))
        previous_marker = self._receipt("raw") if resume else {}
        run_id = (
            previous_marker["run_id"]
            if previous_marker.get("settings") == settings
            else uuid.uuid4().hex
        )
        zone_metrics, resuming = {}, True
        for zone, stage in zip(
            ZONES, (self.ingest, self.clean, self.count, self.export)
        ):
            marker = self._receipt(zone)
            resuming = resuming and marker.get("run_id") == run_id
            if resuming:
                log.info("The %s zone is already finished", zone)
            else:
                marker = {
                    "run_id": run_id,
                    "settings": settings,
                    "figures": _run_with_retries(stage, zone, retries),
                }
                self._files.write_note(
                    f"{self.path(zone)}/{_COMPLETION_MARKER}", marker
                )
            zone_metrics[zone] = marker["figures"]
        return zone_metrics

    def reconcile(self) -> DataFrame:
        """Count the stored rows and incidents per zone. The clean, refined and export incident counts should match."""

        def count_zone(zone: str) -> DataFrame:
            df = self.read(zone)
            incident_count = (
                total(INCIDENT_COUNT) if zone in ("refined", "export") else F.count("*")
            )
            return df.agg(
                lit(zone).alias("zone"),
                F.count("*").alias("row_count"),
                incident_count.alias(INCIDENT_COUNT),
            )

        return union_parts(*map(count_zone, ZONES))

    def _receipt(self, zone: str) -> dict:
        return self._files.read_note(f"{self.path(zone)}/{_COMPLETION_MARKER}") or {}


def _run_with_retries(stage: Callable[[], dict], zone: str, retries: int) -> dict:
    for _ in range(retries):
        try:
            return stage()
        except Exception:
            log.exception("Writing the %s zone failed; trying again", zone)
    return stage()
