"""Public CSV release with small-cell suppression to prevent re-identification of individuals."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.disclosure import HIERARCHY, pooled_counts
from blotter.operators.facts import INCIDENT_COUNT
from blotter.scratch import Workspace
from blotter.sources.exports import write_export, read_export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A published folder, with the number of incidents ``released`` at each depth and the number ``withheld``.

    These totals are for the publisher and are not written to the folder, since ``withheld`` is below the minimum count.
    """

    folder: str
    schema: StructType
    released: dict[int, int]
    withheld: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published files. An unquoted empty field is null, and a quoted one is an empty string."""
        return read_export(spark, self.folder, self.schema, null_text=uuid.uuid4().hex)


def publish_release(
    fact: DataFrame,
    folder: str,
    hierarchy: Sequence[str] = HIERARCHY,
    min_count: int = 5,
) -> Release:
    """Overwrite ``folder`` with the output of ``pooled_counts``.

    The rows are staged and validated first. If any count to be published is below ``min_count``, a
    ``ValueError`` is raised and the previous release stays in place.
    """
    with Workspace(fact.sparkSession, "release") as workspace:
        pooled_df = workspace.store(pooled_counts(fact, hierarchy, min_count))
        depth_stats = (
            pooled_df.groupBy("depth")
            .agg(
                F.sum(INCIDENT_COUNT).alias("total"),
                F.min(INCIDENT_COUNT).alias("least"),
            )
            .collect()
        )
        if any(row.least < min_count for row in depth_stats if row.depth is not None):
            raise ValueError(
                f"A count is under the minimum of {min_count}; nothing was published"
            )
        rows_written = write_export(pooled_df.filter("depth IS NOT NULL"), folder)
    totals_by_depth = {row.depth: row.total for row in depth_stats}
    released = {
        depth: totals_by_depth.get(depth, 0) for depth in range(len(hierarchy) + 1)
    }
    log.info(
        "Published %d rows in %s; incidents by depth: %s",
        rows_written,
        folder,
        released,
    )
    log.info("Withheld %d incidents", totals_by_depth.get(None, 0))
    return Release(folder, pooled_df.schema, released, totals_by_depth.get(None, 0))
