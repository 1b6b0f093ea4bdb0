"""Star schema for reporting tools: four dimension tables and a narrow fact table."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from blotter.operators.facts import sum_measures
from blotter.operators.frames import union_parts, add_missing_columns
from blotter.operators.numbering import add_global_row_number
from blotter.scratch import Workspace
from blotter.sources.parquet import read_parquet, write_parquet
from blotter.sources.snapshots import ProgressJournal
from blotter.vocabulary import DIMENSIONS, FACT_TYPES, MEASURES

log = logging.getLogger(__name__)

# Natural key columns of each dimension. Each distinct combination is one member.
DIMENSION_ATTRIBUTES = {
    "place": ("department", "jurisdiction", "neighborhood"),
    "period": ("event_year", "month_name"),
    "slot": ("weekday_name", "time_band"),
    "offense": ("offense", "robbery_victim", "theft_victim"),
}
DIMENSION_KEYS = {dimension: f"{dimension}_key" for dimension in DIMENSION_ATTRIBUTES}

_FACT_COLUMNS = (*DIMENSION_KEYS.values(), *MEASURES)
_FACT_SCHEMA = ", ".join(f"{name} bigint" for name in _FACT_COLUMNS)


class StarSchema:
    """A star schema stored as plain Parquet tables under ``path``: ``fact`` and one table per dimension.

    Dimensions are partitioned by load. Each partition holds that load's new members, with surrogate keys
    continuing from the previous maximum. The fact table is partitioned by period, and a load overwrites
    only the affected partitions. Fact rows are staged and validated before the load is committed to the
    journal, after which publishing them can be retried until it succeeds. This makes each load atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = ProgressJournal(spark, f"{path}/_loads")

    def load(self, name: str, fact_df: DataFrame) -> dict[str, int]:
        """Load fact rows and return the number of new members per dimension.

        Duplicate rows are summed, and null is a valid attribute value. Reloading an applied ``name`` is a no-op.
        """
        applied_loads = self._finished()
        if name in applied_loads:
            return applied_loads[name]
        with Workspace(self.spark, "star") as workspace:
            typed_columns = [
                col(column).cast(data_type) for column, data_type in FACT_TYPES.items()
            ]
            typed_df = add_missing_columns(fact_df, FACT_TYPES).select(*typed_columns)
            batch_df = workspace.store(
                typed_df.groupBy(*DIMENSIONS).agg(*sum_measures(MEASURES))
            )
            new_member_counts = {
                dimension: self._add_members(
                    dimension, batch_df, applied_loads, workspace
                )
                for dimension in DIMENSION_ATTRIBUTES
            }
            dimension_dfs = {
                dimension: self._members(dimension, len(applied_loads) + 1)
                for dimension in DIMENSION_ATTRIBUTES
            }
            write_parquet(self._merged(batch_df, dimension_dfs), f"{self.path}/staged")
        check_referential_integrity(self._staged(), dimension_dfs)
        self._journal.record(
            loads={**applied_loads, name: new_member_counts}, in_place=False
        )
        log.info(
            "Load %s brought these new members to %s: %s",
            name,
            self.path,
            new_member_counts,
        )
        return self._finished()[name]

    def dimension(self, dimension: str) -> DataFrame:
        """Return the surrogate key and attributes of each member of the dimension."""
        return self._members(dimension, len(self._finished()))

    def fact(self) -> DataFrame:
        """Return the four dimension keys and three measures, with one row per key combination."""
        self._finished()
        return read_parquet(self.spark, f"{self.path}/fact", _FACT_SCHEMA).select(
            *_FACT_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        joined_df = reduce(
            lambda df, name: df.join(self.dimension(name), DIMENSION_KEYS[name]),
            DIMENSION_ATTRIBUTES,
            self.fact(),
        )
        return joined_df.select(
            *DIMENSION_KEYS.values(),
            *(
                column
                for attributes in DIMENSION_ATTRIBUTES.values()
                for column in attributes
            ),
            *MEASURES,
        )

    def _finished(self) -> dict[str, dict[str, int]]:
        """Publish the last load's staged rows if pending, and return the new member counts of each applied load."""
        journal_entry = self._journal.latest() or {"loads": {}, "in_place": True}
        if not journal_entry["in_place"]:
            writer = (
                self._staged()
                .hint("rebalance", DIMENSION_KEYS["period"])
                .write.partitionBy(DIMENSION_KEYS["period"])
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(f"{self.path}/fact")
            self._journal.record(loads=journal_entry["loads"], in_place=True)
        return journal_entry["loads"]

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(_FACT_SCHEMA).parquet(f"{self.path}/staged")

    def _members(self, dimension: str, max_load: int) -> DataFrame:
        attributes_ddl = ", ".join(
            f"{column} {FACT_TYPES[column]}"
            for column in DIMENSION_ATTRIBUTES[dimension]
        )
        members_df = read_parquet(
            self.spark,
            f"{self.path}/{dimension}",
            f"{DIMENSION_KEYS[dimension]} bigint, {attributes_ddl}, load int",
        )
        return members_df.filter(col("load") <= max_load).drop("load")

    def _add_members(
        self,
        dimension: str,
        batch_df: DataFrame,
        applied_loads: dict,
        workspace: Workspace,
    ) -> int:
        key = DIMENSION_KEYS[dimension]
        attributes = DIMENSION_ATTRIBUTES[dimension]
        new_members_df = (
            batch_df.select(*attributes)
            .distinct()
            .subtract(self._members(dimension, len(applied_loads)).drop(key))
        )
        max_key = sum(counts[dimension] for counts in applied_loads.values())
        keyed_df = add_global_row_number(
            new_members_df, attributes, key, workspace
        ).select((col(key) + max_key).alias(key), *attributes)
        return write_parquet(
            keyed_df, f"{self.path}/{dimension}/load={len(applied_loads) + 1}"
        )

    def _merged(
        self, batch_df: DataFrame, dimension_dfs: dict[str, DataFrame]
    ) -> DataFrame:
        """Merge the batch with the existing fact rows of the affected periods, summing the measures."""

        def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
            members_df = dimension_dfs[name].select(
                DIMENSION_KEYS[name], _build_member_struct(name).alias("member")
            )
            return df.join(
                members_df, _build_member_struct(name) == col("member")
            ).drop("member", *DIMENSION_ATTRIBUTES[name])

        periods_df = with_surrogate_key(
            batch_df.select(*DIMENSION_ATTRIBUTES["period"]).distinct(), "period"
        )
        # Periods are months, so there are few keys to collect. Filtering on them enables partition pruning.
        affected_df = self.fact().filter(
            col(DIMENSION_KEYS["period"]).isin([key for (key,) in periods_df.collect()])
        )
        return (
            affected_df.unionByName(
                reduce(with_surrogate_key, DIMENSION_ATTRIBUTES, batch_df)
            )
            .groupBy(*DIMENSION_KEYS.values())
            .agg(*sum_measures(MEASURES))
        )


def check_referential_integrity(
    fact_df: DataFrame, dimension_dfs: dict[str, DataFrame]
) -> None:
    """Raise ``ValueError`` if a key is null or does not match exactly one dimension member."""
    foreign_keys_df = fact_df.unpivot(
        [], [DIMENSION_KEYS[name] for name in dimension_dfs], "column", "key"
    ).withColumn("members", lit(0))
    primary_key_dfs = [
        members_df.select(
            lit(DIMENSION_KEYS[name]).alias("column"),
            col(DIMENSION_KEYS[name]).alias("key"),
            lit(1).alias("members"),
        )
        for name, members_df in dimension_dfs.items()
    ]
    member_counts_df = (
        union_parts(foreign_keys_df, *primary_key_dfs)
        .groupBy("column", "key")
        .agg(F.sum("members").alias("members"))
    )
    if violation := member_counts_df.filter("members != 1 OR key IS NULL").first():
        raise ValueError(
            f"{violation.column} {violation.key} has {violation.members} members"
        )


def _build_member_struct(dimension: str) -> Column:
    """Pack the dimension's attributes into one join key. Struct equality is null-safe for its fields."""
    return struct(*DIMENSION_ATTRIBUTES[dimension])
