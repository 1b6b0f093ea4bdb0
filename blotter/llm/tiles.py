"""Split hash buckets into bounded-size rows (tiles), so that no task has to hold an entire skewed bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
)

from blotter.scratch import Workspace


def split_into_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    tile_size: int,
    workspace: Workspace,
    output_col: str = "members",
) -> DataFrame:
    """Return ``(*keys, tile, members)``, salting each bucket by the unique ``id_col`` into tiles of about ``tile_size`` rows.

    The counts of the large buckets are materialized first so that Spark has size statistics for them. If
    there are few, it broadcasts them and shuffles the rows once, by tile. Without the statistics it would
    shuffle by bucket for the join and then build all tiles of a skewed bucket in that same task.
    """
    large_buckets = workspace.store(
        df.groupBy(*keys).count().filter(col("count") > tile_size)
    )
    tile = pmod(xxhash64(id_col), ceil(coalesce("count", lit(1)) / tile_size))
    member = struct(*[column for column in df.columns if column not in keys])
    grouped = df.join(large_buckets, list(keys), "left").groupBy(
        *keys, tile.alias("tile")
    )
    return grouped.agg(collect_list(member).alias(output_col))
