"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from blotter.functions.text import quoted
from blotter.operators.dedup import EVENT_ID
from blotter.scratch import materialize

# Each stratum's hash values are bucketed into 2**12 bins.
_BIN_BITS = 12


def stratified_sample(
    df: DataFrame,
    stratum: str = "jurisdiction",
    one_in: int = 100,
    key: str = EVENT_ID,
    seed: int = 0,
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each stratum of n rows, adding n as ``<stratum>_rows``.

    ``key`` identifies a row; rows with a null key or stratum are dropped. The rows with the lowest key
    hashes are selected, so the sample depends only on the data and ``seed``. To avoid sorting a whole
    stratum, a histogram of the hashes determines which bins are included in full and how many rows to
    take from the last one. ``df`` is scanned twice.
    """
    key_hash = xxhash64(lit(seed), key)
    binned = df.dropna(subset=[stratum, key]).withColumn(
        "_bin", shiftright(key_hash, 64 - _BIN_BITS)
    )

    stratum_window = Window.partitionBy(stratum)
    size_column = f"{stratum}_rows"
    histogram = (
        binned.groupBy(stratum, "_bin")
        .count()
        .withColumn(size_column, F.sum("count").over(stratum_window))
    )
    bin_offset = F.sum("count").over(stratum_window.orderBy("_bin")) - col("count")
    sample_size = expr(f"({size_column} + {int(one_in) - 1}) div {int(one_in)}")
    selected_bins = histogram.select(
        stratum, "_bin", size_column, (sample_size - bin_offset).alias("_places")
    ).filter("_places > 0")

    rank_in_bin = row_number().over(
        Window.partitionBy(stratum, "_bin").orderBy(key_hash, key)
    )
    candidates = binned.join(
        materialize(selected_bins, "sample-bins"), [stratum, "_bin"]
    ).withColumn("_place", rank_in_bin)
    return candidates.filter("_place <= _places").select(
        *map(quoted, df.columns), size_column
    )
