"""Feature encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from blotter.functions.text import quoted
from blotter.scratch import materialize

# Feature hashing keeps the model size fixed and handles categories not seen in training.
FEATURE_COUNT = 2**13


def with_features(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Add a hashed one-hot ``features`` vector for the categorical columns, treating null as a category."""
    string_cols = {
        f"_category_{i}": coalesce(col(quoted(name)).cast("string"), lit(""))
        for i, name in enumerate(categorical_cols)
    }
    hasher = FeatureHasher(
        numFeatures=FEATURE_COUNT, inputCols=list(string_cols), outputCol="features"
    )
    return hasher.transform(df.withColumns(string_cols)).drop(*string_cols)


def build_weighted_examples(
    df: DataFrame, categorical_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Materialize one example per combination of categories and target, with its row count as ``weight``."""
    return materialize(
        df.groupBy(*categorical_cols, target_col).agg(count("*").alias("weight")),
        "examples",
    )
