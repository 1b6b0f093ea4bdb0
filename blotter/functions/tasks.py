"""Column expressions for a row's position within its partition."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# monotonically_increasing_id() stores the row index in these low bits and the partition ID in the bits above.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return expr(f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}")
