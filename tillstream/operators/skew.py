"""Heavy-hitter detection, used to choose query plans that mitigate data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit

from tillstream.workspace import compute_aggregates

# Maximum number of values reported, and the sketch size. These are enough to find every value that
# occurs in more than 1 in 500 rows.
_MAX_REPORTED = 500
_MAX_TRACKED = 5000


def approx_top_values(column: Column, n_reported: int, n_tracked: int) -> Column:
    """Build a sketch-based top-k aggregate that returns each ``item`` and its estimated ``count``."""
    return call_function("approx_top_k", column, lit(n_reported), lit(n_tracked))


def find_heavy_hitters(df: DataFrame, column: Column, min_rows: int) -> list:
    """Return the top values with an estimated count of at least ``min_rows``. Shuffles no rows."""
    top_values = compute_aggregates(
        df, found=approx_top_values(column, _MAX_REPORTED, _MAX_TRACKED)
    ).found
    return [item for item, count in top_values if count >= min_rows]


def heavy_hitters_agg(column: Column) -> Column:
    """Build the ``approx_top_values`` aggregate whose result ``find_heavy_hitters`` filters."""
    return approx_top_values(column, _MAX_REPORTED, _MAX_TRACKED)
