"""DataFrame helpers shared by several operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tillstream.operators.joins import LookupTable
from tillstream.session import settings
from tillstream.workspace import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result in shared storage and clean up its temporary files.

    Shuffle files are deleted as soon as they are read, and intermediate tables when the step ends.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        caller_context = copy_context()
        with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
            return caller_context.run(materialize, step(df, *args, **kwargs))

    return wrapper


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str, **join_keys: Column
) -> DataFrame:
    """Join documents to their results on join keys computed from each document.

    The document's columns are nested in the ``doc`` struct to avoid name collisions with the
    result columns. The documents are not shuffled if the results are small enough to broadcast.
    """
    key_columns = (key.alias(name) for name, key in join_keys.items())
    return LookupTable(results_df, *join_keys).join(
        docs.select(struct("*").alias("doc"), *key_columns), how
    )
