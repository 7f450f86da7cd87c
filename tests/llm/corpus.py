"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "key",
        "digest",
        "row",
        "rank",
        "group",
        "size",
        "count",
        "number",
        "seen",
        "leaks",
    ),
    *(
        "score",
        "kept",
        "target",
        "pos",
        "col",
        "word",
        "part",
        "point",
        "_salt",
        "new_text",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄÖ İ K x \U0001f600",
    "\x00 a\x85b",
    "12 34",
]


def words(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, n_words, alphabet))


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | dict]
) -> DataFrame:
    """Create a documents DataFrame with three partitions and default IDs starting at 0.

    Each row is either a text or a dict of column values that override the defaults.
    """
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": i, "lang": "en", "source": "web", **row}
        for i, row in enumerate(overrides)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def rows_by_doc_id(result: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}


def sorted_doc_ids(result: DataFrame) -> Sequence[int | None]:
    return sorted(
        result.toArrow()["doc_id"].to_pylist(),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def runs_python(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
