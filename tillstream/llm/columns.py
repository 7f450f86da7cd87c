"""Column expressions for text processing, using only built-in Spark functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII strings.
    """
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 truncated to 16 bytes. Collisions are negligible in any corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def index_range(n: Column, step: int = 1) -> Column:
    """Return ``range(0, n, step)`` as an array. Unlike ``sequence``, it is empty for ``n < 1``."""
    return when(n > 0, sequence(lit(0), n - 1, lit(step))).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]
