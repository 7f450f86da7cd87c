import pytest
from pyspark.sql import DataFrame

from tillstream.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_docs(spark, sample_shop) -> DataFrame:
    return read_table(spark, sample_shop, "documents")
