import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) or longer rows."""
    names = ("doc_id long", "text string", "lang string", "source string", "n_chars long")

    def build(rows):
        full = [(*r, *(None,) * (5 - len(r))) for r in rows]
        return spark.createDataFrame(full, ", ".join(names))

    return build
