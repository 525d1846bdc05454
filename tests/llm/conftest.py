import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make a small table from rows and a schema, over several partitions."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)


@pytest.fixture(scope="session")
def word_list():
    """Invented words, enough for texts that share nothing by chance."""
    return [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "lt", "mp", "ck")]
