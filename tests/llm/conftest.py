import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Use few shuffle partitions: the corpora are tiny, so more would only add empty tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
