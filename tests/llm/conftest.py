import pytest


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that splits even tiny tables into multiple partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
