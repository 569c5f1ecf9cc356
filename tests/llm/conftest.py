import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Keep several shuffle partitions, which Spark would otherwise coalesce into one at this data size."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
