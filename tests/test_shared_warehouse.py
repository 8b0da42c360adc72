"""Jobs on a cluster write below the session's warehouse, which its machines share."""

import pytest
from betlake.session import output_root


@pytest.fixture
def cluster(spark, monkeypatch):
    """The test session under a cluster master's name, without an output folder of its own."""
    folder = spark.conf.get("betlake.output.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    spark.conf.unset("betlake.output.dir")
    yield spark
    spark.conf.set("betlake.output.dir", folder)


def test_output_lies_in_the_warehouse(cluster):
    assert output_root(cluster) == cluster.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + "/betlake_files"
