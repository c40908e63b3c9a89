"""Shared fixtures."""

from __future__ import annotations

import pytest

from halfstar.session import build_session, create_local_df
from halfstar.sources.tables import SCHEMAS
from halfstar.storage.publish import OutputFolder
from tests.helpers import sample_data_dir, write_rows
from tests.odd_tables import build_odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            # On tables this small, the JVM's optimizing compiler costs far more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # All tests share one JVM, use every core and include multi-megabyte texts. The default heap is only 1 GB.
            "spark.driver.memory": "3g",
            "spark.sql.ui.retainedExecutions": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            # Disable per-session class loaders so streaming queries reuse the code compiled for batch queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a directory of small tables covering nulls, duplicates, ties and other edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, records in build_odd_tables().items():
        write_rows(data_dir / f"{name}.parquet", name, records)
    return str(data_dir)


@pytest.fixture(params=["sample", "odd"])
def data(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema (or input table name) and records."""
    return lambda schema, records: create_local_df(
        spark, records, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
