from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortlake import clock
from cohortlake.session import get_session
from tests.awkward import make_edge_case_datasets
from tests.support import SNAPSHOT_TIME, get_sample_warehouse_path, write_warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        # Use a time zone with daylight saving time to check that results do not depend on it.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def pinned_clock() -> None:
    clock.freeze_time(SNAPSHOT_TIME)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def warehouse(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty warehouses."""
    return request.getfixturevalue(request.param)
