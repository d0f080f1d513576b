import pytest
from pyspark.sql import SparkSession

from forecourt.session import STARTUP_SETTINGS
from forecourt.sources.warehouse import Warehouse
from tests.builders import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a session in a daylight saving time zone to expose time zone dependence. Failed tasks retry once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **STARTUP_SETTINGS,
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
