import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from costlens.session import RECOMMENDED_CONF

TABLES = [
    "customers", "users", "providers", "sources", "manifests", "exchange_rates", "exchange_rate_history", "cloud_costs",
    "ocp_usage", "cost_models", "report_periods", "cluster_inventory", "tag_summaries", "customer_notes",
]


def data_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="costlens-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("costlens-tests")
        .config("spark.driver.memory", "4g")  # the driver is the only executor here
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
