import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridtide.tuning import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark with different half-hour session and JVM offsets to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=Asia/Kolkata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data root, which has one directory of tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole", "cut"])
def any_plan(request, spark):
    """Run a test with defaults, then with series split into tiny segments and no broadcasts."""
    overrides = {HOT_KEY_ROWS_SETTING: 20, BROADCAST_ROWS_SETTING: -1}
    with session_settings(spark, overrides if request.param == "cut" else {}):
        yield
