import os
from pathlib import Path

import pytest

from lullwatch.scale.hot_keys import HOT_GROUP_SETTING
from lullwatch.session import build_session
from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so planning and compilation dominate runtime.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the time zone, so use one with a DST change in the data.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, spark):
    """Yield a dataset directory.

    The edge-case dataset runs as it would at scale, with hot-key slicing and auto-broadcast off.
    """
    if request.param == "ordinary":
        yield str(request.getfixturevalue("data_root") / "sf0.001")
    else:
        large_scale_conf = {
            HOT_GROUP_SETTING: "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, large_scale_conf):
            yield str(request.getfixturevalue("awkward_dir"))


@pytest.fixture
def eager_slicing(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    with settings(spark, {HOT_GROUP_SETTING: "8"}):
        yield
