import os
import tempfile

import pytest

from pricetide.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricetide-tests-")
    session = build_session(master="local[4]", app_name="pricetide-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="pricetide-out-")
