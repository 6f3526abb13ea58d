import os
import tempfile

import pytest

from shelflife.session import build_session

TABLES = ("category", "stores", "products", "store_sales", "warranty")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shelflife-tests-")
    session = build_session(
        "local[4]", app_name="shelflife-tests", shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false",
               "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
