import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tickerpulse.session import build_session
    session = build_session("tickerpulse-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerpulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def lexicon(spark):
    # a made-up lexicon for the rule tests
    rows = [("good", 1.9, "word"), ("bad", -2.5, "word"), ("great", 3.1, "word"),
            ("encouraging", 2.3, "word"), ("loss", -2.3, "word"), ("very", 0.293, "booster"),
            ("slightly", -0.293, "booster"), ("not", None, "negator"), ("never", None, "negator")]
    return spark.createDataFrame(rows, "token string, valence double, kind string")
