import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and the odd copy (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def tables():
    root = data_root()

    def path(name: str) -> str:
        return os.path.join(root, name)
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from verdant.session import build_session

    s = build_session("local[4]", app="verdant-tests")
    scratch = tmp_path_factory.mktemp("spark")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    s.conf.set("verdant.output.dir", str(scratch / "outputs"))
    yield s
    s.stop()
