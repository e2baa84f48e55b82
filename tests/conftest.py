import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.join(ROOT, "tests")):
    if path not in sys.path:
        sys.path.insert(0, path)

from store_fixtures import COMMITS_SCHEMA, EVENTS_SCHEMA, OPS_SCHEMA, commit_rows, ops_rows

@pytest.fixture(scope="session")
def spark():
    from layergraph.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="layergraph-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def make_store(spark):
    """Write a small store folder (layer_ops, layer_commits, head_events) and return its path."""

    def make(parents, layer_ops, events=(), raw_ops=None):
        root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
        ops = raw_ops if raw_ops is not None else ops_rows(layer_ops)
        spark.createDataFrame(ops, OPS_SCHEMA).coalesce(1).write.parquet(f"{root}/layer_ops.parquet")
        spark.createDataFrame(commit_rows(parents), COMMITS_SCHEMA).coalesce(1).write.parquet(
            f"{root}/layer_commits.parquet"
        )
        spark.createDataFrame(list(events), EVENTS_SCHEMA).coalesce(1).write.parquet(f"{root}/head_events.parquet")
        return root

    return make
