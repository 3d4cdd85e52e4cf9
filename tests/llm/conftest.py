from types import FunctionType

import pytest
from pyspark.cloudpickle import CloudPickler

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Fail if library code is pickled by reference, since executors may not have the library installed."""
    original_reducer = CloudPickler.reducer_override

    def reduce_and_check(self, value):
        reduced = original_reducer(self, value)
        if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not str(value.__module__).startswith("doorplate"), value
        return reduced

    monkeypatch.setattr(CloudPickler, "reducer_override", reduce_and_check)


@pytest.fixture
def odd_docs(spark):
    return create_corpus(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return create_corpus(spark, [])


@pytest.fixture
def tiny_blocks(as_on_a_cluster, monkeypatch):
    """Lower the node, block and shard limits so a few dozen texts exercise the large-scale code paths."""
    monkeypatch.setattr("doorplate.llm.chosen_path.SMALL_NODE", 24)
    monkeypatch.setattr("doorplate.llm.chosen_path.MAX_BROADCAST_NODES", 20)
    monkeypatch.setattr("doorplate.llm.set_links.SETS_PER_BLOCK", 16)
    monkeypatch.setattr("doorplate.llm.private_shingles.SHINGLES_PER_SHARD", 2000)
