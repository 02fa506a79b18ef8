import pytest

from chalkline.llm.lookups import MAX_BROADCAST_SETTING
from tests.llm.samples import make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_documents()


@pytest.fixture
def odd_table(spark, odd):
    return table(spark, odd, clashing=True)


@pytest.fixture
def empty_table(spark):
    return table(spark, [], clashing=True)


@pytest.fixture
def in_pieces(spark, monkeypatch):
    """Return a session that forces a small corpus through the large-corpus code paths."""
    monkeypatch.setattr("chalkline.llm.corpus.BLOCK_BYTES", 5_000)
    monkeypatch.setattr("chalkline.llm.hash_tables.TEXT_BYTES_PER_SHARD", 20_000)
    monkeypatch.setattr("chalkline.llm.hash_tables.ENTRIES_PER_SHARD", 2_000)
    monkeypatch.setattr("chalkline.llm.hash_tables._KEYS_PER_MERGE", 500)
    monkeypatch.setattr("chalkline.llm.jaccard_join._LINKS_PER_TASK", 30)
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "in_pieces"])
def session(request):
    return request.getfixturevalue(request.param)
