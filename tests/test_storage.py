"""Tests for scratch directories and stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chalkline.sources import stored
from chalkline.sources.scratch import materialize, scratch_folder, scratch_scope
from chalkline.sources.stored import KeyedTable, UnkeyedTable

SCHEMA = "name string, n bigint"


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"file://{tmp_path}/room counts", SCHEMA, key=["name"])


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(1))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        saved_df = materialize(materialize(spark.range(3)), f"{tmp_path}/kept")
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert saved_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_upsert_sets_deletes_and_reinserts_keys(spark, table):
    assert table.read().isEmpty()
    table.replace(counts(spark, a=1, b=2, c=3), "first")
    table.upsert(counts(spark, a=5, b=0, c=0, d=7), remove_if="n = 0")
    table.upsert(counts(spark, b=9))
    assert dict(table.read().collect()) == {"a": 5, "b": 9, "d": 7}
    assert dict(table.read(as_of="first").collect()) == {"a": 1, "b": 2, "c": 3}


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = UnkeyedTable(spark, str(tmp_path), SCHEMA)
    for label in ["monday", "tuesday", "monday"]:
        log.append(counts(spark, a=1), label)
    assert (log.labels(), log.read().count()) == (["monday", "tuesday"], 2)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(counts(spark, a=1))
    failing_df = counts(spark, a=2, b=3).withColumn(
        "n", expr("if(n = 3, raise_error('stop'), n)")
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "batch")
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(counts(spark, a=2, b=3), "batch")
    assert dict(table.read().collect()) == {"a": 2, "b": 3}


def test_reader_sees_subsequent_commits(spark, table):
    reader = KeyedTable(spark, table.path, SCHEMA, key=["name"])
    for n in range(3):
        table.upsert(counts(spark, a=n))
        assert dict(reader.read().collect()) == {"a": n}


def test_full_compaction_preserves_totals(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPDATES", 2)
    for label, name in ["1a", "2b", "3a", "1a"]:
        table.accumulate(counts(spark, **{name: 1}), label, {"n": F.sum})
    assert dict(table.read().collect()) == {"a": 2, "b": 1}
    assert not any("commit=1/" in path for path in table.read().inputFiles())


def test_small_batches_prune_buckets_and_do_not_rewrite_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["name"], bucket_by=["name"])
    table.replace(spark.range(100_000).selectExpr("string(id) AS name", "1L AS n"))
    base_files = set(table.read().inputFiles())
    table.upsert(counts(spark, **{"99": 0}), "removal", remove_if="true")
    for batch_id in range(40):
        batch_df = spark.sql(f"SELECT '{batch_id % 4}' AS name, 1L AS n")
        table.accumulate(batch_df, f"batch-{batch_id}", {"n": F.sum})
    files = set(table.read().inputFiles())
    assert base_files < files
    assert (
        len({path.split("commit=")[1].split("/")[0] for path in files})
        <= stored.MAX_UPDATES
    )
    assert tuple(table.read().agg(count("*"), F.sum("n")).first()) == (
        99_999,
        99_999 + 40,
    )
    assert dict(table.read(near=batch_df).collect())["3"] == 11
    assert table.read(near=batch_df).count() < 2 * 100_000 / stored.N_BUCKETS


def test_appended_commits_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPDATES", 2)
    log = UnkeyedTable(spark, str(tmp_path), SCHEMA)
    for n_rows in [50_000, 1, 1, 1, 1]:
        log.append(
            spark.range(n_rows, numPartitions=1).selectExpr(
                "string(id) AS name", "id AS n"
            )
        )
    assert (log.read().count(), len(log.labels())) == (50_004, 8)
    assert {
        path.split("commit=")[1].split("/")[0] for path in log.read().inputFiles()
    } == {"1", "8"}
