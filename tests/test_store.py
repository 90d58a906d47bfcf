from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cardsieve import runtime
from cardsieve.sources.store import Store, load_stage, save_stage


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_reading_uncommitted_table_raises(store):
    with pytest.raises(FileNotFoundError, match="no complete 'numbers'"):
        store.read("numbers")


def test_save_stage_overwrites_without_affecting_existing_readers(spark, tmp_path):
    save_stage(spark.range(2), str(tmp_path))
    snapshot_df = load_stage(spark, str(tmp_path))
    save_stage(spark.range(5, 6), str(tmp_path))
    assert (ids(snapshot_df), ids(load_stage(spark, str(tmp_path)))) == ([0, 1], [5])


def test_multi_table_update_is_atomic(spark, store):
    with store.update() as update:
        update.replace("first", spark.range(1))
    with pytest.raises(PySparkException), store.update() as update:
        update.append("first", spark.range(1, 3))
        assert ids(update.read("first")) == [0, 1, 2]
        assert ids(store.read("first")) == [0]
        update.replace(
            "second", spark.range(3).select((lit(1) / col("id")).alias("id"))
        )
    assert list(store.latest().tables) == ["first"]
    assert ids(store.read("first")) == [0]


def test_concurrent_commit_of_same_version_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_update:
        stale_update.replace("numbers", spark.range(1))
        with store.update() as concurrent_update:
            concurrent_update.replace("numbers", spark.range(7, 8))
    assert ids(store.read("numbers")) == [7]


def test_replace_parts_with_empty_input_clears_partition_and_preserves_schema(
    spark, store
):
    numbers_df = spark.range(4).withColumn("parity", col("id") % 2)
    with store.update() as update:
        update.replace_parts("numbers", numbers_df, by="parity")
    for partition_value, expected_ids in (("0", [1, 3]), ("1", [])):
        with store.update() as update:
            update.replace_parts(
                "numbers", numbers_df.limit(0), by="parity", only=[partition_value]
            )
        assert ids(store.read("numbers")) == expected_ids
        assert store.read("numbers").dtypes == numbers_df.dtypes


def test_compaction_preserves_all_rows(spark, store):
    for i in range(3):
        with store.update() as update:
            update.append("numbers", spark.range(i, i + 1))
    store.consolidate("numbers")
    assert (len(store.latest().parts("numbers")), ids(store.read("numbers"))) == (
        1,
        [0, 1, 2],
    )


def test_repeated_appends_compact_parts_and_advance_latest_version(
    spark, store, monkeypatch
):
    monkeypatch.setattr("cardsieve.sources.store._PARTS_PER_LEVEL", 3)
    for i in range(10):
        assert store.latest().number == i
        with store.update() as update:
            update.append_parts("numbers", spark.range(2 * i, 2 * i + 2), col("id") % 2)
    assert len(store.latest().parts("numbers")) == 4 and ids(store.read("numbers")) == [
        *range(20)
    ]
    assert ids(store.latest().read("numbers", ["1"])) == [*range(1, 20, 2)]


def test_replaced_tables_are_listed_as_unused(spark, store):
    save_stage(spark.range(2), store.root.path())
    replaced_folder = store.latest().folder("transactions")
    save_stage(spark.range(3), store.root.path())
    assert store.unused_folders() == [replaced_folder]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(2))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(outer_df)]
        )
        files = [Path(uri.removeprefix("file:")) for uri in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert (
        files and not any(file.exists() for file in files) and ids(outer_df) == [0, 1]
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_scratch_root_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._get_local_scratch_root("yarn")
