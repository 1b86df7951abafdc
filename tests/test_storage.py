from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs as arrow_fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corridora.session import checkpoint, get_shared_dir
from corridora.storage.files import read_csv, write_csv, write_files
from corridora.storage.quarantine import build_rejection
from corridora.storage.warehouse import Warehouse
from tests.support.builders import stopped_before_publishing
from tests.support.compare import assert_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, value string"
    ).coalesce(1)


def test_replace_creates_schema_and_overwrites_existing_rows(warehouse, pairs):
    table = warehouse.table("new.pairs", ["key"])
    previous_df = table.replace(pairs((1, "a"), (2, "b")))
    table.replace(pairs((None, ""), (2, None)))
    assert_rows(warehouse.table("new.pairs").read(), [(None, ""), (2, None)])
    assert_rows(previous_df, [(1, "a"), (2, "b")])
    assert table.replace(pairs()).dtypes == [("key", "int"), ("value", "string")]


def test_failed_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("test.pairs")
    failing_df = pairs((2, "b")).withColumn(
        "value", F.raise_error("value").cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, "a")])


def test_append_is_idempotent_per_label(warehouse, pairs):
    table = warehouse.table("test.pairs")
    table.append(pairs((1, "a")), "first")
    table.append(pairs((2, "b")), "second")
    assert_rows(table.append(pairs((2, "again")), "second"), [(2, "b")])
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_append_rejects_schema_mismatch(warehouse, pairs):
    table = warehouse.table("test.pairs")
    table.append(pairs((1, "a")))
    with pytest.raises(ValueError, match="other columns"):
        table.append(pairs((2, "b")).drop("value"))


def test_appends_share_one_path_and_exclude_unpublished_batch(warehouse, pairs):
    table = warehouse.table("test.pairs")
    for key in range(5):
        if key == 3:
            with stopped_before_publishing("test.pairs"):
                table.append(pairs((key, "stopped")))
        table.append(pairs((key, "a")))
    assert_rows(table.read(), [(key, "a") for key in range(5)])
    assert (len(table.version().paths), table.version().number) == (1, 5)


def test_upsert_updates_inserts_and_deletes_without_rewriting_other_buckets(
    warehouse, pairs
):
    table = warehouse.table("test.pairs", bucket="coalesce(key, 2) DIV 2")
    table.replace(
        pairs(
            (1, "stays"),
            (2, "old"),
            (2, "old"),
            (None, "old"),
            (3, "near"),
            (4, "goes"),
        )
    )
    unaffected_files = table.read([0]).inputFiles()
    changes_df = pairs((2, "new"), (None, "new"), (7, "added"))
    table.upsert(changes_df, ["key"], replacing=changes_df.union(pairs((4, None))))
    expected = [(1, "stays"), (2, "new"), (None, "new"), (3, "near"), (7, "added")]
    assert_rows(table.read(), expected)
    assert set(unaffected_files) < set(table.read().inputFiles())
    table.upsert(pairs(), ["key"], replacing=table.read())
    assert table.read().isEmpty()


def test_unused_files_lists_only_files_not_in_current_version(warehouse, pairs):
    table = warehouse.table("test.pairs", bucket="key")
    replaced_files = table.replace(pairs((1, "a"))).inputFiles()
    table.replace(pairs((2, "b"), (3, "c")))
    rewritten_files = table.read([3]).inputFiles()
    table.upsert(pairs((3, "d")), ["key"])
    unused_files = [row.path for row in warehouse.unused_files("test.pairs").collect()]
    assert sorted(Path(path).name for path in unused_files) == sorted(
        Path(path).name for path in replaced_files + rewritten_files
    )


def test_rejected_rows_are_quarantined(warehouse, pairs):
    table = warehouse.table("test.pairs")
    flagged_df = pairs((1, "a"), (-1, "b")).select(
        "*", build_rejection(F.when(F.col("key") < 0, "negative"))
    )
    assert_rows(table.replace(flagged_df), [(1, "a")])
    assert_rows(table.quarantined(), [(-1, "b", "negative")])


def test_stored_table_is_queryable_with_sql_until_discarded(spark, warehouse, pairs):
    warehouse.table("test.pairs").replace(pairs((1, "a")))
    warehouse.source_view("test.pairs", "stored_pairs")
    assert_rows(spark.sql("SELECT * FROM stored_pairs"), [(1, "a")])
    warehouse.discard("test.pairs")
    with pytest.raises(FileNotFoundError):
        warehouse.source_view("test.pairs", "stored_pairs")


def test_concurrent_write_conflict_rejects_later_commit(warehouse):
    with pytest.raises(RuntimeError, match="Another job"), warehouse.publishing(
        "test.files"
    ):
        with warehouse.publishing("test.files") as first_published:
            pass
    assert warehouse.published("test.files") == first_published


@pytest.mark.parametrize("name", ["table", "../up.x", "a.b.c", "a.b/c"])
def test_rejects_malformed_and_path_traversal_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside", "x")], "target string, content string"
    )
    with pytest.raises(PySparkException, match="points outside"):
        write_files(files_df, str(tmp_path / "inside")).collect()
    assert list(tmp_path.iterdir()) == []


def test_write_files_uses_provided_filesystem(spark, tmp_path):
    files_df = spark.createDataFrame([("a.csv", "x")], "target string, content string")
    subtree_fs = arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem())
    write_files(files_df, f"{tmp_path}/landing", subtree_fs).collect()
    assert Path(f"{tmp_path}{tmp_path}/landing/a.csv").read_text() == "x"
    assert not (tmp_path / "landing").exists()


def test_write_files_fails_fast_on_unsupported_filesystem(spark, monkeypatch):
    monkeypatch.setattr("corridora.storage.files.qualified", lambda _, folder: folder)
    files_df = spark.createDataFrame([("a.csv", "x")], "target string, content string")
    with pytest.raises(OSError, match="pass a file system"):
        write_files(files_df, "made-up://bucket/landing")


_CELL_STRATEGY = st.none() | st.text('aé ,"\\#\0\t\r\n\ufeff', max_size=5)


@given(
    st.lists(
        st.tuples(_CELL_STRATEGY, _CELL_STRATEGY, st.none() | st.floats(-1e300, 1e300)),
        min_size=150,
    )
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "a string, b string, n double")
    output_dir = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(df, output_dir)
    assert Counter(read_csv(spark, output_dir, df.schema).collect()) == Counter(rows)


def test_temporary_output_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).root.startswith(f"file:{shared_dir}/")
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        list(Path(shared_dir).glob("*/rdd-*/part-*")) and checkpointed_df.count() == 3
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
