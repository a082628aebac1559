from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from lullwatch.sources import scratch, storage, tables
from lullwatch.sources.folders import read_files, write_files
from lullwatch.sources.tables import Table
from tests.support import assert_same_rows, make_df, settings

ONE, TWO = date(2024, 1, 1), date(2024, 1, 2)


def make_dated_df(spark, *rows):
    return make_df(spark, rows, "day date, n int")


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path).replace(make_dated_df(spark, (ONE, 1)))
    with pytest.raises(Exception, match="midway"):
        table.replace(table.read().filter(raise_error("midway").isNull()))
    assert_same_rows(table.read(), [(ONE, 1)])


def test_self_overwrite_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, tmp_path).replace(make_dated_df(spark, (ONE, 1)))
    previous_df = table.read()
    table.replace(previous_df.withColumn("n", col("n") + 1))
    assert_same_rows(table.read(), [(ONE, 2)])
    assert_same_rows(previous_df, [(ONE, 1)])
    assert_same_rows(spark.read.parquet(*table.superseded()), [(ONE, 1)])
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_and_rejects_stale_batches(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id in (0, 1, 1):
        table.append(make_dated_df(spark, (ONE, batch_id)), batch_id)
    assert_same_rows(table.read(), [(ONE, 0), (ONE, 1)])
    with pytest.raises(ValueError, match="past batch 0"):
        table.append(make_dated_df(spark), 0)


def test_upserts_write_incrementally_and_compact_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_TIER", 3)
    table = Table(spark, tmp_path)
    table.upsert(make_dated_df(spark, *[(ONE, n) for n in range(20)]), ["n"], 0)
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 10):
        deletes_df = make_dated_df(spark, (None, batch_id + 10))
        table.upsert(make_dated_df(spark, (TWO, batch_id)), ["n"], batch_id, deletes_df)
        assert initial_files.issubset(table.read().inputFiles()) == (batch_id < 2)
    assert_same_rows(
        table.read(), [(ONE, 0), (ONE, 10), *[(TWO, n) for n in range(1, 10)]]
    )
    assert_same_rows(
        table.read(matching=make_df(spark, [(3,), (13,)], "n int")), [(TWO, 3)]
    )
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="only takes upserts"):
        table.append(make_dated_df(spark))
    table.replace(table.read().filter("n < 2")).upsert(
        make_dated_df(spark, (TWO, 0)), ["n"], 10
    )
    assert_same_rows(table.read(), [(TWO, 0), (TWO, 1)])


def test_compacts_only_partitions_with_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_TIER", 3)
    table = Table(spark, tmp_path, "day").append(
        make_dated_df(spark, (ONE, 0), (TWO, 0))
    )
    untouched_files = table.read([TWO]).inputFiles()
    table.append(make_dated_df(spark, (ONE, 1))).append(make_dated_df(spark, (ONE, 1)))
    assert_same_rows(table.read(), [(ONE, 0), (ONE, 1), (ONE, 1), (TWO, 0)])
    assert (
        len(table.read([ONE]).inputFiles()) == 1
        and table.read([TWO]).inputFiles() == untouched_files
    )


def test_qualify_path_matches_spark_path_resolution(spark):
    assert storage.qualify_path(spark, "a/../b/") == str(Path.cwd() / "b")
    assert (
        storage.qualify_path(spark, "file:///x//y")
        == storage.qualify_path(spark, "/x/y")
        == "/x/y"
    )
    with settings(spark, {"fs.defaultFS": "hdfs://names:8020"}):
        assert storage.qualify_path(spark, "/x") == "hdfs://names:8020/x"
        assert storage.qualify_path(spark, "s3a://bucket/x/") == "s3a://bucket/x"


def test_replacing_partition_with_empty_df_clears_it(spark, tmp_path):
    table = Table(spark, tmp_path, "day").replace(
        make_dated_df(spark, (ONE, 1), (TWO, 2))
    )
    table.replace_partitions(make_dated_df(spark), [ONE])
    assert_same_rows(table.read(), [(TWO, 2)])
    assert table.read([ONE]).dtypes == [("day", "date"), ("n", "int")]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nowhere").read()


def test_files_with_special_names_round_trip(spark, tmp_path):
    names = [
        "plain",
        "a b+c%20.json",
        "é/deep/x",
        "k=v/y",
        "_hidden",
        ".dot",
        "10:30",
        "[*]",
        "_d/z",
    ]
    files = [(name, name.encode()) for name in names] + [("empty", b"")]
    folder = str(tmp_path / "in [a] box+")
    write_files(make_df(spark, files, "file_path string, file_bytes binary"), folder)
    assert_same_rows(read_files(spark, folder), files)
    assert_same_rows(read_files(spark, f"file:{folder}/", ".json"), [files[1]])
    assert_same_rows(read_files(spark, f"{folder}/plain"), [files[0]])


def test_publish_file_is_atomic_and_rejects_path_traversal(tmp_path):
    with pytest.raises(ZeroDivisionError), storage.publish_file(
        tmp_path, "a"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    with pytest.raises(ValueError, match="outside"), storage.publish_file(
        tmp_path, "../a"
    ):
        pass
    assert list(tmp_path.iterdir()) == []


class FakeSession:
    """SparkSession stub that exposes the given config values."""

    def __init__(self, **values: str):
        self.conf = {
            f"spark.{key.replace('_', '.')}": value for key, value in values.items()
        }


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = FakeSession(master="yarn", checkpoint_dir="hdfs://store/work")
    assert scratch.new_scratch_path(cluster_session, "x").startswith(
        "hdfs://store/work/"
    )
    assert Path(
        scratch.new_scratch_path(FakeSession(master="local[2]"), "x")
    ).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(FakeSession(master="yarn"), "x")
