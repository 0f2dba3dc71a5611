from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabscore.operators.uploads import LINE_KEYS
from tabscore.sources.inputs import load_lines, load_renames, load_table
from tabscore.sources.keyed_table import KeyedTable
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import collect_at_most
from tabscore.sources.workspace import get_checkpoint_dir
from tests.builders import collect_sorted_tuples


def test_csv_round_trip_is_lossless(table, tmp_path):
    texts = [None, "", " ", "NA", ' a,"b" ', "a\\", '\\"', "a\r\nb\nc\rd", "#a", "🛒"]
    texts.append("x" * 70_000)
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (row_id, text, 0.1 + row_id, timestamp) for row_id, text in enumerate(texts)
    ]
    df = table("id bigint, text string, number double, at timestamp_ntz", rows)
    assert collect_sorted_tuples(OutputFolder(str(tmp_path)).csv("saved", df)) == rows


def test_overwrite_replaces_only_the_target_table(table, tmp_path):
    folder = OutputFolder(str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    folder.parquet("numbers", table("x int", [(1,), (2,)]))
    assert collect_sorted_tuples(folder.parquet("numbers", table("x int", [(3,)]))) == [
        (3,)
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b c.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = load_lines(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 4
    assert (
        lines_df.where("line_no = int(line_text)").count() == lines_df.count() == 2000
    )


def test_csv_scan_merges_headers_and_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffcount,size,kind\n1,2, mall \nNA,3,\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text('count,kind,size,empty\n4,"a,b",0.5\n')
    df = load_table(spark, str(tmp_path)).orderBy(*LINE_KEYS).drop(*LINE_KEYS)
    expected_types = {
        "count": "bigint",
        "kind": "string",
        "size": "double",
        "empty": "string",
    }
    assert df.dtypes == list(expected_types.items())
    assert df.collect() == [
        (1, "mall", 2.0, None),
        (None, None, 3.0, None),
        (4, "a,b", 0.5, None),
    ]


@pytest.mark.parametrize("record", ["1,2,3", '1,"two\nlines",3'])
def test_csv_scan_raises_on_malformed_line(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f'a,b\n5" disk,"x,"\n{record}\n')
    with pytest.raises(Exception, match="Malformed line 3"):
        load_table(spark, str(tmp_path)).collect()


def test_csv_scan_keeps_line_breaks_inside_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,note\n1,"a\n\n""b"",\r\nc\\"\n2,\n')
    (tmp_path / "b.csv").write_bytes(b"note,n\nplain,3\n")
    actual = collect_sorted_tuples(load_table(spark, str(tmp_path)).select("n", "note"))
    assert actual == [(1, 'a\n\n"b",\r\nc\\'), (2, None), (3, "plain")]


def test_parquet_is_detected_without_file_extension(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "warehouse"))
    assert collect_sorted_tuples(load_table(spark, str(tmp_path / "warehouse"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_rename_map_keeps_last_entry_and_is_optional(spark, tmp_path):
    (tmp_path / "names.csv").write_text(
        'old,new,note\nAge,years,x\n"a,b",c,\nAge,age,\n'
    )
    assert load_renames(spark, str(tmp_path / "names.csv")) == {
        "Age": "age",
        "a,b": "c",
    }
    assert load_renames(spark, str(tmp_path / "absent.csv")) == {}
    assert load_renames(spark, None) == {}


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_at_most(spark.range(4), 3, "rules")


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


class TestKeyedTable:
    SCHEMA = "key int, version int"

    def test_upsert_keeps_latest_batch_and_ignores_replays(
        self, spark, table, tmp_path
    ):
        target = KeyedTable(str(tmp_path), self.SCHEMA, ("key",), compact_every=2)
        assert target.read(spark).count() == 0
        for batch_id in range(4):
            target.upsert(
                table(self.SCHEMA, [(0, batch_id), (batch_id + 1, 7)]), batch_id
            )
        target.upsert(table(self.SCHEMA, [(0, 99)]), 3)
        assert collect_sorted_tuples(target.read(spark)) == [
            (0, 3),
            (1, 7),
            (2, 7),
            (3, 7),
            (4, 7),
        ]
        assert len({Path(file).parent for file in target.read(spark).inputFiles()}) == 2

    def test_reuses_directories_and_rejects_out_of_order_batches(
        self, spark, table, tmp_path
    ):
        target = KeyedTable(str(tmp_path), self.SCHEMA, ("key",), compact_every=2)
        for batch_id in range(9):
            target.upsert(table(self.SCHEMA, [(batch_id, 1)]), batch_id)
        assert len(list(tmp_path.iterdir())) == 4 and target.read(spark).count() == 9
        for batch_id in (0, 10):
            with pytest.raises(RuntimeError, match="expects batch 9"):
                target.upsert(table(self.SCHEMA, []), batch_id)

    def test_late_row_does_not_overwrite_newer_version(self, spark, table, tmp_path):
        target = KeyedTable(
            str(tmp_path), self.SCHEMA, ("key",), newest_by=("version",)
        )
        target.upsert(table(self.SCHEMA, [(1, 5), (2, None)]), 0)
        target.upsert(table(self.SCHEMA, [(1, None), (2, 1)]), 1)
        assert collect_sorted_tuples(target.read(spark)) == [(1, 5), (2, 1)]

    def test_uncommitted_batch_is_not_visible_and_can_be_retried(
        self, spark, table, tmp_path
    ):
        target = KeyedTable(str(tmp_path), self.SCHEMA, ("key",))
        target.upsert(table(self.SCHEMA, [(1, 1)]), 0)
        target.upsert(table(self.SCHEMA, [(1, 2)]), 1)
        max(tmp_path.glob("*/_batch.*")).unlink()
        assert collect_sorted_tuples(target.read(spark)) == [(1, 1)]
        target.upsert(table(self.SCHEMA, [(1, 3)]), 1)
        assert collect_sorted_tuples(target.read(spark)) == [(1, 3)]
