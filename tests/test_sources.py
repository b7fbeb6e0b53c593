"""Tests for CSV I/O, the table store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.operators.parallel import run_concurrently
from starloom.sources.csv_files import (
    read_lines,
    read_quoted,
    write_quoted,
    write_quoted_sorted,
)
from starloom.sources.delivery import Delivery, parse_lines
from starloom.sources.layouts import CATEGORIES
from starloom.sources.scratch import (
    CHECKPOINT_SETTING,
    create_literal_df,
    materialize,
    scratch_folder,
    scratch_scope,
)
from starloom.sources.store import ConcurrentWriteError, TableStore
from starloom.sources.tables import SCHEMAS
from tests.comparison import tuples

# Synthetic seller lines mapped to their expected fields or error. The later ones are intentionally malformed.
LINES = {
    's1,01310,"rio, the ""old"" town",RJ\r': [
        "s1",
        "01310",
        'rio, the "old" town',
        "RJ",
    ],
    '"",, x ,""""': [None, None, " x ", '"'],
    "s1": ["s1", None, None, None],
    "s1,a\rb\r\r": ["s1", "a\rb\r", None, None],
    's1,"' + "😀" * 19 + '"""': ["s1", "😀" * 19 + '"', None, None],
    '"': "bad_form",
    's"1,2': "bad_form",
    's1,"open': "bad_form",
    's1,"closed" early': "bad_form",
    "s1,,,,": "too_many_fields",
    "s1," + "9" * 21: "too_long",
    's1,"' + '""' * 100_000 + '"': "too_long",
}


def read_part_files(folder: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("part-*"))]


def test_parse_lines_returns_fields_or_first_error(spark):
    lines_df = create_literal_df(
        spark,
        [(n, 1, "sellers", n + 2, text) for n, text in enumerate(LINES)],
        SCHEMAS["landing_lines"],
    )
    parsed = tuples(
        parse_lines(lines_df).selectExpr(
            "line_id", "fault", "array(field_1, field_2, field_3, field_4)"
        )
    )
    assert [error or fields for _, error, fields in parsed] == list(LINES.values())


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    line_counts = {"a": 300, "b": 5, "c": 90}
    lines_by_file = {
        name: [f"{name}{n},{'x' * (n % 9)}" for n in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    numbered_lines = [
        (line_no, text)
        for lines in lines_by_file.values()
        for line_no, text in enumerate(lines, 1)
    ]
    actual_df = read_lines(session, {"categories": str(tmp_path)}).select(
        "line_id", "line_no", "line"
    )
    assert tuples(actual_df) == [
        (line_id, *rest) for line_id, rest in enumerate(numbered_lines, 1)
    ]


def test_rejects_malformed_file_and_keeps_latest_valid_record_per_key(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        "\ufeffname,english\r\ncasa,house\r\n\r\nmoda\r\n".encode()
    )
    (tmp_path / "2.csv").write_text("name,english\ncasa,home\n,nameless\n")
    (tmp_path / "3.csv").write_text("name,english\ncasa,hut\nlar,one,too many\n")
    delivery = Delivery.of_files(spark, {"categories": str(tmp_path)})
    assert tuples(delivery.current("categories")) == [("casa", "home"), ("moda", None)]
    (missing_key_location, _, _), (rejected_file, _, message) = tuples(
        delivery.as_extract().refusals
    )
    assert (
        missing_key_location.endswith("2.csv:3")
        and rejected_file.endswith("3.csv")
        and "line 3 (too_many_fields)" in message
    )


def test_quoted_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        "a,b",
        '"',
        '\\"',
        "two\nlines",
        "ends\r",
        "#",
        "😀",
    ]
    df = create_literal_df(
        spark, [(a, b) for a in values for b in values], CATEGORIES.schema
    )
    assert write_quoted(df.repartition(3), str(tmp_path / "out")) == 100
    assert tuples(read_quoted(spark, str(tmp_path / "out"), CATEGORIES)) == tuples(df)


def test_empty_quoted_csv_has_header(spark, tmp_path):
    write_quoted(
        create_literal_df(spark, [], "a string, b string"), str(tmp_path / "out")
    )
    assert b"".join(read_part_files(tmp_path / "out")) == b'"a","b"\n'


def test_read_quoted_fails_on_extra_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('"a","b"\n"1","2","3"\n')
    with pytest.raises(SparkRuntimeException, match="too many fields"):
        read_quoted(spark, str(tmp_path / "in.csv"), CATEGORIES).collect()


def test_sorted_output_is_byte_identical_regardless_of_partitioning(
    spark, spread, tmp_path
):
    for name, session in (("one", spark), ("other", spread)):
        df = session.range(100, 350).selectExpr("string(id) AS name").repartition(5)
        write_quoted_sorted(df, str(tmp_path / name), ["name"], rows_per_file=100)
    parts = [
        ["name", *range(start, min(start + 100, 350))] for start in (100, 200, 300)
    ]
    expected = ["".join(f'"{value}"\n' for value in part).encode() for part in parts]
    assert (
        read_part_files(tmp_path / "one")
        == read_part_files(tmp_path / "other")
        == expected
    )


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    snapshot_df = store.replace("a", spark.range(1))
    changes = [
        store.prepare("a", spark.range(5, 7), append=True),
        store.prepare("b", spark.range(2)),
    ]
    assert (
        TableStore(spark, store.root).tables == ["a"]
        and len(store.unused_folders("a")) == 1
    )
    store.commit(*changes, notes={"why": "test"})
    reader = TableStore(spark, store.root)
    assert (tuples(reader.read("a")), reader.read("b").count(), reader.note("why")) == (
        [(0,), (5,), (6,)],
        2,
        "test",
    )
    assert tuples(snapshot_df) == [(0,)] and not store.unused_folders("a")


def test_stale_writer_cannot_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_store = TableStore(spark, str(tmp_path))
    for number in range(1, 20):
        store.commit(notes={"number": number})
        assert TableStore(spark, store.root).note("number") == number
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit(notes={"number": 0})


def test_overwrites_only_specified_partitions_and_compaction_preserves_rows(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "t",
        spark.range(3).selectExpr("'old' AS age", "id AS part"),
        partition_by="part",
    )
    new_df = spark.range(2).selectExpr("'new' AS age", "id AS part")
    change = store.prepare("t", new_df, append=True, partition_by="part")
    store.commit(change.replacing_partitions([1]))
    expected = [("new", 0), ("new", 1), ("old", 0), ("old", 2)]
    assert tuples(store.read("t")) == expected and len(store.folders("t")) == 4
    store.compact("t")
    assert tuples(store.read("t")) == expected and len(store.folders("t")) == 3


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    materialized = materialize(spark.range(10), keep=F.col("id") < 3, total=F.sum("id"))
    with scratch_scope():
        [scoped_dir] = run_concurrently(
            spark, [lambda: Path(scratch_folder(spark, "passing"))]
        )
        assert scoped_dir.parent == checkpoint_dir and scoped_dir.exists()
    assert not scoped_dir.exists()
    assert (
        materialized.rows.count(),
        materialized.row_count,
        materialized.metrics["total"],
    ) == (3, 10, 45)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
