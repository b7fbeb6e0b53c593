"""End-to-end CLI tests, from CSV files on disk to published reports."""

from __future__ import annotations

import json
import os
from datetime import timedelta
from urllib.parse import unquote

import pytest

from starloom.cli import Exit, main
from starloom.plans.lease import LeaseSettings, load_lease
from starloom.sources.store import TableStore
from tests.comparison import tuples

# Minimal synthetic extract.
FILES = {
    "customers.csv": 'header\nc1,p1,1310,"rio, centro",RJ\nc2,p1,4567,santos,SP\n',
    "orders.csv": "header\no1,c1,delivered,2018-01-05 10:00:00\no2,c2,shipped,2018-03-05 10:00:00\n",
    "lines-1.csv": "header\no1,1,p1,s1,,10.50,1\n",
    "lines-2.csv": "header\no2,1,p1,s1,,20,1\n",
    "payments.csv": "header\no1,1,boleto,1,11.50\n",
    "products.csv": "header\np1,casa\n",
    "sellers.csv": "header\ns1,1,rio,RJ\n",
    "categories.csv": "\ufeffheader\r\ncasa,home\r\n",
}
# Deliberately malformed lines, keyed by change file name. Each is written after a valid line.
MALFORMED_LINES = {
    "unclosed quote.csv": 'c3,p2,1,"rio,RJ\nc4,p3,1,rio,RJ',
    "stray[quote].csv": 'c3,p2,1,a"b,RJ',
    "long%20city.csv": f"c3,p2,1,{'x' * 150},RJ",
    "nobody.csv": "c3,,1,rio,RJ",
}
UNCHANGING_FILES = {
    "crlf.csv": 'header\r\nc1,p1,1310,"rio, centro",RJ\r\n',
    "header.csv": "header\n",
    "empty.csv": "",
}


@pytest.fixture
def starloom(spark, tmp_path):
    """Return a CLI runner for a new warehouse, with ``FILES`` in the raw directory and an empty changes directory."""
    (tmp_path / "changes").mkdir()
    (tmp_path / "raw").mkdir()
    for name, text in FILES.items():
        (tmp_path / "raw" / name).write_bytes(text.encode())
    raw_source = {
        "format": "csv",
        "folder": str(tmp_path / "raw"),
        "files": {"order_items": "lines-*.csv"},
    }
    settings_path = tmp_path / "settings.json"
    sources = {
        "RAW_DIR": raw_source,
        "DELTA_DIR": {"format": "changes", "folder": str(tmp_path / "changes")},
    }
    settings_path.write_text(
        json.dumps({"root": str(tmp_path / "store"), "sources": sources})
    )
    return lambda *args: main([str(arg) for arg in (settings_path, *args)], spark)


def test_nightly_run_end_to_end(spark, starloom, tmp_path, capsys):
    for command in (
        ["load", "--gate", "keys"],
        ["learn-shape"],
        ["cut-changes", tmp_path / "changes" / "today"],
        ["load-changes", "--file", "today", "--gate", "drift"],
        ["load-changes", "--gate", "keys"],
        ["rekey"],
        ["load-orders"],
        ["compact", "dim_customer"],
        ["check"],
        ["statistics", "fact_sales"],
        ["publish", tmp_path / "published"],
        ["refresh", tmp_path / "published"],
        ["export", tmp_path / "dashboards"],
        ["unused"],
        [
            "sql",
            "SELECT concat(category, ' earned ', revenue) FROM top_categories_by_state",
        ],
        ["backfill"],
    ):
        assert starloom(*command) == Exit.DONE, command
    stdout = capsys.readouterr().out
    assert "home earned 30.50" in stdout and "/dim_customer/segment=" in stdout
    published = TableStore(spark, str(tmp_path / "published"))
    assert len(published.tables) == 14
    assert tuples(
        published.read("customer_moves").select("from_city", "to_zip_prefix")
    ) == [("rio, centro", "04567")]
    assert (
        "2018-01-01,2,1,1,100.00\n"
        in (tmp_path / "dashboards" / "cohort_retention.csv").read_text()
    )


def test_exit_codes_distinguish_outcomes(spark, starloom, tmp_path):
    assert (
        starloom("reload")
        == starloom("load", "--source", "ELSEWHERE")
        == Exit.BAD_ARGUMENTS
    )
    assert main([str(tmp_path / "absent.json"), "load"], spark) == Exit.BAD_ARGUMENTS
    with load_lease(
        TableStore(spark, str(tmp_path / "store")),
        LeaseSettings(renewal=timedelta(seconds=0.1)),
    ):
        assert starloom("load") == starloom("load-changes") == Exit.ANOTHER_LOAD_RUNNING
    with load_lease(TableStore(spark, str(tmp_path / "store"))):
        assert starloom("unlock") == Exit.DONE

    # Corrupt the file in two ways: first with malformed CSV, then with invalid values.
    (tmp_path / "raw" / "lines-2.csv").write_text('header\no2,"1\n')
    assert starloom("load") == Exit.FAILED
    (tmp_path / "raw" / "lines-2.csv").write_text("header\no2,1,p1,stranger,,abc,1\n")
    assert starloom("load", "--gate", "keys") == Exit.REFUSED_BY_GATE
    assert starloom("load", "--gate", "drift") == Exit.DONE_WITH_REJECTS
    assert starloom("cut-changes", tmp_path / "changes" / "today") == Exit.FAILED

    errors = (
        TableStore(spark, str(tmp_path / "store"))
        .read("etl_error_log")
        .orderBy("batch_id")
        .collect()
    )
    assert [error.batch_id for error in errors] == [1, 2]
    assert "lines-2.csv" in errors[0].error_message and errors[1].source_key == "o2|1"


@pytest.mark.parametrize("command", ["load-changes", "follow-changes"])
def test_each_change_file_gets_a_batch_and_malformed_files_are_not_applied(
    spark, starloom, tmp_path, command
):
    starloom("load")
    customers_before = tuples(
        TableStore(spark, str(tmp_path / "store")).read("dim_customer")
    )
    files = {
        name: f"header\nc2,p1,9,moved,SP\n{text}\n"
        for name, text in MALFORMED_LINES.items()
    } | UNCHANGING_FILES
    for index, (name, text) in enumerate(files.items()):
        (tmp_path / "changes" / name).write_bytes(text.encode())
        os.utime(tmp_path / "changes" / name, (0, 1e9 + index))
    if command == "load-changes":
        assert [starloom(command, "--file", name) for name in files] == [
            Exit.FAILED
        ] * 4 + [Exit.DONE] * 3
    else:
        assert (starloom(command), starloom(command)) == (Exit.FAILED, Exit.DONE)

    store = TableStore(spark, str(tmp_path / "store"))
    statuses = [
        status
        for _, status in tuples(store.read("etl_batch").select("batch_id", "status"))
    ]
    assert statuses == ["SUCCESS", *["FAILED"] * 4, *["SUCCESS"] * 3]
    failed_paths = [
        error.source_key
        for error in store.read("etl_error_log").orderBy("batch_id").collect()
    ]
    assert [unquote(path).rpartition("/")[2] for path in failed_paths] == list(
        MALFORMED_LINES
    )
    assert tuples(store.read("dim_customer")) == customers_before


@pytest.mark.parametrize("command", ["load-changes", "follow-changes"])
def test_change_files_must_come_from_configured_source_and_pass_quality_gate(
    spark, starloom, tmp_path, command
):
    (tmp_path / "changes" / "new.csv").write_text("header\nc9,stranger,1,rio,RJ\n")
    assert (
        starloom(command, "--source", "ELSEWHERE")
        == starloom(command, "--source", "RAW_DIR")
        == Exit.BAD_ARGUMENTS
    )
    assert starloom(command, "--file", "../raw/customers.csv") == Exit.BAD_ARGUMENTS
    assert starloom(command, "--gate", "keys") == Exit.REFUSED_BY_GATE
    assert TableStore(spark, str(tmp_path / "store")).tables == []
    assert starloom(command) == Exit.DONE
    assert TableStore(spark, str(tmp_path / "store")).read("dim_customer").count() == 2
