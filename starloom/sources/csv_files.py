"""CSV file I/O: read files as numbered lines, or write and read them back losslessly."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.ordered import OrderedRows
from starloom.sources.files import Folder
from starloom.sources.layouts import Layout
from starloom.sources.scratch import materialize, observed

ROWS_PER_FILE = 2_000_000
# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def read_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read each layout's path (a file, directory or glob) as numbered lines, optionally applying ``parse``.

    ``file_id`` is the file path. Within a layout, ``line_id`` increases by path, then line number.
    Large files are read in splits. Line numbers are derived from per-split row counts to avoid sorting the lines.
    """
    layout_dfs = [
        spark.read.text(path, lineSep="\n").select(
            *alias_columns(
                layout=F.lit(layout),
                file_id="_metadata.file_path",
                split="_metadata.file_block_start",
                read_order=F.monotonically_increasing_id(),
                line="value",
            )
        )
        for layout, path in paths.items()
    ]
    lines = materialize(parse(reduce(DataFrame.unionByName, layout_dfs))).rows
    split_keys = ["layout", "file_id", "split"]
    split_stats = lines.groupBy(*split_keys).agg(
        *alias_columns(size=F.count("*"), last=F.max("read_order"))
    )
    layout_window = Window.partitionBy("layout").orderBy("file_id", "split")
    file_window = Window.partitionBy("layout", "file_id").orderBy("split")
    offsets = split_stats.select(
        *split_keys,
        *alias_columns(
            to_line_id=F.sum("size").over(layout_window) - F.col("last"),
            to_line_no=F.sum("size").over(file_window) - F.col("last"),
        ),
    )
    # Materialize the offsets so Spark knows their size before deciding whether to shuffle the lines.
    line_numbers = {
        name: F.col("read_order") + F.col(f"to_{name}")
        for name in ("line_id", "line_no")
    }
    numbered = lookup(lines, materialize(offsets).rows, split_keys).withColumns(
        line_numbers
    )
    return numbered.drop("split", "read_order", "to_line_id", "to_line_no")


def write_quoted(rows: DataFrame, path: str) -> int:
    """Write string columns as CSV to a new directory, with a header in each file, and return the row count.

    Values are quoted and nulls are written as unquoted empty fields, which distinguishes them from empty strings.
    Spark's CSV writer would quote both, so the lines are built here and written as text.
    """
    header = ",".join(f'"{name}"' for name in rows.columns) + "\n"
    fields = (
        F.expr(f"""nvl(concat('"', replace({name}, '"', '""'), '"'), '')""")
        for name in rows.columns
    )
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    line = F.concat(
        F.when(is_first_in_partition, header).otherwise(""), F.concat_ws(",", *fields)
    )
    observed_df, observation = observed(rows.select(line))
    observed_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
    if not (row_count := observation.get["row_count"]):
        Folder(rows.sparkSession, path).create_text("part-header.txt", header)
    return row_count


def write_quoted_sorted(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Like ``write_quoted``, but sorted and with a fixed row count per file, so the output is deterministic."""
    ordered = OrderedRows(rows, [], order_by)
    num_files = max(1, ceil(ordered.row_count / rows_per_file))
    partitioned = ordered.scan().repartitionById(
        num_files, F.expr(f"int((position - 1) div {rows_per_file})")
    )
    return write_quoted(
        partitioned.sortWithinPartitions("position").select(*rows.columns), path
    )


def read_quoted(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the output of ``write_quoted`` losslessly. A row with extra fields fails the job.

    Other malformed input is tolerated, so external files must be read through ``Delivery`` instead.
    """
    # With a nullValue sentinel that never occurs, unquoted empty fields are null and quoted ones stay empty strings.
    rows = spark.read.schema(f"{layout.schema}, _surplus string").csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        nullValue=f"null-{uuid4().hex}",
    )
    error_message = F.concat(
        F.lit("too many fields in a row of "), "_metadata.file_path"
    )
    return rows.filter(
        F.assert_true(F.isnull("_surplus"), error_message).isNull()
    ).select(*layout.columns)
