"""Strict line-by-line parsing of a delivery (a set of CSV files). Each file is accepted or rejected as a whole.

Spark's CSV reader is unsuitable: it silently repairs stray quotes, and its strict mode also
rejects lines with missing trailing fields, which are valid here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import error_codes
from starloom.functions.logic import any_of, map_code
from starloom.functions.text import as_number
from starloom.operators.columns import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.picks import last_row
from starloom.sources.csv_files import read_lines
from starloom.sources.extract import Extract
from starloom.sources.layouts import LAYOUTS
from starloom.sources.scratch import materialize

FIELDS = [
    f"field_{number}"
    for number in range(1, 1 + max(len(layout.limits) for layout in LAYOUTS.values()))
]

# Matches a comma followed by a quoted field (inner quotes doubled), an unquoted field, or the sentinel quote
# appended to each line. Matching stops at the first malformed field, so only a well-formed line reaches
# the sentinel. Possessive quantifiers allow lines of any length to match without recursion.
_NEXT_FIELD_PATTERN = r'\G,("?)((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+|"\z)\1(?=,|\z)'
_PARTS_SQL = f"""if(
    contains(text, '"'),
    regexp_extract_all(concat(',', text, ',"'), r'{_NEXT_FIELD_PATTERN}', 2),
    split(concat(text, ',"'), ',')
)"""
_TEXT_SQL = r"""CASE
    WHEN line IN ('', '\r') THEN NULL
    WHEN endswith(line, '\r') THEN string(left(binary(line), octet_length(line) - 1))
    ELSE line
END"""
_PARSE_ERROR_SQL = f"""CASE
    WHEN text IS NULL THEN NULL
    WHEN limits IS NULL OR values IS NULL THEN 'bad_form'
    WHEN size(values) > size(limits) THEN 'too_many_fields'
    WHEN {" OR ".join(f"length({field}) > get(limits, {n})" for n, field in enumerate(FIELDS))} THEN 'too_long'
END"""
_MISSING_KEY_SQL = "is_data AND fault IS NULL AND (field_1 IS NULL OR field_2 IS NULL AND layout IN ({}))".format(
    ", ".join(f"'{name}'" for name, layout in LAYOUTS.items() if layout.key_fields > 1)
)


class MalformedDeliveryError(ValueError):
    """Raised when a delivery that must be fully valid contains a malformed file, identified by ``source_key``."""

    def __init__(self, source_key: str, reason: str) -> None:
        super().__init__(f"{source_key}: {reason}")
        self.source_key = source_key


def _split_fields(lines: DataFrame) -> DataFrame:
    max_lengths = map_code(
        "layout",
        {name: list(layout.limits.values()) for name, layout in LAYOUTS.items()},
    )
    field_exprs = (
        f"""if(get(values, {n}) <> '', replace(get(values, {n}), '""', '"'), NULL) AS {field}"""
        for n, field in enumerate(FIELDS)
    )
    return (
        lines.withColumns({"text": F.expr(_TEXT_SQL), "limits": max_lengths})
        .withColumn("parts", F.expr(_PARTS_SQL))
        .withColumn(
            "values",
            F.expr(
                """if(try_element_at(parts, -1) = '"', slice(parts, 1, size(parts) - 1), NULL)"""
            ),
        )
        .selectExpr("*", *field_exprs)
        .withColumn("fault", F.expr(_PARSE_ERROR_SQL))
        .selectExpr(
            *(name for name in lines.columns if name != "line"),
            "text IS NOT NULL AS is_data",
            "text IS NOT NULL AND fault IS NULL AND size(values) < size(limits) AS is_short",
            "fault",
            "if(fault IS NULL, NULL, line) AS line",
            *FIELDS,
        )
    )


def _flag_data_lines(parsed: DataFrame) -> DataFrame:
    flags = {
        name: F.expr(f"{name} AND line_no <> 1") for name in ("is_data", "is_short")
    }
    return parsed.withColumns(
        {**flags, "fault": F.expr("if(line_no = 1, NULL, fault)")}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``FIELDS`` and validate its structure.

    ``is_data`` is false for headers and blank lines, ``is_short`` marks missing trailing fields and
    ``fault`` holds the first parse error. The raw ``line`` text is retained only for malformed lines.
    """
    return _flag_data_lines(_split_fields(lines))


def _error_count_metrics() -> dict[str, Column]:
    return {"broken": F.count("fault"), "keyless": F.count_if(F.expr(_MISSING_KEY_SQL))}


def _has_invalid_number(numeric_cols: Mapping[str, Sequence[str]]) -> Column:
    fields = [
        (name, FIELDS[LAYOUTS[name].columns.index(col)])
        for name in numeric_cols
        for col in numeric_cols[name]
    ]
    return any_of(
        (F.col("layout") == name) & F.isnotnull(field) & as_number(field).isNull()
        for name, field in fields
    )


class Delivery:
    """The lines of a set of CSV files, parsed once and shared by all consumers."""

    def __init__(self, parsed: DataFrame, error_counts: Mapping[str, int]) -> None:
        self._parsed = parsed
        self.broken_line_count = error_counts["broken"]
        self._keyless_count = error_counts["keyless"]

    @classmethod
    def of_lines(
        cls, lines: DataFrame, numeric_cols: Mapping[str, Sequence[str]] | None = None
    ) -> Delivery:
        """Build a delivery from a DataFrame of ``line_id``, ``file_id``, ``layout``, ``line_no`` and ``line``.

        ``numeric_cols`` optionally maps layouts to columns in which a non-numeric value also rejects the file.
        """
        parsed = parse_lines(lines)
        if numeric_cols:
            numeric_error = F.when(
                F.col("is_data") & _has_invalid_number(numeric_cols), "not_a_number"
            )
            parsed = parsed.withColumn("fault", F.coalesce("fault", numeric_error))
        materialized = materialize(parsed, **_error_count_metrics())
        return cls(materialized.rows, materialized.metrics)

    @classmethod
    def of_files(cls, spark: SparkSession, paths: Mapping[str, str]) -> Delivery:
        """Build a delivery from each layout's files, parsing on read and materializing only the parsed result."""
        parsed = _flag_data_lines(read_lines(spark, paths, _split_fields))
        return cls(
            parsed,
            parsed.agg(*alias_columns(**_error_count_metrics())).first().asDict(),
        )

    def require_intact(self) -> None:
        """Raise ``MalformedDeliveryError`` for the first malformed file, if any."""
        if self.broken_line_count:
            first_error = self.refusals().orderBy("source_key").first()
            raise MalformedDeliveryError(
                first_error.source_key, first_error.error_message
            )

    def broken_lines(self) -> DataFrame:
        """Return every malformed line with its location and parse error."""
        return self._parsed.filter("fault IS NOT NULL").select(
            "file_id", "layout", "line_no", "fault", "line"
        )

    def refusals(self) -> DataFrame:
        """Return one error row per rejected file."""
        message = F.format_string(
            "File refused: %d broken line(s), the first at line %d (%s)",
            F.count("*"),
            F.min("line_no"),
            F.min_by("fault", "line_no"),
        )
        by_file = self.broken_lines().groupBy(
            F.col("file_id").cast("string").alias("source_key")
        )
        return by_file.agg(
            *alias_columns(
                error_code=F.lit(error_codes.UNREADABLE_FILE), error_message=message
            )
        )

    def _keyless_lines(self) -> DataFrame:
        return self._parsed.filter(_MISSING_KEY_SQL).selectExpr(
            "concat(file_id, ':', line_no) AS source_key",
            f"{error_codes.MISSING_VALUE} AS error_code",
            "concat('Record without a key in ', layout) AS error_message",
        )

    def file_audit(self) -> DataFrame:
        """Return one row per file with line counts by error type, the first malformed line and a validity flag."""
        error_counts = {
            error: F.count_if(F.col("fault") == error)
            for error in ("bad_form", "too_many_fields", "too_long")
        }
        return self._parsed.groupBy("file_id").agg(
            *alias_columns(
                layout=F.min("layout"),
                data_lines=F.count_if("is_data"),
                **error_counts,
                short_lines=F.count_if("is_short"),
                first_broken_line_no=F.min(
                    F.when(F.isnotnull("fault"), F.col("line_no"))
                ),
                intact=F.count("fault") == 0,
            )
        )

    @cached_property
    def all_records(self) -> DataFrame:
        """The data lines of accepted files across all layouts, with positional field names."""
        records = self._parsed.filter("is_data").select(
            "line_id", "file_id", "layout", *FIELDS
        )
        if not self.broken_line_count:
            return records
        # Materialize the file list so Spark knows its size before deciding whether to shuffle the records by file.
        rejected_files = materialize(
            self.broken_lines().select("file_id").distinct()
        ).rows
        return lookup(records, rejected_files, "file_id", "left_anti")

    def records(self, layout: str) -> DataFrame:
        """Return one layout's records with its column names, including duplicates."""
        columns = (
            f"{field} AS {name}" for field, name in zip(FIELDS, LAYOUTS[layout].columns)
        )
        return self.all_records.filter(F.col("layout") == layout).selectExpr(
            "line_id", "file_id", *columns
        )

    def current(self, layout: str) -> DataFrame:
        """Return the last delivered record for each key of a layout, dropping records with a null key column."""
        key_columns = LAYOUTS[layout].key
        value_columns = LAYOUTS[layout].values
        return last_row(
            self.records(layout).dropna(subset=key_columns),
            key_columns,
            ["line_id"],
            value_columns,
        )

    def as_extract(self, keep_repeats: bool = False) -> Extract:
        """Return the records as an ``Extract``, deduplicated by key unless ``keep_repeats`` is set."""
        error_dfs = [self.refusals()] if self.broken_line_count else []
        if self._keyless_count and not keep_repeats:
            error_dfs.append(self._keyless_lines())
        errors = reduce(DataFrame.unionByName, error_dfs) if error_dfs else None
        return Extract(self.records if keep_repeats else self.current, errors)
