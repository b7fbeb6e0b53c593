"""Pre-load quality gate: validate an extract before a batch is opened for it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.conform.customers import PERSON_KEY
from starloom.operators.columns import alias_columns
from starloom.sources.extract import Extract
from starloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The key types that each layout references, and the parent layout of each key type.
FOREIGN_KEYS = {
    "order_items": ("seller", "product", "order"),
    "payments": ("order",),
    "orders": ("customer",),
}
REFERENCED_TABLES = {
    "seller": "sellers",
    "product": "products",
    "order": "orders",
    "customer": "customers",
}


@dataclass(frozen=True)
class GateResult:
    """Outcome of a quality gate: whether the extract may be loaded, the reason, and the supporting rows."""

    passed: bool
    reason: str
    findings: DataFrame


class LoadRejectedError(RuntimeError):
    """Raised when an extract fails a quality gate."""

    def __init__(self, verdict: GateResult) -> None:
        super().__init__(verdict.reason)
        self.verdict = verdict


def find_unknown_keys(extract: Extract, known_keys: DataFrame) -> DataFrame:
    """Return foreign keys that match neither the extract's own parent tables nor ``known_keys``.

    ``known_keys`` is the warehouse's published key list. It is only used for sellers and products, because
    orders and customer rows must arrive with the lines that reference them. Null keys are always unknown.
    """
    references = []
    for layout, key_types in FOREIGN_KEYS.items():
        df = extract.table(layout)
        line_id = (
            F.col("line_id") if "line_id" in df.columns else F.lit(None).cast("bigint")
        )
        ids = df.select(
            *alias_columns(
                layout=F.lit(layout),
                line_id=line_id,
                **{key_type: f"{key_type}_id" for key_type in key_types},
            )
        )
        references.append(
            ids.unpivot(["layout", "line_id"], list(key_types), "key_type", "key_value")
        )
    parent_keys = [known_keys.filter("key_type IN ('seller', 'product')")] + [
        extract.table(layout).select(
            *alias_columns(key_type=F.lit(key_type), key_value=f"{key_type}_id")
        )
        for key_type, layout in REFERENCED_TABLES.items()
    ]
    reference_counts = (
        reduce(DataFrame.unionByName, references)
        .groupBy("layout", "key_type", "key_value")
        .agg(*alias_columns(record_count=F.count("*"), first_line_id=F.min("line_id")))
    )
    valid_keys = reduce(DataFrame.unionByName, parent_keys).distinct()
    return reference_counts.join(
        valid_keys, ["key_type", "key_value"], "left_anti"
    ).select(*reference_counts.columns)


def _build_gate_result(unknown_keys: DataFrame) -> GateResult:
    findings = materialize(unknown_keys, records=F.sum("record_count"))
    reason = "every id is known"
    if findings.row_count:
        reason = f"{findings.row_count} unknown id(s), mentioned {findings.metrics['records']} time(s)"
    logger.info("key gate: %s", reason)
    return GateResult(not findings.row_count, reason, findings.rows)


def key_gate(known_keys: DataFrame, extract: Extract) -> GateResult:
    """Pass an extract only if ``find_unknown_keys`` returns no rows."""
    return _build_gate_result(find_unknown_keys(extract, known_keys))


def person_gate(known_keys: DataFrame, changes: Extract) -> GateResult:
    """Pass a change file only if all of its person keys exist in ``known_keys``."""
    by_person = changes.customers.groupBy(
        *alias_columns(key_type=F.lit("customer"), key_value=PERSON_KEY)
    )
    reference_counts = by_person.agg(F.count("*").alias("record_count"))
    return _build_gate_result(
        reference_counts.join(known_keys, ["key_type", "key_value"], "left_anti")
    )
