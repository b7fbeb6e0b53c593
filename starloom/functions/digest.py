"""An order-independent digest of a set of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_DIGEST = "empty"


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into a short checksum string that detects changes to any value in ``columns``.

    Combines the row count, the XOR of one row hash and the sum of another, all of which merge
    map-side. The sum detects duplicate rows, which cancel out in the XOR; it uses 20 bits per row so
    that trillions of rows cannot overflow it. Null flags are included because Spark's hash skips nulls.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in columns)
    aggregates = f"count(1), hex(bit_xor(xxhash64(1, {hash_inputs}))), sum(shiftright(xxhash64(2, {hash_inputs}), 44))"
    return F.expr(
        f"if(count(1) = 0, '{EMPTY_DIGEST}', format_string('%d:%s:%x', {aggregates}))"
    )
