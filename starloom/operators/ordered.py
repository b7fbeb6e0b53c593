"""Distributed ranks, running totals and lag/lead over groups of any size, up to the whole table.

A window function sorts a whole group in one task. This module instead range-partitions the rows into
equally sized slices, evaluates windows within each slice, and uses one summary row per slice to adjust
the few groups that cross slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import alias_columns
from starloom.sources.scratch import materialize

_SLICE = "_slice"


class OrderedRows:
    """Rows grouped by ``keys`` and sorted ascending by ``order``.

    ``order`` must uniquely identify each row within its group. The slices (range partitions) are materialized
    once, because their boundaries are sampled and must be identical in every later pass.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._columns = rows.columns
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        materialized = materialize(partitioned_df, last_slice=F.max(_SLICE))
        self._rows = materialized.rows
        self._slice_count = (materialized.metrics["last_slice"] or 0) + 1
        self.row_count = materialized.row_count

    def scan(
        self, sums: Sequence[str] = (), neighbours: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows with their 1-based ``position`` and their ``group_size``.

        Each column ``x`` in ``sums`` adds ``running_x`` (inclusive cumulative sum) and ``total_x``.
        Each column ``x`` in ``neighbours`` adds ``previous_x`` and ``next_x``, which are null at group boundaries.
        """
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs = {
            "position": F.count("*").over(running_window),
            "group_size": F.count("*").over(full_window),
        }
        for name in sums:
            window_exprs[f"running_{name}"] = F.sum(name).over(running_window)
            window_exprs[f"total_{name}"] = F.sum(name).over(full_window)
        additive_columns = list(window_exprs)
        for name in neighbours:
            window_exprs[f"previous_{name}"] = F.lag(name).over(slice_window)
            window_exprs[f"next_{name}"] = F.lead(name).over(slice_window)
        windowed_df = self._one_slice_per_task().withColumns(window_exprs)
        if self._slice_count == 1:
            return windowed_df.drop(_SLICE)

        join_condition = F.expr(
            " AND ".join(
                f"{name} <=> _outside.{name}" for name in [*self._keys, _SLICE]
            )
        )
        adjusted_exprs = [
            f"{name} + coalesce(_outside.{name}, 0) AS {name}"
            for name in additive_columns
        ]
        for name in neighbours:
            adjusted_exprs.append(
                f"if(position = 1, _outside.previous_{name}, previous_{name}) AS previous_{name}"
            )
            adjusted_exprs.append(
                f"if(position = group_size, _outside.next_{name}, next_{name}) AS next_{name}"
            )
        offsets_df = F.broadcast(self._outside_each_slice(sums, neighbours))
        return windowed_df.join(offsets_df, join_condition, "left").selectExpr(
            *self._columns, *adjusted_exprs
        )

    def ranked(self) -> DataFrame:
        """Return the rows with their ``rank`` by the first ``order`` column. Ties share a rank."""
        order_column = self._order[0]
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(order_column)
        ranked_df = self._one_slice_per_task().withColumn(
            "rank", F.rank().over(slice_window).cast("bigint")
        )
        if self._slice_count == 1:
            return ranked_df.drop(_SLICE)

        # Only a slice's last group and last value can continue into the next slice. Carrying their
        # cumulative row counts forward takes just one row per slice.
        sort_key = F.struct(
            F.struct(F.lit(0), *self._keys).alias("group"), order_column
        )
        boundaries_df = self._rows.groupBy(_SLICE).agg(F.max(sort_key).alias("_end"))
        in_group = sort_key["group"] == F.col("_end.group")
        is_tied = sort_key == F.col("_end")
        grouped = self._rows.join(F.broadcast(boundaries_df), _SLICE).groupBy(
            _SLICE, "_end"
        )
        offsets_df = grouped.agg(
            F.count_if(in_group).alias("_rows"), F.count_if(is_tied).alias("_tied")
        ).select(
            F.lead(_SLICE).over(Window.orderBy(_SLICE)).alias("_next_slice"),
            "_end",
            F.sum("_rows")
            .over(Window.partitionBy("_end.group").orderBy(_SLICE))
            .alias("_rows_before"),
            F.sum("_tied")
            .over(Window.partitionBy("_end").orderBy(_SLICE))
            .alias("_tied_before"),
        )
        offset = F.when(in_group, F.col("_rows_before")).otherwise(0) - F.when(
            is_tied, F.col("_tied_before")
        ).otherwise(0)
        joined_df = ranked_df.join(
            F.broadcast(offsets_df), F.col(_SLICE) == F.col("_next_slice"), "left"
        )
        return joined_df.select(*self._columns, (F.col("rank") + offset).alias("rank"))

    def _one_slice_per_task(self) -> DataFrame:
        """Repartition by slice ID. Hash partitioning would give some tasks several slices and others none."""
        return self._rows.repartitionById(self._slice_count, _SLICE)

    def _spanning_rows(self) -> DataFrame:
        """Return the rows of groups that come last in a slice, as only these can cross a slice boundary."""
        if not self._keys:
            return self._rows
        group_key = F.struct(*self._keys)
        last_groups_df = (
            self._rows.groupBy(_SLICE)
            .agg(F.max(group_key).alias("_last"))
            .select("_last")
        )
        return self._rows.join(
            F.broadcast(last_groups_df), group_key == F.col("_last"), "left_semi"
        )

    def _outside_each_slice(
        self, sums: Sequence[str], neighbours: Sequence[str]
    ) -> DataFrame:
        """Compute offsets and lag/lead values from a spanning group's other slices (at most two rows per slice)."""
        sort_key = F.struct(*self._order)
        group_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        agg_exprs = [F.count("*").alias("_rows")]
        offset_exprs = [
            F.sum("_rows").over(preceding_window).alias("position"),
            (F.sum("_rows").over(full_window) - F.col("_rows")).alias("group_size"),
        ]
        for name in sums:
            sum_column = f"_sum_{name}"
            agg_exprs.append(F.sum(name).alias(sum_column))
            offset_exprs.append(
                F.sum(sum_column).over(preceding_window).alias(f"running_{name}")
            )
            offset_exprs.append(
                (F.sum(sum_column).over(full_window) - F.col(sum_column)).alias(
                    f"total_{name}"
                )
            )
        for name in neighbours:
            agg_exprs.append(F.min_by(name, sort_key).alias(f"_first_{name}"))
            agg_exprs.append(F.max_by(name, sort_key).alias(f"_last_{name}"))
            offset_exprs.append(
                F.lag(f"_last_{name}").over(group_window).alias(f"previous_{name}")
            )
            offset_exprs.append(
                F.lead(f"_first_{name}").over(group_window).alias(f"next_{name}")
            )
        summary_df = self._spanning_rows().groupBy(*self._keys, _SLICE).agg(*agg_exprs)
        return summary_df.select(*self._keys, _SLICE, *offset_exprs).select(
            F.struct("*").alias("_outside")
        )


def quantile_scores(
    rows: DataFrame, num_bins: int, **metrics: Column | str
) -> DataFrame:
    """Add a score from 1 to ``num_bins`` per numeric metric, based on the exact fraction of rows with a lower value.

    The input is neither sorted nor joined. Rows are counted per value, only the distinct values are
    sorted, and the ``num_bins - 1`` score thresholds are collected and applied as literals.
    """
    values_df = rows.select(*alias_columns(**metrics)).unpivot(
        [], list(metrics), "merit", "value"
    )
    counts_df = values_df.groupBy("merit", "value").agg(F.count("*").alias("tied"))
    cumulative_df = OrderedRows(counts_df, ["merit"], ["value"]).scan(sums=["tied"])
    exprs = (
        f"min(if((running_tied - tied) * {num_bins} >= total_tied * {n}, value, NULL))"
        for n in range(1, num_bins)
    )
    cutoffs = dict(
        cumulative_df.groupBy("merit")
        .agg(F.expr(f"array_compact(array({', '.join(exprs)}))"))
        .collect()
    )
    metrics_df = rows.select("*", *alias_columns(**metrics))
    return metrics_df.withColumns(
        {
            name: sum(
                (
                    (F.col(name) >= cutoff).cast("int")
                    for cutoff in cutoffs.get(name, ())
                ),
                F.lit(1),
            )
            for name in metrics
        }
    )
