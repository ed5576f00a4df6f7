"""Running totals, ranks and quantiles over groups that may be too large for one task.

A window function sorts each group in a single task. These prefix scans instead split a large group
into consecutive slices, compute each slice's carry-in from the preceding slices, and then process
all slices in parallel. Each scan adds one column per entry in `aggregates`, computed in `order`
within each `by` group. The scans differ in their assumptions about group size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    when,
)

from tillflow.functions.general import meets_min_share
from tillflow.operators.skew import split_hot_groups
from tillflow.session import MAX_GROUP_ROWS
from tillflow.workspace import materialize

Order = Sequence[Column | str]

# Log-scale bucketing: values within about 0.1% of each other share a slice.
_SLICES_PER_LOG_UNIT = 1000


class _FrameEnd(Enum):
    """The upper bound of an aggregate's window frame."""

    PREVIOUS_ROW = -1
    THIS_ROW = Window.currentRow
    WHOLE_GROUP = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from the start of a group. `combine` must also merge its partial results."""

    combine: Callable[[Column | str], Column]
    value: Column | str
    reach: _FrameEnd


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current and all preceding rows."""
    return RunningAggregate(F.sum, value, _FrameEnd.THIS_ROW)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the current and all preceding rows."""
    return RunningAggregate(F.max, value, _FrameEnd.THIS_ROW)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the current and all preceding rows."""
    return RunningAggregate(F.min, value, _FrameEnd.THIS_ROW)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over all preceding rows, excluding the current row."""
    return RunningAggregate(F.max, value, _FrameEnd.PREVIOUS_ROW)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over all rows in the group."""
    return RunningAggregate(F.sum, value, _FrameEnd.WHOLE_GROUP)


def scan_small_groups(
    frame: DataFrame, by: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates with a plain window. Each group must fit in one task."""
    window = Window.partitionBy(*by).orderBy(*order)
    return frame.withColumns(
        {
            name: agg.combine(agg.value).over(_with_frame_end(window, agg.reach))
            for name, agg in aggregates.items()
        }
    )


def scan_large_groups(
    frame: DataFrame, by: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates for any group size or distribution, at the cost of a full sort."""
    sliced = with_even_slices(frame, [*by, *order])
    return scan_in_slices(sliced, by, order, col("slice"), **aggregates).drop("slice")


def scan_mixed_groups(
    frame: DataFrame, by: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over possibly skewed data, slicing only the hot groups."""
    regular, hot = split_hot_groups(frame, by)
    result = scan_small_groups(regular, by, order, **aggregates)
    if hot is None:
        return result
    return result.unionByName(
        scan_large_groups(hot.drop("group_rows"), by, order, **aggregates)
    )


def scan_in_slices(
    frame: DataFrame,
    by: Sequence[str],
    order: Order,
    slices: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over groups that `slices` splits into parts of bounded size.

    `slices` must be non-decreasing in `order`, like the date of a timestamp. A task then holds one
    slice of a group, or one summary row for each of its slices. `frame` is read twice.
    """
    sliced = frame.withColumn("_slice", slices)
    values = {
        name: col(agg.value) if isinstance(agg.value, str) else agg.value
        for name, agg in aggregates.items()
        if agg.reach is not _FrameEnd.WHOLE_GROUP
    }
    rows = sliced.withColumns({**values, "_inherited": lit(False)})
    seeded = rows.unionByName(
        _carry_in_rows(sliced, by, aggregates), allowMissingColumns=True
    )
    window = Window.partitionBy(*by, "_slice").orderBy(desc("_inherited"), *order)
    scanned = seeded.withColumns(
        {
            name: agg.combine(name).over(_with_frame_end(window, agg.reach))
            for name, agg in aggregates.items()
        }
    )
    return scanned.filter(~col("_inherited")).drop("_slice", "_inherited")


def _carry_in_rows(
    sliced: DataFrame, by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build a seed row to prepend to each slice, holding partial aggregates from other slices."""
    summaries = sliced.groupBy(*by, "_slice").agg(
        *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items())
    )
    window = Window.partitionBy(*by).orderBy("_slice")
    carry_in = {
        name: agg.combine(name).over(
            _with_frame_end(
                window,
                (
                    agg.reach
                    if agg.reach is _FrameEnd.WHOLE_GROUP
                    else _FrameEnd.PREVIOUS_ROW
                ),
            )
        )
        for name, agg in aggregates.items()
    }
    return summaries.withColumns({**carry_in, "_inherited": lit(True)})


def _with_frame_end(window: WindowSpec, frame_end: _FrameEnd) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end.value)


def with_even_slices(frame: DataFrame, order: Order) -> DataFrame:
    """Sort by `order` and add a `slice` ID for each run of at most `MAX_GROUP_ROWS` rows.

    A sort picks its partition boundaries by sampling, so the result is materialized to keep the
    IDs stable.
    """
    row_id = col("slice")
    indexed = frame.orderBy(*order).withColumn("slice", monotonically_increasing_id())
    slice_size = MAX_GROUP_ROWS.value(frame.sparkSession)
    return materialize(indexed.withColumn("slice", row_id - row_id % slice_size))


def top_per_group(
    frame: DataFrame, by: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group stays distributed.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def value_positions(frame: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct numeric value.

    `copies` is the value's frequency, `last_position` is the 1-based position of its last
    occurrence in ascending order, and `group_size` is the group's row count.
    """
    value = col(value_col).cast("double")
    return scan_in_slices(
        frame.groupBy(*by, value_col).agg(count("*").alias("copies")),
        by=by,
        order=[value_col],
        slices=floor(signum(value) * log1p(F.abs(value)) * _SLICES_PER_LOG_UNIT),
        last_position=running_sum("copies"),
        group_size=group_sum("copies"),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `value_positions` output to the value at rank `ceil(probability * group_size)`."""
    meets_rank = meets_min_share(col("last_position"), col("group_size"), probability)
    return F.min(when(meets_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate `value_positions` output to the middle value, or the mean of the middle two."""
    upper_median = F.min(
        when(col("last_position") * 2 > col("group_size"), col(value_col))
    )
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2
