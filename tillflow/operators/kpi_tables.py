"""KPI table maintenance: archive backfills, JSON compaction and late-data repairs."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from tillflow.functions import kpis as formulas
from tillflow.functions.times import MINUTE, period_start
from tillflow.operators import kpis
from tillflow.sources.dated_table import DatedTable, collect_partition_names
from tillflow.sources.tables import read_json
from tillflow.workspace import materialize

# JSON stores volumes as doubles, so sums match only within this tolerance, relative to their terms.
_VOLUME_TOLERANCE = 1e-9

_MINUTE_KEY = ("window_start", "country")
_REPAIRABLE_SCHEMA = (
    "window_start timestamp, country string, opm long, total_sale_volume double,"
    " rate_of_return double, late_invoices long, action string,"
    " punctual struct<orders: long, returns: long, volume: decimal(38,4), invoices: long>,"
    " day date"
)


class KpiMismatchError(ValueError):
    """Raised when a minute's country rows do not sum to its global row."""


def overwrite_daily_partitions(df: DataFrame, path: str) -> DatedTable:
    """Write flat KPI rows to the table at `path`, overwriting only the partitions they cover."""
    dated_rows = df.withColumn("day", to_date("window_start"))
    table = DatedTable(df.sparkSession, path, dated_rows.schema)
    table.replace(dated_rows)
    return table


def combine_kpi_folders(
    spark: SparkSession, time_path: str, country_path: str, table_path: str
) -> DatedTable:
    """Compact the global and country JSON Lines folders into one table with a `scope` column.

    One stream may be a batch ahead of the other, so the table ends at the last minute both have
    reached, and the number of later minutes is logged as a warning. Raises `KpiMismatchError`
    without writing anything if the streams do not reconcile up to that cutoff.
    """
    global_kpis = read_json(spark, time_path, kpis.TIME_KPI_SCHEMA)
    country_kpis = read_json(spark, country_path, kpis.COUNTRY_KPI_SCHEMA)
    combined = global_kpis.withColumn("scope", lit("global")).unionByName(
        country_kpis.withColumn("scope", lit("country")), allowMissingColumns=True
    )
    flattened = materialize(kpis.flatten_window(combined))
    start_micros = unix_micros("window_start")
    latest_starts = [
        start
        for _, start in flattened.groupBy("scope").agg(F.max(start_micros)).collect()
    ]
    is_within_cutoff = (
        start_micros <= min(latest_starts) if len(latest_starts) == 2 else lit(False)
    )
    rows = flattened.filter(is_within_cutoff)
    sample_mismatches = (
        find_mismatched_minutes(rows).select(col("window_start").cast("string")).take(5)
    )
    if sample_mismatches:
        minutes = ", ".join(row.window_start for row in sample_mismatches)
        raise KpiMismatchError(
            f"Countries do not add up to the worldwide row, as at {minutes}"
        )
    if (
        pending_count := flattened.filter(~is_within_cutoff)
        .select("window_start")
        .distinct()
        .count()
    ):
        logging.getLogger(__name__).warning(
            "%d minutes are in only one folder so far", pending_count
        )
    return overwrite_daily_partitions(rows, table_path)


def find_mismatched_minutes(df: DataFrame) -> DataFrame:
    """Find minutes that do not have exactly one global row matching their summed country rows."""
    is_global = col("scope") == "global"
    sign = when(is_global, -1).otherwise(1)
    volume = col("total_sale_volume")
    is_balanced = (
        (count_if(is_global) == 1)
        & (count_if(~is_global) > 0)
        & (F.sum(sign * col("opm")) == 0)
        & (F.abs(F.sum(sign * volume)) <= F.sum(F.abs(volume)) * _VOLUME_TOLERANCE)
    )
    minutes = df.groupBy("window_start").agg(
        is_balanced.eqNullSafe(True).alias("balanced")
    )
    return minutes.filter(~col("balanced")).select("window_start")


def split_totals_by_lateness(
    invoices: DataFrame, allowed_lateness: timedelta = MINUTE
) -> tuple[DataFrame, DataFrame]:
    """Return on-time and late invoice `totals` per minute and country, computed in one pass.

    An invoice is late if it reached the broker at least `allowed_lateness` after its minute ended.
    """
    window_start = period_start("timestamp", MINUTE)
    is_late = col("broker_time") >= window_start + MINUTE + allowed_lateness
    totals = materialize(
        invoices.groupBy(
            window_start.alias("window_start"), "country", is_late.alias("late")
        ).agg(
            struct(
                *formulas.aggregate_invoice_totals(), count("*").alias("invoices")
            ).alias("totals")
        )
    )
    return totals.filter(~col("late")).drop("late"), totals.filter("late").drop("late")


def write_on_time_kpis(on_time_totals: DataFrame, path: str) -> DatedTable:
    """Write country KPIs along with the exact totals needed to repair them later."""
    table = DatedTable(on_time_totals.sparkSession, path, _REPAIRABLE_SCHEMA)
    null_totals = lit(None).cast(on_time_totals.schema["totals"].dataType)
    rows = on_time_totals.withColumnRenamed("totals", "punctual").withColumn(
        "late", null_totals
    )
    table.replace(_repairable_rows(rows))
    return table


def repair_kpis(table: DatedTable, late_totals: DataFrame) -> None:
    """Upsert KPIs for the minutes in `late_totals`, which holds their cumulative late totals.

    KPIs are recomputed from the stored on-time totals, so the repair is idempotent.
    """
    existing_rows = table.read(
        collect_partition_names(late_totals, to_date("window_start"))
    )
    join_condition = [
        late_totals[key].eqNullSafe(existing_rows[key]) for key in _MINUTE_KEY
    ]
    rows = late_totals.join(existing_rows, join_condition, "left").select(
        *(late_totals[key] for key in _MINUTE_KEY),
        "punctual",
        col("totals").alias("late"),
    )
    table.upsert(materialize(_repairable_rows(rows)), _MINUTE_KEY)


def _repairable_rows(df: DataFrame) -> DataFrame:
    on_time, late = col("punctual"), col("late")

    def zero_if_null(total: Column) -> Column:
        return coalesce(total, lit(0))

    totals = {
        name: zero_if_null(on_time[name]) + zero_if_null(late[name])
        for name in formulas.TOTAL_COLUMNS
    }
    action = when(late.isNull(), "unchanged").when(on_time.isNull(), "inserted")
    return df.withColumns(totals).select(
        *_MINUTE_KEY,
        formulas.opm().alias("opm"),
        formulas.total_sale_volume(),
        formulas.rate_of_return(),
        zero_if_null(late["invoices"]).alias("late_invoices"),
        action.otherwise("updated").alias("action"),
        "punctual",
        to_date("window_start").alias("day"),
    )
