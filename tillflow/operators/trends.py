"""KPI trends: rollups, running totals, rankings and anomaly detection.

Invoices are pre-aggregated into time buckets before window functions are applied, so the window
input is bounded by the date range and the number of countries, regardless of invoice count.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_diff,
    desc,
    explode,
    grouping,
    inline,
    lag,
    lit,
    min_by,
    rank,
    sequence,
    sqrt,
    struct,
    timestamp_add,
    to_date,
    unix_date,
    unix_seconds,
    when,
)

from tillflow.functions import kpis, text
from tillflow.functions.general import safe_divide, sum_or_zero
from tillflow.functions.times import HOUR, MINUTE, period_start
from tillflow.operators.kpis import period_totals
from tillflow.operators.ordered import (
    group_sum,
    quantile,
    scan_in_slices,
    running_sum,
    value_positions,
)
from tillflow.workspace import materialize

_DAY = timedelta(days=1)


def rollup(invoices: DataFrame) -> DataFrame:
    """Compute hourly, daily and all-time KPIs, both per country and globally."""
    hourly_totals = period_totals(invoices, HOUR, "country").withColumnRenamed(
        "start", "hour"
    )
    grouping_sets = [
        ["hour", "country"],
        ["day", "country"],
        ["country"],
        ["hour"],
        ["day"],
        [],
    ]
    time_level = when(grouping("hour") == 0, "hour").when(grouping("day") == 0, "day")
    scope = when(grouping("country") == 0, "country").otherwise("global")
    totals = (
        hourly_totals.withColumn("day", period_start("hour", _DAY))
        .groupingSets(grouping_sets, "hour", "day", "country")
        .agg(
            *kpis.roll_up_totals(),
            time_level.otherwise("all").alias("time_level"),
            scope.alias("scope"),
        )
    )
    return totals.select(
        "time_level",
        coalesce("hour", "day").alias("period_start"),
        "scope",
        "country",
        "orders",
        kpis.total_sale_volume(),
        kpis.average_transaction_size(),
        kpis.rate_of_return(),
    )


def gap_filled_minutes(invoices: DataFrame) -> DataFrame:
    """Compute per-minute and trailing ten-minute KPIs for every minute of each day with sales.

    Each non-empty minute's totals are also exploded into the next nine, which avoids a global sort.
    """
    minute_totals = materialize(period_totals(invoices, MINUTE))
    start = col("start")
    exploded = minute_totals.withColumn(
        "window_start", explode(sequence(start, start + 9 * MINUTE, lit(MINUTE)))
    )
    days = minute_totals.select(period_start(start, _DAY).alias("start")).distinct()
    time_spine = days.select(
        explode(sequence(start, start + (_DAY - MINUTE), lit(MINUTE))).alias(
            "window_start"
        ),
        lit(True).alias("listed"),
    )
    is_current_minute = start == col("window_start")
    series = (
        exploded.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.max("listed").alias("listed"),
            sum_or_zero(when(is_current_minute, col("orders"))).alias("opm"),
            sum_or_zero(when(is_current_minute, col("volume"))).alias(
                "total_sale_volume"
            ),
            *(sum_or_zero(col(name)).alias(name) for name in kpis.TOTAL_COLUMNS),
        )
    )
    return series.filter("listed").select(
        "window_start",
        "opm",
        "total_sale_volume",
        col("orders").alias("orders_10m"),
        col("volume").alias("volume_10m"),
        kpis.rate_of_return().alias("rate_of_return_10m"),
    )


def day_to_date(invoices: DataFrame) -> DataFrame:
    """Compute each country's cumulative KPIs from midnight to the end of each non-empty minute."""
    cumulative_window = Window.partitionBy("country", to_date("start")).orderBy("start")
    totals = period_totals(invoices, MINUTE, "country").withColumns(
        {name: F.sum(name).over(cumulative_window) for name in kpis.TOTAL_COLUMNS}
    )
    return totals.select(
        col("start").alias("window_start"),
        "country",
        "orders",
        kpis.total_sale_volume(),
        kpis.rate_of_return(),
    )


def hourly_ranking(invoices: DataFrame) -> DataFrame:
    """Rank countries by net sales in each hour, including their rank in the previous hour."""
    hour_window = Window.partitionBy("start")
    ranked = period_totals(invoices, HOUR, "country").withColumns(
        {
            "order_share": safe_divide("orders", F.sum("orders").over(hour_window)),
            "sales_rank": rank().over(hour_window.orderBy(desc("volume"))),
        }
    )
    country_window = Window.partitionBy("country").orderBy("start")
    has_previous_hour = lag("start").over(country_window) == col("start") - HOUR
    return ranked.select(
        col("start").alias("hour_start"),
        "country",
        kpis.total_sale_volume(),
        "order_share",
        "sales_rank",
        when(has_previous_hour, lag("sales_rank").over(country_window)).alias(
            "previous_rank"
        ),
    )


def week_over_week(invoices: DataFrame) -> DataFrame:
    """Compare daily KPIs with the same day of the prior week, per normalized country name."""
    daily_totals = (
        period_totals(invoices, _DAY, "country")
        .groupBy(
            to_date("start").alias("sale_date"),
            text.country_key(col("country")).alias("country_key"),
        )
        .agg(*kpis.roll_up_totals())
    )
    country_window = Window.partitionBy("country_key").orderBy(unix_date("sale_date"))
    prior_week_window = country_window.rangeBetween(-7, -7)
    prior_volume = F.max("volume").over(prior_week_window)
    return daily_totals.select(
        "sale_date",
        "country_key",
        "orders",
        kpis.total_sale_volume(),
        F.max("orders").over(prior_week_window).alias("prior_orders"),
        prior_volume.alias("prior_volume"),
        safe_divide(col("volume") - prior_volume, F.abs(prior_volume)).alias(
            "volume_change"
        ),
    )


def spike_hours(
    orders: DataFrame,
    lookback_days: int = 14,
    z_threshold: int = 3,
    min_difference: int = 3,
) -> DataFrame:
    """Detect anomalous hourly order counts against each country's mean for that hour on prior days.

    An hour is flagged if it differs from that mean by at least `min_difference` and by more than
    `z_threshold` standard deviations. Hours without orders count as 0. Days with no orders in any
    country, and days without a full lookback period, are not evaluated.
    """
    counts = materialize(
        orders.groupBy(
            "country", period_start("timestamp", HOUR).alias("start")
        ).count()
    )
    first_day = counts.agg(F.min(to_date("start"))).scalar()
    days = counts.select(to_date("start").alias("day")).distinct()
    eligible_days = days.filter(date_diff("day", first_day) >= lookback_days)

    # An hour with no orders and an all-zero baseline cannot be an anomaly, so it needs no row.
    age = col("age")
    count = col("count").cast("decimal(19,0)")
    hourly_stats = (
        counts.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy("country", timestamp_add("DAY", age, "start").alias("hour_start"))
        .agg(
            sum_or_zero(when(age == 0, col("count"))).alias("orders"),
            sum_or_zero(when(age > 0, count)).alias("total"),
            sum_or_zero(when(age > 0, count * count)).alias("squares"),
        )
        .join(eligible_days, to_date("hour_start") == col("day"), "semi")
    )
    # Scale both sides by the number of days to keep the comparison in integer arithmetic.
    total = col("total")
    deviation = col("orders") * lookback_days - total
    variance = col("squares") * lookback_days - total * total
    is_anomaly = (F.abs(deviation) >= min_difference * lookback_days) & (
        deviation * deviation > variance * z_threshold**2
    )
    return hourly_stats.filter(is_anomaly).select(
        "country",
        "hour_start",
        "orders",
        (total.cast("double") / lookback_days).alias("expected"),
        (sqrt(variance) / lookback_days).alias("spread"),
        when(deviation > 0, "spike").otherwise("drop").alias("direction"),
    )


def return_waves(invoices: DataFrame, min_minutes: int = 2) -> DataFrame:
    """Find maximal runs of consecutive minutes that each have a return and no more orders than returns."""
    minute_totals = period_totals(invoices, MINUTE)
    high_return_minutes = minute_totals.filter(
        (col("returns") > 0) & (col("orders") <= col("returns"))
    )
    numbered = scan_in_slices(
        materialize(high_return_minutes),
        by=[],
        order=["start"],
        slices=to_date("start"),
        position=running_sum(lit(1)),
    )
    # Gaps and islands: the minute minus its row number is constant within a consecutive run.
    episodes = numbered.groupBy(unix_seconds("start") - 60 * col("position")).agg(
        F.min("start").alias("episode_start"),
        (F.max("start") + MINUTE).alias("episode_end"),
        F.count("*").alias("minutes"),
        *kpis.roll_up_totals(),
    )
    return episodes.filter(col("minutes") >= min_minutes).select(
        "episode_start",
        "episode_end",
        "orders",
        col("returns").alias("return_count"),
        kpis.total_sale_volume(),
    )


def peak_order_rate(orders: DataFrame) -> DataFrame:
    """Compute the peak order count over a sliding 60-second window, per country and day.

    An order enters the window at its timestamp and leaves a minute later. The count at the start of
    a clock minute therefore equals the orders leaving during it, so minutes can be scanned
    independently. Each 100 ms slice has at most 100,000 distinct timestamps, which bounds task memory.
    """
    event_time = col("timestamp")
    window_events = array(
        struct(
            event_time.alias("instant"),
            lit(1).alias("entering"),
            lit(0).alias("leaving"),
        ),
        struct(
            (event_time + MINUTE).alias("instant"),
            lit(0).alias("entering"),
            lit(1).alias("leaving"),
        ),
    )
    event_counts = (
        orders.select("country", inline(window_events))
        .groupBy("country", "instant")
        .agg(F.sum("entering").alias("entering"), F.sum("leaving").alias("leaving"))
        .withColumn("minute", period_start("instant", MINUTE))
    )
    sliding_counts = scan_in_slices(
        event_counts,
        by=["country", "minute"],
        order=["instant"],
        slices=period_start("instant", timedelta(milliseconds=100)),
        change=running_sum(col("entering") - col("leaving")),
        at_start=group_sum("leaving"),
        opm=group_sum("entering"),
    ).withColumn("load", col("at_start") + col("change"))
    return (
        sliding_counts.filter(col("entering") > 0)
        .groupBy("country", to_date("instant").alias("sale_date"))
        .agg(
            F.max("load").alias("peak_orders"),
            min_by("instant", struct(-col("load"), "instant")).alias("peak_time"),
            F.max("opm").alias("peak_opm"),
        )
    )


def order_value_percentiles(invoices: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p90, p99 and maximum order value per country."""
    orders = invoices.filter(col("is_order") == 1)
    value_col = "total_cost"
    return (
        value_positions(orders, ["country"], value_col)
        .groupBy("country")
        .agg(
            F.sum("copies").alias("orders"),
            safe_divide(F.sum(col(value_col) * col("copies")), F.sum("copies")).alias(
                "mean_value"
            ),
            *(
                quantile(value_col, Fraction(pct, 100)).alias(f"p{pct}")
                for pct in (50, 90, 99)
            ),
            F.max(value_col).alias("max_value"),
        )
    )
