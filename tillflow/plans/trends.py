"""Reports on hourly, daily and weekly KPI trends."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import sales_bridge, trends
from tillflow.operators.invoices import (
    archived_invoices,
    archived_orders,
    topic_invoices,
)
from tillflow.plans.common import (
    AVERAGE,
    LINE_AMOUNT,
    ORDERS,
    RETURN_RATE,
    VOLUME,
    WITH_ARCHIVED_INVOICES,
    WITH_TOPIC_INVOICES,
    money_as_double,
)
from tillflow.sources.tables import invoice_archive, invoice_messages, retail_lines

_TOTALS = f"{ORDERS} AS orders, sum(is_return) AS returns, sum(total_cost) AS volume"
_WITH_ORDERS = """
WITH orders AS (
    SELECT country, event_time FROM invoice_archive
    WHERE invoice_type = 'ORDER' AND event_time IS NOT NULL
)"""


def _read_archived_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_invoices(invoice_archive(spark, data_dir))


KPI_ROLLUP_SQL = f"""{WITH_ARCHIVED_INVOICES}
SELECT CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(day) = 0 THEN 'day' ELSE 'all' END
        AS time_level,
    coalesce(hour, day) AS period_start,
    CASE WHEN grouping(country) = 0 THEN 'country' ELSE 'global' END AS scope,
    country, {ORDERS} AS orders, {VOLUME}, {AVERAGE}, {RETURN_RATE}
FROM (
    SELECT *, date_trunc('hour', timestamp) AS hour, date_trunc('day', timestamp) AS day
    FROM invoices
)
GROUP BY GROUPING SETS (hour, day, ()), ROLLUP (country) HAVING count(*) > 0"""


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs to hourly, daily and all-time levels, per country and globally."""
    return trends.rollup(_read_archived_invoices(spark, data_dir))


TIME_KPI_GAP_FILLED_SQL = f"""{WITH_ARCHIVED_INVOICES}, grid AS (
    SELECT day + to_minutes(unnest(range(1440))) AS window_start
    FROM (SELECT DISTINCT date_trunc('day', timestamp) AS day FROM invoices)
)
SELECT window_start, coalesce(orders, 0) AS opm, coalesce(volume, 0)::DOUBLE AS total_sale_volume,
    coalesce(sum(orders) OVER recent, 0)::BIGINT AS orders_10m,
    coalesce(sum(volume) OVER recent, 0)::DOUBLE AS volume_10m,
    sum(returns) OVER recent / nullif(sum(orders + returns) OVER recent, 0) AS rate_of_return_10m
FROM grid LEFT JOIN (SELECT window_start, {_TOTALS} FROM invoices GROUP BY ALL) USING (window_start)
WINDOW recent AS (ORDER BY window_start RANGE INTERVAL 9 MINUTE PRECEDING)"""


def time_kpi_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute series for dashboards, with rolling ten-minute metrics."""
    return money_as_double(
        trends.gap_filled_minutes(_read_archived_invoices(spark, data_dir))
    )


COUNTRY_DAY_TO_DATE_SQL = f"""{WITH_ARCHIVED_INVOICES}
SELECT DISTINCT window_start, country, (sum(is_order) OVER so_far)::BIGINT AS orders,
    (sum(total_cost) OVER so_far)::DOUBLE AS total_sale_volume,
    sum(is_return) OVER so_far / nullif(sum(is_order + is_return) OVER so_far, 0) AS rate_of_return
FROM invoices WINDOW so_far AS (PARTITION BY country, timestamp::DATE ORDER BY window_start)"""


def country_day_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's day-to-date orders, net sales and return rate at each minute."""
    return trends.day_to_date(_read_archived_invoices(spark, data_dir))


COUNTRY_HOURLY_RANKING_SQL = f"""{WITH_ARCHIVED_INVOICES}, ranked AS (
    SELECT hour_start, country, volume::DOUBLE AS total_sale_volume,
        orders / nullif(sum(orders) OVER (PARTITION BY hour_start), 0) AS order_share,
        rank() OVER (PARTITION BY hour_start ORDER BY volume DESC)::INT AS sales_rank
    FROM (
        SELECT date_trunc('hour', timestamp) AS hour_start, country, {_TOTALS}
        FROM invoices GROUP BY ALL
    )
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier ON earlier.country IS NOT DISTINCT FROM ranked.country
    AND earlier.hour_start = ranked.hour_start - INTERVAL 1 HOUR"""


def country_hourly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by hourly net sales, with their order share and previous hour's rank."""
    return trends.hourly_ranking(_read_archived_invoices(spark, data_dir))


KPI_WEEK_OVER_WEEK_SQL = f"""{WITH_ARCHIVED_INVOICES}, days AS (
    SELECT timestamp::DATE AS sale_date, nullif(lower(trim(country, ' ')), '') AS country_key,
        {_TOTALS}
    FROM invoices GROUP BY ALL
)
SELECT days.sale_date, days.country_key, days.orders, days.volume::DOUBLE AS total_sale_volume,
    earlier.orders AS prior_orders, earlier.volume::DOUBLE AS prior_volume,
    (days.volume - earlier.volume)::DOUBLE / nullif(abs(earlier.volume), 0)::DOUBLE AS volume_change
FROM days LEFT JOIN days AS earlier ON earlier.country_key IS NOT DISTINCT FROM days.country_key
    AND earlier.sale_date = days.sale_date - 7"""


def kpi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily orders and net sales with the same day of the previous week."""
    return money_as_double(
        trends.week_over_week(_read_archived_invoices(spark, data_dir))
    )


ORDER_SPIKE_HOURS_SQL = f"""{_WITH_ORDERS}, grid AS (
    SELECT country, unnest((
        SELECT range(min(event_time)::DATE, max(event_time)::DATE + 1, INTERVAL 1 HOUR) FROM orders
    )) AS hour_start
    FROM (SELECT DISTINCT country FROM orders)
), counts AS (
    SELECT grid.country, hour_start, count(event_time) AS n
    FROM grid LEFT JOIN orders ON orders.country IS NOT DISTINCT FROM grid.country
        AND date_trunc('hour', event_time) = hour_start
    GROUP BY ALL
), history AS (
    SELECT *, sum(n) OVER before AS total, 14 * sum(n * n) OVER before - total * total AS variance,
        count(*) OVER before AS days
    FROM counts WINDOW before AS (
        PARTITION BY country, hour(hour_start) ORDER BY hour_start
        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT country, hour_start, n AS orders, total / 14 AS expected, sqrt(variance) / 14 AS spread,
    CASE WHEN 14 * n > total THEN 'spike' ELSE 'drop' END AS direction
FROM history
WHERE days = 14 AND hour_start::DATE IN (SELECT event_time::DATE FROM orders)
    AND abs(14 * n - total) >= 3 * 14 AND (14 * n - total) * (14 * n - total) > 9 * variance"""


def order_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect order spikes and drops per country against the same hour of the previous 14 days."""
    return trends.spike_hours(archived_orders(invoice_archive(spark, data_dir)))


RETURN_WAVE_EPISODES_SQL = f"""{WITH_TOPIC_INVOICES}, high AS (
    SELECT *, window_start - to_minutes(row_number() OVER (ORDER BY window_start)) AS episode
    FROM (SELECT window_start, window_end, {_TOTALS} FROM invoices GROUP BY ALL)
    WHERE returns > 0 AND orders <= returns
)
SELECT min(window_start) AS episode_start, max(window_end) AS episode_end,
    sum(orders)::BIGINT AS orders, sum(returns)::BIGINT AS return_count,
    sum(volume)::DOUBLE AS total_sale_volume
FROM high GROUP BY episode HAVING count(*) >= 2"""


def return_wave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes in which the topic's return rate is at least 50%."""
    return trends.return_waves(topic_invoices(invoice_messages(spark, data_dir)))


PEAK_ORDERS_PER_MINUTE_SQL = f"""{_WITH_ORDERS}, loads AS (
    SELECT *,
        count(*) OVER (PARTITION BY country ORDER BY epoch_us(event_time)
            RANGE 59999999 PRECEDING) AS in_sixty_seconds,
        count(*) OVER (PARTITION BY country, date_trunc('minute', event_time)) AS in_minute
    FROM orders
)
SELECT country, event_time::DATE AS sale_date, max(in_sixty_seconds) AS peak_orders,
    first(event_time ORDER BY in_sixty_seconds DESC, event_time) AS peak_time,
    max(in_minute) AS peak_opm
FROM loads GROUP BY ALL"""


def peak_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily peak orders over sliding and tumbling one-minute windows."""
    return trends.peak_order_rate(archived_orders(invoice_archive(spark, data_dir)))


ORDER_VALUE_PERCENTILES_SQL = f"""{WITH_ARCHIVED_INVOICES}
SELECT country, n AS orders, list_sum(sorted)::DOUBLE / n AS mean_value,
    sorted[(50 * n + 99) // 100]::DOUBLE AS p50, sorted[(90 * n + 99) // 100]::DOUBLE AS p90,
    sorted[(99 * n + 99) // 100]::DOUBLE AS p99, sorted[n]::DOUBLE AS max_value
FROM (
    SELECT country, count(*) AS n, list_sort(list(total_cost)) AS sorted
    FROM invoices WHERE type = 'ORDER' GROUP BY ALL
)"""


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per country, which are robust to very large orders."""
    return money_as_double(
        trends.order_value_percentiles(_read_archived_invoices(spark, data_dir))
    )


NET_SALES_BRIDGE_SQL = f"""
WITH monthly AS (
    SELECT {{'name': country}} AS land, stockcode, date_trunc('month', invoicedate)::DATE AS month,
        sum(quantity) FILTER (quantity > 0) AS q,
        (sum({LINE_AMOUNT}) FILTER (quantity > 0) * 10000)::HUGEINT AS s,
        (sum({LINE_AMOUNT}) FILTER (quantity < 0) * 10000)::HUGEINT AS r,
        (sum({LINE_AMOUNT}) * 10000)::HUGEINT AS n
    FROM retail_lines
    WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND {LINE_AMOUNT} IS NOT NULL
    GROUP BY ALL
), effects AS (
    SELECT land, month, (a.q - b.q) * b.s AS product,
        coalesce(sign(product) * ((2 * abs(product) + b.q) // (2 * b.q)), 0) AS volume_effect,
        coalesce(a.s - b.s, 0) - volume_effect AS price_effect,
        if(b.s IS NULL, coalesce(a.s, 0), 0) AS gained_effect,
        if(a.s IS NULL, -coalesce(b.s, 0), 0) AS lost_effect,
        coalesce(a.r, 0) - coalesce(b.r, 0) AS returns_effect,
        coalesce(a.n, 0) - coalesce(b.n, 0) AS net_change
    FROM monthly a FULL JOIN (
        SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly
    ) b USING (land, stockcode, month)
)
SELECT land.name AS country, month AS month_start, sum(COLUMNS('_effect|_change')) / 10000
FROM effects
WHERE month > (SELECT min(month) FROM monthly) AND month <= (SELECT max(month) FROM monthly)
GROUP BY ALL"""


def net_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's monthly net sales change by volume, price, assortment and returns."""
    return money_as_double(sales_bridge.net_sales_bridge(retail_lines(spark, data_dir)))
