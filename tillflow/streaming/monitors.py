"""Registry of named monitoring streams that can run alongside the main application."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.unusual_invoices import InvoiceProfile
from tillflow.operators.invoices import archived_invoices
from tillflow.sources import tables
from tillflow.streaming import (
    daily_totals,
    dashboards,
    kpi_streams,
    landing,
    quick_returns,
    return_streaks,
)
from tillflow.streaming.outputs import Output

_JOBS = {
    "records": landing.start_record_landing,
    "validation": landing.start_validation,
    "item_lines": landing.start_item_landing,
    "deduplicated_kpis": kpi_streams.start_deduplicated_kpis,
    "daily_totals": daily_totals.start_daily_totals,
    "top_products": dashboards.start_top_products,
    "quick_returns": quick_returns.start_quick_returns,
    "return_streaks": return_streaks.start_return_streaks,
}
_VIEWS = {
    "sliding_kpis": dashboards.sliding_country_kpis,
    "digest": dashboards.interval_digest,
    "sessions": dashboards.activity_sessions,
    "order_values": dashboards.order_value_estimates,
    "distinct_products": dashboards.distinct_product_estimates,
}
MONITOR_NAMES = (*_JOBS, *_VIEWS, "guarded_kpis", "price_check", "unusual_invoices")


def start(
    name: str,
    messages: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None,
    data_dir: str | None,
) -> list[StreamingQuery]:
    """Start a monitor that writes to `output_dir/name`. Some require the tables in `data_dir`."""
    spark = messages.sparkSession
    output = Output.under(output_dir, name, trigger_interval)
    if name in _JOBS:
        return [_JOBS[name](messages, output)]
    if name in _VIEWS:
        return [dashboards.start_view(_VIEWS[name](messages), output)]
    if name == "guarded_kpis":
        quarantine = Output.under(output_dir, "future_invoices", trigger_interval)
        return kpi_streams.start_clock_guarded_kpis(messages, output, quarantine)
    if name == "price_check" and data_dir:
        return [
            landing.start_price_check(
                messages, tables.retail_lines(spark, data_dir), output
            )
        ]
    if name == "unusual_invoices" and data_dir:
        profile = InvoiceProfile.learn(
            archived_invoices(tables.invoice_archive(spark, data_dir))
        )
        return [profile.start_scoring(messages, output)]
    reason = (
        "needs the folder of the stored tables"
        if name in MONITOR_NAMES
        else "is no monitor"
    )
    raise ValueError(f"{name} {reason}")
