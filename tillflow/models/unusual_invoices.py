"""Histogram-based anomaly scoring of invoices against the archive.

The model is a log2-binned histogram for each of four features: invoice value, line count, item
quantity, and item price relative to the product's most common price. An invoice's score is that of
its rarest feature, which is reported as the reason.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log10,
    log2,
    map_from_arrays,
    max_by,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions.general import all_not_null, safe_divide
from tillflow.functions.measures import basket_value, units
from tillflow.operators.invoices import RECORD_ID, item_lines, parse_invoices
from tillflow.operators.skew import Lookup
from tillflow.streaming.outputs import Output, for_each_batch, write_batch

SCORE_SCHEMA = (
    "msg_partition long, msg_offset long, invoice_no long, country string, timestamp timestamp,"
    " score double, reason string, needs_review boolean"
)

_INVOICE_COLUMNS = (*RECORD_ID, "invoice_no", "country", "timestamp")
# Sentinel bins for zero and negative values, whose logarithm is undefined.
_ZERO_BAND, _NEGATIVE_BAND = -1000, -1001


@dataclass(frozen=True)
class InvoiceProfile:
    """The most common price of each product and a histogram of bin counts for each feature."""

    usual_prices: Lookup
    histograms: Mapping[str, Mapping[int, int]]

    @classmethod
    def learn(cls, invoices: DataFrame) -> "InvoiceProfile":
        """Fit a profile on nested invoices, most of which should be normal."""
        items = item_lines(invoices.select("items"))
        prices = items.filter(all_not_null("sku") & (col("unit_price") > 0)).groupBy(
            "sku", "unit_price"
        )
        usual_price = max_by("unit_price", struct("count", "unit_price")).alias(
            "usual_price"
        )
        usual_prices = Lookup.of(prices.count().groupBy("sku").agg(usual_price))
        binned = _bin_features(invoices.select("items"), usual_prices).unpivot(
            [], None, "trait", "band"
        )
        # Safe to collect: the decimal range spans only a few hundred bins.
        bin_counts = (
            binned.groupBy("trait", "band").count().filter(all_not_null("band"))
        )
        histograms: dict[str, dict[int, int]] = {}
        for feature, bin_id, count in bin_counts.collect():
            histograms.setdefault(feature, {})[bin_id] = count
        return cls(usual_prices, histograms)

    def score(self, invoices: DataFrame, review_threshold: float = 3.0) -> DataFrame:
        """Score invoices parsed from the topic. A score of 3 means a frequency of 1 in 1,000."""
        binned = _bin_features(
            invoices.select(*_INVOICE_COLUMNS, "items"), self.usual_prices
        )
        feature_scores = (
            struct(
                F.max(self._rarity(feature)).alias("score"),
                lit(feature).alias("reason"),
            )
            for feature in binned.drop(*_INVOICE_COLUMNS).columns
        )
        max_scores = binned.groupBy(*_INVOICE_COLUMNS).agg(
            greatest(*feature_scores).alias("rarest")
        )
        scored = max_scores.select(*_INVOICE_COLUMNS, "rarest.*")
        return scored.withColumn("needs_review", col("score") >= review_threshold)

    def start_scoring(self, messages: DataFrame, output: Output) -> StreamingQuery:
        """Start a streaming query that writes a score for each invoice."""

        def write_scores(batch: DataFrame, batch_id: int) -> None:
            write_batch(self.score(batch), output.path, batch_id)

        invoices = parse_invoices(messages, schemas.invoice_schema(skip={"title"}))
        return for_each_batch(
            invoices.select(*_INVOICE_COLUMNS, "items"), output, write_scores
        )

    def _rarity(self, feature: str) -> Column:
        histogram = self.histograms.get(feature, {_ZERO_BAND: 0})
        bin_counts = map_from_arrays(
            lit(list(histogram)), lit(list(histogram.values()))
        )
        count = coalesce(bin_counts[col(feature)], lit(0))
        return when(
            all_not_null(feature), log10((sum(histogram.values()) + 1) / (count + 1))
        )


def _bin_features(invoices: DataFrame, usual_prices: Lookup) -> DataFrame:
    """Return feature bins per item. Invoice-level bins are set only on an invoice's first row."""
    header_columns = invoices.drop("items").columns
    invoice_value = basket_value(col("items.quantity"), col("items.unit_price"))
    items = (
        invoices.withColumns({"value": invoice_value, "lines": size("items")})
        .select(
            *header_columns,
            "value",
            "lines",
            posexplode_outer("items").alias("position", "item"),
        )
        .select("*", "item.*")
        .withColumnRenamed("SKU", "sku")
    )
    is_first = coalesce("position", lit(0)) == 0
    return usual_prices.join(items, "sku", "left").select(
        *header_columns,
        when(is_first, _log_bin(F.abs("value"))).alias("invoice_value"),
        when(is_first, _log_bin(col("lines"))).alias("line_count"),
        _log_bin(units(col("quantity"))).alias("item_quantity"),
        _log_bin(safe_divide("unit_price", "usual_price")).alias("item_price"),
    )


def _log_bin(value: Column) -> Column:
    return (
        when(value > 0, F.round(log2(value)).cast("int"))
        .when(value == 0, _ZERO_BAND)
        .when(value < 0, _NEGATIVE_BAND)
    )
