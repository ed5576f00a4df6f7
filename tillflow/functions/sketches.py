"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_REGISTER_BITS)
