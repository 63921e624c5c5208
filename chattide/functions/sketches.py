"""Bounded-size sketches that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^13 HyperLogLog registers: about 8 KiB per sketch at most, and a standard error of 1.2%.
SKETCH_BITS = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values of `column` into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )
