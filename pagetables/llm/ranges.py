"""Column expressions on arrays of half-open ranges, struct<first: bigint, past: bigint>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGES = "array<struct<first: bigint, past: bigint>>"


def joined(ranges: Column) -> Column:
    """The ranges in order, with overlapping and touching ones made one."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["past"], x["past"]).alias("past"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["past"] >= x["first"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(ranges), F.array().cast(RANGES), add)


def covered(ranges: Column) -> Column:
    """How many positions ranges that do not overlap hold in all."""
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda n, x: n + x["past"] - x["first"])
