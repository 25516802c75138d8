"""Validation of the inputs and resolution of the base date actually used.

Rules, for a requested base ``r``:

1. With no valid price at all, nothing can be computed: ``r`` stays, not usable.
2. If the snapshot dated ``r`` has no finite weight above zero, move to the
   earliest snapshot date that has one (none: not usable).
3. If no valid price falls on that date, move to the earliest valid price
   date, without checking weights again.

The result is usable when the resolved date has both weighted and priced
products.  Each step is a small aggregate; equality filters on the date
prune partitioned tables to one partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .basket import positive_weights


@dataclass(frozen=True)
class BaseResolution:
    requested_base: dt.date
    resolved_base: dt.date
    weight_products: int
    priced_products: int

    @property
    def usable(self) -> bool:
        return self.weight_products > 0 and self.priced_products > 0


RESOLUTION_SCHEMA = T.StructType([
    T.StructField("requested_base", T.DateType()),
    T.StructField("resolved_base", T.DateType()),
    T.StructField("weight_products", T.LongType()),
    T.StructField("priced_products", T.LongType()),
    T.StructField("usable", T.BooleanType()),
])


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _distinct_products_on(df: DataFrame, date_col: str, day: dt.date) -> int:
    return (df.where(F.col(date_col) == F.lit(day))
            .agg(F.countDistinct("product_id")).first()[0])


def resolve_base(valid: DataFrame, products: DataFrame, requested) -> BaseResolution:
    """Resolve one requested base date; ``valid`` holds valid prices only."""
    requested = _as_date(requested)
    weighted = positive_weights(products)
    priced_on_request = _distinct_products_on(valid, "change_date", requested)
    if priced_on_request == 0 and valid.limit(1).count() == 0:
        return BaseResolution(requested, requested,
                              _distinct_products_on(weighted, "dt", requested), 0)
    base = requested
    weight_products = _distinct_products_on(weighted, "dt", base)
    if weight_products == 0:
        earliest = weighted.agg(F.min("dt")).first()[0]
        if earliest is None:
            return BaseResolution(requested, requested, 0, priced_on_request)
        base = earliest
    priced = priced_on_request if base == requested else _distinct_products_on(valid, "change_date", base)
    if priced == 0:
        base = valid.agg(F.min("change_date")).first()[0]
        priced = _distinct_products_on(valid, "change_date", base)
    return BaseResolution(requested, base, _distinct_products_on(weighted, "dt", base), priced)


def resolutions_frame(spark: SparkSession, resolutions: list[BaseResolution]) -> DataFrame:
    rows = [(r.requested_base, r.resolved_base, r.weight_products, r.priced_products, r.usable)
            for r in resolutions]
    return spark.createDataFrame(rows, RESOLUTION_SCHEMA)
