"""Market basket analysis: find products frequently bought on the same invoice."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from millrace.operators.itemsets import frequent_itemsets
from millrace.storage.folders import save

MIN_SUPPORT = Fraction(1, 1000)
MIN_BASKETS = 3


def frequent_sets(
    lines: DataFrame,
    scratch: str,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of two or more stock codes, excluding product returns.

    The returned DataFrame is backed by files in ``scratch``.
    """
    is_sale = ~col("invoice_no").startswith("C") & col("stock_code").isNotNull()
    sales = lines.filter(is_sale).select("invoice_no", "stock_code").distinct()
    basket_items = save(sales.toDF("basket", "item"), f"{scratch}/members")
    min_count = max(
        min_baskets,
        math.ceil(min_support * basket_items.select("basket").distinct().count()),
    )
    return frequent_itemsets(basket_items, min_count, scratch).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        "basket_count",
    )
