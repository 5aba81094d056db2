"""Price elasticity of demand, estimated from order quantities and prices paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    when,
)

from shelfpulse.operators.keyed import lookup_join

_ZERO_TOLERANCE = 1e-6

# For a perfect fit, residual variance from rounding error is below this fraction of the total.
_RELATIVE_TOLERANCE = 1e-13


def estimate_price_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log quantity on log unit price per category, with product fixed effects.

    Only orders with a positive quantity and unit price (rounded to cents) are used. ``elasticity``
    is null if no product was sold at multiple prices. ``standard_error`` is null in that case or
    if there are no residual degrees of freedom. Orders are pre-aggregated to three sums per
    product before the shuffle.
    """
    quantity = col("quantity").cast("bigint")
    total_cents = (col("total_amount") * 100).cast("bigint")
    unit_cents = when(
        quantity > 0, call_function("div", 2 * total_cents + quantity, 2 * quantity)
    )
    sales = orders.select("product_id", "quantity", unit_cents.alias("unit_cents"))
    catalog = products.select(
        "product_id", struct("category", "base_price").alias("product")
    )
    enriched_sales = lookup_join(
        sales.filter("unit_cents > 0"), catalog, "product_id"
    ).dropna(subset="product")

    x, y = log("unit_cents"), log("quantity")
    product_stats = enriched_sales.groupBy("product_id", "product.category").agg(
        count("*").alias("orders"),
        count_if(col("unit_cents") > col("product.base_price") * 100).alias("raised"),
        when(F.min("unit_cents") < F.max("unit_cents"), regr_sxx(y, x)).alias("xx"),
        regr_sxy(y, x).alias("xy"),
        regr_syy(y, x).alias("yy"),
    )
    sxx, sxy, syy = (F.sum(name) for name in ("xx", "xy", "yy"))
    degrees_of_freedom = F.sum("orders") - count("*") - 1
    raw_rss = syy - sxy * sxy / sxx
    rss = when(raw_rss > _RELATIVE_TOLERANCE * syy, raw_rss).otherwise(0.0)
    return product_stats.groupBy("category").agg(
        F.sum("orders").alias("order_count"),
        count("*").alias("product_count"),
        F.sum("raised").alias("raised_orders"),
        _zero_if_negligible(sxy / sxx).alias("elasticity"),
        _zero_if_negligible(
            when(degrees_of_freedom >= 1, sqrt(rss / degrees_of_freedom / sxx))
        ).alias("standard_error"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
