"""A second star schema for the same builder: order lines, where a dimension grows with the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.model import Dimension, StarSpec
from starloom.operators.joins import lookup_join

ITEM_TYPE = Dimension(
    "item_type", ("p_brand", "p_type", "p_size"), "item_type_id", small=True
)
PURCHASE = Dimension("purchase", ("o_custkey", "o_orderdate"), "purchase_id")
PROVIDER = Dimension("provider", ("s_name",), "provider_id", small=True)

ORDER_LINE_STAR = StarSpec("order_line", (ITEM_TYPE, PURCHASE, PROVIDER))
MEASURES = ("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice")


def flat_order_lines(
    lines_df: DataFrame,
    orders_df: DataFrame,
    parts_df: DataFrame,
    suppliers_df: DataFrame,
) -> DataFrame:
    """Left join each line to its order, part and supplier. Unmatched attributes are null."""
    lookups = {
        "l_orderkey": orders_df.select("o_orderkey", *PURCHASE.columns),
        "l_partkey": parts_df.select("p_partkey", *ITEM_TYPE.columns),
        "l_suppkey": suppliers_df.select("s_suppkey", *PROVIDER.columns),
    }
    flat_df = lines_df
    for join_key, table_df in lookups.items():
        lookup_df = table_df.withColumnRenamed(table_df.columns[0], join_key)
        flat_df = lookup_join(
            flat_df, lookup_df, [join_key], "left", skewed_like=lines_df
        )
    return flat_df.select(*MEASURES, *ORDER_LINE_STAR.key_columns)
