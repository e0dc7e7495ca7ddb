"""Products to offer to customers that lack them, by what owners of the same products have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.churn import won_deals
from dealscope.operators.joins import broadcast_if_small
from dealscope.session import checkpoint_root


def cross_sell_offers(deals: DataFrame) -> DataFrame:
    """Each customer's missing products, by the highest share among owners of a product it has.

    Customers with the same products get the same offers, so customers are first
    counted per set of products. Shares and offers are computed on those sets,
    whose number depends on the catalogue and hardly on the customers.
    """
    checkpoint_root(deals.sparkSession)
    named = won_deals(deals).where("Customer_Name <> 'Unknown' and Product <> 'Unknown'")
    customers = named.groupBy("Customer_Name").agg(F.array_sort(F.collect_set("Product")).alias("owned")).checkpoint()
    sets = customers.groupBy("owned").agg(F.count("*").alias("customers"))
    each = sets.select("owned", "customers", F.explode("owned").alias("because_of"))
    both = each.select("because_of", "customers", F.explode("owned").alias("Product")).groupBy("because_of", "Product").agg(F.sum("customers").alias("both"))
    owners = both.where("because_of = Product").select("because_of", F.col("both").alias("owners"))
    shares = both.where("because_of <> Product").join(owners, "because_of") \
        .select("because_of", "Product", (F.col("both") / F.col("owners")).alias("share"))
    best = each.join(shares, "because_of").where(~F.array_contains("owned", F.col("Product"))) \
        .groupBy("owned", "Product").agg(F.min(F.struct((-F.col("share")).alias("order"), "because_of")).alias("best"))
    place = Window.partitionBy("owned").orderBy("best.order", "Product")
    offer = F.struct("Product", F.row_number().over(place).cast("bigint").alias("position"), "best.because_of", (-F.col("best.order")).alias("share"))
    offers = best.select("owned", offer.alias("offer")).groupBy("owned").agg(F.collect_list("offer").alias("offers"))
    return customers.join(broadcast_if_small(offers), "owned").selectExpr("Customer_Name", "inline(offers)")
