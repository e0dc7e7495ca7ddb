"""Customer segmentation: per-customer features, z-scores, k-means and segment names.

Customers are rolled up from deals with a partial aggregate (a customer that
holds a large share of all deals is combined map-side). Clustering runs on
MLlib; naming reads only the k cluster means.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.numeric import exact_mean, round_even
from dealscope.operators.ranking import global_position
from dealscope.session import checkpoint_root

FEATURES = ["Total_Revenue", "Total_Seats", "Avg_Usage_Hours", "Deal_Count"]
Z_COLUMNS = {"Total_Revenue": "z_revenue", "Total_Seats": "z_seats", "Avg_Usage_Hours": "z_usage",
             "Deal_Count": "z_deals"}

# Segment names in display order, with the page's description and recommended action.
SEGMENT_PLAYBOOK = [
    ("Champions", "High value, high engagement — protect and reward",
     "Offer loyalty programs, executive briefings, and early access to new features."),
    ("Growth Accounts", "Growing usage — invest and upsell",
     "Assign dedicated CSMs, schedule QBRs, and present upsell opportunities."),
    ("At Risk", "High spend but low usage — intervene now",
     "Trigger immediate outreach, run health checks, and offer re-onboarding."),
    ("Small Accounts", "Low engagement — maintain with minimal effort",
     "Automate touchpoints, provide self-serve resources, monitor for churn signals."),
]
SEGMENT_ORDER = [name for name, _, _ in SEGMENT_PLAYBOOK]
NUM_CLUSTERS = 4
RESTARTS = 10
SEED = 42


def customer_features(deals: DataFrame) -> DataFrame:
    """One row per exact non-null Customer_Name over all stages.

    Total_Revenue sums Deal_Value_USD; Deal_Count counts rows with a Deal_ID
    ('Unknown' counts); Total_Seats sums Seats (0 if none); Avg_Usage_Hours is
    the mean of non-null usage (null if none).
    """
    return (deals.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name")
            .agg(F.sum("Deal_Value_USD").cast("decimal(28,2)").alias("Total_Revenue"),
                 F.count("Deal_ID").alias("Deal_Count"),
                 F.coalesce(F.sum("Seats"), F.lit(0)).cast("bigint").alias("Total_Seats"),
                 exact_mean("Usage_Hours_Per_Month").alias("Avg_Usage_Hours")))


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def standardize_customers(customers: DataFrame) -> DataFrame:
    """z-scores of the four features with the population deviation; nulls count as 0.

    The means and deviations are one aggregate row, joined to every customer; a
    constant feature gives 0 for everyone.
    """
    stats = customers.agg(*[F.avg(_filled(f)).alias(f"_mean_{f}") for f in FEATURES],
                          *[F.stddev_pop(_filled(f)).alias(f"_sd_{f}") for f in FEATURES])
    joined = customers.crossJoin(F.broadcast(stats))
    zs = [F.coalesce(F.try_divide(_filled(f) - F.col(f"_mean_{f}"), F.when(F.col(f"_sd_{f}") > 0, F.col(f"_sd_{f}"))),
                     F.lit(0.0)).alias(Z_COLUMNS[f]) for f in FEATURES]
    return joined.select("Customer_Name", *zs)


def _assign(centers: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest center (lowest index on ties) as an int column."""
    best_d, best_i = None, None
    for i, center in enumerate(centers):
        d = sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)), F.lit(0.0))
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_i.cast("int")


def _cluster_means(assigned: DataFrame, cols: list[str]) -> list[list[float]] | None:
    """Per-cluster means (k rows, read back to the driver); None if a cluster is empty."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    if len(rows) < NUM_CLUSTERS:
        return None
    by_id = {r["cluster"]: [r[c] for c in cols] for r in rows}
    return [by_id[i] for i in range(NUM_CLUSTERS)]


def kmeans_customer_clusters(scaled: DataFrame, k: int = NUM_CLUSTERS, restarts: int = RESTARTS,
                             seed: int = SEED, max_iter: int = 300) -> DataFrame:
    """Four clusters of standardized customers, best of ``restarts`` k-means fits.

    The restarts are independent MLlib fits over the cached points, submitted
    concurrently; the fit with the lowest within-cluster squared distance wins.
    Lloyd steps then run until the assignment is stable, so every customer is
    nearest to its own cluster's mean. Fails when a cluster is empty.
    """
    cols = list(Z_COLUMNS.values())
    # Cut the lineage once: every fit and refinement step rereads these points.
    checkpoint_root(scaled.sparkSession)
    scaled = scaled.checkpoint(eager=True)
    points = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled).cache()
    try:
        def fit(s: int):
            return KMeans(k=k, maxIter=max_iter, seed=s, tol=1e-6, initMode="k-means||",
                          featuresCol="features", predictionCol="cluster").fit(points)
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            models = list(pool.map(fit, [seed + i for i in range(restarts)]))
        best = min(models, key=lambda m: m.summary.trainingCost)
        centers = [list(map(float, c)) for c in best.clusterCenters()]
        if len(centers) < k:
            raise ValueError(f"k-means found only {len(centers)} clusters; {k} are required")
        while True:
            assigned = scaled.withColumn("cluster", _assign(centers, cols))
            means = _cluster_means(assigned, cols)
            if means is None:
                raise ValueError(f"Fewer than {k} clusters are non-empty; segmentation needs {k}")
            if assigned.where(F.col("cluster") != _assign(means, cols)).isEmpty():
                return assigned.select("Customer_Name", "cluster")
            centers = means
    finally:
        points.unpersist()


def cluster_rule(customers: DataFrame) -> Column:
    """Stand-in cluster id: 2 x (revenue >= 500,000) + (mean usage >= 150, null as 0)."""
    return (F.when(F.col("Total_Revenue") >= 500_000, 2).otherwise(0)
            + F.when(F.coalesce(F.col("Avg_Usage_Hours"), F.lit(0.0)) >= 150, 1).otherwise(0)).cast("int")


def _mean(name: str) -> Column:
    """Mean with nulls as 0, independent of summation order (see ``exact_mean``)."""
    return exact_mean(F.coalesce(F.col(name).cast("double"), F.lit(0.0)))


def cluster_profile(clustered: DataFrame, cluster_col: str = "_cluster") -> DataFrame:
    """Per cluster: feature means (nulls as 0, one place, half to even) and customer count."""
    return (clustered.groupBy(cluster_col)
            .agg(*[round_even(_mean(f), 1).alias(f) for f in FEATURES],
                 F.count(F.lit(1)).alias("Customer_Count")))


def average_rank(col: str) -> Column:
    """Ascending rank where ties share the mean of their ranks.

    The window is unpartitioned, so use it on grouped rows only (for example
    the k cluster means).
    """
    return (F.rank().over(Window.orderBy(F.col(col).asc())).cast("double")
            + (F.count(F.lit(1)).over(Window.partitionBy(col)) - 1) / 2.0)


def name_segments(profile: DataFrame, cluster_col: str = "_cluster") -> DataFrame:
    """Name four clusters from their (rounded) means, in turn.

    Small Accounts has the lowest mean revenue; of the rest, Champions has the
    highest sum of average ranks of revenue and usage; of the last two, At
    Risk has the lower usage, and the other is Growth Accounts. Usage falls
    back to Deal_Count when there is no usage column. Every tie goes to the
    lowest cluster id. The profile has one row per cluster, so these windows
    sort four rows.
    """
    count = profile.count()
    if count != NUM_CLUSTERS:
        raise ValueError(f"Segment naming needs exactly {NUM_CLUSTERS} clusters, found {count}")
    usage = "Avg_Usage_Hours" if "Avg_Usage_Hours" in profile.columns else "Deal_Count"
    c = F.col(cluster_col)
    step1 = profile.withColumn("_small", F.row_number().over(Window.orderBy(F.col("Total_Revenue").asc(), c.asc())) == 1)
    rest = step1.where(~F.col("_small"))
    scored = rest.withColumn("_score", average_rank("Total_Revenue") + average_rank(usage))
    step2 = scored.withColumn("_champ", F.row_number().over(Window.orderBy(F.col("_score").desc(), c.asc())) == 1)
    last_two = step2.where(~F.col("_champ"))
    step3 = last_two.withColumn("_risk", F.row_number().over(Window.orderBy(F.col(usage).asc(), c.asc())) == 1)
    named = (step1.where("_small").select(c, F.lit("Small Accounts").alias("Segment"))
             .unionByName(step2.where("_champ").select(c, F.lit("Champions").alias("Segment")))
             .unionByName(step3.select(c, F.when(F.col("_risk"), "At Risk").otherwise("Growth Accounts")
                                       .alias("Segment"))))
    return named


def attach_segments(clustered: DataFrame, names: DataFrame, cluster_col: str = "_cluster") -> DataFrame:
    """Customers with their segment name (the names table has k rows and is broadcast)."""
    return clustered.join(F.broadcast(names), cluster_col)


def _playbook(spark) -> DataFrame:
    rows = [(name, i + 1, desc, action) for i, (name, desc, action) in enumerate(SEGMENT_PLAYBOOK)]
    return spark.createDataFrame(rows, "Segment string, position bigint, Description string, Action string")


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: rounded feature means (Total_Revenue is a mean), customer count, playbook."""
    profile = cluster_profile(segmented, "Segment")
    return (profile.join(F.broadcast(_playbook(segmented.sparkSession)), "Segment")
            .select("Segment", *FEATURES, "Customer_Count", "position", "Description", "Action"))


def segment_revenue(segmented: DataFrame) -> DataFrame:
    """Total revenue (a sum) and customer count per segment."""
    return segmented.groupBy("Segment").agg(F.sum("Total_Revenue").cast("decimal(28,2)").alias("Total_Revenue"),
                                            F.count(F.lit(1)).alias("Customer_Count"))


def customer_segments(segmented: DataFrame) -> DataFrame:
    """Every customer with segment and features, by revenue (distributed numbering)."""
    rows = segmented.select("Customer_Name", "Segment", "Total_Revenue", "Deal_Count", "Total_Seats",
                            "Avg_Usage_Hours")
    ranked = global_position(rows, F.col("Total_Revenue").desc_nulls_last(), F.col("Customer_Name").asc())
    return ranked.select("position", "Customer_Name", "Segment", "Total_Revenue", "Deal_Count", "Total_Seats",
                         "Avg_Usage_Hours")


def segment_points(segmented: DataFrame, segments: list[str], has_usage: bool = True) -> DataFrame:
    """Customers of the chosen segments with revenue, usage and seats (empty list keeps none)."""
    usage = F.col("Avg_Usage_Hours") if has_usage else F.col("Deal_Count").cast("double")
    return (segmented.where(F.col("Segment").isin(list(segments)) if segments else F.lit(False))
            .select("Customer_Name", "Segment", "Total_Revenue", usage.alias("usage"), "Total_Seats"))


def segment_churn_exposure(deals: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per segment: customers, flagged won deals, their revenue and its share of won revenue.

    Deals are first rolled up per customer (partial aggregation absorbs a hot
    customer), then joined one-to-one with the customer segments.
    """
    won = F.col("Deal_Stage") == "Closed Won"
    flagged = won & (F.col("Churn_Risk") == "High")
    per_customer = (deals.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name")
                    .agg(F.count_if(flagged).alias("_flagged"),
                         F.sum(F.when(flagged, F.col("Deal_Value_USD"))).alias("_at_risk"),
                         F.sum(F.when(won, F.col("Deal_Value_USD"))).alias("_won")))
    joined = segmented.select("Customer_Name", "Segment").join(per_customer, "Customer_Name", "left")
    grouped = joined.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_flagged"), F.lit(0)).cast("bigint").alias("flagged_deals"),
        F.coalesce(F.sum("_at_risk"), F.lit(0)).cast("decimal(28,2)").alias("revenue_at_risk"),
        F.sum("_won").alias("_won"))
    return grouped.select("Segment", "customers", "flagged_deals", "revenue_at_risk",
                          F.try_divide(F.col("revenue_at_risk").cast("double"),
                                       F.when(F.col("_won") != 0, F.col("_won").cast("double"))).alias("share_at_risk"))
