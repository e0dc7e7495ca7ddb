"""Holding the figures of stored agent reports against the deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.joins import broadcast_if_small
from dealscope.session import checkpoint_root

# What a metric's label asks for, by the first of these words in it.
MEASURES = [("revenue", "revenue"), ("seat", "seats"), ("customer", "customers"), ("account", "customers"), ("deal", "deals")]
# Powers of ten that K, M and B stand for.
UNITS = {"K": 3, "M": 6, "B": 9}
_NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?([KMBkmb]?)$"


def _parts(value: Column) -> tuple[Column, Column, Column, Column]:
    """(sign, whole digits, fraction digits, power of ten of the unit) of a shown number; the sign is null for other text."""
    text = F.regexp_replace(value, r"(?U)[$,\s]", "")
    sign, whole, fraction, unit = (F.regexp_extract(text, _NUMBER, n) for n in range(1, 5))
    power = F.lit(0)
    for letter, n in UNITS.items():
        power = F.when(F.upper(unit) == letter, n).otherwise(power)
    return F.when(text.rlike(_NUMBER), sign), whole, fraction, power


def claimed_number(value: Column) -> Column:
    """A shown number such as $1.2M as a plain double; null if the text is no number."""
    sign, whole, fraction, power = _parts(value)
    return F.concat(sign, whole, F.lit("."), fraction, F.lit("E"), power.cast("string")).try_cast("double")


def shows(value: Column, computed: Column) -> Column:
    """Whether ``computed`` (two decimals), rounded half to even to the last digit that ``value`` shows, is ``value``.

    Both are compared as whole cents, so nothing is lost to binary fractions.
    """
    sign, whole, fraction, power = _parts(value)
    digits, last = F.concat(whole, fraction), power - F.length(fraction)  # last: power of ten of the last digit
    beyond = F.greatest(-2 - last, F.lit(0))  # digits after the cents, which have to be zeros
    cents = F.concat(sign, digits.substr(F.lit(1), F.length(digits) - beyond), F.repeat(F.lit("0"), F.greatest(last + 2, F.lit(0))))
    rounded = computed.cast("decimal(38,2)")
    for n in range(-1, max(UNITS.values()) + 1):
        rounded = F.when(last == n, F.bround(computed, -n).cast("decimal(38,2)")).otherwise(rounded)
    same = (rounded * 100).cast("decimal(38,0)") == cents.try_cast("decimal(38,0)")
    zeros = digits.substr(F.length(digits) - beyond + 1, beyond).rlike("^0*$")
    return F.when(sign.isNotNull() & computed.isNotNull(), F.coalesce(same & zeros, F.lit(False)))


def audit_report_metrics(runs: DataFrame, deals: DataFrame) -> DataFrame:
    """Each metric of the reports in ``runs`` (turn_id, question, metrics) with the figure that the deals give.

    Only deals of the products and regions that the question names count, and
    those at high risk for a label about risk. Deals are summed once per product,
    region and customer; each distinct selection adds up its own part of that.
    A metric that asks for none of MEASURES, or shows no number, is not judged.
    """
    checkpoint_root(deals.sparkSession)
    high = F.col("Churn_Risk") == "High"
    sums = {"revenue": F.col("Deal_Value_USD"), "seats": F.col("Seats"), "deals": F.lit(1)}
    parts = deals.groupBy("Product", "Region", "Customer_Name").agg(
        *[F.sum(c).cast("decimal(28,2)").alias(n) for n, c in sums.items()], *[F.sum(F.when(high, c)).cast("decimal(28,2)").alias(f"risk_{n}") for n, c in sums.items()]).checkpoint()
    # One row: the combinations of product and region, which are few.
    cells = parts.agg(F.collect_set(F.struct("Product", "Region")).alias("cells"))
    metrics = runs.select("turn_id", "question", F.posexplode("metrics").alias("at", "metric"))
    text = F.lower("question")

    def named(column: str) -> Column:
        values = F.array_distinct(F.transform("cells", lambda c: c[column]))
        return F.coalesce(F.array_sort(F.filter(values, lambda v: F.contains(text, F.lower(v)))), F.array().cast("array<string>"))

    asked = metrics.crossJoin(F.broadcast(cells)).select("turn_id", "at", "metric", named("Product").alias("products"), named("Region").alias("regions"))

    def inside(chosen: str, value: Column) -> Column:
        return (F.size(chosen) == 0) | F.coalesce(F.array_contains(F.col(chosen), value), F.lit(False))

    selections = asked.select("products", "regions").distinct().crossJoin(F.broadcast(cells)) \
        .select("products", "regions", F.explode(F.filter("cells", lambda c: inside("products", c["Product"]) & inside("regions", c["Region"]))).alias("cell")) \
        .select("products", "regions", F.col("cell.Product").alias("p"), F.col("cell.Region").alias("r"))
    # Customers are counted once per selection, whatever they bought. Each customer's
    # sums are brought together first, so selections add no rows to the shuffle.
    figures = parts.repartition("Customer_Name").join(broadcast_if_small(selections), F.col("Product").eqNullSafe(F.col("p")) & F.col("Region").eqNullSafe(F.col("r"))) \
        .groupBy("products", "regions", "Customer_Name").agg(*[F.sum(x + n).alias(x + n) for x in ("", "risk_") for n in sums]) \
        .groupBy("products", "regions").agg(*[F.sum(x + n).alias(x + n) for x in ("", "risk_") for n in sums], F.count("Customer_Name").alias("customers"),
                                            F.count(F.when(F.col("risk_deals") > 0, F.col("Customer_Name"))).alias("risk_customers"))
    label, computed = F.lower("metric.label"), F.lit(None)
    for word, measure in reversed(MEASURES):
        figure = F.when(label.contains("risk"), F.col(f"risk_{measure}")).otherwise(F.col(measure))
        computed = F.when(label.contains(word), F.coalesce(figure, F.lit(0)).cast("decimal(28,2)")).otherwise(computed)
    found = asked.join(broadcast_if_small(figures), ["products", "regions"], "left") \
        .select("turn_id", (F.col("at") + 1).cast("bigint").alias("position"), "metric.label", "metric.value", computed.cast("decimal(28,2)").alias("computed"))
    return found.withColumns({"claimed": claimed_number(F.col("value")), "supported": shows(F.col("value"), F.col("computed"))})
