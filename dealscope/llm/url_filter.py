"""URL verdicts from a rule list, and from a tree of path templates where no rule applies.

The paths of a host form a tree of segments. Segments that vary from page to
page (numbers, rare names) become wildcards, and branches whose pages are judged
alike merge into one. Pages that a rule decides are the labelled ones. A
template is rejected if too few of its labelled pages are allowed, after
smoothing towards allowing, so a template needs evidence to be blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table, written

# (verdict, host and path prefix); the longest rule that fits a URL decides.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
MIN_SHARE = 0.01  # of its siblings' pages that a segment needs to keep its name
SIMILAR_Z = 2.0  # standard errors within which a branch is judged like its siblings
PRIOR_ALLOWED, PRIOR_BLOCKED = 9.0, 1.0
MIN_PURITY = 0.5
# Segments of a template; deeper ones are one wildcard together.
MAX_DEPTH = 6


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule for the host or a parent domain whose path starts the URL's; else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _purity(allowed, labelled) -> Column:
    return (allowed + PRIOR_ALLOWED) / (labelled + PRIOR_ALLOWED + PRIOR_BLOCKED)


def _generalise(shapes: DataFrame, depth: int) -> DataFrame:
    """Replace segment ``depth`` of each template by * where it is rare or judged like its siblings."""
    parent = F.slice("template", 1, depth)
    segment = F.coalesce(F.get("template", F.lit(depth)), F.lit(""))
    keyed = shapes.withColumn("parent", parent).withColumn("segment", segment)
    branches = keyed.groupBy("host", "parent", "segment") \
        .agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "allowed")))
    family = branches.groupBy("host", "parent").agg(*(F.sum(c).alias("all_" + c) for c in ("pages", "labelled", "allowed")))
    prior = PRIOR_ALLOWED + PRIOR_BLOCKED
    rest, others = F.col("all_labelled") - F.col("labelled"), F.col("all_allowed") - F.col("allowed")
    mean = (F.col("all_allowed") + 2 * PRIOR_ALLOWED) / (F.col("all_labelled") + 2 * prior)
    error = F.sqrt(mean * (1 - mean) * (1 / (F.col("labelled") + prior) + 1 / (rest + prior)))
    alike = F.abs(_purity(F.col("allowed"), F.col("labelled")) - _purity(others, rest)) <= SIMILAR_Z * error
    merged = branches.join(family, ["host", "parent"]) \
        .where((F.col("segment") != "") & ((F.col("pages") < MIN_SHARE * F.col("all_pages")) | alike)) \
        .select("host", "parent", "segment", F.lit(True).alias("merged"))
    template = F.when(F.col("merged"), F.concat("parent", F.array(F.lit("*")), F.expr(f"slice(template, {depth + 2}, {MAX_DEPTH + 1})"))) \
        .otherwise(F.col("template"))
    return keyed.join(merged, ["host", "parent", "segment"], "left").withColumn("template", template).select(*shapes.columns)


def template_verdicts(urls: DataFrame) -> DataFrame:
    """(host, shape, template, purity) for the hosts and path shapes in ``urls``.

    ``urls`` has host, shape (an array of segments) and allowed (null where
    unlabelled). A few rows per host are left after the first aggregation, so
    the tree is built on those and not on pages.
    """
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("allowed").alias("labelled"),
                                               F.coalesce(F.sum(F.col("allowed").cast("int")), F.lit(0)).alias("allowed"))
    shapes = written(shapes.withColumn("template", F.col("shape")), "url_shapes")
    for depth in range(shapes.agg(F.max(F.size("shape"))).first()[0] or 0):
        shapes = written(_generalise(shapes, depth), "url_templates")
    total = Window.partitionBy("host", "template")
    return shapes.select("host", "shape", "template", _purity(F.sum("allowed").over(total), F.sum("labelled").over(total)).alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every row of ``pages`` (page_id, url).

    verdict is that of the longest fitting rule, otherwise of the URL's template.
    URLs without :// and null ones have an empty host and path, and so share one
    template that nothing speaks against.
    """
    url = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    url = url.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    # Segments with a digit are numbers, dates or ids.
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    shape = F.when(F.size(segments) > MAX_DEPTH, F.concat(F.slice(segments, 1, MAX_DEPTH), F.array(F.lit("**")))).otherwise(segments)
    url = url.withColumn("shape", shape)
    judged = template_verdicts(url.select("host", "shape", (F.col("found.verdict") == "allow").alias("allowed")))
    by_template = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return url.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_template).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL alone."""
    return judge_urls(read_table(spark, data_dir, "pages"))
