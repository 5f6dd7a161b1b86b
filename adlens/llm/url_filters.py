"""URL filters: stated rules first, association rules mined from labelled URLs for the rest.

A URL's host labels and path segments are its tokens. Spark's FP-growth finds the combinations of
tokens that often come with a label; those that imply it with high confidence become filters. A mined
filter is listed under its rarest token, so a URL only meets the filters that one of its own tokens
leads to.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import small_side
from adlens.session import work_folder, write_and_reload

#: Host, path and verdict of the rules that hold for a host with all its subdomains.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; ``''`` if there is none."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: ``host:`` with each label of the host but the top-level domain, which tells
    nothing about a site, and ``path:`` with each segment."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x, i: i < F.size(F.split(host, r"\.")) - 1), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(labels, segments))


def apply_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, ruled``: the longest rule that fits each place. Every parent domain of a
    host is looked up, so the work does not grow with the number of rules."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("parent"), F.col("path").alias("prefix"), F.col("verdict").alias("ruled"))
    fits = places.withColumn("parent", F.explode(parents)).join(small_side(rules), "parent").where(F.col("path").startswith(F.col("prefix")))
    rule = F.concat("parent", "prefix")
    best = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "ruled")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.ruled")


def token_groups(labelled: DataFrame, support: float) -> DataFrame:
    """``token, group``: tokens that stand in the same URLs of ``labelled`` (``host, path, tokens``), joined by
    ``|``. Each would get the same filters as the others, so they are mined as one. Tokens in a smaller share
    of the URLs than ``support`` are left out, as no filter can hold them; so few are left for any input."""
    each = labelled.select(F.xxhash64("host", "path").alias("place"), F.explode("tokens").alias("token"))
    places = each.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("place").alias("places"))
    often = places.where(F.col("n") >= support * labelled.count())
    same = often.groupBy("n", "places").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return same.select(F.explode("tokens").alias("token"), F.array_join("tokens", "|").alias("group"))


def mine_filters(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``filter, tokens, verdict, confidence, support`` from ``labelled`` (``tokens``, ``verdict``).

    Of filters with one verdict, those that add tokens to another without gaining confidence are
    dropped: they cannot change a verdict.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    mined = mined.where(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda x: x.startswith("verdict:")))
    mined = mined.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support")
    # At most one filter in 1 / support can hold each combination, so these few rows suit a join on one token.
    less = mined.select(F.explode("tokens").alias("token"), "tokens", "verdict", "confidence")
    more = mined.select(F.explode("tokens").alias("token"), F.col("tokens").alias("longer"), "verdict", F.col("confidence").alias("reached"))
    idle = less.join(more, ["token", "verdict"]).where((F.size("tokens") < F.size("longer")) & (F.size(F.array_except("tokens", "longer")) == 0) & (F.col("confidence") >= F.col("reached")))
    kept = mined.join(idle.select(F.col("longer").alias("tokens"), "verdict").distinct(), ["tokens", "verdict"], "left_anti")
    return kept.withColumn("filter", F.array_join("tokens", " "))


def apply_filters(places: DataFrame, filters: DataFrame) -> DataFrame:
    """``host, path, filter, mined, confidence``: the most confident mined filter for each place."""
    common = filters.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    listed = filters.select("*", F.explode("tokens").alias("token")).join(common, "token")
    index = listed.groupBy("filter", "verdict", "tokens", "confidence", "support").agg(F.min(F.struct("n", "token")).alias("key")).select("*", F.col("key.token").alias("token")).drop("key")
    index = index.withColumnRenamed("tokens", "needed")
    met = places.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(small_side(index), "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", "verdict", "filter")).alias("best")
    return met.groupBy("host", "path").agg(best).select("host", "path", "best.filter", F.col("best.verdict").alias("mined"), "best.confidence")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, support: float = 0.01, confidence: float = 0.9, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that fits (or NULL) and the
    ``verdict``: the rule's, else that of the mined ``filter``, else ``default``.

    The URLs that rules decide are the labelled ones that filters are mined from. Each distinct place
    (host and path) is judged once. NULL URLs and those without ``://`` have an empty host and path and
    get ``default``. Of filters that fit with equal confidence, the one with more support decides, then ``block``
    before ``allow``. In ``filter``, any one of tokens joined by ``|`` will do. Repeated rows are returned each,
    NULL ids stay, other columns are not read.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    places = urls.where("host != ''").select("host", "path").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    stated = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    ruled = places.join(apply_rules(places.drop("tokens"), stated), ["host", "path"], "left")
    folder = work_folder(spark, "url-filters")
    ruled = write_and_reload(ruled, f"{folder}/places")
    groups = small_side(token_groups(ruled.where("ruled is not null"), support))
    grouped = ruled.select("host", "path", "ruled", F.explode_outer("tokens").alias("token")).join(groups, "token", "left")
    grouped = grouped.groupBy("host", "path", "ruled").agg(F.collect_set("group").alias("tokens"))
    grouped = write_and_reload(grouped, f"{folder}/grouped")
    labelled, others = grouped.where("ruled is not null").select("tokens", F.col("ruled").alias("verdict")), grouped.where("ruled is null")
    filters = mine_filters(labelled, support, confidence)
    judged = ruled.select("host", "path", "rule", "ruled").join(apply_filters(others, filters), ["host", "path"], "left")
    judged = judged.select("host", "path", "rule", F.coalesce("ruled", "mined").alias("verdict"), "filter", "confidence")
    # Dealt out by another key, so that the join shuffles both sides and can split a hot place.
    judged = judged.repartition(F.xxhash64("path", "host"))
    found = urls.join(judged, ["host", "path"], "left")
    return found.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"), "filter", "confidence")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
