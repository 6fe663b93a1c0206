"""Linking articles: near-duplicate pairs and clusters, and story threads.

Keys are ``(publication_name, article_id)`` compared in code point order. Components are
labelled by their smallest article key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import collapse_whitespace
from feedyard.operators.components import connected_components
from feedyard.operators.similarity import near_duplicate_links, near_duplicate_pairs

KEY = ("publication_name", "article_id")
THRESHOLD = Fraction(9, 10)


def near_duplicate_pair_report(bronze: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Every pair of bronze rows whose bodies reach the shingle Jaccard threshold."""
    pairs = near_duplicate_pairs(bronze, KEY, "content", threshold)
    return pairs.select(
        F.col("_a")["publication_name"].alias("publication_a"),
        F.col("_a")["article_id"].alias("article_a"),
        F.col("_b")["publication_name"].alias("publication_b"),
        F.col("_b")["article_id"].alias("article_b"),
        "jaccard",
    )


def _labelled(edges: DataFrame, label: str, size: str, prefix: str) -> DataFrame:
    """Articles of components with at least two articles, with the component's smallest
    article key and its article count. Article nodes are ``struct(0, key)`` so they sort
    before any helper node."""
    comp = connected_components(edges)
    articles = comp.filter(F.col("node")["kind"] == 0)
    sizes = articles.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias(size))
    return (
        articles.join(sizes, "component")
        .filter(F.col(size) >= 2)
        .select(
            F.col("node")["key"]["publication_name"].alias("publication_name"),
            F.col("node")["key"]["article_id"].alias("article_id"),
            F.col("component")["key"]["publication_name"].alias(f"{prefix}_publication"),
            F.col("component")["key"]["article_id"].alias(f"{prefix}_article"),
            size,
        )
    )


def _article_node(key_col) -> F.Column:
    return F.struct(F.lit(0).alias("kind"), key_col.alias("key"), F.lit("").alias("group"))


def near_duplicate_cluster_report(bronze: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Bronze rows in near-duplicate clusters (transitive links at the threshold)."""
    links = near_duplicate_links(bronze, KEY, "content", threshold)
    edges = links.select(_article_node(F.col("src")).alias("src"), _article_node(F.col("dst")).alias("dst"))
    return _labelled(edges, "cluster", "cluster_size", "cluster")


def story_thread_report(bronze: DataFrame) -> DataFrame:
    """Bronze rows joined into threads by equal bodies or equal normalised headlines.

    Rows sharing a body (or a headline) are linked through one helper node per distinct
    value -- a star rather than all pairs -- so a body repeated a million times adds a
    million edges, not half a trillion.
    """
    key = F.struct(*[F.col(c) for c in KEY])
    article = _article_node(key)
    headline = collapse_whitespace(F.lower("headline"))

    def helper(kind: int, value) -> F.Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.struct(F.lit("").alias("publication_name"), F.lit("").alias("article_id")).alias("key"),
            F.sha2(value, 256).alias("group"),
        )

    by_body = bronze.filter(F.col("content").isNotNull()).select(article.alias("src"), helper(1, F.col("content")).alias("dst"))
    by_headline = bronze.filter(F.coalesce(F.col("headline"), F.lit("")) != "").select(
        article.alias("src"), helper(2, headline).alias("dst")
    )
    return _labelled(by_body.unionByName(by_headline), "thread", "thread_size", "thread")
