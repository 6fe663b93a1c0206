"""Reports over validated records and the layers.

Inputs are the frames a :class:`~feedyard.plans.ingest.FeedRun` hands out (``validated``
records with lineage and errors, ``bronze``) or silver. All of these are aggregates that
Spark combines map-side before the shuffle, so a hot vendor, publication or country costs
one partial row per task rather than a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.dates import parse_feed_timestamp
from feedyard.functions.text import code_point_length, is_blank, letter_terms
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.operators.ledger import hours_between
from feedyard.operators.ranking import rank_within_groups
from feedyard.operators.validate import is_later_copy, with_first_copy
from feedyard.runtime import bounded_broadcast

DUPLICATE_REASON = "Duplicate article_id"
ARTICLE_KEY = ("publication_name", "article_id")


def _lag_hours() -> Column:
    return hours_between(parse_feed_timestamp("published_date"), F.col("modified_at"))


def late_deliveries(valid: DataFrame, min_lag: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Valid articles whose file landed more than ``min_lag`` after publication."""
    published_at = parse_feed_timestamp("published_date")
    lag_micros = F.timestamp_diff("MICROSECOND", published_at, F.col("modified_at"))
    limit = int(min_lag.total_seconds() * 1_000_000)
    return valid.filter(lag_micros > F.lit(limit)).select(
        "publication_name",
        "article_id",
        "path",
        published_at.alias("published_at"),
        "modified_at",
        _lag_hours().alias("lag_hours"),
    )


def delivery_lag_by_vendor(valid: DataFrame) -> DataFrame:
    """Per vendor folder: valid records and how long after publication they landed."""
    lag = _lag_hours()
    return valid.groupBy("vendor").agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_records"),
        F.avg(lag).alias("avg_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        F.count_if(lag < 0).cast("bigint").alias("early_records"),
    )


def content_length_by_publication(silver: DataFrame) -> DataFrame:
    n = code_point_length("content")
    return silver.groupBy("publication_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.min(n).alias("min_chars"),
        F.avg(n).alias("avg_chars"),
        F.max(n).alias("max_chars"),
    )


def field_fill_rates(records: DataFrame, fields: tuple[str, ...] = ARTICLE_FIELDS) -> DataFrame:
    """Per vendor and field: records, filled (non-null, non-empty) and the fill rate.

    Aggregated to one row per vendor first, then unpivoted, so the shuffle carries one
    partial row per vendor and task.
    """
    per_vendor = records.groupBy("vendor").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        *[F.count_if(~is_blank(f)).cast("bigint").alias(f"_filled_{f}") for f in fields],
    )
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_filled_{f}").alias("filled")) for f in fields])
    return per_vendor.select("vendor", "records", F.inline(cells)).select(
        "vendor", "field", "records", "filled", (F.col("filled") / F.col("records")).alias("fill_rate")
    )


def unknown_vendor_files(feeds: DataFrame, vendor_registry: DataFrame) -> DataFrame:
    registered = bounded_broadcast(vendor_registry.select("vendor").distinct())
    return (
        feeds.join(registered, "vendor", "left_anti")
        .groupBy("vendor")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("length").cast("bigint").alias("bytes"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"),
        )
    )


def vendor_quality_scorecard(
    feeds: DataFrame, vendor_registry: DataFrame, file_status: DataFrame, validated: DataFrame
) -> DataFrame:
    """Per vendor folder: registration, files, broken files, records and rejected share."""
    registered = bounded_broadcast(vendor_registry.select("vendor").distinct().withColumn("registered", F.lit(True)))
    files = feeds.groupBy("vendor").agg(F.count(F.lit(1)).cast("bigint").alias("files"))
    status = file_status.groupBy("vendor").agg(
        F.count_if(~F.col("readable")).cast("bigint").alias("malformed_files"),
        F.sum("records_found").cast("bigint").alias("records"),
    )
    checks = validated.groupBy("vendor").agg(
        F.count_if(F.size("errors") == 0).cast("bigint").alias("valid_records"),
        F.count_if(F.size("errors") > 0).cast("bigint").alias("invalid_records"),
    )
    out = files.join(registered, "vendor", "left").join(status, "vendor", "left").join(checks, "vendor", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "vendor",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "files",
        F.coalesce("malformed_files", zero).alias("malformed_files"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("valid_records", zero).alias("valid_records"),
        F.coalesce("invalid_records", zero).alias("invalid_records"),
        F.when(F.coalesce("records", zero) > 0, F.col("invalid_records") / F.col("records")).alias("invalid_rate"),
    )


def rejects_by_reason(validated: DataFrame, unknown_rejects: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Occurrences of each rejection reason per vendor folder."""
    messages = validated.select("vendor", F.explode("errors").alias("message")).select(
        "vendor",
        F.when(F.col("message").startswith(DUPLICATE_REASON + " "), F.lit(DUPLICATE_REASON))
        .otherwise(F.col("message"))
        .alias("reason"),
    )
    unknown = unknown_rejects.select("vendor", F.lit("Unknown vendor").alias("reason"))
    broken = quarantine.select("vendor", F.lit("Malformed XML").alias("reason"))
    return (
        messages.unionByName(unknown)
        .unionByName(broken)
        .groupBy("vendor", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rejects"))
    )


def reject_trend_by_rule(validated: DataFrame) -> DataFrame:
    """Rejected records per rule and landing week, with a row for each rule in every week that has records.

    All duplicate messages are one rule. Records are counted once, into a row per week; the
    rest works on those few rows.
    """
    week = F.trunc(F.to_date("modified_at"), "week").alias("week")
    rule = lambda e: F.when(e.startswith(DUPLICATE_REASON + " "), F.lit(DUPLICATE_REASON)).otherwise(e)
    # the empty rule stands for the record itself
    marks = validated.select(week, F.explode(F.concat(F.array(F.lit("")), F.transform("errors", rule))).alias("rule"))
    counts = marks.groupBy("week", "rule").agg(F.count("*").alias("rejected"))
    weeks = counts.groupBy("week").agg(F.map_from_entries(F.collect_list(F.struct("rule", "rejected"))).alias("by_rule"))
    rules = counts.agg(F.collect_set("rule").alias("rules"))  # one row
    grid = weeks.crossJoin(rules).select("week", "by_rule", F.explode("rules").alias("rule")).filter("rule != ''")
    grid = grid.select("rule", "week", F.coalesce(F.try_element_at("by_rule", "rule"), F.lit(0)).alias("rejected"), F.col("by_rule")[""].alias("records"))
    return grid.withColumn("reject_rate", F.col("rejected") / F.col("records"))


def vendor_mapping_drift(records: DataFrame, vendor_fields: DataFrame) -> DataFrame:
    """Fields whose fill rate in a month is under half of that in all the vendor's earlier months.

    ``vendor_fields`` names the fields (``target``) that each ``vendor``'s mapping fills.
    """
    month = F.trunc(F.to_date("modified_at"), "month").alias("month")
    filled = [F.count_if(~is_blank(f)).alias(f) for f in ARTICLE_FIELDS]
    monthly = records.groupBy("vendor", month).agg(F.count("*").alias("records"), *filled)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in ARTICLE_FIELDS])
    rates = monthly.select("vendor", "month", "records", F.inline(cells))
    earlier = Window.partitionBy("vendor", "field").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumns({f"_{c}": F.sum(c).over(earlier) for c in ("records", "filled")})
    dropped = rates.filter(F.col("filled") * F.col("_records") * 2 < F.col("_filled") * F.col("records"))
    mapped = vendor_fields.select("vendor", F.col("target").alias("field"))
    return dropped.join(mapped, ["vendor", "field"], "left_semi").select(
        "vendor", "month", "field", "records",
        (F.col("filled") / F.col("records")).alias("fill_rate"), (F.col("_filled") / F.col("_records")).alias("previous_rate"),
    )


def duplicate_groups(validated: DataFrame) -> DataFrame:
    """Every repeated (publication, article id) key with its copies and its first copy."""
    keyed = validated.filter(~is_blank("publication_name") & ~is_blank("article_id"))
    first = F.min(F.struct("path", "record_pos", (F.size("errors") == 0).alias("valid")))
    return (
        keyed.groupBy("publication_name", "article_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("path").cast("bigint").alias("files"),
            first.alias("_first"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "publication_name",
            "article_id",
            "copies",
            "files",
            F.col("_first")["path"].alias("first_path"),
            F.col("_first")["valid"].alias("first_valid"),
        )
    )


def lost_corrections(validated: DataFrame) -> DataFrame:
    """Rejected copies that differ from their key's first copy, with the names of the ``changed`` fields.

    Long values are compared by their SHA-256, so no article text is moved.
    """
    fields = [f for f in ARTICLE_FIELDS if f not in ARTICLE_KEY]
    values = F.struct(*[(F.sha2(f, 256) if f == "content" else F.col(f)).alias(f) for f in fields]).alias("fields")
    alone = (F.size("errors") == 1).alias("otherwise_valid")
    copies = with_first_copy(validated.select("path", "record_pos", *ARTICLE_KEY, values, alone), carry=["fields"])
    differing = [F.when(~F.col("fields")[f].eqNullSafe(F.col("first_copy")["fields"][f]), F.lit(f)) for f in fields]
    changed = copies.filter(is_later_copy()).withColumn("changed", F.array_compact(F.array(*differing)))
    return changed.filter(F.size("changed") > 0).select("path", "record_pos", *ARTICLE_KEY, "changed", "otherwise_valid")


def shared_ids_across_publications(records: DataFrame) -> DataFrame:
    keyed = records.filter(~is_blank("publication_name") & ~is_blank("article_id"))
    return (
        keyed.groupBy("article_id")
        .agg(
            F.sort_array(F.collect_set("publication_name")).alias("publications"),
            F.count(F.lit(1)).cast("bigint").alias("records"),
        )
        .filter(F.size("publications") >= 2)
    )


def exact_content_duplicates(bronze: DataFrame) -> DataFrame:
    """Groups of bronze rows with identical content, keyed by a digest of the text."""
    digest = F.sha2(F.col("content"), 256)
    return (
        bronze.filter(F.col("content").isNotNull())
        .groupBy(digest.alias("_digest"), code_point_length("content").alias("content_chars"))
        .agg(
            F.min(F.struct("publication_name", "article_id")).alias("_first"),
            F.count(F.lit(1)).cast("bigint").alias("articles"),
            F.count_distinct("publication_name").cast("bigint").alias("publications"),
        )
        .filter(F.col("articles") >= 2)
        .select(
            F.col("_first")["publication_name"].alias("first_publication"),
            F.col("_first")["article_id"].alias("first_article_id"),
            "articles",
            "publications",
            "content_chars",
        )
    )


def daily_publication_counts(silver: DataFrame) -> DataFrame:
    day = F.to_date(parse_feed_timestamp("published_date"))
    return silver.groupBy("publication_name", day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles")
    )


def country_publication_matrix(silver: DataFrame) -> DataFrame:
    """Counts by (country, publication), country, publication and overall (a cube)."""
    return silver.cube("country", "publication_name").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).cast("bigint").alias("articles")
    ).select("level", "country", "publication_name", "articles")


def section_counts(silver: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date(parse_feed_timestamp("published_date")), "month")
    return silver.groupBy("section", month.alias("month")).agg(F.count(F.lit(1)).cast("bigint").alias("articles"))


def top_authors(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most articles (ties by name); a top-k, not a full sort."""
    top = (
        silver.filter(~is_blank("author"))
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("articles"),
            F.count_distinct("publication_name").cast("bigint").alias("publications"),
        )
        .orderBy(F.col("articles").desc(), F.col("author").asc())
        .limit(k)
    )
    return rank_within_groups(top, [], [F.col("articles").desc(), F.col("author").asc()], "rank", partitions=1).select(
        "rank", "author", "articles", "publications"
    )


def alias_spellings(canonical: DataFrame) -> DataFrame:
    return (
        canonical.filter(F.col("publication_raw").isNotNull())
        .groupBy("publication_raw")
        .agg(F.max("publication_name").alias("publication_name"), F.count(F.lit(1)).cast("bigint").alias("records"))
        .withColumn("changed", F.col("publication_raw") != F.col("publication_name"))
    )


def approx_distinct_authors(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per country (relative error ``rsd``)."""
    author = F.when(~is_blank("author"), F.col("author"))
    return silver.groupBy("country").agg(F.approx_count_distinct(author, rsd).cast("double").alias("authors_estimate"))


def approx_content_length_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile body length per publication (rank error 1/accuracy)."""
    q = F.percentile_approx(code_point_length("content"), [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("publication_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"), q.alias("_q")
    ).select(
        "publication_name",
        "articles",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def top_headline_terms(silver: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` letter terms found in most headlines (each headline counts a term once).

    Counted exactly with a combined aggregate; only the top-k is sorted.
    """
    terms = silver.filter(~is_blank("headline")).select(F.explode(F.array_distinct(letter_terms("headline"))).alias("term"))
    return (
        terms.groupBy("term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("headlines"))
        .orderBy(F.col("headlines").desc(), F.col("term").asc())
        .limit(k)
    )


def stratified_sample(bronze: DataFrame, fraction: float = 0.01, seed: int = 0, strata: str = "publication_name") -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum, uniformly, reproducible by ``seed``.

    Each row gets a seeded hash of its key; a stratum keeps its rows with the smallest
    hashes. Only keys are ranked, by :func:`rank_within_groups`, which splits a large
    stratum; the chosen keys then pick their rows.
    """
    keys = bronze.select(*ARTICLE_KEY, F.xxhash64(F.lit(seed), *ARTICLE_KEY).alias("_h"))
    ranked = rank_within_groups(keys, [strata], ["_h", *ARTICLE_KEY], "_rank")
    sizes = ranked.groupBy(strata).agg(F.count(F.lit(1)).alias("_n"))
    chosen = ranked.join(sizes, strata).filter(F.col("_rank") <= F.ceil(F.col("_n") * F.lit(fraction)))
    return bronze.join(chosen.select(*ARTICLE_KEY), list(ARTICLE_KEY), "left_semi").select(*bronze.columns)


def publication_freshness(valid: DataFrame, within: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per publication and publication month: valid articles, the share that landed within
    ``within`` of publication, and the median landing lag in hours (rank error 1/10,000)."""
    lag = _lag_hours()
    month = F.trunc(F.to_date(parse_feed_timestamp("published_date")), "month")
    limit_hours = within.total_seconds() / 3600.0
    return valid.groupBy("publication_name", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        (F.count_if(lag <= F.lit(limit_hours)) / F.count(F.lit(1))).alias("fresh_share"),
        F.percentile_approx(lag, 0.5, 10_000).alias("median_lag_hours"),
    )


def cross_vendor_republication(valid: DataFrame) -> DataFrame:
    """Bodies that valid articles carry under two or more vendor folders (syndication).

    Grouped by a digest of the body; per group the first landing (time, vendor, key), the
    number of vendors and articles, and the hours between the first and last landing.
    """
    digest = F.sha2(F.col("content"), 256)
    first = F.min(F.struct("modified_at", "vendor", "publication_name", "article_id"))
    return (
        valid.filter(F.col("content").isNotNull())
        .groupBy(digest.alias("_digest"))
        .agg(
            first.alias("_first"),
            F.max("modified_at").alias("_last"),
            F.count_distinct("vendor").cast("bigint").alias("vendors"),
            F.count(F.lit(1)).cast("bigint").alias("articles"),
        )
        .filter(F.col("vendors") >= 2)
        .select(
            F.col("_first")["vendor"].alias("first_vendor"),
            F.col("_first")["publication_name"].alias("first_publication"),
            F.col("_first")["article_id"].alias("first_article_id"),
            F.col("_first")["modified_at"].alias("first_landed"),
            "vendors",
            "articles",
            hours_between(F.col("_first")["modified_at"], F.col("_last")).alias("spread_hours"),
        )
    )
