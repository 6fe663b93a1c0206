"""Entry points: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder with one Parquet file per input table (see
:mod:`feedyard.sources.tables`). Jobs that write layers put them in a new folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``), and return what they
wrote, read back. Run parameters are those of the deployment: landing root
``file:/landing/newsfeeds``, rule set ``active``, stage configuration ``default`` and
validation time ``2026-07-01 00:00:00``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import collapse_whitespace, strip_whitespace
from feedyard.operators import extract as ex
from feedyard.operators import ledger as led
from feedyard.operators import validate as val
from feedyard.operators.normalize import canonical_publication, title_case_author
from feedyard.operators.renames import renamed_elements
from feedyard.operators.sessions import gap_sessions
from feedyard.plans import incremental, layers, linking, repairs, reports
from feedyard.plans.archive import ArticleArchive, with_fallback_source, with_unknown_vendors
from feedyard.plans.backfill import StoredArticles, repeated_elements
from feedyard.plans.history import ArticleHistory
from feedyard.plans.ingest import DEFAULT_AS_OF, FeedRun, UnknownStageError, check_stages, write_ingest
from feedyard.plans.layers import Layout
from feedyard.plans.orchestrate import EventLedger, failure_causes, orchestrated_run
from feedyard.plans.reconciliation import ledger_reconciliation
from feedyard.plans.rollback import IngestOutcome
from feedyard.runtime import kept_table, qualified_path, use_jdk_case_mapping, work_dir
from feedyard.sources.formats import XML_FEEDS, FeedFormat
from feedyard.sources.jdbc import JdbcServingTable, ParquetServingTable, ServingTable
from feedyard.sources.landing import DEFAULT_LANDING_ROOT, feed_scan, path_lineage, read_landing_folder
from feedyard.sources.tables import SCHEMAS, FeedTables, read_table, table_path
from feedyard.streaming import feeds as feed_stream
from feedyard.streaming import ledger as ledger_stream
from feedyard.streaming.claims import ClaimHistory

AS_OF = DEFAULT_AS_OF
ROOT = DEFAULT_LANDING_ROOT
SNAPSHOT_CUTOFF = dt.datetime(2026, 1, 1)
FAULTY_PERIOD = (dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1))
KEYWORD_MAPPINGS = ("article_std", "article_basic")
KEYWORD_ELEMENT = "keywords/keyword"


def _tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    use_jdk_case_mapping(spark)
    return FeedTables.read(spark, tables_dir)


def _run(spark: SparkSession, tables_dir: str, **kw) -> FeedRun:
    return FeedRun(_tables(spark, tables_dir), root=ROOT, as_of=AS_OF, **kw)


def _layout(spark: SparkSession, name: str) -> Layout:
    return Layout(work_dir(spark, name))


def serving_table(spark: SparkSession, layout: Layout) -> ServingTable:
    """The serving table: over JDBC when the session names a database in
    ``feedyard.serving.url`` (with ``.driver``, ``.user``, ``.password``), else a Parquet
    table ``article_summary`` beside the layout's layers."""
    url = spark.conf.get("feedyard.serving.url", None)
    if url:
        props = {}
        for key in ("driver", "user", "password"):
            value = spark.conf.get(f"feedyard.serving.{key}", None)
            if value:
                props[key] = value
        return JdbcServingTable(spark, url, properties=props)
    return ParquetServingTable(spark, f"{layout.root}/serving/article_summary")


# -- landing area ----------------------------------------------------------------------
def feed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files a run reads from the landing area, with vendor and file name."""
    return feed_scan(read_table(spark, tables_dir, "feed_files"), ROOT)


def path_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor folder and file name of every landed path."""
    return path_lineage(read_table(spark, tables_dir, "feed_files"))


def vendor_mapping_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files of registered vendors with their mapping and record tag."""
    t = _tables(spark, tables_dir)
    return ex.vendor_mapping_join(feed_scan(t.feed_files, ROOT), t.vendor_registry, t.vendor_mappings)


def unknown_vendor_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reject per feed file of an unregistered vendor folder."""
    t = _tables(spark, tables_dir)
    return ex.unknown_vendor_rejects(feed_scan(t.feed_files, ROOT), t.vendor_registry)


def unknown_vendor_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and landing span per unregistered vendor folder."""
    t = _tables(spark, tables_dir)
    return reports.unknown_vendor_files(feed_scan(t.feed_files, ROOT), t.vendor_registry)


# -- extraction ------------------------------------------------------------------------
def record_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each readable feed file, in document order."""
    return _run(spark, tables_dir, materialize=False).exploded.select("path", "record_pos")


def mapped_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mapped field of each record, the first matching element winning."""
    run = _run(spark, tables_dir, materialize=False)
    return ex.mapped_projection(run.exploded).select("path", "record_pos", "target", "value")


def leaf_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of mapped elements without child elements."""
    run = _run(spark, tables_dir, materialize=False)
    cells = ex.mapped_projection(run.exploded)
    return cells.filter(F.col("found") & ~F.col("nested")).select("path", "record_pos", "target", "value")


def nested_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened text of mapped elements with child elements."""
    run = _run(spark, tables_dir, materialize=False)
    cells = ex.mapped_projection(run.exploded)
    return cells.filter(F.col("found") & F.col("nested")).select("path", "record_pos", "target", "value")


def extract_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records as one wide all-string table with lineage."""
    return _run(spark, tables_dir, materialize=False).extracted.drop("modified_at")


def failed_file_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files of registered vendors that are empty or not well-formed XML."""
    return _run(spark, tables_dir, materialize=False).quarantine


# -- text ------------------------------------------------------------------------------
def strip_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document text with whitespace stripped from both ends."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", strip_whitespace("text").alias("stripped"))


def collapse_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document text with every whitespace run replaced by one space."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", collapse_whitespace("text").alias("collapsed"))


def title_case_author_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted authors title-cased like Python's ``str.title``."""
    run = _run(spark, tables_dir, materialize=False)
    return title_case_author(run.extracted).select("path", "record_pos", "author", "author_title")


def canonical_publication_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted publication names mapped through the alias table."""
    run = _run(spark, tables_dir, materialize=False)
    return canonical_publication(run.extracted, run.tables.publication_aliases).select(
        "path", "record_pos", "publication_raw", "publication_name"
    )


def alias_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw publication spellings and the canonical names they fold into."""
    run = _run(spark, tables_dir, materialize=False)
    return reports.alias_spellings(canonical_publication(run.extracted, run.tables.publication_aliases))


def normalize_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted records after title case, canonical publication and stripping."""
    return _run(spark, tables_dir, materialize=False).normalized.drop("modified_at")


# -- validation ------------------------------------------------------------------------
def required_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-field messages of every record under the active rule set."""
    run = _run(spark, tables_dir, materialize=False)
    return val.required_fields(run.normalized, run.rules).select("path", "record_pos", "errors")


def date_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each non-empty publication date has the required layout."""
    run = _run(spark, tables_dir, materialize=False)
    return val.date_format(run.normalized).select("path", "record_pos", "published_date", "valid")


def future_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid publication dates and whether they lie after the as-of time."""
    run = _run(spark, tables_dir, materialize=False)
    return val.future_date(run.normalized, AS_OF).select("path", "record_pos", "published_at", "is_future")


def duplicate_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every keyed record within its (publication, article id) group."""
    run = _run(spark, tables_dir)
    return val.duplicate_articles(run.normalized).select(
        "path", "record_pos", "publication_name", "article_id", "occurrence", "message"
    )


def collect_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All validation messages of every record, in rule order."""
    return _run(spark, tables_dir).validated.select("path", "file", "record_pos", "errors")


def strict_rules_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All validation messages under the strict rule set (author also required)."""
    run = _run(spark, tables_dir, rule_set="strict")
    return run.validated.select("path", "record_pos", "errors")


def duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys with copies, files and whether the claiming copy was valid."""
    return reports.duplicate_groups(_run(spark, tables_dir).validated)


def shared_ids_across_publications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article ids used by several publications (legitimate, not duplicates)."""
    return reports.shared_ids_across_publications(_run(spark, tables_dir, materialize=False).normalized)


def field_fill_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field is filled, per vendor folder."""
    return reports.field_fill_rates(_run(spark, tables_dir, materialize=False).normalized)


# -- the ingest job and its reports ---------------------------------------------------------
def ingest_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ingest: write bronze (Parquet) and the reject report (JSON Lines); return bronze."""
    layout = _layout(spark, "ingest")
    write_ingest(_run(spark, tables_dir), layout.bronze, layout.rejects)
    return layers.read_bronze(spark, layout)


def ingest_folder(spark: SparkSession, config_dir: str, landing_root: str, layout: Layout, as_of: dt.datetime | str, feed_format: FeedFormat = XML_FEEDS) -> DataFrame:
    """Ingest the feed files below a real landing folder and account for every feed file found there.

    ``config_dir`` holds the configuration tables, ``layout`` says where bronze and the reject
    report go. Returns a row per feed file: its error, if it was rejected whole, and record counts.
    """
    use_jdk_case_mapping(spark)
    tables = FeedTables.read(spark, config_dir, feed_files=read_landing_folder(spark, landing_root, feed_format.suffix))
    run = FeedRun(tables, root=qualified_path(spark, landing_root), as_of=as_of, feed_format=feed_format)
    write_ingest(run, layout.bronze, layout.rejects)
    return run.file_outcomes


def custom_stage_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with a stage that names articles without a publication after their vendor folder; return bronze."""
    stages = ("pre_generic", "vendor_preprocessor", "parser", "fill_publication", "post_generic", "validator")
    run = _run(spark, tables_dir, stages=stages, user_stages={"fill_publication": repairs.fill_publication})
    layout = _layout(spark, "custom-stage")
    write_ingest(run, layout.bronze, layout.rejects)
    return layers.read_bronze(spark, layout)


def vendor_hook_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with a repair of one vendor's publication dates before extraction; return bronze."""
    run = _run(spark, tables_dir, vendor_hooks={"Meridian": repairs.space_between_date_and_time})
    layout = _layout(spark, "vendor-hook")
    write_ingest(run, layout.bronze, layout.rejects)
    return layers.read_bronze(spark, layout)


def lost_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent articles that are rejected as duplicates although they change the first copy."""
    return reports.lost_corrections(_run(spark, tables_dir).validated)


def _archive_of(spark: SparkSession, tables: FeedTables, name: str) -> ArticleArchive:
    """An archive with one finished run over all landed files."""
    archive = ArticleArchive(spark, work_dir(spark, name))
    archive.add(FeedRun(tables, root=ROOT, as_of=AS_OF), step=0)
    return archive


def mapping_fix_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the mapping of one vendor that renamed its headlines, and read only its files again.

    Returns all articles; ``recovered`` ones were missing before.
    """
    use_jdk_case_mapping(spark)
    tables = FeedTables.read(spark, tables_dir, feed_files=read_table(spark, tables_dir, "feed_arrivals").drop("arrival_seq"))
    archive = _archive_of(spark, tables, "replay")
    before = kept_table(archive.articles().select(*val.DUPLICATE_KEY, F.lit(False).alias("recovered")), "articles-before")
    corrected = with_fallback_source(tables.of_vendor("Northgate", ROOT), "Northgate", "headline", "title")
    archive.add(FeedRun(corrected, root=ROOT, as_of=AS_OF), step=1)
    after = archive.articles().join(before, list(val.DUPLICATE_KEY), "left")
    return after.select(*ex.ARTICLE_FIELDS, F.coalesce("recovered", F.lit(True)).alias("recovered"))


def unknown_vendor_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register all unknown vendor folders and ingest their files beside the finished run.

    Returns all articles; ``backfilled`` ones come from the new vendors.
    """
    tables = _tables(spark, tables_dir)
    archive = _archive_of(spark, tables, "backfill")
    archive.add(FeedRun(with_unknown_vendors(tables, ROOT, "article_std"), root=ROOT, as_of=AS_OF), step=1, load=1)
    return archive.articles().select(*ex.ARTICLE_FIELDS, (F.col("load") > 0).alias("backfilled"))


def landing_period_rollback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all that landed in a faulty period out of every layer of a finished run.

    Returns the articles that are left; ``restored`` ones had lost their key to a withdrawn record.
    """
    layout = _layout(spark, "rollback")
    serving = serving_table(spark, layout)
    finished = IngestOutcome.of(_run(spark, tables_dir))
    finished.write_layers(spark, layout, serving)
    start, end = (F.lit(time).cast("timestamp_ntz") for time in FAULTY_PERIOD)
    corrected = finished.without((F.col("modified_at") >= start) & (F.col("modified_at") < end))
    corrected.write_layers(spark, layout, serving)
    return corrected.articles.select(*ex.ARTICLE_FIELDS, "restored")


def article_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every article that resends brought, with the time in which it was current."""
    history = ArticleHistory(spark, work_dir(spark, "history"))
    history.add(_run(spark, tables_dir), delivery=0)
    return kept_table(history.versions(), "article-versions")


def keywords_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the keywords that no mapping has read so far to the articles of a finished run."""
    tables = _tables(spark, tables_dir)
    articles = StoredArticles(spark, work_dir(spark, "articles"))
    articles.store(FeedRun(tables, root=ROOT, as_of=AS_OF), step=0)
    articles.backfill_keywords(repeated_elements(tables, KEYWORD_MAPPINGS, KEYWORD_ELEMENT, ROOT), step=1)
    return articles.with_keywords()


def renamed_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped elements that carry a field since a vendor renamed the mapped one."""
    arrivals = read_table(spark, tables_dir, "feed_arrivals").drop("arrival_seq")
    tables = FeedTables.read(spark, tables_dir, feed_files=arrivals)
    return renamed_elements(arrivals, tables.vendor_registry, tables.vendor_mappings, ROOT)


def reject_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ingest and return the reject report as written."""
    layout = _layout(spark, "ingest")
    write_ingest(_run(spark, tables_dir), layout.bronze, layout.rejects)
    return layers.read_rejects(spark, layout)


def file_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered feed file: processed flag and record counts."""
    return _run(spark, tables_dir).file_metrics


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid totals of one ingest run."""
    return _run(spark, tables_dir).run_summary


def vendor_quality_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, broken files, records and rejected share per vendor folder."""
    run = _run(spark, tables_dir)
    return reports.vendor_quality_scorecard(run.feeds, run.tables.vendor_registry, run.file_status, run.validated)


def rejects_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection reasons per vendor folder."""
    run = _run(spark, tables_dir)
    return reports.rejects_by_reason(run.validated, run.unknown_vendor_rejects.join(run.feeds.select("path", "vendor"), "path"), run.quarantine)


def late_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid articles whose file landed more than a week after publication."""
    return reports.late_deliveries(_run(spark, tables_dir).valid)


def delivery_lag_by_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: how long after publication valid articles land."""
    return reports.delivery_lag_by_vendor(_run(spark, tables_dir).valid)


def publication_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication and month: how many valid articles land within an hour of publication."""
    return reports.publication_freshness(_run(spark, tables_dir).valid)


def cross_vendor_republication_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies of valid articles that land under two or more vendor folders."""
    return reports.cross_vendor_republication(_run(spark, tables_dir).valid)


def exact_content_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze articles with identical bodies under different keys."""
    return reports.exact_content_duplicates(_run(spark, tables_dir).bronze)


def near_duplicate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of bronze articles whose bodies are at least 90 % alike (5-word shingles)."""
    return linking.near_duplicate_pair_report(_run(spark, tables_dir).bronze)


def near_duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze articles grouped into clusters of near-identical bodies."""
    return linking.near_duplicate_cluster_report(_run(spark, tables_dir).bronze)


def story_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze articles joined into threads by equal bodies or headlines."""
    return linking.story_thread_report(_run(spark, tables_dir, keep_validated=True).bronze)


def stratified_article_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of bronze rows from every publication."""
    return reports.stratified_sample(_run(spark, tables_dir).bronze, 0.01, seed=20260701)


def _configurations(stage_configs: DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Name and ordered stages of each configuration."""
    steps = F.sort_array(F.collect_set(F.struct("position", "stage_name")))
    for name, found in stage_configs.groupBy("config_name").agg(steps).orderBy("config_name").toLocalIterator():
        yield name, [s.stage_name for s in found]


def configured_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest under each configured stage list; unknown stages fail before any read."""
    t = _tables(spark, tables_dir)
    out = []
    for name, stages in _configurations(t.stage_configs):
        try:
            check_stages(stages)
        except UnknownStageError as err:
            out.append((name, str(err), None))
            continue
        layout = _layout(spark, f"configured-{name}")
        totals = write_ingest(FeedRun(t, root=ROOT, as_of=AS_OF, stages=stages), layout.bronze, layout.rejects)
        out.append((name, "ok", int(totals["valid_total"])))
    return spark.createDataFrame(out, "config_name string, outcome string, bronze_rows bigint")


def run_failure_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A recorded run under each stage list: how it ended, and the error that stopped it."""
    t, out = _tables(spark, tables_dir), []
    for run_id, (name, stages) in enumerate(_configurations(t.stage_configs), 1):
        layout = _layout(spark, f"causes-{run_id}")
        run = lambda stages=stages: FeedRun(t, root=ROOT, as_of=AS_OF, stages=stages)
        ended = orchestrated_run(spark, run, layout, serving_table(spark, layout), run_id).first()
        why = failure_causes(EventLedger(spark, layout.ledger_events).events()).first() or (None, None, None)
        out.append((name, ended.status, why[1], ended.error_message, why[2]))
    return spark.createDataFrame(out, "config_name string, status string, failed_step string, error_message string, cause string")


# -- layers ------------------------------------------------------------------------------
def _ingested(spark: SparkSession, tables_dir: str, name: str) -> Layout:
    layout = _layout(spark, name)
    write_ingest(_run(spark, tables_dir), layout.bronze, layout.rejects)
    return layout


def build_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then standardise bronze into silver; return silver."""
    layout = _ingested(spark, tables_dir, "silver")
    return layers.build_silver(spark, layout)


def build_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and silver, then count silver rows per country; return gold."""
    layout = _ingested(spark, tables_dir, "gold")
    layers.build_silver(spark, layout)
    return layers.build_gold(spark, layout)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows for a report, which writes no layers."""
    return layers.standardize_silver(_run(spark, tables_dir).bronze)


def publish_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all layers, replace the serving table and return it as read back."""
    layout = _ingested(spark, tables_dir, "publish")
    layers.build_silver(spark, layout)
    layers.build_gold(spark, layout)
    return layers.publish_summary(spark, layout, serving_table(spark, layout))


def serve_article_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary request: serving rows in country order, each also as JSON."""
    return layers.serve_article_summary(publish_summary_job(spark, tables_dir))


def content_length_by_publication_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.content_length_by_publication(_silver(spark, tables_dir))


def daily_publication_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_publication_counts(_silver(spark, tables_dir))


def country_publication_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_publication_matrix(_silver(spark, tables_dir))


def section_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.section_counts(_silver(spark, tables_dir))


def top_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_authors(_silver(spark, tables_dir))


def approx_distinct_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_authors(_silver(spark, tables_dir))


def approx_content_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_content_length_quantiles(_silver(spark, tables_dir))


def approx_top_headline_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_headline_terms(_silver(spark, tables_dir))


def layer_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts across extraction, validation and the three layers of one run."""
    run = _run(spark, tables_dir)
    layout = _layout(spark, "reconcile")
    totals = write_ingest(run, layout.bronze, layout.rejects)
    silver = layers.build_silver(spark, layout)
    gold = layers.build_gold(spark, layout)
    counts = {
        "feed_files_seen": run.feeds.count(),
        "unknown_vendor_files": run.unknown_vendor_rejects.count(),
        "malformed_files": run.quarantine.count(),
        "records_extracted": totals["records_extracted"],
        "records_valid": totals["valid_total"],
        "records_invalid": totals["record_rejects"],
        "bronze_rows": layers.read_bronze(spark, layout).count(),
        "silver_rows": silver.count(),
        "gold_total": gold.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0],
    }
    balanced = (
        counts["records_valid"] + counts["records_invalid"] == counts["records_extracted"]
        and counts["bronze_rows"] == counts["silver_rows"] == counts["gold_total"] == counts["records_valid"]
    )
    schema = ", ".join(f"{k} bigint" for k in counts) + ", balanced boolean"
    return spark.createDataFrame([(*[int(v) for v in counts.values()], balanced)], schema)


# -- orchestration -----------------------------------------------------------------------
def orchestrated_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four jobs as one recorded run and return its ledger row."""
    layout = _layout(spark, "orchestrated")
    return orchestrated_run(spark, _run(spark, tables_dir), layout, serving_table(spark, layout), run_id=1)


def rerun_after_failure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after its silver step, then a clean rerun; return the serving table."""
    layout = _layout(spark, "rerun")
    serving = serving_table(spark, layout)
    orchestrated_run(spark, _run(spark, tables_dir), layout, serving, run_id=1, fail_after="silver_to_gold").collect()
    orchestrated_run(spark, _run(spark, tables_dir), layout, serving, run_id=2).collect()
    return serving.read()


# -- run log ---------------------------------------------------------------------------
def run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run from the run event log."""
    return led.run_ledger(read_table(spark, tables_dir, "run_events"))


def step_failure_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.step_failure_counts(read_table(spark, tables_dir, "run_events"))


def stale_running_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.stale_running_runs(read_table(spark, tables_dir, "run_events"))


def run_outcomes_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.run_outcomes_monthly(read_table(spark, tables_dir, "run_events"))


def ledger_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past run with parameters, checked against the files and records that these let it read."""
    parameters, events = read_table(spark, tables_dir, "run_parameters"), read_table(spark, tables_dir, "run_events")
    return ledger_reconciliation(_run(spark, tables_dir), parameters, events)


# -- incremental and comparison ------------------------------------------------------------
def incremental_daily_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each landing day and merge its bronze rows into the long-lived article table."""
    run = incremental.daily_ingest(_tables(spark, tables_dir), root=ROOT, as_of=AS_OF)
    table = incremental.article_table(spark, work_dir(spark, "daily-articles"))
    valid = run.valid.persist(StorageLevel.MEMORY_AND_DISK)
    incremental.merge_days(table, valid, load=0)
    valid.unpersist()
    return table.rows()


def summary_change_between_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country summary of a run before 2026-01-01 against a run over all landed files."""
    return incremental.snapshot_country_summaries(_tables(spark, tables_dir), SNAPSHOT_CUTOFF, root=ROOT, as_of=AS_OF)


def vendor_delivery_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor folder's file landings grouped into sessions split by 30-minute gaps."""
    feeds = feed_scan(read_table(spark, tables_dir, "feed_files"), ROOT)
    sessions = gap_sessions(feeds, "vendor", "modified_at", dt.timedelta(minutes=30), measures={"bytes": "length"})
    return sessions.select("vendor", "session_start", "session_end", F.col("events").alias("files"), "bytes")


# -- arrivals ----------------------------------------------------------------------------
def _arrived(spark: SparkSession, tables_dir: str) -> FeedRun:
    """A run over all files that ever arrived (``feed_arrivals``)."""
    files = read_table(spark, tables_dir, "feed_arrivals").drop("arrival_seq")
    return FeedRun(_tables(spark, tables_dir).with_files(files), root=ROOT, as_of=AS_OF)


def reject_trend_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per rule and landing week, to see which rule starts failing after a vendor change."""
    return reports.reject_trend_by_rule(_arrived(spark, tables_dir).validated)


def vendor_mapping_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that a vendor suddenly leaves empty, to catch layout changes before records are rejected."""
    run = _arrived(spark, tables_dir)
    return reports.vendor_mapping_drift(run.normalized, run.tables.vendor_registry.join(run.tables.vendor_mappings, "mapping_name"))


# -- streaming ---------------------------------------------------------------------------
def _streamed(spark: SparkSession, tables_dir: str, serving: ServingTable | None = None) -> tuple[FeedTables, feed_stream.StreamState]:
    tables = _tables(spark, tables_dir)
    state = feed_stream.StreamState(work_dir(spark, "stream"))
    source = feed_stream.landed_file_stream(spark, table_path(tables_dir, "feed_files"))
    feed_stream.run_streaming_ingest(spark, tables, source, state, AS_OF, serving)
    return tables, state


def streaming_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed files through ingest with durable duplicate claims; return bronze."""
    _, state = _streamed(spark, tables_dir)
    return feed_stream.read_bronze(spark, state)


def streaming_country_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country counts of the articles streamed so far, from the serving table that each micro-batch updates."""
    serving = serving_table(spark, _layout(spark, "stream-counts"))
    _streamed(spark, tables_dir, serving)
    return serving.read().withColumnRenamed("article_count", "count")


def hourly_article_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows per publication of streamed valid articles, late ones apart."""
    _, state = _streamed(spark, tables_dir)
    return feed_stream.hourly_windows(feed_stream.read_articles(spark, state))


def late_claim_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that change hands because a file written earlier arrives late."""
    arrivals = feed_stream.landed_file_stream(spark, table_path(tables_dir, "feed_arrivals"), schema=SCHEMAS["feed_arrivals"])
    history = ClaimHistory(_tables(spark, tables_dir), work_dir(spark, "claim-history"), as_of=AS_OF)
    history.follow(arrivals)
    return history.corrections()


def invalid_rate_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered vendor and landing day pairs with a high share of rejected records."""
    tables, state = _streamed(spark, tables_dir)
    return feed_stream.invalid_rate_alerts(feed_stream.read_outcomes(spark, state), tables.vendor_registry)


def streaming_run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run ledger maintained by a stream over the run event log."""
    events = ledger_stream.run_event_stream(spark, table_path(tables_dir, "run_events"))
    return ledger_stream.maintain_run_ledger(spark, events, work_dir(spark, "ledger-stream"))
