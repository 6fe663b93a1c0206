"""Entry points: each applies one operator to its whole table and returns a digest of the result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<table>.parquet``.
The operators return texts, spans and ids; these jobs reduce them to counts, positions and
checksums that are cheap to store and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.jaccard import JaccardRule, similarity_groups
from feedyard.llm.mixing import mix_sources
from feedyard.llm.nearest import index_vectors, nearest_neighbours
from feedyard.llm.packing import DOCUMENTS_PER_GROUP, pack_pieces, tokenize_pieces
from feedyard.llm.personal_data import KINDS as PERSONAL_KINDS
from feedyard.llm.personal_data import find_personal_data
from feedyard.llm.quality import QUALITY_RULES, order_rules, rejecting_rule, text_measures
from feedyard.llm.secret_scan import KINDS as SECRET_KINDS
from feedyard.llm.secret_scan import scan_secrets
from feedyard.llm.sharding import shuffle_into_shards
from feedyard.llm.shingles import word_count
from feedyard.llm.token_files import read_token_files, write_token_files
from feedyard.llm.urls import UrlRule, judge_urls
from feedyard.runtime import work_dir

SHARDS = 16
END_OF_TEXT = 2
PRODUCTION_URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards by a keyed permutation of their row numbers.

    The shards' row counts differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), text_crc32(F.col("text")).alias("text_crc32")
    )
    dealt = shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest id: 90 % of three-word shingles in common."""
    groups = similarity_groups(table(spark, tables_dir, "documents"), ["doc_id"], JaccardRule(words=3, percent=90))
    smallest = groups.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all vectors, of every vector whose id is divisible by 20."""
    index = index_vectors(table(spark, tables_dir, "embeddings"))
    return nearest_neighbours(index, F.col("vec_id") % 20 == 0, 20)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a checksum of what the strict rules confirm."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [count_kind(F.col("strict"), kind).alias(f"n_{kind}") for kind in PERSONAL_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.col("strict")), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality cascade for every document.

    The rules on word count and repetition follow from the measures, so the cascade has the others only.
    """
    documents = table(spark, tables_dir, "documents")
    rules = {name: rule for name, rule in QUALITY_RULES.items() if name not in ("few_words", "repetitive")}
    order = order_rules(documents, rules)
    text = F.col("text")
    judged = documents.select("doc_id", "text", text_measures(text).alias("m"))
    failed = (F.col("m.n_words") < 50) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 50)
    return judged.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & rejecting_rule(text, rules, order).isNull()).alias("kept"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighing 1, 2, 3 in turn."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"), text_crc32(F.col("text")).alias("text_crc32"))
    mix = mix_sources(documents, ["doc_id", "text_crc32"])
    return mix.taken().select("doc_id", "size", "source_size", "target", "taken")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: the longest fitting rule decides, else the vocabulary."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules=PRODUCTION_URL_RULES).select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, those in encoded parts included, with a checksum of the plain ones."""
    found = scan_secrets(table(spark, tables_dir, "documents"), ["doc_id"])
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    counts = [count_kind(plain, kind).alias(f"n_{kind}") for kind in SECRET_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(plain), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"), "unopened")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; a row for each piece of a document.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless a
    path is given.
    """
    documents = table(spark, tables_dir, "documents")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    groups = -(-documents.count() // DOCUMENTS_PER_GROUP) or 1
    pieces = tokenize_pieces(documents, ["doc_id"], path, END_OF_TEXT)
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(narrow, ["doc_id", "start", "ids_crc32"], groups)


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token files, read them back and give each document's place and checksum.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless a
    path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, path, END_OF_TEXT)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
