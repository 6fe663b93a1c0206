"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` reads ``documents.parquet`` and applies ``STAGES`` in order. Each
stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept. Its
result is written as Parquet to the shared work folder and read back for the next, so a lost
executor costs a stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.jaccard import JaccardRule, similarity_groups
from feedyard.llm.mixing import mix_sources
from feedyard.llm.packing import pack_documents
from feedyard.llm.personal_data import find_personal_data, redact
from feedyard.llm.quality import judge_quality
from feedyard.llm.shingles import word_count
from feedyard.llm.storage import WorkTable
from feedyard.runtime import short_lived_shuffles

END_OF_TEXT = 2


def _document() -> Column:
    """All columns of a document as one, which no column that a stage adds can replace."""
    return F.struct("*").alias("document")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects, those without words among them."""
    return judge_quality(docs.select("text", _document())).filter("rejected_by is null").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, 80 % in common).

    Documents without words are kept as they are. Of rows that repeat an id and a text, one stays.
    """
    rows = docs.select("doc_id", "text", _text_hash())
    with short_lived_shuffles(spark):
        groups = similarity_groups(rows, ["doc_id", "text_hash"], JaccardRule(words=5, percent=80)).filter("group is not null").checkpoint()
    copies = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("members")).filter("members > 1")
    members = groups.join(copies, "group")
    dropped = members.filter(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))).select("doc_id", "text_hash").distinct()
    repeated = groups.groupBy("doc_id", "text_hash").count().filter("count > 1").drop("count")
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    hashed = docs.select("doc_id", _text_hash(), _document())
    kept = hashed.join(dropped, same(hashed, dropped), "left_anti")
    if repeated.limit(1).count():
        again = kept.join(repeated, same(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text_hash"])
        kept = kept.join(repeated, same(kept, repeated), "left_anti").unionByName(again)
    return kept.select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = find_personal_data(docs.select("text", _document()))
    text = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    redacted = found.select("document", text.alias("redacted"))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast(docs.schema["n_chars"].dataType)}
    return redacted.select([changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document comes as often as the mix reads it, to the nearest whole number. Documents
    without words take no part in the mix.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), _text_hash())
    taken = mix_sources(sizes, ["doc_id", "text_hash"]).taken().filter("size > 0").groupBy("doc_id", "source", "text_hash")
    times = taken.agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")).filter("times > 0")
    times = times.select(*(F.col(c).alias(f"mixed_{c}") for c in ("doc_id", "source", "text_hash")), "times")
    same = [F.col(c).eqNullSafe(F.col(f"mixed_{c}")) for c in ("doc_id", "source", "text_hash")]
    mixed = docs.select("doc_id", "source", _text_hash(), _document()).join(times, same)
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of 4,096 tokens; a row for each piece, with its ids."""
    copies = docs.select("doc_id", "text").withColumn("copy", F.monotonically_increasing_id())
    return pack_documents(copies, ["doc_id", "copy"], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_OF_TEXT).drop("copy")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, last = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        table = WorkTable(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if last:
            last.remove()
        docs, last = table.rows, table
    return docs
