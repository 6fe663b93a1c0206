"""Record normalisation: title-cased authors, canonical publications, stripped strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank, strip_whitespace, title_case
from feedyard.operators.extract import ARTICLE_FIELDS
from feedyard.runtime import bounded_broadcast


def title_case_author(records: DataFrame, column: str = "author") -> DataFrame:
    """Records with a non-empty author, with ``author_title`` added."""
    return records.filter(~is_blank(column)).withColumn("author_title", title_case(column))


def canonical_publication(records: DataFrame, aliases: DataFrame, column: str = "publication_name") -> DataFrame:
    """Replace a publication name by its canonical spelling when its lower-case form is an alias.

    Unknown names keep their case, null stays null and ``''`` stays ``''``. The alias table
    is joined by broadcast after a size check; the original is kept as ``publication_raw``.
    """
    table = bounded_broadcast(aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical")))
    joined = records.withColumn("publication_raw", F.col(column)).join(
        table, (F.lower(F.col(column)) == F.col("_alias")) & ~is_blank(column), "left"
    )
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def normalize_records(
    records: DataFrame, aliases: DataFrame, fields: Sequence[str] = ARTICLE_FIELDS
) -> DataFrame:
    """Title-case the author, canonicalise the publication, then strip every string field.

    Rows are never dropped or merged; lineage columns pass through unchanged.
    """
    out = records.withColumn(
        "author", F.when(~is_blank("author"), title_case("author")).otherwise(F.col("author"))
    )
    out = canonical_publication(out, aliases).drop("publication_raw")
    return out.withColumns({f: strip_whitespace(f) for f in fields})
