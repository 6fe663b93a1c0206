"""Repairs that an ingest run can be given: stages over records and hooks for one vendor's documents."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import is_blank

_DATE_T_TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z?")


def fill_publication(records: DataFrame) -> DataFrame:
    """Name a record without a publication after its vendor folder."""
    name = F.when(is_blank("publication_name"), F.col("vendor")).otherwise(F.col("publication_name"))
    return records.withColumn("publication_name", name)


def space_between_date_and_time(root: ET.Element) -> None:
    """Write ``pubDate`` texts like 2025-01-02T03:04:05Z as 2025-01-02 03:04:05."""
    for element in root.iter("pubDate"):
        found = None if len(element) else _DATE_T_TIME.fullmatch(element.text or "")
        if found:
            element.text = f"{found[1]} {found[2]}"
