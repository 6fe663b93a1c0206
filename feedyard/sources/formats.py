"""The formats that feeds arrive in."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from feedyard.sources.json_records import parse_json_feed
from feedyard.sources.xml_records import parse_feed


@dataclass(frozen=True)
class FeedFormat:
    """Files with this suffix, how one is parsed, and the reject reason of those that can't be."""

    suffix: str
    parse: Callable
    malformed: str


XML_FEEDS = FeedFormat("xml", parse_feed, "Malformed XML")
JSON_FEEDS = FeedFormat("json", parse_json_feed, "Malformed JSON")
