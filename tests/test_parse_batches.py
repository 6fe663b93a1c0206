"""How the parse hands on its records. The feeds are made up for the test."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from feedyard.sources import xml_records


def test_a_large_batch_of_files_is_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(xml_records, "ship_library", lambda spark: None)
    story = "<items>" + f"<item><id>7</id><text>{'word ' * 100_000}</text></item>" * 2 + "</items>"
    sources = [{"target": "article_id", "source_path": "id"}, {"target": "content", "source_path": "text"}]
    rows = [{"vendor": "V", "record_tag": "item", "content": c, "sources": sources} for c in [story.encode()] * 9 + [b"", None]]
    batch = pa.RecordBatch.from_pylist(rows)
    fields = [SimpleNamespace(name=n) for n in ("content", "sources")]
    files = SimpleNamespace(sparkSession=None, schema=SimpleNamespace(fields=fields), mapInArrow=lambda parse, schema: parse(iter([batch])))
    parts = list(xml_records.parse_feed_files(files, ["article_id", "content"]))
    assert len(parts) == 5 and max(part.num_rows for part in parts) <= 6
    table = pa.Table.from_batches(parts)
    assert table["record_pos"].to_pylist() == [0, 1, 2] * 9 + [0, 0]
    assert table["article_id"].to_pylist() == [None, "7", "7"] * 9 + [None, None]
