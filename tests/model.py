"""A brute-force, single-process model of the feed rules, used only as a test oracle.

It reads the same Parquet tables with pyarrow and applies the rules record by record with
the standard library (ElementTree, ``str.title``, ``str.strip``, ``strptime``), in path
order, keeping a set of seen keys. It is slow and unscalable on purpose: it states the
expected results in the most direct way possible.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field

import pyarrow.parquet as pq

FIELDS = ("article_id", "publication_name", "section", "published_date", "headline", "author", "content", "country")
ROOT = "file:/landing/newsfeeds"
AS_OF = dt.datetime(2026, 7, 1)
FEED_RE = re.compile(r"\A" + re.escape(ROOT) + r"/([^/]+)/raw/([^/]+\.xml)\Z")
WS_RUN = re.compile(r"\s+")


def clean(text: str) -> str:
    return WS_RUN.sub(" ", text).strip()


def element_text(element: ET.Element) -> str:
    if len(element) == 0:
        return clean(element.text or "")
    return " ".join(p for p in (clean(t) for t in element.itertext()) if p)


def first_element(record: ET.Element, path: str) -> ET.Element | None:
    level = [record]
    for tag in path.split("/"):
        level = [c for e in level for c in e if c.tag == tag]
        if not level:
            return None
    return level[0]


def valid_date(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@dataclass
class ModelRun:
    feeds: list[dict] = field(default_factory=list)
    unknown: list[dict] = field(default_factory=list)
    malformed: list[dict] = field(default_factory=list)
    readable: dict = field(default_factory=dict)
    records: list[dict] = field(default_factory=list)


def run_model(
    tables_dir: str, rule_set: str = "active", as_of: dt.datetime = AS_OF, files=None, landing_order: bool = False,
    registered: dict | None = None, fallbacks: dict | None = None,
) -> ModelRun:
    """Run the rules over ``files`` (default: the whole table) in path order, or in landing
    order ``(modified_at, path)`` when ``landing_order``. ``registered`` adds vendors with their
    mappings, ``fallbacks`` a second source path for a (vendor, target)."""
    files = files if files is not None else read(tables_dir, "feed_files")
    registry = {r["vendor"]: r["mapping_name"] for r in read(tables_dir, "vendor_registry")} | (registered or {})
    mappings: dict[str, dict] = {}
    for r in read(tables_dir, "vendor_mappings"):
        m = mappings.setdefault(r["mapping_name"], {"tag": r["record_tag"], "fields": {}})
        m["fields"][r["target"]] = (r["field_order"], r["source_path"])
    aliases = {r["alias"]: r["canonical"] for r in read(tables_dir, "publication_aliases")}
    rules = [r for r in read(tables_dir, "validation_rules") if r["rule_set"] == rule_set]
    required = [r["field_name"] for r in sorted(rules, key=lambda r: r["position"]) if r["kind"] == "required"]
    dates = [r["field_name"] for r in sorted(rules, key=lambda r: r["position"]) if r["kind"] == "date"]

    out = ModelRun()
    order = (lambda f: (f["modified_at"], f["path"])) if landing_order else (lambda f: f["path"])
    for f in sorted(files, key=order):
        m = FEED_RE.match(f["path"])
        if not m:
            continue
        vendor, name = m.group(1), m.group(2)
        feed = {"path": f["path"], "vendor": vendor, "file": name, "modified_at": f["modified_at"], "length": f["length"]}
        out.feeds.append(feed)
        if vendor not in registry:
            out.unknown.append(feed)
            continue
        mapping = mappings[registry[vendor]]
        try:
            root = ET.fromstring(f["content"]) if f["content"] else None
        except ET.ParseError:
            root = None
        if root is None:
            out.malformed.append(feed)
            out.readable[f["path"]] = False
            continue
        out.readable[f["path"]] = True
        pos = 0
        for child in root:
            if child.tag != mapping["tag"]:
                continue
            pos += 1
            rec = {"path": f["path"], "vendor": vendor, "file": name, "record_pos": pos, "modified_at": f["modified_at"]}
            for t in FIELDS:
                if t in mapping["fields"]:
                    el = first_element(child, mapping["fields"][t][1])
                    if el is None and (vendor, t) in (fallbacks or {}):
                        el = first_element(child, fallbacks[vendor, t])
                    rec[t] = None if el is None else element_text(el)
                else:
                    rec[t] = None
            rec["raw"] = {t: rec[t] for t in FIELDS}
            out.records.append(rec)

    seen = set()
    for rec in out.records:
        if rec["author"]:
            rec["author"] = rec["author"].title()
        pub = rec["publication_name"]
        if pub:
            rec["publication_name"] = aliases.get(pub.lower(), pub)
        for t in FIELDS:
            if rec[t] is not None:
                rec[t] = rec[t].strip()
        errors = [f"{f} is missing" for f in required if not rec[f]]
        for d in dates:
            if rec[d]:
                ts = valid_date(rec[d])
                if ts is None:
                    errors.append(f"{d} has invalid format")
                elif ts > as_of:
                    errors.append(f"{d} cannot be in the future")
        key = (rec["publication_name"], rec["article_id"])
        if key[0] and key[1]:
            if key in seen:
                errors.append(f"Duplicate article_id '{key[1]}' for publication '{key[0]}'")
            seen.add(key)
        rec["errors"] = errors
    return out
