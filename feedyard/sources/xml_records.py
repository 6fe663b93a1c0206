"""Per-file XML parsing on executors.

Spark's own XML functions are lenient where a feed must be strict: they accept junk after
the root element, strip markup inside CDATA, leak ``>`` from attribute values into text and
ignore default namespaces. Well-formedness is decided here by the standard library's
expat parser (declared encoding honoured, UTF-8 otherwise), one file per call, inside
``mapInArrow`` so files are parsed in parallel and batches stay in Arrow.

The helper does only what needs the parse tree: find the records (direct children of the
root with the mapping's tag), follow each mapped source path to its first element and
flatten that element's text. Everything else -- lineage, normalisation, validation -- runs
afterwards as Spark column expressions.

Output is flat, one row per record plus one status row per file (``record_pos`` 0), so
the JVM side never handles deeply nested values.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedyard.runtime import ship_library

FILE_ROW = 0

#: Bytes of files whose records are held at a time. Spark hands over many more in a batch, and
#: records take several times the space of their file.
PARSED_AT_ONCE = 2_000_000

#: Repairs a vendor's document in place, given its root element, before records are extracted.
VendorHook = Callable[[ET.Element], None]

_DECLARED_ENCODING = re.compile(rb"""\A\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)["']""")


def nested_flag(target: str) -> str:
    return f"_nested_{target}"


def elements_at(record: ET.Element, steps: list[str]) -> list[ET.Element]:
    """All elements that a path of tags reaches, in document order."""
    level = [record]
    for tag in steps:
        level = [child for element in level for child in element if child.tag == tag]
    return level


def element_text(element: ET.Element, clean: bool = True) -> tuple[str, bool]:
    """(text, has child elements).

    A leaf gives its character data; an element with children gives its text pieces in
    document order (own text, then each descendant's text and trailing text). With
    ``clean``, every piece has its whitespace runs collapsed to one space and its ends
    stripped (``str.split`` uses exactly the 29 Unicode whitespace characters), empty
    pieces are dropped and the rest joined by one space. Without it, pieces are only
    stripped.
    """
    nested = len(element) > 0
    pieces = element.itertext() if nested else [element.text or ""]
    if clean:
        return " ".join(word for piece in pieces for word in piece.split()), nested
    return " ".join(s for s in (piece.strip() for piece in pieces) if s), nested


def read_document(content: bytes) -> ET.Element:
    """The root element of a document in any encoding that Python knows.

    expat reads only single-byte encodings and UTF-8 and UTF-16 itself; documents in others,
    such as Shift_JIS, are decoded first.
    """
    try:
        return ET.fromstring(content)
    except ValueError:
        declared = _DECLARED_ENCODING.match(content)
        if not declared:
            raise
        return ET.fromstring(content.decode(declared[1].decode("ascii")))


def clean_document(root: ET.Element) -> None:
    """Collapse the whitespace runs of all text in a document and strip the ends."""
    for element in root.iter():
        element.text = element.text and " ".join(element.text.split())
        element.tail = element.tail and " ".join(element.tail.split())


def parse_feed(
    content: bytes | None,
    record_tag: str | None,
    sources: Sequence[tuple[str, str]],
    targets: Sequence[str],
    clean: bool = True,
    hook: VendorHook | None = None,
    clean_before_hook: bool = True,
) -> tuple[bool, list[dict]]:
    """Parse one file: (readable, records); a record maps target -> (text, nested) or None.

    A target with several sources takes the first of them that the record has.
    """
    if not content:
        return False, []
    try:
        root = read_document(content)
    except (ET.ParseError, ValueError, LookupError, UnicodeError):
        return False, []
    if hook:
        if clean and clean_before_hook:
            clean_document(root)
        hook(root)
    if record_tag is None:
        return True, []
    paths = {target: [p.split("/") for t, p in sources if t == target] for target in targets}
    records = []
    for element in root:
        if element.tag != record_tag:
            continue
        record = {}
        for t in targets:
            found = next((e for path in paths[t] for e in elements_at(element, path)), None)
            record[t] = None if found is None else element_text(found, clean)
        records.append(record)
    return True, records


def parse_feed_files(
    files: DataFrame,
    targets: Sequence[str],
    clean: bool = True,
    hooks: Mapping[str, VendorHook] | None = None,
    clean_before_hook: bool = True,
    parse: Callable = parse_feed,
) -> DataFrame:
    """Parse the ``content`` of every row of ``files``.

    ``files`` must have ``vendor`` and ``record_tag`` (strings), ``content`` (binary) and ``sources``
    (array of struct ``target, source_path``). A vendor's hook, if it has one, repairs its documents
    before records are extracted. ``parse`` reads one file, XML unless another format's is given. Every other column is kept. Per file, one
    status row (``record_pos`` 0) carries ``readable`` and ``records_found``; each record
    adds a row with its 1-based ``record_pos``, one string column per target (null when
    the element is absent or unmapped) and a ``_nested_<target>`` flag.
    """
    ship_library(files.sparkSession)
    targets = list(targets)
    hooks = dict(hooks or {})
    keep = [f for f in files.schema.fields if f.name not in ("content", "sources")]
    added = [
        T.StructField("readable", T.BooleanType(), False),
        T.StructField("records_found", T.IntegerType(), False),
        T.StructField("record_pos", T.IntegerType(), False),
        *[T.StructField(t, T.StringType()) for t in targets],
        *[T.StructField(nested_flag(t), T.BooleanType()) for t in targets],
    ]
    out_schema = T.StructType(keep + added)
    keep_names = [f.name for f in keep]
    names = keep_names + [f.name for f in added]
    arrow_types = [pa.bool_(), pa.int32(), pa.int32(), *[pa.string()] * len(targets), *[pa.bool_()] * len(targets)]

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = [batch.column(n) for n in ("vendor", "content", "record_tag", "sources")]
        take: list[int] = []
        cols: list[list] = [[] for _ in arrow_types]
        held = 0

        def parsed() -> pa.RecordBatch:
            indices = pa.array(take, pa.int64())
            arrays = [batch.column(n).take(indices) for n in keep_names]
            arrays += [pa.array(c, t) for c, t in zip(cols, arrow_types)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for i in range(batch.num_rows):
            vendor, content, tag, src = (column[i].as_py() for column in columns)
            pairs = [(s["target"], s["source_path"]) for s in (src or [])]
            ok, records = parse(content, tag, pairs, targets, clean, hooks.get(vendor), clean_before_hook)
            for pos, record in enumerate([None, *records], FILE_ROW):
                cells = [record[t] if record is not None else None for t in targets]
                texts, nested = ([None if cell is None else cell[part] for cell in cells] for part in (0, 1))
                take.append(i)
                for column, value in zip(cols, (ok, len(records), pos, *texts, *nested)):
                    column.append(value)
            held += len(content or b"")
            if held >= PARSED_AT_ONCE:
                yield parsed()
                take, cols, held = [], [[] for _ in arrow_types], 0
        if take:
            yield parsed()

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from parse_batch(batch)

    return files.mapInArrow(parse_batches, out_schema)
