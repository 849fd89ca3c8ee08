"""Streaming conversion of feed XML files into record documents.

This module runs inside Spark tasks (see ``citemirror.sources.ingest``).  One
file is decompressed as a stream and fed to expat; only the subtree of the
current record is held in memory.  Each ``MedlineCitation`` or
``DeleteCitation`` element, found by local name at any depth, becomes one
nested document:

* attributes become ``@Name`` keys and element text beside them ``#text``;
* an element with only text becomes a string (outer whitespace stripped, inner
  kept); an empty element becomes ``None``;
* repeated siblings become a list in document order, and the names in
  ``FORCE_LIST`` are lists even when single;
* inside ``FLATTEN_TAGS`` descendant tags are dropped and their text kept;
* element names lose their namespace prefix; namespace declarations are
  dropped; CDATA is literal text; comments are dropped.

Input that is not well-formed, declares entities, holds a text node over
``MAX_TEXT_BYTES`` or nests deeper than ``MAX_DEPTH`` is rejected with
``XmlRejected``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.parsers import expat

RECORD_TAGS = {"MedlineCitation": "citation", "DeleteCitation": "delete"}

# Element names that always become lists, even when they occur once.
FORCE_LIST = frozenset({
    "Author", "ArticleId", "Chemical", "DataBank", "DeleteCitation", "ELocationID", "GeneSymbol", "Grant",
    "Investigator", "Keyword", "Language", "MeshHeading", "NameOfSubstance", "Object", "OtherAbstract",
    "OtherID", "PersonalNameSubject", "PMID", "PublicationType", "Reference", "SpaceFlightMission",
    "GeneralNote", "SupplMeshName",
})

# Free-text fields whose inline markup is dropped, keeping its text.
FLATTEN_TAGS = frozenset({"ArticleTitle", "AbstractText", "VernacularTitle", "Affiliation"})

MAX_TEXT_BYTES = 10_000_000
MAX_DEPTH = 512
CHUNK_BYTES = 1 << 20
GZIP_MAGIC = b"\x1f\x8b"


class XmlRejected(ValueError):
    """The input is not a loadable feed file."""


def decompressed_chunks(content: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the file's XML bytes, gunzipping (all members) when the content is gzip."""
    if not content.startswith(GZIP_MAGIC):
        for i in range(0, len(content), chunk_bytes):
            yield content[i:i + chunk_bytes]
        return
    data = content
    while data:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        for i in range(0, len(data), chunk_bytes):
            try:
                out = d.decompress(data[i:i + chunk_bytes])
            except zlib.error as e:
                raise XmlRejected(f"corrupt gzip stream: {e}") from e
            if out:
                yield out
            if d.eof:
                break
        if not d.eof:
            raise XmlRejected("truncated gzip stream")
        tail = d.flush()
        if tail:
            yield tail
        data = d.unused_data
        if data and not data.startswith(GZIP_MAGIC):
            if data.strip(b"\x00"):
                raise XmlRejected("trailing bytes after gzip stream")
            break


@dataclass
class Record:
    """One record element converted to a document, with facts about its XML."""

    index: int
    record_type: str
    document: dict
    pmid_count: int
    element_names: set[str]
    markup_text: list[tuple[str, int, str | None]]

    def json(self) -> str:
        return json.dumps(self.document, sort_keys=True, ensure_ascii=True)


@dataclass
class _Frame:
    name: str
    attrs: list[tuple[str, str]]
    children: dict = field(default_factory=dict)
    text: list[str] = field(default_factory=list)


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


class _RecordReader:
    """expat handlers that assemble record documents as the parser moves."""

    def __init__(self, record_tags: dict[str, str], force_list: frozenset[str], flatten_tags: frozenset[str]):
        self.record_tags = record_tags
        self.force_list = force_list
        self.flatten_tags = flatten_tags
        self.depth = 0
        self.run_bytes = 0
        self.stack: list[_Frame] = []
        self.flatten_depth = 0
        self.names: set[str] = set()
        self.markup: list[tuple[str, int, str | None]] = []
        self.markup_pos: dict[str, int] = {}
        self.pmids = 0
        self.done: list[Record] = []
        self.count = 0
        self.seen_root = False

    def start(self, name: str, attrs: list[str]) -> None:
        self.depth += 1
        self.run_bytes = 0
        self.seen_root = True
        if self.depth > MAX_DEPTH:
            raise XmlRejected(f"nesting deeper than {MAX_DEPTH} elements")
        local = _local(name)
        if self.flatten_depth:
            self.flatten_depth += 1
            self.names.add(local)
            return
        if not self.stack:
            if local not in self.record_tags:
                return
            self.names = set()
            self.markup = []
            self.markup_pos = {}
            self.pmids = 0
        elif len(self.stack) == 1 and local == "PMID":
            self.pmids += 1
        self.names.add(local)
        pairs = [(attrs[i], attrs[i + 1]) for i in range(0, len(attrs), 2)
                 if attrs[i] != "xmlns" and not attrs[i].startswith("xmlns:")]
        self.stack.append(_Frame(local, pairs))
        if local in self.flatten_tags:
            self.flatten_depth = 1

    def chars(self, data: str) -> None:
        self.run_bytes += len(data) if data.isascii() else len(data.encode())
        if self.run_bytes > MAX_TEXT_BYTES:
            raise XmlRejected(f"text node longer than {MAX_TEXT_BYTES} bytes")
        if self.stack:
            self.stack[-1].text.append(data)

    def end(self, name: str) -> None:
        self.depth -= 1
        self.run_bytes = 0
        if self.flatten_depth > 1:
            self.flatten_depth -= 1
            return
        if not self.stack:
            return
        flattened = self.flatten_depth == 1
        self.flatten_depth = 0
        frame = self.stack.pop()
        text = "".join(frame.text).strip() or None
        if frame.attrs or frame.children:
            value: object = {f"@{k}": v for k, v in frame.attrs}
            value.update(frame.children)
            if text is not None:
                value["#text"] = text
        else:
            value = text
        if flattened:
            pos = self.markup_pos.get(frame.name, 0)
            self.markup_pos[frame.name] = pos + 1
            self.markup.append((frame.name, pos, text))
        if self.stack:
            self._attach(self.stack[-1].children, frame.name, value)
            return
        doc: dict = {}
        self._attach(doc, frame.name, value)
        rtype = self.record_tags[frame.name]
        doc["_record_type"] = rtype
        self.done.append(Record(self.count, rtype, doc, self.pmids, self.names, self.markup))
        self.count += 1

    def _attach(self, children: dict, key: str, value: object) -> None:
        if key in self.force_list:
            children.setdefault(key, []).append(value)
        elif key in children:
            prev = children[key]
            if isinstance(prev, list):
                prev.append(value)
            else:
                children[key] = [prev, value]
        else:
            children[key] = value


def _reject_entities(*_args) -> None:
    raise XmlRejected("entity declarations are not accepted")


def _reject_unresolved(name: str, is_parameter: bool) -> None:
    if not is_parameter:
        raise XmlRejected(f"entity &{name}; is not declared in the file, its text would be lost")


def iter_records(
    content: bytes,
    record_tags: dict[str, str] | None = None,
    force_list: frozenset[str] = FORCE_LIST,
    flatten_tags: frozenset[str] = FLATTEN_TAGS,
) -> Iterator[Record]:
    """Records of one feed file, in document order.

    Zero bytes, whitespace only, or XML with no record elements yield nothing;
    anything malformed raises ``XmlRejected``.
    """
    reader = _RecordReader(record_tags or RECORD_TAGS, force_list, flatten_tags)
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.buffer_size = 1 << 16
    parser.StartElementHandler = reader.start
    parser.EndElementHandler = reader.end
    parser.CharacterDataHandler = reader.chars
    parser.EntityDeclHandler = _reject_entities
    parser.SkippedEntityHandler = _reject_unresolved
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    parser.ordered_attributes = True
    seen_bytes = False
    try:
        for chunk in decompressed_chunks(content):
            if not seen_bytes:
                if not chunk.strip():
                    continue
                seen_bytes = True
            parser.Parse(chunk, False)
            if reader.done:
                yield from reader.done
                reader.done = []
        if not seen_bytes:
            return
        parser.Parse(b"", True)
    except expat.ExpatError as e:
        raise XmlRejected(f"malformed XML: {e}") from e
    except RecursionError as e:
        raise XmlRejected("document nests too deeply") from e
    yield from reader.done


def verdict(content: bytes) -> tuple[str, int, str | None]:
    """('ok' | 'empty' | 'rejected', record count, reason) for one file."""
    n = 0
    try:
        for _ in iter_records(content):
            n += 1
    except XmlRejected as e:
        return "rejected", n, str(e)
    return ("ok" if n else "empty"), n, None
