"""The dispatch feed as a Spark data source over recorded responses.

Each response of the open-data feed is one file in a landing folder laid out
as .../fetch_no=<n>/http_status=<s>/<file>. The source groups response files
into partitions of about the same size, parses the JSON bodies in the tasks and
hands records on in Arrow batches. A filter
on a record field, `field = value` or `field IS NOT NULL`, is pushed into the
source and applied while records are read, which is what the feed's own
server-side query parameters do.

Options:
  path      landing folder of responses
  layout    'pages' (array of arrays of records) or 'records' (flat array)
  fields    comma-separated record fields to return as text
  on_error  'fail' (default): a response with a status other than 200 fails
            the scan; 'skip': it yields no rows
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition, IsNotNull
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

FORMAT = "emberline_feed"
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

_PART = re.compile(r"fetch_no=(-?\d+)/http_status=(-?\d+)/")


#: Bytes of response files that one task reads, and records in one Arrow batch.
PARTITION_BYTES = 32 << 20
BATCH_RECORDS = 10_000


@dataclass
class ResponseFile:
    path: str
    fetch_no: int
    http_status: int
    size: int


@dataclass
class Responses(InputPartition):
    files: list[ResponseFile]


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def list_responses(path: str) -> list[ResponseFile]:
    """Response files under a landing folder, in fetch order."""
    from pyarrow import fs

    filesystem, root = _filesystem(path)
    found = []
    for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
        name = info.path.rsplit("/", 1)[-1]
        if info.type != fs.FileType.File or name.startswith(("_", ".")):
            continue
        m = _PART.search(info.path)
        if m:
            scheme = path.split("://", 1)[0] + "://" if "://" in path else ""
            found.append(ResponseFile(scheme + info.path, int(m.group(1)), int(m.group(2)), info.size))
    return sorted(found, key=lambda r: (r.fetch_no, r.path))


class Number(str):
    """A JSON number as it was written."""


def _json_text(v) -> str:
    """A parsed JSON value as compact JSON text, its numbers as they were written."""
    if isinstance(v, Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json_text, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _as_text(v) -> str | None:
    """A JSON value as text: strings unescaped, other values as JSON text."""
    return v if v is None or isinstance(v, str) else _json_text(v)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_body(text: str, layout: str) -> list[list[dict]] | None:
    """Pages of records of a body, or None when it is not complete JSON in `layout`."""
    try:
        doc = json.loads(text, parse_float=Number, parse_int=Number, parse_constant=_no_constant)
    except ValueError:
        return None
    pages = doc if layout == "pages" else [doc]
    if not isinstance(doc, list) or not all(isinstance(p, list) for p in pages):
        return None
    if not all(isinstance(r, dict) for p in pages for r in p):
        return None
    return pages


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.layout = options.get("layout", "pages")
        self.fields = [f for f in options.get("fields", "").split(",") if f]
        self.on_error = options.get("on_error", "fail")
        self.equal: list[tuple[str, str]] = []
        self.not_null: list[str] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            col = f.attribute[0] if len(f.attribute) == 1 else None
            if isinstance(f, EqualTo) and col in self.fields and isinstance(f.value, str):
                self.equal.append((col, f.value))
            elif isinstance(f, IsNotNull) and col in self.fields:
                self.not_null.append(col)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        parts, held = [], PARTITION_BYTES
        for f in list_responses(self.path):
            if held >= PARTITION_BYTES:
                parts.append(Responses([]))
                held = 0
            parts[-1].files.append(f)
            held += f.size
        return parts

    def _keep(self, rec: dict) -> bool:
        for col, value in self.equal:
            if rec.get(col) != value:
                return False
        return all(rec.get(col) is not None for col in self.not_null)

    def read(self, partition: Responses):
        import pyarrow as pa

        keys = [pa.int64(), *([pa.int32()] if self.layout == "pages" else []), pa.int32()]
        types = keys + [pa.string()] * len(self.fields)
        names = ["fetch_no", *(["page"] if self.layout == "pages" else []), "pos", *self.fields]
        records = (r for f in partition.files for r in self._records(f))
        while rows := list(islice(records, BATCH_RECORDS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def _records(self, response: ResponseFile) -> Iterator[tuple]:
        if response.http_status != 200:
            if self.on_error == "skip":
                return
            raise RuntimeError(f"feed response {response.path} has HTTP status {response.http_status}")
        filesystem, p = _filesystem(response.path)
        with filesystem.open_input_stream(p) as f:
            text = f.read().decode("utf-8")
        pages = parse_body(text[:-1] if text.endswith("\n") else text, self.layout)
        for page_no, page in enumerate(pages or []):
            for pos, rec in enumerate(page):
                if self._keep(rec):
                    values = [_as_text(rec.get(c)) for c in self.fields]
                    if self.layout == "pages":
                        yield (response.fetch_no, page_no, pos, *values)
                    else:
                        yield (response.fetch_no, pos, *values)


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        keys = [StructField("fetch_no", LongType())]
        if self.options.get("layout", "pages") == "pages":
            keys.append(StructField("page", IntegerType()))
        keys.append(StructField("pos", IntegerType()))
        fields = [f for f in self.options.get("fields", "").split(",") if f]
        return StructType(keys + [StructField(f, StringType()) for f in fields])

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedReader(dict(self.options), schema)


def register(spark) -> None:
    """Make the feed format available to spark.read and enable filter pushdown.

    The source's code travels with it by value, so Python workers need no
    copy of this package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedSource)
    spark.conf.set(PUSHDOWN_CONF, "true")


def land_responses(responses, path: str) -> None:
    """Record feed responses (fetch_no, http_status, body) as one file each.

    Writing is append-only per fetch: a fetch already recorded is replaced by
    the same content, never duplicated.
    """
    (
        responses.select("fetch_no", "http_status", "body")
        .repartition("fetch_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_no", "http_status")
        .text(path)
    )
