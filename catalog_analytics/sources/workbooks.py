"""Spreadsheet workbooks (XLSX) read in parallel, one workbook per task.

Spark has no XLSX source, so workbooks are listed with the ``binaryFile``
source and parsed by a function that runs on the executors with the standard
library's zip and XML streaming parsers. Only the first sheet is read; row 1
is the header, matched to the declared columns ignoring case. Shared and
inline strings, numbers and booleans are understood; an empty or missing
cell is NULL (never NaN). Rows are emitted in batches, so a large sheet does
not have to fit in memory as a table.
"""

from __future__ import annotations

import io
import math
import zipfile
from functools import lru_cache
from string import digits
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_ROW, _CELL, _VALUE, _TEXT = (f"{_NS}{tag}" for tag in ("row", "c", "v", "t"))
BATCH_ROWS = 10000


@lru_cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = first.get(f"{_REL_NS}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ElementTree.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_NS}si":
            out.append("".join([t.text or "" for t in el.iter(_TEXT)]))
            el.clear()
    return out


def _cell_value(c, shared: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join([t.text or "" for t in c.iter(_TEXT)])
    text = c.findtext(_VALUE)
    if not text:
        return None
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return text == "1"
    if kind in ("str", "e"):
        return text
    return float(text)


def _as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if math.isfinite(v) and v == int(v):
        return str(int(v))
    return repr(v)


def _as_long(v):
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    return int(v)


def _as_double(v):
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return float(v)


_CONVERT = {T.StringType: _as_text, T.LongType: _as_long, T.IntegerType: _as_long, T.DoubleType: _as_double}
_ARROW = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64()}


def _cells(row, shared: list[str]) -> dict:
    """Values of a row by column number. A cell that does not say where it is
    stands after the one before it."""
    cells, column = {}, -1
    for c in row.iter(_CELL):
        place = c.get("r")
        column = _column_index(place.rstrip(digits)) if place else column + 1
        cells[column] = _cell_value(c, shared)
    return cells


def _rows_of(content: bytes, schema: T.StructType):
    """Yield lists of converted rows of the first sheet of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    wanted = {f.name.lower(): i for i, f in enumerate(schema.fields)}
    converters = [_CONVERT[type(f.dataType)] for f in schema.fields]
    columns = None
    batch = []
    with z.open(_first_sheet(z)) as sheet:
        for _, el in ElementTree.iterparse(sheet):
            if el.tag != _ROW:
                continue
            cells = _cells(el, shared)
            el.clear()
            if columns is None:
                positions = {wanted[str(v).strip().lower()]: col for col, v in cells.items()
                             if v is not None and str(v).strip().lower() in wanted}
                columns = [(positions.get(i), convert) for i, convert in enumerate(converters)]
                continue
            batch.append([None if (v := cells.get(col)) is None else convert(v) for col, convert in columns])
            if len(batch) >= BATCH_ROWS:
                yield batch
                batch = []
    if batch:
        yield batch


def _parse_batches(schema: T.StructType):
    names = [f.name for f in schema.fields]
    types = [_ARROW[type(f.dataType)] for f in schema.fields]

    def parse(files):
        for some in files:
            for content in some.column("content"):
                for rows in _rows_of(content.as_py(), schema):
                    # from_pandas turns NaN into NULL.
                    yield pa.record_batch([pa.array(column, kind, from_pandas=True) for column, kind in zip(zip(*rows), types)], names)

    return parse


def read_workbooks(spark: SparkSession, path: str, schema: str | T.StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, typed by
    ``schema``. Workbooks are spread over tasks, so they parse in parallel."""
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    # Small workbooks would be packed into one read partition; spreading the
    # listed files over as many partitions gives each workbook its own task.
    spread = files.select("content").repartition(max(1, len(files.inputFiles())))
    return spread.mapInArrow(_parse_batches(declared), schema=declared)
