"""Which fields the review service sends, to notice changes in its format.

Review ingestion keeps six known fields of each entry and drops the rest, so a
new, renamed or retyped field would go unseen.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
_PARTIAL = "field_path string, value_type string, value_count long, response_count long, first_day date, last_day date"


def _object(body: str) -> dict:
    """The JSON object in ``body``; empty for anything else."""
    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        found = json.loads(body, parse_constant=refuse, parse_int=float)
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def _fields(document: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value below ``document``, in any order."""
    open_ = [(name, value) for name, value in document.items()]
    while open_:
        path, value = open_.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", child) for child in value]


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per field and type for each batch of (day, body)."""
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for day, body in zip(batch["day"].to_pylist(), batch["body"].to_pylist()):
            in_response: dict[tuple[str, str], int] = {}
            for field in _fields(_object(body)):
                in_response[field] = in_response.get(field, 0) + 1
            for field, values in in_response.items():
                counts = found.setdefault(field, [0, 0, date.max, date.min])
                counts[:] = counts[0] + values, counts[1] + 1, min(counts[2], day), max(counts[3], day)
        # Escapes can spell half characters, which no text holds.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in found]
        columns = [list(column) for column in zip(*found.values())] or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([kind for _, kind in found], pa.string()), pa.array(columns[0], pa.int64()),
             pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.date32()), pa.array(columns[3], pa.date32())],
            ["field_path", "value_type", "value_count", "response_count", "first_day", "last_day"])


def response_field_drift(responses: DataFrame) -> DataFrame:
    """Every field in responses of status 200 whose body is a JSON object, at
    any depth, with each of its value types: how many values and responses have
    it, and the first and last day (UTC) on which it came.

    ``field_path`` joins the names on the way by ``.``, with ``[]`` for the
    elements of an array. Depth is open, so bodies are walked in Python, one
    scan for all fields; only counts leave a task.
    """
    bodies = responses.where("status = 200 and body is not null").select(F.to_date("fetched_at").alias("day"), "body")
    return (bodies.mapInArrow(_count_fields, _PARTIAL).groupBy("field_path", "value_type")
            .agg(F.sum("value_count").alias("value_count"), F.sum("response_count").alias("response_count"),
                 F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
