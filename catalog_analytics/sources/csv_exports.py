"""Catalog CSV exports: headered, gzip-compressed, quoted fields.

Rows are parsed with every column as text, which repairs ragged rows the way
the exports need: a short row is padded (text with ``''``, numbers with
NULL), extra fields are cut, and blank lines are skipped. Undecodable bytes,
which the decoder turns into U+FFFD, are removed. Gzip files are not
splittable, so a file is read by one task; parallelism comes from the number
of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .snapshots import write_snapshot

# Marks a field as NULL only if it holds exactly this text, which never occurs
# in the exports; so an empty field stays empty text.
_NEVER = "\u0000\u0001null\u0001\u0000"
_REPLACEMENT_CHAR = "�"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv_export(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read one headered CSV export (gzip or plain) into the declared column
    types. The header row is skipped; columns are taken by position."""
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    raw = (spark.read
           .option("header", True)
           .option("multiLine", True)
           .option("quote", '"')
           .option("escape", '"')
           .option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", _NEVER)
           .option("encoding", "UTF-8")
           .schema(_text_schema(declared))
           .csv(path))
    cols = []
    for f in declared.fields:
        text = F.regexp_replace(F.coalesce(F.col(f.name), F.lit("")), _REPLACEMENT_CHAR, "")
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        else:
            cols.append(F.when(F.trim(text) != "", F.trim(text).try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def read_undeclared_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV export of unknown column types, repaired like a
    declared one. All non-empty values of a column decide its type: BIGINT for
    whole numbers, BOOLEAN for true and false in any case, DOUBLE for other
    numbers, else STRING, which keeps empty fields as ``''``."""
    names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
    text = read_csv_export(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    fits = []
    for i, name in enumerate(names):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        tests = {"bigint": value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
                 "boolean": F.lower(value).isin("true", "false"),
                 "double": value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")}
        fits.append(F.struct(*[F.every(F.when(value.isNotNull(), test)).alias(kind) for kind, test in tests.items()]).alias(f"c{i}"))
    found = text.agg(*fits).first()
    return text.select(*[
        next((F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`").try_cast(kind)).alias(name)
              for kind in ("bigint", "boolean", "double") if found[i][kind]), F.col(f"`{name}`"))
        for i, name in enumerate(names)])


def csv_to_parquet(spark: SparkSession, source: str, dest: str, schemas: dict[str, str] | None = None,
                   glob: str = "*.csv*") -> dict[str, str]:
    """Convert every CSV export under ``source`` (other suffixes are skipped)
    to a new Parquet version under ``<dest>/<name>``. Known tables use their
    declared schema; the values of unknown ones decide their types. Returns
    each converted name with its folder. File names are listed on the
    driver; rows never are."""
    schemas = schemas or {}
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{glob}")):
        file_name = status.getPath().getName()
        name = file_name.split(".csv")[0]
        path = status.getPath().toString()
        if name in schemas:
            df = read_csv_export(spark, path, schemas[name])
        else:
            df = read_undeclared_export(spark, path)
        written[name] = write_snapshot(df, f"{dest.rstrip('/')}/{name}")
    return written
