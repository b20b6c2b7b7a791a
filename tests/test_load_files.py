"""Load files: reading the lines back gives the catalog."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from pyspark.sql import types as T

from mediaseam.plans import refreshes as R
from mediaseam.plans.catalog import CatalogDocs, build_catalog
from mediaseam.sources import tables as S
from mediaseam.sources.load_files import copy_line, write_load_files
from tests.compare import assert_same, norm, spark_rows

ESCAPES = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}


def parsed(text, kind):
    if text == r"\N":
        return None
    text = re.sub(r"\\.", lambda m: ESCAPES[m[0]], text)
    if isinstance(kind, T.ArrayType):
        items = re.findall(r'"((?:[^"\\]|\\.)*)"|(NULL)', text[1:-1], re.S)
        return [None if null else re.sub(r"\\(.)", r"\1", item, flags=re.S) for item, null in items]
    if isinstance(kind, T.StructType):
        return tuple(part[name] for part, name in zip(json.loads(text), kind.names))
    if isinstance(kind, T.TimestampType):
        return dt.datetime.fromisoformat(text)
    if isinstance(kind, T.DateType):
        return dt.date.fromisoformat(text)
    return Decimal(text) if isinstance(kind, T.DecimalType) else text if isinstance(kind, T.StringType) else int(text)


def read_back(line, schema):
    return tuple(norm(parsed(text, f.dataType)) for text, f in zip(line.split("\t"), schema.fields, strict=True))


def test_lines_read_back_as_the_catalog(spark, base):
    tables = build_catalog(CatalogDocs.from_stores(*[S.store(spark, base, k) for k in ("anime", "manga")])).tables()
    lines = {}
    for r in R.catalog_load_files(spark, base).collect():
        lines.setdefault(r.table_name, []).append(r.line)
    assert lines.keys() == tables.keys()
    for name, table in tables.items():
        assert_same([read_back(line, table.schema) for line in lines[name]], spark_rows(table), label=name)


def test_odd_values_and_definitions(spark, tmp_dir):
    schema = T.StructType.fromDDL("id bigint, title struct<original: string, en: string, jp: string>, names array<string>, "
                                  "at timestamp, mean decimal(10,4)")
    rows = [(1, ('a"\\\t\n\x01\x1f/é', None, "\0x"), ['q"', "\\", None, "", "a,b\r\n"], dt.datetime(1969, 12, 31, 23, 59, 59, 7, dt.timezone.utc), Decimal("0")),
            (2, None, None, None, None), (3, (None, None, None), [], None, Decimal("8.5"))]
    first, second, third = [r.line for r in spark.createDataFrame(rows, schema).orderBy("id").select(copy_line(schema).alias("line")).collect()]
    assert first == "\t".join([
        "1", r'[{"original":"a\\"\\\\\\t\\n\\u0001\\u001F/é"},{"en":null},{"jp":"x"}]', r'{"q\\"","\\\\",NULL,"","a,b\r\n"}',
        "1969-12-31 23:59:59.000007+00", "0.0000"])
    assert second == "2" + "\t\\N" * 4
    assert third == '3\t[{"original":null},{"en":null},{"jp":null}]\t{}\t\\N\t8.5000'
    assert write_load_files({"t": spark.createDataFrame([], schema)}, f"{tmp_dir}/load").count() == 0
    assert spark.read.text(f"{tmp_dir}/load/definitions").first()[0] == (
        "CREATE TABLE t (id bigint, title json, names text[], at timestamp with time zone, mean numeric(10,4));")
