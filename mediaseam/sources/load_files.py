"""Catalog tables as text files that PostgreSQL's ``COPY`` loads.

A database that can't be reached from the cluster is filled from these files.
All formatting is done by Spark's own functions, and each table is written in
parallel as the part files of one folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaseam.functions.instants import utc_day

NULL = r"\N"
# Column types in the database; a struct becomes JSON.
TYPES = {T.LongType: "bigint", T.IntegerType: "integer", T.StringType: "text", T.DateType: "date",
         T.TimestampType: "timestamp with time zone", T.ArrayType: "text[]", T.StructType: "json"}


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _loadable(text: Column) -> Column:
    """Text without U+0000, which the database can't hold."""
    return _replaced(text, [("\0", "")])


def _array_literal(items: Column) -> Column:
    quoted = F.transform(items, lambda x: F.coalesce(
        F.concat(F.lit('"'), _replaced(_loadable(x), [("\\", "\\\\"), ('"', '\\"')]), F.lit('"')), F.lit("NULL")))
    return F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}"))


def _json_parts(value: Column, names: list[str]) -> Column:
    """``[{"a":…},{"b":…}]``: one object per field of a struct of texts, missing ones null."""
    def text(name: str) -> Column:
        listed = F.to_json(F.array(_loadable(value[name])))          # ["…"], of which the brackets go
        return F.when(value[name].isNull(), "null").otherwise(F.substring(listed, F.lit(2), F.length(listed) - 2))

    parts = [F.concat(F.lit(f'{{"{name}":'), text(name), F.lit("}")) for name in names]
    return F.when(value.isNotNull(), F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")))


def _instant(ts: Column) -> Column:
    """An instant in UTC with microseconds, whatever the session time zone."""
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    part = lambda unit, size: F.pmod(F.floor(micros / unit), F.lit(size)).cast("bigint")
    clock = F.format_string("%02d:%02d:%02d.%06d+00", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), part(1, 1_000_000))
    return F.when(ts.isNotNull(), F.concat(utc_day(ts).cast("string"), F.lit(" "), clock))


def copy_line(schema: T.StructType) -> Column:
    """A row of ``schema`` as one line: values in column order between tabs, null as ``\\N``."""
    values = []
    for field in schema.fields:
        value, kind = F.col(field.name), type(field.dataType)
        text = (_array_literal(value) if kind is T.ArrayType else _json_parts(value, field.dataType.names) if kind is T.StructType
                else _instant(value) if kind is T.TimestampType else _loadable(value.cast("string")))
        escaped = _replaced(text, [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")])
        values.append(F.coalesce(escaped, F.lit(NULL)))
    return F.concat_ws("\t", *values)


def table_definition(name: str, schema: T.StructType) -> str:
    """The statement that creates table ``name`` without keys or domains, so that every row loads."""
    sql_type = lambda t: f"numeric({t.precision},{t.scale})" if isinstance(t, T.DecimalType) else TYPES[type(t)]
    return f"CREATE TABLE {name} ({', '.join(f'{f.name} {sql_type(f.dataType)}' for f in schema.fields)});"


def write_load_files(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write ``<out>/<table>`` and ``<out>/definitions``; returns ``table_name, line`` as written."""
    out, lines = out.rstrip("/"), None
    for name, table in tables.items():
        table.select(copy_line(table.schema).alias("line")).write.text(f"{out}/{name}")
        part = table.sparkSession.read.option("lineSep", "\n").text(f"{out}/{name}").select(F.lit(name).alias("table_name"), F.col("value").alias("line"))
        lines = part if lines is None else lines.union(part)
    definitions = [(table_definition(name, table.schema),) for name, table in tables.items()]
    lines.sparkSession.createDataFrame(definitions, "line string").coalesce(1).write.text(f"{out}/definitions")
    return lines
