"""Recognising API response bodies that carry a document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_document(body: Column, parsed_id: Column) -> Column:
    """True when ``body`` is one complete JSON object holding an integer ``id``.

    ``json_object_keys`` is NULL for anything but a well-formed object (empty,
    truncated, arrays, HTML); the schema-typed id is NULL unless the JSON value
    is an integer.
    """
    return F.coalesce(F.json_object_keys(body).isNotNull() & parsed_id.isNotNull(), F.lit(False))


def body_id(body: Column) -> Column:
    """The integer ``id`` of a body, NULL when absent or not an integer."""
    return F.from_json(body, "id BIGINT").getField("id")
