"""Schema documents stored in the lake beside the raw data.

A schema document is Spark's JSON form of a struct (type, fields, name,
nullable, metadata). Loading one fetches a single small text to the driver
and turns it into a ``StructType``; checking all of them is a Spark job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.functions.parsing import as_nullable, with_corrupt_column
from velolake.sources import tables


class SchemaError(ValueError):
    """A stored schema is missing, not valid JSON, or not rooted in a struct."""


def schema_from_json(text: str) -> T.StructType:
    """Parse a schema document; reject anything whose root is not a struct."""
    try:
        doc = json.loads(text)
    except json.JSONDecodeError as exc:
        raise SchemaError(f"schema document is not valid JSON: {exc}") from exc
    if not isinstance(doc, dict) or doc.get("type") != "struct" or not isinstance(doc.get("fields"), list):
        raise SchemaError("schema root must be a struct with a list of fields")
    try:
        return T.StructType.fromJson(doc)
    except (KeyError, TypeError, ValueError) as exc:
        raise SchemaError(f"schema document is malformed: {exc}") from exc


def applied_schema(schema: T.StructType) -> T.StructType:
    """The schema as applied on read: nullable, with the corrupt column appended if absent."""
    return with_corrupt_column(as_nullable(schema))


def load_schema(schema_table: DataFrame, file_name: str, product: str | None = config.PRODUCT) -> T.StructType:
    """Fetch one stored schema by its path under the product and parse it."""
    cond = F.col("file_name") == file_name
    if product is not None:
        cond = cond & (F.col("product") == product)
    rows = schema_table.where(cond).select("schema_id", "body").orderBy("schema_id").limit(2).collect()
    if not rows:
        raise SchemaError(f"no stored schema {product}/{file_name}")
    if len(rows) > 1:
        raise SchemaError(f"more than one stored schema {product}/{file_name}")
    return applied_schema(schema_from_json(rows[0]["body"]))


def load_schema_from(spark: SparkSession, source_dir: str, file_name: str,
                     product: str | None = config.PRODUCT) -> T.StructType:
    return load_schema(tables.schema_files(spark, source_dir), file_name, product)


def read_schema_file(spark: SparkSession, uri: str) -> T.StructType:
    """Read a schema document stored as a file (whole text) and parse it."""
    rows = spark.read.text(uri, wholetext=True).limit(2).collect()
    if len(rows) != 1:
        raise SchemaError(f"expected one schema document at {uri}")
    return applied_schema(schema_from_json(rows[0][0]))


def schema_checks(schema_table: DataFrame) -> DataFrame:
    """One row per stored schema: accepted, top-level field count after the corrupt
    column is appended, and whether it was appended. Documents are judged by the
    function that loads them; there are a handful of them, whatever the feeds' size.
    """
    @F.udf("accepted boolean, field_count int, corrupt_appended boolean")
    def judged(body: str):
        try:
            schema = schema_from_json(body)
        except SchemaError:
            return False, None, None
        return True, len(with_corrupt_column(schema).fields), config.CORRUPT_COLUMN not in schema.fieldNames()

    return schema_table.select("schema_id", "file_name", judged("body").alias("j")).select("schema_id", "file_name", "j.*")
