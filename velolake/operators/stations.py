"""Station rows from snapshot documents (doc_id, file_name, fetched_at, body).

Each document is judged whole before it is flattened: a document that is not
one complete JSON object, or holds any value of the wrong type, is one error
row carrying its whole body. Good documents explode into one row per array
element. Everything is a narrow projection over the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.functions.parsing import once, parse_json, with_corrupt_column
from velolake.operators import reshape

DOC_LINEAGE = ["doc_id", "file_name", "fetched_at"]

STATION_DDL = (
    "stations array<struct<empty_slots:int, extra:struct<address:string, last_updated:bigint, "
    "renting:int, returning:int, uid:string>, free_bikes:int, id:string, latitude:double, "
    "longitude:double, name:string, timestamp:timestamp>>"
)


def default_station_schema() -> T.StructType:
    return with_corrupt_column(T.StructType.fromDDL(STATION_DDL))


def parse_docs(docs: DataFrame, schema: T.StructType | None = None,
               timestamp_pattern: str = config.STATION_TIMESTAMP_PATTERN) -> DataFrame:
    """Documents with their parse: lineage, ``body``, ``doc`` (struct) and ``bad``."""
    schema = schema or default_station_schema()
    parsed = parse_json("body", schema, timestamp_pattern)
    out = docs.select(*DOC_LINEAGE, "body", once(parsed.alias("doc")))
    bad = F.col("doc").isNull() | F.col(f"doc.{config.CORRUPT_COLUMN}").isNotNull()
    return out.withColumn("bad", bad)


def flatten_good(parsed_docs: DataFrame, array_field: str = "stations",
                 nested: str = "extra", epoch_field: str = "last_updated") -> DataFrame:
    """One row per element of good documents, in the published column order, with
    lineage (doc_id, file_name, fetched_at, pos = index in the array)."""
    good = parsed_docs.where(~F.col("bad")).select(*DOC_LINEAGE, F.col(f"doc.{array_field}").alias(array_field))
    rows = reshape.explode_array(good, array_field, "station", keep=DOC_LINEAGE, position="pos")
    rows = reshape.expand_struct(rows, "station", keep=[*DOC_LINEAGE, "pos"])
    if nested in rows.columns:
        rows = reshape.hoist_struct(rows, nested)
    if epoch_field in rows.columns:
        rows = reshape.replace_column(rows, epoch_field, reshape.epoch_to_string(epoch_field))
    data = [c for c in rows.columns if c not in (*DOC_LINEAGE, "pos")]
    return rows.select(*data, F.lit(None).cast("string").alias(config.CORRUPT_COLUMN), *DOC_LINEAGE, "pos")


def zone_rows(parsed_docs: DataFrame) -> DataFrame:
    """Flattened rows of good documents and one row for each bad one."""
    flat = flatten_good(parsed_docs)
    return flat.unionByName(error_rows(parsed_docs, columns_of(flat)))


def station_rows(docs: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Flattened rows of good documents (12 data columns, Corrupted null, lineage)."""
    return flatten_good(parse_docs(docs, schema))


def error_rows(parsed_docs: DataFrame, data_columns: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """One row per bad document: null data columns, the whole body in Corrupted, lineage."""
    cols = data_columns or station_columns()
    bad = parsed_docs.where(F.col("bad"))
    return bad.select(
        *[F.lit(None).cast(t).alias(n) for n, t in cols],
        F.col("body").alias(config.CORRUPT_COLUMN),
        *DOC_LINEAGE,
        F.lit(None).cast("int").alias("pos"),
    )


def station_columns() -> list[tuple[str, T.DataType]]:
    """Published data columns of a flattened station row, with their types."""
    types = {
        "last_updated": T.StringType(), "address": T.StringType(), "renting": T.IntegerType(),
        "returning": T.IntegerType(), "uid": T.StringType(), "empty_slots": T.IntegerType(),
        "free_bikes": T.IntegerType(), "id": T.StringType(), "latitude": T.DoubleType(),
        "longitude": T.DoubleType(), "name": T.StringType(), "timestamp": T.TimestampType(),
    }
    return [(c, types[c]) for c in config.STATION_FIELDS]


def columns_of(flat: DataFrame) -> list[tuple[str, T.DataType]]:
    skip = {config.CORRUPT_COLUMN, *DOC_LINEAGE, "pos"}
    return [(f.name, f.dataType) for f in flat.schema.fields if f.name not in skip]
