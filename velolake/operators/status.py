"""Station status records from JSON Lines held in a table (file_name, line_no, line_id, line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.functions.parsing import once, parse_json

LINEAGE = ["line_id", "file_name", "line_no"]

STATUS_DDL = (
    "station_id int, num_bikes_available int, num_docks_available int, is_renting int, "
    "is_returning int, last_reported timestamp, service_date date"
)


def default_status_schema() -> T.StructType:
    return T.StructType.fromDDL(STATUS_DDL)


def status_records(lines: DataFrame, schema: T.StructType | None = None,
                   timestamp_pattern: str = config.STATUS_TIMESTAMP_PATTERN,
                   date_pattern: str = config.STATUS_DATE_PATTERN, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-empty line parsed: lineage, typed fields and ``Corrupted`` holding the
    exact line when it is not one JSON object whose values fit their types. Columns
    named in ``keep`` are carried through."""
    schema = schema or default_status_schema()
    fields = [f.name for f in schema.fields if f.name != config.CORRUPT_COLUMN]
    parsed = parse_json("line", schema, timestamp_pattern, date_pattern)
    recs = lines.where(F.col("line") != "").select(*LINEAGE, *[c for c in keep if c not in (*LINEAGE, "line")],
                                                   "line", once(parsed.alias("r")))
    bad = F.col("r").isNull() | F.col(f"r.{config.CORRUPT_COLUMN}").isNotNull()
    return recs.select(
        *LINEAGE, *[c for c in keep if c not in LINEAGE],
        *[F.col(f"r.{f}").alias(f) for f in fields],
        F.when(bad, F.col("line")).alias(config.CORRUPT_COLUMN),
    )


def good_status(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    return status_records(lines, schema).where(F.col(config.CORRUPT_COLUMN).isNull())
