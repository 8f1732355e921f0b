"""Trip records from raw CSV lines held in a table (file_name, line_no, line_id, line).

Line 1 of each file is its header; empty lines are skipped; every other line
is one record bound by position to the 15 trip fields. Parsing is a narrow
projection, so it never shuffles; dedupe is one hash aggregate over the
full row, which spreads evenly whatever the key skew of single columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config
from velolake.functions.parsing import csv_options, once, parse_csv

LINEAGE = ["line_id", "file_name", "line_no"]


def default_trip_schema() -> T.StructType:
    return T.StructType.fromDDL(config.TRIP_DDL)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that are records: not the header (line 1) and not empty."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def trip_records(lines: DataFrame, schema: T.StructType | None = None,
                 timestamp_pattern: str = config.TRIP_TIMESTAMP_PATTERN,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Every record line parsed: lineage, the 15 typed fields (partial when bad) and
    ``Corrupted`` holding the exact line when the record is malformed. Columns
    named in ``keep`` are carried through."""
    schema = schema or default_trip_schema()
    fields = [f.name for f in schema.fields if f.name != config.CORRUPT_COLUMN]
    parsed = parse_csv("line", schema, csv_options(timestamp_pattern))
    extra = [c for c in keep if c not in LINEAGE]
    recs = record_lines(lines).select(*LINEAGE, *[c for c in extra if c != "line"], "line", once(parsed.alias("r")))
    return recs.select(
        *LINEAGE, *extra,
        *[F.col(f"r.{f}").alias(f) for f in fields],
        F.when(F.col(f"r.{config.CORRUPT_COLUMN}").isNotNull(), F.col("line")).alias(config.CORRUPT_COLUMN),
    )


def good_trips(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Well-formed trip records with lineage, repeats kept."""
    return trip_records(lines, schema).where(F.col(config.CORRUPT_COLUMN).isNull())


def distinct_trips(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Distinct well-formed trips over the 15 fields (nulls equal to nulls)."""
    return good_trips(lines, schema).select(*config.TRIP_FIELDS).distinct()


def trip_faults(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """One row per malformed record: lineage, ``fault`` and ``field_count``.

    ``fault`` is ``field_count`` when the line does not split into exactly 15
    fields, else the name of the first field (in column order) whose trimmed,
    non-null text does not fit its type. Both parses run in the JVM: once with
    the declared types and once with every field as text.
    """
    schema = schema or default_trip_schema()
    fields = [f.name for f in schema.fields if f.name != config.CORRUPT_COLUMN]
    as_text = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    typed = parse_csv("line", schema, csv_options())
    text = parse_csv("line", as_text, csv_options())
    # A field starts at the line's start or a comma. One that begins with a quote runs to its
    # closing quote, or to the end of the line without one.
    counted = F.regexp_count(F.concat(F.lit(","), "line"), F.lit(r',[\x00-\x20]*+(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?|[^,]*+)'))
    recs = record_lines(lines).select(*LINEAGE, once(typed.alias("r"), text.alias("t"), counted.alias("n")))
    bad = recs.where(F.col(f"r.{config.CORRUPT_COLUMN}").isNotNull())
    wrong_count = F.col(f"t.{config.CORRUPT_COLUMN}").isNotNull()
    first_misfit = F.coalesce(*[
        F.when(F.col(f"t.{f}").isNotNull() & F.col(f"r.{f}").isNull(), F.lit(f)) for f in fields
    ])
    return bad.select(
        *LINEAGE,
        F.when(wrong_count, F.lit("field_count")).otherwise(first_misfit).alias("fault"),
        F.when(wrong_count, F.col("n")).otherwise(F.lit(len(fields))).cast("int").alias("field_count"),
    )


def reparse_with_patterns(lines: DataFrame, patterns: Sequence[str],
                          schema: T.StructType | None = None) -> DataFrame:
    """Parse record lines again, accepting start and stop times in any of ``patterns``
    (first match wins); other rules are unchanged. Returns the columns of ``lines``
    other than ``line`` plus the 15 fields, for records that now parse."""
    schema = schema or default_trip_schema()
    time_fields = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    as_text = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in time_fields else f.dataType, True)
        for f in schema.fields if f.name != config.CORRUPT_COLUMN])
    parsed = parse_csv("line", as_text, csv_options())
    carried = [c for c in lines.columns if c != "line"]
    out = lines.select(*carried, once(parsed.alias("r")))

    def as_time(c: str):
        tok = F.col(f"r.{c}")
        return F.coalesce(*[F.try_to_timestamp(tok, F.lit(p)) for p in patterns])

    ok = F.col(f"r.{config.CORRUPT_COLUMN}").isNull()
    for c in time_fields:
        ok = ok & (F.col(f"r.{c}").isNull() | as_time(c).isNotNull())
    fields = [f.name for f in as_text.fields]
    return out.where(ok).select(*carried, *[
        (as_time(f) if f in time_fields else F.col(f"r.{f}")).alias(f) for f in fields])


def station_sides(trips_df: DataFrame, time_of_start: str = "starttime", time_of_end: str = "stoptime",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Both ends of every trip as rows (side ``start`` / ``end``): station id, name,
    latitude, longitude and the time of that end. One pass over the trips: the two
    sides come from one exploded two-element array."""
    def side(name: str, prefix: str, t: str):
        return F.struct(F.lit(name).alias("side"), F.col(f"{prefix}id").alias("station_id"),
                        F.col(f"{prefix}name").alias("name"), F.col(f"{prefix}latitude").alias("lat"),
                        F.col(f"{prefix}longitude").alias("lon"), F.col(t).alias("at"))
    both = F.explode(F.array(side("start", "startstation", time_of_start), side("end", "endstation", time_of_end)))
    return trips_df.select(*keep, both.alias("o")).select(*keep, "o.*")
