"""Column-level parsing of raw text against declared schemas.

All parsing runs inside the JVM through ``from_csv`` and ``from_json`` in
PERMISSIVE mode: a record that does not fit keeps its raw text in the
corrupt column instead of failing the job or vanishing. Schemas are made
nullable first, since a declared non-nullable field is documentation only.

Spark's parsers accept more than the feeds allow (``NaN`` or ``40.7d`` as a
double, a JSON number as a time or text, text after a JSON object). Such values are
therefore read in a looser type and checked against the exact rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config


def as_nullable(dtype: T.DataType) -> T.DataType:
    """Copy of a type with every field, element and value nullable."""
    if isinstance(dtype, T.StructType):
        return T.StructType([
            T.StructField(f.name, as_nullable(f.dataType), True, f.metadata) for f in dtype.fields
        ])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(as_nullable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, as_nullable(dtype.valueType), True)
    return dtype


def with_corrupt_column(schema: T.StructType, name: str = config.CORRUPT_COLUMN) -> T.StructType:
    """Append the nullable string corrupt column unless a field has exactly that name."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType(), True)])


def to_ddl(schema: T.StructType) -> str:
    """DDL text of a struct, for functions that take a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def csv_options(timestamp_pattern: str = config.TRIP_TIMESTAMP_PATTERN,
                date_pattern: str = config.CSV_DATE_PATTERN,
                corrupt_column: str = config.CORRUPT_COLUMN) -> dict[str, str]:
    """CSV rules of the trip feed.

    Fields split on commas outside double quotes and a doubled quote inside
    quotes is one quote; fields are trimmed; ``NULL`` or an empty field is
    null while a quoted empty field is the empty string.
    """
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_column,
        "nullValue": "NULL",
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "quote": '"',
        "escape": '"',
        "timestampFormat": timestamp_pattern,
        "dateFormat": date_pattern,
    }


# Plain JSON: strings in double quotes, numbers as digits.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECIMAL_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _parsed(loose: Column, fields: list[T.StructField], text: Column, corrupt_column: str, whole: Column | None,
            typed) -> Column:
    """Struct of checked fields plus the corrupt column. ``typed(value, type)`` gives a
    field's value and whether it fits. The loose parse is evaluated once."""
    def verdict(r: Column) -> Column:
        checked = [(f.name, *typed(r[f.name], f.dataType)) for f in fields]
        good = r.isNotNull() & r[corrupt_column].isNull()
        for test in [fits for _, _, fits in checked if fits is not None] + ([whole] if whole is not None else []):
            good = good & test
        return F.struct(*[value.alias(name) for name, value, _ in checked],
                        F.when(~F.coalesce(good, F.lit(False)), text).alias(corrupt_column))
    return F.element_at(F.transform(F.array(loose), verdict), 1)


def parse_csv(text: Column | str, schema: T.StructType, options: dict[str, str]) -> Column:
    """Struct of typed fields plus the corrupt column, parsed from one CSV record."""
    text = F.col(text) if isinstance(text, str) else text
    corrupt_column = options["columnNameOfCorruptRecord"]
    fields = [f for f in as_nullable(schema).fields if f.name != corrupt_column]
    loose = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else f.dataType)
                          for f in fields])

    def typed(value: Column, dtype: T.DataType):
        if not isinstance(dtype, (T.DoubleType, T.FloatType)):
            return value, None
        decimal = value.rlike(DECIMAL_DOUBLE)
        return F.when(decimal, value.try_cast(dtype)), value.isNull() | decimal

    return _parsed(F.from_csv(text, to_ddl(with_corrupt_column(loose, corrupt_column)), options), fields, text,
                   corrupt_column, None, typed)


def whole_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value: put first in an array, it must leave the element after it readable."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), "array<struct<_end:int>>", STRICT_JSON)
    loose = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), "array<variant>", STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1))["_end"] == 1), F.size(loose) == 2, F.lit(False))


def whole_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), "array<struct<_end:int>>", STRICT_JSON)
    return text.rlike(r"^\s*\{") & F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1))["_end"] == 1), F.lit(False))


def _loose_json(dtype: T.DataType) -> T.DataType:
    """Text fields as variants, which keep the JSON type; time fields as text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _loose_json(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_loose_json(dtype.elementType))
    if isinstance(dtype, (T.StringType, T.TimestampType, T.DateType)):
        return T.VariantType()
    return dtype


def parse_json(text: Column | str, schema: T.StructType, timestamp_pattern: str | Sequence[str],
               date_pattern: str = config.JSON_DATE_PATTERN, corrupt_column: str = config.CORRUPT_COLUMN) -> Column:
    """Struct of typed fields plus the corrupt column, parsed from one JSON object.

    The text NULL is no null. Text and time fields must hold JSON strings; a time field's
    text must match its pattern, or one of several.
    """
    text = F.col(text) if isinstance(text, str) else text
    times = [timestamp_pattern] if isinstance(timestamp_pattern, str) else list(timestamp_pattern)

    def typed(value: Column, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            inner = [(f.name, *typed(value[f.name], f.dataType)) for f in dtype.fields]
            fits = F.lit(True)
            for test in [t for *_, t in inner if t is not None]:
                fits = fits & test
            return F.when(value.isNotNull(), F.struct(*[v.alias(n) for n, v, _ in inner])), value.isNull() | fits
        if isinstance(dtype, T.ArrayType):
            return (F.transform(value, lambda x: typed(x, dtype.elementType)[0]),
                    value.isNull() | F.forall(value, lambda x: F.coalesce(typed(x, dtype.elementType)[1], F.lit(True))
                                              if typed(x, dtype.elementType)[1] is not None else F.lit(True)))
        if not isinstance(dtype, (T.StringType, T.TimestampType, T.DateType)):
            return value, None
        missing = value.isNull() | F.is_variant_null(value)
        held = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        if isinstance(dtype, T.StringType):
            return held, missing | held.isNotNull()
        patterns = times if isinstance(dtype, T.TimestampType) else [date_pattern]
        found = F.coalesce(*[F.try_to_timestamp(held, F.lit(p)) for p in patterns]).cast(dtype)
        return found, missing | found.isNotNull()

    fields = [f for f in as_nullable(schema).fields if f.name != corrupt_column]
    loose = with_corrupt_column(_loose_json(T.StructType(fields)), corrupt_column)
    options = STRICT_JSON | {"columnNameOfCorruptRecord": corrupt_column}
    # An object that was parsed ends with a brace. If the text's only one is its last character, nothing follows the object.
    flat = F.instr(text, "}") == F.length(text)
    whole = F.when(flat, text.rlike(r"^\s*\{")).otherwise(whole_object(text))
    return _parsed(F.from_json(text, loose, options), fields, text, corrupt_column, whole, typed)


def period_of_path(path: Column | str) -> Column:
    """The six-digit ``yyyyMM`` folder segment of a file name, or null."""
    c = F.col(path) if isinstance(path, str) else path
    seg = F.regexp_extract(c, r"(?:^|/)(\d{6})/", 1)
    return F.when(seg != "", seg)


def month_of(ts: Column | str) -> Column:
    """``yyyyMM`` of a timestamp in the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyyMM")


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius 6371000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * config.EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def once(*named: Column) -> Column:
    """Generator yielding one row whose columns are the given (aliased) expressions.

    Selecting a parse through ``once`` evaluates it exactly once per row: filters
    on the parsed fields stay above the generator instead of being pushed below
    it with the parse copied into every predicate.
    """
    return F.inline(F.array(F.struct(*named)))
