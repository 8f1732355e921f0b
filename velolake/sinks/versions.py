"""Datasets whose canonical and error zones change together, in numbered versions.

``{root}/{product}/{name}/data`` has a folder for each run, with both zones written by one job.
``.../log`` has one small file for each change, which lists the folders of every delivery that
the dataset holds from then on. The newest file tells what is current, so creating it
switches both zones at one moment. A run that stops before that leaves files that no
version names, and readers of earlier versions never see theirs change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake import config

ZONES = (config.CANONICAL, config.ERROR)
_ENTRY = "entry int, version int, delivery string, run string, parts map<string,string>"


def versioned_path(root: str, product: str, name: str) -> str:
    return f"{root.rstrip('/')}/{product}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _put_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a file with this text at one moment; fails if it exists, as when another run was faster."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    stream = draft.getFileSystem(conf).create(draft, False)
    stream.writeBytes(text)
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(draft, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))


def log(spark: SparkSession, path: str) -> list[Row]:
    """All changes of a dataset in their order: ``entry``, ``version``, ``delivery``, ``run`` and ``parts`` (a folder for each delivery)."""
    if not _exists(spark, f"{path}/log"):
        return []
    return sorted(spark.read.schema(_ENTRY).json(f"{path}/log").collect(), key=lambda e: e["entry"])


def _append(spark: SparkSession, path: str, entries: Sequence[Row], version: int, delivery: str, run: str, parts: dict[str, str]) -> Row:
    entry = Row(entry=entries[-1]["entry"] + 1 if entries else 1, version=version, delivery=delivery, run=run, parts=parts)
    _put_once(spark, f"{path}/log/{entry['entry']:08d}.json", json.dumps(entry.asDict()))
    return entry


def _folder(delivery: str) -> str:
    # A prefix keeps an empty name from becoming Spark's folder for nulls.
    return f"delivery=d{delivery}"


def publish(records: DataFrame, path: str, deliveries: Iterable[str] | None = None, delivery: Column | None = None, run: str | None = None) -> None:
    """Write all records once, split by the corrupt column, and make them current.

    Without ``deliveries`` one new version replaces the whole dataset. With them each makes a version, in the order given, in which
    only the records of that ``delivery`` are replaced. A delivery that the same ``run`` has
    published already is left out, so a rerun after a stop publishes the rest only.
    """
    spark, run = records.sparkSession, run or uuid.uuid4().hex
    entries = log(spark, path)
    whole = deliveries is None
    done = {e["delivery"] for e in entries if e["run"] == run}
    todo = [""] if whole else [d for d in deliveries if d not in done]
    if not todo:
        return
    name = F.lit("") if whole else delivery
    data = f"{path}/data/{uuid.uuid4().hex}"
    zone = F.when(F.col(config.CORRUPT_COLUMN).isNull(), config.CANONICAL).otherwise(config.ERROR)
    chosen = records if whole else records.where(name.isin(todo))
    placed = chosen.withColumn("delivery", F.concat(F.lit("d"), name)).withColumn("zone", zone)
    placed.write.partitionBy("delivery", "zone").parquet(data)
    nothing = spark.createDataFrame([], placed.drop("delivery", "zone").schema)
    for own in todo:
        for part in ZONES:
            if not _exists(spark, f"{data}/{_folder(own)}/zone={part}"):
                nothing.write.parquet(f"{data}/{_folder(own)}/zone={part}")
    for own in todo:
        parts = {} if whole or not entries else dict(entries[-1]["parts"])
        parts[own] = f"{data}/{_folder(own)}"
        entries.append(_append(spark, path, entries, max((e["version"] for e in entries), default=0) + 1, own, run, parts))


def restore(spark: SparkSession, path: str, version: int) -> None:
    """Make an earlier version current again, in both zones. The next one published builds on it and gets a new number."""
    entries = log(spark, path)
    found = [e for e in entries if e["version"] == version]
    if not found:
        raise ValueError(f"{path} has no version {version}")
    _append(spark, path, entries, version, found[0]["delivery"], uuid.uuid4().hex, found[0]["parts"])


def folders(spark: SparkSession, path: str, zone: str, version: int | None = None) -> list[str]:
    """The Parquet folders that a zone consists of, in the current version or another."""
    entries = [e for e in log(spark, path) if version in (None, e["version"])]
    if not entries:
        raise ValueError(f"{path} has no version {version or ''}".rstrip())
    return [f"{folder}/zone={zone}" for folder in entries[-1]["parts"].values()]


def read(spark: SparkSession, path: str, zone: str = config.CANONICAL, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """All records of a zone, in the current version or another."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders(spark, path, zone, version))
