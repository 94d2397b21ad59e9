"""Loading landed monthly files that may drift in schema, be damaged, or be missing.

Files are grouped by their footer schema; each group is read in one scan (so a thousand
files of one layout cost one scan, not a thousand), and the groups are stacked by column
name: names match ignoring case, a column some files lack is NULL in their rows, and types
widen (INT with BIGINT gives BIGINT, BIGINT with DOUBLE gives DOUBLE).

A file joins the others only when it is whole. One pass decodes every page of all files, leaving
off each file where it breaks, and compares the rows it got with those that the file's footer promises.
Files that are missing, don't open or break off are skipped and reported, with no rows of theirs
taken; any other failure, such as a refused login, is raised.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.sources.feeds import DEFAULT_PERIOD, FLEETS, SOURCE_FILE, Period, file_name
from tripmart.sources.storage import NOTHING_THERE

log = logging.getLogger(__name__)


@dataclass
class FileLoad:
    """Rows of the readable files, plus which files were read and which were skipped."""

    frame: DataFrame | None
    read: list[str] = field(default_factory=list)
    rows: dict[str, int] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)


def drift_union(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, NULL-filling absent columns and widening types."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def _file_label() -> Column:
    """The monthly file a row came from: the path element named like a monthly file (a
    file, or a folder of part files), else the data file's own name."""
    monthly = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+_\d{4}-\d{2}\.parquet)(/|$)", 1)
    return F.when(monthly != "", monthly).otherwise(F.col("_metadata.file_name"))


# Footers are read concurrently; each read is a small request to storage.
FOOTER_READERS = 16


def _is_damage(problem: Exception) -> bool:
    """Whether a read failed for what the file holds, not for want of access or connection."""
    return any(name in str(problem) for name in ("FAILED_READ_FILE", "ChecksumException"))


def _footer_schema(spark: SparkSession, path: str) -> tuple[StructType | None, str]:
    try:
        return spark.read.option("ignoreCorruptFiles", True).parquet(path).schema, ""
    except AnalysisException as problem:
        if problem.getCondition() not in NOTHING_THERE:
            raise
        return None, "missing" if problem.getCondition() == "PATH_NOT_FOUND" else "unreadable"
    except (PySparkException, Py4JJavaError) as problem:
        if not _is_damage(problem):
            raise
        return None, "unreadable"


def _of_path(file: str, paths: dict[str, str]) -> str:
    """The requested path that a data file is or lies under."""
    steps = unquote(urlparse(file).path).split("/")
    return next(paths[p] for p in ("/".join(steps[:i]) for i in range(len(steps), 0, -1)) if p in paths)


def _promised_rows(spark: SparkSession, paths: list[str], schema: StructType) -> dict[str, int]:
    """Rows by data file as their footers have it. Where one doesn't open, halves of ``paths`` are
    asked until those with such a file are left out."""
    try:
        files = spark.read.schema(schema).parquet(*paths).groupBy(F.col("_metadata.file_path").alias("file"))
        return {row["file"]: row["count"] for row in files.count().collect()}
    except (PySparkException, Py4JJavaError) as problem:
        if not _is_damage(problem):
            raise
        half = len(paths) // 2
        if not half:
            return {paths[0]: -1}
        return _promised_rows(spark, paths[:half], schema) | _promised_rows(spark, paths[half:], schema)


def whole_files(spark: SparkSession, paths: list[str], schema: StructType) -> dict[str, int]:
    """The rows of each of ``paths`` (of one schema) that can be read to its end. Page checksums are
    compared where the files have them."""
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", True).option("parquet.page.verify-checksum.enabled", True)
    files = reader.parquet(*paths).groupBy(F.col("_metadata.file_path").alias("file"))
    # The fingerprint is there to have every value read.
    decoded = files.agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*schema.names)).alias("fingerprint"))
    decoded = {row["file"]: row["rows"] for row in decoded.collect()}
    wanted = {unquote(urlparse(p).path).rstrip("/"): p for p in paths}
    whole, broken = dict.fromkeys(paths, 0), set()
    for file, rows in _promised_rows(spark, paths, schema).items():
        path = _of_path(file, wanted)
        whole[path] += rows
        if rows != decoded.get(file, 0):
            broken.add(path)
    return {path: rows for path, rows in whole.items() if path not in broken}


def load_files(spark: SparkSession, paths: list[str], tag_file: bool = True) -> FileLoad:
    """Read Parquet files with their own schemas, leaving out missing and damaged ones.

    With ``tag_file``, rows get ``source_file`` (the file's name) when the files carry no
    such column, so rows per file can be reported."""
    groups: dict[str, list[str]] = {}
    load = FileLoad(None)
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        footers = list(pool.map(lambda p: _footer_schema(spark, p), paths))
    for path, (schema, reason) in zip(paths, footers):
        if schema is None:
            load.skipped[path] = reason
        else:
            groups.setdefault(schema.json(), []).append(path)
    frames = []
    for schema_json, group in groups.items():
        schema = StructType.fromJson(json.loads(schema_json))
        whole = whole_files(spark, group, schema)
        load.skipped.update({p: "unreadable" for p in group if p not in whole})
        load.rows.update(whole)
        if not whole:
            continue
        df = spark.read.schema(schema).parquet(*whole)
        if tag_file and SOURCE_FILE not in [c.lower() for c in df.columns]:
            df = df.withColumn(SOURCE_FILE, _file_label())
        frames.append(df)
    for path, reason in load.skipped.items():
        log.warning("skipping %s (%s)", path, reason)
    load.read = [p for p in paths if p in load.rows]
    load.frame = drift_union(frames) if frames else None
    return load


def landed_paths(landing: str, fleet: str, period: Period = DEFAULT_PERIOD) -> list[str]:
    return [f"{landing.rstrip('/')}/{fleet}/{file_name(fleet, period.year, m)}" for m in period.file_months.get(fleet, ())]


def load_landed_feeds(
    spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD, fleets: tuple[str, ...] = FLEETS
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The period's files of each fleet from ``<landing>/<fleet>/``. Fleets with no readable
    file are reported and left out; the call fails only when no fleet can be read."""
    loads = load_fleets(spark, landing, period, fleets)
    skipped = {path: reason for load in loads.values() for path, reason in load.skipped.items()}
    skipped |= {f"{landing}/{fleet}": "no readable file" for fleet, load in loads.items() if load.frame is None}
    return {fleet: load.frame for fleet, load in loads.items() if load.frame is not None}, skipped


def load_fleets(
    spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD, fleets: tuple[str, ...] = FLEETS
) -> dict[str, FileLoad]:
    """What became of each fleet's files of the period; fails when not one of them can be read."""
    loads = {fleet: load_files(spark, landed_paths(landing, fleet, period)) for fleet in fleets}
    if all(load.frame is None for load in loads.values()):
        raise FileNotFoundError(f"no feed could be read under {landing}: {[load.skipped for load in loads.values()]}")
    return loads


def landed_files_load(
    spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD, fleets: tuple[str, ...] = FLEETS
) -> DataFrame:
    """Publish the whole files of the period as one view ``raw_<fleet>`` per fleet and say what became
    of every wanted file: ``fleet, source_file, status, row_count``.

    ``status`` is ``loaded``, ``missing`` or ``unreadable``; a skipped file adds no rows."""
    report = []
    for fleet, load in load_fleets(spark, landing, period, fleets).items():
        if load.frame is not None:
            load.frame.createOrReplaceTempView(f"raw_{fleet}")
        for path in landed_paths(landing, fleet, period):
            report.append((fleet, path.rsplit("/", 1)[1], load.skipped.get(path, "loaded"), load.rows.get(path, 0)))
    return spark.createDataFrame(report, "fleet string, source_file string, status string, row_count bigint")
