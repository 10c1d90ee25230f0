"""Read daily download archives: one ``YYYY-MM-DD.csv`` per day, with a version ID and download count per row.

The date appears only in the file name. A large daily archive may be a directory of that name containing
multiple part files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidLayoutError, MalformedFileError
from tallyhouse.files import Location
from tallyhouse.functions.times import DATE_PATTERN
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.sources.headers import read_header

COLUMNS = ("version_id", "downloads")
FILE_SCHEMA = ", ".join(f"{name} bigint" for name in COLUMNS)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Disable enforceSchema so that a header mismatch fails the job instead of silently swapping columns.
_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}


def parse_date_from_name(name: Column | str) -> Column:
    """Parse the date from a name such as ``2024-06-01.csv``, returning null if it does not match."""
    matches_format = F.endswith(name, F.lit(".csv")) & (
        F.octet_length(name) == len("YYYY-MM-DD.csv")
    )
    return F.when(matches_format, F.substring_index(name, ".csv", 1)).try_cast("date")


def parse_date_from_path(path_col: str) -> Column:
    """Parse the date from the file name, falling back to its parent directory. Runs per row, so avoids regexes."""
    folder = F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)
    return F.coalesce(
        parse_date_from_name(F.substring_index(path_col, "/", -1)),
        parse_date_from_name(folder),
    )


class DailyArchives:
    """Reader for a directory of daily download files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def days(self) -> set[dt.date]:
        """Return the dates that have an archive, including header-only files."""
        matches = (
            re.fullmatch(rf"({DATE_PATTERN})\.csv", entry.name)
            for entry in self.folder.children()
        )
        return {dt.date.fromisoformat(match[1]) for match in matches if match}

    def read(self, days: Collection[dt.date], fixed_header: bool = False) -> DataFrame:
        """Read the archives for the given days and add a ``date`` column. No other files are opened.

        Columns are resolved from each day's header, and extra columns are ignored. Days with the same header
        share a scan. With ``fixed_header``, a header that differs from ``FILE_SCHEMA`` fails the job instead.
        """
        missing_days = sorted(set(days) - self.days())
        if missing_days:
            raise InvalidLayoutError(
                f"{self.folder} has no file for {', '.join(map(str, missing_days))}"
            )
        if not days:
            return create_literal_df(self.spark, [], f"{FILE_SCHEMA}, date date")
        paths = defaultdict(list)
        for file in self._files(days):
            paths[FILE_SCHEMA if fixed_header else _get_file_schema(file)].append(
                file.path
            )
        return union_all(
            _with_file_date(self.spark.read.csv(paths[schema], schema, **_OPTIONS))
            for schema in paths
        )

    def stream(self) -> DataFrame:
        """Stream rows from new files and add a ``date`` column. Headers must match ``FILE_SCHEMA``.

        Only top-level daily entries are matched, so each day has a single path and is read once, even if
        redelivered. Each day must be delivered atomically, for example by renaming it into the directory.
        """
        return _with_file_date(self._arriving("csv", FILE_SCHEMA))

    def arriving_days(self) -> DataFrame:
        """Stream the ``date`` of each file that ``stream`` would read, without opening the files."""
        return self._arriving("binaryFile", _LISTING_SCHEMA).select(
            parse_date_from_path("path").alias("date")
        )

    def volumes(self, days: Collection[dt.date]) -> DataFrame:
        """Return ``row_count`` and ``bytes`` for each requested day that has an archive."""
        days = self.days().intersection(days)
        files = self.spark.read.load(
            [file.path for file in self._files(days)], "binaryFile", **_OPTIONS
        )
        sizes = files.groupBy(parse_date_from_path("path").alias("date")).agg(
            F.sum("length").alias("bytes")
        )
        counts = self.read(days).groupBy("date").agg(F.count("*").alias("row_count"))
        return sizes.join(counts, "date", "left").fillna(0, "row_count")

    def _arriving(self, file_format: str, schema: str) -> DataFrame:
        # The default maxFileAge would skip files modified more than a week before the newest file.
        reader = self.spark.readStream.options(**_OPTIONS, maxFileAge="36500d")
        return reader.load(f"{self.folder}/????-??-??.csv", file_format, schema)

    def _files(self, days: Collection[dt.date]) -> list[Location]:
        return [self.folder / f"{day}.csv" for day in sorted(set(days))]


def compute_daily_volumes(df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and ``bytes`` per date that the archive rows would have as daily CSV files."""
    header_bytes = len("version_id,downloads\n")
    line_bytes = F.octet_length(
        F.concat("version_id", F.lit(","), "downloads", F.lit("\n"))
    )
    return df.groupBy("date").agg(
        F.count("*").alias("row_count"),
        (F.sum(line_bytes) + header_bytes).alias("bytes"),
    )


def _get_file_schema(file: Location) -> str:
    column_names = read_header(file).names
    if missing_columns := [name for name in COLUMNS if name not in column_names]:
        raise MalformedFileError(
            f"the header of {file} lacks {', '.join(missing_columns)}"
        )
    return ", ".join(
        f"`{name}` {'bigint' if name in COLUMNS else 'string'}" for name in column_names
    )


def _with_file_date(df: DataFrame) -> DataFrame:
    return df.select(
        *COLUMNS, parse_date_from_path("_metadata.file_path").alias("date")
    )
