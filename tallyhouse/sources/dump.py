"""Read a database dump laid out as ``ROOT/SNAPSHOT/data/SOURCE.csv`` or ``SOURCE.csv.gz``.

Files are comma-delimited UTF-8 with a header. Quotes are escaped by doubling, and backslashes are
literal. A source may also be a directory of such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidLayoutError
from tallyhouse.files import Location
from tallyhouse.sources.headers import read_header
from tallyhouse.sources.records import read_records

# Matches an RFC 4180 field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def find_sources(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each source name (up to the first dot) to its path. The root must contain exactly one snapshot directory."""
    snapshots = [
        entry for entry in Location(spark, root).children() if entry.is_folder()
    ]
    if len(snapshots) != 1:
        raise InvalidLayoutError(
            f"{root} holds {len(snapshots)} snapshot folders instead of one"
        )
    data_dir, paths = snapshots[0] / "data", {}
    for entry in data_dir.children():
        if (
            ".csv" in entry.name
            and (
                first_path := paths.setdefault(entry.name.partition(".")[0], entry.path)
            )
            != entry.path
        ):
            raise InvalidLayoutError(f"{first_path} and {entry} are the same source")
    if not paths:
        raise InvalidLayoutError(f"{data_dir} holds no CSV files")
    return paths


def read_dump_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump CSV as string columns named by the header. Empty values become null; others are unchanged.

    Validation is the same for every file size and layout: each record must have as many fields as the header,
    and each field must be fully quoted or contain no quotes. A malformed record fails the job regardless of
    which columns are selected. Blank lines are read as null in single-column files and skipped otherwise.
    """
    source = Location(spark, path)
    header = read_header(source)
    num_columns = len(header.names)
    records = read_records(source, header.line)
    # Append an empty sentinel field, which the regex reaches only if all preceding fields are well formed.
    fields_sql = f"""IF(contains(text, '"'), regexp_extract_all(text || ',"",', r'{_FIELD_PATTERN}'), split(text || ',""', ','))"""
    is_valid_sql = f"""size(fields) = {num_columns + 1} AND is_valid_utf8(text)
        AND octet_length(concat_ws(',', fields)) = octet_length(text) + 3"""
    error_message = F.concat(
        F.lit(f"{path} has a malformed record: "),
        F.expr("make_valid_utf8(left(text, 200))"),
    )
    return (
        (records.filter("text != ''") if num_columns > 1 else records)
        # Use a generator to evaluate the expression once; a plain alias would be re-evaluated for each reference.
        .selectExpr("text", f"explode(array({fields_sql})) AS fields")
        .filter(F.assert_true(F.expr(is_valid_sql), error_message).isNull())
        .selectExpr(*(_unquote_sql(f"fields[{i}]") for i in range(num_columns)))
        .toDF(*header.names)
    )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""
