import csv
import datetime as dt
import gzip
import io
import random
import re

import pytest

from tallyhouse.errors import InvalidLayoutError, MalformedFileError
from tallyhouse.sources.archives import DailyArchives, compute_daily_volumes
from tallyhouse.sources.dump import find_sources, read_dump_csv
from tallyhouse.sources.inference import infer_types, with_inferred_types
from tests.odd_registry import TEXTS
from tests.support import day, final_plan, collect_sorted_rows, write_archives

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}


def write_csv(path, rows, line_end="\n", encoding="utf-8") -> str:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.fixture(params=["one file", "split", "many parts", "compressed"])
def read(request, spark, settings, tmp_path):
    """Return a function that writes CSV text in the parametrized file layout and reads it back."""

    def write_and_read(text: str):
        content = text.encode(errors="surrogateescape")
        header = text.partition("\n")[0]
        if request.param == "compressed":
            (tmp_path / "0.csv.gz").write_bytes(gzip.compress(content))
        else:
            (tmp_path / "0.csv").write_bytes(content)
        for part in range(1, 6) if request.param == "many parts" else ():
            (tmp_path / f"{part}.csv").write_text(f"{header}\n")
        return read_dump_csv(spark, str(tmp_path))

    split_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionNum": "8",
    }
    split_conf |= TINY_SPLITS
    with settings(split_conf if request.param == "split" else {}):
        yield write_and_read


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_edge_case_strings(read, line_end):
    rng, buffer = random.Random(1), io.StringIO()
    texts = TEXTS + [
        "\n\n",
        "x\n" * 400,
        '1,"a","b"\n2,c,d\r\n' * 30,
        "id,a,b\nid,a,b",
        "ab\uffffcd",
        "a\x00b",
        '""',
    ]
    rows = [(f"{i:03}", rng.choice(texts), rng.choice(texts)) for i in range(80)] + [
        ("id", "a", "b")
    ]
    csv.writer(buffer, lineterminator=line_end).writerows([("id", "a", "b"), *rows])
    assert collect_sorted_rows(read(buffer.getvalue())) == [
        tuple(text or None for text in row) for row in rows
    ]


@pytest.mark.parametrize("other", ["x", '"x\ny"'])
def test_single_column_csv_preserves_blank_records(read, other):
    assert collect_sorted_rows(read(f"name\n \n\n{other}")) == [
        (" ",),
        (other.strip('"'),),
        (None,),
    ]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record",
    [
        "3,too,many",
        "3",
        '3,"never closed',
        '3,"a"b"c"',
        '1,5" disk',
        '1,5" disk\n3,3" disk',
        '3,a,"",b"c"',
        "3,\udcff",
    ],
)
def test_malformed_record_fails_read_despite_column_pruning(read, record):
    for valid_field in ("x", '"x\ny"'):
        with pytest.raises(Exception, match="malformed"):
            read(f"id,a\n{record}\n1,{valid_field}\n" + "2,good\n" * 99).select(
                "id"
            ).collect()


def test_only_records_spanning_split_boundaries_are_shuffled(spark, settings, tmp_path):
    for text, expected_shuffles in (('a "b", c', 0), ("a\nb\nc", 1)):
        rows = [(f"{i:03}", text) for i in range(200)]
        with settings(TINY_SPLITS):
            df = read_dump_csv(
                spark, write_csv(tmp_path / "t.csv", [("id", "a"), *rows])
            )
            assert collect_sorted_rows(df) == rows
            assert df.rdd.getNumPartitions() > 10
            assert (
                re.findall(r"Exchange \w+\((\w+)", final_plan(df))
                == ["cut"] * expected_shuffles
            )


@pytest.mark.parametrize("split_bytes", ["128m", "1m"])
def test_reads_ten_megabyte_record_without_truncation(
    spark, settings, tmp_path, split_bytes
):
    readme = 'A line with "quotes", commas and some more filler.\n' * 195_000
    path = write_csv(
        tmp_path / "t.csv", [("id", "readme"), ("1", readme), ("2", "short")]
    )
    with settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_sorted_rows(read_dump_csv(spark, path)) == [
            ("1", readme),
            ("2", "short"),
        ]


def test_reads_very_long_header(spark, tmp_path):
    columns = ["a" * 50_000, "b" * 50_000]
    df = read_dump_csv(spark, write_csv(tmp_path / "t.csv", [columns, ("1", "2")]))
    assert (df.columns, collect_sorted_rows(df)) == (columns, [("1", "2")])


def test_part_files_require_matching_headers(spark, tmp_path):
    write_csv(tmp_path / "1.csv", [("a", "b"), ("1", "x\ny")], encoding="utf-8-sig")
    write_csv(tmp_path / "2.csv", [("a", "b")], "\r\n")
    assert collect_sorted_rows(read_dump_csv(spark, str(tmp_path))) == [("1", "x\ny")]
    write_csv(tmp_path / "3.csv", [("b", "a"), ("a", "b")])
    with pytest.raises(MalformedFileError, match="header"):
        read_dump_csv(spark, str(tmp_path))


@pytest.mark.parametrize("kept_bytes", [5, -5000, -4])
def test_truncated_gzip_file_fails_read(spark, tmp_path, kept_bytes):
    content = gzip.compress("".join(f"{i}\n" for i in range(20_000)).encode())
    (tmp_path / "t.csv.gz").write_bytes(content[:kept_bytes])
    with pytest.raises(Exception, match="t.csv.gz"):
        read_dump_csv(spark, str(tmp_path / "t.csv.gz")).collect()


def test_source_names_strip_all_extensions_and_must_be_unique(spark, tmp_path):
    (data_dir := tmp_path / "snapshot" / "data").mkdir(parents=True)
    for name in ("crates.csv.gz", "users.2025.csv", "schema.sql"):
        (data_dir / name).touch()
    assert find_sources(spark, str(tmp_path)).keys() == {"crates", "users"}
    (data_dir / "crates.csv").touch()
    with pytest.raises(InvalidLayoutError, match="same source"):
        find_sources(spark, str(tmp_path))


@pytest.mark.parametrize("snapshots", [[], ["one", "two"]])
def test_dump_requires_exactly_one_snapshot(spark, tmp_path, snapshots):
    for name in snapshots:
        (tmp_path / name / "data").mkdir(parents=True)
    with pytest.raises(InvalidLayoutError, match="snapshot folders"):
        find_sources(spark, str(tmp_path))


def test_inferred_type_must_match_every_non_empty_value(frame):
    columns = {
        "boolean": ["t", "FALSE", ""],
        "bigint": ["+1", "-9223372036854775808", None],
        "double": ["1", "9223372036854775808", "-.5e3"],
        "date": ["2024-02-29", "2025-01-01", None],
        "timestamp": ["2024-01-01 01:00:00+02", "2024-01-01 00:00:00.25", None],
        "string_padded": ["1", " 2", "3"],
        "string_no_day": ["2024-02-30", None, None],
        "string_mixed": ["2024-01-01", "2024-01-01 00:00:00", None],
        "string_line_end": ["1\n", None, None],
        "string_missing": [None, "", None],
    }
    df = frame(
        ", ".join(f"`{name}` string" for name in columns), zip(*columns.values())
    )
    inferred = {
        row.column_name: (row.inferred_type, row.present_values)
        for row in infer_types({"t": df}).collect()
    }
    assert inferred == {
        name: (name.partition("_")[0], sum(map(bool, values)))
        for name, values in columns.items()
    }
    typed_row = with_inferred_types(df).first()
    assert typed_row[:5] == (
        True,
        1,
        1.0,
        day("2024-02-29"),
        dt.datetime(2023, 12, 31, 23),
    )


def test_type_inference_matches_for_typed_and_string_columns(spark):
    typed_df = spark.range(-1, 2).selectExpr(
        "id",
        "bigint(NULL) AS absent",
        "make_date(2024, 1, id + 2) AS near",
        "make_date(9999 + id, 1, 1) AS far",
    )
    string_df = typed_df.selectExpr(
        *(f"string({name}) AS {name}" for name in typed_df.columns)
    )
    assert collect_sorted_rows(infer_types({"t": typed_df})) == collect_sorted_rows(
        infer_types({"t": string_df})
    )


def test_archives_derive_date_from_filename_and_read_only_requested_files(
    spark, tmp_path
):
    archives = write_archives(
        spark,
        tmp_path,
        {"2024-01-01": [(1, -5), (1, -5)], "2024-01-02": [], "2024-01-03": [(2, 0)]},
    )
    # This file is intentionally malformed, so reading it would fail.
    (tmp_path / "2024-01-04.csv").write_text("not,an,archive\n")
    requested_dates = [day("2024-01-01"), day("2024-01-02")]
    assert (
        collect_sorted_rows(archives.read(requested_dates))
        == [(1, -5, day("2024-01-01"))] * 2
    )
    assert (
        collect_sorted_rows(archives.read([]))
        == collect_sorted_rows(archives.volumes([]))
        == []
    )
    volumes_df = archives.volumes(requested_dates + [day("2023-01-01")]).select(
        "date", "row_count", "bytes"
    )
    assert collect_sorted_rows(volumes_df) == [
        (requested_dates[0], 2, 31),
        (requested_dates[1], 0, 21),
    ]
    assert collect_sorted_rows(
        compute_daily_volumes(archives.read(requested_dates))
    ) == [(requested_dates[0], 2, 31)]
    with pytest.raises(InvalidLayoutError, match="2024-01-05"):
        archives.read([day("2024-01-05")])


def test_reads_all_rows_from_directory_with_one_file_per_core(spark, tmp_path):
    rows = [
        (f"{i:03}", ' a "b", \\') for i in range(spark.sparkContext.defaultParallelism)
    ]
    for row in rows:
        write_csv(tmp_path / f"{row[0]}.csv", [("id", "a"), row])
    assert collect_sorted_rows(read_dump_csv(spark, str(tmp_path))) == rows


def test_reads_daily_archive_from_directory_of_part_files(spark, tmp_path):
    (tmp_path / "2024-01-01.csv").mkdir()
    for part in (1, 2):
        write_csv(
            tmp_path / "2024-01-01.csv" / f"part-{part}.csv",
            [("version_id", "downloads"), (part, 9)],
        )
    archives = DailyArchives(spark, str(tmp_path))
    assert collect_sorted_rows(archives.read(archives.days())) == [
        (1, 9, day("2024-01-01")),
        (2, 9, day("2024-01-01")),
    ]


def test_archive_columns_are_resolved_by_name_per_file(spark, tmp_path):
    archives = write_archives(spark, tmp_path, {"2024-01-01": [(1, 9)]})
    write_csv(
        tmp_path / "2024-01-02.csv",
        [("downloads", "date", "version_id"), (9, "ignored", 1)],
    )
    assert collect_sorted_rows(archives.read(archives.days())) == [
        (1, 9, day("2024-01-01")),
        (1, 9, day("2024-01-02")),
    ]
    write_csv(tmp_path / "2024-01-03.csv", [("version_id", "count"), (1, 9)])
    with pytest.raises(MalformedFileError, match="2024-01-03.csv lacks downloads"):
        archives.read(archives.days())


def test_part_files_with_mismatched_column_order_fail_read(spark, tmp_path):
    (tmp_path / "2024-01-01.csv").mkdir()
    write_csv(tmp_path / "2024-01-01.csv/1.csv", [("version_id", "downloads"), (1, 9)])
    write_csv(tmp_path / "2024-01-01.csv/2.csv", [("downloads", "version_id"), (9, 1)])
    with pytest.raises(Exception, match="header"):
        DailyArchives(spark, str(tmp_path)).read([day("2024-01-01")]).collect()
