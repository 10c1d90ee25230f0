"""Read and parse CSV headers."""

from __future__ import annotations

import csv
from typing import NamedTuple

from tallyhouse.errors import InvalidLayoutError, MalformedFileError
from tallyhouse.files import Location


class Header(NamedTuple):
    line: str
    names: list[str]


def read_header(source: Location) -> Header:
    """Read the header of a file, or of the first file in a directory, without reading the whole file."""
    files = source.parts()
    if not files:
        raise InvalidLayoutError(f"{source} holds no files")
    try:
        line = files[0].first_line().decode("utf-8-sig").removesuffix("\r")
        column_names = next(csv.reader([line], strict=True))
    except (OSError, UnicodeDecodeError, csv.Error) as error:
        raise MalformedFileError(
            f"the header of {files[0]} is malformed: {error}"
        ) from None
    if not line.strip():
        raise MalformedFileError(f"{files[0]} has no header")
    return Header(line, column_names)
