"""File formats and the options they need for a lossless write/read round trip."""

from __future__ import annotations

from dataclasses import dataclass, field

# Built from Unicode noncharacters. With the default nullValue, the CSV reader parses a quoted empty string as null.
_NULL_SENTINEL = chr(0xFFFF) + "null" + chr(0xFFFF)


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format. ``options`` apply to reads and writes, ``read_options`` to reads only."""

    name: str
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


def delimited(separator: str) -> FileFormat:
    """Return a delimited format with quoting. Nulls are written as empty fields and empty strings as ``""``."""
    options = {
        "sep": separator,
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
    }
    return FileFormat(
        "csv", options, {"multiLine": "true", "nullValue": _NULL_SENTINEL}
    )


PARQUET = FileFormat("parquet")
CSV_LINES = delimited(",")
JSON_LINES = FileFormat(
    "json", {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
)
