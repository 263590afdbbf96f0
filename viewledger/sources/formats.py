"""Reader and writer options for lossless round trips through text formats."""

from __future__ import annotations

from uuid import uuid4

# RFC 4180 quoting: quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_options(file_format: str) -> dict[str, str | bool]:
    """Return the writer options for `file_format`.

    JSON keeps null fields. CSV writes null as an empty field and an empty string as `""`.
    """
    return {"json": {"ignoreNullFields": False}, "csv": _CSV_OPTIONS}.get(
        file_format, {}
    )


def read_options(file_format: str) -> dict[str, str | bool]:
    """Return the reader options for files written with `write_options`."""
    # Spark substitutes `nullValue` for empty fields, then reads any matching value as null. Use a
    # unique sentinel so that `""` and real titles aren't also read as null.
    return (
        {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid4().hex}
        if file_format == "csv"
        else {}
    )
