"""Reader and writer options that let text file formats round-trip without data loss."""

import uuid

from dueboard.functions.payloads import JSON_OPTIONS

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {**_TIMESTAMP_OPTIONS, **JSON_OPTIONS},
    # RFC 4180 quoting. A null is an empty field, and an empty string is a pair of quotes.
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for 'parquet', 'csv' or 'json'."""
    return dict(_FORMAT_OPTIONS[file_format])


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for files written with ``write_options``."""
    options = write_options(file_format)
    if file_format == "csv":
        # The reader converts values equal to nullValue to null. The default is the empty string,
        # so use a random sentinel to preserve empty strings.
        options["nullValue"] = uuid.uuid4().hex
    return options
