"""Strict base64 and JSON handling. Malformed input yields null instead of failing the job."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
    try_to_binary,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from dueboard.functions.columns import ColumnOrName, as_column
from dueboard.functions.text import wrap_text

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The default limit rejects documents with a string as long as a base64-encoded 15 MB file.
    "maxStringLen": str(2**31 - 1),
}

_END_SENTINEL = uuid.uuid4().hex


def encode_payload(content: ColumnOrName) -> Column:
    """Encode bytes as standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"), lit(""))


def decode_payload(text: ColumnOrName) -> Column:
    """Decode a standard base64 string to bytes, or return null if it is invalid.

    Spaces, tabs and line breaks are ignored, and trailing padding is optional.
    """
    text = as_column(text)
    stripped = regexp_replace(text, r"[ \t\r\n]+", "")
    has_valid_chars = text.rlike(r"\A[A-Za-z0-9+/= \t\r\n]*+\z")
    return when(has_valid_chars, try_to_binary(stripped, lit("base64")))


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object as a struct or string map; null unless it spans the entire input.

    ``from_json`` stops after the first value and ignores trailing content. The input is therefore
    parsed as the first element of a two-element array. The second element holds a random sentinel,
    which the input cannot forge, and confirms that the parser reached the end.
    """
    data_type = DataType.fromDDL(schema)
    is_map = isinstance(data_type, MapType)

    def extract_if_fully_parsed(elements: Column) -> Column:
        payload = get(elements, 0) if is_map else get(elements, 0).dropFields("_end")
        return when(get(elements, 1)["_end"] == _END_SENTINEL, payload)

    json_array = wrap_text("[", as_column(text), f',{{"_end":"{_END_SENTINEL}"}}]')
    element_type = data_type if is_map else data_type.add("_end", "string")
    # Binding the array to a lambda argument parses it once, however often it is referenced.
    parsed = array(from_json(json_array, ArrayType(element_type), JSON_OPTIONS))
    return get(transform(parsed, extract_if_fully_parsed), 0)
