"""Parse lines, delimited fields and JSON from file contents stored in string columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n")


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def extract_header(text: Column) -> Column:
    """Return the first line without splitting the entire text."""
    return strip_carriage_return(F.substring_index(text, "\n", 1))


def record_count(text: Column) -> Column:
    """Count the non-empty lines after the header."""
    return F.regexp_count(text, F.lit(r"\n(?!\r?\n|\z)"))


def parse_header(header: Column, separator: str) -> Column:
    """Parse a header into unquoted column names. ``from_csv`` would need the count up front."""
    quoted_pattern = rf'"[^"]*+(?:""[^"]*+)*+"(?={separator}|\z)'
    field_pattern = f"{separator}({quoted_pattern}|[^{separator}]*+)"
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), header), F.lit(field_pattern), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_delimited_line(
    line: Column, field_names: Iterable[str], separator: str = ","
) -> Column:
    """Parse a delimited line into a struct. Empty or missing fields are null; extras are ignored.

    All fields are read as strings so that one malformed value does not invalidate the record.
    """
    schema = ", ".join(f"{name} string" for name in field_names)
    return F.from_csv(
        line, F.lit(schema), {"sep": separator, "escape": '"', "lineSep": "\n"}
    )


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a single JSON value of ``data_type``; return null if any part is invalid.

    Plain ``from_json`` returns partial results for malformed input and ignores trailing content.
    Wrapping the value in an envelope exposes these cases as a corrupt record or missing end marker.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"body":'), text, F.lit(',"ended":true}')),
        f"body {data_type}, ended boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope), lambda parsed: parsed.ended & parsed.corrupt.isNull()
    )
    return F.get(valid_envelopes, 0).body
