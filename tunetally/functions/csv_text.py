"""Column expressions for the CSV dialect used by input files.

Lines end in LF or CRLF, empty lines are skipped and records cannot span lines. Fields are
comma-delimited; double-quoted fields may contain commas and doubled quotes. Nothing is trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_HEADER_PATTERN = r"(?s)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)"


def lines(text: Column) -> Column:
    """Split `text` into non-empty lines without line terminators."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_quoted_lines(text: Column) -> Column:
    """Split like `lines`, but allow line breaks in quoted fields, as found in output files."""
    return F.regexp_extract_all(text, F.lit(r'(?:[^"\r\n]++|"[^"]*+")++'), 0)


def join_fields(fields: list[Column]) -> Column:
    """Build a CSV line, quoting as needed. Nulls become empty fields; empty strings are quoted."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    return F.concat_ws(",", *map(format_field, fields))


def header_line(content: Column) -> Column:
    """Return a file's first non-empty line without the byte-order mark, or null if it has none."""
    return F.nullif(F.regexp_extract(content, _HEADER_PATTERN, 1), F.lit(""))


def strip_header(content: Column) -> Column:
    """Return the file content after the header line."""
    return F.regexp_replace(content, _HEADER_PATTERN, "")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, unescaped).otherwise(field)


def names(header: Column) -> Column:
    """Parse the column names from a header line."""
    return F.transform(split_raw_fields(header), unquote)
