"""String expressions for ids, names and object keys."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def split_artist_names(artists: Column) -> Column:
    """Split a `;`-delimited artist list into distinct, trimmed, non-empty names."""
    trimmed = F.transform(F.split(artists, ";"), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(trimmed, ""))


def url_decode_key(key: Column) -> Column:
    """Decode a form-encoded object key. Return null if a `%` is not followed by two hex digits."""
    return F.when(~key.rlike(r"%(?!\p{XDigit}{2})"), F.try_url_decode(key))


def key_to_path(key: Column) -> Column:
    """Convert an object key to a path relative to its base directory.

    Empty, `.` and `..` segments are escaped with a trailing `~`. Keys are untrusted input, so this
    prevents path traversal and collisions between keys.
    """
    return F.regexp_replace(key, r"(?<![^/])(\.{0,2}~*)(?![^/])", "$1~")


def path_to_key(path: Column) -> Column:
    """Convert a relative path back to its object key. Inverse of `key_to_path`."""
    return F.regexp_replace(path, r"(?<![^/])(\.{0,2}~*)~(?![^/])", "$1")


def path_in_bucket(bucket: Column, key: Column) -> Column:
    """Return an object's relative path in a layout with one directory per bucket."""
    return key_to_path(F.concat(F.url_encode(bucket), F.lit("/"), key))


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
