"""Column expressions for strings and arrays, all evaluated in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_32_MASK = (1 << 32) - 1
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SCAN_BLOCK = 256


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host (first `://` to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (end of the host to `?` or `#`); empty if the URL has no `://`."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def document_key() -> Column:
    """Build a non-null key from `doc_id` and `text` that distinguishes texts sharing an id."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def pack(code: Column, position: Column) -> Column:
    """Pack a 64-bit hash's upper half and a position into a long that sorts in that order."""
    return code.bitwiseAND(~_LOW_32_MASK).bitwiseOR(position.cast("long"))


def unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_LOW_32_MASK).cast("int")


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending copies the array, so the scan runs in blocks to stay efficient on long arrays.
    """

    def scan(block: Column, initial: Column) -> Column:
        all_but_last = F.slice(block, 1, F.greatest(F.size(block) - 1, F.lit(0)))
        return F.aggregate(
            all_but_last,
            F.array(initial),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return let(
            scan(totals, F.lit(0)),
            lambda starts: F.flatten(
                F.transform(blocks, lambda block, i: scan(block, starts[i]))
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        num_blocks = F.ceil(F.size(array) / _SCAN_BLOCK).cast("int")
        return F.transform(
            indexes(num_blocks),
            lambda i: F.slice(array, i * _SCAN_BLOCK + 1, _SCAN_BLOCK),
        )

    return let(let(values, split_into_blocks), scan_blocks)
