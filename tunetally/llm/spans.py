"""Find and replace text spans by code point offset, using only column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetally.llm.columns import let, exclusive_scan

_CONTEXT_CHARS = 48
_BYTE_ORDER_MARK = "\N{BOM}".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`.

    Each match has a `start`, an exclusive `end`, a `value`, and `before` and `after` context.
    The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(values[i])).alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            exclusive_scan(lengths, lambda acc, length: acc + length), build_match
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, which must be sorted by `start`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(utf32_bytes: Column, ends: Column) -> Column:
        """Rebuild the text from UTF-32, whose fixed width allows slicing without a scan."""

        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, max_prev_end: Column) -> Column:
            replaced = F.concat(
                slice_text(max_prev_end, span["start"]), replacement(span)
            )
            return F.when(span["start"] >= max_prev_end, replaced)

        segments = F.zip_with(
            spans,
            exclusive_scan(ends, lambda acc, end: F.greatest(acc, end)),
            build_segment,
        )
        return F.concat(
            F.array_join(segments, ""), slice_text(F.array_max(ends), F.length(text))
        )

    rewritten = let(
        F.encode(text, "UTF-32"), lambda encoded: rewrite(encoded, spans["end"])
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
