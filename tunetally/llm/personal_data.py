"""PII detection using format rules and bootstrapped context patterns.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. Every
candidate identifier is an instance, and its surrounding words form its patterns. In the bipartite
pattern-instance graph, a pattern's confidence reflects the fraction of its instances known to be of
one kind, and an instance takes the confidence of its best pattern. Iterating these two steps finds
identifiers that no rule matches, such as a local number after "call me on". See Agichtein and
Gravano, "Snowball: extracting relations from large plain-text collections" (2000).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import document_key, indexes, let, unique_column_name
from tunetally.llm.joins import broadcast_or_salted_join, join_on_document_key
from tunetally.llm.spans import find_matches, replace_spans
from tunetally.scratch import materialize

ITERATIONS = 3
MIN_CONFIDENCE = 0.6
# Score each pattern as if it had this many extra unlabeled instances, to penalize rare patterns.
_CONFIDENCE_SMOOTHING = 3
_MIN_INSTANCE_CHARS = 6
# Matches groups of digits, or a single token containing a digit or an at sign.
_INSTANCE_PATTERN = (
    r"(?=[A-Za-z0-9@+(])(?<![\p{L}\p{N}._%+@-])"
    r"(?:[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+|(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9@])"
    r"[A-Za-z0-9]*+(?:[._%+@-]++[A-Za-z0-9]++)*+"
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, i: Column) -> Column:
            digit = (F.ascii(F.substring(reversed_digits, i + 1, 1)) - ord("0")) * (
                1 + i % 2
            )
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        checksum = F.aggregate(indexes(F.length(reversed_digits)), F.lit(0), add_digit)
        return F.when(
            F.length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(F.reverse(_digits(value)), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


@dataclass(frozen=True)
class PiiFormat:
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    PiiFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def with_personal_data(
    docs: DataFrame,
    output: str = "spans",
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add the PII spans in each `text` as `output`, replacing any column of that name.

    A span has a `start` and an exclusive `end` in code points, a `kind`, and a `learnt` flag that
    is false for format matches. Spans can overlap. They are sorted by start, then in `PII_FORMATS`
    order, with learned spans last. Null and empty texts have no spans. All rows and other columns
    are preserved. `doc_id` may be null or duplicated, and duplicate texts add no evidence.
    """
    mentions = materialize(_extract_mentions(docs), "mentions")
    instances = _bootstrap(mentions, iterations, min_confidence)
    learned_span = _make_span(
        F.col("start"), F.col("end"), len(PII_FORMATS), F.col("kind")
    )
    spans_by_doc = broadcast_or_salted_join(mentions, instances, "value").groupBy(
        "document"
    )
    spans_by_doc = materialize(
        spans_by_doc.agg(F.collect_set(learned_span).alias(output)), "spans"
    )
    spans = F.concat(_find_format_spans(F.col("text")), F.coalesce(output, F.array()))
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("rank")
    )
    return join_on_document_key(docs.drop(output), spans_by_doc, "left").withColumn(
        output, sorted_spans
    )


def redact(
    docs: DataFrame,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder like `<EMAIL>`, keeping rows and columns.

    Overlapping spans produce one placeholder. Null texts and texts without spans are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    redacted = replace_spans(
        F.col("text"),
        F.col(spans_col),
        lambda span: F.format_string("<%s>", F.upper(span["kind"])),
    )
    with_spans = with_personal_data(docs, spans_col, iterations, min_confidence)
    return with_spans.withColumn("text", redacted).drop(spans_col)


def _find_format_spans(text: Column) -> Column:
    def find_spans(rank: int, pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            find_matches(text, pii_format.pattern),
            lambda match: pii_format.is_valid(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda m: _make_span(m["start"], m["end"], rank, F.lit(pii_format.kind)),
        )

    spans = F.concat(
        *(find_spans(rank, pii_format) for rank, pii_format in enumerate(PII_FORMATS))
    )
    return F.when(_may_hold_identifier(text), spans).otherwise(F.array())


def _make_span(start: Column, end: Column, rank: int, kind: Column) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
        F.lit(rank == len(PII_FORMATS)).alias("learnt"),
    )


def _may_hold_identifier(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return every instance occurrence with its context `patterns`, using `_` for the instance."""
    text = F.col("text")
    matches = F.explode_outer(
        F.when(_may_hold_identifier(text), find_matches(text, _INSTANCE_PATTERN))
    )
    mentions = docs.select(document_key().alias("document"), matches.alias("match"))
    mentions = mentions.select("document", "match.*").filter(
        F.length("value") >= _MIN_INSTANCE_CHARS
    )

    def get_context_word(side: str, position: int) -> Column:
        words = F.regexp_extract_all(F.lower(side), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.try_element_at(words, F.lit(position))

    base_pattern = F.concat(get_context_word("before", -1), F.lit(" _"))
    patterns = F.array(
        base_pattern,
        F.concat(get_context_word("before", -2), F.lit(" "), base_pattern),
        F.concat(base_pattern, F.lit(" "), get_context_word("after", 1)),
    )
    return mentions.withColumn("patterns", F.array_compact(patterns)).drop(
        "before", "after"
    )


def _bootstrap(
    mentions: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Return `value`, `kind` and `confidence` for each non-seed instance of a trusted pattern."""
    value = F.col("value")
    seed_kind = F.coalesce(
        *(
            F.when(
                value.rlike(rf"\A(?:{pii_format.pattern})\z"),
                F.when(pii_format.is_valid(value), pii_format.kind),
            )
            for pii_format in PII_FORMATS
        )
    )
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    edges = materialize(edges.withColumn("seed", seed_kind), "edges")
    instances = edges.select(
        "value", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence")
    )
    instances = instances.limit(0)
    total_confidence = None
    for _ in range(iterations):
        patterns = _score_patterns(
            broadcast_or_salted_join(edges, instances, "value", "left")
        )
        trusted_patterns = materialize(
            patterns.filter(F.col("confidence") >= min_confidence), "patterns"
        )
        candidates = broadcast_or_salted_join(
            edges.filter("seed IS NULL"), trusted_patterns, "pattern"
        )
        best_matches = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        instances = materialize(best_matches.select("value", "best.*"), "instances")
        previous_total = total_confidence
        total_confidence = instances.agg(F.round(F.sum("confidence"), 3)).first()[0]
        if total_confidence == previous_total:
            break
    return instances


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return each pattern's likeliest `kind`, with its smoothed instance share as `confidence`."""
    instance_confidence = F.when(F.col("seed").isNotNull(), 1.0).otherwise(
        F.coalesce("confidence", F.lit(0.0))
    )
    kind_stats = edges.groupBy("pattern", F.coalesce("seed", "kind").alias("kind")).agg(
        F.count("*").alias("instances"),
        F.sum(instance_confidence.cast("decimal(7,6)")).alias("belief"),
    )
    patterns = kind_stats.groupBy("pattern").agg(
        F.sum("instances").alias("instances"),
        F.max(F.struct("belief", "kind")).alias("best"),
    )
    confidence = F.col("best.belief").cast("double") / (
        F.col("instances") + _CONFIDENCE_SMOOTHING
    )
    return patterns.select("pattern", "best.kind", confidence.alias("confidence"))
