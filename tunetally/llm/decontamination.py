"""Detect benchmark passages in training documents using winnowing.

See Schleimer et al., "Winnowing: local algorithms for document fingerprinting" (2003). Within each
run of words, the k-gram with the smallest hash is selected as a fingerprint. The selection depends
only on the run, so a document containing a benchmark window also has its fingerprint, while only
about a fifth of the document's k-grams need to be joined. Each match is extended to the full window
and compared word for word, so hash collisions never affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import (
    ascii_lower,
    document_key,
    indexes,
    let,
    null_to_empty,
    pack,
    unpack_hash,
    unpack_position,
)
from tunetally.llm.joins import (
    broadcast_or_salted_join,
    fits_broadcast,
    join_on_document_key,
)
from tunetally.scratch import materialize

WINDOW = 13
MIN_PERCENT = 5
# A sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_KGRAM_SIZE = 5
_BLOOM_FILTER_WORDS = 1 << 20


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Measure each document's (`doc_id`, `text`) overlap with `benchmark` (`item_id`, `text`).

    A window is `window` consecutive words of an item, or all words of a shorter item. A-Z are
    lowercased and ASCII punctuation separates words. Other input columns are ignored. Returns one
    row per input row, including duplicates and rows with a null id:

    - `n_words` and `n_hit`: the word count, and the number of words inside any matched window;
    - `spans`: the sorted matches as word positions, with `start` and exclusive `end`;
    - `item_ids`: the sorted, distinct ids of the matched items. An item with a null id counts
      towards `n_hit` but is not listed;
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Null and empty texts have no words in either input. An empty benchmark produces no matches.
    """
    overlaps = _find_overlaps(docs, benchmark, window).drop("n_words")
    n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        "doc_id", document_key().alias("document"), n_words.alias("n_words")
    )
    report = word_counts.join(overlaps, "document", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return report.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` flags, keeping all columns."""
    flagged = _find_overlaps(docs, benchmark, window).filter(
        _is_contaminated(min_percent)
    )
    return join_on_document_key(
        docs, materialize(flagged.select("document"), "contaminated"), "anti"
    )


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row for each `document` that contains a benchmark window."""
    windows = materialize(_benchmark_windows(benchmark, window), "windows")
    run_lengths = [run for (run,) in windows.select("run").distinct().collect()] or [
        window
    ]
    seeds = materialize(
        windows.select("fingerprint", "offset", "length").distinct(), "seeds"
    )
    fingerprints = _fingerprints(docs, run_lengths, window)
    if not fits_broadcast(windows):
        fingerprints = materialize(
            _apply_bloom_filter(fingerprints, seeds), "fingerprints"
        )

    start = F.col("position") - F.col("offset")
    passage_words = F.slice(
        "context", start - F.col("context_start") + 1, F.col("length")
    )
    candidates = (
        broadcast_or_salted_join(fingerprints, seeds, "fingerprint")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select(
            "document",
            "n_words",
            F.struct(
                start.alias("start"), (start + F.col("length")).alias("end")
            ).alias("span"),
            F.when(start >= 0, F.array_join(passage_words, " ")).alias("passage"),
        )
    )
    matches = broadcast_or_salted_join(
        candidates, windows.select("passage", "item_id"), "passage"
    )
    overlaps = matches.groupBy("document", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return overlaps.withColumn("n_hit", _covered(F.col("spans")).cast("long"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each window's `passage`, its `fingerprint` and the `offset` of that k-gram.

    A short item is winnowed over its first `run` words, where `run` is a power of two, so documents
    need only a few sets of fingerprints regardless of how much item lengths vary.
    """
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = indexes(F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("*", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start") + 1, window).alias("words")
    )
    length = F.size("words")
    run_lengths = [
        window,
        *(1 << bit for bit in reversed(range((window - 1).bit_length()))),
    ]
    candidates = [
        F.when(
            length >= run,
            F.struct(
                F.lit(run).alias("run"), _winnow(F.col("words"), run)[0].alias("packed")
            ),
        )
        for run in run_lengths
    ]
    return windows.withColumn("chosen", F.coalesce(*candidates)).select(
        "item_id",
        F.array_join("words", " ").alias("passage"),
        length.alias("length"),
        "chosen.run",
        unpack_hash(F.col("chosen.packed")).alias("fingerprint"),
        unpack_position(F.col("chosen.packed")).alias("offset"),
    )


def _fingerprints(docs: DataFrame, run_lengths: list[int], window: int) -> DataFrame:
    """Return each document's fingerprints with the surrounding words needed to extend a match."""
    tokenized = docs.select(
        document_key().alias("document"), _tokenize("text").alias("words")
    )
    hashes = F.array_distinct(
        F.concat(*(_winnow(F.col("words"), run) for run in run_lengths))
    )
    # With a plain explode, Spark would infer a filter and compute the fingerprints twice.
    exploded = tokenized.withColumn("chosen", hashes).withColumn(
        "packed", F.explode_outer("chosen")
    )
    position = unpack_position(F.col("packed"))
    context_start = F.greatest(position - window + 1, F.lit(0))
    return exploded.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        unpack_hash(F.col("packed")).alias("fingerprint"),
        position.alias("position"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window - 1).alias("context"),
    )


def _apply_bloom_filter(fingerprints: DataFrame, seeds: DataFrame) -> DataFrame:
    """Drop most fingerprints that are absent from the benchmark before the shuffle.

    Used when the benchmark is too large to broadcast. The Bloom filter has at most
    `_BLOOM_FILTER_WORDS` 64-bit words, regardless of the benchmark's size.
    """
    fingerprint = F.col("fingerprint")
    one = F.lit(1).cast("long")
    word_index = F.pmod(
        F.shiftright(fingerprint, 12), F.lit(_BLOOM_FILTER_WORDS)
    ).alias("word")
    low, high = (
        F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    mask = F.call_function("shiftleft", one, low).bitwiseOR(
        F.call_function("shiftleft", one, high)
    )
    bloom_filter = seeds.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    joined = fingerprints.select("*", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return joined.filter(F.col("bits").bitwiseAND(mask) == mask).drop("word", "bits")


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0
    )


def _winnow(words: Column, run_length: int) -> Column:
    """Return the leftmost minimum k-gram hash in each run of words, packed with its position."""
    k = min(_KGRAM_SIZE, run_length)
    kgram_hashes = F.transform(
        indexes(F.size(words) - k + 1),
        lambda i: pack(F.xxhash64(F.slice(words, i + 1, k)), i),
    )
    return let(
        kgram_hashes,
        lambda hashes: F.transform(
            indexes(F.size(words) - run_length + 1),
            lambda i: F.array_min(F.slice(hashes, i + 1, run_length - k + 1)),
        ),
    )


def _covered(spans: Column) -> Column:
    """Return the total length of the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), total.alias("total"))

    initial = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))
    return F.aggregate(spans, initial, merge_span, lambda acc: acc["total"])
