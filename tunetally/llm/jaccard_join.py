"""Near-duplicate document grouping using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Similar sets share several PartEnum signatures, so each set keeps only its rarer ones. Documents
   that share a signature form a bucket, and every similar pair occurs in at least one bucket.
3. Each document is compared with one of its bucket leaders. This resolves a connected component of
   any size with one comparison per member. A bucket within one component needs no further work.
4. In unresolved buckets, every document outside the dominant component is compared with all others.

Comparisons run in grid cells of bounded size, which emit only edges that merge two components. The
components are therefore exact, without materializing all their pairs. When per-document link counts
are also needed, cells within each component count the links and emit only the totals.
"""

import hashlib
import math
from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tunetally.llm.batches import counts_to_offsets, map_slices
from tunetally.llm.columns import document_key, indexes
from tunetally.llm.joins import broadcast_or_salted_join, join_on_document_key
from tunetally.llm.partenum import PartEnum
from tunetally.llm.repeats import find_all_repeats, make_entries
from tunetally.operators.components import find_component_roots
from tunetally.scratch import materialize

TILE_SHINGLES = 50_000
_BAND_BITS = 6
_MAX_GUARANTEED_MATCHES = (1 << 31 - _BAND_BITS) - 1


def near_duplicate_groups(
    docs: DataFrame, scheme: PartEnum = PartEnum(), tile: int = TILE_SHINGLES
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `scheme.percent`. A task compares blocks
    of about `tile` shingles at a time; this setting does not affect the result.

    A null or blank text has no shingles and no links. Rows that share an id are treated as one
    document with the links of all its texts. A row with a null id has no links and a null
    component. Other columns are ignored.
    """
    profiles, roots = _compute_profiles_and_components(docs, scheme, tile)
    component = F.coalesce("component", "doc_id").alias("component_id")
    return broadcast_or_salted_join(profiles, roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component
    )


def link_counts(
    docs: DataFrame, scheme: PartEnum = PartEnum(), tile: int = TILE_SHINGLES
) -> DataFrame:
    """Return `near_duplicate_groups` plus `n_links`, each row's exact count of other linked rows.

    Exact duplicates and repeated rows are all counted, but compared only once. A row without words
    or an id has no links. Unlike grouping, this compares all distinct sets in a component pairwise:
    the work is split into tasks of `tile` shingles, but is quadratic in the number of sets.
    """
    profiles, roots = _compute_profiles_and_components(docs, scheme, tile)
    with_components = broadcast_or_salted_join(profiles, roots, "doc_id", "left")
    with_components = with_components.withColumn(
        "component_id", F.coalesce("component", "doc_id")
    )
    can_link = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    distinct_sets = (
        with_components.filter(can_link)
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            F.min("component_id").alias("leader"),
            F.max("n_shingles").alias("weight"),
            F.count("*").alias("rows"),
        )
    )
    distinct_sets = materialize(distinct_sets, "classes")
    multi_set_leaders = (
        distinct_sets.groupBy("leader").count().filter("count > 1").select("leader")
    )
    assignments = broadcast_or_salted_join(
        distinct_sets, materialize(multi_set_leaders, "varied"), "leader", "semi"
    )
    assignments = materialize(assignments.withColumn("probes", F.lit(True)), "seats")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    assigned_docs = join_on_document_key(
        texts, _with_grid_size(assignments, tile), "inner"
    ).dropDuplicates(["digest"])

    def count_links(documents: pa.Table) -> pa.Table:
        return _count_cell_links(documents, scheme)

    near_duplicate_counts = _group_by_cell(assigned_docs, "digest").applyInArrow(
        count_links, "digest binary, links long"
    )
    links = near_duplicate_counts.union(
        distinct_sets.filter("rows > 1").select("digest", F.col("rows") - 1)
    )
    links = materialize(
        links.groupBy("digest").agg(F.sum("links").alias("links")), "links"
    )
    n_links = F.zeroifnull(F.when(can_link, F.col("links"))).alias("n_links")
    with_counts = broadcast_or_salted_join(with_components, links, "digest", "left")
    return with_counts.select("doc_id", "n_shingles", "component_id", n_links)


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep one full row for the smallest id in each component, plus all rows with a null id."""
    profiles, roots = _compute_profiles_and_components(docs, scheme, TILE_SHINGLES)
    id_counts = profiles.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select("doc_id"), "repeated"
    )
    canonical_docs = broadcast_or_salted_join(
        docs, roots.select("doc_id"), "doc_id", "anti"
    ).select(docs["*"])
    if duplicate_ids.isEmpty():
        return canonical_docs
    deduplicated = broadcast_or_salted_join(
        canonical_docs, duplicate_ids, "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return (
        broadcast_or_salted_join(canonical_docs, duplicate_ids, "doc_id", "anti")
        .select(docs["*"])
        .unionByName(deduplicated)
    )


def _compute_profiles_and_components(
    docs: DataFrame, scheme: PartEnum, tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count and digest, and the `component` of each non-root id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = materialize(_compute_profiles(texts, scheme), "profiles")
    exact_duplicates = materialize(_find_exact_duplicates(profiles), "copies")
    texts = texts.dropna(subset="doc_id")
    members = materialize(
        _build_buckets(join_on_document_key(texts, exact_duplicates, "anti"), scheme),
        "buckets",
    )
    candidates = members.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    texts = materialize(
        broadcast_or_salted_join(
            texts, materialize(candidates, "ids"), "doc_id", "semi"
        ),
        "texts",
    )

    def merge_components(roots: DataFrame, seats: DataFrame) -> DataFrame:
        links = _compare(materialize(seats, "seats"), texts, scheme, tile)
        return find_component_roots(roots.union(links)).toDF("doc_id", "component")

    roots, previous_work = exact_duplicates.select("copy", "original"), math.inf
    for attempt in count():
        roots = merge_components(roots, _assign_to_leaders(members))
        members = materialize(_unresolved_buckets(members, roots, attempt), "buckets")
        if members.isEmpty():
            return profiles, roots
        # Retry with new leaders only while the remaining work is large and still shrinking.
        dominant_components = materialize(_dominant_components(members), "mains")
        remaining_work = dominant_components.agg(
            F.sum(F.when(F.col("outside") > tile, F.col("outside")))
        ).first()[0]
        if not remaining_work or remaining_work > 0.75 * previous_work:
            return profiles, merge_components(
                roots, _assign_outsider_probes(members, dominant_components)
            )
        previous_work = remaining_work


def _compute_profiles(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = scheme.shingle_sets(batch["text"])
        digests = [
            hashlib.sha256(sets.hashes[start:stop]).digest()
            for start, stop in pairwise(sets.bounds)
        ]
        with_sizes = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sets.sizes)
        )
        return with_sizes.append_column("digest", pa.array(digests, pa.binary()))

    schema = "doc_id long, document string, n_shingles long, digest binary"
    return map_slices(
        texts.withColumn("document", document_key()), profile_batch, schema
    )


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return the rows whose shingle set equals that of an `original` with a smaller id."""
    sets = profiles.filter("n_shingles > 0")
    distinct_sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = materialize(distinct_sets.filter("n > 1").drop("n"), "copied")
    duplicates = broadcast_or_salted_join(sets, duplicate_digests, "digest").filter(
        "doc_id != original"
    )
    return duplicates.select("document", F.col("doc_id").alias("copy"), "original")


def _build_buckets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Bucket documents by their rarer shared signatures (`key`), with one `leader` per bucket.

    Prefix filtering drops each document's `promised - 1` most frequent signatures, which cannot
    include the rarest one it shares with a similar document. `weight` approximates the set size.
    """

    def compute_signatures(batch: pa.RecordBatch) -> np.ndarray:
        signatures = scheme.signatures(scheme.shingle_sets(batch["text"]))
        tag = (
            np.minimum(signatures.promised, _MAX_GUARANTEED_MATCHES) << _BAND_BITS
            | signatures.bands
        )
        return make_entries(
            signatures.hashes, batch["doc_id"].to_numpy()[signatures.sets], tag
        )

    shared_signatures = materialize(
        find_all_repeats(texts, compute_signatures), "signatures"
    )
    bucket_sizes = shared_signatures.groupBy("key").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    frequency_window = Window.partitionBy("doc_id", "tag").orderBy(
        F.desc("size"), "key"
    )
    band = F.col("tag").bitwiseAND((1 << _BAND_BITS) - 1)
    return (
        broadcast_or_salted_join(
            shared_signatures, materialize(bucket_sizes, "sizes"), "key"
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") >= F.shiftright("tag", _BAND_BITS))
        .select(
            "key",
            "doc_id",
            F.lit(scheme.band_limits)[band].alias("weight"),
            F.col("doc_id").alias("component"),
            "leader",
            F.col("leader").alias("leader_component"),
        )
    )


def _unresolved_buckets(members: DataFrame, roots: DataFrame, seed: int) -> DataFrame:
    """Return the members of buckets that still span multiple components, with resampled leaders."""
    with_components = broadcast_or_salted_join(
        members.select("key", "doc_id", "weight"), roots, "doc_id", "left"
    )
    with_components = with_components.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    buckets = with_components.groupBy("key").agg(
        F.min_by("doc_id", sample_hash).alias("leader"),
        F.min_by("component", sample_hash).alias("leader_component"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    return broadcast_or_salted_join(
        with_components,
        materialize(buckets.filter("is_open").drop("is_open"), "open"),
        "key",
    )


def _assign_to_leaders(members: DataFrame) -> DataFrame:
    """Assign each document to its most frequent leader in another component. Leaders are probes."""
    most_frequent_leader = F.mode("leader", deterministic=True).alias("leader")
    unmerged = members.filter("component != leader_component")
    followers = unmerged.groupBy("doc_id").agg(
        most_frequent_leader, F.max("weight").alias("weight")
    )
    assignments = followers.select(
        "leader", "weight", F.explode(F.array("doc_id", "leader")).alias("id")
    )
    return (
        assignments.groupBy("leader", F.col("id").alias("doc_id"))
        .agg(F.max("weight").alias("weight"))
        .withColumns(
            {"component": F.col("doc_id"), "probes": F.col("doc_id") == F.col("leader")}
        )
    )


def _leader_neighborhoods(members: DataFrame) -> DataFrame:
    """Return the distinct documents across each leader's buckets."""
    return members.groupBy("leader", "doc_id", "component").agg(
        F.max("weight").alias("weight")
    )


def _dominant_components(members: DataFrame) -> DataFrame:
    """Return each neighborhood's highest-weight component (`main`) and the weight `outside` it."""
    component_weights = (
        _leader_neighborhoods(members)
        .groupBy("leader", "component")
        .agg(F.sum("weight").alias("weight"))
    )
    return component_weights.groupBy("leader").agg(
        F.max_by("component", "weight").alias("main"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )


def _assign_outsider_probes(
    members: DataFrame, dominant_components: DataFrame
) -> DataFrame:
    """Assign each leader its full neighborhood. Documents outside `main` are probes."""
    assignments = broadcast_or_salted_join(
        _leader_neighborhoods(members), dominant_components.drop("outside"), "leader"
    )
    return assignments.withColumn("probes", F.col("component") != F.col("main")).drop(
        "main"
    )


def _compare(
    seats: DataFrame, texts: DataFrame, scheme: PartEnum, tile: int
) -> DataFrame:
    """Compare each probe with all documents that `seats` assigns to the same leader."""

    def find_links(documents: pa.Table) -> pa.Table:
        return _find_cell_links(documents, scheme)

    cells = _group_by_cell(
        broadcast_or_salted_join(texts, _with_grid_size(seats, tile), "doc_id"),
        "doc_id",
    )
    return cells.applyInArrow(find_links, "left long, right long")


def _with_grid_size(seats: DataFrame, tile: int) -> DataFrame:
    """Add the `height` and `width` of the comparison grid needed for each leader."""
    dimension_weights = {
        "height": F.when(F.col("probes"), F.col("weight")),
        "width": F.col("weight"),
    }
    grids = seats.groupBy("leader").agg(
        *(
            F.ceil(F.sum(weight) / tile).cast("int").alias(dimension)
            for dimension, weight in dimension_weights.items()
        )
    )
    grids = materialize(grids.filter("width > 1"), "grids")
    return materialize(
        broadcast_or_salted_join(seats, grids, "leader", "left").fillna(
            1, list(dimension_weights)
        ),
        "seats",
    )


def _group_by_cell(assigned_docs: DataFrame, key: str) -> GroupedData:
    """Hash-partition probes across grid rows and all documents across grid columns by `key`.

    For each document with the same leader, a probe is in exactly one cell where it is a `target`.
    """

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    probe_row = F.pmod(F.hash(key, F.lit(0)), "height")
    target_column = F.pmod(F.hash(key, F.lit(1)), "width")
    probe_width = F.when(F.col("probes"), F.col("width"))
    cells = F.array_union(
        F.transform(
            indexes(F.col("height")), lambda row: make_cell(row, target_column)
        ),
        F.transform(indexes(probe_width), lambda column: make_cell(probe_row, column)),
    )
    roles = {
        "probes": F.col("probes") & (F.col("row") == probe_row),
        "target": F.col("column") == target_column,
    }
    replicated = assigned_docs.select("*", F.inline(cells)).withColumns(roles)
    return replicated.drop("weight", "height", "width").groupBy(
        "leader", "row", "column"
    )


def _make_matcher(documents: pa.Table, scheme: PartEnum) -> Callable[[int], np.ndarray]:
    """Return a function that maps a row index in `documents` to a boolean mask of similar rows."""
    sets = scheme.shingle_sets(documents["text"].combine_chunks())
    unique_hashes, shingle_ids = np.unique(sets.hashes, return_inverse=True)
    sizes = sets.sizes

    def similar_to(probe: int) -> np.ndarray:
        in_probe = np.zeros(len(unique_hashes), bool)
        in_probe[shingle_ids[sets.bounds[probe] : sets.bounds[probe + 1]]] = True
        overlaps = np.diff(counts_to_offsets(in_probe[shingle_ids])[sets.bounds])
        return scheme.are_similar(overlaps, sizes[probe], sizes)

    return similar_to


def _count_cell_links(documents: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return each probe's `digest` and `links`, the sum of `rows` over other similar targets."""
    similar_to = _make_matcher(documents, scheme)
    target_counts = documents["rows"].to_numpy() * documents["target"].to_numpy()
    probes = np.flatnonzero(documents["probes"].to_numpy())
    links = [
        target_counts[similar_to(probe)].sum() - target_counts[probe]
        for probe in probes
    ]
    digests = documents["digest"].take(probes)
    return pa.table({"digest": digests, "links": pa.array(links, pa.int64())})


def _find_cell_links(documents: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return the edges of a spanning forest over the components connected by probe matches."""
    similar_to = _make_matcher(documents, scheme)
    components = documents["component"].to_numpy().copy()
    left, right = [], []
    for probe in np.flatnonzero(documents["probes"].to_numpy()):
        if (components == components[probe]).all():
            break
        neighbors = np.unique(
            components[similar_to(probe) & (components != components[probe])]
        )
        left += [components[probe]] * len(neighbors)
        right += neighbors.tolist()
        components[np.isin(components, neighbors)] = components[probe]
    return pa.table(
        {"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())}
    )
