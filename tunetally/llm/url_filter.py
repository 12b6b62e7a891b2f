"""URL allowlists and blocklists, matched with an equi-join on short hash prefixes.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. These are
joined to the rules on the first four bytes of their SHA-256 hash. Candidate matches are verified
against the full digest, and the longest matching rule takes precedence. The cost per URL does not
grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import (
    ascii_lower,
    indexes,
    null_to_empty,
    url_host,
    url_path,
)
from tunetally.llm.joins import broadcast_or_salted_join
from tunetally.scratch import materialize

RULES_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's `page_id` and `url` with its `host`, `path`, matched `rule` and `verdict`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix
    of the URL's. The longest `host + path` takes precedence; ties go to `block`, then to the
    longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate
    rows and rows with a null ID are preserved, and other columns are ignored. Rules without a host
    or verdict are ignored, and a null path is treated as empty.
    """
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes), "rules")
    max_labels, max_path_depth = hashed_rules.agg(
        F.max("labels"), F.max("folders")
    ).first()
    # Count duplicates per partition so that no single task has to write all copies of a row.
    urls = pages.select("page_id", "url", F.spark_partition_id().alias("partition"))
    expressions = _build_lookup_expressions(urls, max_labels or 1, max_path_depth or 0)
    hashed = expressions.withColumn(
        "prefix", _sha256_prefix(F.concat("suffix", "folder"), prefix_bytes)
    )
    joined = broadcast_or_salted_join(
        hashed, hashed_rules.drop("labels", "folders"), "prefix", "left"
    )

    candidate = F.concat("suffix", F.left("path", "path_length"))
    verified_match = F.when(F.col("digest") == _digest(candidate), F.col("precedence"))
    row_count = F.count_if(F.isnull("suffix")).cast("int").alias("copies")
    best_matches = joined.groupBy(*urls.columns).agg(
        F.max(verified_match).alias("best"), row_count
    )
    return best_matches.withColumn("copy", F.explode(indexes(F.col("copies")))).select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Key each rule by the hash prefix of its host plus its path up to the last `/`."""
    host = ascii_lower(F.col("host"))
    path = null_to_empty("path")
    rule = F.concat(host, path)
    path_depth = _count(path, "/")
    return rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _sha256_prefix(
            F.concat(host, _path_prefix(path, path_depth)), prefix_bytes
        ).alias("prefix"),
        _digest(rule).alias("digest"),
        F.length(path).alias("path_length"),
        F.struct(
            F.length(rule).alias("length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.length(host).alias("host_length"),
            rule.alias("rule"),
            "verdict",
        ).alias("precedence"),
        (_count(host, ".") + 1).alias("labels"),
        path_depth.alias("folders"),
    )


def _build_lookup_expressions(
    urls: DataFrame, max_labels: int, max_path_depth: int
) -> DataFrame:
    """Pair each host `suffix` with each path prefix (`folder`), up to the maximum rule depth.

    Each input row also gets exactly one sentinel expression with a null suffix. It matches no rule
    and is used to count input rows after the join.
    """
    host, path = F.col("host"), F.col("path")
    parsed_urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    dots = F.explode(
        F.array_append(indexes(F.least(_count(host, ".") + 1, F.lit(max_labels))), None)
    )
    depth = F.when(F.isnull("dots"), 0).otherwise(
        F.least(_count(path, "/"), F.lit(max_path_depth))
    )
    slashes = F.explode(indexes(depth + 1))
    expanded = parsed_urls.withColumn("dots", dots).withColumn("slashes", slashes)
    return expanded.select(
        *urls.columns,
        "path",
        F.call_function("substring_index", host, F.lit("."), -1 - F.col("dots")).alias(
            "suffix"
        ),
        _path_prefix(path, F.col("slashes")).alias("folder"),
    )


def _path_prefix(path: Column, depth: Column) -> Column:
    """Return `path` up to and including its first `depth` slashes."""
    prefix = F.call_function("substring_index", path, F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _sha256_prefix(expression: Column, num_bytes: int) -> Column:
    return F.conv(F.left(F.sha2(expression, 256), F.lit(2 * num_bytes)), 16, -10).cast(
        "long"
    )
