"""Extract the main text of web pages, inferring each site's template from its own pages.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that recur across
many of a host's pages are removed from all of them. This detects menus, notices and sidebars
regardless of how they are named. Boilerplate that varies between pages, such as rotating ads and
reader comments, does not recur and is detected by its markup instead.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.batches import as_strings, map_slices
from tunetally.llm.columns import url_host
from tunetally.llm.html_tree import Page, digest
from tunetally.llm.joins import broadcast_or_salted_join
from tunetally.scratch import materialize

MIN_PAGES = 3
MIN_SHARE = 0.5
# Sentinel added to each page's subtree hashes so that the same aggregation also counts pages.
_WHOLE_PAGE = -1


def extract_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its full `html`.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML and boilerplate-only pages produce an empty
    string. A page without a host has no template. Returns one row per input row, including
    duplicates and rows with a null id. Other input columns are ignored.
    """
    templates = materialize(
        find_site_templates(pages, min_pages, min_share), "templates"
    )

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(as_strings(batch["html"]), batch["template"].to_pylist())
        texts = [Page(html).main_text(set(template or ())) for html, template in rows]
        passthrough = batch.select(["page_id", "url"])
        return passthrough.append_column("text", pa.array(texts, pa.string()))

    with_host = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    schema = with_host.select("page_id", "url", F.col("html").alias("text")).schema
    return map_slices(
        broadcast_or_salted_join(with_host, templates, "host", "left"),
        extract_batch,
        schema,
        "html",
    )


def find_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each `host` with its `template`, the hashes of its recurring subtrees.

    A subtree must appear on at least `min_pages` pages and at least `min_share` of the host's
    pages. Pages are deduplicated by text so that an article served under many URLs is not mistaken
    for a template. A template has at most `1 / min_share` times as many subtrees as an average
    page, regardless of the host's size.
    """

    def hash_subtrees(batch: pa.RecordBatch) -> pa.RecordBatch:
        content_hashes, subtrees = [], []
        for page in map(Page, as_strings(batch["html"])):
            content_hashes.append(digest(page.main_text()))
            subtrees.append(
                sorted({_WHOLE_PAGE, *(node.digest for node in page.removable())})
            )
        columns = [
            pa.array(content_hashes, pa.int64()),
            pa.array(subtrees, pa.list_(pa.int64())),
        ]
        return pa.record_batch(
            [batch["host"], *columns], ["host", "content", "subtrees"]
        )

    with_host = pages.select(url_host("url").alias("host"), "html").filter("host != ''")
    schema = "host string, content long, subtrees array<long>"
    hashed = map_slices(with_host, hash_subtrees, schema, "html")
    deduplicated = hashed.groupBy("host", "content").agg(
        F.max("subtrees").alias("subtrees")
    )
    counts = deduplicated.select("host", F.explode("subtrees").alias("subtree"))
    counts = (
        counts.groupBy("host", "subtree").count().filter(F.col("count") >= min_pages)
    )
    counts = materialize(counts, "subtrees")

    is_page = F.col("subtree") == _WHOLE_PAGE
    page_totals = counts.filter(is_page).select("host", F.col("count").alias("pages"))
    with_totals = broadcast_or_salted_join(counts.filter(~is_page), page_totals, "host")
    recurring = with_totals.filter(F.col("count") >= min_share * F.col("pages"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))
