"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of all pages of a host are merged into one. Elements whose layout and text barely vary
across pages are boilerplate; those that vary are content. Both kinds of variation are measured as
entropies, and low-importance subtrees are pruned from each page.

The merged tree is a table with one row per node, built by aggregation, so no host is collected into
a single task. Pruning runs once per distinct page layout and does not need the page text.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from tillsight.llm.html_outline import NodeHint, Outline
from tillsight.llm.joins import lookup
from tillsight.sources.scratch import stage

MIN_IMPORTANCE = 0.75
# A subtree with a node this important is not pruned whole; its parts are evaluated individually.
SALIENCE_THRESHOLD = 0.9
# Layout entropy is weighted by 1 - ATTENUATION ** layouts, so it counts more with more layouts.
ATTENUATION = 0.9

_OUTLINE_SCHEMA = (
    "nodes array<struct<node:long, parent:int, hint:int>>, labels array<string>, "
    "styles array<long>, blocks array<struct<leaf:int, text:string, linked:int>>"
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def _parse_outline_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        *passthrough_cols, hosts, pages = chunk.columns
        outlines = [
            Outline(host, html.decode("utf-8-sig", errors="replace"))
            for host, html in zip(hosts.to_pylist(), pages.to_pylist(), strict=True)
        ]
        yield (
            *passthrough_cols,
            hosts,
            [
                [(node.name, node.parent, node.hint) for node in page.nodes]
                for page in outlines
            ],
            [[node.label for node in page.nodes] for page in outlines],
            [[node.style for node in page.nodes] for page in outlines],
            [page.blocks for page in outlines],
        )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once into page_id, url, host and its outline arrays."""
    host = F.coalesce(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")
    rows = pages.select("page_id", "url", host, to_utf8_bytes("html"))
    schema = StructType([*rows.schema[:-1], *StructType.fromDDL(_OUTLINE_SCHEMA)])
    return stage(map_batches(rows, _parse_outline_batches, schema), compression="zstd")


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return the distinct pages that have a host, with each block's text replaced by a hash."""

    def to_feature(block: Column) -> Column:
        return F.struct(
            F.col("nodes")[block.leaf].node.alias("node"),
            F.xxhash64(block.text).alias("feature"),
            F.length(block.text).alias("chars"),
            block.linked.alias("linked"),
        )

    features = F.transform("blocks", to_feature).alias("features")
    with_host = outlines.filter(F.col("host") != "")
    return with_host.select("host", "nodes", "labels", "styles", features).distinct()


def _presentation_stats(pages: DataFrame) -> DataFrame:
    """Compute each node's page count, layout count and layout entropy (log base: page count)."""
    n, total = F.col("count"), F.sum("count")
    entropy = 1 - F.try_divide(F.sum(n * F.log(n)), total * F.log(total))
    return (
        pages.select("host", F.inline(F.arrays_zip("nodes", "labels", "styles")))
        .groupBy("host", "nodes.node", F.col("labels").alias("label"), "styles")
        .count()
        .groupBy("host", "node", "label")
        .agg(
            total.alias("pages"),
            F.count("*").alias("layouts"),
            F.round(F.coalesce(entropy, F.lit(0.0)), 9).alias("presentation"),
        )
    )


def _content_stats(pages: DataFrame) -> DataFrame:
    """Compute character count, link density and cross-page repetition for each node with text."""
    sorted_features = F.col("features")
    distinct_features = F.filter(
        sorted_features, lambda item, i: ~item.eqNullSafe(F.get(sorted_features, i - 1))
    )
    n, chars = F.col("count"), F.col("chars")
    # Discount one page: text on two pages is as likely to be a copied article as boilerplate.
    spread = F.log(F.greatest(n - 1, F.lit(1)))
    return (
        pages.select(F.sort_array("features").alias("features"))
        .select(F.inline(distinct_features))
        .groupBy("node", "feature", "chars", "linked")
        .count()
        .groupBy("node")
        .agg(
            F.sum(n * chars).alias("chars"),
            (F.sum(n * F.col("linked")) / F.sum(n * chars)).alias("link_share"),
            (F.sum(chars * spread) / F.sum(chars)).alias("spread"),
        )
    )


def build_site_style_trees(outlines: DataFrame) -> DataFrame:
    """Build each host's merged tree, one row per node, from :func:`parse_page_outlines` output.

    ``presentation`` is the entropy of the node's ``layouts`` over its ``pages``. ``content`` is 1
    minus the mean entropy of its distinct text blocks across the host's pages. Both range from 0
    (identical on every page) to 1. ``chars`` is the node's mean text length per page.
    """
    pages = stage(_deduplicate_pages(outlines), compression="zstd")
    page_counts = pages.groupBy("host").agg(F.count("*").alias("site_pages"))
    nodes = _presentation_stats(pages).join(_content_stats(pages), "node", "left")
    entropy = F.try_divide("spread", F.log("site_pages"))
    return lookup(nodes, page_counts, "host", spread_by="node").select(
        "host",
        "node",
        "label",
        "pages",
        "layouts",
        "presentation",
        F.round(1 - F.coalesce(entropy, F.lit(0.0)), 9).alias("content"),
        (F.zeroifnull("chars") / F.col("pages")).alias("chars"),
        F.coalesce("link_share", F.lit(0.0)).alias("link_share"),
    )


def compute_keep_mask(nodes: Sequence[dict], min_importance: float) -> list[bool]:
    """Return whether to keep each node's text, given one layout's node statistics, parents first.

    A subtree's importance is the length-weighted importance of its text, boosted by layout entropy.
    """
    is_boilerplate: list[bool] = []
    node_scores: list[float] = []
    for node in nodes:
        inherited = node["parent"] >= 0 and is_boilerplate[node["parent"]]
        is_boilerplate.append(inherited or node["hint"] == NodeHint.FURNITURE)
        if is_boilerplate[-1] or not node["chars"]:
            node_scores.append(0.0)
        elif node["hint"] == NodeHint.ARTICLE_TEXT:
            node_scores.append(1.0)
        else:
            node_scores.append(node["content"] * min(1.0, 2 * (1 - node["link_share"])))

    chars = [
        0.0 if excluded else node["chars"]
        for node, excluded in zip(nodes, is_boilerplate, strict=True)
    ]
    weighted_scores = [
        importance * size for importance, size in zip(node_scores, chars, strict=True)
    ]
    max_scores = node_scores.copy()
    is_noisy = [False] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        content_score = weighted_scores[index] / chars[index] if chars[index] else 0.0
        layout_score = (1 - ATTENUATION ** node["layouts"]) * node["presentation"]
        importance = content_score + layout_score * (1 - content_score)
        if (parent := node["parent"]) >= 0:
            is_noisy[index] = importance < min_importance
            chars[parent] += chars[index]
            weighted_scores[parent] += importance * chars[index]
            max_scores[parent] = max(max_scores[parent], max_scores[index])

    salience_threshold = min(SALIENCE_THRESHOLD, max_scores[0])
    is_pruned: list[bool] = []
    for index, node in enumerate(nodes):
        inherited = node["parent"] >= 0 and is_pruned[node["parent"]]
        is_pruned.append(
            inherited or (is_noisy[index] and max_scores[index] < salience_threshold)
        )
    return [
        not pruned and score >= min_importance
        for pruned, score in zip(is_pruned, node_scores, strict=True)
    ]


def _prune_layouts(
    layouts: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    def compute_batch_masks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["layout"], [
                compute_keep_mask(n.as_py(), min_importance) for n in batch["nodes"]
            ]

    # Default statistics for nodes that are not in any site's style tree.
    defaults = {
        "layouts": 1,
        "presentation": 0.0,
        "content": 1.0,
        "chars": 1.0,
        "link_share": 0.0,
    }
    nodes = layouts.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    layout_stats = (
        lookup(nodes, tree.select("node", *defaults), "node", spread_by="layout")
        .fillna(defaults)
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "parent", "hint", *defaults))))
        .toDF("layout", "nodes")
    )
    return map_batches(
        layout_stats, compute_batch_masks, "layout string, keeps array<boolean>"
    )


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE, markup_hints: bool = True
) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row as (page_id, url, text).

    The text consists of the retained blocks in page order, one per line, with character references
    decoded and whitespace collapsed. Scripts, styles and markup are always excluded.

    Entropy cannot distinguish reader comments from an article, and is uninformative for hosts with
    one or two pages. With ``markup_hints``, block elements marked up as menus, adverts, comments or
    similar get importance 0, and the plain paragraphs of an ``<article>`` get importance 1.

    Null or empty HTML yields an empty string; pages are never truncated by length or depth. A page
    whose URL is null or has no host is scored on its markup alone. Null ids and duplicate rows are
    preserved, but duplicate pages count once in the tree. ``min_importance`` is inclusive. Other
    columns are ignored; empty input returns no rows.
    """
    outlines = parse_page_outlines(pages)
    if not markup_hints:
        without_hints = F.transform(
            "nodes", lambda node: node.withField("hint", F.lit(0))
        )
        outlines = outlines.withColumn("nodes", without_hints)
    with_layout = outlines.withColumn("layout", F.md5(F.to_json("nodes")))
    layouts = with_layout.select("layout", "nodes").distinct()
    keep_masks = _prune_layouts(
        layouts, build_site_style_trees(outlines), min_importance
    )
    content_blocks = F.filter("blocks", lambda block: F.col("keeps")[block.leaf])
    return lookup(with_layout, keep_masks, "layout", spread_by="page_id").select(
        "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
    )
