"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree, where regions with the same path form a single *node*. Template
boilerplate has similar layout and text across pages, so a node's importance depends on how much it varies:

* ``content`` is one minus the mean entropy of its text blocks' distribution over pages, discounted by link density;
* ``presentation`` is the entropy of its layouts, weighted more heavily as the number of layouts grows.

Variation alone cannot distinguish an article from user comments or rotating ads, and gives no signal on a single-page
site. Importance is therefore also multiplied by a weight derived from the markup; see ``page_outline``. Individual text
blocks are the *leaves* of the tree. A leaf is *fixed* (boilerplate) if its entropy is within one bit of the maximum.

The tree is a DataFrame with one row per node, built with grouped counts, so no task has to hold an entire host.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
)

from fairnight.batches import Columns, map_partitions
from fairnight.execution import (
    checkpoint,
    new_scratch_path,
    row_count,
    materialize_parquet,
    with_expensive_columns,
)
from fairnight.llm.corpus import text_or_empty
from fairnight.llm.page_outline import TextBlock, outline
from fairnight.llm.tasks import map_slices
from fairnight.operators import joins

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_SCHEMA = """page_id bigint, url string, host string, page bigint, skeleton bigint,
    regions array<struct<node: bigint, parent: bigint, label: string, weight: double, layout: bigint>>,
    blocks array<struct<region: int, leaf: bigint, chars: int, link_chars: int, introduces: int, text: string>>"""


@dataclass(frozen=True)
class StyleSettings:
    """Parameters and thresholds for importance scoring and pruning."""

    min_importance: float = 0.5
    # A node's presentation score is scaled by 1 - attenuation ** (number of layouts).
    attenuation: float = 0.9
    # Minimum entropy in bits for a leaf to be fixed, since two or three pages may match by chance.
    min_fixed_entropy: float = 2.0
    # If a larger fraction of a page's main text is fixed, the page is treated as a near-duplicate and keeps all of it.
    max_fixed_share: float = 0.75


def extract_main_text(
    pages: DataFrame, settings: StyleSettings = StyleSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page (``page_id``, ``url``, ``html``).

    Nodes with low importance and subtrees with low composite importance are pruned. The node contributing the most
    importance-weighted text and the path to it are always retained, so a site of identical articles keeps its content.
    Ties go to the earlier node. Fixed leaves are then removed from the retained nodes, except for headings of retained
    text. The remaining blocks are joined with newlines. HTML of any depth or width is supported.

    Null HTML yields an empty string. A page whose URL is null or has no host is treated as its own site. Duplicate rows
    and other exact copies are counted once in the tree and all produce the same text.
    """
    parsed = _parse_pages(pages)
    skeletons = _build_skeletons(parsed)
    pruned = checkpoint(
        _prune_skeletons(
            skeletons, _build_tree(parsed, skeletons, settings), settings.min_importance
        )
    )
    entry_count = pruned.selectExpr(
        "coalesce(sum(size(kept) + size(fixed)), 0)"
    ).first()[0]
    join_fn = (
        joins.lookup_join if entry_count <= joins.BROADCAST_ROWS else joins.salted_join
    )
    joined = join_fn(
        parsed.select("page_id", "url", "skeleton", "blocks"), pruned, ["skeleton"]
    )
    joined = with_expensive_columns(
        joined,
        {"varies": expr("transform(blocks, b -> NOT array_contains(fixed, b.leaf))")},
    )

    excess = f"(b, at) -> if(kept[b.region], b.chars * (int(NOT varies[at]) - {settings.max_fixed_share}D), 0)"
    joined = with_expensive_columns(
        joined,
        {
            "is_copy": expr(
                f"reduce(transform(blocks, {excess}), 0D, (a, b) -> a + b) > 0"
            )
        },
    )
    keep_condition = "kept[blocks[{0}].region] AND (varies[{0}] OR is_copy)".format
    texts_sql = f"filter(blocks, (b, at) -> {keep_condition('at')} OR {keep_condition('at + b.introduces')}).text"
    return joined.selectExpr(
        "page_id", "url", f"array_join({texts_sql}, '\\n') AS text"
    )


def build_site_style_tree(
    pages: DataFrame, settings: StyleSettings = StyleSettings()
) -> DataFrame:
    """Build the site style tree used by ``extract_main_text``, with one row per node.

    Returns ``host``, ``node``, ``parent``, ``label``, ``weight``, ``pages``, ``chars`` (per page), ``content``,
    ``presentation``, ``importance``, and the hashes of the node's ``fixed`` leaves.
    """
    parsed = _parse_pages(pages)
    return _build_tree(parsed, _build_skeletons(parsed), settings)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _parse_pages(pages: DataFrame) -> DataFrame:
    host = lower(
        regexp_extract(make_valid_utf8(text_or_empty("url")), _HOST_PATTERN, 1)
    ).alias("host")
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    pages = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), host, html
    )
    return materialize_parquet(
        map_slices(pages, _parse_batch, _PARSED_SCHEMA),
        new_scratch_path(pages.sparkSession, "parsed-pages"),
    )


def _parse_batch(pages: pa.RecordBatch) -> Columns:
    parsed = [
        _parse_page(host, html)
        for host, html in zip(pages["host"].to_pylist(), pages["html"].to_pylist())
    ]
    columns = dict(
        zip(("page", "skeleton", "regions", "blocks"), map(list, zip(*parsed)))
    )
    return {**{name: pages[name] for name in ("page_id", "url", "host")}, **columns}


def _parse_page(host: str, html: str) -> tuple[int, int, list, list]:
    """Parse a page, identifying each node by a hash of its path and each leaf by a hash of its node and text."""
    regions, blocks = outline(html)
    node_ids = {}
    for region in regions:
        node_ids[region] = _hash(
            f"{region.label} {region.weight}",
            node_ids.get(region.parent) or _hash(host or html),
        )
    region_indices = {region: index for index, region in enumerate(regions)}
    layout_hashes = [
        _hash(" ".join(region.layout), node_id) for region, node_id in node_ids.items()
    ]
    leaf_hashes = [_hash(block.text, node_ids[block.region]) for block in blocks]
    return (
        _hash(repr([*layout_hashes, *dict.fromkeys(leaf_hashes)])),
        _hash(repr(list(node_ids.values()))),
        [
            (node_ids[r], node_ids.get(r.parent), r.label, r.weight, layout)
            for r, layout in zip(regions, layout_hashes)
        ],
        [
            (
                region_indices[block.region],
                leaf,
                len(block.text),
                block.link_chars,
                offset,
                block.text,
            )
            for block, leaf, offset in zip(
                blocks, leaf_hashes, _heading_content_offsets(blocks)
            )
        ],
    )


def _heading_content_offsets(blocks: list[TextBlock]) -> list[int]:
    """Return the offset from each heading to the text it introduces in the same region or article, otherwise 0."""
    offsets = [0] * len(blocks)
    next_content_index = None
    for index in reversed(range(len(blocks))):
        region = blocks[index].region
        if not blocks[index].is_heading:
            next_content_index = index
        elif next_content_index is not None:
            target = blocks[next_content_index].region
            if region is target or (
                "article" in region.within & target.within
                and region.weight >= target.weight
            ):
                offsets[index] = next_content_index - index
    return offsets


def _build_skeletons(parsed: DataFrame) -> DataFrame:
    """Return one row per node of each distinct *skeleton*, which is a page's list of nodes.

    Pages share a small number of skeletons, and all pages with the same skeleton are pruned identically.
    """
    nodes_sql = "transform(regions, r -> struct(r.node node, r.parent parent, r.label label, r.weight weight)) AS nodes"
    skeletons = parsed.selectExpr("host", "skeleton", nodes_sql).distinct()
    regions = skeletons.selectExpr(
        "host", "skeleton", "posexplode(nodes) AS (place, region)"
    )
    return checkpoint(regions.select("host", "skeleton", "place", "region.*"))


def _tally(parsed: DataFrame, settings: StyleSettings) -> DataFrame:
    """Count the ``uses`` of each node's features. A feature is either a leaf or a layout (``chars`` = 0)."""
    columns = (
        "regions.node",
        "regions.layout",
        *(f"blocks.{name}" for name in ("region", "leaf", "chars", "link_chars")),
    )
    layouts_sql = (
        "transform(node, (n, i) -> struct(n node, layout[i] feature, 0 chars, 0 links))"
    )
    leaves_sql = "transform(leaf, (l, i) -> struct(node[region[i]] node, l feature, chars[i] chars, link_chars[i] links))"
    # Deduplicate each page's leaves by sorting, because ``array_distinct`` would compare all pairs.
    pages = with_expensive_columns(
        parsed.select("page", *columns).distinct(),
        {"leaves": expr(f"sort_array({leaves_sql})")},
    )
    distinct_leaves_sql = (
        "filter(leaves, (l, at) -> NOT l.feature <=> get(leaves, at - 1).feature)"
    )
    features = pages.selectExpr(
        f"inline(concat({layouts_sql}, {distinct_leaves_sql}))"
    ).groupBy("node", "feature", "chars")
    features = features.agg(count("*").alias("uses"), F.sum("links").alias("links"))
    # Aggregate features with the same frequency, except for leaves that could be classified as fixed.
    frequent_leaf = expr(
        f"if(chars > 0 AND uses >= {2**settings.min_fixed_entropy}D, feature, NULL) AS leaf"
    )
    aggregations = (
        "count_if(chars = 0) AS layouts",
        "sum(chars) AS chars",
        "sum(links) AS links",
    )
    return checkpoint(
        features.groupBy("node", "uses", frequent_leaf).agg(*map(expr, aggregations))
    )


def _build_tree(
    parsed: DataFrame, skeletons: DataFrame, settings: StyleSettings
) -> DataFrame:
    feature_counts = _tally(parsed, settings)
    node_stats = feature_counts.groupBy("node").agg(
        expr("sum(layouts * uses) AS pages"),
        expr("sum(layouts) AS layouts"),
        expr("sum(layouts * uses * ln(uses)) AS layout_logs"),
        expr("sum(uses * chars) AS volume"),
        expr("try_divide(sum(links), sum(uses * chars)) AS link_share"),
        expr("try_divide(sum(chars * ln(uses)), sum(chars)) AS text_entropy"),
    )
    max_entropy = "ln(greatest(pages, 2))"
    node_scores = node_stats.selectExpr(
        "node",
        "pages",
        "volume / pages AS chars",
        f"(1 - text_entropy / {max_entropy}) * (1 - link_share) AS content",
        f"""least((ln(pages) - layout_logs / pages) / {max_entropy}, 1)
            * (1 - pow({settings.attenuation}D, layouts)) AS presentation""",
    )
    nodes = checkpoint(
        skeletons.drop("skeleton", "place").distinct().join(node_scores, "node")
    )

    # A fixed leaf appears on most of its node's pages, so each list is bounded by twice the node's mean blocks per page.
    leaves = feature_counts.dropna(subset="leaf").select("node", "uses", "leaf")
    fixed_leaves = joins.lookup_join(
        leaves, nodes.select("node", "pages"), ["node"], lookup_rows=row_count(nodes)
    )
    fixed_leaves = (
        fixed_leaves.filter("2 * uses > pages")
        .groupBy("node")
        .agg(collect_list("leaf").alias("fixed"))
    )
    return nodes.join(fixed_leaves.hint("merge"), "node", "left").selectExpr(
        *(
            "host",
            "node",
            "parent",
            "label",
            "weight",
            "pages",
            "chars",
            "content",
            "presentation",
        ),
        "weight * coalesce(content + (1 - content) * presentation, 0) AS importance",
        "coalesce(fixed, array()) AS fixed",
    )


def _prune_skeletons(skeletons: DataFrame, tree: DataFrame, limit: float) -> DataFrame:
    """Return each skeleton's ``kept`` node mask and the ``fixed`` leaves of its retained nodes."""

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keep_masks, fixed_leaves = zip(
                *(_prune_nodes(nodes.as_py(), limit) for nodes in batch["nodes"])
            )
            yield {
                "skeleton": batch["skeleton"],
                "kept": keep_masks,
                "fixed": fixed_leaves,
            }

    node_columns = (
        "node",
        "parent",
        "weight",
        "chars",
        "content",
        "presentation",
        "importance",
        "fixed",
    )
    scored = joins.salted_join(
        skeletons.select("skeleton", "place", "node"),
        tree.select(*node_columns),
        ["node"],
    )
    grouped = scored.groupBy("skeleton").agg(
        sort_array(collect_list(struct("place", *node_columns))).alias("nodes")
    )
    return map_partitions(
        grouped,
        prune_partition,
        "skeleton bigint, kept array<boolean>, fixed array<bigint>",
    )


def _prune_nodes(nodes: list[dict], limit: float) -> tuple[list[bool], list[int]]:
    """Prune a skeleton in one bottom-up and one top-down pass. Parents must precede their children in ``nodes``."""
    nodes_by_id = {
        node["node"]: node | {"volume": 0.0, "varying": 0.0} for node in nodes
    }
    # Text length still identifies the article when all text is duplicated.
    scores = [
        round((node["importance"] + node["weight"] / 20) * node["chars"], 6)
        for node in nodes
    ]
    rank_keys = [
        (score > 0 and node["weight"] >= limit, score)
        for node, score in zip(nodes, scores)
    ]
    main_index = rank_keys.index(max(rank_keys)) if any(scores) else None
    main_path_ids = set() if main_index is None else {nodes[main_index]["node"]}

    for node in reversed(nodes_by_id.values()):
        node["volume"] += node["weight"] * node["chars"]
        node["varying"] += node["weight"] * node["chars"] * (node["content"] or 0)
        if parent := nodes_by_id.get(node["parent"]):
            parent["volume"] += node["volume"]
            parent["varying"] += node["varying"]
        if node["node"] in main_path_ids:
            main_path_ids.add(node["parent"])

    unpruned_ids = {None}
    for node in nodes_by_id.values():
        content = node["varying"] / (node["volume"] or 1)
        composite = round(
            node["weight"] * (content + (1 - content) * node["presentation"]), 9
        )
        if node["node"] in main_path_ids or (
            node["parent"] in unpruned_ids and composite >= limit
        ):
            unpruned_ids.add(node["node"])
    importance_mask = (
        round(node["importance"], 9) >= limit and node["node"] in unpruned_ids
        for node in nodes
    )
    keep_mask = [
        index == main_index or is_important
        for index, is_important in enumerate(importance_mask)
    ]
    return keep_mask, [
        leaf for node, keep in zip(nodes, keep_mask) if keep for leaf in node["fixed"]
    ]
