"""Near-duplicate clustering by exact Jaccard similarity of word shingles, using a grouped prefix-filter join.

Two sets can be similar only if their *prefixes* (their few rarest shingles) overlap. Documents with the same prefix
and size form a *group*. Candidate pairs are filtered at the group level, then expanded to group members and
verified against the texts (Bouros, Ge and Mamoulis, 2012).

Texts that are already connected need no further edges, so large clusters avoid an all-pairs comparison:

1. Identical sets are deduplicated into one *node*. Each node is compared with its group's leader, and each group in
   a hot shingle's posting list with that list's centre. This is linear and connects nearly all of a large cluster.
2. All candidate pairs that still span different components are verified, so no connection is missed.

Templated texts may all be candidates of each other without being similar. Their posting list is split into tiles with
a bounded number of pairs, and a bitmap filter prunes nearly all of those during the join (Sandes et al., 2020).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
)

from fairnight.batches import Columns
from fairnight.execution import checkpoint, row_count, materialize_parquet
from fairnight.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from fairnight.llm.components import connected_components, relabel
from fairnight.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    exclude_documents,
)
from fairnight.llm.shingles import (
    select_rarest_shingles,
    build_shingle_counters,
    build_shingle_sets,
)
from fairnight.llm.tasks import broadcasting, map_slices, release_session_memory
from fairnight.operators.joins import lookup_join, salted_join
from fairnight.sources.files import temporary_folder

# A shingle is a hot key if its posting list has at least this many groups.
HOT_KEY_THRESHOLD = 4
# A text with more candidate pairs than this is replicated across several tasks.
TASK_PAIRS = 500
# Approximate number of groups on each side of a self-join tile.
TILE_SIDE = 500
_EDGE_COLUMNS = ("source", "target")
_BITMAP_WORDS = 8
_SIGNATURE_SCHEMA = (
    "doc_id bigint, version int, size int, content binary, outline binary, prefix array<bigint>, "
    "histogram array<int>, bitmap array<bigint>"
)
# Combined length and positional filter: ``reach`` is the maximum size of a similar set, assuming the two sets
# share no shingle before this prefix position.
_SIZE_FILTER = "size <= other.reach AND other.size <= reach"


@dataclass(frozen=True)
class SimilarityRule:
    """Settings that determine when two documents are near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Shingles are ranked by frequency using ``2 ** counter_bits`` shared four-byte counters. More counters mean
    # fewer false-positive candidates in a large corpus, but do not change the result.
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 6 <= self.counter_bits <= 26
        ):
            raise ValueError(
                "Shingles need a word, the threshold must be in (0, 1], and counter_bits from 6 to 26"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into the connected components of their similarity graph.

    Returns the document key, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``representative``,
    which is true for exactly one row per cluster, a row with that id. The threshold is inclusive. Null texts and
    texts without words are singletons. Duplicate rows are treated like any other duplicates, and a null id is the
    component id only if the cluster has no non-null id. Shingles are compared by their 64-bit hashes.
    """
    texts = select_keyed_texts(documents)
    with temporary_folder(documents.sparkSession, "near-duplicates") as scratch:
        signatures = _build_signatures(texts, similarity, scratch)
        verify = partial(
            _links,
            texts=texts,
            signatures=signatures,
            similarity=similarity,
            scratch=scratch,
        )
        non_empty = signatures.filter("size > 0")
        members = _members(non_empty, scratch)
        entries = _find_shared_prefix_entries(non_empty, members, similarity, scratch)

        labels = connected_components(
            verify(_pair_with_centres(entries, members)), scratch
        )
        members = relabel(
            members.withColumn("component", col("node")), "component", labels
        )
        non_singletons = materialize_parquet(
            members.filter("members > 1 OR component <> node"), scratch
        )
        edges = verify(
            _pair_across_components(
                entries, non_singletons, signatures, similarity, scratch
            )
        )
        component_edges = relabel(relabel(edges, "source", labels), "target", labels)
        clusters = relabel(
            members, "component", connected_components(component_edges, scratch)
        ).select("content", "component")
        return checkpoint(_assign_component_ids(signatures, clusters, scratch))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep each cluster's representative with all its columns. Repeated rows are deduplicated if they contain words."""
    count_exprs = expr("count_if(representative) AS kept"), expr(
        "count_if(NOT representative) AS dropped"
    )
    duplicates = checkpoint(
        cluster_near_duplicates(documents, similarity)
        .groupBy(*DOCUMENT_KEY)
        .agg(*count_exprs)
        .filter("dropped > 0")
    )
    retained = exclude_documents(documents, duplicates)
    repeated_keys = checkpoint(duplicates.filter("kept > 0"))
    if not row_count(repeated_keys):
        return retained
    deduplicated = lookup_join(
        select_keyed_rows(documents), repeated_keys, DOCUMENT_KEY, "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return retained.union(deduplicated.select("row.*"))


def _build_signatures(
    texts: DataFrame, similarity: SimilarityRule, scratch: str
) -> DataFrame:
    """Compute a signature and a unique ``row`` id for each document.

    ``content`` is a 128-bit hash of the shingle set, and ``outline`` a hash of its prefix and size. ``histogram``
    counts shingles by the top byte of their hash, and each shingle toggles one bit of ``bitmap``.
    """
    counters = build_shingle_counters(
        texts, similarity.shingle_words, similarity.counter_bits
    )
    with broadcasting(texts.sparkSession, counters) as counters_bc:
        signatures = map_slices(
            texts,
            partial(
                _compute_batch_signatures, similarity=similarity, counters=counters_bc
            ),
            _SIGNATURE_SCHEMA,
        )
        return materialize_parquet(
            signatures.withColumn("row", monotonically_increasing_id()), scratch
        )


def _compute_batch_signatures(
    texts: pa.RecordBatch, similarity: SimilarityRule, counters: Broadcast
) -> Columns:
    numer, denom = similarity.ratio
    sets = build_shingle_sets(texts["text"], similarity.shingle_words)
    prefixes = [
        select_rarest_shingles(
            shingles, len(shingles) * (denom - numer) // denom + 1, counters.value
        )
        for shingles in sets
    ]
    return {
        **{name: texts[name] for name in DOCUMENT_KEY},
        "size": [len(shingles) for shingles in sets],
        "content": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "outline": [
            xxhash.xxh3_128_digest(prefix, seed=len(shingles))
            for prefix, shingles in zip(prefixes, sets)
        ],
        "prefix": to_list_array(
            np.concatenate(prefixes).view(np.int64),
            lengths_to_offsets([len(prefix) for prefix in prefixes]),
        ),
        "histogram": [
            np.bincount((shingles >> np.uint64(56)).view(np.int64), minlength=256)
            for shingles in sets
        ],
        "bitmap": _build_bitmaps(sets),
    }


def _build_bitmaps(sets: list[np.ndarray]) -> pa.ListArray:
    n_bits = 64 * _BITMAP_WORDS
    bit_indices = (np.concatenate(sets) >> np.uint64(32)).view(np.int64) % n_bits
    flip_counts = np.bincount(
        parent_indices(lengths_to_offsets(list(map(len, sets)))) * n_bits + bit_indices,
        minlength=len(sets) * n_bits,
    )
    return to_list_array(
        np.packbits(flip_counts & 1).view(np.int64),
        np.arange(len(sets) + 1) * _BITMAP_WORDS,
    )


def _members(signatures: DataFrame, scratch: str) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its group's ``leader`` and node count (``members``)."""
    nodes = materialize_parquet(
        signatures.groupBy("content", "outline").agg(F.min("row").alias("node")),
        scratch,
    )
    groups = nodes.groupBy("outline").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    return materialize_parquet(
        salted_join(nodes, groups, ["outline"]).drop("outline"), scratch
    )


def _find_shared_prefix_entries(
    signatures: DataFrame, members: DataFrame, similarity: SimilarityRule, scratch: str
) -> DataFrame:
    """Return one row per group and shared prefix ``shingle``, with the number of ``groups`` that share it."""
    numer, denom = similarity.ratio
    prefixes = signatures.selectExpr("row AS leader", "size", "prefix")
    non_leaders = prefixes.select("leader").join(
        members.filter("node = leader"), "leader", "left_anti"
    )
    prefixes = lookup_join(prefixes, non_leaders, ["leader"], "left_anti")
    entries = prefixes.selectExpr(
        "leader", "size", "posexplode(prefix) AS (position, shingle)"
    )
    shared_shingles = (
        entries.groupBy("shingle").agg(count("*").alias("groups")).filter("groups > 1")
    )
    max_size_expr = (
        f"bigint(size - position) * {numer + denom} DIV {numer} - size AS reach"
    )
    return materialize_parquet(
        salted_join(entries, shared_shingles, ["shingle"]).selectExpr(
            "*", max_size_expr
        ),
        scratch,
    )


def _pair_with_centres(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each node with its group leader, and each group in a hot posting list with that list's centre.

    The centre is the group with the fewest shingles rarer than the shared one.
    """
    hot_entries = entries.filter(col("groups") >= HOT_KEY_THRESHOLD)
    centres = hot_entries.groupBy("shingle").agg(
        expr("min(struct(position, leader, size, reach)) AS other")
    )
    inter_group = salted_join(hot_entries, centres, ["shingle"], where=_SIZE_FILTER)
    intra_group = members.selectExpr("leader AS source", "node AS target")
    return (
        inter_group.selectExpr("other.leader AS source", "leader AS target")
        .union(intra_group)
        .filter("source <> target")
    )


def _pair_across_components(
    entries: DataFrame,
    members: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityRule,
    scratch: str,
) -> DataFrame:
    """Return all pairs of nodes in different components whose groups pass the filters.

    A *part* is the subset of a group that belongs to one component. Each posting list is probed only by the parts
    outside its largest component, which avoids work quadratic in that component's size. ``members`` may omit nodes
    that are both a singleton group and a singleton component.
    """
    member_count = row_count(members)
    parts = members.select("leader", "component", "members").distinct()
    postings = lookup_join(
        entries, parts.drop("members"), ["leader"], "left", lookup_rows=member_count
    )
    postings = postings.drop("position", "groups").withColumn(
        "component", coalesce("component", "leader")
    )
    # Add a synthetic posting list per group so that its parts are compared with each other.
    intra_group = parts.filter("members > 1").selectExpr(
        "leader", "component", "leader AS shingle", "0 size", "0L reach"
    )
    postings = postings.unionByName(intra_group)

    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("parts"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("component", "parts").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        expr(f"ceil(sum(parts) / {TILE_SIDE}) AS bands"),
        expr(f"ceil((sum(parts) - max(parts)) / {TILE_SIDE}) AS stray_bands"),
    )
    multi_component = shingle_stats.filter("stray_bands > 0")
    candidates = salted_join(
        postings,
        multi_component,
        ["shingle"],
        where="size <= most_reach AND least_size <= reach",
    )
    candidates = candidates.selectExpr(
        "* EXCEPT (largest, least_size, most_reach)", "component <> largest AS stray"
    )
    with_sketches = candidates.join(
        _build_sketches(signatures, members).hint("merge"), ["leader", "component"]
    )
    matches = _tiled_self_join(materialize_parquet(with_sketches, scratch), similarity)
    endpoints_sql = "struct(leader, component), struct(other.leader AS leader, other.component AS component)"
    pairs = matches.selectExpr(
        f"least({endpoints_sql}) AS source", f"greatest({endpoints_sql}) AS target"
    ).distinct()
    for endpoint in _EDGE_COLUMNS:
        nodes = members.selectExpr(f"struct(leader, component) AS {endpoint}", "node")
        expanded = lookup_join(
            pairs, nodes, [endpoint], "left", lookup_rows=member_count
        )
        pairs = expanded.withColumn(
            endpoint, coalesce("node", f"{endpoint}.leader")
        ).drop("node")
    return pairs


def _build_sketches(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each part's maximum set ``size`` and the bitwise AND (``in_all``) and OR (``in_any``) of its bitmaps."""
    bitmaps = signatures.select("row", "size", "bitmap")
    assignments = members.selectExpr("node row", "leader", "component")
    nodes = lookup_join(
        bitmaps, assignments, ["row"], "left", lookup_rows=row_count(members)
    )
    in_all, in_any = (
        ", ".join(f"bit_{op}(bitmap[{word}])" for word in range(_BITMAP_WORDS))
        for op in ("and", "or")
    )
    sketch = f"struct(max(size) AS size, array({in_all}) AS in_all, array({in_any}) AS in_any) AS sketch"
    return nodes.groupBy(
        *(coalesce(name, "row").alias(name) for name in ("leader", "component"))
    ).agg(expr(sketch))


def _tiled_self_join(parts: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Join each part to its candidate matches (``other``) outside the largest component of its posting list.

    Both sides are hash-partitioned into bands, and each pair of bands gets its own join key. The Hamming distance
    between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    numer, denom = similarity.ratio

    def build_tile_exprs(hash_col: str, explode_col: str) -> list[str]:
        return [
            f"pmod(hash(leader, component), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        ]

    other_expr = "struct(leader, component, size, reach, sketch) AS other"
    probe_parts = parts.filter("stray").selectExpr(
        "shingle", other_expr, *build_tile_exprs("stray_band", "band")
    )
    diff_template = "sketch.in_all[{0}] & ~other.sketch.in_any[{0}] | other.sketch.in_all[{0}] & ~sketch.in_any[{0}]"
    distance = " + ".join(
        f"bit_count({diff_template.format(word)})" for word in range(_BITMAP_WORDS)
    )
    exceeds_max_distance = f"({distance}) * {denom + numer}L > (sketch.size + other.sketch.size) * {denom - numer}L"
    parts = parts.selectExpr("*", *build_tile_exprs("band", "stray_band"))
    joined = parts.join(probe_parts.hint("merge"), ["shingle", "band", "stray_band"])
    return joined.filter(
        f"(NOT stray OR component < other.component) AND {_SIZE_FILTER} AND NOT {exceeds_max_distance}"
    )


def _links(
    pairs: DataFrame,
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityRule,
    scratch: str,
) -> DataFrame:
    """Return the node pairs with similar texts. Shingle sets are recomputed because they are larger than the texts."""
    # Candidate generation has run dozens of distinct query plans.
    release_session_memory(pairs.sparkSession)
    pairs = materialize_parquet(pairs.distinct(), scratch)
    if row_count(pairs):
        pairs = materialize_parquet(
            _filter_by_histogram_distance(pairs, signatures, similarity), scratch
        )
    if not row_count(pairs):
        return pairs
    keys = _filter_paired_signatures(signatures.select("row", *DOCUMENT_KEY), pairs)
    candidate_texts = lookup_join(
        texts, keys, DOCUMENT_KEY, lookup_rows=2 * row_count(pairs)
    )
    texts = materialize_parquet(
        candidate_texts.select("row", "text").distinct(), scratch
    )
    return map_slices(
        _join_endpoint_values(pairs, texts),
        partial(_verify_pairs, similarity=similarity),
        "source long, target long",
    )


def _filter_by_histogram_distance(
    pairs: DataFrame, signatures: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Prune pairs by histogram distance, a lower bound on set distance, to avoid shuffling their texts."""
    numer, denom = similarity.ratio
    histograms = _filter_paired_signatures(signatures.select("row", "histogram"), pairs)
    bin_margin = f"(a, b) -> {denom}L * least(a, b) - {numer}L * greatest(a, b)"
    total_margin = f"aggregate(zip_with(source_histogram, target_histogram, {bin_margin}), 0L, (a, b) -> a + b)"
    return (
        _join_endpoint_values(pairs, histograms)
        .filter(f"{total_margin} >= 0")
        .select(*_EDGE_COLUMNS)
    )


def _filter_paired_signatures(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr("explode(array(source, target)) AS row").distinct()
    return lookup_join(
        signatures, endpoints, ["row"], "left_semi", lookup_rows=2 * row_count(pairs)
    )


def _join_endpoint_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both endpoints of each pair.

    Centres are on the source side, which is joined last to avoid shuffling a copy of their value for every pair.
    """
    for endpoint in reversed(_EDGE_COLUMNS):
        pairs = salted_join(
            pairs,
            values.toDF(endpoint, f"{endpoint}_{values.columns[1]}"),
            [endpoint],
            shard_rows=TASK_PAIRS,
        )
    return pairs


def _verify_pairs(pairs: pa.RecordBatch, similarity: SimilarityRule) -> Columns:
    numer, denom = similarity.ratio
    texts = pa.concat_arrays(
        [pairs["source_text"], pairs["target_text"]]
    ).dictionary_encode()
    sets = build_shingle_sets(texts.dictionary, similarity.shingle_words)
    is_similar = []
    for source, target in zip(*np.split(texts.indices.to_numpy(), 2)):
        overlap = len(np.intersect1d(sets[source], sets[target], assume_unique=True))
        is_similar.append(
            denom * overlap >= numer * (len(sets[source]) + len(sets[target]) - overlap)
        )
    return {endpoint: pairs[endpoint].filter(is_similar) for endpoint in _EDGE_COLUMNS}


def _assign_component_ids(
    signatures: DataFrame, clusters: DataFrame, scratch: str
) -> DataFrame:
    rows = salted_join(
        signatures.select(*DOCUMENT_KEY, "row", "size", "content"),
        clusters,
        ["content"],
        "left",
    )
    rows = materialize_parquet(
        rows.withColumn("component", coalesce("component", "row")).drop("content"),
        scratch,
    )
    representatives = rows.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL AS nameless, doc_id, version, row)) head")
    )
    return salted_join(rows, representatives, ["component"]).selectExpr(
        *DOCUMENT_KEY,
        "bigint(size) AS n_shingles",
        "head.doc_id AS component_id",
        "row = head.row AS representative",
    )
