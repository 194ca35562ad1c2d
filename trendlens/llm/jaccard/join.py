"""Cluster documents by exact shingle-set similarity without enumerating all pairs in a cluster.

Identical texts are deduplicated first, and texts with too few shared shingles are pruned. For each
shingle, the most central set that has it in its prefix under the first ordering becomes its hub.
Any two similar sets share a prefix shingle, and therefore a hub. Comparing each set with its hubs
connects a near-duplicate cluster of any size in one linear pass. Only sets that do not match a hub
are compared with that hub's other sets, in tiles of bounded size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id, struct

from trendlens.llm.batches import map_batches
from trendlens.llm.documents import deduplicate_texts, select_rows, text_digest
from trendlens.llm.jaccard.sets import EDGES_SCHEMA, SETS_SCHEMA, SimilarityRule
from trendlens.llm.scratch import Scratch, keep, scratch_space
from trendlens.llm.shared_keys import find_shared_keys
from trendlens.llm.tables import read_table
from trendlens.operators.graph import connected_components
from trendlens.operators.joins import join_null_safe

# Maximum number of shingles on one side of a tile. Each set counts as at least `_MIN_WEIGHT`.
LANE_SHINGLES = 200_000
_MIN_WEIGHT = 500


class _Index(NamedTuple):
    # One row per distinct text: node, digest, minimum doc_id and shingle set size.
    texts: DataFrame
    # Candidate sets, which have enough shared shingles to reach the similarity threshold.
    sets: DataFrame
    # Distinct (hub, node) assignments, excluding self-pairs, with the node's `dense` flag.
    spokes: DataFrame


def find_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster texts, returning doc_id, n_shingles, component_id and representative_id per row.

    Text is ASCII-lowercased and split on ASCII whitespace. component_id is the smallest doc_id in
    the connected component, and representative_id is the smallest with identical text. A text
    shorter than the shingle size forms one shingle. Null or blank text has no shingles and matches
    nothing. Matching uses only the text, even if ids repeat; a null id labels a component only if
    it has no non-null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(documents, rule).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, component_id) AS component_id",
        "representative_id",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one full row per component (smallest doc_id), plus all rows with null or blank text."""
    retained = _assign_components(documents, rule).filter(
        "size = 0 OR leads AND doc_id <=> component_id"
    )
    selection = retained.groupBy(struct("doc_id", "digest").alias("key")).agg(
        expr("IF(max(size) = 0, count(*), 1) AS copies")
    )
    return select_rows(
        documents, struct("doc_id", text_digest().alias("digest")), selection
    )


def similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return all similar pairs of distinct texts: representative ids a and b, and similarity.

    A cluster of n near duplicates has up to n * (n - 1) / 2 pairs. For clustering or
    deduplication, use `find_near_duplicates`, which avoids materializing them.
    """
    with scratch_space(documents.sparkSession, "jaccard") as scratch:
        texts, sets, spokes = _index(documents, rule, scratch)
        members = spokes.selectExpr(
            "hub", "explode(array(hub, node)) AS node"
        ).distinct()
        candidates = members.selectExpr(
            "*", "explode(array(true, false)) AS is_probe", "false AS joined"
        )
        edges = (
            _compare_candidates(candidates, sets, rule, spanning=False)
            .filter("a < b")
            .distinct()
        )
        for side in "ab":
            edges = edges.join(
                texts.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"), side
            )
        id_exprs = "least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b"
        return keep(edges.selectExpr(*id_exprs, "similarity"), "similar-pairs")


def _assign_components(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each row's doc_id, digest and component. `leads` flags the canonical text."""
    with scratch_space(documents.sparkSession, "jaccard") as scratch:
        index = _index(documents, rule, scratch)
        components = connected_components(_find_spanning_edges(index, rule, scratch))
        texts = index.texts.join(components, "node", "left")
        texts = texts.withColumn("component", coalesce("component", "node"))
        canonical_texts = texts.groupBy("component").agg(
            expr("min(struct(doc_id IS NULL, doc_id, digest)) AS leader")
        )
        assignments = join_null_safe(texts, canonical_texts, ["component"]).selectExpr(
            "digest",
            "size",
            "doc_id AS representative_id",
            "leader.doc_id AS component_id",
            "digest = leader.digest AS leads",
        )
        assignments = keep(assignments, "text-classes")
    return documents.select("doc_id", text_digest().alias("digest")).join(
        assignments, "digest"
    )


def _index(documents: DataFrame, rule: SimilarityRule, scratch: Scratch) -> _Index:
    nodes = deduplicate_texts(documents).withColumn(
        "node", monotonically_increasing_id()
    )
    texts = scratch.store(nodes)
    sizes, shared = find_shared_keys(texts, rule, scratch)
    candidates = shared.join(sizes, "node").filter(
        f"100 * size(shingles) >= {rule.percent} * size"
    )
    # A pair can only reach the threshold if one set shares this many shingles with the corpus.
    is_dense = expr(
        f"{100 + rule.percent} * size(shingles) >= {2 * rule.percent} * size"
    )
    sets = map_batches(candidates, rule.with_prefixes, SETS_SCHEMA).withColumn(
        "dense", is_dense
    )
    sets = scratch.store(sets)

    postings = sets.selectExpr(
        "node", "dense", "centrality", "explode(first_prefix) AS shingle"
    )
    hubs = postings.groupBy("shingle").agg(
        expr("max_by(node, struct(centrality, node)) AS hub")
    )
    spokes = join_null_safe(postings, hubs, ["shingle"]).filter("node != hub")
    spokes = scratch.store(spokes.select("hub", "node", "dense").distinct())
    return _Index(texts.drop("text").join(sizes, "node"), sets, spokes)


def _find_spanning_edges(
    index: _Index, rule: SimilarityRule, scratch: Scratch
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    _, sets, spokes = index
    candidates = spokes.selectExpr(
        "hub", "stack(2, hub, true, node, false) AS (node, is_probe)", "false AS joined"
    )
    hub_edges = scratch.store(
        _compare_candidates(candidates.distinct(), sets, rule, spanning=False)
    )

    matched = hub_edges.selectExpr("a AS hub", "b AS node", "true AS joined")
    spokes = spokes.join(matched, ["hub", "node"], "left").fillna({"joined": False})
    candidates = spokes.selectExpr("*", "explode(array(true, false)) AS is_probe")
    candidates = scratch.store(
        candidates.filter("IF(is_probe, NOT joined, joined OR dense)")
    )
    return hub_edges.union(
        scratch.store(_compare_candidates(candidates, sets, rule, spanning=True))
    )


def _compare_candidates(
    candidates: DataFrame, sets: DataFrame, rule: SimilarityRule, spanning: bool
) -> DataFrame:
    """Find edges between each hub's probes and non-probes, hashing both into buckets (lanes)."""
    weight = f"greatest(size, {_MIN_WEIGHT})"
    # The opposite side is replicated to every lane, so the smaller it is, the smaller lanes can be.
    lane_size = f"least(greatest({{}}, {LANE_SHINGLES // 10}), {LANE_SHINGLES})"
    lane_counts = (
        candidates.join(sets.select("node", "size"), "node")
        .groupBy("hub")
        .agg(
            expr(f"sum(IF(is_probe, {weight}, 0)) AS probes"),
            expr(f"sum(IF(is_probe, 0, {weight})) AS others"),
            expr("min(node) < max(node) AS several"),
        )
        .filter("probes > 0 AND others > 0 AND several")
        .selectExpr(
            "hub",
            f"ceil(probes / {lane_size.format('others')}) AS probe_lanes",
            f"ceil(others / {lane_size.format('probes')}) AS other_lanes",
        )
    )
    replicated = join_null_safe(candidates, lane_counts, ["hub"]).selectExpr(
        "hub",
        "node",
        "is_probe",
        "joined",
        "pmod(hash(node), IF(is_probe, probe_lanes, other_lanes)) AS lane",
        "explode(sequence(0, IF(is_probe, other_lanes, probe_lanes) - 1)) AS facing",
    )
    tile = [
        "IF(is_probe, lane, facing) AS probe_lane",
        "IF(is_probe, facing, lane) AS other_lane",
    ]
    return (
        replicated.selectExpr("hub", "node", "is_probe", "joined", *tile)
        .join(sets.select("node", "size", "shingles", "prefixes"), "node")
        .groupBy("hub", "probe_lane", "other_lane")
        .applyInArrow(lambda table: rule.links(table, spanning), EDGES_SCHEMA)
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using 4-word shingles and a Jaccard similarity threshold of 85%."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityRule(words=4, percent=85)).drop(
        "representative_id"
    )
