"""Exact Jaccard similarity joins that avoid an all-pairs comparison.

The algorithm relies on five properties:

* If two sets are split into chunks by the same hash, at least one pair of corresponding chunks is
  at least as similar as the sets. Large sets are thus processed in chunks and needn't fit in a row.
* With items sorted by ascending frequency, two similar chunks share two items in their prefixes
  (prefix filtering; Wang, Li and Feng, SIGMOD 2012). Such an item pair is a signature, and only
  chunks that share a signature are compared. Very frequent items rarely appear in signatures.
* The smaller chunk contains the signature within an even shorter prefix (Xiao et al., WWW 2008).
  Chunks that contain it only beyond that prefix (`fringe`) needn't be compared with each other.
* Two chunks that share an item skipped by a signature were already compared under an earlier
  signature. Duplicates are therefore compared once rather than once per signature.
* A 64-bit bitmap per chunk gives an upper bound on overlap, which prunes most remaining candidates.

The chunks for each signature are divided into evenly sized slices, so that a skewed signature is
distributed across tasks.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trendlens.functions.ordering import asc, desc
from trendlens.operators.joins import join_null_safe
from trendlens.operators.ranking import top_k_per_group
from trendlens.operators.vocabulary import build_vocabulary, compute_set_sizes
from trendlens.storage.workspace import checkpoint, store

# Signatures with at most this many slices are probed in full on the first pass.
_FEW_SLICES = 16


def similar_pairs(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    chunk_size: int = 32,
    slice_size: int = 512,
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` items and Jaccard similarity >= `threshold`.

    Returns owner_a < owner_b, size_a, size_b, shared and similarity.
    """
    index = _SignatureIndex(members, threshold, min_size, chunk_size, slice_size)
    return index.matches(index.entries, "a.owner < b.owner", "sequence(0L, slices - 1)")


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    limit: int,
    min_size: int = 1,
    chunk_size: int = 32,
    slice_size: int = 16,
) -> DataFrame:
    """Find `limit` similar sets `owner_b` for each set `owner_a`, or all of them if fewer exist.

    Each set starts by probing one slice of a frequent signature, and probes more only while it has
    too few matches and slices remain. Sets in a large group of near-duplicates finish on the first
    pass, so the group's cost is linear rather than quadratic, yet no set gets too few matches.
    """
    index = _SignatureIndex(members, threshold, min_size, chunk_size, slice_size)
    similarity_order = desc("similarity") + asc("owner_b")
    probes = index.entries
    results = None
    slices_probed = 0
    slice_limit = 1
    while True:
        last_offset = (
            f"IF(slices <= {_FEW_SLICES}, slices, least(slices, {slice_limit})) - 1"
        )
        matches = index.matches(
            probes, "a.owner != b.owner", f"sequence({slices_probed}L, {last_offset})"
        )
        if results is not None:
            matches = matches.unionByName(results).distinct()
        top_matches = top_k_per_group(matches, ["owner_a"], similarity_order, limit)
        results = checkpoint(top_matches.drop("position"))

        slices_probed = slice_limit
        slice_limit = slice_limit * 8
        probes = probes.filter(f"slices > {max(slices_probed, _FEW_SLICES)}")
        if not probes.isEmpty():
            completed = (
                results.groupBy(expr("owner_a AS owner"))
                .count()
                .filter(f"count = {limit}")
            )
            probes = checkpoint(
                join_null_safe(probes, completed, ["owner"], "left_anti")
            )
        if probes.isEmpty():
            return results


class _SignatureIndex:
    """An inverted index from signatures to the sets that contain them."""

    def __init__(
        self,
        members: DataFrame,
        threshold: float,
        min_size: int,
        chunk_size: int,
        slice_size: int,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        # Store the threshold as an integer ratio so that comparisons are exact at the boundary.
        self._part, self._whole = Fraction(str(threshold)).as_integer_ratio()
        self._pieces = store(
            self._cut_into_pieces(members, min_size, chunk_size), "set-pieces"
        )
        self.entries = checkpoint(_assign_slices(self._signatures(), slice_size))

    def matches(
        self, probes: DataFrame, pair_filter: str, offsets_sql: str
    ) -> DataFrame:
        """Probe the index with the given entries and return the verified pairs of similar sets.

        `offsets_sql` is an SQL array of the slices to probe, as offsets from `first_slice`.
        `pair_filter` is an SQL predicate on the probe entry `a` and the indexed entry `b`.
        """
        slice_probes = probes.selectExpr(
            "*", f"explode({offsets_sql}) AS visit"
        ).withColumn("slice", expr("pmod(first_slice + visit, slices)"))
        bitmap_bound = (
            "(a.shareable + b.shareable - bit_count(a.bitmap ^ b.bitmap)) DIV 2"
        )
        overlap_filter = self._enough(
            f"least(a.reach, b.reach, {bitmap_bound})", "a.length + b.length"
        )
        join_condition = f"""a.signature = b.signature AND a.slice = b.slice AND a.parts = b.parts
                   AND (a.at_home OR b.at_home) AND (a.skipped = b.skipped) IS NOT TRUE
                   AND {overlap_filter} AND {pair_filter}"""
        candidates = (
            slice_probes.alias("a")
            .join(self.entries.alias("b").hint("merge"), expr(join_condition))
            .selectExpr("a.parts", "a.owner AS owner_a", "b.owner AS owner_b")
            .distinct()
        )
        return self._verify(candidates)

    def _enough(self, overlap: str, total_size: str) -> str:
        return f"({overlap}) * {self._part + self._whole}L >= ({total_size}) * {self._part}L"

    def _cut_into_pieces(
        self, members: DataFrame, min_size: int, chunk_size: int
    ) -> DataFrame:
        """Hash each set into 2^n chunks, holding the sorted ids of items shared with other sets.

        Two sets are compared using the larger set's chunk count. Each set is therefore split at its
        own chunk count (flagged `at_home`) and at those of any larger sets it could match.
        """

        def log2_chunks_sql(size: str) -> str:
            return f"int(greatest(ceil(log2(({size}) / {chunk_size})), 0))"

        min_exp = log2_chunks_sql("size")
        max_exp = log2_chunks_sql(f"size * {self._whole} DIV {self._part}")
        sizes = compute_set_sizes(members).filter(f"size >= {min_size}")
        vocabulary = build_vocabulary(members, min_owners=2, rarest_first=True)
        return (
            join_null_safe(members.join(vocabulary, "item", "left"), sizes, ["owner"])
            .selectExpr(
                "*", f"posexplode(sequence({min_exp}, {max_exp})) AS (step, doublings)"
            )
            .selectExpr("*", "step = 0 AS at_home", "shiftleft(1L, doublings) AS parts")
            .withColumn("part", expr("pmod(xxhash64(item), parts)"))
            .groupBy("owner", "size", "parts", "at_home", "part")
            .agg(
                expr("int(count(*)) AS length"),
                expr("sort_array(collect_list(id)) AS ids"),
                expr(
                    "bit_xor(IF(id IS NULL, 0L, shiftleft(1L, hash(id) & 63))) AS bitmap"
                ),
            )
        )

    def _signatures(self) -> DataFrame:
        """Generate one row per chunk and signature, built from the items at positions i and j.

        `reach` is the maximum overlap with another chunk if these are their first common items.
        `skipped` is the last item before position j that isn't part of the signature.
        """
        min_overlap = (
            f"int((length * {self._part}L + {self._whole - 1}) DIV {self._whole})"
        )
        # Chunks small enough to match on one common item also get single-item signatures.
        second_index = "explode(sequence(i + int(needed > 1), least(spare + 1, size(ids) - 1))) AS j"
        return (
            self._pieces.selectExpr(
                "*", f"{min_overlap} AS needed", "size(ids) - needed AS spare"
            )
            .filter("spare >= 0")
            .selectExpr("*", "explode(sequence(0, spare)) AS i")
            .selectExpr("*", second_index)
            .selectExpr(
                "xxhash64(parts, ids[i], ids[j]) AS signature",
                "owner",
                "parts",
                "at_home",
                "length",
                "bitmap",
                "size(ids) AS shareable",
                "get(ids, IF(j > i + 1, j, i) - 1) AS skipped",
                "size(ids) - j + int(i < j) AS reach",
                f"NOT {self._enough('reach', '2 * length')} AS fringe",
            )
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        chunks_a, chunks_b = (
            self._pieces.selectExpr(
                "parts",
                "part",
                *(f"{name} AS {name}_{side}" for name in ("owner", "size", "ids")),
            )
            for side in "ab"
        )
        return (
            candidates.join(chunks_a, ["owner_a", "parts"])
            .join(chunks_b, ["owner_b", "parts", "part"])
            .groupBy("owner_a", "owner_b", "size_a", "size_b")
            .agg(expr("sum(size(array_intersect(ids_a, ids_b))) AS shared"))
            .filter(self._enough("shared", "size_a + size_b"))
            .selectExpr("*", "shared / (size_a + size_b - shared) AS similarity")
        )


def _assign_slices(signatures: DataFrame, slice_size: int) -> DataFrame:
    """Prune signatures that can't produce a new match and assign the remaining entries to slices.

    Each entry is indexed under `slice` and probes the first `slices` slices, starting from
    `first_slice`. Fringe entries get separate trailing slices, which they don't probe themselves.
    """
    fits_one_slice = f"count(*) <= {slice_size}"
    already_compared = "count(skipped) = count(*) AND min(skipped) = max(skipped)"
    is_prunable = (
        f"count(*) = 1 OR every(fringe) OR NOT any(at_home) OR ({already_compared})"
    )
    slice_counts = (
        signatures.groupBy("signature")
        .agg(
            expr(f"{is_prunable} AS futile"),
            expr(f"ceil(count_if(NOT fringe) / {slice_size}) AS core"),
            expr(
                f"IF({fits_one_slice}, 0, ceil(count_if(fringe) / {slice_size})) AS outer_slices"
            ),
        )
        .filter("NOT futile")
    )
    return join_null_safe(
        signatures, slice_counts.hint("merge"), ["signature"]
    ).selectExpr(
        *signatures.columns,
        "IF(fringe, core, core + outer_slices) AS slices",
        "pmod(xxhash64(owner), core) AS first_slice",
        """IF(fringe AND outer_slices > 0,
              core + pmod(xxhash64(owner), outer_slices), first_slice) AS slice""",
    )
