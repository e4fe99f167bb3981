"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, and ASCII letters are lowercased. Each text is represented by its
set of distinct shingles; a text shorter than the shingle width is a single shingle. Null or blank
text has an empty set and matches nothing. Identical texts are deduplicated to one representative
before the join.

There are no false negatives; shingles are compared by their 64-bit hashes. See `sketch_join` for
the algorithm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import sketch_join
from tillbook.llm.corpus import text_digest, unwrap_documents, wrap_documents
from tillbook.llm.parity import Similarity
from tillbook.operators.graphs import connected_components
from tillbook.operators.skew import skew_aware_join, lookup_join
from tillbook.runtime import materialize, materialize_with_cleanup

# Initial limit on candidates per text, and the factor by which that limit grows on each pass.
PARTNERS = 32


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `representative_id`.

    `component_id` is the minimum id in the row's connected component, or null if all its ids are
    null. `representative_id` is the minimum id among rows with identical text, and identifies that
    text in `similar_pairs`. Rows are matched on text, so sharing an id does not connect them.
    Duplicate input rows are preserved.
    """

    def resolve_id(min_id_col: str) -> Column:
        return F.when(F.col("n_shingles") > 0, F.col(min_id_col)).otherwise(
            F.col("doc_id")
        )

    return _with_canonical_docs(docs, similarity).select(
        "doc_id",
        "n_shingles",
        resolve_id("keeper_id").alias("component_id"),
        resolve_id("representative_id").alias("representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per near-duplicate group and every row without words, preserving all columns.

    The row with the lowest `doc_id` is kept, with nulls ordered last. Ties are broken by a hash of
    the text, then by a hash of the other columns.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper_id"))
    is_canonical &= F.col("digest") == F.col("keeper_digest")
    nonempty = _with_canonical_docs(docs, similarity).filter("n_shingles > 0")
    key_counts = nonempty.groupBy(
        sketch_join.row_key(), is_canonical.alias("is_keeper")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT is_keeper OR count > 1").drop("count"), "surplus"
    )

    keyed = wrap_documents(docs, F.col("doc_id").cast("bigint"), text_digest())
    keyed = keyed.select("doc", sketch_join.row_key())
    deduplicated = lookup_join(keyed, duplicate_keys, "row_key", "anti").select("doc")
    tied_keys = duplicate_keys.filter("is_keeper")
    if not tied_keys.isEmpty():
        first_by_hash = F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias(
            "doc"
        )
        resolved = (
            lookup_join(keyed, tied_keys, "row_key", "semi")
            .groupBy("row_key")
            .agg(first_by_hash)
        )
        deduplicated = deduplicated.union(resolved.select("doc"))
    return unwrap_documents(deduplicated)


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return `doc_id`, `other_id`, `intersection` and `union` for similar pairs of distinct texts.

    Each text is identified by its minimum id, and the smaller id comes first. The number of pairs
    is quadratic in the group size, so prefer `group_near_duplicates` if only the groups are needed.
    """
    texts = sketch_join.flag_candidate_texts(sketch_join.sign(docs, similarity))
    sets = sketch_join.build_sketch_sets(docs, texts, similarity)
    members = sketch_join.circles(sets).selectExpr("leader", "node", "node AS label")
    candidates = sketch_join.find_candidate_pairs(members, sets, similarity)
    edges = sketch_join.verify_pairs(candidates, sets, similarity)
    for side in ("node", "other"):
        edges = skew_aware_join(
            edges, sets.select("node", "doc_id").toDF(side, f"{side}_id"), side
        )
    ids = F.array_sort(F.array("node_id", "other_id"))
    return edges.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), "intersection", "union"
    )


def _with_canonical_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row with the id and text digest of its group's canonical document."""
    return materialize_with_cleanup(
        lambda: _find_canonical_docs(docs, similarity), "groups"
    )


def _find_canonical_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    signatures = sketch_join.sign(docs, similarity)
    texts = sketch_join.flag_candidate_texts(signatures)
    sets = sketch_join.build_sketch_sets(docs, texts, similarity)

    nodes = sets.select("node", "doc_id", "digest").join(
        _compute_component_labels(sets, similarity), "node"
    )
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")
    )
    first_per_label = materialize(
        nodes.groupBy("label").agg(first_doc.alias("first")), "firsts"
    )
    first_per_digest = skew_aware_join(nodes, first_per_label, "label").select(
        "digest", "first"
    )
    canonical_docs = texts.join(first_per_digest, "digest", "left").select(
        "digest",
        F.col("doc_id").alias("representative_id"),
        F.coalesce("first.doc_id", "doc_id").alias("keeper_id"),
        F.coalesce("first.digest", "digest").alias("keeper_digest"),
    )
    rows = signatures.select("row", "doc_id", "digest", "n_shingles")
    return skew_aware_join(rows, materialize(canonical_docs, "keepers"), "digest")


def _compute_component_labels(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each `node` the `label` of its connected component.

    Each set is first compared only with its leader of highest `commonness`, which merges most of a
    group with one comparison per member. Later passes only compare pairs with different labels.
    """
    members = sketch_join.circles(sets)
    best_leader = (
        F.max(F.struct("commonness", "leader")).getField("leader").alias("other")
    )
    leader_pairs = members.groupBy("node").agg(best_leader).filter("node != other")
    leader_edges = sketch_join.verify_pairs(
        materialize(leader_pairs, "followers"), sets, similarity
    )
    labels = sets.select("node").join(leader_edges, "node", "left")
    labels = materialize(
        labels.selectExpr("node", "coalesce(other, node) AS label"), "labels"
    )

    max_candidates, has_more = PARTNERS, True
    while has_more:
        labelled = members.join(labels, "node").select("leader", "node", "label")
        candidates = sketch_join.find_candidate_pairs(
            labelled, sets, similarity, max_candidates
        )
        labels = _merge_labels(
            labels, sketch_join.verify_pairs(candidates, sets, similarity)
        )
        max_candidates = max_candidates * PARTNERS
        has_more = not candidates.filter("has_more").isEmpty()
    return labels


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that components connected by an edge share one label."""
    for side in ("node", "other"):
        edges = skew_aware_join(edges, labels.toDF(side, f"{side}_label"), side)
    components = connected_components(edges.select("node_label", "other_label"))
    relabelled = skew_aware_join(
        labels, components.toDF("label", "merged"), "label", "left"
    )
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, label) AS label"), "labels"
    )
