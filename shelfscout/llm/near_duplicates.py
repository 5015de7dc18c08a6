"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import as_bytes, map_to_struct
from shelfscout.llm.minhash import CirculantMinHash
from shelfscout.llm.prefix_filter import (
    generate_hub_pairs,
    iter_candidate_pair_batches,
    build_prefix_postings,
)
from shelfscout.llm.rows import (
    join_salted_by_size,
    deduplicate_by_id,
    restore_columns,
    set_aside,
)
from shelfscout.operators.components import connected_components
from shelfscout.operators.joins import LookupTable, join_lookup
from shelfscout.sources.scratch import checkpoint, materialize

DEFAULT_MINHASH = CirculantMinHash()


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: CirculantMinHash = DEFAULT_MINHASH,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), where ``component_id`` is the smallest id in the cluster.

    1. Documents with identical shingle sets are represented by the one with the smallest id.
    2. Each representative is compared with the lowest-id document that shares one of its LSH buckets.
    3. Buckets that still span several components go through an exact prefix filter. Its candidate pairs are verified
       in batches, merging components after each, so no bucket is truncated or expanded into all its pairs.

    A null or wordless text has no shingles and forms a singleton cluster. Long texts are compared on all their
    shingles. The threshold is inclusive. Rows with a null id are dropped, and rows are deduplicated by id
    (see :func:`deduplicate_by_id`). Other columns are ignored. Empty input yields empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    return _cluster_documents(deduplicate_by_id(texts, "doc_id"), minhash)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: CirculantMinHash = DEFAULT_MINHASH,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns; see :func:`find_near_duplicates`."""
    rows = set_aside(
        deduplicate_by_id(docs, id_column),
        doc_id=F.col(id_column),
        text=F.col(text_column),
    )
    duplicate_ids = (
        _cluster_documents(rows.select("doc_id", "text"), minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return restore_columns(
        join_lookup(rows, duplicate_ids, ["doc_id"], "left_anti"), docs
    )


def _cluster_documents(texts: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    summary = map_to_struct(
        minhash.summarise,
        "size long, digest binary, buckets array<long>",
        as_bytes("text"),
    )
    signatures = materialize(
        texts.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*"),
        "signatures",
    )
    non_empty_df = signatures.filter("size > 0")
    exact_duplicates = LookupTable(
        _find_identical_shingle_sets(non_empty_df), ["doc_id"]
    )
    members = _get_bucket_members(exact_duplicates.join(non_empty_df, "left_anti"))

    candidates = join_lookup(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    components = _ConnectedComponents(
        materialize(
            candidates.select("doc_id", as_bytes("text").alias("text")), "candidates"
        ),
        minhash,
    )
    initial_pairs = members.groupBy("doc_id").agg(F.min("leader").alias("partner"))
    components.link(initial_pairs.filter("partner != doc_id"))
    _resolve_mixed_buckets(components, members)

    with_originals = exact_duplicates.join(signatures.select("doc_id", "size"), "left")
    rows = with_originals.select(
        F.col("doc_id").alias("own_id"),
        "size",
        F.coalesce("original", "doc_id").alias("doc_id"),
    )
    return components.label(rows).selectExpr(
        "own_id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "own_id = component AS kept",
    )


def _find_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, original) for each document with the same shingle set as a document with a smaller id."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_groups = checkpoint(digest_groups.filter("n > 1"))
    joined = join_salted_by_size(
        signatures.select("doc_id", "digest"),
        duplicate_groups,
        duplicate_groups,
        "digest",
    )
    return joined.filter("doc_id != original").select("doc_id", "original")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, leader, n) for buckets with at least two documents; ``leader`` is the smallest id."""
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1"), "buckets")
    return materialize(
        join_salted_by_size(entries, shared_buckets, shared_buckets, "bucket"),
        "members",
    )


class _ConnectedComponents:
    """Connected components of the candidate documents, updated incrementally as pairs are verified."""

    def __init__(self, texts: DataFrame, minhash: CirculantMinHash):
        self.texts, self.minhash = texts, minhash
        self._components: LookupTable | None = None

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's ``doc_id`` to ``df``."""
        if self._components is None:
            return df.withColumn("component", F.col("doc_id"))
        return self._components.join(df, "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )

    def link(self, pairs: DataFrame) -> None:
        """Verify (doc_id, partner) candidate pairs and merge the components of those that meet the threshold."""
        pairs = checkpoint(pairs)
        if pairs.isEmpty():
            return
        partner_counts = checkpoint(
            pairs.groupBy("partner").agg(F.count("*").alias("n"))
        )
        partner_texts = self.texts.toDF("partner", "partner_text").join(
            partner_counts, "partner", "left_semi"
        )
        text_pairs = join_salted_by_size(
            pairs.join(self.texts, "doc_id"), partner_texts, partner_counts, "partner"
        )
        similarity_check = map_to_struct(
            self.minhash.confirm,
            "similar boolean",
            F.col("text"),
            F.col("partner_text"),
        )
        new_edges = checkpoint(
            text_pairs.withColumn("verdict", similarity_check)
            .filter("verdict.similar")
            .select("doc_id", "partner")
        )
        if not new_edges.isEmpty():
            self._merge(new_edges)

    def _merge(self, new_edges: DataFrame) -> None:
        edges = (
            new_edges
            if self._components is None
            else new_edges.union(self._components.table)
        )
        # Materialize, because a checkpoint would propagate its size estimate, which compounds with every join in every merge.
        labels = materialize(
            connected_components(edges.toDF("a", "b")).toDF("doc_id", "name"),
            "components",
        )
        min_ids = labels.groupBy("name").agg(F.min("doc_id").alias("component"))
        self._components = LookupTable(
            join_lookup(labels, min_ids, ["name"]).select("doc_id", "component"),
            ["doc_id"],
        )


def _resolve_mixed_buckets(
    components: _ConnectedComponents, members: DataFrame
) -> None:
    """Find and merge the remaining near duplicates among documents in buckets that span several components."""
    bucket_stats = (
        components.label(members)
        .groupBy("bucket")
        .agg(F.min("component"), F.max("component"), F.count("*"))
    )
    mixed_buckets = checkpoint(
        bucket_stats.toDF("bucket", "first", "last", "n")
        .filter("first != last")
        .select("bucket", "n")
    )
    if mixed_buckets.isEmpty():
        return
    unresolved_ids = (
        join_salted_by_size(
            members, mixed_buckets, mixed_buckets, "bucket", "left_semi"
        )
        .select("doc_id")
        .distinct()
    )
    shingle_struct = map_to_struct(
        components.minhash.list_shingles, "shingles array<long>", F.col("text")
    )
    shingle_sets = components.texts.join(unresolved_ids, "doc_id").select(
        "doc_id", shingle_struct["shingles"].alias("shingles")
    )
    shingles = shingle_sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    postings = materialize(
        build_prefix_postings(
            materialize(shingles, "shingles"), components.minhash.percent
        ),
        "prefixes",
    )
    components.link(generate_hub_pairs(components.label(postings)))
    for pairs in iter_candidate_pair_batches(postings, components.label):
        components.link(pairs)
