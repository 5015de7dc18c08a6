"""Prefix filtering for exact set similarity joins, without enumerating every pair that shares a shingle.

Shingles are sorted by ascending document frequency. If two sets overlap enough, their first shared shingle is in
the prefix of both (Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008). Shingles of a
widely quoted passage are frequent, so they sort last and generate no candidate pairs.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.llm.rows import join_salted_by_size
from shelfscout.sources.scratch import materialize

# Target candidate pairs per posting in each batch, so a batch costs about as much as building the postings.
PAIRS_PER_POSTING = 2


def build_prefix_postings(shingles: DataFrame, threshold_percent: int) -> DataFrame:
    """Filter materialized (doc_id, size, shingle) rows to those that can be the first match with a similar set.

    ``reach`` is the maximum size of a similar set, given that this is the first shared shingle.
    """
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"),
        "shared-shingles",
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n"), F.desc("shingle")
    )
    ranked = join_salted_by_size(
        shingles, shared_shingles, shared_shingles, "shingle"
    ).withColumn("rest", F.row_number().over(frequency_desc_window))
    suffix_length = F.col("rest").cast("long")
    max_partner_size = F.floor(
        (suffix_length * (100 + threshold_percent) - threshold_percent * F.col("size"))
        / threshold_percent
    )
    return ranked.filter(
        100 * suffix_length >= threshold_percent * F.col("size")
    ).select("shingle", "doc_id", "size", max_partner_size.alias("reach"))


def find_cross_component_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings that could still link two components, each with its ``hub``, and per-shingle counts.

    A shingle's hub is the set with the most slack (``reach - size``), making it the likeliest match for the others.
    In any candidate pair the smaller set has ``reach >= size``, which gives a bound for pruning postings.
    """
    slack = F.col("reach") - F.col("size")
    hub = F.max(
        F.struct(
            slack.alias("spare"),
            (-F.col("size")).alias("smallness"),
            "doc_id",
            "size",
            "reach",
            "component",
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n"),
        hub.alias("hub"),
        F.min(F.when(slack >= 0, F.col("size"))).alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    active_shingles = materialize(
        shingle_stats.filter("mixed AND least_size IS NOT NULL").drop("mixed"),
        "open-shingles",
    )
    joined = join_salted_by_size(
        postings, active_shingles.drop("n"), active_shingles, "shingle"
    )
    return (
        joined.filter("reach >= least_size AND size <= most_reach").drop(
            "least_size", "most_reach"
        ),
        active_shingles,
    )


def generate_hub_pairs(postings: DataFrame) -> DataFrame:
    """Return candidate (doc_id, partner) pairs between each set and its shingles' hubs in other components."""
    active_postings, _ = find_cross_component_postings(postings)
    return (
        active_postings.filter(_is_candidate_pair("hub"))
        .select("doc_id", F.col("hub.doc_id").alias("partner"))
        .distinct()
    )


def iter_candidate_pair_batches(
    postings: DataFrame, add_components: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield all cross-component (doc_id, partner) candidates in batches of a few pairs per set.

    The caller verifies and merges each batch before requesting the next, and ``add_components`` attaches the current
    component labels. Sets are hash-partitioned into cells and paired within each cell. Cells are merged after every
    batch until one remains, and each pair is emitted at most once. Sets in the hub's component are never paired with
    each other, so a fully merged cluster adds no further cost.
    """
    num_cells = None
    pairs_per_batch = PAIRS_PER_POSTING * max(postings.count(), 1)
    while num_cells != 1:
        active_postings, shingle_counts = find_cross_component_postings(
            add_components(postings)
        )
        active_postings = active_postings.withColumn(
            "outside", F.col("component") != F.col("hub.component")
        ).drop("hub")
        active_postings = materialize(active_postings, "postings")
        prev_num_cells = num_cells
        num_cells = _compute_cell_count(active_postings, pairs_per_batch)
        num_cells = (
            min(num_cells, max(prev_num_cells // 4, 1)) if prev_num_cells else num_cells
        )
        yield _pairs_within_cells(
            active_postings, shingle_counts, num_cells, prev_num_cells
        )
        postings = active_postings.drop("component", "outside")


def _compute_cell_count(postings: DataFrame, pairs_per_batch: int) -> int:
    """Return a power-of-two cell count that keeps the expected within-cell pairs under ``pairs_per_batch``."""
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.count_if("outside").alias("outsiders")
    )
    (remaining_pairs,) = shingle_counts.agg(
        F.sum(F.col("n").cast("double") * F.col("outsiders"))
    ).first()
    return 2 ** int((remaining_pairs or 0) / pairs_per_batch).bit_length()


def _pairs_within_cells(
    postings: DataFrame,
    shingle_counts: DataFrame,
    num_cells: int,
    prev_num_cells: int | None,
) -> DataFrame:
    def hash_to_cell(id_column: str, cell_count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("cell"), id_column), F.lit(cell_count))

    postings = postings.withColumn("cell", hash_to_cell("doc_id", num_cells))
    other = F.struct("doc_id", "size", "reach", "component").alias("other")
    outside_hub_component = postings.filter("outside").select("shingle", "cell", other)
    cell_sizes = shingle_counts.select("shingle", (F.col("n") / num_cells).alias("n"))
    pairs = join_salted_by_size(
        postings, outside_hub_component, cell_sizes, "shingle", also_on=["cell"]
    )
    is_new_pair = ~F.col("outside") | (F.col("doc_id") > F.col("other.doc_id"))
    if prev_num_cells:
        is_new_pair &= hash_to_cell("doc_id", prev_num_cells) != hash_to_cell(
            "other.doc_id", prev_num_cells
        )
    ordered_ids = F.greatest("doc_id", "other.doc_id").alias("doc_id"), F.least(
        "doc_id", "other.doc_id"
    ).alias("partner")
    return (
        pairs.filter(_is_candidate_pair("other") & is_new_pair)
        .select(*ordered_ids)
        .distinct()
    )


def _is_candidate_pair(other: str) -> Column:
    return F.expr(
        f"component != {other}.component AND size <= {other}.reach AND {other}.size <= reach"
    )
