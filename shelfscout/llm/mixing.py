"""Mix sources to target weights by capped water-filling, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.llm.rows import restore_columns, set_aside
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.ordering import sort_summary
from shelfscout.sources.scratch import checkpoint

# Each source's documents are ordered by a 64-bit sampling hash, whose top bits define the blocks for running totals.
_BLOCK_SHIFT = 52


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through ``pattern`` over the sources in code point order, nulls last."""
    ranked_sources = sort_summary(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")], "position"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return ranked_sources.select(
        "source",
        weights[((F.col("position") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with one row per source in ``doc_sizes`` (doc_id, source, size).

    A budget of ``total_epochs`` times the total size is allocated by ``weights`` (source, weight). Each source is
    capped at ``max_epochs`` times its own size, and the excess is redistributed by weight until no source exceeds its
    cap. If all sources are capped, the mix is smaller than requested. A source without a positive weight gets
    nothing, a null source is treated as its own source, and a null size counts as 0.

    The columns are ``source_size``, ``target``, ``whole`` (the base number of copies per document), ``seed`` and
    ``last_draw``. Documents whose seeded hash is at most ``last_draw`` get one extra copy. This cutoff keeps each
    source within half a document of its target, whereas Bernoulli sampling would deviate far more.
    """
    rows = doc_sizes.select(
        "source",
        F.coalesce("size", F.lit(0)).alias("size"),
        _sampling_hash(F.lit(seed)).alias("draw"),
    )
    rows = rows.withColumn("block", F.shiftright("draw", _BLOCK_SHIFT))
    block_sizes = checkpoint(
        rows.groupBy("source", "block").agg(F.sum("size").alias("size"))
    )
    source_sizes = block_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_lookup(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = checkpoint(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )

    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_size_per_weight(sources, cap, total_epochs)
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = sources.withColumn("target", target).withColumn("whole", full_epochs)
    quotas = plan.select(
        "source",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("quota"),
    )
    cutoffs = _find_sampling_cutoffs(rows, block_sizes, quotas.filter("quota > 0"))
    return join_lookup(plan, cutoffs, ["source"], "left").withColumn(
        "seed", F.lit(seed)
    )


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` and the source's ``source_size`` and ``target`` to ``docs``, which needs ``doc_id`` and ``source``.

    Existing columns with these names are replaced. Results are deterministic regardless of partitioning. Rows with the
    same id, including null, share a sampling hash and so get the same count. Sources missing from the plan get 0 copies.
    """
    rows = _with_copies(docs, plan)
    return restore_columns(
        rows, docs, source_size="source_size", target="target", copies="copies"
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its count from :func:`count_copies`. Empty input yields empty output."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return restore_columns(_with_copies(docs, plan).withColumn("repeat", repeats), docs)


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), "doc_id")


def _with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    rows = join_lookup(
        set_aside(docs, doc_id=F.col("doc_id"), source=F.col("source")),
        plan,
        ["source"],
        "left",
    )
    extra_copy = F.when(
        _sampling_hash(F.col("seed")) <= F.col("last_draw"), 1
    ).otherwise(0)
    return rows.withColumn("copies", F.coalesce("whole", F.lit(0)) + extra_copy)


def _solve_size_per_weight(
    sources: DataFrame, cap: Column, total_epochs: float
) -> float:
    """Return the size allocated per unit of weight. Each iteration clamps the sources capped at the previous level."""
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sums.first()
        )
        next_level = (
            (total_epochs * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_sampling_cutoffs(
    rows: DataFrame, block_sizes: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return (source, last_draw). Block totals locate where each quota is reached, so only that block is sorted."""

    def sum_preceding_sizes(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - F.col("size")

    block_quotas = join_lookup(block_sizes, quotas, ["source"]).withColumn(
        "unfilled", F.col("quota") - sum_preceding_sizes("block")
    )
    cutoff_blocks = block_quotas.filter("unfilled > 0 AND unfilled <= size").select(
        "source", "block", "unfilled"
    )
    cutoff_block_rows = join_lookup(rows, cutoff_blocks, ["source", "block"])
    sizes_by_hash = cutoff_block_rows.groupBy("source", "unfilled", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged_df = sizes_by_hash.withColumn(
        "fits", sum_preceding_sizes("draw") + F.col("size") / 2 <= F.col("unfilled")
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return flagged_df.groupBy("source").agg(cutoff.alias("last_draw"))
