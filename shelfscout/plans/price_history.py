"""Price history analysis of the snapshot feed: real discounts, category price indices and price elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.exact import FIXED_POINT_SCALE, to_fixed_point
from shelfscout.functions.times import MICROS_PER_DAY, micros_between, utc_week
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.timelines import Timeline, apply_over_timelines
from shelfscout.plans.feed import (
    ACTIVE,
    LATEST_FIRST_ORDER,
    PRODUCT_TIMELINE,
    get_valid_observations,
)
from shelfscout.sources.scratch import checkpoint, materialize

LOOK_BACK_DAYS = 30

# The search covers +/- MAX_ELASTICITY. Each pass narrows a category's range to one of SEARCH_PARTS subintervals.
MAX_ELASTICITY = 10.0
SEARCH_PARTS, SEARCH_PASSES = 8, 5

_IS_OFFER = f"status = '{ACTIVE}' AND discounted_price_usd > 0"
_OBSERVATION_KEYS = ("product_id", "scraped_at", "snapshot_id")


def compute_real_discounts(
    snapshots: DataFrame, lookback_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compare each current offer with the product's prices over the preceding ``lookback_days``.

    An advertised discount may be permanent, so the product's own history is the baseline. Each snapshot is valid
    until the next one, and ``usual_price`` is the time-weighted mean of earlier offers within the lookback window.
    """

    def build_validity_periods(
        observations: DataFrame, timeline: Timeline
    ) -> DataFrame:
        return timeline.with_next(
            first_row_per_group(
                observations, _OBSERVATION_KEYS[:2], ["snapshot_id DESC"]
            ),
            "next",
            "scraped_at",
        )

    observations = get_valid_observations(snapshots).selectExpr(
        *_OBSERVATION_KEYS,
        "actual_price_usd AS list_price",
        f"if({_IS_OFFER}, discounted_price_usd, NULL) AS price",
    )
    offers = materialize(
        apply_over_timelines(
            observations, PRODUCT_TIMELINE, build_validity_periods
        ).filter("price IS NOT NULL"),
        "offers",
    )
    current_offers = offers.filter("next IS NULL").selectExpr(
        "product_id", "list_price", "price AS current_price", "scraped_at AS now"
    )

    start_micros = F.greatest(
        F.unix_micros("scraped_at"),
        F.unix_micros("now") - lookback_days * MICROS_PER_DAY,
    )
    duration_micros = F.greatest(
        F.unix_micros("next.scraped_at") - start_micros, F.lit(0)
    ).cast("decimal(19,0)")
    history = join_lookup(
        offers.drop("list_price"), current_offers, ["product_id"]
    ).withColumn("held", duration_micros)
    totals = history.groupBy("product_id", "list_price", "current_price").agg(
        F.sum("held").cast("decimal(19,0)").alias("covered"),
        F.sum(F.col("held") * to_fixed_point("price").cast("decimal(14,0)")).alias(
            "paid"
        ),
        F.min(F.when(F.col("held") > 0, F.col("price"))).alias("lowest_price"),
    )
    verdict = (
        F.when(F.col("covered") == 0, "unknown")
        .when(F.col("current_price") < F.col("lowest_price"), "new_low")
        .when(
            F.col("covered") * to_fixed_point("current_price").cast("decimal(14,0)")
            < F.col("paid"),
            "below_usual",
        )
        .otherwise("no_bargain")
    )
    covered_micros = F.col("covered").cast("double")
    usual_price = F.try_divide(
        F.col("paid").cast("double"), covered_micros * FIXED_POINT_SCALE
    ).alias("usual_price")
    covered_days = (covered_micros / MICROS_PER_DAY).alias("covered_days")
    return totals.select(
        "product_id",
        "list_price",
        "current_price",
        covered_days,
        usual_price,
        "lowest_price",
        verdict.alias("verdict"),
    )


def compute_category_price_index(snapshots: DataFrame) -> DataFrame:
    """Compute a weekly price index per category (base 100) by chaining geometric means over matched products.

    Each link uses only products offered in both consecutive weeks, so adding or removing an expensive listing
    does not register as a price change. Weeks with no matched products carry the index forward.
    """
    offers = (
        get_valid_observations(snapshots)
        .filter(_IS_OFFER)
        .select(*_OBSERVATION_KEYS, "primary_category", "discounted_price_usd")
    )
    weekly_offers = first_row_per_group(
        offers.withColumn("week_start", utc_week("scraped_at")),
        ["product_id", "week_start"],
        LATEST_FIRST_ORDER,
    )
    # Each product now has one row per week, so window partitions stay small even for heavily scraped products.
    product_window = Window.partitionBy("product_id", "primary_category").orderBy(
        "week_start"
    )
    price = F.col("discounted_price_usd").cast("double")
    is_consecutive = F.lag("week_start").over(product_window) == F.date_sub(
        "week_start", 7
    )
    changes = weekly_offers.withColumn(
        "log_ratio",
        F.when(is_consecutive, F.ln(price / F.lag(price).over(product_window))),
    )
    links = changes.groupBy("primary_category", "week_start").agg(
        F.count("*").alias("product_count"),
        F.count("log_ratio").alias("matched_count"),
        F.avg("log_ratio").alias("link"),
    )
    log_index = F.sum(F.coalesce("link", F.lit(0.0))).over(
        Window.partitionBy("primary_category").orderBy("week_start")
    )
    return links.withColumns(
        {"weekly_ratio": F.exp("link"), "price_index": 100 * F.exp(log_index)}
    ).drop("link")


def estimate_price_elasticity(snapshots: DataFrame) -> DataFrame:
    """Estimate each category's own-price elasticity ``e``, using new ratings as a proxy for sales.

    New ratings are modeled as Poisson counts with mean ``rate * duration * price ** e``. Each product has its own rate,
    so cheap, popular products are not mistaken for a price effect. With the rates profiled out, the log-likelihood
    gradient decreases monotonically in ``e``, so a few grid search passes over the per-price totals locate its root.
    """
    price_levels = materialize(_aggregate_price_levels(snapshots), "price-levels")
    sample_sizes = price_levels.groupBy("primary_category").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum("intervals").alias("interval_count"),
    )
    ranges, width = (
        sample_sizes.withColumn("low", F.lit(-MAX_ELASTICITY)),
        2 * MAX_ELASTICITY,
    )
    for _ in range(SEARCH_PASSES):
        width /= SEARCH_PARTS
        weights = [
            F.col("duration") * F.exp(F.col("gap") * (F.col("low") + step * width))
            for step in range(1, SEARCH_PARTS)
        ]
        gradients = [
            -F.sum("gain") * F.sum(weight * F.col("gap")) / F.sum(weight)
            for weight in weights
        ]
        by_product = join_lookup(price_levels, ranges, ["primary_category"]).groupBy(
            *ranges.columns, "product_id"
        )
        by_category = by_product.agg(F.array(*gradients).alias("slopes")).groupBy(
            *ranges.columns
        )
        positive_count = sum(
            (F.sum(F.col("slopes")[index]) > 0).cast("int")
            for index in range(len(gradients))
        )
        narrowed = by_category.agg(positive_count.alias("rising")).withColumn(
            "low", F.col("low") + F.col("rising") * width
        )
        ranges = checkpoint(narrowed.drop("rising"))
    return ranges.withColumn("elasticity", F.col("low") + width / 2).drop("low")


def _aggregate_price_levels(snapshots: DataFrame) -> DataFrame:
    """Return one row per product and price, for products that gained ratings and were observed at two or more prices.

    ``gap`` is the log price minus the product's mean log price, weighted by ratings gained.
    """

    def aggregate_intervals(observations: DataFrame, timeline: Timeline) -> DataFrame:
        pairs = timeline.with_previous(
            observations.distinct(),
            "before",
            "scraped_at",
            "active",
            "price",
            "rating_count",
        )
        is_valid_interval = F.expr(
            "active AND before.active AND price = before.price"
            " AND scraped_at > before.scraped_at AND rating_count >= before.rating_count"
        )
        duration_days = (
            micros_between("before.scraped_at", "scraped_at") / MICROS_PER_DAY
        )
        return pairs.groupBy("product_id", "price").agg(
            F.count_if(is_valid_interval).alias("intervals"),
            F.sum(F.when(is_valid_interval, duration_days)).alias("duration"),
            F.sum(
                F.when(
                    is_valid_interval,
                    F.col("rating_count") - F.col("before.rating_count"),
                )
            ).alias("gain"),
            F.max(F.struct("scraped_at", "snapshot_id", "primary_category")).alias(
                "last"
            ),
        )

    valid_snapshots = get_valid_observations(snapshots).filter(
        "discounted_price_usd > 0 AND rating_count > 0"
    )
    observations = valid_snapshots.selectExpr(
        *_OBSERVATION_KEYS,
        f"status = '{ACTIVE}' AS active",
        "discounted_price_usd AS price",
        "rating_count",
        "primary_category",
    )
    price_levels = materialize(
        apply_over_timelines(observations, PRODUCT_TIMELINE, aggregate_intervals),
        "prices",
    )
    product_stats = price_levels.groupBy("product_id").agg(
        F.max("last")["primary_category"].alias("primary_category"),
        F.count("gain").alias("prices"),
        F.count_if(F.col("gain") > 0).alias("gaining"),
        F.max_by(F.ln("price"), "gain").alias("best"),
        F.try_divide(F.sum(F.col("gain") * F.ln("price")), F.sum("gain")).alias("mean"),
    )
    # If all gains occurred at one price, its gap must be exactly zero, or rounding could flip a near-zero gradient's sign.
    mean_log_price = (
        F.when(F.col("gaining") == 1, F.col("best"))
        .otherwise(F.col("mean"))
        .alias("centre")
    )
    eligible_products = product_stats.filter("prices > 1 AND gaining > 0").select(
        "product_id", "primary_category", mean_log_price
    )
    observed_levels = join_lookup(
        price_levels.filter("intervals > 0").drop("last"),
        eligible_products,
        ["product_id"],
    )
    return observed_levels.withColumn("gap", F.ln("price") - F.col("centre"))
