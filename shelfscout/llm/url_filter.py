"""URL filtering: explicit allow/block rules first, then gradient-boosted trees on lexical URL features.

Rules cover known hosts and the model covers the rest. Hosts are therefore hashed into folds and a URL's suffix
statistics are always computed out-of-fold, so neither its own label nor any label of its host leaks into its features.
"""

import logging
import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import as_text, map_to_struct, to_numpy
from shelfscout.llm.boosting import BoostedTrees, fit_trees
from shelfscout.llm.rows import (
    append_struct_fields,
    deterministic_sample,
    restore_columns,
    set_aside,
)
from shelfscout.operators.joins import LookupTable
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import small_table

logger = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 50_000
NUM_FOLDS = 5

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count for smoothing a suffix's block rate towards 0.5. Suffixes with fewer occurrences are treated as unseen.
_PRIOR_WEIGHT = 5
# Field order defines rule precedence: among the matching rules, the greatest struct wins.
_RANKED_RULE_TYPE = "struct<length:int,host_length:int,verdict:string,rule:string>"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. ``held_out_accuracy`` is measured on one held-out fold; None if either split is empty."""

    suffixes: LookupTable
    trees: BoostedTrees
    held_out_accuracy: float | None


def match_rules(
    urls: DataFrame, rules: Iterable[Rule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``rule_verdict`` to ``urls``.

    Rules are joined on host, with one join per distinct number of host labels, so large rule sets scale well.
    Ties in rule length go to the longer host, and then to ``block``. The host is lower-cased. A null
    URL, or one without ``://``, has an empty host and path. The new columns replace any of the same name.
    """
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        rules_by_host[host].append((len(host + path), len(host), verdict, host + path))
    rules_df = small_table(
        urls.sparkSession,
        rules_by_host.items(),
        f"domain string, of_domain array<{_RANKED_RULE_TYPE}>",
    )
    lookup = LookupTable(
        rules_df.select("domain", F.to_json("of_domain").alias("of_domain")), ["domain"]
    )

    host, path, _ = _split_url(as_text(url_column))
    rows = set_aside(
        urls, host=host, path=path, best=F.lit(None).cast(_RANKED_RULE_TYPE)
    )
    for num_labels in sorted({name.count(".") + 1 for name in rules_by_host}):
        rows = lookup.join(
            rows.withColumn("domain", F.substring_index("host", ".", -num_labels)),
            "left",
        )
        domain_rules = F.from_json("of_domain", f"array<{_RANKED_RULE_TYPE}>")
        matching_rules = F.filter(
            domain_rules,
            lambda r: F.startswith("path", F.substr(r.rule, r.host_length + 1)),
        )
        rows = rows.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).drop("domain", "of_domain")
    return restore_columns(
        rows,
        urls,
        host="host",
        path="path",
        rule="best.rule",
        rule_verdict="best.verdict",
    )


def fit_url_model(
    labelled: DataFrame, max_training_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Fit a model on (url, blocked) rows, after dropping null labels and duplicate rows.

    Suffix statistics use all rows, while the trees are trained on a deterministic sample of at most
    ``max_training_urls``. With no labelled rows, the model allows everything.
    """
    training_df = (
        labelled.filter(F.col("blocked").isNotNull())
        .select(as_text("url").alias("url"), "blocked")
        .distinct()
    )
    training_df = materialize(training_df, "labelled-urls")
    suffix_stats = LookupTable(_suffix_statistics(training_df), ["suffix", "fold"])
    sample = _with_features(
        deterministic_sample(training_df, "url", max_training_urls), suffix_stats
    )
    rows = sample.toArrow().sort_by([("url", "ascending"), ("blocked", "ascending")])
    features = _feature_matrix(
        *[rows[name].combine_chunks() for name in ("url", "host", "features")]
    )
    blocked = rows["blocked"].to_numpy()
    held_out = rows["fold"].to_numpy() == 0

    accuracy = None
    if 0 < held_out.sum() < len(rows):
        eval_trees = fit_trees(features[~held_out], blocked[~held_out])
        accuracy = float(
            np.mean((eval_trees.margins(features[held_out]) > 0) == blocked[held_out])
        )
        logger.info(
            "The URL model is right on %.1f%% of %d URLs of held-out hosts",
            100 * accuracy,
            held_out.sum(),
        )
    return UrlModel(suffix_stats, fit_trees(features, blocked), accuracy)


def score_urls(urls: DataFrame, model: UrlModel, url_column: str = "url") -> DataFrame:
    """Add ``block_probability`` and ``familiar`` to ``urls``, replacing any columns of those names.

    ``familiar`` is true if the URL's top-level domain has enough labelled URLs in other folds. A null URL is scored
    as an empty string.
    """
    trees = model.trees

    def predict_batch(*columns: pa.Array) -> tuple:
        return (1 / (1 + np.exp(-trees.margins(_feature_matrix(*columns)))),)

    rows = _with_features(set_aside(urls, url=as_text(url_column)), model.suffixes)
    prediction = map_to_struct(
        predict_batch,
        "probability double",
        F.col("url"),
        F.col("host"),
        F.col("features"),
    )
    return restore_columns(
        rows,
        urls,
        block_probability=prediction["probability"],
        familiar=F.isnotnull("tld_seen"),
    )


def filter_urls(
    urls: DataFrame,
    rules: Iterable[Rule],
    labelled: DataFrame | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Return every row of ``urls`` with the columns of :func:`match_rules` and :func:`score_urls`, plus a ``verdict``.

    A matching rule takes precedence. Any other URL is blocked only if it is ``familiar`` and its block probability
    exceeds 0.5. The model is trained on ``labelled`` (url, blocked) or, if that is omitted, on the URLs that match a
    rule, which generalizes the rules to unlisted URLs.

    Long URLs are never truncated. Duplicate rows get the same verdict, and empty input gives empty output.
    """
    with_rules = match_rules(urls, rules, url_column)
    if labelled is None:
        labelled = with_rules.select(
            F.col(url_column).alias("url"),
            (F.col("rule_verdict") == BLOCK).alias("blocked"),
        )
    scored = score_urls(with_rules, fit_url_model(labelled), url_column)
    model_verdict = F.when(
        F.col("familiar") & (F.col("block_probability") > 0.5), BLOCK
    ).otherwise(ALLOW)
    return append_struct_fields(
        scored, F.struct(F.coalesce("rule_verdict", model_verdict).alias("verdict"))
    )


def _split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its lower-cased host, path and query."""
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path,
        query,
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    parsed = df.withColumns(
        dict(zip(("host", "path", "query"), _split_url(F.col("url")), strict=True))
    )
    return parsed.withColumn(
        "fold", F.pmod(F.xxhash64("host"), F.lit(NUM_FOLDS)).cast("int")
    )


def _suffix_columns() -> dict[str, Column]:
    """Return the keys for suffix statistics: the host's last one and two labels, file extension and first folder."""
    values = {
        "tld": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.([^./]*+)\z", 1),
        "folder": F.regexp_extract("path", "^/([^/]*+)/", 1),
    }
    return {kind: F.concat(F.lit(f"{kind}:"), value) for kind, value in values.items()}


def _suffix_statistics(known: DataFrame) -> DataFrame:
    """Return (suffix, fold, seen, rate): each suffix's URL count and smoothed block rate over all *other* folds."""
    rows = _with_url_parts(known).select(
        "fold",
        "blocked",
        F.explode(F.array(*_suffix_columns().values())).alias("suffix"),
    )

    def out_of_fold_stats(fold: int) -> Column:
        n_seen = F.count_if(F.col("fold") != fold)
        n_blocked = F.count_if((F.col("fold") != fold) & F.col("blocked"))
        rate = (n_blocked + _PRIOR_WEIGHT / 2) / (n_seen + _PRIOR_WEIGHT)
        return F.struct(
            F.lit(fold).alias("fold"), n_seen.alias("seen"), rate.alias("rate")
        )

    by_fold = rows.groupBy("suffix").agg(
        F.array(*map(out_of_fold_stats, range(NUM_FOLDS))).alias("folds")
    )
    return by_fold.select("suffix", F.inline("folds")).filter(
        F.col("seen") >= _PRIOR_WEIGHT
    )


def _with_features(df: DataFrame, suffix_stats: LookupTable) -> DataFrame:
    """Add ``features``: the URL's lengths, counts and digit ratios, then each suffix's block rate and frequency."""

    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    max_label_length = F.array_max(
        F.transform(F.split("host", r"\."), lambda label: F.length(label))
    )
    features = [*map(F.length, ("url", "host", "path", "query")), max_label_length]
    features += [
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches("path", "/"),
    ]
    features += [count_matches("query", "[^&]+"), count_matches("url", "%")]
    features += [
        count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
        for part in ("url", "host")
    ]
    df = _with_url_parts(df)
    for kind, suffix in _suffix_columns().items():
        df = suffix_stats.join(df.withColumn("suffix", suffix), "left").drop("suffix")
        df = df.withColumnsRenamed({"seen": f"{kind}_seen", "rate": f"{kind}_rate"})
        # Bucket the frequency by order of magnitude, as its exact value would leak the fold to the trees.
        features += [
            F.coalesce(f"{kind}_rate", F.lit(0.5)),
            F.floor(F.log10(F.coalesce(f"{kind}_seen", F.lit(1)))),
        ]
    return df.withColumn(
        "features", F.array(*[feature.cast("double") for feature in features])
    )


def _feature_matrix(
    urls: pa.Array, hosts: pa.Array, features: pa.ListArray
) -> np.ndarray:
    """Build the feature matrix, appending URL and host entropy, for which Spark has no built-in function."""
    entropies = [list(map(_entropy, to_numpy(texts))) for texts in (urls, hosts)]
    values = features.flatten().to_numpy()
    return np.column_stack(
        [values.reshape(len(urls), len(values) // max(len(urls), 1)), *entropies]
    )


def _entropy(text: str) -> float:
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
