"""Build an environment's models from its raw table, with quality gates between the layers.

Tables follow the write-audit-publish pattern: each is written as a draft, validated and then published.
A failed rule or a crash leaves the last good tables readable, and published tables are always complete.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.jobs.ingest import load_exports, get_raw_fingerprint
from shelfscout.jobs.relations import (
    DIMENSION,
    FACT,
    MODELS,
    MODEL_DEPENDENCIES,
    QUARANTINE,
    RAW,
    REPORT,
    STAGING,
    get_model_and_downstream,
)
from shelfscout.plans import marts
from shelfscout.plans.quality import RULES, quality_report, with_rule_violations
from shelfscout.plans.report import build_product_report
from shelfscout.plans.staging import staging_view_sql
from shelfscout.session import map_concurrently, run_concurrently
from shelfscout.sources.csv_exports import SEPARATORS, ExportFiles, list_exports
from shelfscout.sources.scratch import scratch_folder
from shelfscout.sources.table_folder import Draft, TableFolder
from shelfscout.sources.warehouse import Relation, Warehouse

logger = logging.getLogger(__name__)

# At or above this raw table size, bucket the dimension and fact tables so the report joins them without
# a shuffle. Below it, bucketing would only create many small files.
MIN_RAW_BYTES_FOR_BUCKETS = 128 * 2**20
RAW_BYTES_PER_BUCKET = 128 * 2**20

_STAR_SCHEMA_BUILDERS = {DIMENSION: marts.dim_products, FACT: marts.fct_product_metrics}


class RuleResult(NamedTuple):
    """One row of the quality report."""

    table_name: str
    column_name: str
    rule: str
    failures: int
    passed: bool

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name}:{self.rule} ({self.failures} failures)"


@dataclass(frozen=True)
class BuildResult:
    """The result of building one relation. ``reused`` means an earlier, interrupted run had already built it."""

    relation: Relation
    status: Literal["ok", "failed", "skipped"]
    row_count: int | None = None
    rule_results: tuple[RuleResult, ...] = ()
    reused: bool = False

    @property
    def failed_rules(self) -> list[RuleResult]:
        return [result for result in self.rule_results if not result.passed]


class QualityGateError(RuntimeError):
    """Raised when quality rules fail, in which case the dependent tables are not replaced."""

    def __init__(self, failed_rules: list[RuleResult]):
        super().__init__("Failing rules: " + "; ".join(map(str, failed_rules)))
        self.failed_rules = failed_rules


def require_passed(build_results: Collection[BuildResult]) -> None:
    """Raise :class:`QualityGateError` listing the failed rules, if there are any."""
    if failed_rules := [
        rule for build_result in build_results for rule in build_result.failed_rules
    ]:
        raise QualityGateError(failed_rules)


def refresh_warehouse(
    warehouse: Warehouse,
    *folders: str,
    separators: Mapping[str, str] = SEPARATORS,
    models: Collection[Relation] = MODELS,
    gated: bool = True,
    resume: bool = False,
    skip_damaged: bool = False,
    nested: bool = False,
) -> list[BuildResult]:
    """Load the CSV exports in ``folders``, build the models, and return a result for the raw table and each model.

    ``separators`` maps file name patterns to field separators; compression is detected from file content.
    With ``resume``, relations that an earlier run built from the same files are reused. A damaged file fails
    the whole load unless ``skip_damaged`` is set; see :func:`load_exports`. ``nested`` includes subfolders.
    """
    files = ExportFiles(list_exports(warehouse.spark, folders, nested), separators)
    build = _BuildRun(warehouse, gated, source=files.fingerprint, resume=resume)
    if not build.reuse(RAW):
        build.record(
            BuildResult(
                RAW,
                "ok",
                load_exports(
                    warehouse, files=files, skip_damaged=skip_damaged
                ).row_count,
            )
        )
    return build.run(models)


def update_models(warehouse: Warehouse) -> list[BuildResult]:
    """Run a gated build from the exports loaded so far, reusing models that are already up to date."""
    return _BuildRun(
        warehouse, gated=True, source=get_raw_fingerprint(warehouse), resume=True
    ).run(MODELS)


def build_models(
    warehouse: Warehouse, models: Collection[Relation] = MODELS, gated: bool = True
) -> list[BuildResult]:
    """Build only the given models from stored data. Ungated builds skip quality checks and row counts."""
    return _BuildRun(warehouse, gated).run(models)


def rebuild_model(
    warehouse: Warehouse, name: str, gated: bool = True
) -> list[BuildResult]:
    """Rebuild one model and everything downstream of it."""
    return build_models(warehouse, get_model_and_downstream(name), gated)


def build_with_quarantine(warehouse: Warehouse) -> list[BuildResult]:
    """Quarantine invalid staged products with their rule violations, and build the marts from the valid rows."""
    warehouse.replace_view(STAGING, staging_view_sql(warehouse.name(RAW)))
    validated = with_rule_violations(warehouse.table(STAGING))
    invalid_draft, valid_draft = warehouse.folder(QUARANTINE).draft_split(
        validated, F.col("broken_rules").isNotNull()
    )
    warehouse.publish(QUARANTINE, invalid_draft)
    staged = valid_draft.select(validated.drop("broken_rules").schema)
    return _BuildRun(warehouse, gated=True, staged=staged).run(
        [DIMENSION, FACT, REPORT]
    )


class _BuildRun:
    """A single run of the model build.

    ``source`` is the fingerprint of the input files and is recorded with each result. The marts are
    built from ``staged`` if it is given, and from the staging view otherwise.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        gated: bool,
        source: str | None = None,
        resume: bool = False,
        staged: Draft | None = None,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._gated = gated
        self._source = source
        self._resume = resume
        self._staged = staged
        self._outcomes: dict[Relation, BuildResult] = {}

    def run(self, models: Collection[Relation]) -> list[BuildResult]:
        """Build the models in dependency order, skipping those with a failed or skipped upstream."""
        if STAGING in models and self._is_due(STAGING):
            self._build_staging()
        if star_models := [
            model
            for model in _STAR_SCHEMA_BUILDERS
            if model in models and self._is_due(model)
        ]:
            self._build_star(star_models)
        if REPORT in models and self._is_due(REPORT):
            self._build_report()
        if self._staged:
            self._staged.folder.remove()
        return [
            self._outcomes[relation]
            for relation in (RAW, *MODELS)
            if relation in self._outcomes
        ]

    def record(self, build_result: BuildResult) -> None:
        self._outcomes[build_result.relation] = build_result
        status = (
            "kept from an earlier run" if build_result.reused else build_result.status
        )
        logger.info(
            "%s: %s, rows: %s",
            self._warehouse.name(build_result.relation),
            status,
            build_result.row_count,
        )
        for result in build_result.rule_results:
            logger.log(
                logging.INFO if result.passed else logging.WARNING,
                "%s: %s",
                self._warehouse.env,
                result,
            )

    def reuse(self, relation: Relation) -> bool:
        """When resuming, reuse a relation if it was built from the same files and its inputs were also reused."""
        version = self._warehouse.current(relation) if self._resume else None
        if version is None or version.facts.get("source") != self._source:
            return False
        if relation == RAW and get_raw_fingerprint(self._warehouse) != self._source:
            return False
        rule_results = tuple(
            RuleResult(*result) for result in version.facts.get("rule_results", ())
        )
        needs_validation = self._gated and version.facts["rows"] is None
        has_rebuilt_inputs = any(
            not build_result.reused for build_result in self._input_outcomes(relation)
        )
        if (
            needs_validation
            or has_rebuilt_inputs
            or not all(result.passed for result in rule_results)
        ):
            return False
        self.record(
            BuildResult(
                relation, "ok", version.facts["rows"], rule_results, reused=True
            )
        )
        return True

    def _input_outcomes(self, relation: Relation) -> list[BuildResult]:
        return [
            self._outcomes[upstream]
            for upstream in MODEL_DEPENDENCIES.get(relation, ())
            if upstream in self._outcomes
        ]

    def _is_due(self, model: Relation) -> bool:
        """Return whether a model needs to be built. If not, record it as skipped or reused."""
        if any(
            build_result.status != "ok" for build_result in self._input_outcomes(model)
        ):
            self.record(BuildResult(model, "skipped"))
            return False
        return not self.reuse(model)

    def _stored_staging(self) -> Draft:
        """Return the staged rows, materialized once and shared by the quality checks and both marts."""
        if self._staged is None:
            self._staged = self._store(self._warehouse.table(STAGING), "staged")
        return self._staged

    def _store(self, rows: DataFrame, label: str) -> Draft:
        return TableFolder(self._spark, scratch_folder(self._spark, label)).draft(rows)

    def _build_staging(self) -> None:
        """Publish the staging view, and mark it complete only after its quality checks have run."""
        view_sql = staging_view_sql(self._warehouse.name(RAW))
        self._warehouse.replace_view(STAGING, view_sql)
        if not self._gated:
            self.record(BuildResult(STAGING, "ok"))
            return
        (build_result,) = self._check({STAGING: self._stored_staging()})
        self._warehouse.replace_view(STAGING, view_sql, **self._facts(build_result))
        self.record(build_result)

    def _build_star(self, models: list[Relation]) -> None:
        read_once = len(models) == 1 and self._staged is None
        staged = (
            self._warehouse.table(STAGING)
            if read_once
            else self._stored_staging().read()
        )
        raw_bytes = self._warehouse.size(RAW)
        # Use a power of two so the bucket count rarely changes between refreshes.
        num_buckets = 2 ** (raw_bytes // RAW_BYTES_PER_BUCKET).bit_length()
        bucket_spec = (
            ("product_id", num_buckets)
            if raw_bytes >= MIN_RAW_BYTES_FOR_BUCKETS
            else None
        )

        def write_draft(model: Relation) -> Draft:
            return self._warehouse.draft(
                model, _STAR_SCHEMA_BUILDERS[model](staged), bucket_spec
            )

        self._publish(map_concurrently(self._spark, write_draft, models))

    def _build_report(self) -> None:
        """Build the report, materializing the star join once for both the category means and the product rows."""
        products = self._store(
            marts.join_star(
                self._warehouse.table(FACT), self._warehouse.table(DIMENSION)
            ),
            "star",
        )
        self._publish(
            {
                REPORT: self._warehouse.draft(
                    REPORT, build_product_report(products.read())
                )
            }
        )
        products.folder.remove()

    def _publish(self, drafts: Mapping[Relation, Draft]) -> None:
        """Validate draft tables and publish those that pass."""
        for build_result in self._check(drafts):
            if build_result.status == "ok":
                self._warehouse.publish(
                    build_result.relation,
                    drafts[build_result.relation],
                    **self._facts(build_result),
                )
            else:
                drafts[build_result.relation].folder.remove()
            self.record(build_result)

    def _check(self, drafts: Mapping[Relation, Draft]) -> list[BuildResult]:
        """Count the drafts' rows and evaluate their quality rules concurrently."""
        if not self._gated:
            return [BuildResult(model, "ok") for model in drafts]
        tables = {model.name: draft.read() for model, draft in drafts.items()}
        if FACT in drafts and DIMENSION not in drafts:
            tables[DIMENSION.name] = self._warehouse.table(DIMENSION)
        rules = {
            model.name: RULES[model.name] for model in drafts if model.name in RULES
        }

        def evaluate_rules() -> list[RuleResult]:
            return (
                [RuleResult(*row) for row in quality_report(tables, rules).collect()]
                if rules
                else []
            )

        all_rule_results, *row_counts = run_concurrently(
            self._spark, evaluate_rules, *[tables[model.name].count for model in drafts]
        )
        build_results = []
        for model, row_count in zip(drafts, row_counts, strict=True):
            rule_results = tuple(
                result for result in all_rule_results if result.table_name == model.name
            )
            status = "ok" if all(result.passed for result in rule_results) else "failed"
            build_results.append(BuildResult(model, status, row_count, rule_results))
        return build_results

    def _facts(self, build_result: BuildResult) -> dict:
        """Return the build metadata that :meth:`reuse` needs in a later run."""
        return {
            "source": self._source,
            "rows": build_result.row_count,
            "rule_results": build_result.rule_results,
        }
