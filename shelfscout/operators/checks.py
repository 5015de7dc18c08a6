"""Declarative data-quality rules. A rule passes when it finds no violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import join_lookup


@dataclass(frozen=True)
class Rule:
    """Base class for a data-quality rule on one column of a table."""

    column: str
    kind: ClassVar[str]

    @property
    def label(self) -> str:
        return f"{self.column}:{self.kind}"


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule. A row violates it only if the condition is false; a null condition passes."""

    def condition(self) -> str:
        raise NotImplementedError

    def broken(self) -> Column:
        return F.expr(f"({self.condition()}) IS FALSE")

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column is not null."""

    kind = "not_null"

    def condition(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class Range(RowRule):
    """Check that the column is within inclusive bounds."""

    low: float
    high: float | None = None
    kind = "range"

    def condition(self) -> str:
        if self.high is None:
            return f"{self.column} >= {self.low}"
        return f"{self.column} BETWEEN {self.low} AND {self.high}"


@dataclass(frozen=True)
class Expression(RowRule):
    """Check a SQL condition, which may reference other columns."""

    sql: str
    kind = "expression"

    def condition(self) -> str:
        return self.sql


@dataclass(frozen=True)
class Unique(Rule):
    """Check that the column's non-null values are unique."""

    kind = "unique"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicated value with its ``record_count``."""
        return _value_counts(df, self.column).filter("record_count > 1")


@dataclass(frozen=True)
class Relationship(Rule):
    """Check referential integrity: every non-null value must exist in a column of the parent table."""

    parent: str
    parent_column: str
    kind = "relationship"

    def missing_values(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return each value missing from the parent table, with its ``record_count``."""
        parent_keys_df = parent_df.select(F.col(self.parent_column).alias(self.column))
        return _value_counts(df, self.column).join(
            parent_keys_df, self.column, "left_anti"
        )

    def violations(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return the rows with no match in the parent table. Each distinct value is checked only once."""
        missing_df = self.missing_values(df, parent_df).select(self.column)
        return join_lookup(df, missing_df, [self.column], "left_semi")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("record_count"))
    )


def get_row_rules(
    rules: Sequence[Rule], rule_type: type[RowRule] = RowRule
) -> list[RowRule]:
    """Return the row-level rules, optionally filtered by ``rule_type``."""
    return [rule for rule in rules if isinstance(rule, rule_type)]


def violates_any_rule(rules: Sequence[RowRule]) -> Column:
    """Return a boolean column that is true if the row violates at least one rule."""
    return F.expr(" OR ".join(f"({rule.condition()}) IS FALSE" for rule in rules))


def broken_rules(rules: Sequence[RowRule]) -> Column:
    """Return the sorted, comma-separated labels of the rules a row violates, or null if there are none."""
    labels = [
        F.when(rule.broken(), rule.label)
        for rule in sorted(rules, key=lambda rule: rule.label)
    ]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def list_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per input row and violated rule, adding the rule's ``column_name``. Uses a single scan."""
    failed_columns = F.array(*[F.when(rule.broken(), rule.column) for rule in rules])
    return df.filter(violates_any_rule(rules)).withColumn(
        "column_name", F.explode(F.array_compact(failed_columns))
    )


def evaluate_rules(
    table_name: str, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate rules on ``tables[table_name]`` and return one row per rule. Row-level rules share a single scan."""
    df, results = tables[table_name], []
    if row_rules := get_row_rules(rules):
        results.append(
            _aggregate_rule_failures(
                df, {rule: F.count_if(rule.broken()) for rule in row_rules}
            )
        )
    for rule in rules:
        if isinstance(rule, Unique):
            results.append(
                _aggregate_rule_failures(rule.violations(df), {rule: F.count("*")})
            )
        elif isinstance(rule, Relationship):
            missing_df = rule.missing_values(df, tables[rule.parent])
            results.append(
                _aggregate_rule_failures(
                    missing_df, {rule: F.coalesce(F.sum("record_count"), F.lit(0))}
                )
            )
    return reduce(DataFrame.union, results).select(
        F.lit(table_name).alias("table_name"),
        "*",
        (F.col("failures") == 0).alias("passed"),
    )


def _aggregate_rule_failures(
    df: DataFrame, failure_counts: Mapping[Rule, Column]
) -> DataFrame:
    """Return (column_name, rule, failures) per rule, evaluating each rule's aggregate expression over ``df``."""
    results = [
        F.struct(F.lit(rule.column), F.lit(rule.kind), count)
        for rule, count in failure_counts.items()
    ]
    return df.agg(F.inline(F.array(*results))).toDF("column_name", "rule", "failures")
