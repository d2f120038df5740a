"""Data tests as Spark jobs.

Each ``check_*`` returns the violating rows or values; an empty result is a
pass.  ``failure_counts`` runs a list of declared rules over one model and
returns one row per rule with its failure count.  The rules of all models
that come from one table share its scans: one for each set of columns that
should be unique, and one for all other rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.operators.joins import dealt_by

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
UNIQUE_COMBINATION = "unique_combination"
NON_NEGATIVE = "non_negative"


@dataclass(frozen=True)
class Rule:
    """One declared test: ``test`` over ``columns`` of ``model``.  Accepted
    values are in ``values``; a relationship names its parent model and
    column."""

    model: str
    test: str
    columns: tuple
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found on more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-NULL value not exactly in ``values``, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal in the parent."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Each value tuple found on more than one row (NULLs equal), with its count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


_ROW_LEVEL = {
    NOT_NULL: lambda c: F.col(c).isNull(),
    NON_NEGATIVE: lambda c: F.col(c) < 0,
}


def _labelled(rule: Rule, failures) -> list:
    return [
        F.lit(rule.model).alias("model"),
        F.lit(rule.column_name).alias("column_name"),
        F.lit(rule.test).alias("test"),
        failures.cast("long").alias("failures"),
    ]


def _offends(rule: Rule, rows):
    """Whether a group of equal values, with ``rows`` rows of the model, breaks a rule on values."""
    value = F.col(rule.columns[0])
    if rule.test == UNIQUE:
        return value.isNotNull() & (rows > 1)
    if rule.test == ACCEPTED_VALUES:
        return value.isNotNull() & ~value.isin(*rule.values) & (rows > 0)
    if rule.test == UNIQUE_COMBINATION:
        return rows > 1
    raise ValueError(f"unknown test {rule.test!r}")


def _by_rule(totals: DataFrame, rules) -> DataFrame:
    """One row per rule of a single row that has the failures of the i-th rule in ``r<i>``."""
    return totals.select(F.inline(F.array(*[F.struct(*_labelled(r, F.col(f"r{i}"))) for i, r in enumerate(rules)])))


def _repeated(df: DataFrame, columns, rules, within: dict) -> DataFrame:
    """Failures of the ``rules`` that ask whether ``columns`` are unique among the rows of their models."""
    rows = df.select(*columns, *[within[r.model].alias(f"__in{i}") for i, r in enumerate(rules)])
    if all(r.test == UNIQUE for r in rules):
        rows = rows.where(F.col(columns[0]).isNotNull())
    grouped = dealt_by(rows, *columns).groupBy(*columns).agg(*[F.count_if(f"__in{i}").alias(f"__n{i}") for i in range(len(rules))])
    return _by_rule(grouped.agg(*[F.count_if(_offends(r, F.col(f"__n{i}"))).alias(f"r{i}") for i, r in enumerate(rules)]), rules)


def failure_counts(df: DataFrame, rules, parents: dict | None = None, subsets: dict | None = None) -> DataFrame:
    """One row per rule: model, column_name, test, failures.

    not_null and non_negative count rows; unique, accepted_values and
    unique_combination count offending values or tuples; relationships
    counts orphan rows.  ``parents`` maps a parent model name to its
    DataFrame.  ``df`` may hold several models: ``subsets`` maps a model to the
    condition that its rows meet, and the others have all rows.

    Values that should be unique make about as many groups as there are rows, so
    each such set of columns is grouped by itself, in tasks of bounded size.  All
    other rules but relationships come from one scan of ``df``, grouped by each
    column with accepted values.
    """
    rules = list(rules)
    within = {model: (subsets or {}).get(model, F.lit(True)) for r in rules for model in (r.model, r.parent) if model}
    linked = [r for r in rules if r.test == RELATIONSHIPS]
    distinct = [r for r in rules if r.test in (UNIQUE, UNIQUE_COMBINATION)]
    rules = [r for r in rules if r not in linked and r not in distinct]
    parts = [check_relationships(df.where(within[r.model]), r.columns[0], parents[r.parent].where(within[r.parent]), r.parent_column)
             .agg(*_labelled(r, F.count(F.lit(1)))) for r in linked]
    for columns in dict.fromkeys(r.columns for r in distinct):
        parts.append(_repeated(df, columns, [r for r in distinct if r.columns == columns], within))
    if rules:
        # Values to accept are few, so the counts of rows are taken from their groups where there are any.
        by_value = sorted((r for r in rules if r.test not in _ROW_LEVEL), key=lambda r: r.test != ACCEPTED_VALUES)
        sets = list(dict.fromkeys(r.columns for r in by_value))
        columns = list(dict.fromkeys(c for columns in sets for c in columns))
        counts = {("rows", model): F.count_if(belongs) for model, belongs in within.items()}
        counts |= {r: F.count_if(within[r.model] & _ROW_LEVEL[r.test](r.columns[0])) for r in rules if r.test in _ROW_LEVEL}
        names = {key: f"__n{i}" for i, key in enumerate(counts)}
        aggregates = [count.alias(names[key]) for key, count in counts.items()]
        if sets:
            grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns]).agg(
                F.grouping_id().alias("__set"), *aggregates)
        else:
            grouped = df.agg(F.lit(0).alias("__set"), *aggregates)
        ids = {s: sum((c not in s) << i for i, c in enumerate(reversed(columns))) for s in sets or [()]}
        first = F.col("__set") == next(iter(ids.values()))
        failures = [
            F.coalesce(F.sum(F.when(first, F.col(names[r]))), F.lit(0)) if r.test in _ROW_LEVEL
            else F.count_if((F.col("__set") == ids[r.columns]) & _offends(r, F.col(names["rows", r.model]))) for r in rules
        ]
        totals = grouped.agg(*[f.alias(f"r{i}") for i, f in enumerate(failures)])
        parts.append(_by_rule(totals, rules))
    return reduce(DataFrame.unionByName, parts)
