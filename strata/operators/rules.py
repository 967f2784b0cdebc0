"""Declarative data-quality rules.

A rule has a name, a condition (SQL text or a ``Column``), a kind and a reason
code. A ``require`` rule says what a row must satisfy: it fails when its
condition is false and cannot be judged when the condition is NULL. A ``reject``
rule says when a row is bad: it fails when its condition is true, and a NULL
condition passes.

Applying a rule set adds, in one projection of built-in expressions:

* one pass flag per rule (true, false or NULL),
* the verdict, the three-valued AND of the flags (an empty set passes),
* the first failed reason code in rule order, and
* the list of all failed reason codes in rule order (never NULL).

Rule sets are validated before any data is read: names must be unique after
trimming and ignoring case, the kind must be known, and each condition must be
non-blank SQL that resolves to a boolean over the known columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRE = "require"
REJECT = "reject"
KINDS = (REQUIRE, REJECT)

# Problems a rule can have, in the order in which they are checked.
DUPLICATE_NAME = "duplicate_name"
BAD_KIND = "bad_kind"
BLANK_CONDITION = "blank_condition"
UNPARSABLE_CONDITION = "unparsable_condition"
UNKNOWN_COLUMN = "unknown_column"
NOT_BOOLEAN = "not_boolean"


@dataclass(frozen=True, eq=False)
class Rule:
    """One quality rule; ``reason_code`` defaults to the name."""

    name: str
    condition: str | Column
    kind: str = REQUIRE
    reason_code: str | None = None

    @property
    def code(self) -> str:
        return self.reason_code if self.reason_code is not None else self.name

    def expression(self) -> Column:
        if isinstance(self.condition, str):
            return F.expr(self.condition)
        return self.condition

    def passes(self) -> Column:
        """True, false, or NULL when a require rule cannot be judged."""
        cond = self.expression()
        if self.kind == REQUIRE:
            return cond
        return ~F.coalesce(cond, F.lit(False))

    def fails(self) -> Column:
        """True exactly when the rule fails; never NULL."""
        cond = self.expression()
        if self.kind == REQUIRE:
            return F.coalesce(~cond, F.lit(False))
        return F.coalesce(cond, F.lit(False))

    def unknown(self) -> Column:
        """True when the rule cannot be judged (a require rule on NULL)."""
        if self.kind == REQUIRE:
            return self.expression().isNull()
        return F.lit(False)


class RuleSetError(ValueError):
    """A rule set failed validation; ``problems`` maps rule names to problems."""

    def __init__(self, problems: dict[str, str]):
        self.problems = problems
        detail = ", ".join(f"{name!r}: {problem}" for name, problem in problems.items())
        super().__init__(f"invalid rule set ({detail})")


def _normalized(name: str) -> str:
    return name.strip().lower()


def static_problems(rules: Sequence[Rule]) -> dict[int, str]:
    """Problems found without a schema: duplicates, kinds, blank conditions.

    Returns a map from the rule's position to its first problem.
    """
    seen: dict[str, int] = {}
    for r in rules:
        seen[_normalized(r.name)] = seen.get(_normalized(r.name), 0) + 1
    found: dict[int, str] = {}
    for i, r in enumerate(rules):
        if seen[_normalized(r.name)] > 1:
            found[i] = DUPLICATE_NAME
        elif r.kind not in KINDS:
            found[i] = BAD_KIND
        elif isinstance(r.condition, str) and not r.condition.strip():
            found[i] = BLANK_CONDITION
    return found


@contextmanager
def _quiet_analysis_log() -> Iterator[None]:
    """A failing probe is an expected outcome here, not an error to log."""
    logger = logging.getLogger("SQLQueryContextLogger")
    previous = logger.level
    logger.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        logger.setLevel(previous)


def condition_problem(spark: SparkSession, schema: T.StructType, condition: str | Column) -> str | None:
    """Resolve ``condition`` against ``schema`` without reading any data.

    Returns None for a condition that gives a boolean for each row, else
    ``unparsable_condition``, ``unknown_column`` or, for any other reason (another type, an
    unknown function, an aggregate, a generator), ``not_boolean``.
    """
    probe = spark.createDataFrame([], schema)
    try:
        expr = F.expr(condition) if isinstance(condition, str) else condition
        with _quiet_analysis_log():
            dtype = probe.where(expr).select(expr.alias("_c")).schema["_c"].dataType
    except ParseException:
        return UNPARSABLE_CONDITION
    except AnalysisException as e:
        cond = e.getCondition() or ""
        if cond.startswith(("UNRESOLVED_COLUMN", "UNRESOLVED_FIELD", "UNRESOLVED_ATTRIBUTE")):
            return UNKNOWN_COLUMN
        return NOT_BOOLEAN
    return None if isinstance(dtype, T.BooleanType) else NOT_BOOLEAN


def validate_rules(spark: SparkSession, rules: Sequence[Rule], schema: T.StructType) -> None:
    """Raise ``RuleSetError`` unless every rule is valid over ``schema``."""
    found = static_problems(rules)
    for i, r in enumerate(rules):
        if i not in found:
            problem = condition_problem(spark, schema, r.condition)
            if problem is not None:
                found[i] = problem
    if found:
        raise RuleSetError({rules[i].name: p for i, p in sorted(found.items())})


def rules_from_table(rules_df: DataFrame, rule_set: str) -> list[Rule]:
    """Read one rule set from a rule table, in ``rule_order``.

    The table has columns rule_set, rule_order, name, kind, condition and
    reason_code. A rule table is configuration, so collecting one set is cheap;
    repeated copies of a (rule_set, rule_order) row are read once.
    """
    rows = (
        rules_df.where(F.col("rule_set") == F.lit(rule_set))
        .dropDuplicates(["rule_set", "rule_order"])
        .orderBy("rule_order")
        .collect()
    )
    return [
        Rule(name=r["name"], condition=r["condition"], kind=r["kind"],
             reason_code=r["reason_code"])
        for r in rows
    ]


def verdict(rules: Sequence[Rule]) -> Column:
    """Three-valued AND of the rules' pass flags; an empty set passes."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (r.passes() for r in rules))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Reason code of the first failing rule in order, else NULL."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*(F.when(r.fails(), F.lit(r.code)) for r in rules))


def all_failures(rules: Sequence[Rule]) -> Column:
    """Reason codes of every failing rule, in rule order; never NULL.

    Built as a concatenation of one-element or empty arrays, which compiles to
    plain generated code; dropping NULLs from an array of optional codes would
    run a lambda per row instead, about twice as slow over the whole tagging.
    """
    empty = F.array().cast("array<string>")
    if not rules:
        return empty
    return F.concat(*(F.when(r.fails(), F.array(F.lit(r.code))).otherwise(empty) for r in rules))


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    *,
    flags: bool = False,
    reasons: str | None = "failed_reasons",
    first: str | None = "first_reason",
    verdict_name: str | None = "verdict",
) -> DataFrame:
    """Add rule results to ``df``; pass None to leave an output out.

    With ``flags`` each rule's pass flag is added under the rule's name and the
    verdict and first reason are computed from those flag columns.
    """
    if flags:
        df = df.withColumns({r.name: r.passes() for r in rules})
        flag_rules = [Rule(r.name, F.col(r.name), REQUIRE, r.code) for r in rules]
    else:
        flag_rules = list(rules)
    out: dict[str, Column] = {}
    if reasons:
        out[reasons] = all_failures(flag_rules)
    if first:
        out[first] = first_failure(flag_rules)
    if verdict_name:
        out[verdict_name] = verdict(flag_rules)
    return df.withColumns(out) if out else df


def failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows on which it fails and rows it cannot judge.

    One scan with one partial aggregate per task; the result has one row per
    rule, in rule order, including rules whose counts are zero.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count(F.when(r.fails(), 1)).alias(f"f{i}"))
        aggs.append(F.count(F.when(r.unknown(), 1)).alias(f"u{i}"))
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "rule_order int, reason_code string, failed_count bigint, unknown_count bigint"
        )
    totals = df.agg(*aggs)
    rows = F.array(
        *(
            F.struct(
                F.lit(i + 1).alias("rule_order"),
                F.lit(r.code).alias("reason_code"),
                F.col(f"f{i}").alias("failed_count"),
                F.col(f"u{i}").alias("unknown_count"),
            )
            for i, r in enumerate(rules)
        )
    )
    return totals.select(F.inline(rows))


def rule_table_report(
    spark: SparkSession, rules_df: DataFrame, schema: T.StructType
) -> DataFrame:
    """Validate every rule set of a rule table.

    One row per rule: rule_set, rule_order, name, problem (NULL when valid)
    and set_valid (no rule of the set has a problem). Duplicate, kind and blank
    checks run as Spark expressions; each distinct condition text is resolved
    once against ``schema`` on the driver, which reads no data.
    """
    rules_df = rules_df.dropDuplicates(["rule_set", "rule_order"])
    conditions = [
        r["condition"]
        for r in rules_df.select("condition").distinct().collect()
    ]
    resolved = spark.createDataFrame(
        [
            (c, None if c is None or not c.strip() else condition_problem(spark, schema, c))
            for c in conditions
        ],
        "condition string, resolve_problem string",
    )
    name_key = F.lower(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""))
    same_name = Window.partitionBy("rule_set", "_name_key")
    kind = F.col("kind")
    tagged = (
        rules_df.withColumn("_name_key", name_key)
        .withColumn("_dups", F.count(F.lit(1)).over(same_name))
        .join(resolved, on="condition", how="left")
        .withColumn(
            "problem",
            F.when(F.col("_dups") > 1, F.lit(DUPLICATE_NAME))
            .when(~kind.isin(*KINDS) | kind.isNull(), F.lit(BAD_KIND))
            .when(F.coalesce(~F.col("condition").rlike(r"\S"), F.lit(True)), F.lit(BLANK_CONDITION))
            .otherwise(F.col("resolve_problem")),
        )
    )
    whole_set = Window.partitionBy("rule_set")
    return tagged.select(
        "rule_set",
        "rule_order",
        "name",
        "problem",
        F.bool_and(F.col("problem").isNull()).over(whole_set).alias("set_valid"),
    )
