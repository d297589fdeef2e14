"""Label column values using a catalogue of user-defined rules, and count the rows per label.

A catalogue row has rule_id, target_column, match_text, range_low, range_high, is_other and label_text.
String values match if they equal match_text after both are trimmed. Numeric values match if
range_low <= value < range_high, where null means unbounded. The matching rule with the lowest id takes precedence,
followed by the fallback (is_other) with the lowest id. Missing values can only match the fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted, text
from skyledger.operators.columns import (
    numeric_columns,
    with_finite_values,
    with_trimmed_text,
)
from skyledger.operators.ordering import running_totals
from skyledger.operators.small_tables import collect_if_small, create_inline_table
from skyledger.operators.summaries import summarise
from skyledger.storage.workspace import checkpoint

# Catalogues up to this size become CASE expressions; larger ones are merged with the sorted distinct values.
MAX_INLINE_RULES = 500

_KEYS = ("target_column", "label_text")
_CELL = ("target_column", "match_text", "amount")

# Taking the minimum of this struct selects the highest-priority rule (lowest rule_id).
_CHOICE = "struct(rule_id, label_text)"


def count_by_label(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the rows per label, including the null label, for each column that has rules."""
    numeric_cols = numeric_columns(df)
    string_casts = {
        name: F.col(quoted(name)).cast("string")
        for name in df.columns
        if name not in numeric_cols
    }
    cleaned_df = with_trimmed_text(
        with_finite_values(df, numeric_cols).withColumns(string_casts)
    )
    rules = catalogue.filter(
        f"target_column IN ({', '.join(map(text, df.columns))})"
    ).withColumns(
        {
            "match_text": F.trim("match_text"),
            "range_low": F.expr("coalesce(range_low, double('-inf'))"),
            "range_high": F.expr("coalesce(range_high, double('inf'))"),
        }
    )
    collected_rules = collect_if_small(rules, MAX_INLINE_RULES)
    if collected_rules is None:
        labelled_df = _label_by_join(cleaned_df, rules, numeric_cols)
    elif collected_rules:
        labelled_df = _label_inline(cleaned_df, collected_rules, numeric_cols)
    else:
        labelled_df = create_inline_table(
            df.sparkSession, [], "target_column string, label_text string, count bigint"
        )
    return summarise(labelled_df, _KEYS, num_rows="sum(count)", keep_null_keys=True)


def _label_inline(
    df: DataFrame, rules: Sequence[Row], numeric_cols: Sequence[str]
) -> DataFrame:
    cases: dict[str, list[str]] = {}
    for rule in sorted(rules, key=lambda rule: (rule.is_other, rule.rule_id)):
        condition = _rule_condition_sql(rule, rule.target_column in numeric_cols)
        cases.setdefault(rule.target_column, []).append(
            f"WHEN {condition} THEN {text(rule.label_text)}"
        )
    stack_args = [
        f"{text(name)}, CASE {' '.join(branches)} END"
        for name, branches in cases.items()
    ]
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target_column, label_text)"
    return df.selectExpr(stack_sql, "1L AS count")


def _rule_condition_sql(rule: Row, is_numeric: bool) -> str:
    column = quoted(rule.target_column)
    if rule.is_other:
        return "true"
    if is_numeric:
        return f"{column} >= {number(rule.range_low)} AND {column} < {number(rule.range_high)}"
    return "false" if rule.match_text is None else f"{column} = {text(rule.match_text)}"


def _label_by_join(
    df: DataFrame, rules: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    target_cols = [
        row.target_column for row in rules.select("target_column").distinct().collect()
    ]
    match_rules = rules.filter("NOT is_other")
    text_rules = summarise(
        match_rules, ["target_column", "match_text"], by_text=f"min({_CHOICE})"
    )
    counts = checkpoint(_count_values(df, target_cols, numeric_cols))
    text_counts = counts.filter("amount IS NULL").join(
        text_rules, ["target_column", "match_text"], "left"
    )
    range_rules = match_rules.filter(
        F.col("target_column").isin(*numeric_cols) & F.expr("range_low < range_high")
    )
    labelled_df = text_counts.select(
        "target_column", "by_text.label_text", "count"
    ).union(_label_amounts(counts.filter("amount IS NOT NULL"), range_rules))
    fallback_rules = summarise(
        rules.filter("is_other"), ["target_column"], fallback=f"min({_CHOICE})"
    )
    return (
        summarise(labelled_df, _KEYS, count="sum(count)", keep_null_keys=True)
        .join(fallback_rules, "target_column", "left")
        .withColumn("label_text", F.coalesce("label_text", "fallback.label_text"))
    )


def _count_values(
    df: DataFrame, target_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Return value counts per target column, with strings in ``match_text`` and numbers in ``amount``."""
    stack_args = []
    for name in target_cols:
        as_text, as_amount = (
            ("string(NULL)", quoted(name))
            if name in numeric_cols
            else (quoted(name), "double(NULL)")
        )
        stack_args.append(f"{text(name)}, {as_text}, {as_amount}")
    stacked_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({', '.join(_CELL)})"
    )
    return stacked_df.groupBy(*_CELL).count()


def _label_amounts(counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Label the intervals between sorted range bounds, in time nearly linear in the number of values plus rules.

    Each range covers consecutive intervals and is decomposed into aligned power-of-two blocks, as in a segment tree.
    An equi-join on the block containing an interval at each level then finds all of its matching rules.
    """
    bounds = ranges.selectExpr(
        "target_column",
        "explode(array(range_low, range_high)) AS amount",
        f"{_CHOICE} AS rule",
    )
    events = counts.unionByName(bounds, allowMissingColumns=True).withColumn(
        "step", F.expr("int(rule IS NOT NULL)")
    )
    indexed_events, totals = running_totals(
        events, ["target_column", "amount", F.desc("rule")], {"stretch": "step"}
    )
    levels_sql = f"explode(sequence(0, {totals['stretch'].bit_length()})) AS level"
    blocks = (
        summarise(indexed_events, ["rule"], opens="min(stretch)", closes="max(stretch)")
        .selectExpr("*", levels_sql)
        .selectExpr(
            "rule",
            "level",
            "shiftright(opens - 1, level) + 1 AS low",
            "shiftright(closes, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr("rule", "level", "explode(array(low, high)) AS block")
    )
    intervals = summarise(
        indexed_events.filter("step = 0"),
        ["target_column", "stretch"],
        count="sum(count)",
    )
    joined_df = (
        intervals.selectExpr("*", levels_sql)
        .withColumn("block", F.expr("shiftright(stretch, level)"))
        .join(
            summarise(blocks, ["level", "block"], rule="min(rule)"),
            ["level", "block"],
            "left",
        )
    )
    return summarise(
        joined_df, intervals.columns, label_text="min(rule).label_text"
    ).select(*_KEYS, "count")
