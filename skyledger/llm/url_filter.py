"""Apply URL allowlists and blocklists with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains (``org.example.`` of ``org.example.www.``), and keys
that share a prefix form an interval in sort order. These intervals nest and never partially overlap, so a sweep over
the sorted endpoints and keys, pushing at each start and popping at each end, keeps exactly the rules that cover the
current key on its stack. The first sweep finds the rule hosts that match each URL, and the second finds the longest
matching path for each of those hosts. Neither side is broadcast, so the rule table can be as large as the crawl. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.scratch import get_shuffle_partitions, materialise

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing any existing columns with those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are
    evaluated independently.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path matches every path. The rule with the longest combined host and
    path takes precedence, with ties broken by block over allow, then by the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rules with no host, or a verdict other than allow or block, are ignored.

    URLs are never truncated, and other columns pass through regardless of name. Empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}."
        )
    url_col = F.coalesce(pages[url].cast("string"), F.lit(""))
    url_parts = {
        "host": _lower_ascii(F.regexp_extract(url_col, _URL_PATTERN, 1)),
        "path": F.regexp_extract(url_col, _URL_PATTERN, 2),
    }
    parsed = pages.withColumns(url_parts).drop("rule", "verdict")
    best_rules = materialise(
        _select_best_rules(
            parsed.select("host", "path").distinct(), _deduplicate_rules(rules)
        )
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    joined = parsed.join(best_rules, ["host", "path"], "left")
    return joined.select(parsed["*"], "rule", verdict)


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the probe rows whose ``key`` matches a prefix, with a ``stack`` of matched entries, shortest prefix first.

    ``prefixes`` must have a unique ``key`` and an ``entry`` of any type. Events are range-partitioned into equal-sized
    slices, splitting hot keys if necessary, and each slice is swept by its own task.
    """
    key = F.col("key").cast("binary")
    events = (
        prefixes.select(key.alias("at"), F.lit(1).alias("step"), "key", "entry")
        .union(
            prefixes.select(
                F.concat(key, F.lit(_UPPER_BOUND_SENTINEL)), F.lit(-1), "key", "entry"
            )
        )
        .unionByName(
            probes.withColumns({"at": key, "step": F.lit(0)}).drop("key"),
            allowMissingColumns=True,
        )
    )
    payload_cols = [name for name in probes.columns if name != "key"]
    order = [F.col("at"), F.desc("step")]
    partitioned_events = materialise(
        events.repartitionByRange(*order, F.xxhash64(*payload_cols)).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    events = partitioned_events.unionByName(
        _replicate_open_intervals(partitioned_events), allowMissingColumns=True
    )

    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stack_depth = F.sum("step").over(running_window)
    max_depth = (
        events.filter("step != 0")
        .select(stack_depth.alias("height"))
        .agg(F.max("height"))
        .first()[0]
        or 1
    )
    stack_slots = [
        F.last(
            F.expr(f"IF(step = 1 AND height = {level}, entry, NULL)"), ignorenulls=True
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    return (
        events.repartitionById(get_shuffle_partitions(probes.sparkSession), "slice")
        .withColumn("height", stack_depth)
        .withColumn("slots", F.array(*stack_slots))
        .filter("step = 0 AND height > 0")
        .select(*payload_cols, F.expr("slice(slots, 1, int(height)) AS stack"))
    )


def _replicate_open_intervals(partitioned_events: DataFrame) -> DataFrame:
    """Emit a push event in every later slice that an interval spans, so each slice starts with the correct stack."""
    slice_ranges = (
        partitioned_events.filter("step != 0")
        .groupBy("key", "entry")
        .agg(F.expr("min(slice) AS a"), F.expr("max(slice) AS b"))
    )
    return slice_ranges.filter("a < b").selectExpr(
        "binary(key) AS at",
        "1 AS step",
        "entry",
        "explode(sequence(a + 1, b)) AS slice",
    )


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    host_prefixes = rules.selectExpr("host_key AS key", "host_key AS entry").distinct()
    host_matches = match_prefixes(
        urls.withColumn("key", _reverse_host(F.col("host"))), host_prefixes
    )
    # Hosts never contain a slash, so using one as the separator prevents key collisions between hosts.
    probes = host_matches.selectExpr(
        "host", "path", "explode(transform(stack, h -> concat(h, '/', path))) AS key"
    )
    path_prefixes = rules.selectExpr(
        "concat(host_key, '/', path) AS key",
        "struct(length(host || path) AS size, verdict, length(host) AS depth, host || path AS rule) AS entry",
    )
    path_matches = match_prefixes(materialise(probes), path_prefixes)
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host and path, preferring block when verdicts conflict."""
    return (
        rules.filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("host_key", _reverse_host(F.col("host")))
    )


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
