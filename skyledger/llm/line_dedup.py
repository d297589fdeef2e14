"""Remove duplicate and near-duplicate lines using a deletion-neighbourhood join.

A variant of a line has one gap per allowed edit, and each gap replaces zero or one character. Two lines are within the
maximum edit distance if and only if they share a variant. Variants preserve gap positions, so *all* lines that share a
variant are within that distance of each other. Each is therefore compared only with the earliest, never pairwise.

A line has twice as many variants as characters, so for ``max_edits=1`` the join runs in two passes. The first deletes
whole substrings: two lines can be one edit apart only if they share the context (prefix and suffix) of some substring.
The second deletes single characters, only within substrings whose context matched. This pruning produces no false
negatives. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted
from skyledger.llm.corpus import select_texts, text_hash
from skyledger.llm.scratch import release_shuffles, materialise

_ADDED_COLUMNS = ("n_lines", "removed_lines")
_LINES_SQL = r"split(text, '\n')"
_NON_BLANK_SQL = r"line RLIKE '\\S'"
# Lines never contain a line feed, so it is safe to use as the gap marker in variants.
_GAP = r"'\n'"
# Line lists grow with the corpus, so they are never broadcast. A shuffle hash join also avoids sorting the texts.
_JOIN_HINT = "shuffle_hash"


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``docs`` with duplicate lines removed from ``text``, and ``n_lines`` and ``removed_lines`` appended.

    Lines are split on line feeds and numbered from 0. A line is removed if any earlier line, ordered by ``doc_id`` and
    then line number, is within Levenshtein distance ``max_edits``, even if that earlier line is also removed. Blank
    lines are always kept, and ``n_lines`` counts the non-blank input lines.

    Every row with an id is returned. Duplicate rows get the same result and do not remove each other's lines;
    different texts with the same id are ordered by hash. Existing ``n_lines`` and ``removed_lines`` columns are
    replaced. A line of n characters has about ``(2 n) ** max_edits`` variants, so ``max_edits > 1`` is only practical
    for short lines.

    Texts are never truncated, and other columns pass through regardless of their names. Empty input returns no
    rows.
    """
    if max_edits < 0:
        raise ValueError("The edit bound must not be negative.")
    texts = select_texts(docs, text_hash())
    lines = (
        texts.selectExpr(
            "doc_id", "version", f"posexplode({_LINES_SQL}) AS (line_no, line)"
        )
        .filter(_NON_BLANK_SQL)
        .selectExpr(
            "struct(doc_id, version, line_no) AS place",
            "unhex(md5(line)) AS digest",
            "line",
        )
    )
    distinct_lines = materialise(
        lines.withColumn(
            "contexts",
            F.expr(
                f"transform({_cuts_sql(max_edits)}, cut -> {_context_hash_sql('cut')})"
            ),
        )
        .groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("contexts").alias("contexts"),
        )
    )
    duplicate_groups = distinct_lines.filter("copies > 1").selectExpr(
        "digest", "place AS earliest"
    )
    duplicates = (
        lines.join(duplicate_groups, "digest")
        .filter("place > earliest")
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(
                _find_candidate_substrings(texts, distinct_lines, max_edits), max_edits
            )
        )
    duplicates_by_doc = materialise(
        duplicates.groupBy("place.doc_id", "place.version").agg(
            F.expr("sort_array(collect_set(place.line_no)) AS gone")
        )
    )
    release_shuffles(docs.sparkSession)
    return _rewrite_documents(docs, duplicates_by_doc)


def _cuts_sql(max_edits: int) -> str:
    """Build SQL listing the substrings to delete from ``line``, as prefix (``head``) and suffix (``tail``) lengths.

    A pair is split by the ``size`` of its shorter line, so each line is split for its own length and for one less. The
    number of substrings grows with the square root of the length, balancing the cost of the two passes on long lines.
    """
    if max_edits != 1:
        return "array(struct(0 AS size, 0 AS head, 0 AS tail))"
    width_sql = "greatest(1, int(ceil(least(n / 4, 5 * sqrt(n)))))"
    return f"""flatten(transform(array(length(line), length(line) - 1), n -> transform(
        sequence(0, greatest(n - 1, 0), {width_sql}),
        head -> named_struct('size', n, 'head', head, 'tail', greatest(n - head - {width_sql}, 0)))))"""


def _context_hash_sql(cut_col: str) -> str:
    return f"xxhash64({cut_col}.size, {cut_col}.head, left(line, {cut_col}.head), right(line, {cut_col}.tail))"


def _find_candidate_substrings(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``place, context, stretch`` for each substring whose context is shared by different lines."""
    spark = texts.sparkSession
    contexts = distinct_lines.selectExpr(
        "place", "posexplode(contexts) AS (cut_no, context)"
    )
    shared_contexts = materialise(
        contexts.groupBy("context").count().filter("count > 1").select("context")
    )
    candidates_by_doc = materialise(
        contexts.select("context", "place.*", "cut_no")
        .join(shared_contexts, "context", "left_semi")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("line_no", "cut_no")).alias("wanted"))
    )
    release_shuffles(spark)
    candidate_lines_sql = (
        "inline(transform(wanted, w -> named_struct('w', w, 'line', lines[w.line_no])))"
    )
    substrings = materialise(
        texts.join(candidates_by_doc.hint(_JOIN_HINT), ["doc_id", "version"])
        .selectExpr("doc_id", "version", "wanted", f"{_LINES_SQL} AS lines")
        .selectExpr("doc_id", "version", candidate_lines_sql)
        .selectExpr("struct(doc_id, version, w.line_no) AS place", "line", "w.cut_no")
        .withColumn("cut", F.expr(f"{_cuts_sql(max_edits)}[cut_no]"))
        .selectExpr(
            "place",
            f"{_context_hash_sql('cut')} AS context",
            "substr(line, cut.head + 1, length(line) - cut.head - cut.tail) AS stretch",
        )
        .distinct()
    )
    release_shuffles(spark)
    return substrings


def _find_near_duplicates(substrings: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``) of every line within ``max_edits`` of a different, earlier line."""
    variants = substrings.withColumnRenamed("stretch", "variant")
    for _ in range(max_edits):
        # Even steps insert a gap between characters; odd steps replace a character with a gap.
        variants = variants.withColumn(
            "step", F.expr("explode(sequence(0, 2 * length(variant)))")
        ).withColumn(
            "variant",
            F.expr(f"overlay(variant, {_GAP}, int(step DIV 2) + 1, step % 2)"),
        )
    variant_keys = variants.selectExpr("place", "xxhash64(context, variant) AS key")
    shared_keys = materialise(
        variant_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    matches = materialise(variant_keys.join(shared_keys, "key", "left_semi"))
    earliest = materialise(matches.groupBy("key").agg(F.min("place").alias("earliest")))
    pairs = (
        matches.join(earliest, "key")
        .filter("place > earliest")
        .select("place", "earliest")
        .distinct()
    )
    originals = substrings.selectExpr(
        "place AS earliest", "context", "stretch AS original"
    )
    substring_pairs = pairs.join(substrings, "place").join(
        originals, ["earliest", "context"]
    )
    return substring_pairs.filter(
        F.levenshtein("stretch", "original", max_edits) >= 0
    ).select("place")


def _rewrite_documents(docs: DataFrame, duplicates_by_doc: DataFrame) -> DataFrame:
    columns = [name for name in docs.columns if name.lower() not in _ADDED_COLUMNS]
    versioned_docs = select_texts(
        docs, text_hash(), F.struct(*map(quoted, columns)).alias("original")
    )
    retained_sql = "array_except(sequence(0, size(lines) - 1), gone)"
    text_sql = rf"IF(gone IS NULL, original.text, array_join(transform({retained_sql}, n -> lines[n]), '\n')) AS text"
    return (
        versioned_docs.drop("text")
        .join(duplicates_by_doc.hint(_JOIN_HINT), ["doc_id", "version"], "left")
        .withColumn("text", F.expr("coalesce(original.text, '')"))
        .withColumn("lines", F.expr(_LINES_SQL))
        .selectExpr(
            *(
                text_sql if name.lower() == "text" else f"original.{quoted(name)}"
                for name in columns
            ),
            f"size(filter(lines, line -> {_NON_BLANK_SQL})) AS n_lines",
            "coalesce(gone, array()) AS removed_lines",
        )
    )
