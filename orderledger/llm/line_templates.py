"""Boilerplate line removal with a fixed-depth log template tree, using only DataFrame operations.

As in the Drain log parser (He et al., 2017), obviously variable tokens are masked, and each line is routed to a
*leaf* by its token count and leading tokens. Drain then clusters the lines in a leaf sequentially. Here a line's
*template* is derived from counts, so it is order-independent: the line keeps the tokens that occur at the same
position in the most texts of its leaf, and the other tokens become wildcards.

A template or short line must occur in several texts to rule out coincidence. For a long line, an exact match in two
texts is enough, so long lines are also counted by their *wording* (unmasked tokens), independently of the tree.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.functions.text import prevent_pushdown
from orderledger.operators.groups import broadcast_if_small, join_lookup

WILDCARD = "<*>"
# A token is variable if it contains a digit, an email address or a URL.
_VARIABLE_MARKER = r"[0-9@]|://"
_VARIABLE_TOKEN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARKER})\S*"


@dataclass(frozen=True)
class TemplateTree:
    """Tree settings: ``leading_tokens`` select the leaf, and templates keep at least ``constant_percent`` of tokens.

    A template is recurring if it occurs in at least ``min_texts`` distinct texts. A line with at least ``long_tokens``
    tokens or ``long_chars`` token characters (some scripts have no spaces) is recurring if it occurs verbatim in two
    distinct texts. Exact duplicates of a document count once.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    min_texts: int = 5
    long_tokens: int = 8
    long_chars: int = 50


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """Remove recurring lines from ``text``, and add ``n_lines`` (the count before removal) and ``n_dropped``.

    Lines are split on ``\\n`` and tokens on ASCII whitespace. Blank lines and lines that repeat only within one
    document are kept. A line with only variable tokens, such as a bare URL, must match verbatim to count as recurring.
    With ``keep_first``, a template's lines are kept in the text with the smallest ``doc_id`` (nulls last, ties broken
    by text hash), so no content is removed from the corpus entirely. A document that loses lines and has fewer than
    ``min_words`` tokens left is dropped.

    A null text stays null and has zero lines; an empty text has one. Long texts are not truncated. Rows with the same
    text get the same result regardless of id. Other columns pass through, but existing columns with an output
    column's name are overwritten. Empty input returns an empty DataFrame.
    """
    hashed = _hash_lines(docs, tree)
    (occurrences, _), long_lines = _mine_templates(
        hashed, docs, tree
    ), _find_shared_long_lines(hashed)
    template_lines = _find_lines_to_drop(
        occurrences, "template_key", tree.min_texts, keep_first
    )
    return _remove_lines(
        docs,
        template_lines.union(_find_lines_to_drop(long_lines, "wording", 2, keep_first)),
        min_words,
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` would remove, with its distinct text count ``n_texts``.

    A shared long line that matches none of the tree's templates is reported as its own template.
    """
    hashed = _hash_lines(docs, tree)
    occurrences, shapes = _mine_templates(hashed, docs, tree)
    recurring_shapes = _find_recurring_keys(
        occurrences, "template_key", tree.min_texts
    ).join(shapes, "template_key")
    templates = recurring_shapes.select("template", "n_texts").distinct()

    unmatched = join_lookup(
        _find_shared_long_lines(hashed),
        recurring_shapes.select("leaf", "shape"),
        ["leaf", "shape"],
        "left_anti",
    )
    examples = _with_example_line(_count_distinct_texts(unmatched, "wording"), docs)
    return templates.union(
        examples.select(F.array_join(_words(F.col("line")), " "), "n_texts")
    )


def _text_column() -> Column:
    return F.col("text").cast("string")


def _split_lines() -> Column:
    return F.split(_text_column(), "\n")


def _text_hash() -> Column:
    return F.unhex(F.md5(_text_column()))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s"), "")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its unmasked ``words`` and masked ``tokens``."""
    line = F.col("line")
    masked = _words(F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD))
    tokens = F.when(line.rlike(_VARIABLE_MARKER), masked).otherwise(F.col("words"))
    return (
        lines.withColumn("words", _words(line))
        .withColumn("tokens", tokens)
        .drop("line")
    )


def _has_constant_token() -> Column:
    return F.size(F.array_remove("tokens", WILDCARD)) > 0


def _hash_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Materialize each line's ``leaf``, ``shape`` (masked tokens) and, for long lines, ``wording`` hashes.

    Lines with only variable tokens are indistinguishable after masking, so each distinct wording gets its own leaf.
    """
    lines = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_hash().alias("text_key"),
        "text",
    ).select(
        "doc_id", "text_key", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    routing_key = F.xxhash64(
        F.size("tokens"), F.slice("tokens", 1, tree.leading_tokens)
    )
    wording = F.xxhash64("words")
    leaf = F.when(_has_constant_token(), routing_key).when(F.size("words") > 0, wording)
    is_long = (F.size("words") >= tree.long_tokens) | (
        F.length(F.array_join("words", "")) >= tree.long_chars
    )
    hash_cols = {
        "leaf": leaf,
        "shape": F.xxhash64("tokens"),
        "wording": F.when(is_long, wording),
    }
    hashed = _with_tokens(lines).withColumns(hash_cols).drop("words", "tokens")
    return scratch.materialize(hashed).where("leaf IS NOT NULL")


def _find_shared_long_lines(lines: DataFrame) -> DataFrame:
    """Return the long lines whose ``wording`` occurs in more than one distinct text."""
    long_lines = lines.where("wording IS NOT NULL")
    text_hash = F.xxhash64("text_key")
    wordings = long_lines.groupBy("wording").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("is_shared")
    )
    shared = scratch.materialize(wordings.where("is_shared").select("wording"))
    return scratch.materialize(
        long_lines.join(broadcast_if_small(shared), "wording", "left_semi")
    )


def _mine_templates(
    lines: DataFrame, docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines with their ``template_key``, and the template for each of their shapes.

    Initially only line hashes are shuffled. A template never spans leaves, so leaves with too few texts are pruned,
    and only one example line per remaining shape is tokenized.
    """
    n_texts = F.count_distinct("text_key").alias("n_texts")
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(n_texts)
        .where(F.col("n_texts") >= tree.min_texts)
        .select("leaf")
    )
    lines = scratch.materialize(
        lines.join(
            broadcast_if_small(scratch.materialize(frequent_leaves)),
            "leaf",
            "left_semi",
        )
    )
    shapes = _with_tokens(
        _with_example_line(_count_distinct_texts(lines, "leaf", "shape"), docs)
    )
    shapes = shapes.withColumn(
        "tokens",
        F.when(_has_constant_token(), F.col("tokens")).otherwise(F.col("words")),
    )
    shapes = scratch.materialize(
        _derive_templates(scratch.materialize(shapes.drop("words")), tree)
    )
    return (
        lines.join(broadcast_if_small(shapes.drop("template")), ["leaf", "shape"]),
        shapes,
    )


def _count_distinct_texts(lines: DataFrame, *keys: str) -> DataFrame:
    example = F.min(F.struct("text_key", "line_no"))
    return lines.groupBy(*keys).agg(
        F.count_distinct("text_key").alias("n_texts"), example.alias("example")
    )


def _with_example_line(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each row's ``example`` reference with the ``line`` it points to."""
    passthrough_cols = counts.drop("example").columns
    line_refs = counts.groupBy("example.text_key").agg(
        F.collect_list(F.struct(*passthrough_cols, "example.line_no")).alias("wanted")
    )
    texts = docs.select(_text_hash().alias("text_key"), "text")
    matched = texts.join(broadcast_if_small(scratch.materialize(line_refs)), "text_key")
    examples = matched.select(_split_lines().alias("lines"), "wanted").select(
        "lines", F.inline("wanted")
    )
    return examples.select(
        *passthrough_cols, F.get("lines", "line_no").alias("line")
    ).distinct()


def _derive_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive each shape's ``template`` by keeping the tokens with the highest support, including ties.

    Masked tokens don't count towards ``constant_percent``. A shape that would have to keep a token with support
    below ``min_texts`` can't recur and is filtered out.
    """
    n_constants = F.size(F.array_remove("tokens", WILDCARD)).cast("long")
    n_required = F.greatest(F.ceil(n_constants * tree.constant_percent / 100), F.lit(1))
    with_required = shapes.withColumn("needed", F.least(n_required, n_constants))
    tokens = with_required.select(
        "leaf",
        "shape",
        "n_texts",
        "needed",
        F.posexplode("tokens").alias("position", "token"),
    )
    tokens = tokens.withColumn("cell", F.xxhash64("leaf", "position", "token"))
    support_counts = (
        tokens.where(F.col("token") != WILDCARD)
        .groupBy("cell")
        .agg(F.sum("n_texts").alias("support"))
    )
    support_counts = scratch.materialize(
        support_counts.where(F.col("support") >= tree.min_texts)
    )
    with_support = tokens.join(broadcast_if_small(support_counts), "cell", "left").drop(
        "cell", "n_texts"
    )

    support_rank = F.rank().over(
        Window.partitionBy("leaf", "shape").orderBy(F.desc_nulls_last("support"))
    )
    masked = with_support.withColumn(
        "token",
        F.when(support_rank <= F.col("needed"), F.col("token")).otherwise(WILDCARD),
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))[
        "token"
    ]
    templates = masked.groupBy("leaf", "shape").agg(
        F.array_join(ordered_tokens, " ").alias("template"),
        (F.count("support") >= F.max("needed")).alias("can_recur"),
    )
    return templates.where("can_recur").select(
        "leaf", "shape", "template", F.unhex(F.md5("template")).alias("template_key")
    )


def _find_recurring_keys(occurrences: DataFrame, key: str, min_texts: int) -> DataFrame:
    by_text = occurrences.groupBy(key, "text_key").agg(F.min("doc_id").alias("doc_id"))
    first_text = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))[
        "text_key"
    ]
    counts = by_text.groupBy(key).agg(
        F.count("*").alias("n_texts"), first_text.alias("first_text")
    )
    return counts.where(F.col("n_texts") >= min_texts)


def _find_lines_to_drop(
    occurrences: DataFrame, key: str, min_texts: int, keep_first: bool
) -> DataFrame:
    """Return the lines whose ``key`` occurs in at least ``min_texts`` distinct texts, with the key's ``first_text``."""
    recurring = _find_recurring_keys(occurrences, key, min_texts).select(
        key, "first_text"
    )
    lines_to_drop = join_lookup(occurrences, recurring, [key]).select(
        "text_key", "line_no", "first_text"
    )
    return (
        lines_to_drop.where("text_key != first_text") if keep_first else lines_to_drop
    )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, min_words: int
) -> DataFrame:
    key_col, dropped_col, lines_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "dropped", "lines")
    )
    by_text = lines_to_drop.groupBy(F.col("text_key").alias(key_col)).agg(
        F.collect_set("line_no").alias(dropped_col)
    )
    joined = docs.join(
        broadcast_if_small(scratch.materialize(by_text)),
        _text_hash() == F.col(key_col),
        "left",
    )

    joined = joined.withColumn(lines_col, _split_lines())
    is_unchanged = F.col(dropped_col).isNull()
    n_lines = F.array_size(lines_col)
    retained_line_nos = F.array_except(F.sequence(F.lit(0), n_lines - 1), dropped_col)
    cleaned = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    result = joined.withColumns(
        {
            "text": F.when(is_unchanged, _text_column()).otherwise(cleaned),
            "n_lines": F.zeroifnull(n_lines).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("long"),
        }
    )
    if min_words:
        has_min_words = _text_column().rlike(rf"^(?:\s*+\S++){{{min_words}}}")
        result = result.withColumn("text", prevent_pushdown(_text_column())).where(
            is_unchanged | has_min_words
        )
    return result.drop(key_col, dropped_col, lines_col)
