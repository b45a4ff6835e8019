"""Remove boilerplate lines by mining templates shared across documents, using only built-in functions.

Lines are parsed with a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017): the first level is the token count and the next levels are the leading tokens. Instead of clustering each
leaf's lines sequentially, tokens are counted per leaf and position, and rare ones are replaced with wildcards. This
takes a few order-independent aggregations and joins, and no leaf has to fit in a single task.

In a large leaf every value of a variable field is frequent, so tokens are also scored relative to the rest of their
line: by support (how many of the leaf's documents contain them) and by the cardinality of their position. Unlike a
leaf-wide frequency threshold, this also finds templates that cover only a small part of their leaf. A line is dropped
if any of its candidate templates recurs.

A few documents can share a short line by chance, but not a passage. A long line, or a long run of exactly duplicated
lines, therefore counts as recurring once it appears in two documents. Such a passage is content rather than
boilerplate, so it is kept in the first document that contains it, and near-duplicates do not all lose it.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.llm.documents import doc_key, pack_row
from rankfolio.llm.text import let, split_lines
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import frees_scratch, materialize

WILDCARD = "<*>"

# Tokens that are always variable: those containing a digit, email addresses and URLs. The lookbehind allows one match
# attempt per token, so matching stays linear regardless of token length.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"


@dataclass(frozen=True)
class TemplateTreeParams:
    """Parameters for template mining.

    Attributes:
        min_documents: Minimum number of distinct texts for a template to recur, or for a token to be fixed in one.
        leading_tokens: Number of tree levels below the token count level.
        max_rare_share: A line with a higher ratio of rare tokens is treated as prose and only matched exactly.
        min_fixed_share: Even a frequent token is variable if its support in the leaf is below this fraction of the
            support of the rest of its line. The same test applies to uniformity (1 / number of values at its position).
        passage_words: A line or run of lines with more words than this needs two texts instead of ``min_documents``.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    max_rare_share: float = 0.3
    min_fixed_share: float = 0.9
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.leading_tokens < 0:
            raise ValueError(
                "min_documents must be at least 2, and leading_tokens must not be negative"
            )
        if not 0 <= self.min_fixed_share <= 1 or self.passage_words < 0:
            raise ValueError(
                "min_fixed_share must be between 0 and 1, and passage_words must not be negative"
            )


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. The result is far cheaper to store, hash and shuffle than a token array."""
    needs_normalizing = reduce(
        or_, [line.contains(space) for space in ("  ", *"\t\v\f\r")]
    )
    return F.trim(
        F.when(needs_normalizing, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _count_tokens(normalized_line: Column | str) -> Column:
    return (
        F.octet_length(normalized_line)
        - F.octet_length(F.replace(normalized_line, F.lit(" ")))
        + 1
    )


def _mask_variable_tokens(normalized_line: Column | str) -> Column:
    return F.regexp_replace(normalized_line, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _null_if_all_wildcards(template: Column) -> Column:
    """Return the template, or null if all of its ``n_tokens`` tokens are wildcards."""
    only_wildcards = F.rtrim(F.repeat(F.lit(f"{WILDCARD} "), F.col("n_tokens")))
    return let(template, lambda value: F.when(value != only_wildcards, value))


def _leaf_hash(normalized_line: Column | str, tree: TemplateTreeParams) -> Column:
    """Hash a line's path through the tree: ``n_tokens`` and its masked leading tokens."""
    return F.xxhash64(
        "n_tokens",
        _mask_variable_tokens(
            F.substring_index(normalized_line, " ", tree.leading_tokens)
        ),
    )


def _hash_tokens(tokens: Column | str) -> Column:
    """Hash tokens into a compact key, to avoid shuffling a long line once per document that contains it."""
    return F.unhex(F.sha2(F.concat_ws(" ", tokens), 256))


def _compute_document_frequency(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Count distinct texts per key as ``documents``, with the hash of the text with the smallest id as ``first``."""
    texts = (
        occurrences.select(*keys, "doc_key.*")
        .groupBy(*keys, "text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    first_text_hash = F.min_by(
        "text_hash", F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    ).alias("first")
    return texts.groupBy(*keys).agg(F.count("*").alias("documents"), first_text_hash)


def _count_distinct_texts() -> Column:
    return F.count_distinct("doc_key.text_hash").alias("documents")


def _recurrence_threshold(tree: TemplateTreeParams) -> Column:
    """Return the minimum number of distinct texts for a line of length ``n_tokens`` to count as recurring."""
    return F.when(F.col("n_tokens") > tree.passage_words, 2).otherwise(
        tree.min_documents
    )


def _assign_lines_to_leaves(docs: DataFrame, tree: TemplateTreeParams) -> DataFrame:
    """Return each non-blank line's ``doc_key``, ``line_no``, ``place``, ``n_tokens``, ``leaf`` and ``hash``.

    ``place`` is the line's index among the non-blank lines of its document.
    """
    numbered_lines = F.transform(
        split_lines("text"),
        lambda line, i: F.struct(
            i.alias("line_no"), _normalize_whitespace(line).alias("text")
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    ).alias("place", "line")
    all_lines = (
        docs.select(doc_key(), "text")
        .select("doc_key", non_blank_lines)
        .withColumn("n_tokens", _count_tokens("line.text"))
    )
    keys = _leaf_hash("line.text", tree).alias("leaf"), F.xxhash64("line.text").alias(
        "hash"
    )
    return materialize(
        all_lines.select("doc_key", "line.line_no", "place", "n_tokens", *keys),
        "leaves",
    )


def _find_repeated_passage_lines(
    leaf_lines: DataFrame, tree: TemplateTreeParams
) -> DataFrame:
    """Return ``doc_key``, ``line_no`` and ``passage_documents`` for short lines in passages shared by multiple texts.

    ``is_first`` marks the first text that contains the passage.

    Only the shortest passages starting and ending at each line are compared, since they cover all longer ones.
    Long lines are excluded because they are detected individually.
    """
    repeated_hashes = (
        leaf_lines.groupBy("leaf", "hash")
        .agg(_count_distinct_texts())
        .filter(F.col("documents") > 1)
    )
    repeated_lines = skew_join(
        leaf_lines, repeated_hashes.drop("documents"), ["leaf", "hash"]
    ).distinct()
    doc_window = Window.partitionBy("doc_key").orderBy("place")
    end_offset = F.sum("n_tokens").over(doc_window)
    run_id = F.col("place") - F.row_number().over(doc_window)
    with_offsets = repeated_lines.withColumns(
        {"run": run_id, "start": end_offset - F.col("n_tokens"), "end": end_offset}
    )

    def collect_passage(offset_col: str, lower: int, upper: int) -> Column:
        passage_window = (
            Window.partitionBy("doc_key", "run")
            .orderBy(offset_col)
            .rangeBetween(lower, upper)
        )
        return F.collect_list(
            F.struct("line_no", "n_tokens", F.col("hash").cast("string").alias("hash"))
        ).over(passage_window)

    run_pair = F.array(
        collect_passage("start", 0, tree.passage_words),
        collect_passage("end", -tree.passage_words, 0),
    ).alias("both")
    runs = with_offsets.select("doc_key", run_pair).select(
        "doc_key", F.explode(F.array_distinct("both")).alias("run")
    )
    is_long = (
        F.aggregate("run.n_tokens", F.lit(0), lambda total, n: total + n)
        > tree.passage_words
    )
    short_line_nos = F.filter(
        "run", lambda line: line["n_tokens"] <= tree.passage_words
    )["line_no"].alias("line_nos")
    long_runs = runs.filter((F.size("run") > 1) & is_long)
    passages = materialize(
        long_runs.select(
            "doc_key", _hash_tokens("run.hash").alias("passage"), short_line_nos
        ),
        "passages",
    )
    recurring_passages = _compute_document_frequency(passages, "passage").filter(
        F.col("documents") > 1
    )
    occurrences = skew_join(
        passages,
        recurring_passages.withColumnRenamed("documents", "passage_documents"),
        ["passage"],
    )
    is_first = (F.col("doc_key.text_hash") == F.col("first")).alias("is_first")
    return occurrences.select(
        "doc_key", F.explode("line_nos").alias("line_no"), "passage_documents", is_first
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTreeParams) -> DataFrame:
    """Return the lines that are in a repeated passage or in a leaf that meets the recurrence threshold.

    The columns are ``doc_key``, ``line_no``, ``line``, ``n_tokens``, ``digest``, those of
    ``_find_repeated_passage_lines``, and ``is_mixed``, which is true if the line shares such a leaf with different lines.
    """
    leaf_lines = _assign_lines_to_leaves(docs, tree)
    leaf_stats = leaf_lines.groupBy("leaf").agg(
        _count_distinct_texts(), (F.min("hash") < F.max("hash")).alias("is_mixed")
    )
    shared_leaf_lines = materialize(
        skew_join(leaf_lines, leaf_stats.filter(F.col("documents") > 1), ["leaf"]),
        "shared",
    )
    frequent_leaf_lines = shared_leaf_lines.filter(
        F.col("documents") >= _recurrence_threshold(tree)
    ).select("doc_key", "line_no", "is_mixed")
    candidates = frequent_leaf_lines.unionByName(
        _find_repeated_passage_lines(shared_leaf_lines, tree), allowMissingColumns=True
    ).fillna({"is_mixed": False})
    passage_aggs = F.max("passage_documents").alias("passage_documents"), F.bool_and(
        "is_first"
    ).alias("is_first")
    deduplicated = candidates.groupBy("doc_key", "line_no").agg(
        *passage_aggs, F.bool_or("is_mixed").alias("is_mixed")
    )
    candidates_by_doc = deduplicated.groupBy("doc_key").agg(
        F.collect_list(F.struct(*deduplicated.columns[1:])).alias("wanted")
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "line", _normalize_whitespace(lines[line["line_no"]])
            ),
        )

    candidate_docs = skew_join(
        docs.select(doc_key(), "text"), candidates_by_doc, ["doc_key"]
    )
    candidate_lines = candidate_docs.select(
        "doc_key", F.inline(let(split_lines("text"), attach_line_text))
    )
    return materialize(
        candidate_lines.withColumns(
            {"n_tokens": _count_tokens("line"), "digest": _hash_tokens("line")}
        ),
        "candidates",
    )


def _rare_token_ratio(fixed_positions: Column | str) -> Column:
    return (F.col("n_tokens") - F.size(fixed_positions)) / F.col("n_tokens")


def _stable_token_positions(score: str, tree: TemplateTreeParams) -> Column:
    """Return the positions of ``frequent`` tokens scoring at least ``min_fixed_share`` of the line's k-th best score.

    k is the minimum number of fixed tokens that a template must have.
    """
    min_fixed_tokens = F.col("n_tokens") - F.floor(
        F.col("n_tokens") * tree.max_rare_share
    ).cast("int")
    min_score = (
        F.get(
            F.sort_array(F.col("frequent")[score]),
            F.size("frequent") - min_fixed_tokens,
        )
        * tree.min_fixed_share
    )
    return let(
        min_score,
        lambda threshold: F.filter("frequent", lambda token: token[score] >= threshold),
    )["position"]


def _build_template(
    tokens: Column, fixed_positions: Column, tree: TemplateTreeParams
) -> Column:
    """Replace tokens outside the ascending ``fixed_positions`` with wildcards.

    Returns null if too few tokens are fixed or only wildcards remain.
    """

    def prepend_wildcards(position: Column, i: Column) -> Column:
        gap = position - F.coalesce(F.get(fixed_positions, i - 1) + 1, F.lit(0))
        token = tokens[position]
        return F.when(gap == 0, token).otherwise(
            F.concat(F.repeat(F.lit(f"{WILDCARD} "), gap), token)
        )

    trailing_wildcards = F.repeat(
        F.lit(f" {WILDCARD}"),
        F.col("n_tokens") - 1 - F.try_element_at(fixed_positions, F.lit(-1)),
    )
    template = F.concat(
        F.array_join(F.transform(fixed_positions, prepend_wildcards), " "),
        trailing_wildcards,
    )
    return F.when(
        _rare_token_ratio(fixed_positions) <= tree.max_rare_share,
        _null_if_all_wildcards(template),
    )


def _candidate_templates(tree: TemplateTreeParams) -> Column:
    """Return the distinct templates of a ``masked`` line given its ``frequent`` tokens, or null if there are none."""
    position_sets = F.array_distinct(
        F.array(
            "frequent.position",
            _stable_token_positions("support", tree),
            _stable_token_positions("uniformity", tree),
        )
    )
    masked_tokens = F.split("masked", " ")
    templates = let(
        masked_tokens,
        lambda tokens: F.transform(
            position_sets, lambda positions: _build_template(tokens, positions, tree)
        ),
    )
    return let(
        F.array_distinct(F.array_compact(templates)),
        lambda candidates: F.when(F.size(candidates) > 0, candidates),
    )


def _prune_unmatchable_lines(
    distinct: DataFrame, tree: TemplateTreeParams
) -> DataFrame:
    """Filter out long lines that share a leaf with others by chance but are too dissimilar to share a template.

    Each line is split into blocks short enough that they outnumber the rare tokens it is allowed. A wildcard-free
    block that no other text has at that position differs from every other line in at least one token. A line with too
    many such blocks cannot match anything, so its tokens need not be counted.
    """
    block_size = max(math.ceil(1 / max(tree.max_rare_share, 0.01)) - 1, 1)

    def hash_blocks(tokens: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(1), "n_tokens", F.lit(block_size)),
            lambda start: F.slice(tokens, start, block_size),
        )
        return F.transform(
            blocks,
            lambda block, i: F.when(
                ~F.array_contains(block, WILDCARD), F.xxhash64("leaf", i, block)
            ),
        )

    long_lines = distinct.filter(F.col("n_tokens") > tree.passage_words)
    blocks = long_lines.select(
        "line_id",
        "documents",
        F.explode(let(F.split("masked", " "), hash_blocks)).alias("block"),
    )
    line_id_if_unique = F.when(F.sum("documents") == 1, F.max("line_id")).alias(
        "line_id"
    )
    unique_blocks = (
        blocks.filter("block IS NOT NULL")
        .groupBy("block")
        .agg(line_id_if_unique)
        .filter("line_id IS NOT NULL")
    )
    with_unique_counts = distinct.join(
        unique_blocks.groupBy("line_id").count().hint("merge"), "line_id", "left"
    )
    matchable_lines = with_unique_counts.filter(
        F.zeroifnull("count") / F.col("n_tokens") <= tree.max_rare_share
    )
    return materialize(matchable_lines.drop("count"), "possible")


def _frequent_tokens(distinct: DataFrame, tree: TemplateTreeParams) -> DataFrame:
    """Return the positions and scores of ``frequent`` tokens for each ``line_id`` that has enough for a template."""
    tokens = distinct.select(
        "*", F.posexplode(F.split("masked", " ")).alias("position", "token")
    )
    # Hash (leaf, position, token) into a single numeric key to reduce shuffle size.
    keyed_tokens = tokens.withColumn("field", F.xxhash64("leaf", "position", "token"))
    token_support = keyed_tokens.groupBy("field", "leaf", "position", "n_tokens").agg(
        F.sum("documents").alias("support")
    )
    frequent_tokens = materialize(
        token_support.filter(F.col("support") >= _recurrence_threshold(tree)), "tokens"
    )
    position_uniformity = frequent_tokens.groupBy("leaf", "position").agg(
        (1 / F.count("*")).alias("uniformity")
    )
    scores = skew_join(frequent_tokens, position_uniformity, ["leaf", "position"])
    by_line = skew_join(
        keyed_tokens.select("line_id", "field"), scores, ["field"]
    ).groupBy("line_id", "n_tokens")
    scored_lines = by_line.agg(
        F.collect_list(F.struct("position", "support", "uniformity")).alias("frequent")
    )
    eligible_lines = scored_lines.filter(
        _rare_token_ratio("frequent") <= tree.max_rare_share
    )
    return eligible_lines.withColumn("frequent", F.sort_array("frequent"))


def _extract_templates(candidates: DataFrame, tree: TemplateTreeParams) -> DataFrame:
    """Return one to three candidate ``template`` rows per distinct line, keyed by the line's ``digest``.

    The only distinct line in a leaf has no rare tokens, so tokens are counted only in mixed leaves. A long line that
    cannot match any other gets no template.
    """
    mixed_lines = candidates.filter("is_mixed")
    columns = ("digest", "line", "n_tokens")
    line_frequencies = (
        mixed_lines.select(*columns)
        .distinct()
        .join(mixed_lines.groupBy("digest").agg(_count_distinct_texts()), "digest")
    )
    derived_columns = {
        "line_id": F.monotonically_increasing_id(),
        "leaf": _leaf_hash("line", tree),
        "masked": _mask_variable_tokens("line"),
    }
    distinct = _prune_unmatchable_lines(
        materialize(line_frequencies.withColumns(derived_columns), "lines"), tree
    )
    scored_lines = distinct.drop("n_tokens").join(
        _frequent_tokens(distinct, tree), "line_id", "left"
    )
    templates = F.coalesce(
        F.when(F.isnotnull("frequent"), _candidate_templates(tree)), F.array("line")
    )

    singleton_lines = candidates.filter("NOT is_mixed").select(*columns).distinct()
    singleton_templates = singleton_lines.select(
        "digest",
        F.coalesce(_null_if_all_wildcards(_mask_variable_tokens("line")), "line").alias(
            "template"
        ),
    )
    all_templates = scored_lines.select(
        "digest", F.explode(templates).alias("template")
    ).unionByName(singleton_templates)
    return materialize(
        all_templates.withColumn("template_digest", _hash_tokens("template")), "parsed"
    )


@frees_scratch
def find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeParams = TemplateTreeParams()
) -> DataFrame:
    """Return the lines to drop: ``doc_key``, zero-based ``line_no``, ``template`` and its ``documents`` count.

    A line that recurs only as part of a passage is its own template and takes the passage's count. The first text
    containing a passage keeps it, except for short lines whose template is in over twice as many texts as the passage.
    """
    candidates = _find_candidate_lines(docs, tree)
    templates = _extract_templates(candidates, tree)
    occurrences = skew_join(candidates, templates, ["digest"])
    recurring_templates = _compute_document_frequency(
        occurrences, "template_digest", "n_tokens"
    ).filter(F.col("documents") >= _recurrence_threshold(tree))
    most_frequent_template = F.max(F.struct("documents", "template")).alias("widest")
    common_first_hash = F.when(F.min("first") == F.max("first"), F.min("first")).alias(
        "first"
    )
    boilerplate = (
        skew_join(templates, recurring_templates, ["template_digest"])
        .groupBy("digest")
        .agg(most_frequent_template, common_first_hash)
    )

    literal_template = F.struct(
        F.col("passage_documents").alias("documents"), F.col("line").alias("template")
    )
    passage_match = F.when(F.isnotnull("passage_documents"), literal_template).alias(
        "in_passage"
    )
    annotated_lines = skew_join(
        candidates.select("*", passage_match), boilerplate, ["digest"], "left"
    )
    matched_lines = annotated_lines.withColumn(
        "match", F.coalesce("widest", "in_passage")
    ).filter(F.isnotnull("match"))
    keep_long_line = F.col("first") == F.col("doc_key.text_hash")
    keep_short_line = F.col("is_first") & (
        F.col("match.documents") <= 2 * F.col("passage_documents")
    )
    keep_line = F.when(
        F.col("n_tokens") > tree.passage_words, keep_long_line
    ).otherwise(keep_short_line)
    return matched_lines.filter(~keep_line.eqNullSafe(True)).select(
        "doc_key", "line_no", "match.template", "match.documents"
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTreeParams = TemplateTreeParams()
) -> DataFrame:
    """Remove every line with a recurring template or passage from ``text``, and add ``n_dropped_lines``.

    Lines are split on line feeds and compared after normalizing whitespace. Identical texts, including duplicate rows,
    count as one document, so they do not make each other's lines recur; nor does repetition within a text. Blank lines
    are kept, null text stays null, and a text containing only boilerplate becomes empty. All rows and other columns are
    preserved, except that an existing ``n_dropped_lines`` is overwritten. Empty input returns no rows.

    A passage is kept in the text with the smallest id (nulls last) and in its exact duplicates, so one of several
    near-duplicates retains the shared content. Texts and lines are never truncated.
    """
    dropped_lines = (
        find_recurring_lines(docs, tree)
        .groupBy("doc_key")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )
    annotated_docs = skew_join(
        docs.select(doc_key(), pack_row()), dropped_lines, ["doc_key"], "left"
    )

    def rebuild_text(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "line_nos"
        )
        return F.concat_ws(
            "\n", F.transform(remaining_line_nos, lambda line_no: lines[line_no])
        )

    cleaned_text = F.when(F.col("line_nos").isNull(), F.col("row.text")).otherwise(
        let(split_lines("row.text"), rebuild_text)
    )
    cleaned_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("n_dropped_lines", F.zeroifnull(F.array_size("line_nos")))
    )
    return annotated_docs.select(cleaned_row.alias("row")).select("row.*")
