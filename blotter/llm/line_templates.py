"""Remove boilerplate lines by log template mining, using only built-in Spark functions.

Lines are parsed with a fixed-depth tree based on He et al., "Drain" (2017), adapted to be
independent of line order:

1. Tokens containing a digit, ``@`` or ``://`` are masked as ``<*>``. Masked tokens are variables and
   are excluded when counting constants.
2. Each line is assigned to a leaf by its token count and leading tokens. If the apparent variables are the
   actual content, the line stays unmasked and shares a leaf only with exact duplicates. This applies if under
   a third of its tokens are words (e.g. a row of numbers) or if a token is very long (e.g. Chinese text).
3. Within a leaf, a token is frequent if enough lines have it at that position. Other tokens become ``<*>``.
4. In a large corpus, variable values are frequent too. A line made up mostly of frequent tokens
   therefore keeps only the minimum number of constants a template needs, plus ties. Two rankings
   are used: highest line count, which finds a template among unrelated lines, and fewest distinct
   frequent tokens at the position, which finds a rare template alongside a common one with the
   same variables.
5. A line is dropped if either of its templates recurs across documents. Exact and near-duplicates count
   as one document, so the lines of a widely duplicated article are not treated as boilerplate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    first,
    inline,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from blotter.llm.copy_groups import group_near_duplicates
from blotter.llm.corpus import Corpus, let, collapse_whitespace, words
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace, materialize

WILDCARD = "<*>"

_URL_MARKER = "://"
_VARIABLE_PATTERN = f"[0-9@]|{_URL_MARKER}"
_MAX_FIELD_BYTES = 64
# Identical texts are deduplicated, so only the one with the lowest id is parsed.
_LINE_KEYS = ["doc_id", "line_no"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the frequency threshold for recurring templates.

    ``depth`` is the number of leading tokens in the leaf key, and ``min_documents`` is the minimum number of
    non-duplicate texts that must contain a template. ``similarity`` is the minimum fraction of constants among
    a template's unmasked tokens; a template with at least two constants is always allowed one variable.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 10

    def is_template(self, n_constants: Column, n_unmasked: Column) -> Column:
        return (n_constants / n_unmasked >= self.similarity) | (
            (n_constants >= 2) & (n_unmasked - n_constants <= 1)
        )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Drop lines that match a recurring template and list their zero-based line numbers in ``removed_lines``.

    Lines are split on ``\\n``. Matching lines are removed from every document, and a document that loses all
    its lines is kept with empty text. Blank lines are always kept, so null or empty text yields empty text.
    Duplication alone never causes removal, regardless of the number of exact or near-duplicates. See
    ``Corpus`` for how null ids, duplicate rows and other columns are handled.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark, "line-tree") as workspace:
        parsed = workspace.store(_assign_leaves(corpus, tree))
        lines = _find_recurring_lines(
            corpus,
            workspace.store(_select_candidate_lines(corpus, parsed, tree)),
            tree,
            workspace,
        )
        removed_per_text = lines.groupBy("doc_id").agg(
            sort_array(collect_set("line_no")).alias("removed")
        )
        text_keys = parsed.select("doc_id", "text_key")
        removed_per_doc = text_keys.join(
            removed_per_text.join(text_keys, "doc_id").drop("doc_id"), "text_key"
        ).drop("text_key")
        removed_per_doc = materialize(removed_per_doc, "template-lines")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    rows = corpus.rows.join(_with_join_hint(removed_per_doc), "doc_id", "left")
    text = when(col("removed").isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return corpus.output(
        rows, text=text, removed_lines=coalesce("removed", array().cast("array<int>"))
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``(template, n_documents)`` for the templates ``drop_template_lines`` removes, with space-joined tokens.

    A line with two recurring templates counts toward both, and each group of duplicates counts as one document.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark, "line-tree") as workspace:
        candidates = workspace.store(
            _select_candidate_lines(
                corpus, workspace.store(_assign_leaves(corpus, tree)), tree
            )
        )
        example = F.min(struct(*_LINE_KEYS, "constants")).alias("example")
        recurring = (
            _find_recurring_lines(corpus, candidates, tree, workspace)
            .groupBy("template", "n_documents")
            .agg(example)
        )

        def render_token(token: Column, position: Column) -> Column:
            return when(array_contains("constants", position), token).otherwise(
                WILDCARD
            )

        examples = recurring.select("example.*", "n_documents").join(
            candidates, _LINE_KEYS
        )
        template = array_join(transform(split("masked", " "), render_token), " ")
        return materialize(
            examples.select(template.alias("template"), "n_documents"), "templates"
        )


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus, to avoid sorting the texts."""
    return df.hint("shuffle_hash")


def _mask_variables(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token),
    )


def _assign_leaves(corpus: Corpus, tree: TemplateTree) -> DataFrame:
    """Return ``(doc_id, text_key, leaves)``: the MD5 digest of each text and the leaf key of each of its lines."""

    def compute_leaf_key(line: Column) -> Column:
        # Counting spaces is twice as fast as tokenizing every line.
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return when(
            line != "",
            xxhash64(
                n_spaces,
                _mask_variables(split(substring_index(line, " ", tree.depth), " ")),
            ),
        )

    lines = split(collapse_whitespace(col("text"), "\t\v\f\r"), "\n")
    leaves = transform(lines, lambda line: let(trim(line), compute_leaf_key))
    return corpus.texts.select(
        "doc_id", unhex(md5("text")).alias("text_key"), leaves.alias("leaves")
    )


def _select_candidate_lines(
    corpus: Corpus, parsed: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return ``(doc_id, line_no, leaf, masked)`` for lines in frequent leaves, after deduplicating identical texts."""
    distinct_texts = parsed.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), first("leaves").alias("leaves")
    )
    lines = distinct_texts.select(
        "doc_id", posexplode("leaves").alias("line_no", "leaf")
    ).dropna()
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= tree.min_documents)
        .select("leaf")
    )
    candidates_per_doc = join_skewed_aggregate(
        lines, frequent_leaves, ["leaf"]
    ).groupBy("doc_id")
    candidates_per_doc = candidates_per_doc.agg(
        collect_list(struct("line_no", "leaf")).alias("own")
    )

    def parse_candidates(all_lines: Column) -> Column:
        return transform(
            "own",
            lambda line: let(
                words(all_lines[line.line_no]),
                lambda tokens: _parse_candidate_line(line, tokens),
            ),
        )

    candidate_docs = corpus.texts.join(_with_join_hint(candidates_per_doc), "doc_id")
    return candidate_docs.select(
        "doc_id", inline(let(split("text", "\n"), parse_candidates))
    )


def _parse_candidate_line(line: Column, tokens: Column) -> Column:
    """Add ``masked`` text to a ``(line_no, leaf)`` struct. Verbatim lines stay unmasked and get an exact-match leaf."""

    def choose_representation(unmasked: Column, masked: Column) -> Column:
        has_few_words = 3 * regexp_count(masked, lit(r"\p{L}[^ ]*+")) < size(tokens)
        has_long_token = exists(
            tokens,
            lambda token: (octet_length(token) > _MAX_FIELD_BYTES)
            & ~token.contains(_URL_MARKER),
        )
        verbatim = line.withField("leaf", xxhash64(line.leaf, unmasked)).withField(
            "masked", unmasked
        )
        return when(has_few_words | has_long_token, verbatim).otherwise(
            line.withField("masked", masked)
        )

    def apply_masking(unmasked: Column) -> Column:
        masked = when(
            unmasked.rlike(_VARIABLE_PATTERN), array_join(_mask_variables(tokens), " ")
        ).otherwise(unmasked)
        return let(
            masked, lambda masked_text: choose_representation(unmasked, masked_text)
        )

    return let(array_join(tokens, " "), apply_masking)


def _find_frequent_slots(
    slots: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Return each frequent ``slot`` with its line count (``n_lines``) and the frequent-token count at its position (``n_values``)."""
    slot_counts = slots.groupBy("place", "slot").agg(count("*").alias("n_lines"))
    frequent_slots = workspace.store(
        slot_counts.filter(col("n_lines") >= tree.min_documents)
    )
    position_cardinality = frequent_slots.groupBy("place").agg(
        count("*").alias("n_values")
    )
    return workspace.store(
        join_skewed_aggregate(frequent_slots, position_cardinality, ["place"]).drop(
            "place"
        )
    )


def _select_constant_tokens(
    rank_fn: Callable[[Column], Column], tree: TemplateTree
) -> Column:
    """Select the fewest ``frequent`` tokens needed to form a template, lowest ``rank_fn`` first and including ties."""
    ranks = sort_array(transform("frequent", rank_fn))
    valid_cutoffs = F.filter(
        ranks, lambda _, index: tree.is_template(index + 1, col("n_unmasked"))
    )
    return let(
        valid_cutoffs[0],
        lambda cutoff: F.filter("frequent", lambda token: rank_fn(token) <= cutoff),
    )


def _extract_templates(
    candidates: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Return one row per line and ``template``, with the positions of its constant tokens in ``constants``."""
    tokenized = candidates.select(
        *_LINE_KEYS, "leaf", split("masked", " ").alias("tokens")
    )
    with_counts = tokenized.withColumn(
        "n_unmasked", size(array_remove("tokens", WILDCARD))
    )
    tokens = with_counts.select(
        *_LINE_KEYS,
        "leaf",
        "n_unmasked",
        posexplode("tokens").alias("position", "token"),
    )
    hash_cols = {
        "place": xxhash64("leaf", "position"),
        "slot": xxhash64("leaf", "position", "token"),
    }
    slots = (
        tokens.filter(col("token") != WILDCARD)
        .withColumns(hash_cols)
        .drop("leaf", "token")
    )

    slots_by_line = slots.join(
        _find_frequent_slots(slots, tree, workspace), "slot"
    ).groupBy(*_LINE_KEYS, "n_unmasked")
    lines = slots_by_line.agg(
        collect_list(struct("position", "slot", "n_lines", "n_values")).alias(
            "frequent"
        )
    )
    lines = lines.filter(tree.is_template(size("frequent"), col("n_unmasked")))

    def build_template(constants: Column) -> Column:
        template_key = aggregate(
            constants,
            lit(0).cast("long"),
            lambda acc, token: acc.bitwiseXOR(token.slot),
        )
        return struct(
            template_key.alias("template"), constants.position.alias("constants")
        )

    constant_sets = array(
        _select_constant_tokens(lambda token: -token.n_lines, tree),
        _select_constant_tokens(lambda token: token.n_values, tree),
    )
    return lines.select(
        *_LINE_KEYS, inline(array_distinct(transform(constant_sets, build_template)))
    )


def _find_recurring_lines(
    corpus: Corpus, candidates: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Return the ``_extract_templates`` rows whose template recurs, with its ``n_documents``."""

    def filter_recurring(lines: DataFrame, doc_col: str) -> DataFrame:
        doc_counts = lines.groupBy("template").agg(
            count_distinct(doc_col).alias("n_documents")
        )
        return join_skewed_aggregate(
            lines,
            doc_counts.filter(col("n_documents") >= tree.min_documents),
            ["template"],
        )

    # Run near-duplicate detection only on the texts that would lose a line.
    frequent_lines = filter_recurring(
        workspace.store(_extract_templates(candidates, tree, workspace)), "doc_id"
    )
    frequent_lines = workspace.store(frequent_lines.drop("n_documents"))
    affected_docs = corpus.texts.join(
        _with_join_hint(frequent_lines.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    return filter_recurring(
        frequent_lines.join(
            workspace.store(group_near_duplicates(affected_docs, workspace)), "doc_id"
        ),
        "group",
    )
