"""Removing boilerplate lines by their templates, with SQL functions alone.

Lines are parsed as log messages are by Drain (He et al., 2017): a tree of fixed depth sends each to
a leaf by its token count and leading tokens, and inside the leaf the fields that vary become
wildcards. Drain reads lines one after another. Here a field's fate follows from counts in its leaf,
so the result depends on neither order nor partitioning, and no leaf is gathered in a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylift.llm.tables import join_by_key, document_key
from staylift.operators.bloom import bloom_filter, possible_hits
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer, scratch_tables, store

WILDCARD = "<*>"

# A token with a digit or an at sign is a variable wherever it stands: a number, id or address.
VARIABLE_PATTERN = "(?<![^ ])[^ 0-9@]*+[0-9@][^ ]*+"


@dataclass(frozen=True)
class TemplateTree:
    """How lines are parsed, and when a template counts as recurring.

    ``depth`` leading tokens choose the leaf. At least the share ``similarity`` of the other tokens
    stays literal in a template. It recurs if ``min_texts`` different texts hold it; copies of one
    text count once, since removing those is a matter for whole documents.
    """

    depth: int = 3
    similarity: float = 0.5
    min_texts: int = 3

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_texts < 2:
            raise ValueError(
                f"Need depth >= 1, 0 < similarity <= 1 and min_texts >= 2: {self}"
            )


@dataclass(frozen=True)
class Boilerplate:
    """``templates`` (``template``, ``n_texts``, ``n_lines``), and the ``lines`` that fit one."""

    templates: DataFrame
    lines: DataFrame


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """``docs`` without the lines of recurring templates, whose numbers are in ``dropped_lines``.

    With ``keep_first`` a template stays in one text, that with the smallest ``doc_id`` (null first,
    ties by hash), so a much copied article is not lost altogether. Lines end at line feeds and are
    numbered from 0. Blank lines stay, as do null and empty texts; a text that loses every line
    becomes empty. Every row is returned, and equal texts are cleaned alike whatever their ids.
    Texts of any length are read whole. Other columns pass through; ``dropped_lines`` is replaced.
    """
    lines = find_boilerplate(docs, tree).lines
    dropped = aggregate(
        lines.filter("NOT is_first") if keep_first else lines,
        ["key"],
        "array_sort(collect_set(line_no)) AS dropped_lines",
    )
    marked = join_by_key(docs, document_key(), store(dropped), salted=True)
    # The split is bound to a lambda's argument so that it runs once, and not once for each line.
    rest = """transform(array(split(text, '\\n')), parts -> array_join(transform(
        array_except(sequence(0, size(parts) - 1), dropped_lines), n -> parts[n]), '\\n'))[0]"""
    return marked.withColumns(
        {
            "text": expr(f"if(dropped_lines IS NULL, text, {rest})"),
            "dropped_lines": expr("coalesce(dropped_lines, array())"),
        }
    )


def find_boilerplate(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> Boilerplate:
    """The templates that recur in ``docs`` (``doc_id``, ``text``), and where they occur."""
    with scratch_tables(docs.sparkSession) as keep:
        lines = keep(_find_candidate_lines(docs, tree))
        shapes = keep(
            aggregate(lines, ["leaf", "shape"], "count(DISTINCT key.text_hash) AS n")
        )
        parsed = keep(
            salted_join(
                lines.selectExpr("key", "line_no", "xxhash64(shape) AS shape_id"),
                keep(_extract_templates(shapes, tree, keep)),
                "shape_id",
                "inner",
            )
        )
        templates = store(
            aggregate(
                parsed,
                ["template"],
                "count(DISTINCT key.text_hash) AS n_texts",
                "count(*) AS n_lines",
                "min(key).text_hash AS first_text",
            ).filter(f"n_texts >= {tree.min_texts}")
        )
        found = salted_join(
            parsed.selectExpr("key", "line_no", "xxhash64(template) AS template_id"),
            templates.selectExpr("xxhash64(template) AS template_id", "first_text"),
            "template_id",
            "inner",
        ).selectExpr("key", "line_no", "key.text_hash = first_text AS is_first")
        return Boilerplate(templates.drop("first_text"), store(found))


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """The lines of leaves that are full enough for a recurring template, with their ``shape``.

    A shape is a line with its variables masked. A line of mostly variables, such as a row of
    figures, is content and stays as it is. Lines of other leaves are never shuffled or stored.
    """
    spaced = "replace(replace(text, '\\t', ' '), '\\r', ' ')"
    leading = _mask_variables(f"array_join(slice(tokens, 1, {tree.depth}), ' ')")
    lines = (
        docs.select(document_key(), "text")
        .selectExpr("key", f"posexplode(split({spaced}, '\\n')) AS (line_no, line)")
        .filter("trim(line) != ''")
        .selectExpr("key", "line_no", "array_remove(split(line, ' '), '') AS tokens")
        .selectExpr("*", f"xxhash64(size(tokens), {leading}) AS leaf")
    )
    full = f"count(*) >= {tree.min_texts} AND min(key.text_hash) < max(key.text_hash) AS is_full"
    leaves = aggregate(lines, ["leaf"], full).filter("is_full")
    n_literal = f"n_tokens - regexp_count(line, '{VARIABLE_PATTERN}')"
    shape = f"if({n_literal} >= {tree.similarity} * n_tokens, {_mask_variables('line')}, line)"
    return (
        possible_hits(lines, "leaf", bloom_filter(leaves, "leaf"))
        .selectExpr("*", "array_join(tokens, ' ') AS line", "size(tokens) AS n_tokens")
        .selectExpr("key", "line_no", "leaf", f"{shape} AS shape")
    )


def _extract_templates(
    shapes: DataFrame, tree: TemplateTree, keep: Materializer
) -> DataFrame:
    """The template of each shape that has enough in common with others in its leaf.

    A token's support is how often the leaf has it at that position. The best supported tokens, as
    many as ``similarity`` asks for, set a bar; a token with under half of that support varies.
    """
    tokens = shapes.selectExpr(
        "leaf", "n", "xxhash64(shape) AS shape_id", "split(shape, ' ') AS tokens"
    ).selectExpr("* EXCEPT (tokens)", "posexplode(tokens) AS (position, token)")
    tokens = tokens.selectExpr(
        "* EXCEPT (leaf)", "xxhash64(leaf, position, token) AS field"
    )
    common = aggregate(tokens, ["field"], "sum(n) AS support").filter(
        f"support >= {tree.min_texts}"
    )
    supported = aggregate(
        salted_join(tokens, keep(common), "field"),
        ["shape_id"],
        "sort_array(collect_list(struct(position, token, support))) AS fields",
    )
    n_path = f"least(size(fields), {tree.depth})"
    n_literal = f"int({n_path} + ceil({tree.similarity} * (size(fields) - {n_path})))"
    generalized = (
        f"transform(fields, f -> if(2 * f.support >= bar, f.token, '{WILDCARD}'))"
    )
    return (
        supported.selectExpr(
            "*", f"sort_array(fields.support, false)[{n_literal} - 1] AS bar"
        )
        .filter("bar IS NOT NULL")
        .selectExpr("shape_id", f"array_join({generalized}, ' ') AS template")
    )


def _mask_variables(line: str) -> str:
    return f"regexp_replace({line}, '{VARIABLE_PATTERN}', '{WILDCARD}')"
