"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. Identical windows have the same
fingerprint at the same offset, so joining documents to benchmark items on fingerprint finds every
shared window. Each fingerprint stores its surrounding words, which are used to expand a hash match
into full windows. These are compared word for word, so hash collisions cause no false positives.

Every join is against a lookup table with unique join keys. A phrase shared by many documents and
many items therefore produces one row per occurrence rather than one per document-item pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from staylift.llm.arrays import to_list_array, to_struct_array, run_starts
from staylift.llm.bloom_probe import build_bloom_probe
from staylift.llm.tables import document_key
from staylift.llm.words import (
    ALPHANUMERIC,
    Chunk,
    Words,
    hash_ngrams,
    apply_text_udf,
    slice_spans,
)
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer, scratch_tables, store

WORD_PATTERN = r"[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

FINGERPRINTS_SCHEMA = """STRUCT<n_words: BIGINT, prints: ARRAY<STRUCT<
    fingerprint: BIGINT, width: BIGINT, position: BIGINT, lead: BIGINT, context: BINARY>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return one row per row of ``docs``, describing the benchmark windows found in its ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item (``item_id``, ``text``), or all of a shorter item.
    The result has ``doc_id``, the document's ``key``, ``n_words``, ``n_hit`` (the number of words
    in matched windows), ``spans`` (matched word ranges, from ``start`` to ``stop`` exclusive),
    ``item_ids`` (as sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words, and long texts are never truncated. Rows
    with null or duplicate ids are each evaluated on their own text. Items that share an id count
    once, and an item with a null id matches words but is not listed. Other columns are ignored.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError(f"Need 1 <= gram <= window, got {ngram_size} and {window}")
    items = benchmark.select(col("item_id").cast("string"), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        item_fingerprints = materialize(
            items.select(
                "item_id",
                _compute_fingerprints(range(1, window + 1), ngram_size).alias("found"),
            ).selectExpr("item_id", "inline(found.prints)")
        )
        widths = [
            row.width for row in item_fingerprints.select("width").distinct().collect()
        ] or [window]
        fingerprints_col = _compute_fingerprints(
            widths, ngram_size, build_bloom_probe(item_fingerprints, "fingerprint")
        )
        scanned_docs = materialize(
            docs.select(document_key(), fingerprints_col.alias("found")).selectExpr(
                "monotonically_increasing_id() AS row", "key", "found.*"
            )
        )
        candidates = scanned_docs.selectExpr("row", "inline(prints)")
        distinct_fingerprints = item_fingerprints.select("fingerprint").distinct()
        hits = materialize(
            salted_join(candidates, distinct_fingerprints, "fingerprint", "left_semi")
        )
        matches = _match_windows(
            _expand_to_windows(hits), _expand_to_windows(item_fingerprints), materialize
        )
        return store(_aggregate_by_document(scanned_docs.drop("prints"), matches))


def winnow(words: Words, width: int, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the leftmost minimum k-gram hash per ``width``-word window."""
    hashes = hash_ngrams(words.hashes, ngram_size)
    n_windows = max(len(words.hashes) - width + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    offset = np.zeros(n_windows, np.int64)
    for step in range(1, width - ngram_size + 1):
        shifted_hashes = hashes[step : step + n_windows]
        np.putmask(offset, shifted_hashes < min_hashes, step)
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    valid_starts = np.flatnonzero(words.owners[:n_windows] == words.owners[width - 1 :])
    positions = valid_starts + offset[valid_starts]
    positions = positions[run_starts(positions)]
    return positions, hashes[positions]


def _compute_fingerprints(
    widths: Sequence[int],
    ngram_size: int,
    might_contain: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Column:
    """Build a column with the word count and winnowing fingerprints of each text.

    For documents, fingerprints are filtered by ``might_contain``. Without that filter, texts are
    treated as benchmark items and keep only the fingerprints for their own window width.

    A fingerprint's ``context`` covers every window that could contain it, and ``lead`` is the
    number of context words before the fingerprint.
    """

    def compute_for_width(
        words: Words, width: int
    ) -> tuple[np.ndarray, pa.StructArray]:
        size = min(ngram_size, width)
        positions, hashes = winnow(words, width, size)
        hashes += np.uint64(width)
        if might_contain:
            mask = might_contain(hashes)
        else:
            mask = (
                np.minimum(words.counts, max(widths))[words.owners[positions]] == width
            )
        positions = positions[mask]
        text_indices = words.owners[positions]
        start = np.maximum(positions + size - width, words.borders[text_indices])
        stop = np.minimum(positions + width, words.borders[text_indices + 1])
        contexts = slice_spans(words.data, words.starts[start], words.ends[stop - 1])
        return text_indices, to_struct_array(
            fingerprint=hashes[mask].view(np.int64),
            width=np.full(len(positions), width),
            position=positions - words.borders[text_indices],
            lead=positions - start,
            context=pa.array(contexts, pa.binary()),
        )

    def fingerprint_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        for chunk in chunks:
            words = Words(chunk, ALPHANUMERIC)
            text_indices, fingerprints = zip(
                *(compute_for_width(words, width) for width in widths)
            )
            text_indices = np.concatenate(text_indices)
            order = np.argsort(text_indices, kind="stable")
            fingerprints = to_list_array(
                pa.concat_arrays(fingerprints).take(order),
                text_indices[order],
                len(chunk),
            )
            yield to_struct_array(n_words=words.counts, prints=fingerprints)

    return apply_text_udf(fingerprint_chunks, FINGERPRINTS_SCHEMA)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into every full ``window`` containing it, with its ``start``."""
    return (
        fingerprints.selectExpr(
            "*", f"regexp_extract_all(string(context), '{WORD_PATTERN}', 0) AS words"
        )
        .selectExpr("*", "explode(sequence(0, int(size(words) - width))) AS shift")
        .selectExpr(
            "*",
            "position - lead + shift AS start",
            "array_join(slice(words, shift + 1, int(width)), ' ') AS window",
        )
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the matched word positions (``hit``) per document ``row`` and set of ``item_ids``.

    Item ids are collected once per window, and that list is no longer than the output list of any
    document containing the window. Matches carry only a digest of the list, and the full list is
    joined back after aggregation.
    """
    windows = aggregate(
        item_windows, ["window"], "sort_array(collect_set(item_id)) AS item_ids"
    )
    windows = materialize(
        windows.selectExpr("*", "sha2(to_json(item_ids), 256) AS owners")
    )
    matched = salted_join(
        doc_windows.select("row", "start", "width", "window"),
        windows.select("window", "owners"),
        "window",
        "inner",
    )
    spans = "collect_set(struct(start, width))"
    positions = f"flatten(transform({spans}, run -> sequence(run.start, run.start + run.width - 1)))"
    coverage = materialize(
        aggregate(matched, ["row", "owners"], f"array_distinct({positions}) AS hit")
    )
    return salted_join(
        coverage, windows.select("owners", "item_ids").distinct(), "owners", "inner"
    )


def _aggregate_by_document(scanned_docs: DataFrame, matches: DataFrame) -> DataFrame:
    def union_arrays(column: str) -> str:
        return (
            f"sort_array(array_distinct(flatten(collect_list({column})))) AS {column}"
        )

    coverage = aggregate(
        matches, ["row"], union_arrays("hit"), union_arrays("item_ids")
    )
    next_positions = "transform(hit, word -> word + 1)"
    spans = f"""zip_with(array_except(hit, {next_positions}), array_except({next_positions}, hit),
        (a, b) -> named_struct('start', a, 'stop', b))"""
    return scanned_docs.join(coverage, "row", "left").selectExpr(
        "key.doc_id",
        "key",
        "n_words",
        "bigint(coalesce(array_size(hit), 0)) AS n_hit",
        f"coalesce({spans}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "hit IS NOT NULL AS contaminated",
    )
