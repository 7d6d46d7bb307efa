"""URL classification by blocklist and by host and path rules, using only SQL functions.

Blocklisted URLs and rules are combined into one lookup table of any size. Each URL is exploded into
the few lookup keys that could match it. A blocked Bloom filter on the table discards most keys
before the shuffle, and an exact hash join on the rest removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylift.llm.tables import join_by_key
from staylift.operators.bloom import BLOCKS, bloom_filter, possible_hits
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import scratch_tables, store

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)[?]?([^#]*)"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


def extract_host(url: str) -> str:
    """Return SQL for the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_part(url, 1))


def path_of(url: str) -> str:
    """Return SQL for the path, from the end of the host to ``?`` or ``#``."""
    return _part(url, 2)


def canonicalize_url(url: str) -> str:
    """Return SQL that normalizes a URL to its canonical form.

    It strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = (
        f"regexp_replace({extract_host(url)}, '^(.*@)?(www[.])?|[.]?(:80|:443)?$', '')"
    )
    path = f"trim(TRAILING '/' FROM {path_of(url)})"
    params = f"filter(split({_part(url, 3)}, '&'), p -> p != '' AND NOT p RLIKE '{TRACKING_PARAM_PATTERN}')"
    return f"concat_ws('?', {host} || {path}, nullif(array_join(sort_array({params}), '&'), ''))"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` based on each row's ``url``.

    ``rules`` has a ``rule`` such as ``example.org/news/`` and its ``verdict``, allow or block. A
    rule matches that host and its subdomains by path prefix. The longest match wins; ties go to
    block, then to the rule that sorts last. If no rule matches, a URL is blocked when it is
    ``listed``, meaning its canonical form equals that of a ``url`` in ``blocklist``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rule and
    blocklist entries are deduplicated, and those with a null or no host are ignored. Every row of
    ``pages`` is returned, including duplicates. Existing columns pass through unless replaced by a
    new column of the same name.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        lookup = materialize(_build_rule_lookup(rules, blocklist))
        probes = (
            pages.selectExpr(
                "url", f"{extract_host('url')} AS host", f"{path_of('url')} AS path"
            )
            .filter("host != ''")
            .selectExpr("url AS key", f"explode({_lookup_keys_expr(lookup)}) AS entry")
        )
        bloom = bloom_filter(lookup, "xxhash64(entry)", blocks)
        candidates = materialize(
            possible_hits(probes, "xxhash64(entry)", bloom, blocks)
        )
        best_match = "max(struct(length(rule), verdict, rule))"
        verdicts = store(
            aggregate(
                salted_join(candidates, lookup.hint("shuffle_hash"), "entry", "inner"),
                ["key"],
                f"{best_match}.rule AS rule",
                f"{best_match}.verdict AS verdict",
                "bool_or(rule IS NULL) AS listed",
            )
        )
    parsed = pages.withColumns(
        {"host": expr(extract_host("url")), "path": expr(path_of("url"))}
    )
    return join_by_key(
        parsed, expr("coalesce(url, '')"), verdicts, salted=True
    ).withColumns(
        {
            "verdict": expr("coalesce(verdict, 'allow')"),
            "listed": expr("listed IS TRUE"),
        }
    )


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build a lookup table with one row per ``entry``: ``*<rule>`` or ``=<canonical URL>``."""
    host = "substring_index(rule, '/', 1)"
    is_valid = "verdict IN ('allow', 'block')"
    entries = (
        rules.filter(f"{host} != '' AND verdict IS NOT NULL")
        .selectExpr(
            f"{_ascii_lower(host)} || substring(rule, length({host}) + 1) AS rule",
            f"if({is_valid}, verdict, raise_error('Unknown verdict: ' || verdict)) AS verdict",
        )
        .selectExpr("'*' || rule AS entry", "rule", "verdict")
    )
    if blocklist is not None:
        blocked = blocklist.select("url").filter(f"{extract_host('url')} != ''")
        entries = entries.union(
            blocked.selectExpr(f"'=' || {canonicalize_url('url')}", "NULL", "'block'")
        )
    return aggregate(entries, ["entry", "rule"], "max(verdict) AS verdict")


def _lookup_keys_expr(lookup: DataFrame) -> str:
    """Return SQL for a URL's lookup keys: its canonical form, plus one key per distinct rule size.

    Each rule key is a host suffix followed by a path prefix. The sizes are collected to the driver;
    their number is bounded by the longest rule, not by the rule count. Sizes that exceed the URL
    are skipped, so its own length bounds its number of keys.
    """
    host = "substring_index(rule, '/', 1)"
    sizes = lookup.filter("rule IS NOT NULL").selectExpr(
        f"size(split({host}, '[.]')) AS n_labels",
        f"length(rule) - length({host}) AS n_chars",
    )
    lengths = aggregate(
        sizes, ["n_labels"], "array_join(sort_array(collect_set(n_chars)), ', ')"
    )

    def build_rule_keys(n_labels: int, path_lengths: str) -> str:
        host_key = f"'*' || substring_index(host, '.', -{n_labels})"
        valid_lengths = f"filter(array({path_lengths}), n -> n <= length(path))"
        prefixes = f"transform({valid_lengths}, n -> {host_key} || left(path, n))"
        return f"if(size(split(host, '[.]')) >= {n_labels}, {prefixes}, array())"

    key_arrays = [
        f"array('=' || {canonicalize_url('url')})",
        *(build_rule_keys(*row) for row in lengths.collect()),
    ]
    return f"concat({', '.join(key_arrays)})"


def _part(url: str, group: int) -> str:
    return f"coalesce(regexp_extract({url}, '{URL_PARTS_PATTERN}', {group}), '')"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
