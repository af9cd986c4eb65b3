"""Allow or block pages using host and path rules, without shuffling the pages.

Rules are indexed in a sorted digest array. Each URL needs one lookup per parent domain, plus one per
distinct rule path length for domains that have rules. Rule sets that are too large to copy
to every machine fall back to a join, which produces the same verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    left,
    lit,
    raise_error,
    regexp_extract,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from cellarmart.llm.digest_array import MISSING, DigestArray, TooManyKeys
from cellarmart.llm.runtime import to_valid_utf8, with_computed_columns
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import first_per_group
from cellarmart.workspace import materialize, materialize_with_metrics, unique_name

ALLOW, BLOCK = "allow", "block"

# Maps digest array values to verdicts. A host is stored without a verdict to mark that it has rules.
_VERDICTS = (None, ALLOW, BLOCK)
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples. Prefer reading large rule sets from files."""
    column_names = ("host", "path", "verdict")
    schema = pa.schema({name: pa.string() for name in column_names})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, rule)) for rule in rules], schema)
    )


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the deciding ``rule`` such as ``example.net/en/``, and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` that is null, empty or begins with a slash, and a ``verdict``. A rule fits its
    host and all subdomains if the URL's path begins with its own. The longest rule wins, among equally long ones
    that with the longer host, and a rule given with both verdicts blocks. One without host or verdict is ignored.

    Without a fitting rule, ``rule`` is null and the verdict is ``default``. A URL that is null, empty or lacks
    ``://`` has an empty host and path. URLs may be of any length. Each row is answered on its own, repeated or
    not, and no rows give no rows. Columns with the four names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    rules, metrics = materialize_with_metrics(
        _validate_rules(rules),
        path_lengths=collect_set(F.length("path")),
        longest_host=F.max(F.length("host")),
    )
    path_lengths = sorted(metrics["path_lengths"])
    max_host_length = metrics["longest_host"] or 0
    host, path = (
        regexp_extract(coalesce(to_valid_utf8(url_col), lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = df.withColumns({"host": _lower_ascii(host), "path": path})
    try:
        result = _match_rules_by_index(parsed, rules, path_lengths, max_host_length)
    except TooManyKeys:
        result = _match_rules_by_join(parsed, rules, path_lengths, max_host_length)
    return result.withColumn("verdict", coalesce("verdict", lit(default)))


def _match_rules_by_index(
    parsed: DataFrame,
    rules: DataFrame,
    path_lengths: Sequence[int],
    max_host_length: int,
) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` using a digest array. Both are null if no rule matches."""
    hosts = rules.select(col("host").alias("key"), lit(0).alias("value"))
    entries = hosts.union(rules.select(concat("host", "path"), "value"))
    index = DigestArray.build(entries.groupBy("key").agg(F.max("value").alias("value")))

    def match_batch(url_hosts: pa.Array, url_paths: pa.Array) -> list[pa.Array]:
        matched_rules, verdict_codes = _match_longest_rules(
            index, url_hosts, url_paths, path_lengths, max_host_length
        )
        return [matched_rules, pa.array(_VERDICTS).take(verdict_codes)]

    return with_computed_columns(
        parsed, match_batch, "rule string, verdict string", "host", "path"
    )


def _match_rules_by_join(
    parsed: DataFrame,
    rules: DataFrame,
    path_lengths: Sequence[int],
    max_host_length: int,
) -> DataFrame:
    """Join-based ``_match_rules_by_index``. URLs are first truncated to the parts a rule can match and deduplicated."""
    host_key, path_key, match_col = map(unique_name, ("host", "path", "outcome"))
    parsed = parsed.withColumns(
        {
            host_key: right("host", lit(max_host_length + 1)),
            path_key: left("path", lit(max(path_lengths))),
        }
    )
    labels = split(host_key, r"\.")
    domains = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
    )
    prefixes = array_distinct(
        transform(lit(list(path_lengths)), lambda length: left(path_key, length))
    )
    candidates = materialize(parsed.select(host_key, path_key).distinct())
    candidates = candidates.withColumn("host", explode(domains)).withColumn(
        "path", explode(prefixes)
    )
    matches = skew_join(
        candidates,
        rules.groupBy("host", "path").agg(F.max("value").alias("value")),
        ["host", "path"],
    )
    rule = concat("host", "path")
    verdict = get(lit(list(_VERDICTS)), col("value").cast("int"))
    best_matches = first_per_group(
        matches, [host_key, path_key], [F.length(rule).desc(), F.length("host").desc()]
    )
    lookup = best_matches.select(
        host_key,
        path_key,
        struct(rule.alias("rule"), verdict.alias("verdict")).alias(match_col),
    )
    result = skew_join(parsed, materialize(lookup), [host_key, path_key], "left")
    return result.withColumns(
        {name: col(match_col)[name] for name in ("rule", "verdict")}
    ).drop(host_key, path_key, match_col)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules and encode their verdicts as integers. A malformed rule fails the job."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    error = raise_error(concat_ws(" ", lit("malformed URL rule:"), verdict, host, path))
    verdict_code = when(
        is_valid, array_position(lit([ALLOW, BLOCK]), verdict)
    ).otherwise(error)
    complete_rules = rules.filter((col("host") != "") & verdict.isNotNull())
    return complete_rules.select(
        host.alias("host"), path.alias("path"), verdict_code.alias("value")
    )


def _find_domains_with_rules(
    index: DigestArray, hosts: pa.Array, max_host_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and name of each host or parent domain that has rules, most specific first."""
    # Keep one character more than the longest rule host, so a truncated host cannot match but its parent domains can.
    rows = np.arange(len(hosts))
    domains = pc.utf8_slice_codeunits(hosts, -max_host_length - 1)
    matched_rows = [rows[:0]]
    matched_domains = [domains[:0]]
    while len(rows):
        has_rules = index.get(domains) != MISSING
        matched_rows.append(rows[has_rules])
        matched_domains.append(domains.filter(has_rules))
        parts = pc.split_pattern(domains, ".", max_splits=1)
        has_parent = pc.list_value_length(parts).to_numpy() > 1
        rows = rows[has_parent]
        domains = parts.filter(has_parent).flatten()[1::2]
    return np.concatenate(matched_rows), pa.concat_arrays(matched_domains)


def _match_longest_rules(
    index: DigestArray,
    hosts: pa.Array,
    paths: pa.Array,
    path_lengths: Sequence[int],
    max_host_length: int,
) -> tuple[pa.Array, pa.Array]:
    """Return each URL's longest matching rule and its verdict code, or nulls if no rule matches."""
    rows, domains = _find_domains_with_rules(index, hosts, max_host_length)
    paths = pc.utf8_slice_codeunits(paths, 0, max(path_lengths, default=0)).take(rows)
    positions = [rows[:0]]
    rules = [domains[:0]]
    verdict_codes = [np.zeros(0, np.int8)]
    for length in path_lengths:
        prefixes = pc.utf8_slice_codeunits(paths, 0, length)
        lookup_keys = pc.binary_join_element_wise(
            domains, prefixes, pa.scalar("", paths.type)
        )
        lookup_values = index.get(lookup_keys)
        positions.append(np.flatnonzero(lookup_values > 0))
        rules.append(lookup_keys.take(positions[-1]))
        verdict_codes.append(lookup_values[positions[-1]])
    positions = np.concatenate(positions)
    rules = pa.concat_arrays(rules)
    verdict_codes = pa.array(np.concatenate(verdict_codes))
    priority_order = np.lexsort((positions, -pc.utf8_length(rules).to_numpy()))
    matched_rows, first_indices = np.unique(
        rows[positions[priority_order]], return_index=True
    )
    best_indices = np.full(len(hosts), -1)
    best_indices[matched_rows] = priority_order[first_indices]
    best_indices = pa.array(best_indices, mask=best_indices < 0)
    return rules.take(best_indices), verdict_codes.take(best_indices)
