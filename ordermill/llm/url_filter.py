"""Allow or block pages by URL, using a Bloom filter cascade instead of a join.

Each rule or blocklist entry has a host and a path prefix. Every URL is truncated to each key shape (host label count,
path length) found in the entries, and the resulting lookup keys form the cascade's universe. Pages are never
shuffled, so a dominant host causes no skew. No Python runs on the executors.

A cascade is serialized with every task, so its size is capped. Larger lists are partitioned across several cascades,
which are applied to the pages in sequence.
"""

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    bit_get,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from ordermill.llm.bloom import MAX_BITS, BloomCascade, FilterTooLargeError
from ordermill.llm.frames import store
from ordermill.operators.materialize import release

ALLOW, BLOCK, LISTED = "allow", "block", "listed"
MAX_SHAPES = 4096
# Large enough for a single-entry cascade, which ensures that recursive partitioning terminates.
MIN_BITS = 1024

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if missing."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, max_bits: int = MAX_BITS
) -> DataFrame:
    """Classify each page by ``url``, adding or replacing the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns; ``blocklist`` has ``host`` and ``path``.
    An entry matches pages on its host or any subdomain if its path is a prefix of the page's path. Entry paths must be
    empty, null or start with a slash. The longest matching rule wins; ties go to the longer host, then to block. If no
    rule matches, ``rule`` is null and the page is blocked only if it matches the blocklist.

    Null or malformed URLs get an empty host and path and are allowed. Entries without a host and rules with any other
    verdict are ignored. ``max_bits`` limits the size of each cascade; it affects performance but not the result.
    """
    if max_bits < MIN_BITS:
        raise ValueError(f"A cascade needs at least {MIN_BITS} bits.")
    entries = (
        _normalize_entries(
            rules.filter(col("verdict").isin(ALLOW, BLOCK)), col("verdict")
        )
        .union(_normalize_entries(blocklist, lit(LISTED)))
        .filter("host <> ''")
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    partition_matches = _find_best_matches_by_partition(parsed, entries, max_bits)

    # Track the best match so far in the ``rule`` column, which is overwritten in the output anyway.
    best_match = col("rule")
    stored = parsed
    matched = parsed.withColumn("rule", next(partition_matches))
    for partition_match in partition_matches:
        previous, stored = stored, store(matched)
        release(previous)
        matched = stored.withColumn("rule", greatest(best_match, partition_match))
    return matched.withColumns(
        {
            "rule": when(best_match["is_rule"], best_match["name"]),
            "verdict": when(best_match["blocks"], BLOCK).otherwise(ALLOW),
        }
    )


def build_keyword_blocklist(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build a blocklist of the page hosts that contain any of the keywords, delimited by non-letters."""
    hosts = pages.select(extract_host("url").alias("host"), lit("").alias("path"))
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    ).distinct()


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_entries(entries: DataFrame, kind: Column) -> DataFrame:
    path = coalesce("path", lit(""))
    return entries.select(
        kind.alias("kind"), _ascii_lower(col("host")).alias("host"), path.alias("path")
    )


def _find_best_matches_by_partition(
    pages: DataFrame, entries: DataFrame, max_bits: int, depth: int = 0
) -> Iterator[Column]:
    """Bisect the entries by hash until every partition fits in one cascade; yield :func:`_find_best_match` for each."""
    try:
        best_match = _find_best_match(pages, entries, max_bits)
    except FilterTooLargeError:
        hash_bit = bit_get(xxhash64(*entries.columns), lit(depth))
        for bit_value in (0, 1):
            yield from _find_best_matches_by_partition(
                pages, entries.filter(hash_bit == bit_value), max_bits, depth + 1
            )
    else:
        yield best_match


def _find_best_match(pages: DataFrame, entries: DataFrame, max_bits: int) -> Column:
    """Return a column with each page's highest-priority matching entry, or null if none matches."""
    candidates = transform(_collect_key_shapes(entries), _build_lookup_key)
    cascade = BloomCascade.of(
        entries.select(_key(struct("*")).alias("key")),
        pages.select(explode(transform(candidates, _key)).alias("key")),
        max_bits,
    )
    matches = F.filter(candidates, lambda entry: cascade.contains(_key(entry)))
    return array_max(transform(matches, _build_priority_key))


def _collect_key_shapes(entries: DataFrame) -> Column:
    shape = struct(
        "kind",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("length"),
    )
    shapes = [
        text
        for (text,) in entries.select(to_json(shape))
        .distinct()
        .limit(MAX_SHAPES + 1)
        .collect()
    ]
    if len(shapes) > MAX_SHAPES:
        raise FilterTooLargeError(
            f"The lists have more than {MAX_SHAPES} combinations of host depth and path length."
        )
    return from_json(
        lit(f"[{','.join(sorted(shapes))}]"),
        "array<struct<kind: string, labels: int, length: int>>",
    )


def _build_lookup_key(shape: Column) -> Column:
    return struct(
        shape["kind"].alias("kind"),
        call_function("substring_index", col("host"), lit("."), -shape["labels"]).alias(
            "host"
        ),
        left("path", shape["length"]).alias("path"),
    )


def _key(entry: Column) -> Column:
    return concat(entry["kind"], lit(" "), entry["host"], entry["path"])


def _build_priority_key(entry: Column) -> Column:
    name = concat(entry["host"], entry["path"])
    return struct(
        (entry["kind"] != LISTED).alias("is_rule"),
        length(name).alias("length"),
        length(entry["host"]).alias("host_length"),
        (entry["kind"] != ALLOW).alias("blocks"),
        name.alias("name"),
    )
