"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Each document is reduced to its distinct mid-frequency terms, which are sorted and hashed. The signature is therefore
insensitive to word order, repetition, stop words and typos, but any other edit changes it. To tolerate such edits,
random subsets of the lexicon also get a signature each, so an edit affects only the subsets containing the term.
Subsets decrease in size: large ones distinguish near-duplicates, and small ones still match after heavy edits.

A large cluster of duplicates makes all of its terms frequent. They still stay in the lexicon, because a term is a stop
word only if it is also frequent among documents that have enough non-frequent terms.

This module uses only the DataFrame API; no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    lower,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermill.llm.frames import store_with_metrics, select_texts
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import release

# IDF range for terms with a document frequency between 1 in 20 and 1 in 10,000.
IDF_BAND = (math.log(20), math.log(10_000))
SUBSET_SHARES = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024)
MAX_BROADCAST_TERMS = 2_000_000
# Documents with a higher fraction of frequent terms may be heavily duplicated, so stop word detection excludes them.
MAX_FREQUENT_SHARE = 3 / 4


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of ``size`` term hashes. Always includes the blank term."""

    terms: DataFrame
    size: int

    @classmethod
    def of(cls, documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Self:
        """Build a lexicon of terms that occur in multiple rows and whose IDF is within ``idf_band``.

        IDF is ln(rows / rows with the term). Terms below the band only because of heavily duplicated texts are kept.
        """
        frequencies = _extract_terms(documents).groupBy("term").count()
        idf = log(lit(documents.count()) / col("count"))
        is_frequent = idf < idf_band[0]
        shared_terms = frequencies.filter(
            (idf <= idf_band[1])
            & (col("count") > 1)
            & (col("term") != _blank_term_hash())
        )
        candidates, metrics = store_with_metrics(
            shared_terms, frequent=count_if(is_frequent)
        )

        frequent_terms = candidates.filter(is_frequent).select("term")
        adjusted_counts = _count_in_varied_texts(
            _flag_listed_terms(
                _extract_terms(documents), frequent_terms, metrics["frequent"]
            )
        )
        adjusted_counts, metrics = store_with_metrics(
            adjusted_counts,
            texts=F.sum(when(col("term") == _blank_term_hash(), col("count"))),
        )
        stop_words = adjusted_counts.filter(
            log(lit(metrics["texts"]) / col("count")) < idf_band[0]
        )

        blank_term = documents.sparkSession.range(1, numPartitions=1).select(
            _blank_term_hash()
        )
        filtered_terms = candidates.join(stop_words, "term", "left_anti").select("term")
        terms, metrics = store_with_metrics(
            filtered_terms.union(blank_term), size=count("*")
        )
        release(candidates, adjusted_counts)
        return cls(terms, metrics["size"])


def compute_fingerprints(
    documents: DataFrame,
    lexicon: Lexicon,
    draws: int = 8,
    shares: Sequence[float] = SUBSET_SHARES,
    min_terms: int = 3,
) -> DataFrame:
    """Return ``doc_id`` and ``signatures``: one for the full lexicon, then one per draw for each of ``shares``.

    Terms are lowercased runs of letters and digits. A signature is null if the text has no terms in that subset.
    A text with fewer than ``min_terms`` lexicon terms cannot be compared reliably on those alone, so the same subsets
    are sampled from all of its terms. If there are still too few, its only signature is a hash of the text itself;
    this includes empty texts, and null is treated as empty. Rows are deduplicated by id and text, and a null id is
    treated like any other id.
    """
    term_hash = when(col("term") != _blank_term_hash(), F.hash("term"))
    doc_terms = _flag_listed_terms(
        _extract_terms(documents), lexicon.terms, lexicon.size
    ).groupBy("doc_id", "text_hash")
    doc_terms = doc_terms.agg(
        collect_set(when(col("is_listed"), term_hash)).alias("terms"),
        collect_set(when(~col("is_listed"), term_hash)).alias("others"),
    )
    has_min_terms = F.size("terms") >= max(min_terms, 1)
    doc_terms = doc_terms.withColumn(
        "terms",
        sort_array(
            when(has_min_terms, col("terms")).otherwise(concat("terms", "others"))
        ),
    )

    # Sample each subset from the next larger one in the same draw, so the terms are scanned about once per draw.
    subsets = [array("terms")]
    parent_subsets = array_repeat("terms", draws)
    for level, fraction in enumerate(sorted(shares, reverse=True)):
        doc_terms = doc_terms.withColumn(
            f"subsets_{level}", _subsample_terms(parent_subsets, fraction)
        )
        parent_subsets = col(f"subsets_{level}")
        subsets.append(parent_subsets)
    signatures = transform(
        concat(*subsets), lambda terms: when(F.size(terms) > 0, xxhash64(terms))
    )
    return doc_terms.select(
        "doc_id",
        when(has_min_terms, signatures)
        .otherwise(array("text_hash"))
        .alias("signatures"),
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets where both signatures are null."""
    matches = array_compact(
        zip_with(
            left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
        )
    )
    return F.size(array_remove(matches, False)) / F.size(matches)


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as a colon-separated hexadecimal string."""
    return array_join(
        transform(signatures, lambda signature: lower(F.hex(signature))), ":", ""
    )


def _extract_terms(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct term. Every document gets the blank term so joins never drop it."""
    terms = array_distinct(split(concat(lit(" "), lower("text")), r"[^\p{L}\p{N}]+"))
    hashed_texts = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    return hashed_texts.select(
        "doc_id", "text_hash", explode(terms).alias("term")
    ).withColumn("term", xxhash64("term"))


def _flag_listed_terms(
    occurrences: DataFrame, terms: DataFrame, size: int
) -> DataFrame:
    """Add an ``is_listed`` flag marking the occurrences found in ``terms``, a lookup table of ``size`` rows."""
    term_lookup = terms.withColumn("is_listed", lit(True))
    if size <= MAX_BROADCAST_TERMS:
        joined = occurrences.join(broadcast(term_lookup), "term", "left")
    else:
        joined = join_dimension(occurrences, term_lookup, "term", "left")
    return joined.withColumn("is_listed", col("is_listed").isNotNull())


def _count_in_varied_texts(occurrences: DataFrame) -> DataFrame:
    """Count the documents containing each listed term and the blank term, excluding those dominated by listed terms."""
    doc_terms = occurrences.groupBy("doc_id", "text_hash").agg(
        collect_set(when(col("is_listed"), col("term"))).alias("terms"),
        avg(
            when(col("term") != _blank_term_hash(), col("is_listed").cast("int"))
        ).alias("share"),
    )
    eligible_docs = doc_terms.filter(col("share") <= MAX_FREQUENT_SHARE)
    return (
        eligible_docs.select(
            explode(array_append("terms", _blank_term_hash())).alias("term")
        )
        .groupBy("term")
        .count()
    )


def _blank_term_hash() -> Column:
    return xxhash64(lit(""))


def _subsample_terms(subsets: Column, fraction: float) -> Column:
    hash_threshold = min(round((fraction - 0.5) * 2**32), 2**31 - 1)
    return transform(
        subsets,
        lambda terms, draw: F.filter(
            terms, lambda term: F.hash(term, draw) <= hash_threshold
        ),
    )
