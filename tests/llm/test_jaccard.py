from collections import Counter
from itertools import chain
from random import Random

import numpy as np
import pytest

from ordermill.llm import jaccard
from ordermill.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from ordermill.llm.prefixes import PrefixScheme
from ordermill.llm.shingles import MAGNITUDE_SHIFT
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    mutate_text,
    generate_text,
)
from tests.support import rows_of


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_always_share_signature_passing_size_filter(percent):
    random = Random(percent)
    scheme = PrefixScheme(percent, (4, 16))
    for _ in range(400):
        overlap = random.randint(1, random.choice([6, 40, 300]))
        num_unshared = overlap * 100 // percent - overlap
        magnitudes = random.choice([(2, 3, 5), (3,), (5,)])
        tokens = [
            random.choice(magnitudes) << MAGNITUDE_SHIFT | n
            for n in random.sample(range(10**6), overlap + num_unshared)
        ]
        split_index = overlap + random.randint(0, num_unshared)
        token_sets = tokens[:split_index], tokens[:overlap] + tokens[split_index:]
        indexed_tokens = (
            np.sort(token_set[: random.randint(overlap, len(token_set))])
            for token_set in token_sets
        )
        left, right = (
            dict(zip(*keys_and_bounds))
            for keys_and_bounds in map(
                scheme.signatures, indexed_tokens, map(len, token_sets)
            )
        )
        assert any(
            left[key] >= len(token_sets[1]) and right[key] >= len(token_sets[0])
            for key in left.keys() & right
        )


def test_single_frequent_token_is_not_a_signature_and_signature_count_is_linear():
    scheme = PrefixScheme(80, (32, 65_536))
    for magnitude, is_shared in ((2, True), (10, False), (20, False)):
        left, right = (
            magnitude << MAGNITUDE_SHIFT | np.append(0, np.arange(n, 40_000, 2))
            for n in (1, 2)
        )
        signatures = [
            scheme.signatures(tokens, len(tokens))[0] for tokens in (left, right)
        ]
        assert bool(len(np.intersect1d(*signatures))) == is_shared
        assert len(signatures[0]) < 6 * len(left)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = {
        5: numbered_words(0, 12),
        9: numbered_words(0, 14).upper(),
        3: numbered_words(2, 14).replace(" ", "\n\t"),
    }
    texts |= {20: numbered_words(100, 204), 21: numbered_words(100, 183)}
    actual = collect_by_id(near_duplicate_groups(create_documents(spark, texts)))
    assert actual == {5: (8, 3), 9: (10, 3), 3: (8, 3), 20: (100, 20), 21: (79, 21)}


@pytest.mark.parametrize(
    ("words", "percent", "class_bounds"),
    [(5, 80, (32, 65_536)), (5, 80, (2, 8)), (1, 60, (8,))],
)
def test_near_duplicate_groups_match_brute_force(spark, words, percent, class_bounds):
    random = Random(0)
    texts = [
        generate_text(random, random.choice([3, 8, 20, 70, 200])) for _ in range(15)
    ]
    for _ in range(400):
        texts.append(mutate_text(random, random.choice(texts), random.randint(0, 3)))
    texts += EDGE_CASE_TEXTS * 2
    corpus = dict(
        zip(random.sample(range(-1000, 1000), len(texts)), texts, strict=True)
    )
    actual = collect_by_id(
        near_duplicate_groups(
            create_documents(spark, corpus), words, percent, class_bounds
        )
    )
    assert actual == brute_force.near_duplicate_groups(corpus, words, percent)


def test_similarity_join_finds_all_edges_without_expanding_exact_duplicates(spark):
    random = Random(3)
    texts = [generate_text(random, random.choice([3, 20, 70, 200])) for _ in range(10)]
    for _ in range(250):
        texts.append(mutate_text(random, random.choice(texts), random.randint(0, 2)))
    texts += [texts[0]] * 40 + [*EDGE_CASE_TEXTS] * 2
    corpus = dict(
        zip(random.sample(range(-1000, 1000), len(texts)), texts, strict=True)
    )
    pairs = brute_force.similar_pairs(corpus)
    edge_counts = Counter(chain.from_iterable(pairs))
    canonical_ids = {
        right: left
        for left, right in sorted(pairs, reverse=True)
        if pairs[left, right][1] == 1
    }

    rows = [*corpus.items(), next(iter(corpus.items())), (None, texts[0])]
    members, edges = similarity_join(
        create_documents(spark, rows), class_bounds=(4, 16)
    )
    expected = sorted(
        (*pair, *metrics)
        for pair, metrics in pairs.items()
        if canonical_ids.keys().isdisjoint(pair)
    )
    assert len(expected) > 100 and rows_of(edges) == expected
    assert Counter(rows_of(members)) == Counter(
        (n, len(brute_force.shingles(text)), canonical_ids.get(n, n), edge_counts[n])
        for n, text in rows
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    counts, original_verify = [], jaccard._verify

    def count_and_verify(candidates, *args):
        counts.append(candidates.select("doc_id", "other.doc_id").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    return counts


def test_large_groups_and_shared_passages_avoid_all_pairs_comparison(
    spark_at_scale, compared
):
    random = Random(1)
    original = generate_text(random, 150)
    passage = generate_text(random, 60)
    text_factories = (
        lambda: original,
        lambda: mutate_text(random, original, 2),
        lambda: f"{passage} {generate_text(random, 30)}",
    )
    texts = {n: text_factories[n % 3]() for n in range(3000)}
    actual = collect_by_id(
        near_duplicate_groups(create_documents(spark_at_scale, texts))
    )
    assert {n: component for n, (_, component) in actual.items()} == {
        n: n if n % 3 == 2 else 0 for n in texts
    }
    assert sum(compared) < len(texts)


def test_large_group_without_original_is_merged_in_multiple_passes(
    spark_at_scale, compared
):
    random = Random(2)
    original = generate_text(random, 150)
    texts = {n: mutate_text(random, original, 3) for n in range(1200)}
    assert collect_by_id(
        near_duplicate_groups(create_documents(spark_at_scale, texts))
    ) == brute_force.near_duplicate_groups(texts)
    assert len(compared) > 2 and sum(compared) < 20 * len(texts)


def test_very_long_texts_are_not_truncated(spark):
    prefix = numbered_words(0, 300_000)
    texts = {
        1: prefix,
        2: numbered_words(0, 370_000),
        3: f"{prefix} {numbered_words(500_000, 580_000)}",
    }
    actual = collect_by_id(near_duplicate_groups(create_documents(spark, texts)))
    assert actual == {1: (299_996, 1), 2: (369_996, 1), 3: (379_996, 3)}


def test_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, "c"),
        (3, "c"),
        (4, None),
        (5, None),
    ]
    documents = create_documents(spark, rows)
    assert rows_of(near_duplicate_groups(documents).drop("n_shingles")) == [
        (doc_id, 1 if doc_id == 2 else doc_id) for doc_id, _ in rows
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        row for row in rows if row[0] != 2
    ]


def test_empty_table_has_no_groups(spark):
    assert rows_of(near_duplicate_groups(create_documents(spark, []))) == []


def test_empty_table_has_no_edges(spark):
    assert list(map(rows_of, similarity_join(create_documents(spark, [])))) == [[], []]
