from random import Random

import pytest

from ordermill.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    mutate_text,
    generate_text,
)
from tests.support import rows_of


def create_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("max_automaton_bytes", [MAX_AUTOMATON_BYTES, 500])
def test_contamination_matches_brute_force_and_offsets_map_to_source_text(
    spark, max_automaton_bytes
):
    random = Random(0)
    items = [
        (n, generate_text(random, random.choice([2, 12, 13, 14, 40]), "é ß 李 a b C 1"))
        for n in range(25)
    ]
    items += [
        (100, items[3][1]),
        items[4],
        (4, "second text"),
        (None, "no name"),
        (101, None),
        (102, "?!"),
    ]

    def generate_passage() -> str:
        item_text = mutate_text(
            random, random.choice(items)[1] or "x", random.randint(0, 1)
        )
        return random.choice(
            [
                generate_text(random, 30),
                item_text,
                item_text.replace(" ", " -\n").replace("a", "A"),
            ]
        )

    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    " ".join(generate_passage() for _ in range(random.randint(1, 5)))
                    for _ in range(200)
                ),
            ]
        )
    )
    result = find_contamination(
        create_documents(spark, texts),
        create_benchmark(spark, items),
        max_automaton_bytes=max_automaton_bytes,
    )
    assert collect_by_id(
        result.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == brute_force.contamination(texts, items)
    for doc_id, word_start, word_end, char_start, char_end in result.selectExpr(
        "doc_id", "inline(passages)"
    ).collect():
        words = brute_force.benchmark_words(texts[doc_id])[word_start:word_end]
        excerpt = texts[doc_id][char_start:char_end]
        assert brute_force.benchmark_words(excerpt) == words
        assert excerpt.lower().startswith(words[0]) and excerpt.lower().endswith(
            words[-1]
        )


@pytest.mark.parametrize("window", [3, 6, 13])
def test_contamination_matches_brute_force_for_every_item_excerpt(spark, window):
    words = [f"w{number}" for number in range(36)]
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[8:13])),
        (3, " ".join([*words[:20], "other"])),
    ]
    excerpts = [" ".join(words[start:end]) for end in range(37) for start in range(end)]
    texts = dict(
        enumerate(
            [*excerpts, *(f"{'x ' * 13}{excerpt}{' x' * 13}" for excerpt in excerpts)]
        )
    )
    result = find_contamination(
        create_documents(spark, texts), create_benchmark(spark, items), window=window
    )
    expected = brute_force.contamination(texts, items, window)
    assert (
        collect_by_id(result.select("doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_large_benchmark_filters_in_one_scan_without_shuffle(spark):
    question_expr = (
        "concat_ws(' ', transform(sequence(1, 60), place -> hex(hash(id, place))))"
    )
    benchmark = spark.range(6000).selectExpr(
        "id AS item_id", f"{question_expr} AS text"
    )
    clean_df = drop_contaminated(
        spark.range(5990, 6010).selectExpr("id AS doc_id", f"{question_expr} AS text"),
        benchmark,
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert rows_of(clean_df.select("doc_id")) == [(n,) for n in range(6000, 6010)]


def test_matches_benchmark_fields_separately_on_word_boundaries(spark):
    benchmark = create_small_dataframe(
        spark,
        [("q", "Who won?", "Red team")],
        "item_id string, question string, answer string",
    )
    texts = {1: "é: WHO, won", 2: "won red", 3: "the red team", 4: "bored teams"}
    result = find_contamination(
        create_documents(spark, texts),
        benchmark,
        fields=("question", "answer"),
        window=2,
    )
    assert rows_of(result.selectExpr("doc_id", "inline(passages)")) == [
        (1, 1, 3, 3, 11),
        (3, 1, 3, 4, 12),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [
        (1, "x " * 19 + "leak"),
        (2, "x " * 20 + "leak"),
        (3, None),
        (None, "leak"),
    ] * 2
    documents = create_documents(spark, rows)
    benchmark = create_benchmark(spark, [(1, "leak")])
    actual = collect_by_id(
        find_contamination(documents, benchmark).select("doc_id", "contaminated")
    )
    assert actual == {1: (True,), 2: (False,), 3: (False,), None: (True,)}
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns and rows_of(
        clean_df.select("doc_id")
    ) == [(2,), (2,), (3,), (3,)]


def test_very_long_texts(spark):
    texts = {1: "é " * 1_500_000 + "leak", 2: "la " * 300_000}
    result = find_contamination(
        create_documents(spark, texts),
        create_benchmark(spark, [(1, "leak"), (2, "la " * 20)]),
    )
    assert collect_by_id(result.select("doc_id", "passages")) == {
        1: ([(1_500_000, 1_500_001, 3_000_000, 3_000_004)],),
        2: ([(0, 300_000, 0, 899_999)],),
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents(spark, []), create_benchmark(spark, [(1, "leak")])
        ).count()
        == 0
    )
    actual = collect_by_id(
        find_contamination(
            create_documents(spark, {1: "a b"}), create_benchmark(spark, [])
        )
    )
    assert actual == {1: (2, [], [], 0, False)}


@pytest.mark.parametrize("max_automaton_bytes", [MAX_AUTOMATON_BYTES, 10])
def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, max_automaton_bytes):
    benchmark = create_benchmark(spark, [(1, "what is two and two")])
    clean_rows = [
        (None, "a clean text"),
        (1, "a clean text"),
        (1, None),
        (2, "two and two"),
    ]
    contaminated_rows = [
        (None, "What is two and two?"),
        (1, "what is two and two"),
        (1, "what is two and two"),
    ]
    documents = create_documents(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(
        documents, benchmark, max_automaton_bytes=max_automaton_bytes
    )
    assert clean_df.columns == documents.columns
    assert sorted(rows_of(clean_df.select("doc_id", "text")), key=str) == sorted(
        clean_rows, key=str
    )
