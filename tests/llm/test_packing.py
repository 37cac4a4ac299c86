from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array

from ordermill.llm import packing
from ordermill.llm.genetic import Island
from ordermill.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)
from tests.support import rows_of


def generate_triplet_sizes(count: int) -> list[int]:
    """Return sizes that exactly fill `count` bins of capacity 1000, three per bin. Best fit alone wastes a sixth."""
    rng = Random(0)
    first_sizes = [rng.randint(380, 490) for _ in range(count)]
    second_sizes = [rng.randint(250, (1000 - first) // 2) for first in first_sizes]
    return [
        *first_sizes,
        *second_sizes,
        *(
            1000 - first - second
            for first, second in zip(first_sizes, second_sizes, strict=True)
        ),
    ]


def create_pieces(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_small_dataframe(spark, rows, "doc_id long, piece int, length long")


def validate_and_count_sequences(packed, max_length: int) -> int:
    """Assert that every sequence is contiguous and within `max_length`, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, size in rows_of(
        packed.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + size <= max_length
        sequence_lengths[sequence_id] += size
    return len(sequence_lengths)


def test_crossover_produces_valid_packings_and_evolution_beats_best_fit():
    island = Island(
        np.array(generate_triplet_sizes(40)), 1000, np.random.default_rng(0)
    )
    initial_population = list(island.founders(4))
    for _ in range(200):
        child = island.cross(
            *(initial_population[i] for i in island.random.integers(4, size=2))
        )
        assert np.array_equal(np.bincount(child.bins, island.sizes), child.loads)
        assert child.loads.min() > 0 and child.loads.max() <= 1000
    best = island.evolve(initial_population, population=4, children=600)[0]
    assert (
        island.lower_bound()
        == 40
        <= len(best.loads)
        <= min(len(individual.loads) for individual in initial_population) - 2
    )


@pytest.mark.parametrize(
    ("sizes", "bins"), [([1], 1), ([5] * 5, 3), ([6] * 5, 5), ([7, 7, 7, 4, 4, 4], 5)]
)
def test_bin_count_lower_bound(sizes, bins):
    assert Island(np.array(sizes), 10, np.random.default_rng(0)).lower_bound() == bins


def test_best_packing_migrates_to_next_island():
    bin_assignments = [list(range(60)), list(range(20)) * 3]
    population = pa.table(
        {
            "shard": [0, 0],
            "island": [2, 2],
            "lengths": [generate_triplet_sizes(20)] * 2,
            "bins": bin_assignments,
        }
    )
    next_population = packing._make_epoch_runner(
        1000, EvolutionConfig(islands=3), epoch=1
    )(population).to_pylist()
    assert [row["bins"] for row in next_population if row["island"] == 0] == [
        bin_assignments[1]
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(300)),
        generate_text(rng, 30_000),
    ]
    texts += [" a" * count for count in (62, 63, 64, 127, 128)]
    pieces = tokenize_and_chunk(create_documents(spark, enumerate(texts)), length=64)
    packed = pack(pieces, 64, EvolutionConfig(pieces_per_shard=100))
    sequences = collect_by_id(assemble_sequences(packed))

    restored = defaultdict(list)
    for piece in packed.orderBy("doc_id", "piece").collect():
        ids, offsets = sequences[piece.sequence_id]
        assert piece.offset in offsets and piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        restored[piece.doc_id] += np.frombuffer(ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert (
        validate_and_count_sequences(packed, 64)
        <= sum(map(len, restored.values())) / 64 + 15
    )


def test_packing_beats_best_fit_and_does_not_depend_on_partitioning(
    spark, spark_at_scale
):
    def pack_and_group_ids(session, num_partitions, config):
        packed = pack(
            create_pieces(session, generate_triplet_sizes(100)).repartition(
                num_partitions
            ),
            1000,
            config,
        )
        assert validate_and_count_sequences(packed, 1000) >= 100
        return rows_of(
            packed.groupBy("sequence_id")
            .agg(sort_array(collect_list("doc_id")))
            .drop("sequence_id")
        )

    evolved = pack_and_group_ids(spark, 1, EvolutionConfig())
    assert (
        len(evolved)
        <= len(pack_and_group_ids(spark, 1, EvolutionConfig(children=0))) - 4
    )
    assert evolved == pack_and_group_ids(spark_at_scale, 5, EvolutionConfig())


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pieces = tokenize_and_chunk(
        create_documents(
            spark, [(None, "a"), (1, "a"), (1, "a"), (2, None), (2, "")] * 2
        ),
        length=4,
    )
    extra_columns = {
        *CONFLICTING_COLUMN_NAMES,
        "items",
        "bins",
        "sequence_id",
        "offset",
        "odd.name",
    } - {"length"}
    packed = pack(pieces.withColumns(dict.fromkeys(extra_columns, lit("clash"))), 4)
    assert (packed.count(), validate_and_count_sequences(packed, 4)) == (10, 4)
    assert sorted(packed.columns) == sorted({*pieces.columns, *extra_columns})


def test_skewed_doc_id_does_not_create_oversized_shard(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS sequence_id", "if(id % 3 = 0, 0, id) AS doc_id"
    )
    shards = packing._build_shards(
        pieces.withColumns({"piece": lit(0), "length": lit(1)}), total=6000, size=100
    )
    sizes = [size for (size,) in shards.select(F.size("items")).collect()]
    assert sum(sizes) == 6000 and max(sizes) < 200


@pytest.mark.parametrize(
    ("lengths", "sequences"), [([], 0), ([8, 8], 2), ([5] * 30, 30), ([1] * 30, 4)]
)
def test_sequence_count_for_simple_inputs(spark, lengths, sequences):
    assert (
        validate_and_count_sequences(pack(create_pieces(spark, lengths), 8), 8)
        == sequences
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_pieces(spark, [None, 0, 8, 9]), 8)
