"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces (document chunks) are hash-partitioned into shards of a few thousand, each a representative sample of the corpus.
Each shard is packed by an island-model grouping genetic algorithm (see :mod:`ordermill.llm.genetic`), with one Spark
group per island. Between epochs, a shuffle migrates each island's best packing to the next island in a ring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import binary_array, sizes_to_offsets, enumerate_lists
from ordermill.llm.encoders import TOKEN_ID_DTYPE
from ordermill.llm.frames import store, store_with_metrics, select_texts
from ordermill.llm.genetic import Island
from ordermill.llm.tasks import Columns, map_texts, prepare_tasks
from ordermill.llm.tokenizer import encoder_for, broadcast_vocabulary
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import release
from ordermill.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048

_SEQUENCE_ID_COLUMN = "sequence_id"
_INDIVIDUAL_SCHEMA = (
    "shard long, island long, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for packing. ``children`` is the number of offspring per island per epoch."""

    pieces_per_shard: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 100
    seed: int = 0


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``length`` tokens. Only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. Null or empty text produces one piece containing only ``end_id``. Document ids may be
    null or duplicated.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_texts(documents),
        partial(_chunk_batch, vocabulary, length, end_id),
        schema,
    )


def pack(
    pieces: DataFrame,
    length: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length`` columns.

    Every row, including duplicates, gets its own position, and sequences are filled contiguously from offset 0.
    Sequence ids are arbitrary. Randomness is seeded, so task retries produce the same packing. Raises ``ValueError``
    if a piece's length is null or not between 1 and ``length``.
    """
    # Each piece starts in its own sequence, and a packed sequence takes the lowest id among its pieces.
    pieces, metrics = store_with_metrics(
        pieces.drop("offset").withColumn(
            _SEQUENCE_ID_COLUMN, monotonically_increasing_id()
        ),
        short=count_if(col("length") < length),
        unfit=count("*") - count_if(col("length").between(1, length)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have a length from 1 to {length}."
        )

    shards = _build_shards(
        pieces.filter(col("length") < length), metrics["short"], config.pieces_per_shard
    )
    packed = shards.join(_find_best_packings(shards, length, config), "shard")
    bin_window = Window.partitionBy("shard", "bins").orderBy(desc("items"))
    assignments = packed.select("shard", inline(arrays_zip("items", "bins"))).select(
        col("items")[_SEQUENCE_ID_COLUMN].alias(_SEQUENCE_ID_COLUMN),
        struct(
            F.min(col("items")[_SEQUENCE_ID_COLUMN])
            .over(Window.partitionBy("shard", "bins"))
            .alias("sequence"),
            (F.sum("items.length").over(bin_window) - col("items.length")).alias("at"),
        ).alias("offset"),
    )
    assigned = pieces.join(assignments, _SEQUENCE_ID_COLUMN, "left")
    return assigned.select(
        *(
            assigned[f"`{name}`"]
            for name in pieces.columns
            if name != _SEQUENCE_ID_COLUMN
        ),
        coalesce("offset.sequence", _SEQUENCE_ID_COLUMN).alias("sequence_id"),
        coalesce("offset.at", lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with concatenated token ``ids`` and the pieces' start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
    )


def _chunk_batch(
    vocabulary: Broadcast, length: int, end_id: int, documents: pa.RecordBatch
) -> Iterator[Columns]:
    ids, offsets = encoder_for(vocabulary.value).encode(documents["text"])
    token_counts = np.diff(offsets) + 1
    doc_indices, piece_indices = enumerate_lists(-(-token_counts // length))
    ends = (token_counts[doc_indices] - 1) % length + 1 + piece_indices * length
    starts = np.maximum(ends - length, 0)
    yield {
        "doc_id": documents["doc_id"].take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": binary_array(
            np.insert(ids, offsets[1:], end_id),
            sizes_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize,
        ),
    }


def _build_shards(pieces: DataFrame, total: int, size: int) -> DataFrame:
    """Return a materialized DataFrame with the sorted ``items`` of each ``shard``.

    Pieces are hashed by id, so shard assignment does not depend on input partitioning. Only shards skewed by a
    heavily duplicated id are split further, by salting on the row id.
    """
    num_shards = max(1, math.ceil(total / size))
    sharded = pieces.select(
        pmod(
            xxhash64(coalesce("doc_id", _SEQUENCE_ID_COLUMN), "piece"), lit(num_shards)
        ).alias("shard"),
        struct(
            col("length").cast("int").alias("length"), "doc_id", _SEQUENCE_ID_COLUMN
        ).alias("item"),
    )
    skewed_shards = store(
        sharded.groupBy("shard")
        .agg(expr(f"count(*) div {size} AS parts"))
        .filter("parts > 1")
    )
    salted_shard = expr(
        f"shard + {num_shards} * pmod(xxhash64(item.{_SEQUENCE_ID_COLUMN}), coalesce(parts, 1))"
    )
    salted = join_dimension(sharded, skewed_shards, "shard", "left").withColumn(
        "shard", salted_shard
    )
    shards = store(
        salted.groupBy("shard").agg(sort_array(collect_list("item")).alias("items"))
    )
    release(skewed_shards)
    return shards


def _find_best_packings(
    shards: DataFrame, length: int, config: EvolutionConfig
) -> DataFrame:
    """Return the bin assignments of the lowest-cost packing found for each shard."""
    prepare_tasks(shards.sparkSession)
    population = shards.select(
        "shard",
        explode(sequence(lit(0).cast("long"), lit(config.islands - 1))).alias("island"),
        col("items.length").alias("lengths"),
    )
    for epoch in range(config.epochs):
        # Repartition explicitly so Spark does not coalesce these small but compute-heavy partitions.
        partitioned = population.repartition(
            get_shuffle_partitions(shards.sparkSession), "shard", "island"
        )
        population = partitioned.groupBy("shard", "island").applyInArrow(
            _make_epoch_runner(length, config, epoch), _INDIVIDUAL_SCHEMA
        )
    return population.groupBy("shard").agg(
        F.min(struct("cost", "bins"))["bins"].alias("bins")
    )


def _make_epoch_runner(length: int, config: EvolutionConfig, epoch: int):
    def run_epoch(population: pa.Table) -> pa.Table:
        """Evolve an island for one epoch and return its population, plus a copy of the best for the next island."""
        shard = population["shard"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy()
        island = Island(
            lengths.astype(np.int64),
            length,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        if epoch:
            bin_assignments = sorted(
                population["bins"].to_numpy(), key=np.ndarray.tobytes
            )
            parents = map(island.packing, bin_assignments)
        else:
            parents = island.founders(config.population)
        survivors = island.evolve(parents, config.population, config.children)
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": target_islands,
                "lengths": [lengths] * len(target_islands),
                "bins": [packing.bins for packing in packings],
                "cost": [packing.cost for packing in packings],
            }
        )

    return run_epoch
