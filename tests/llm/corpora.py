"""Helpers for building small test corpora. All texts defined here are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "start",
        "end",
        "size",
        "count",
        "term",
        "terms",
        "tokens",
        "root",
        "node",
        "key",
        "kind",
        "label",
        "length",
    ),
    *(
        "spans",
        "signatures",
        "score",
        "found",
        "shard",
        "bucket",
        "n_bytes",
        "n_words",
        "text_hash",
        "component_id",
    ),
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\t \r",
        "?!",
        "12 34",
        "a",
        "É",
        "İstanbul ǅ ß ΟΔΟΣ",
        "李小龙，你好。",
        "😀😀 x",
        "nul\0byte",
    ),
    *(
        "no\u00a0break\u2028space\x85here\x1c",
        "tab\tand\vmore\fkinds",
        "<|endoftext|>",
        "a" * 300,
        "ab " * 200,
    ),
)


def generate_text(
    random: Random,
    num_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es or",
) -> str:
    def generate_word() -> str:
        return "".join(random.choices(syllables.split(), k=random.randint(1, 4)))

    return " ".join(
        generate_word() + random.choice([""] * 8 + [",", "."]) for _ in range(num_words)
    )


def mutate_text(random: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random edits, each deleting a word or replacing it with one or two new words."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = random.randrange(len(words))
        words[position : position + 1] = generate_text(
            random, random.randint(len(words) == 1, 2)
        ).split()
    return " ".join(words)


def create_documents(
    spark: SparkSession, texts: Mapping | Iterable[tuple], parts: int = 3
) -> DataFrame:
    """Create documents from a mapping or (id, text) pairs, with extra columns to expose name collisions."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        parts
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def read_sample_column(
    folder: str, column: str = "text", table: str = "documents"
) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect rows into a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def is_jvm_only_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
