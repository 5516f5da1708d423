"""Small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "key_",
    "plan",
    "copies",
    "copy",
    "host",
    "size",
    "kept",
    "spans",
    "node",
    "salt",
    "before",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate multiline text of random pseudo-words, some with accented characters."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "va",
        "dor",
        "pi",
        "nü",
        "sha",
        "el",
        "om",
        "bri",
        "qua",
        "zet",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with random words replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source, lang) tuples. `source` and `lang` are optional."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        lang=pa.string(),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, None, "a", "en"),
    (2, "", "a", None),
    (3, " \t\r\n\x0b\x0c", None, "en"),
    (4, "one", "b", "en"),
    (5, "ONE", "b", "en"),
    (6, generate_text(6), "b", "de"),
    (6, generate_text(6), "b", "de"),
    (7, generate_text(7), None, None),
    (7, generate_text(70), "a", "en"),
    (None, generate_text(8), "a", "en"),
    (None, generate_text(7), "c", "en"),
    (-9, generate_text(9, 60_000), "c", "fr"),
    (10, "x" * 3000, "c", "en"),
    (2**62, "nul\x00byte no\u00a0break 漢字 😀 İß " + generate_text(11), "a", "en"),
]
