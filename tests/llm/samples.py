"""Small test corpora. All texts are synthetic, including any insults, addresses and credentials."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
# Temporary column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "result",
    "name",
    "rate",
    "draw",
    "count",
    "run",
    "label",
    "id",
    "before",
    "_slice",
    "head",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mü na pé ri so tu ve wa xi yo ß".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with null, empty, blank and very long texts, duplicate rows, and duplicate or null ids."""
    duplicate_row = (1004, generate_text(1004, 60))
    return [
        *[
            (1000, None),
            (1001, ""),
            (1002, " \t\n"),
            (1003, generate_text(1003, 30_000)),
            duplicate_row,
            duplicate_row,
        ],
        *[
            (1005, generate_text(1005, 40)),
            (1005, generate_text(1006, 40)),
            (None, generate_text(1007, 40)),
            (None, None),
        ],
        *[(-1, "a" * 20_000), (2**63 - 1, "\U0001f600 \x00 İstanbul ǅ 漢字")],
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding each of ``CONFLICTING_COLUMNS``."""
    docs = create_local_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_DDL
    )
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def assert_keeps_columns(
    result_df: DataFrame, docs: DataFrame, *added_columns: str
) -> None:
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert result_df.columns[len(docs.columns) :] == list(added_columns)
