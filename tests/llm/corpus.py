"""Small test corpora. All texts are synthetic, including the deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu pra sti vo wen zé tha or in ung es".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's   spaced \t out,\r\n isn't it?  \n",
    "no-break  space  \nand  　 wide\u0085 \x1c\x1f ones \n x",
    "x<|endoftext|>y <|endoftext|> <|startoftext|><|endoftext|>  <|endoftext",
    "ΟΔΟΣ İstanbul Straße é ́ 한국어 日本語です 😀👩‍👩‍👧 \x00 ١٢٣ ½",
    "aaaaaaaaaaaaaaaaaaaaaaa ------------------- 0000000000 'll'd 'S",
    "z" * 30_000,
)


def prose(seed: int, words: int) -> str:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with unusual and long texts, a duplicate row, and reused, null and extreme ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000), prose(2, 40)]))
    return [
        *rows,
        rows[-1],
        (4, "another text"),
        (None, "no id"),
        (None, None),
        (-(2**63), "least"),
    ]


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: lit("clash") for name in [*names, "odd.name"]})


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def apply_random_edits(
    items: Sequence, n_edits: int, alphabet: Sequence, rng: random.Random
) -> list:
    """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        index, (removed, added) = rng.randint(0, len(items)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[index : index + removed] = rng.choices(alphabet, k=added)
    return items
