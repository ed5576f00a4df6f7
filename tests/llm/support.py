"""Small synthetic corpora and shared assertions for document operators."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_dir

# Column names the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "shard",
        "slot",
        "position",
        "part",
        "start",
        "end",
        "length",
        "offset",
        "pool",
    ),
    *(
        "ids",
        "data",
        "origin",
        "spans",
        "words",
        "items",
        "kept",
        "failures",
        "n_words",
        "count",
    ),
    *(
        "document",
        "order",
        "fingerprint",
        "component_id",
        "text_hash",
        "host",
        "site",
        "rule",
    ),
    *("_group", "_slice", "group_rows", "a.b", "with space"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two THREE",
    "ÄÖ äö İ ß nbsp   \u0085 ΟΔΟΣ. é, 日本語 \U0001f600 \x00 it's  <|endoftext|>",
    "z" * 700,
    "again and " * 90,
    "line\r\nline\r\n\n\n \nline\nline",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with no accidentally repeated phrases."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "to",
        "su",
        "the",
        "vé",
        "an",
        "or",
        "pe",
        "dis",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build `(id, text)` rows from `texts`, `EDGE_CASE_TEXTS` and one very long text.

    IDs are non-contiguous and include negative values.
    """
    all_texts = [*texts, *EDGE_CASE_TEXTS, generate_text(-1, 30_000)]
    return [(3 * i - 4, text) for i, text in enumerate(all_texts)]


def create_text_df(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of `(id, text)` rows in random order across several partitions."""
    shuffled = random.Random(0).sample(rows, len(rows))
    ids, texts = zip(*shuffled) if rows else ((), ())
    columns = {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def collect_remaining_documents(result_df: DataFrame) -> Counter:
    """Collect a filter's `(doc_id, text)` output rows as a multiset.

    Asserts that the columns from `add_conflicting_columns` are unchanged.
    """
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result_df.collect()
    assert all(row[2:] == CONFLICTING_COLUMN_NAMES for row in rows)
    return Counter(row[:2] for row in rows)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
