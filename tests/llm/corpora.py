"""Small test corpora and helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartwarden.definitions import build_sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c \n",
    "x",
    "one two",
    "  Leading and  double   spaces, trailing too  ",
    "ÉCOLE École école İ ß ǅ e\u0301 \u0301 ﬁ ＡＢ",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "日本語のテキスト 🙂🙂 𝔘 \ufffd \ufeff",
    "nul\x00inside \x00",
    "▁marked▁ ▁▁ twice▁",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x41> ` `` a`b",
    "it's 1234 we'll #$%&|<>* 3.14",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "la " * 3000,
    "a" * 20_000,
]


def prose(seed, num_words, vocabulary=5000):
    """Generate random text that shares no long n-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions from ``rows``."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's internal columns, each set to its own name."""
    return docs.withColumns({name: F.lit(name) for name in names})


def read_sample_rows(data_dir, table="documents"):
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(name, data_dir):
    """Run the named SQL definition against a corpus directory in DuckDB and return its rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(build_sql_definition(name)).fetchall()


def to_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, using a null-safe sort."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    """Sort tuples that may contain nulls."""
    return sorted(rows, key=repr)
