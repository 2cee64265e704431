"""Small synthetic corpora and DataFrame helpers for the tests."""

from collections import Counter

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two Words",
    "It's 1,234.5 o'clock;  we'll   see\n\n\tWE'LL SEE ",
    "ΟΔΟΣ İstanbul ǅ ß é  no break \x1c\x1f\x85 here",
    "日本語のテキストには空白がありません。" * 40,
    "👩‍👩‍👧 🏳️‍🌈 \x00 � \U0010ffff",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "new letters: a\U000323b0b ࢏1 \U00011de0",
    "1234567890 !!! ### ...",
    "a" * 20_001,
    " " * 3_000 + "x",
    "long text, " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "_route",
    "_rank",
    "id",
    "lines",
    "lost",
    "count",
    "found",
    "draw",
    "group",
    "cut",
    "a.b",
)


def make_documents(spark, texts, ids=None, **columns):
    """Create a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_with_conflicts(spark, texts, ids=None, **columns):
    """Create documents that also have every column in ``CONFLICTING_COLUMNS``, each filled with its own name."""
    return make_documents(
        spark,
        texts,
        ids,
        **{name: [name] * len(texts) for name in CONFLICTING_COLUMNS},
        **columns,
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df):
    """Collect the rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
