"""Small test corpora. All texts are synthetic, and any garbled text is intentional."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.definitions import read_sql

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row name level position content variant spans positions fingerprint kept size target key "
    "copies origin weight quality label score ids words trains pack shard held_out document"
).split()
SYLLABLES = {
    "en": "th he in er an re on at nd ing".split(),
    "de": "sch ung ei ch ü keit ver ö ge tz".split(),
    "es": "ción os ñ la do mente í ja rr as".split(),
}


def random_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` random words from the syllables of ``lang``."""
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> list[tuple]:
    """Return (id, text, language, source) rows covering the edge cases operators must handle."""
    passage = random_text(-1, 60)
    long_text = random_text(-2, 30_000)
    texts = [
        *(None, "", None, " \t\n\x0b\x0c\r ", "one", "One", "two words", "12 345 !?"),
        *(
            long_text,
            long_text,
            long_text + " x",
            "x " + long_text[:9000],
            "a" * 2048,
            "a" * 2049,
            "a" * 4096,
        ),
        *(
            "la " * 700,
            "la " * 13,
            "la " * 12,
            "tic tac " * 40,
            passage + " " + passage,
        ),
        "café café    x  　 日本語 \U0001f600 İ \x00 \x1c \x85 ",
        "it's we'll  I'M 'tis\n\n\nnew\r\n  indented   \t<|endoftext|> 1,234.50  ",
        *("trailing  ", "leading", " leading", "ab" * 3000, " " * 700 + "x"),
        *(
            f"{random_text(n, n)} {passage} {random_text(n + 100, 9)}"
            for n in range(30)
        ),
        *[random_text(-3, 40)] * 45,
    ]
    rows = [(text, "en") for text in texts]
    rows += [
        (random_text(n, 20 + 7 * n, lang), lang)
        for n in range(200, 215)
        for lang in SYLLABLES
    ]
    random.Random(0).shuffle(rows)
    sources = ["hot", "b", "hot", None, "é", "Z", "hot"]
    documents = [
        (7 * n - 100, text, None if n % 11 == 0 else lang, sources[n % 7])
        for n, (text, lang) in enumerate(rows)
    ]
    return [
        *documents,
        *documents[:6],
        (documents[9][0], f"same id {passage}", "en", "b"),
        (None, passage, "en", "b"),
        (None, random_text(-4, 25), None, None),
        (None, None, None, None),
        (2**62, passage, "en", "alone"),
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (id, text[, language[, source]]) tuples."""
    full_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def to_dataframe(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of documents from (id, text[, language[, source]]) tuples."""
    return spark.createDataFrame(to_arrow_table(rows))


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    """Write documents as three Parquet files with extra conflicting columns, plus their labels."""
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        table = to_arrow_table(rows[part::3])
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    labels = [
        {"doc_id": row[0], "quality": [1, 0, 1, None][n % 4]}
        for n, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    pq.write_table(pa.Table.from_pylist(labels, schema), folder / "labels.parquet")
    return str(folder)


def read_documents(folder: str) -> pa.Table:
    """Read the documents table from a corpus directory."""
    return pq.read_table(f"{folder}/documents.parquet", columns=SCHEMA.names)


def read_texts(folder: str) -> list[tuple[int | None, str]]:
    """Return (id, text) for each document, replacing null texts with empty strings."""
    return [
        (row["doc_id"], row["text"] or "") for row in read_documents(folder).to_pylist()
    ]


def run_reference_sql(query_name: str, documents: pa.Table) -> pa.Table:
    """Run one of the package's reference SQL queries against ``documents`` in DuckDB."""
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(read_sql("starmart.llm", query_name)).to_arrow_table()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def words_of(text: str) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    """Return whether a document belongs to the given holdout fold."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold
