"""Synthetic text samples and helpers for building small test DataFrames from them."""

import random
import re
import zlib

import duckdb

from podiumfit.sources.inline import inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  padded   and\n\nspaced \n out\t",
    "ÄÖÜ İ K ß ǅ straße ΣΊΣΥΦΟΣ 梦雲 😀 e\u0301",
    "no\u00a0break \u2003 em\u3000 \x85 \x1c next \x00 nul",
    "12345 !!! #*$%&|<> ...",
    "it's they're <|endoftext|> <s> </s> <unk>",
    "line\r\nline\r\nline\nline",
    "x" * 3000,
    " ".join(f"w{i * i % 1009}" for i in range(70_000)),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score SCORE_ features _features _score _vote prediction probability key _key _place _salt _fields _target _best
    _toxicity count fingerprint bucket root block label size strata vector rank length id
""".split()


def documents(spark, texts, ids=None):
    return inline_table(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
        "map(1, 2) AS `a.b`",
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_synthetic_text(syllables, n_words, seed):
    """Generate ``n_words`` random words from the whitespace-separated ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def random_texts(alphabet, count, max_length, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def run_sql(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()
