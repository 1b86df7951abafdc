import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corridora.llm.tokens import DEFAULT_TOKENIZER

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bucket content count fingerprint ids key length matches node nth offset original payload piece
    rank row salt score sequence_id spans start vector
""".split()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory for multi-partition DataFrames with extra columns to expose name clashes."""

    def make_df(rows, schema="doc_id bigint, text string"):
        extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)

    return make_df


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows: null, empty and very long texts, special characters, duplicates, null IDs."""
    long_text = " ".join(f"word{i % 977}" for i in range(60_000))
    texts = [
        None,
        "",
        " \n\t",
        long_text,
        "﻿Straße İ 日本語 🙂\0end",
        "twice",
        "twice",
        "?!",
    ]
    return [
        *enumerate(texts, 9_000),
        (9_005, "twice"),
        (None, "no id"),
        (None, None),
        (-1, "a"),
    ]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
