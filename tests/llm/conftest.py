"""Small tables of made-up documents, and plain-Python word splitting."""

from __future__ import annotations

import os
import re

import pytest

from tests.conftest import data_dir

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.read.parquet(f"{data_dir('odd')}/documents.parquet")


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts; ids count from 0, and an extra column has a clashing name."""
    def make(texts, sources=None):
        rows = [(i, t, None, (sources or [None] * len(texts))[i], -1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "text_sha256")
    return make
