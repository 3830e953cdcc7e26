"""Small corpus fixtures for the corpus operator tests. All text and names are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, generate_text
from wardline.runtime import create_local_df


@pytest.fixture(scope="session")
def odd_rows():
    """Edge cases: nulls in every column, empty and long text, unusual whitespace, ties, duplicates."""
    rng = Random(1)
    dup_text = generate_text(rng, 120)
    texts = [
        *(None, "", " \t\r\n", "one", "Two  WORDS", "a b a b a b a", "x" * 20_000),
        "ÀÉ İz ΣΑΣ e\u0301 \u0301x\xa0y \xa0 z\u2003\u3000w \U0001f600 \x00 \x1c\x85 it's 'll",
        " lead\n\nline\nline\n \n \nline \r\n<|endoftext|> x<|startoftext|>  # *|\v\f end ",
        *(
            dup_text,
            dup_text,
            dup_text.upper(),
            f"{dup_text} more",
            generate_text(rng, 40_000),
        ),
        *(generate_text(rng, rng.randrange(1, 900)) for _ in range(40)),
    ]
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["a", "b", "", None]), None)
        for doc_id, text in enumerate(texts)
    ]
    null_id_rows = [(None, dup_text, None, None, None), (None,) * 5]
    return [*rows, *rows[9:10] * 3, *null_id_rows, (20, *rows[21][1:])]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    docs = create_local_df(spark, odd_rows, DOCUMENT_SCHEMA).coalesce(3)
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)
