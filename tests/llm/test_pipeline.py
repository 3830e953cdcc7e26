"""End-to-end pipeline tests on a synthetic corpus with injected test cases."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from wardline.llm.pretokens import tokenizer_path
from wardline.llm.queries import PACKING_TOKENIZER
from wardline.runtime import create_local_df
from wardline.sources.tables import write_parquet


def test_each_stage_transforms_previous_stage_output(spark, odd_docs, tmp_path):
    rng = Random(9)
    long_text = generate_text(rng, 5000)
    pii_prefix = generate_text(rng, 80)
    texts = [
        long_text,
        f"{long_text} edited",
        "buy now " * 99,
        f"{pii_prefix} ann@example.com",
    ]
    injected_rows = [
        (doc_id, text, "en", "c", len(text)) for doc_id, text in enumerate(texts, 100)
    ]
    docs = odd_docs.unionByName(
        create_local_df(spark, injected_rows, DOCUMENT_SCHEMA), True
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = write_parquet(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, chunks = results

    assert {row.doc_id for row in filtered} >= {9, 10, 13, 100, 101, 103}
    assert not {row.doc_id for row in filtered} & {0, 1, 2, 102}
    id_counts = Counter(row.doc_id for row in deduplicated)
    assert [id_counts[doc_id] for doc_id in (9, 10, 11, None, 100, 101)] == [
        1,
        0,
        0,
        0,
        1,
        0,
    ]
    (changed,) = set(redacted) - set(deduplicated)
    assert (changed.text, changed.n_chars) == (
        f"{pii_prefix} [EMAIL]",
        len(pii_prefix) + 8,
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 3

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokens_by_row = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens_by_row[chunk.row_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    decoded = [tokenizer.decode(token_ids[:-1]) for token_ids in tokens_by_row.values()]
    assert sorted(decoded) == sorted(row.text for row in mixed)


def test_fully_rejected_corpus_produces_no_sequences(spark, tmp_path):
    rows = [(1, "too short", None, None, None), (None,) * 5]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in chunks.columns and chunks.isEmpty()
