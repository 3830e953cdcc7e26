"""Tests for token counting and sequence packing, using full-text tokenization as the reference."""

from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import get_physical_plan
from tests.support import sort_rows, collect_rows
from wardline.llm import packing, pretokens, queries
from wardline.llm.pretokens import CachingEncoder, tokenizer_path
from wardline.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from wardline.llm.token_counts import TokenCountTable, count_tokens
from wardline.sources.tables import read_table

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u2003\u3000\u0301aZ9'.Σİ€\U0001f600",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return CachingEncoder(Path(tokenizer_path(name)).read_text())


def ids_of(text, name=PACKING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpacked(content):
    return np.frombuffer(content, "<u4").tolist()


def make_spy_encoder(monkeypatch):
    """Return a new encoder and a list that records the texts it passes to the tokenizer."""
    spy_encoder = CachingEncoder(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    tokenizer_inputs = []
    encode_whole = spy_encoder.encode_whole

    def spy_encode_whole(texts):
        tokenizer_inputs.extend(texts)
        return encode_whole(texts)

    monkeypatch.setattr(spy_encoder, "encode_whole", spy_encode_whole)
    return spy_encoder, tokenizer_inputs


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder(name).encode_texts(pa.array([text.encode() for text in texts]))
    assert list(map(unpacked, encoded.to_pylist())) == [
        ids_of(text, name) for text in texts
    ]


def test_trailing_whitespace_encoding_is_independent_of_next_text():
    texts = ["", "\n\n", "a", "", "b\n\n", "c", " ", "d"]
    encoded = encoder(PACKING_TOKENIZER).encode_texts(
        pa.array([text.encode() for text in texts])
    )
    assert list(map(unpacked, encoded.to_pylist())) == list(map(ids_of, texts))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_whitespace_before_special_token_is_not_split(name):
    texts = [
        "a\n\n<|endoftext|>b",
        "c\n",
        "\n<|endoftext|>",
        "d\xa0 <|endoftext|>",
        "e\n\n<p>",
    ]
    encoded = encoder(name).encode_texts(pa.array([text.encode() for text in texts]))
    assert list(map(unpacked, encoded.to_pylist())) == [
        ids_of(text, name) for text in texts
    ]


def test_cache_misses_are_batched_into_few_tokenizer_inputs(monkeypatch):
    spy_encoder, tokenizer_inputs = make_spy_encoder(monkeypatch)
    text = " ".join(f"café{i}€<|endoftext|>" for i in range(10_000))
    assert unpacked(
        spy_encoder.encode_texts(pa.array([text.encode()]))[0].as_py()
    ) == ids_of(text)
    assert len(tokenizer_inputs) < 200


def test_invalid_utf8_does_not_shift_token_ids_of_other_words(monkeypatch):
    spy_encoder, _ = make_spy_encoder(monkeypatch)
    # The corrupted text is synthetic test data.
    words = [
        b"one",
        b" t\xffwo",
        b" three",
        b" fo\xf0\x9f\x98",
        b" \x80five",
        b"",
        b" six",
    ]
    expected = [ids_of(word.decode(errors="replace")) for word in words]
    assert (
        list(map(unpacked, spy_encoder.encode(pa.array(words)).to_pylist())) == expected
    )


def test_rare_words_do_not_evict_frequent_words_from_cache(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_ENTRIES", 20)
    spy_encoder, tokenizer_inputs = make_spy_encoder(monkeypatch)
    rare_batches = [
        [b" rare%d" % n for n in range(start, start + 15)] for start in range(0, 90, 15)
    ]
    for words in [[b" often"], [b" often"], *rare_batches]:
        spy_encoder.encode(pa.array(words))
    tokenizer_inputs.clear()
    assert unpacked(spy_encoder.encode(pa.array([b" often"]))[0].as_py()) == ids_of(
        " often"
    )
    assert tokenizer_inputs == []


def test_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_ENTRIES", 20)
    caching_encoder = CachingEncoder(
        Path(tokenizer_path(PACKING_TOKENIZER)).read_text()
    )
    for start in range(0, 200, 5):
        text = " ".join(f"word{i}" for i in range(start, start + 10))
        assert unpacked(
            caching_encoder.encode_texts(pa.array([text.encode()]))[0].as_py()
        ) == ids_of(text)
    assert len(caching_encoder._recent) + len(caching_encoder._older) <= 40


def test_rejects_context_dependent_tokenizer(no_docs, tmp_path):
    unsupported_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    unsupported_tokenizer.normalizer = normalizers.Prepend("x")
    unsupported_tokenizer.save(f"{tmp_path}/joining.json")
    with pytest.raises(ValueError, match="independently"):
        count_tokens(no_docs, f"{tmp_path}/joining.json")


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_token_count_table_matches_only_stored_keys(size):
    keys = pa.array([b"%d" % i for i in range(2000)])
    counts = TokenCountTable(keys[:size], np.arange(size)).lookup(keys)
    assert counts.tolist() == [*range(size), *[-1] * (2000 - size)]


def test_token_counts_query_matches_tokenizer(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    counts = [
        (d.doc_id, len(d.text.encode()), len(ids_of(d[1], COUNTING_TOKENIZER)))
        for d in docs
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert collect_rows(queries.token_counts(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("entries", [0, 50])
def test_counts_edge_case_rows_without_shuffle_for_any_table_size(
    odd_docs, odd_rows, entries
):
    counts_df = count_tokens(
        odd_docs, tokenizer_path(COUNTING_TOKENIZER), table_entries=entries
    )
    expected = [
        (row[0], "mine", len(ids_of(row[1], COUNTING_TOKENIZER))) for row in odd_rows
    ]
    assert collect_rows(counts_df.select("doc_id", "result", "n_tokens")) == sort_rows(
        expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_building_token_count_table_avoids_full_scan(spark):
    docs_df = spark.range(10**9).selectExpr(
        "if(id > 9999, raise_error('too far'), 'word') AS text"
    )
    assert (
        "n_tokens" in count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER)).columns
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in length_counts.items())
    )
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert selected <= Counter(length_counts)


def test_documents_are_split_only_to_reduce_padding():
    def pack_lengths(lengths, max_slack):
        documents = [
            packing.Piece(0, 0, length, 0, bytes(4 * length)) for length in lengths
        ]
        return [
            [p.length for p in s]
            for s in packing.pack_sequences(documents, 100, max_slack, 5000)
        ]

    assert pack_lengths([50, 40, 30, 30, 30, 20], 0) == [[50, 20, 30], [40, 30, 30]]
    assert pack_lengths([60] * 5, 100) == [[60]] * 5
    assert list(map(sum, pack_lengths([60] * 5, 0))) == [100] * 3
    lengths = Random(5).choices(range(1, 100), k=3000)
    sequences = pack_lengths(lengths, 2)
    assert min(map(sum, sequences[:-1])) >= 98 and sum(map(sum, sequences)) == sum(
        lengths
    )
    assert sum(map(len, sequences)) < 1.15 * len(lengths)


def test_packing_query_covers_each_token_once_with_little_padding(spark, sample_dir):
    pieces = (
        queries.packed_pieces(spark, sample_dir).orderBy("doc_id", "start").collect()
    )
    docs = read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {doc.doc_id: [*ids_of(doc.text), 0] for doc in docs}
    offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        token_ids = ids_by_doc[piece.doc_id][piece.start : offsets[piece.doc_id]]
        assert piece.ids_crc32 == crc32(np.array(token_ids, "<u4").tobytes())
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_through_packing(odd_docs, odd_rows):
    path = tokenizer_path(PACKING_TOKENIZER)
    packed_df = packing.pack_documents(odd_docs, path, capacity=300, pool_tokens=1000)
    pieces = packed_df.coalesce(1).collect()
    assert sorted(pieces, key=str) == sorted(packed_df.collect(), key=str)
    assert max(sequence_lengths(pieces)) == 300
    sequences = {}
    for row in packing.assemble_sequences(packed_df, capacity=300, pad_id=7).collect():
        sequences[row.sequence_id] = unpacked(row.token_ids)
        padding = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert sequences[row.sequence_id][row.n_tokens :] == [7] * padding
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.row_id, piece.doc_id] += token_ids
    actual = sort_rows((doc_id, ids) for (_, doc_id), ids in restored.items())
    assert actual == sort_rows((row[0], [*ids_of(row[1]), 0]) for row in odd_rows)


def test_empty_input_produces_no_counts_or_pieces(no_docs):
    assert count_tokens(no_docs, tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    assert (
        packing.pack_documents(no_docs, tokenizer_path(PACKING_TOKENIZER)).collect()
        == []
    )
