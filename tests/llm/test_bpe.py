import json
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.normalizers import NFC

from ordertide.llm import queries, tokenizing
from ordertide.llm.bpe import BpeCodec, decode_documents, encode_documents
from ordertide.llm.bpe_merges import MergeTable
from ordertide.llm.queries import BYTE_LEVEL_TOKENIZER, WORD_TOKENIZER
from ordertide.llm.tokenizing import build_library_encoder
from tests.compare import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    prose,
)

pytestmark = pytest.mark.usefixtures("tokenizer_files")

PIECES = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "'s",
    "'",
    "the",
    "Ing",
    "7",
    "!",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def tokenizer(request):
    return load_reference_tokenizer(request.param)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return BpeCodec(tokenizer.to_str())


@pytest.fixture(scope="module")
def encoders(tokenizer, codec):
    return codec.encoder(), build_library_encoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150)
@given(batch=st.lists(texts, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer(tokenizer, encoders, batch):
    for encoder in encoders:
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            encode_token_ids(tokenizer, t) for t in batch
        ]


@given(
    batch=st.lists(
        st.lists(st.integers(0, 51_000), max_size=12), min_size=1, max_size=5
    )
)
def test_decode_matches_reference_tokenizer(tokenizer, codec, batch):
    decoded = codec.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == tokenizer.decode_batch(
        batch, skip_special_tokens=False
    )


@pytest.mark.parametrize("lower_case", [True, False])
def test_word_splitter_matches_reference_on_short_ascii_texts(lower_case):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    if not lower_case:
        reference.normalizer = NFC()
    split = tokenizing.build_word_splitter(reference)
    pairs = map("".join, product(map(chr, range(128)), repeat=2))
    for text in (
        template.format(pair)
        for pair in pairs
        for template in ("{}", "a'{}b", "!{}'LL")
    ):
        words = reference.pre_tokenizer.pre_tokenize_str(
            reference.normalizer.normalize_str(text)
        )
        assert split(text) == [word for word, _ in words]


def apply_merges_naively(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[p], n) for n, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], merges[rank][2], *word[position + 2 :]]
    return word


@st.composite
def tiny_merges(draw):
    """Generate merges over two symbols, where overlaps and unreachable tokens are common."""
    pair_to_token = {}
    for _ in range(draw(st.integers(1, 14))):
        known_tokens = st.integers(0, len(pair_to_token) + 1)
        pair_to_token.setdefault(
            (draw(known_tokens), draw(known_tokens)), len(pair_to_token) + 2
        )
    return [(*pair, token) for pair, token in pair_to_token.items()]


@settings(max_examples=200)
@given(
    merges=tiny_merges(),
    words=st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=20), min_size=1, max_size=8
    ),
)
def test_speculative_encoding_matches_naive_bpe(merges, words):
    words = [*words, words[0] * 70]
    encoded = MergeTable([0, 1], merges).encode(
        np.concatenate(words), np.array([*map(len, words)])
    )
    assert encoded.to_pylist() == [apply_merges_naively(word, merges) for word in words]


@given(merges=tiny_merges())
def test_compatibility_check_has_no_false_positives_or_negatives(merges):
    symbols = {0: [0], 1: [1]}
    for left, right, token in merges:
        symbols[token] = symbols[left] + symbols[right]
    tokens = [
        t
        for t, w in symbols.items()
        if len(w) < 20 and apply_merges_naively(w, merges) == [t]
    ]
    pairs = [(a, b) for a in tokens for b in tokens]
    expected = [
        apply_merges_naively(symbols[a] + symbols[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert (
        MergeTable([0, 1], merges).compatible(*np.array(pairs).T).tolist() == expected
    )


def test_falls_back_to_merging_only_when_speculation_fails(monkeypatch):
    # "bc" has higher merge priority than "ab", so the greedy ab + c is wrong but ab + a is correct.
    table = MergeTable([0, 1, 2], [(1, 2, 3), (0, 1, 4)])
    merge_calls = []
    original_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda *a: merge_calls.append(a[0].tolist()) or original_merge(*a),
    )
    encoded = table.encode(np.array([0, 1, 0, 0, 1, 2]), np.array([3, 3]))
    assert (encoded.to_pylist(), merge_calls) == ([[4, 0], [0, 3]], [[0, 1, 2]])


def test_full_cache_does_not_affect_encoding(tokenizer, codec, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = codec.encoder()
    for text in (prose(seed, 300) for seed in range(4)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_token_ids(tokenizer, text)
        ]


def test_skips_splitting_when_it_would_change_tokenization():
    definition = json.loads(load_reference_tokenizer(BYTE_LEVEL_TOKENIZER).to_str())
    definition["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    definition["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    custom_tokenizer = tokenizing.load_tokenizer(json.dumps(definition))
    encoded = (
        BpeCodec(custom_tokenizer.to_str()).encoder().encode(pa.array(EDGE_CASE_TEXTS))
    )
    assert encoded.to_pylist() == [
        encode_token_ids(custom_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_rejects_tokenizer_with_dropout(tokenizer):
    definition = json.loads(tokenizer.to_str())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="no dropout"):
        BpeCodec(json.dumps(definition))


def test_byte_level_round_trip_is_lossless(odd_docs):
    decoded = decode_documents(
        encode_documents(odd_docs, BYTE_LEVEL_TOKENIZER), BYTE_LEVEL_TOKENIZER
    )
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS])


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupt input: 0xFF is not a valid UTF-8 start byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_documents(docs, BYTE_LEVEL_TOKENIZER, decode=True).first().decoded
        == "a\ufffdb"
    )


def test_decode_skips_null_and_invalid_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, 64, -1])], "doc_id long, ids array<int>"
    )
    assert_rows(decode_documents(encoded, BYTE_LEVEL_TOKENIZER), [(1, ""), (2, "a")])


def test_handles_empty_input(no_docs):
    assert encode_documents(no_docs, WORD_TOKENIZER).collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = encode_token_ids(reference, text)
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in hash_inputs))
        )
    assert_rows(queries.bpe_round_trip(spark, str(tmp_path)), expected)
