"""Test encodings and token counts against the SentencePiece library for BPE and unigram models."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rimeway.llm import queries
from rimeway.llm.ragged import RaggedArray
from rimeway.llm.tokens.coding import decode, encode, encode_and_decode
from rimeway.llm.tokens.counts import (
    Trie,
    UnigramCounter,
    count_tokens,
    log_probabilities,
)
from rimeway.llm.tokens.model_file import BYTE, DEFAULT_MODEL, read_model
from rimeway.llm.tokens.transducer import PieceTransducer
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import (
    create_df,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)
from tests.support.work import get_executed_plan

TEXTS_STRATEGY = st.lists(
    st.text(
        st.characters(exclude_categories=["Cs"], exclude_characters="▁"), max_size=20
    )
    | st.text("aeinst -=.\r", max_size=150)
    | st.text(" =*", max_size=80),
    max_size=8,
)
# Ligatures, full-width and decomposed letters, control characters and whitespace to normalize.
NORMALIZATION_CHARS = (
    "aeAE \t\x01\xa0\xa8ﬁＡ½ｶﾞﷺ\u0301\u0323\u0302\u0344\u1100\u1161\u11a8\u200b"
)
FUZZ_SETTINGS = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def default_model_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"


def write_unigram_model(
    path: Path, adds_prefix=True, trims_blanks=False, with_bytes=True
) -> str:
    """Write a unigram model built from the default vocabulary and its unigram scores."""
    model = read_model()
    entries = [
        encode_proto_field(1, piece.replace(" ", "▁").encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for piece, score, kind in zip(
            model.pieces, log_probabilities(model), model.kinds
        )
        if with_bytes or kind != BYTE
    ]
    trainer_spec = encode_proto_field(2, bytes([0x18, 1, 0x98, 0x02, with_bytes]))
    normalizer_spec = encode_proto_field(
        3, bytes([0x18, adds_prefix, 0x20, trims_blanks])
    )
    path.write_bytes(
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )
    return str(path)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def unigram_library(tmp_path_factory) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=write_unigram_model(tmp_path_factory.mktemp("m") / "model")
    )


def to_lists(rows: RaggedArray) -> list[list[int]]:
    return [rows.values[a:b].tolist() for a, b in zip(rows.offsets, rows.offsets[1:])]


def test_shortest_path_encoding_matches_sentencepiece_bpe(library):
    transducer = PieceTransducer(read_model())

    @FUZZ_SETTINGS
    @given(TEXTS_STRATEGY)
    def check(texts):
        ids = transducer.encode(pa.array(texts, pa.string()))
        assert to_lists(ids) == [library.encode(text) for text in texts]
        assert transducer.decode(ids).to_binary().cast(pa.string()).to_pylist() == texts

    check()


@pytest.mark.parametrize("adds_prefix", [False, True])
@pytest.mark.parametrize("trims_blanks", [False, True])
def test_unigram_matches_sentencepiece_for_each_normalizer_config(
    tmp_path, adds_prefix, trims_blanks
):
    path = write_unigram_model(tmp_path / "model", adds_prefix, trims_blanks)
    library = SentencePieceProcessor(model_file=path)
    model = read_model(path)
    transducer = PieceTransducer(model)
    counter = UnigramCounter(model)

    @FUZZ_SETTINGS
    @given(TEXTS_STRATEGY)
    def check(texts):
        strings = pa.array(texts, pa.string())
        expected = [library.encode(text) for text in texts]
        ids = transducer.encode(strings)
        assert to_lists(ids) == expected
        assert counter.count(strings)["n_tokens"].tolist() == list(map(len, expected))
        decoded = transducer.decode(ids).to_binary().cast(pa.string()).to_pylist()
        assert decoded == [library.decode(token_ids) or "" for token_ids in expected]

    check()


def write_charsmap_model(
    path: Path, rule_name: str, base_path: str, trims_blanks: bool = True
) -> str:
    """Copy the model at `base_path`, appending a built-in charsmap (the last protobuf value wins)."""
    charsmap = SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    whitespace_spec = encode_proto_field(
        3, bytes([0x18, True, 0x20, trims_blanks, 0x28, True])
    )
    path.write_bytes(Path(base_path).read_bytes() + charsmap + whitespace_spec)
    return str(path)


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trims_blanks", [False, True])
def test_charsmap_normalization_matches_sentencepiece(tmp_path, rules, trims_blanks):
    path = write_charsmap_model(
        tmp_path / "model", rules, default_model_path(), trims_blanks
    )
    library = SentencePieceProcessor(model_file=path)
    transducer = PieceTransducer(read_model(path))
    assert library.encode("ﬁｎe") == library.encode("fine")

    @FUZZ_SETTINGS
    @given(
        TEXTS_STRATEGY
        | st.lists(st.text(NORMALIZATION_CHARS, max_size=12), max_size=30)
    )
    def check(texts):
        ids = transducer.encode(pa.array(texts, pa.string()))
        assert to_lists(ids) == [library.encode(text) for text in texts]

    check()


def test_edge_case_rows_with_charsmap_normalization(spark, tmp_path):
    rows = [*make_edge_case_rows(), (99, NORMALIZATION_CHARS * 50)]

    def encode_with_library(path: str) -> list[tuple]:
        library = SentencePieceProcessor(model_file=path)
        return sort_rows((key, library.encode(text or "")) for key, text in rows)

    bpe = write_charsmap_model(tmp_path / "bpe", "nmt_nfkc", default_model_path())
    encoded = collect_sorted_rows(encode(documents(spark, rows), bpe), "doc_id", "ids")
    assert [(key, ids or []) for key, ids in encoded] == encode_with_library(bpe)

    unigram = write_charsmap_model(
        tmp_path / "unigram", "nmt_nfkc", write_unigram_model(tmp_path / "plain")
    )
    counts = collect_sorted_rows(
        count_tokens(documents(spark, rows), unigram), "doc_id", "n_tokens"
    )
    assert counts == [(key, len(ids)) for key, ids in encode_with_library(unigram)]


def test_edge_case_rows_round_trip(spark, library):
    rows = [*make_edge_case_rows(), (99, "marked▁word")]
    docs = documents(spark, rows)
    expected = []
    for key, text in rows:
        ids = None if text is None else library.encode(text)
        decoded = text and text.replace("▁", " ")
        expected.append((key, ids, len(ids or []), decoded, decoded == text))
    assert collect_sorted_rows(encode_and_decode(docs)) == sort_rows(expected)
    assert collect_sorted_rows(decode(encode(docs))) == sort_rows(
        (row[0], row[3]) for row in expected
    )


def test_batch_with_very_long_and_short_words(library, unigram_library):
    letters = "".join(random.Random(0).choices("aeinst", k=5_000))
    texts = [
        "short words",
        "a" * 300_001,
        "ab" * 700 + " " * 999 + "x",
        letters,
        letters + "ed",
    ]
    model, strings = read_model(), pa.array(texts)
    assert to_lists(PieceTransducer(model).encode(strings)) == library.encode(texts)
    counts = UnigramCounter(model).count(strings)["n_tokens"]
    # SentencePiece sums scores in single precision, so rounding can flip near ties in long texts.
    assert counts.tolist() == pytest.approx(
        list(map(len, unigram_library.encode(texts))), rel=2e-3
    )


def test_decode_handles_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("Hello you")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = enumerate(
        [[1, *hello_ids, 2], [invalid_byte_id], [0, None, -5, 2**31 - 1], [1], [], None]
    )
    decoded = collect_sorted_rows(
        decode(create_df(spark, "doc_id bigint, ids array<int>", rows))
    )
    assert decoded == list(enumerate(["Hello you", "�", " ⁇ " * 4, "", "", None]))


def test_count_tokens_handles_edge_cases_without_shuffle(spark, unigram_library):
    counts_df = count_tokens(documents(spark, make_edge_case_rows()))
    expected = [
        (key, len(unigram_library.encode(text or "")))
        for key, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_log_probability_is_sum_of_piece_scores(unigram_library):
    text = "Unbelievably, it rained."
    counts = UnigramCounter(read_model()).count(pa.array([text]))
    scores = map(unigram_library.get_score, unigram_library.encode(text))
    assert (counts["n_pretokens"][0], counts["log_probability"][0]) == (5, sum(scores))


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie(RaggedArray.of_strings(pa.array(["tea", "to", "ten", "te", "a"])))
    assert bytes(trie.label[1:].tolist()) == b"ateoan"
    assert trie.terminal.tolist() == [5, 4, 6, 3, 1]


def test_tokenization_on_sample_data(spark, sample_dir, library, unigram_library):
    docs = read_raw_rows(sample_dir, "documents", "doc_id", "text")
    encoded = collect_sorted_rows(
        queries.piece_ids(spark, sample_dir), "doc_id", "ids", "decoded", "lossless"
    )
    assert encoded == sorted(
        (key, library.encode(text), text, True) for key, text in docs
    )
    counts = collect_sorted_rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert counts == sorted(
        (key, len(unigram_library.encode(text))) for key, text in docs
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        read_model(write_unigram_model(tmp_path / "model", with_bytes=False))
