"""Tests for BPE against tiktoken and for sequence packing against the tokenizers library."""

import random
import sys
import unicodedata
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.support import data_folder, make_df, collect_sorted_rows
from yardmart.llm import queries, word_memo
from yardmart.llm.arrays import iter_block_slices
from yardmart.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from yardmart.llm.inputs import read_documents, tokenizer_file
from yardmart.llm.packing import pack_documents, write_buckets

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2009\u3000\x1c\x00'.-é©中😀1",
    "  ",
    "the",
    " of",
    "'s",
    "aaa",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]


def random_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def build_tiktoken_encoding(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_blocks_are_size_limited_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, None, "d"])
    assert [texts[block].to_pylist() for block in iter_block_slices(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        [None, "d"],
    ]


@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_token_ids_match_tiktoken(vocabulary, monkeypatch, memo_bytes):
    monkeypatch.setattr(word_memo, "_MEMO_BYTES", memo_bytes)
    chars = map(chr, range(sys.maxunicode))
    assigned_chars = [
        char for char in chars if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    long_words = ["a" * 9001, "-" * 5000, " " * 3000, "ha" * 4000]
    encode = vocabulary.encoder()
    reference_encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for texts in (
        random_texts(2000),
        ["", *long_words, *random_texts(50)],
        [f"a{char} {char}1" for char in assigned_chars[:13_000]],
        [""],
    ):
        assert encode(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("seed", range(30))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)}
    )
    tokens += [bytes([value]) for value in range(256)]
    random_vocab = Vocabulary.of(
        dict(zip(tokens, rng.sample(range(len(tokens)), len(tokens))))
    )
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(100)]
    expected = list(map(build_tiktoken_encoding(random_vocab).encode_ordinary, texts))
    assert random_vocab.encoder()(pa.array(texts)).to_pylist() == expected


def test_encode_decode_round_trips_edge_case_rows(vocabulary):
    texts = [None, "", "twice", "twice", "wört " * 100_000, *random_texts(20)]
    df = make_df(
        "text string, ids string, decoded int", [(text, "old", None) for text in texts]
    )
    restored = decode_ids(encode_texts(df, vocabulary), vocabulary).collect()
    assert sorted(row.decoded.decode() for row in restored) == sorted(
        text or "" for text in texts
    )
    assert all(row.decoded.decode() == (row.text or "") for row in restored)
    assert collect_sorted_rows(encode_texts(df.limit(0), vocabulary)) == []


def test_unknown_ids_decode_to_null(vocabulary):
    id_lists = [None, [None], [-1], [0, 10**7], [10**12], [], [0]]
    decoded_df = decode_ids(
        make_df("at int, ids array<long>", enumerate(id_lists)), vocabulary
    )
    assert [value for _, value in collect_sorted_rows(decoded_df, "at", "decoded")] == [
        *[None] * 5,
        b"",
        b"!",
    ]


def test_bpe_round_trip_query_matches_tiktoken(spark, vocabulary):
    sf_dir = data_folder("sf0.001")
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sf_dir)) == [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_sorted_rows(
            read_documents(spark, sf_dir), "doc_id", "text"
        )
    ]


def build_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_splits_documents_losslessly_into_power_of_two_sequences(name):
    texts = dict(enumerate([None, "", "word " * 30_000, *random_texts(300)]))
    df = make_df("doc_id long, text string", texts.items()).selectExpr(
        "*", "'x' AS length"
    )
    sequences = pack_documents(
        df.repartition(3), tokenizer_file(name), max_length=16
    ).collect()

    tokens_by_doc = defaultdict(list)
    lengths_by_doc = defaultdict(list)
    encode = build_reference_encoder(name)
    for seq in sorted(sequences):
        assert (
            seq.start == len(tokens_by_doc[seq.doc_id])
            and len(seq.ids) == 4 * seq.length
        )
        tokens_by_doc[seq.doc_id] += np.frombuffer(seq.ids, "<u4").tolist()
        lengths_by_doc[seq.doc_id, seq.doc_tokens].append(seq.length)
    assert tokens_by_doc == {doc_id: encode(text) for doc_id, text in texts.items()}
    for (_, total), lengths in lengths_by_doc.items():
        assert lengths == [16] * (total // 16) + [
            bit for bit in (8, 4, 2, 1) if total & bit
        ]

    sorted_sequences = sorted(sequences, key=lambda seq: (-seq.length, seq.slot))
    assert [seq.sequence_id for seq in sorted_sequences] == list(range(len(sequences)))
    assert {seq.length for seq in sequences if seq.slot == 0} == {1, 2, 4, 8, 16}


def test_packing_handles_edge_case_keys_and_empty_input(tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    df = make_df(
        "doc_id string, text string", [("a", "one"), ("a", "one"), (None, None)]
    )
    sequences_df = pack_documents(df, tokenizer_path)
    assert collect_sorted_rows(sequences_df, "doc_id", "length", "sequence_id") == [
        (None, 1, 2),
        ("a", 2, 0),
        ("a", 2, 1),
    ]
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length*")} == {
        "length=1",
        "length=2",
    }
    assert collect_sorted_rows(pack_documents(df.limit(0), tokenizer_path)) == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(df, tokenizer_path, max_length=1000)


def test_packed_sequences_query_matches_reference_tokenizer(spark):
    sf_dir = data_folder("sf0.001")
    encode = build_reference_encoder("byte_bpe_50k.json")
    tokens_by_doc = {
        doc_id: encode(text)
        for doc_id, text in collect_sorted_rows(
            read_documents(spark, sf_dir), "doc_id", "text"
        )
    }
    sequences = queries.packed_sequences(spark, sf_dir).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, tokens_by_doc.values()))
    for seq in sequences:
        expected_ids = np.array(
            tokens_by_doc[seq.doc_id][seq.start : seq.start + seq.length], "<u4"
        )
        assert (seq.ids_crc32, seq.offset) == (zlib.crc32(expected_ids), 0)
