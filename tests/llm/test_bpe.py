"""Tests for byte-level BPE encoding and decoding. The garbled texts are synthetic test data."""

import base64
import hashlib
import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_as_dicts
from tripstats.llm.bpe import decode_texts, encode_texts
from tripstats.llm.bpe_vocabulary import (
    NOT_FOUND,
    are_tokens_compatible,
    read_rank_file,
    read_vocabulary,
)
from tripstats.llm.jobs import BYTE_TOKENIZER_NAME, TOKENIZER_NAME, token_round_trips

# Pre-tokenization regex for byte-level BPE.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path(BYTE_TOKENIZER_NAME))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_NAME))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def assert_encoding_matches_library(tokenizer, docs, vocabulary):
    rows = collect_as_dicts(
        decode_texts(
            encode_texts(docs.withColumn("original", docs.text), vocabulary), vocabulary
        )
    )
    assert len(rows) == docs.count()
    for row in rows:
        ids = tokenizer.encode(row["original"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"], row["text"]) == (
            pack_token_ids(ids),
            len(ids),
            row["original"] or "",
        )
    return rows


def test_sample_round_trip_matches_library(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        hashes = {
            "ids_sha256": hashlib.sha256(pack_token_ids(ids)),
            "decoded_sha256": hashlib.sha256(decoded),
        }
        return {"doc_id": doc["doc_id"], "n_tokens": len(ids)} | {
            name: sha.hexdigest() for name, sha in hashes.items()
        }

    docs = read_sample_rows(sample_dir, "documents")
    assert_same_rows(
        collect_as_dicts(token_round_trips(spark, sample_dir)),
        [build_expected_row(doc) for doc in docs],
    )


def test_whitespace_contractions_and_added_tokens_match_library(
    documents, vocabulary, library
):
    rng = random.Random(1)
    fragments = [
        *"''' \n\t \x1c\x85　strevmldS1½!é漢🙂\0",
        "  ",
        "ll",
        "re",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts.append("".join(f"{chr(code_point)}'s" for code_point in code_points))
    assert_encoding_matches_library(
        library, documents(list(enumerate(texts))), vocabulary
    )


def test_edge_case_rows_and_long_inputs_match_library(documents, vocabulary, library):
    long_word = "".join(random.Random(2).choices("acgt", k=200_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, generate_text(1, 200_000)),
        (5, long_word),
    ]
    rows += [(6, "a" * 100_001), (7, " " * 9999), (8, "=" * 777)]
    assert_conflicting_columns_preserved(
        assert_encoding_matches_library(
            library, with_conflicting_columns(documents(rows)), vocabulary
        )
    )
    assert_encoding_matches_library(library, documents([(1, None)]), vocabulary)
    assert_encoding_matches_library(library, documents([]), vocabulary)


def test_adjacent_tokens_are_compatible_iff_they_reencode_to_same_pair(
    vocabulary, library
):
    rng = np.random.default_rng(3)
    alpha_ids = [
        token_id
        for token_id, text in enumerate(vocabulary.spellings[:1500])
        if text.isalpha()
    ]
    pairs = [
        rng.integers(0, 50_256, (2, 20_000)),
        rng.choice(alpha_ids, (2, 20_000)),
        [np.arange(5000)] * 2,
    ]
    left, right = np.hstack(pairs)
    words = (
        library.id_to_token(first) + library.id_to_token(second)
        for first, second in zip(left, right)
    )
    expected = [[token.id for token in library.model.tokenize(word)] for word in words]
    is_compatible = are_tokens_compatible(
        vocabulary, left, right, np.full(left.size, NOT_FOUND)
    )
    assert is_compatible.tolist() == [
        ids == [first, second] for ids, first, second in zip(expected, left, right)
    ]
    assert 0.05 < is_compatible.mean() < 0.95


def test_unreachable_tokens_are_not_emitted(documents, tmp_path):
    with open(get_tokenizer_path(BYTE_TOKENIZER_NAME), encoding="utf-8") as file:
        config = json.load(file) | {"added_tokens": []}
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["a", "a"],
        ["a", "aa"],
        ["abc", "c"],
        ["c", "ab"],
    ]
    tokens = [text for text in config["model"]["vocab"] if len(text) == 1] + [
        "".join(rule) for rule in merges
    ]
    config["model"] |= {
        "merges": merges,
        "vocab": {text: token_id for token_id, text in enumerate(reversed(tokens))},
    }
    (tmp_path / "small.json").write_text(json.dumps(config))
    texts = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    path = str(tmp_path / "small.json")
    assert_encoding_matches_library(
        Tokenizer.from_file(path),
        documents(list(enumerate(texts))),
        read_vocabulary(path),
    )


def test_decoding_arbitrary_ids_matches_library(frame, vocabulary, library):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(94, 256), 50_256, 50_257, 2**32 - 1], k=rng.randint(0, 6))
        for _ in range(2000)
    ]
    rows = [
        (pack_token_ids(ids), library.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ]
    rows += [(None, ""), (pack_token_ids([64]) + b"\1", "a")]
    decoded = decode_texts(
        frame(rows, "token_ids binary, expected string"), vocabulary
    ).collect()
    assert [row.text for row in decoded] == [row.expected for row in decoded]


def test_rank_file_encoding_matches_tiktoken(documents, sample_dir):
    path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    added_tokens = {"<|end|>": 50_256}
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "multi",
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    texts = [doc["text"] for doc in read_sample_rows(sample_dir, "documents")] + [
        "",
        "Привет, 世界! <|end|>مرحبا  🙂",
    ]
    vocabulary = read_rank_file(path, added_tokens)
    rows = decode_texts(
        encode_texts(documents(list(enumerate(texts))), vocabulary), vocabulary
    ).collect()
    assert {row.doc_id: (row.token_ids, row.text) for row in rows} == {
        doc_id: (pack_token_ids(encoding.encode(text, allowed_special="all")), text)
        for doc_id, text in enumerate(texts)
    }


def test_recovers_original_merges_from_rank_file(vocabulary):
    assert np.array_equal(
        read_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken")).merges,
        vocabulary.merges,
    )


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="token 256"):
        read_rank_file(str(tmp_path / "ranks"))


def test_untrusted_text_cannot_inject_added_tokens(documents, vocabulary):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_NAME))
    tokenizer.encode_special_tokens = True
    (row,) = assert_encoding_matches_library(
        tokenizer, documents([(1, "a<|endoftext|> b")]), vocabulary.for_untrusted_text()
    )
    assert tokenizer.token_to_id("<|endoftext|>") not in np.frombuffer(
        row["token_ids"], "<u4"
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        read_vocabulary(get_tokenizer_path(TOKENIZER_NAME))
