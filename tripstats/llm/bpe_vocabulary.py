"""Load a byte-level BPE vocabulary into arrays and check which tokens can be adjacent."""

import base64
import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Sentinel for a missing lookup key, and therefore the rank of a pair with no merge rule.
NOT_FOUND = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary and its merge rules.

    ``spellings``, ``ranks``, ``lefts`` and ``rights`` are indexed by token id. Tokens not produced by a merge have
    rank -1.
    """

    spellings: list[bytes]
    added: dict[bytes, int]
    byte_ids: np.ndarray
    ranks: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    # Two-row lookup table: each merge's ``pair_key`` in ascending order, and its rank.
    merges: np.ndarray

    def for_untrusted_text(self) -> "Vocabulary":
        """Return a copy that encodes added tokens as ordinary text, so that input can't inject boundary tokens."""
        return self._replace(added={})


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

    The tokenizer must be a plain byte-level BPE in which each merge creates a new token from earlier ones, as
    produced by training.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer(config)
    rules = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    )
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    return _build_vocabulary(config["model"]["vocab"], rules, added)


def read_rank_file(path: str, added: Mapping[str, int] | None = None) -> Vocabulary:
    """Load a vocabulary from a ``tiktoken`` rank file, which has a base64-encoded token and its id on each line.

    The file has no merge rules, so each token's rule is recovered by merging its bytes using earlier tokens. It also
    omits the ``added`` tokens and the pre-tokenizer: it must have been trained with standard byte-level BPE splitting.
    """
    alphabet = _build_byte_alphabet()
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ids = {
        "".join(alphabet[byte] for byte in base64.b64decode(text)): int(token)
        for text, token in lines
    }
    rules = (
        _find_last_merge(text, ids)
        for text in sorted(ids, key=ids.get)
        if len(text) > 1
    )
    return _build_vocabulary(ids, rules, added or {})


def _find_last_merge(text: str, ids: Mapping[str, int]) -> list[str]:
    parts = list(text)
    while len(parts) > 2:
        token, pos = min(
            (ids.get(left + right, NOT_FOUND), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if token > ids[text]:
            raise ValueError(f"token {ids[text]} isn't made of two earlier ones")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _build_vocabulary(
    ids: Mapping[str, int], rules: Iterable[Sequence[str]], added_ids: Mapping[str, int]
) -> Vocabulary:
    alphabet = _build_byte_alphabet()
    added = {text.encode(): token for text, token in added_ids.items()}
    if not ids.keys() >= set(alphabet):
        raise ValueError("the vocabulary lacks some single bytes")
    byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {
        token: text.translate(byte_decoder).encode("latin-1", "replace")
        for text, token in ids.items()
    }
    id_to_bytes |= {token: text for text, token in added.items()}
    size = max(id_to_bytes) + 1

    ranks, lefts, rights = np.full((3, size), -1)
    known_tokens = set(alphabet)
    for rank, (left, right) in enumerate(rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(f"merge {rank} doesn't make a new token from earlier ones")
        known_tokens.add(left + right)
        token = ids[left + right]
        ranks[token], lefts[token], rights[token] = rank, ids[left], ids[right]
    merges = build_lookup_table(pair_key(lefts, rights)[ranks >= 0], ranks[ranks >= 0])
    byte_ids = np.array([ids[character] for character in alphabet])
    return Vocabulary(
        [id_to_bytes.get(i, b"") for i in range(size)],
        added,
        byte_ids,
        ranks,
        lefts,
        rights,
        merges,
    )


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of integers below 2**31 into a single integer key."""
    return first << 32 | second


def build_lookup_table(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a sorted table for ``look_up`` from unique keys and their values."""
    order = np.argsort(keys)
    return np.column_stack(
        [np.stack([keys[order], values[order]]), [NOT_FOUND, NOT_FOUND]]
    )


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's value in a table from ``build_lookup_table``, or ``NOT_FOUND`` if the key is missing."""
    positions = np.searchsorted(table[0], keys)
    return np.where(table[0, positions] == keys, table[1, positions], NOT_FOUND)


def are_tokens_compatible(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
) -> np.ndarray:
    """Check, for each token pair, that no merge with a rank below ``rank_limit`` would cross the token boundary.

    The tokens' merges are undone in reverse order. At each step, the two tokens at the boundary must not have a merge
    that precedes the one just undone. If the same merge applies at two positions, the leftmost takes precedence.
    """
    is_compatible = np.ones(left.size, bool)
    pairs = np.arange(left.size)
    while pairs.size:
        crosses_boundary = (
            look_up(vocabulary.merges, pair_key(left, right)) < rank_limit
        )
        is_compatible[pairs[crosses_boundary]] = False
        is_pending = ~crosses_boundary & (
            np.maximum(vocabulary.ranks[left], vocabulary.ranks[right]) >= 0
        )
        pairs = pairs[is_pending]
        left = left[is_pending]
        right = right[is_pending]
        left_is_later = vocabulary.ranks[left] > vocabulary.ranks[right]
        rank_limit = np.where(
            left_is_later, vocabulary.ranks[left], vocabulary.ranks[right] + 1
        )
        left = np.where(left_is_later, vocabulary.rights[left], left)
        right = np.where(left_is_later, right, vocabulary.lefts[right])
    return is_compatible


def find_reachable_tokens(vocabulary: Vocabulary) -> set[int]:
    """Return the tokens that are the BPE encoding of their own bytes. Merging never produces any other token."""
    merged_tokens = np.argsort(vocabulary.ranks)[
        np.count_nonzero(vocabulary.ranks < 0) :
    ]
    lefts = vocabulary.lefts[merged_tokens]
    rights = vocabulary.rights[merged_tokens]
    is_compatible = are_tokens_compatible(
        vocabulary, lefts, rights, vocabulary.ranks[merged_tokens]
    )
    reachable = set(vocabulary.byte_ids.tolist())
    for token, left, right in np.column_stack([merged_tokens, lefts, rights])[
        is_compatible
    ].tolist():
        if left in reachable and right in reachable:
            reachable.add(token)
    return reachable


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping: visible characters map to themselves, the rest to code points from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
    ):
        raise ValueError(
            "the tokenizer is not a byte-level BPE with the standard split into words"
        )
    options = [
        (config, "normalizer"),
        (splitter, "add_prefix_space"),
        (model, "dropout"),
    ]
    options += [
        (model, name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    ]
    options += [
        (token, name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if unsupported := sorted({name for section, name in options if section.get(name)}):
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(unsupported)}"
        )
