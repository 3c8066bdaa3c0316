"""Byte-pair encoding (BPE) and decoding of a corpus, using speculative tokenization with verification.

A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes (Berglund and
van der Merwe 2023). The encoder runs a vectorized greedy longest match over a batch's uncached words, validates all
adjacent pairs at once, and falls back to rule-by-rule merging only for words with an invalid pair.

Encoding and decoding each take one scan and no shuffle. The vocabulary is broadcast; its size doesn't depend on the
corpus.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from tripstats.llm.arrays import (
    get_binary_buffers,
    to_binary_array,
    concat_ranges,
    iter_text_slices,
)
from tripstats.llm.bpe_vocabulary import (
    NOT_FOUND,
    Vocabulary,
    are_tokens_compatible,
    look_up,
    pair_key,
    find_reachable_tokens,
    build_lookup_table,
)
from tripstats.llm.frames import restore_input_columns, alias_input_columns
from tripstats.llm.word_memo import WordCache

_UNSEEN, _LETTER, _NUMBER, _MARK, _BLANK = range(5)
# English contraction suffixes that are split into separate words after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Greedy matching restarts after this many bytes, so one huge word can't dictate the number of vectorized steps.
_PROPOSAL_BYTES = 256
# Words up to this size that fail validation use the vectorized merge. It is quadratic, so longer words use a heap.
_SHORT_WORD_BYTES = 128
_BATCH_BYTES = 2**22


def encode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32 values) and ``n_tokens``.

    The ids match those of the ``tokenizers`` library without surrounding special tokens; an added token that appears
    literally in the text is encoded as its id. Null text is treated as empty, and invalid UTF-8 as U+FFFD. Only
    ``text`` is read, so null ids and duplicate rows need no special handling. Text is never truncated, and a word of
    n bytes takes O(n log n) steps.
    """
    # Workers reuse a broadcast value across tasks, so it also caches the encoder built from it.
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"vocabulary": tuple(vocabulary)}
    )

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(
                Vocabulary(*broadcast.value["vocabulary"])
            )
        encoder = broadcast.value["encoder"]
        return pa.concat_arrays(
            [
                encoder.encode(chunk)
                for _, chunk in iter_text_slices(texts, _BATCH_BYTES)
            ]
        )

    encoded_df = alias_input_columns(
        df, token_ids=encode(make_valid_utf8("text").cast("binary"))
    )
    return restore_input_columns(
        encoded_df,
        df,
        token_ids="token_ids",
        n_tokens=expr("octet_length(token_ids) DIV 4"),
    )


def decode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``text`` column.

    Null ``token_ids`` decode to an empty string. Unknown ids and an incomplete trailing id are skipped. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        pa.array([*vocabulary.spellings, b""])
    )

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(token_ids)
        tokens = broadcast.value.take(
            np.minimum(data.view("<u4"), len(broadcast.value) - 1)
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets // 4, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    complete_ids = expr(
        "substring(coalesce(token_ids, X''), 1, 4 * (zeroifnull(octet_length(token_ids)) DIV 4))"
    )
    return restore_input_columns(
        alias_input_columns(df, text=decode(complete_ids)), df, text="text"
    )


class _Encoder:
    """Per-worker BPE encoder that reuses its token trie, character classes and word cache across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.memo = vocabulary, WordCache(self._encode_words)
        self.classes = np.full(0x110000, _UNSEEN, np.uint8)
        added_tokens = sorted(
            (text.decode() for text in vocabulary.added), key=len, reverse=True
        )
        self.added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        merges = zip(
            vocabulary.ranks.tolist(),
            vocabulary.lefts.tolist(),
            vocabulary.rights.tolist(),
        )
        self.rules = {
            (left, right): (rank, token)
            for token, (rank, left, right) in enumerate(merges)
            if rank >= 0
        }
        self.made_by_rank = np.argsort(vocabulary.ranks)[
            np.count_nonzero(vocabulary.ranks < 0) :
        ]

        children, token_by_node = {}, {}
        for token in find_reachable_tokens(vocabulary):
            node = 0
            for byte in vocabulary.spellings[token]:
                node = children.setdefault(pair_key(node, byte), len(children) + 1)
            token_by_node[node] = token
        self.children = build_lookup_table(
            np.array(list(children)), np.array(list(children.values()))
        )
        self.token_at = np.array(
            [token_by_node.get(node, -1) for node in range(len(children) + 1)]
        )

    def encode(self, texts: list[bytes]) -> pa.BinaryArray:
        """Encode each text as packed four-byte token ids."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.append(data & 0xC0 != 0x80, True)
        is_boundary[is_boundary.copy()] = self._word_bounds(
            [text.decode() for text in texts]
        )
        offsets = np.flatnonzero(is_boundary)
        ids = self.memo.ids_of(to_binary_array(data, offsets))
        first_words = np.searchsorted(offsets, np.cumsum([0, *map(len, texts)]))
        return to_binary_array(
            ids.flatten().to_numpy().astype("<u4", copy=False),
            ids.offsets.to_numpy()[first_words],
        )

    def _word_bounds(self, texts: list[str]) -> np.ndarray:
        """Return a mask of word starts over the characters of the concatenated texts, plus the end position.

        A word is an added token, a contraction, or a run of letters, numbers, symbols or whitespace. The last
        whitespace character before another word is split off, or becomes that word's prefix if it is a space.
        """
        code_points = np.frombuffer(
            "".join([*texts, "\0\0\0"]).encode("utf-32-le"), "<u4"
        )
        classes = self._classes_of(code_points)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_forced_split, in_added_token = np.zeros((2, code_points.size), bool)
        is_forced_split[text_starts] = True
        for start, text in zip(text_starts, texts):
            for match in self.added.finditer(text):
                is_forced_split[start + match.start()] = is_forced_split[
                    start + match.end()
                ] = True
                in_added_token[start + match.start() + 1 : start + match.end()] = True

        is_start = is_forced_split | (classes != np.roll(classes, 1))
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & is_start[1:] & ~is_forced_split[1:]
        )
        is_start[last_whitespace], is_start[last_whitespace + 1] = True, code_points[
            last_whitespace
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            pos = apostrophes[:, None] + 1 + np.arange(len(suffix))
            pos = pos[
                (
                    (code_points[pos] == list(suffix.encode())) & ~is_forced_split[pos]
                ).all(axis=1)
            ]
            is_start[pos], is_start[pos[:, -1] + 1] = False, True
        return (is_start & ~in_added_token)[: text_starts[-1] + 1]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the ``tokenizers`` library, since classes vary between Unicode versions."""
        splitter = ByteLevel(add_prefix_space=False)
        for code in np.unique(
            code_points[self.classes[code_points] == _UNSEEN]
        ).tolist():
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _MARK))
            matches = (
                kind
                for probe, kind in probes
                if len(splitter.pre_tokenize_str(probe + chr(code))) == 1
            )
            self.classes[code] = next(matches, _BLANK)
        return self.classes[code_points]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_binary_buffers(words)
        token_by_pos = self._longest_matches(data, offsets)
        positions = np.flatnonzero(token_by_pos >= 0)
        tokens = token_by_pos[positions]
        word_idx = np.searchsorted(offsets, positions, "right") - 1
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = are_tokens_compatible(
            self.vocabulary,
            tokens[pairs],
            tokens[pairs + 1],
            np.full(pairs.size, NOT_FOUND),
        )
        failed = np.unique(word_idx[pairs[~is_valid]])
        lengths = np.diff(offsets)

        short_idx = failed[lengths[failed] <= _SHORT_WORD_BYTES]
        long_idx = failed[lengths[failed] > _SHORT_WORD_BYTES]
        positions = concat_ranges(offsets[short_idx], lengths[short_idx])
        token_by_pos[positions] = self._merged_together(
            data[positions], lengths[short_idx]
        )
        is_added = pc.is_in(
            words, pa.array(list(self.vocabulary.added), pa.binary())
        ).to_numpy(zero_copy_only=False)
        for i in np.union1d(long_idx, np.flatnonzero(is_added)):
            ids = list(self._merged(words[i].as_py()))
            token_by_pos[offsets[i] : offsets[i + 1]] = ids + [-1] * (
                lengths[i] - len(ids)
            )
        positions = np.flatnonzero(token_by_pos >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets),
            token_by_pos[positions].astype(np.uint32),
        )

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match token starting at each byte, or -1, using a vectorized trie traversal."""
        n_chunks = -(-np.diff(offsets) // _PROPOSAL_BYTES)
        starts = np.repeat(offsets[:-1], n_chunks) + _PROPOSAL_BYTES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        ends, token_by_pos = np.append(starts[1:], data.size), np.full(data.size, -1)
        while starts.size:
            active, nodes, pos, match_ends = (
                np.arange(starts.size),
                np.zeros_like(starts),
                starts,
                starts.copy(),
            )
            while active.size:
                nodes = look_up(self.children, pair_key(nodes, data[pos]))
                active, nodes, pos = (
                    values[nodes != NOT_FOUND] for values in (active, nodes, pos + 1)
                )
                found = self.token_at[nodes] >= 0
                token_by_pos[starts[active[found]]], match_ends[active[found]] = (
                    self.token_at[nodes[found]],
                    pos[found],
                )
                active, nodes, pos = (
                    values[pos < ends[active]] for values in (active, nodes, pos)
                )
            starts, ends = match_ends[match_ends < ends], ends[match_ends < ends]
        return token_by_pos

    def _merged_together(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact BPE token starting at each byte, or -1. Each iteration applies one merge per word."""
        tokens = self.vocabulary.byte_ids[data]
        positions = np.arange(data.size)
        no_merge_rank = self.made_by_rank.size

        def get_merge_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.minimum(
                look_up(self.vocabulary.merges, pair_key(tokens[left], tokens[right])),
                no_merge_rank,
            )

        ranks = get_merge_ranks(positions, np.roll(positions, -1))
        ranks[np.cumsum(lengths) - 1] = no_merge_rank
        while lengths.size:
            starts = np.cumsum(lengths) - lengths
            min_ranks, idx = np.divmod(
                np.minimum.reduceat(pair_key(ranks, np.arange(ranks.size)), starts),
                2**32,
            )
            can_merge = min_ranks < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            min_ranks, idx, starts, lengths = (
                values[can_merge] for values in (min_ranks, idx, starts, lengths)
            )
            tokens[positions[idx]], tokens[positions[idx + 1]] = (
                self.made_by_rank[min_ranks],
                -1,
            )
            ranks[idx], keep_mask[idx + 1] = no_merge_rank, False
            idx_with_prev = idx[idx > starts]
            idx_with_next = idx[idx + 2 < starts + lengths]
            ranks[idx_with_prev - 1] = get_merge_ranks(
                positions[idx_with_prev - 1], positions[idx_with_prev]
            )
            ranks[idx_with_next] = get_merge_ranks(
                positions[idx_with_next], positions[idx_with_next + 2]
            )
            positions, ranks, lengths = (
                positions[keep_mask],
                ranks[keep_mask],
                lengths - 1,
            )
        return tokens

    def _merged(self, word: bytes) -> Iterator[int]:
        """Encode one word with standard BPE: apply the lowest-rank merge, leftmost first, until none applies."""
        if word in self.vocabulary.added:
            return iter([self.vocabulary.added[word]])
        tokens = [None, *self.vocabulary.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (rule, pos)
            for pos, pair in enumerate(pairwise(tokens))
            if (rule := self.rules.get(pair))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self.rules.get((tokens[pos], tokens[right])) == rule:
                tokens[pos], tokens[right] = rule[1], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if next_rule := self.rules.get(
                        (tokens[left], tokens[next_pos[left]])
                    ):
                        heapq.heappush(heap, (next_rule, left))
        return (token for token in tokens if token is not None)
