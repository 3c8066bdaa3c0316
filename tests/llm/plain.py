"""Naive reference implementations that compute the expected results for several tests."""

import hashlib
from collections import defaultdict

import numpy as np


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, smallest period) for every maximal periodic run, trying each lag at each position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_word_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def find_repeated_words(texts, window_size=46, overlap=4):
    """Return two sets of (doc_id, word index) for passages seen in an earlier text: exact, and exact or near matches.

    Each passage is compared with earlier candidates as a set of shingles, using a Jaccard threshold of 0.8. The ends
    of a near match may differ, so only the words from its first shared shingle to its last are included.
    """
    exact = set()
    near = set()
    postings = defaultdict(list)
    shingles_by_doc = {}
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        shingles = [
            hash(tuple(words[pos : pos + overlap + 1]))
            for pos in range(len(words) - overlap)
        ]
        shingles_by_doc[doc_id] = shingles
        for start in range(len(shingles) - window_size + 1):
            passage = shingles[start : start + window_size]
            if hash(tuple(passage)) in seen:
                exact.update(
                    (doc_id, start + pos) for pos in range(window_size + overlap)
                )
            elif sum(shingle in postings for shingle in set(passage)) >= 0.8 * len(
                set(passage)
            ):
                matched_shingles = _find_similar_passages(
                    passage, postings, shingles_by_doc
                )
                shared = [
                    pos
                    for pos, shingle in enumerate(passage)
                    if shingle in matched_shingles
                ]
                near.update(
                    (doc_id, start + pos)
                    for pos in shared and range(shared[0], shared[-1] + overlap + 1)
                )
        if not seen.issuperset(
            passage_hashes := [
                hash(tuple(shingles[i : i + window_size]))
                for i in range(len(shingles) - window_size + 1)
            ]
        ):
            seen.update(passage_hashes)
            for pos, shingle in enumerate(shingles):
                postings[shingle].append((doc_id, pos))
    return exact, near | exact


def _find_similar_passages(passage, postings, shingles_by_doc):
    """Return the shingles of earlier passages that are similar to ``passage``.

    Uses prefix filtering: any match must contain one of the rarest 20% of the passage's shingles.
    """
    query = set(passage)
    width = len(passage)
    matched_shingles = set()
    rarest = sorted(query, key=lambda shingle: len(postings.get(shingle, ())))[
        : len(query) // 5 + 1
    ]
    hits = (posting for shingle in rarest for posting in postings.get(shingle, ()))
    for doc_id, start in (
        (doc_id, start)
        for doc_id, pos in hits
        for start in range(max(pos - width + 1, 0), pos + 1)
    ):
        candidate = shingles_by_doc[doc_id][start : start + width]
        if len(candidate) == width and len(query.intersection(candidate)) >= 0.8 * len(
            query.union(candidate)
        ):
            matched_shingles.update(candidate)
            if all(
                shingle in matched_shingles for shingle in query if shingle in postings
            ):
                break
    return matched_shingles


def reference_trie(conversations):
    """Return one row per distinct conversation prefix. ``conversations`` maps each ID to its (role, text) turns."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids):
        children[node[:-1]].add(node)

    def build_row(node):
        subtree = [node]
        for subnode in subtree:
            subtree.extend(children[subnode])
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids[node] if len(conversations[cid]) == len(node)
        )
        return {
            "conv_id": conv_ids[node][0],
            "depth": len(node),
            "parent_conv_id": conv_ids[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids[node]),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[subnode] for subnode in subtree),
            "saved_tokens": sum(
                (len(conv_ids[subnode]) - 1) * len(subnode[-1][1])
                for subnode in subtree
                if subnode
            ),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }

    return [build_row(node) for node in conv_ids]
