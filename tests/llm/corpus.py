"""Synthetic text generators, test helpers and reference implementations of logic shared by several operators."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = (
    "count",
    "node",
    "root",
    "block",
    "bucket",
    "draw",
    "rank",
    "kind",
    "names",
    "_salt",
    "_input_0",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds share no word sequence of significant length."""
    rng = random.Random(seed)
    syllables = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo né rü sa ti".split()
    suffixes = [""] * 8 + [",", "."]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(n_words)
    )


def replace_word(text, index):
    words = text.split(" ")
    words[index] = f"changed{index}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_sample_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
