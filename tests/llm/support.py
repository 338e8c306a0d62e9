"""Test data and brute-force helpers for the corpus tests. All texts are synthetic."""

import random
import re
import string

import duckdb

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " leading  and   trailing ",
    "no\u00a0break\u2003or\x85next\x1cline",
    "İstanbul ÄÖÜ straße ǅ e\u0301 \U0001f600 日本語のテキスト",
    "12345 !!! ### \u0301",
    "<s>special</s> <|endoftext|> <unk> ▁mark \x00 \ufffd",
    "a\r\nb\r\n\r\nb\n\n\nb",
    "x" * 5000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_MAP) if lower else text
    )


def prose(
    seed,
    n_words,
    syllables=("ta", "ri", "mo", "ne", "lu", "ska", "pe", "do", "vi", "an"),
):
    """Generate a text of ``n_words`` random words built from the given syllables."""
    rng = random.Random(seed)
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with ids starting at 0."""
    return create_df(
        spark,
        [(i, text, "en", "web") for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def run_documents_sql(sql, docs):
    """Run a DuckDB query with ``docs`` registered as ``documents`` and return the rows."""
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.sql(sql).fetchall()
