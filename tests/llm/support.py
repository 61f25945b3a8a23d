"""Small test corpora and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  words\n",
    "it's  <|endoftext|>  we'll\n\n 12345 <|endoftext|>",
    "no\u00a0break\u2003wide\x1cfile\x85next\x00null",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字かな 😀😀",
    "x" * 3000,
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "spans",
    "words",
    "place",
    "start",
    "hash",
    "fingerprint",
    "kind",
    "a.b",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words. Long n-grams repeat only if the vocabulary is tiny."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary) + 100) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def create_corpus_df(
    spark: SparkSession, rows, add_conflicting_columns: bool = False
) -> DataFrame:
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def sliding_windows(items: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def find_repeated_word_positions(texts: list[list[str]], size: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that is repeated in the corpus."""
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, size))
    return [
        {
            i + j
            for i, ngram in enumerate(sliding_windows(text, size))
            if counts[ngram] > 1
            for j in range(size)
        }
        for text in texts
    ]


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(values, max_distance: int) -> set[frozenset[int]]:
    """Find connected components by brute force, linking values within ``max_distance`` bits."""
    clusters = {value: {value} for value in values}
    for a, b in combinations(clusters, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return set(map(frozenset, clusters.values()))


def group_conversation_turns(rows) -> dict[int, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    normalized_rows = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def build_trie_rows(conversations: dict[int, list]) -> list[tuple]:
    """Build a trie by inserting the conversations one at a time and return one row per node."""
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        current_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (current_id, turn) not in node_ids:
                node_ids[current_id, turn] = len(nodes)
                attrs = dict(above=current_id, depth=depth, n_words=len(words(turn[1])))
                nodes.append(SimpleNamespace(**attrs, members=[], ends=[], below=[]))
            current_id = node_ids[current_id, turn]
            nodes[current_id].members.append(conv_id)
        nodes[current_id].ends.append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        n_leaves = sum(child_leaves for child_leaves, _ in node.below) or 1
        words_saved = (
            sum(child_saved for _, child_saved in node.below)
            + (len(node.members) - 1) * node.n_words
        )
        parent = None if node.above is None else nodes[node.above]
        if parent:
            parent.below.append((n_leaves, words_saved))
        position = (node.members[0], node.depth, parent and parent.members[0])
        digest = sha256(",".join(node.ends).encode()).hexdigest()
        rows.append(
            (
                *position,
                len(node.members),
                len(node.below),
                n_leaves,
                words_saved,
                digest,
            )
        )
    return rows
