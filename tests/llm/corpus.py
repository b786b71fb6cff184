"""Small synthetic corpora and pure Python reference implementations of the operators."""

import re
from collections.abc import Iterable
from random import Random

from tests.build import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def random_words(seed: int, count: int) -> list[str]:
    """Generate a random word sequence that differs for each seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(count)
    ]


def text_of(*parts: Iterable[str]) -> str:
    """Join word sequences into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}
