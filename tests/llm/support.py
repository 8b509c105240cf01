"""Shared text and table helpers for the corpus tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from reelcart.llm.tables import SCHEMAS
from tests.support import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text with a different word sequence for each seed."""
    rng = Random(seed)
    syllables = "ka lo mi ne pu ra si to vu we".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_corpus_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir``, leaving those not in ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def reference_component_labels(
    ids: list[int], adjacency: list[list[bool]]
) -> list[int]:
    """Label each node with the smallest ID in its connected component, using depth-first search."""
    labels: dict[int, int] = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = ids[start]
                stack += [
                    neighbor
                    for neighbor, has_edge in enumerate(adjacency[node])
                    if has_edge
                ]
    return [labels[node] for node in range(len(ids))]
