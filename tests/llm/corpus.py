"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    *(None, "", " \t", "\n\n", "?! 42", "x", " 　"),
    *("İstanbul ẞtraße", "汉字没有空格", "😀 😀", "one\r\ntwo\r\n", "nul\x00byte"),
]


class TextGenerator(random.Random):
    """Generates random words and texts from an alphabet."""

    def words(
        self, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
    ) -> list[str]:
        return [
            "".join(self.choices(alphabet, k=self.randint(3, 7))) for _ in range(count)
        ]

    def text(self, count: int, *alphabet: str) -> str:
        return " ".join(self.words(count, *alphabet))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_dataframe(
    spark: SparkSession, rows: Iterable, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a checkpointed DataFrame with the rows spread across multiple partitions."""
    return spark.createDataFrame(list(rows), schema).checkpoint()


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Enumerate the texts and edge cases, then add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (2, "another text under a used id"), (None, texts[0])]


def shingles(items: Sequence, width: int = 5) -> set[tuple]:
    starts = range(max(len(items) - width + 1, 1) if items else 0)
    return {tuple(items[start : start + width]) for start in starts}


def find_similar_pairs(
    sets: Sequence[set], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return index pairs of overlapping sets whose Jaccard similarity is at least ``threshold``."""
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (intersection_size := len(left & right))
        and intersection_size / (len(left) + len(right) - intersection_size)
        >= threshold
    ]


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
