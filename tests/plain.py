"""Brute-force, single-machine reference implementations used to validate the Spark jobs."""

import gzip
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations
from typing import NamedTuple

from tests.samples import read_rows


class Line(NamedTuple):
    id: int
    file_path: str
    line_no: int
    text: str


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def unique_words(text: str | None) -> int:
    return len(set(words(text)))


def hashtags(text: str | None) -> list[str]:
    return [word for word in words(text) if word.startswith("#") and len(word) > 1]


def word_counts(texts: Iterable[str | None]) -> Counter:
    return Counter(word for text in texts for word in words(text))


def fold(text: str) -> str:
    return re.sub(r"[^\x00-\x7f]", "", unicodedata.normalize("NFKD", text))


def status(text: str) -> str:
    if not text.isascii():
        return "non_ascii"
    return "out_of_range" if unique_words(text) > 840 else "ok"


def running_medians(values: Iterable[int]) -> list[float]:
    values = list(values)
    return [float(statistics.median(values[: end + 1])) for end in range(len(values))]


def word_count_report(
    texts: Iterable[str], spelling: Callable[[str], str] = str
) -> list[str]:
    counts = word_counts(texts)
    word_width = max(map(len, counts), default=0) + 1
    count_width = len(str(max(counts.values(), default=0))) + 1
    return [
        spelling(word).ljust(word_width) + str(counts[word]).rjust(4 + count_width)
        for word in sorted(counts)
    ]


def median_report(texts: Iterable[str]) -> list[str]:
    return [
        f"{median:.2f}"
        for median in running_medians(filter(None, map(unique_words, texts)))
    ]


def parse_lines(files: Mapping[str, bytes]) -> list[Line]:
    lines = []
    for path in sorted(files):
        content = gzip.decompress(files[path]) if path.endswith(".gz") else files[path]
        for line_no, line in enumerate(
            content.removeprefix(b"\xef\xbb\xbf").splitlines(), start=1
        ):
            lines.append(
                Line(len(lines) + 1, path, line_no, line.decode(errors="replace"))
            )
    return lines


def texts(lines: Iterable[Line]) -> list[str]:
    return [line.text for line in lines]


def read_post_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"] for row in read_rows(data_dir, "post_files")
    }


def read_unique_posts(data_dir: str) -> list[dict]:
    """Return posts deduplicated by ``post_id``, in arrival order."""
    posts = {row["post_id"]: row for row in read_rows(data_dir, "posts")}
    return sorted(posts.values(), key=lambda row: (row["received_at"], row["post_id"]))


def read_post_texts(data_dir: str) -> list[str | None]:
    return [row["post_text"] for row in read_unique_posts(data_dir)]


def components[Node: Hashable](edges: Iterable[tuple[Node, Node]]) -> dict[Node, Node]:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_frequent_pairs[Item: Hashable](
    baskets: Iterable[Iterable[Item]],
) -> list[tuple[Item, Item]]:
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    return [pair for pair, count in pair_counts.items() if count > 1]


def page_rank[Node: Hashable](
    edges: Iterable[tuple[Node, Node]], iterations: int
) -> list[tuple[Node, int, float]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15
            + 0.85 * sum(contributions[neighbour] for neighbour in neighbours[node])
            for node in scores
        }
    return [(node, len(neighbours[node]), score) for node, score in scores.items()]
