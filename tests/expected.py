"""Brute-force reference implementations of the queries with no SQL definition, each named after its query."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import filterfalse, groupby, pairwise

from tests import plain
from tests.samples import read_rows


def number_lines(data_dir):
    return plain.parse_lines(plain.read_post_files(data_dir))


def load_token_table(data_dir):
    return [
        (line.id, word)
        for line in number_lines(data_dir)
        for word in plain.words(line.text)
    ]


def post_file_reports(data_dir):
    return _build_report_rows(number_lines(data_dir))


def word_count_report(data_dir, format_word=str):
    texts = plain.texts(number_lines(data_dir))
    counts = sorted(plain.word_counts(texts).items())
    report = plain.word_count_report(texts, format_word)
    return [
        (*count, *line)
        for count, line in zip(counts, enumerate(report, start=1), strict=True)
    ]


def word_count_report_ascii_folded(data_dir):
    return [
        (word, plain.fold(word), *rest)
        for word, *rest in word_count_report(data_dir, plain.fold)
    ]


def running_median_report(data_dir):
    medians = enumerate(
        _running_medians_by_line(number_lines(data_dir)).items(), start=1
    )
    return [(line.id, line_no, f"{median:.2f}") for line_no, (line, median) in medians]


def strict_run_per_file(data_dir):
    return [
        _summarize_file_strict(*file)
        for file in plain.read_post_files(data_dir).items()
    ]


def strict_failure_words(data_dir):
    occurrences = defaultdict(list)
    for line in number_lines(data_dir):
        for word in filterfalse(str.isascii, plain.words(line.text)):
            occurrences[word].append((line.file_path, line.line_no))
    return [
        (
            word,
            len(locations),
            *locations[0],
            f"word = {plain.fold(word)}, count = {len(locations)}",
            rank == 0,
        )
        for rank, (word, locations) in enumerate(sorted(occurrences.items()))
    ]


def reports_with_quarantine(data_dir):
    statuses = {
        line: plain.status(line.text)
        for line in number_lines(data_dir)
        if plain.words(line.text)
    }
    medians = _running_medians_by_line(
        line for line, status in statuses.items() if status == "ok"
    )
    return [(line.id, status, medians.get(line)) for line, status in statuses.items()]


def reports_per_folder(data_dir):
    def get_top_level_folder(line):
        return line.file_path.partition("/")[0] if "/" in line.file_path else ""

    lines_by_folder = groupby(
        sorted(number_lines(data_dir), key=get_top_level_folder),
        key=get_top_level_folder,
    )
    return [
        (folder, *row)
        for folder, lines in lines_by_folder
        for row in _build_report_rows(list(lines))
    ]


def word_count_upsert(data_dir):
    rows_by_word = {}
    for file in sorted(
        read_rows(data_dir, "post_files"), key=lambda file: file["landed_at"]
    ):
        lines = plain.parse_lines({file["file_path"]: file["file_bytes"]})
        for word, count in plain.word_counts(plain.texts(lines)).items():
            _, total, file_count, _ = rows_by_word.get(word, (word, 0, 0, None))
            rows_by_word[word] = (
                word,
                total + count,
                file_count + 1,
                file["landed_at"],
            )
    return rows_by_word.values()


def stream_word_count(data_dir):
    return plain.word_counts(plain.texts(number_lines(data_dir))).items()


def stream_running_median(data_dir):
    landed_at = {
        file["file_path"]: file["landed_at"]
        for file in read_rows(data_dir, "post_files")
    }
    medians = _running_medians_by_line(
        sorted(number_lines(data_dir), key=lambda line: landed_at[line.file_path])
    )
    return [(line.file_path, line.line_no, median) for line, median in medians.items()]


def word_count_after_ascii_fold(data_dir):
    return plain.word_counts(
        plain.fold(text or "") for text in plain.read_post_texts(data_dir)
    ).items()


def word_count_ascii_folded(data_dir):
    counts = plain.word_counts(plain.read_post_texts(data_dir))
    return [(word, plain.fold(word), count) for word, count in counts.items()]


def keyword_rank(data_dir):
    edges = [
        pair
        for text in plain.read_post_texts(data_dir)
        for pair in pairwise(plain.words(text))
    ]
    return plain.page_rank(edges, iterations=20)


def hashtag_groups(data_dir):
    baskets = list(map(plain.hashtags, plain.read_post_texts(data_dir)))
    roots = plain.components(plain.find_frequent_pairs(baskets))
    groups = defaultdict(Counter)
    for tag in (tag for basket in baskets for tag in basket):
        groups[roots.get(tag, tag)][tag] += 1
    return [
        (*tag, root, len(group), group.total())
        for root, group in groups.items()
        for tag in group.items()
    ]


def similar_words(data_dir):
    def cosine_similarity(left, right):
        return round(
            sum(
                left[context] * right[context] for context in left.keys() & right.keys()
            ),
            10,
        )

    vectors = _build_context_vectors(plain.read_post_texts(data_dir), window=2)
    terms = {
        row["term_id"]: row["term"] for row in read_rows(data_dir, "tracked_terms")
    }
    candidates = vectors.keys() - terms.values()
    rows = []
    for term_id, term in terms.items():
        scores = {
            word: cosine_similarity(vectors[word], vectors[term])
            for word in candidates
            if term in vectors
        }
        top_words = sorted(
            filter(scores.get, scores), key=lambda word: (-scores[word], word)
        )[:10]
        rows += [
            (term_id, term, rank, word, scores[word])
            for rank, word in enumerate(top_words, start=1)
        ]
    return rows


def _build_report_rows(lines):
    builders = {
        "word_count": plain.word_count_report,
        "running_median": plain.median_report,
    }
    return [
        (name, *line)
        for name, build in builders.items()
        for line in enumerate(build(plain.texts(lines)), 1)
    ]


def _running_medians_by_line(lines):
    posts = [line for line in lines if plain.words(line.text)]
    return dict(
        zip(
            posts,
            plain.running_medians(plain.unique_words(line.text) for line in posts),
            strict=True,
        )
    )


def _summarize_file_strict(path, content):
    lines = plain.parse_lines({path: content})
    if not lines:
        return (path, "empty", None, None, None, None, None)
    for error_status in ("non_ascii", "out_of_range"):
        if invalid_line_nos := [
            line.line_no for line in lines if plain.status(line.text) == error_status
        ]:
            return (path, error_status, invalid_line_nos[0], None, None, None, None)
    counts = plain.word_counts(plain.texts(lines))
    unique_word_counts = list(filter(None, map(plain.unique_words, plain.texts(lines))))
    median = (
        float(statistics.median(unique_word_counts)) if unique_word_counts else None
    )
    return (
        path,
        "ok",
        None,
        len(unique_word_counts),
        counts.total(),
        len(counts),
        median,
    )


def _build_context_vectors(texts, window):
    cooccurrences = defaultdict(Counter)
    for words in map(plain.words, texts):
        for pos, word in enumerate(words):
            cooccurrences[word].update(
                words[max(0, pos - window) : pos] + words[pos + 1 : pos + 1 + window]
            )
    smoothed = {word: counts.total() ** 0.75 for word, counts in cooccurrences.items()}
    total, vectors = sum(smoothed.values()), {}
    for word, counts in cooccurrences.items():
        scale = total / max(counts.total(), 1)
        weights = {
            context: math.log(n * scale / smoothed[context]) * math.log1p(n)
            for context, n in counts.items()
        }
        positive_weights = {
            context: weight for context, weight in weights.items() if weight > 0
        }
        norm = math.hypot(*positive_weights.values())
        vectors[word] = {
            context: weight / norm for context, weight in positive_weights.items()
        }
    return vectors
