"""Distributional word similarity based on co-occurrence counts.

Each word is represented by a vector of its positive pointwise mutual information (PPMI) with every context word (Levy,
Goldberg and Dagan, 2015), and words are compared by cosine similarity. The vectors are sparse, so a term is only
compared with words that share a context with it.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod

from wordtide.functions.text import words
from wordtide.learning import descriptions
from wordtide.operators.key_matrix import ADDRESS_COLUMNS, KeyMatrix
from wordtide.operators.lookup import lookup
from wordtide.operators.ranking import top_n_per_group
from wordtide.plans.posts import texts
from wordtide.settings import KEYS_PER_BLOCK
from wordtide.storage.scratch import materialize, short_lived_shuffles


def similar_words(
    posts: DataFrame, terms: DataFrame, size: int = 10, window: int = 2
) -> DataFrame:
    """Rank the ``size`` most similar untracked words for each tracked term.

    No words or contexts are pruned. A term is omitted only if it shares no context with any untracked word.
    """
    with short_lived_shuffles(posts.sparkSession):
        matrix = KeyMatrix.of(
            texts(posts).withColumn("words", words("post_text")),
            "words",
            row_id="post_id",
        )
        vocabulary = matrix.keys.select(
            *ADDRESS_COLUMNS,
            _global_word_id(matrix).alias("number"),
            col("key").alias("word")
        )
        tracked = materialize(
            vocabulary.join(terms.select(col("term").alias("word")), "word", "semi")
        )
        positions = tracked.groupBy("shard").agg(collect_list("place").alias("tracked"))
        vectors = lookup(
            build_word_vectors(matrix, window),
            positions,
            ["shard"],
            spread_by=["shard"],
            how="left",
        )
        # Both sides are materialized and have a few large rows. Tasks read them directly, which avoids a shuffle.
        pairs = vectors.crossJoin(
            _build_term_indexes(vectors, matrix.shard_count).hint(
                "shuffle_replicate_nl"
            )
        )
        search = partial(
            descriptions.closest_words, size=size, shard_count=matrix.shard_count
        )
        nearest = materialize(
            pairs.mapInArrow(
                search, "term_number BIGINT, number BIGINT, similarity DOUBLE"
            )
        )
    ranked = top_n_per_group(
        nearest.join(vocabulary, "number"),
        ["term_number"],
        "similarity",
        "word",
        size,
        "word_rank",
    )
    ranked_with_terms = ranked.join(
        tracked.selectExpr("number AS term_number", "word AS term"), "term_number"
    )
    return terms.join(ranked_with_terms, "term").select(
        "term_id", "term", "word_rank", "word", "similarity"
    )


def build_word_vectors(posts: KeyMatrix, window: int) -> DataFrame:
    """Return a materialized table of each ``shard`` and its packed, L2-normalized word ``vectors``.

    A context is a word at most ``window`` positions away. Its PPMI is weighted more heavily as the co-occurrence count
    grows, because a single co-occurrence is weak evidence.
    """
    count_contexts = partial(descriptions.count_sightings, window=window)
    marginals = materialize(
        posts.sum_by_key(
            posts.keys.select(ADDRESS_COLUMNS), count_contexts, ["sightings"]
        ).drop("uses")
    )
    smoothed = F.pow("sightings", descriptions.CONTEXT_SMOOTHING)
    smoothed_total, id_span = marginals.agg(
        F.sum(smoothed), F.max(_global_word_id(posts)) + 1
    ).first()

    count_pairs = partial(
        descriptions.count_meetings, window=window, shard_count=posts.shard_count
    )
    cooccurrences = posts.map_blocks(
        marginals, count_pairs, "shard INT, meetings BINARY"
    ).repartitionById(posts.shard_count, "shard")
    build_vectors = partial(
        descriptions.describe_shard, span=id_span, smoothed_total=smoothed_total
    )
    return materialize(
        cooccurrences.mapInArrow(build_vectors, "shard INT, vectors BINARY")
    )


def _build_term_indexes(word_vectors: DataFrame, shard_count: int) -> DataFrame:
    """Build inverted indexes of the tracked term vectors by context, each sized to fit in one task."""
    extract_tracked = partial(descriptions.tracked_vectors, shard_count=shard_count)
    schema = "term_number BIGINT, size BIGINT, vector BINARY"
    term_vectors = materialize(
        word_vectors.filter("tracked IS NOT NULL").mapInArrow(extract_tracked, schema)
    )
    entry_count = term_vectors.agg(F.sum("size")).first()[0] or 1
    partition_count = math.ceil(
        entry_count / KEYS_PER_BLOCK.get(word_vectors.sparkSession)
    )
    partitioned = term_vectors.withColumn(
        "part", pmod(F.hash("term_number"), lit(partition_count))
    ).repartitionById(partition_count, "part")
    return materialize(
        partitioned.groupBy("part").applyInArrow(
            descriptions.index_by_context, "index BINARY"
        )
    )


def _global_word_id(posts: KeyMatrix) -> Column:
    return col("place").cast("long") * posts.shard_count + col("shard")
