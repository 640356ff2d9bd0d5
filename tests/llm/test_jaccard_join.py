import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from doseledger.llm import jaccard_join
from doseledger.llm.divide_skip import InvertedList, divide_skip
from doseledger.llm.jaccard_join import deduplicate_by_group, find_similar_groups
from doseledger.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from doseledger.operators.components import connected_components
from doseledger.sources.workspace import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    collect_sorted,
    run_duckdb_query,
)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        if roots[a] != roots[b]:
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force(docs, threshold, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    min_similarity = Fraction(str(threshold))
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if len(x & y) >= min_similarity * len(x | y)
    ]
    roots = find_component_roots([doc_id for doc_id, _ in docs], edges)
    return Counter(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, docs, threshold=0.75, shingle_size=5, **options):
    conflicting_columns_df = make_docs_df(spark, docs).withColumns(
        {"id": lit("x"), "size": lit(0)}
    )
    actual = find_similar_groups(
        conflicting_columns_df, threshold, shingle_size, **options
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(docs, threshold, shingle_size)


def generate_near_duplicates(seed, num_docs):
    """Generate documents by randomly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(base_seed, 60).split() for base_seed in range(4)]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = generate_prose(
                rng.randrange(30), rng.randrange(4)
            ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(-num_docs, num_docs), num_docs), map(" ".join, texts))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 25), min_size=1), st.integers(1, 4)),
        max_size=12,
    ),
    st.integers(1, 15),
)
def test_divide_skip_matches_brute_force_count(weighted_postings, threshold):
    inverted_lists = [
        InvertedList(tuple(sorted(doc_ids)), weight)
        for doc_ids, weight in weighted_postings
    ]
    actual = divide_skip(
        inverted_lists,
        threshold,
        lambda n: threshold + n % 3,
        lambda n: n + (n % 5 == 0),
    )
    total_weights = [
        sum(weight for doc_ids, weight in weighted_postings if n in doc_ids)
        for n in range(26)
    ]
    assert list(actual) == [
        n
        for n, weight in enumerate(total_weights)
        if n % 5 and weight >= threshold + n % 3
    ]


def test_connected_components_on_chain_star_and_random_graphs(large_spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200) if n != 150)]
    edges += [rng.sample(range(200, 300), 2) for _ in range(70)]
    edges_df = large_spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "id long, root long"
    )
    expected = [
        (node, root)
        for node, root in find_component_roots(range(300), edges).items()
        if node != root
    ]
    assert collect_sorted(connected_components(edges_df, stored)) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_prose(0, 104).split()
    docs = [
        (1, " ".join(words[:78])),
        (2, " ".join(words)),
        (3, "\t".join(words[25:]).replace("a", "A")),
    ]
    assert collect_sorted(find_similar_groups(make_docs_df(spark, docs))) == [
        (1, 74, 1),
        (2, 100, 2),
        (3, 75, 2),
    ]


@pytest.mark.parametrize(
    ("threshold", "words", "tile_places"), [(0.75, 5, 256), (0.75, 5, 4), (0.9, 2, 7)]
)
def test_matches_brute_force_for_any_tile_size(spark, threshold, words, tile_places):
    assert_matches_brute_force(
        spark,
        generate_near_duplicates(tile_places, 300),
        threshold,
        words,
        tile_places=tile_places,
    )


def test_handles_edge_case_rows(large_spark):
    a = generate_prose(1, 40)
    b = generate_prose(2, 40)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, a),
        (60, a),
        (60, b),
        (60, b),
        (61, f"{a} more"),
        (59, b),
        (62, "É"),
    ]
    docs += [
        (63, "é"),
        (64, "ONE"),
        (65, generate_prose(3, 30_000)),
        (66, generate_prose(3, 29_000)),
    ]
    docs += [(n, "a b") for n in range(70, 99)]
    assert_matches_brute_force(large_spark, docs)


def test_exact_duplicates_skip_graph_contraction_and_inherit_group(spark, monkeypatch):
    a = generate_prose(1, 40)
    b = generate_prose(2, 40)
    edge_counts = []

    def spy_connected_components(edges_df, materialize):
        edge_counts.append(edges_df.distinct().count())
        return connected_components(edges_df, materialize)

    monkeypatch.setattr(jaccard_join, "connected_components", spy_connected_components)
    duplicates = [(n, a if n % 2 else b) for n in range(2, 200)]
    assert_matches_brute_force(
        spark, [(1, f"{a} more"), *duplicates, (300, a), (300, b)]
    )
    assert edge_counts == [2]


def test_prunes_documents_with_too_many_unique_shingles(spark, monkeypatch):
    template = generate_prose(1, 104)
    original_search = jaccard_join._search
    searched_ids = set()

    def spy_search(tiles_df, shingle_sets, min_similarity):
        searched_ids.update(row.id for row in tiles_df.collect())
        return original_search(tiles_df, shingle_sets, min_similarity)

    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    # Two documents that share 100 shingles match only if they have at most 33 unique shingles combined.
    unique_word_counts = [10, 12, 23, 24, *[30] * 40]
    assert_matches_brute_force(
        spark,
        [
            (n, f"{template} {generate_prose(n + 2, num_unique)}")
            for n, num_unique in enumerate(unique_word_counts)
        ],
        tile_places=8,
    )
    assert searched_ids == {0, 1, 2}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_deduplicate_keeps_one_row_per_group(spark):
    docs_df = make_docs_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (None, "a")]
    )
    group_rows = [(1, 1), (1, 1), (2, 1), (3, 3), (None, None)]
    deduplicated_rows = deduplicate_by_group(
        docs_df, spark.createDataFrame(group_rows, "doc_id long, component_id long")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [(1, "a"), (3, None), (None, "a")]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "documents", NEAR_DUPLICATE_GROUPS_SQL)
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == expected
