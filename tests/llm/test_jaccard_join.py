"""Test Jaccard similarity groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import jaccard_join, shingle_sets, tile_blocks
from tallyworks.llm.components import connected_components
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
    table,
)


def brute_force_groups(rows, width, percent):
    def build_shingles(text):
        words = tokenize_whitespace(ascii_lower(text))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if group_ids[a] != group_ids[b] and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id]) for doc_id, shingles in sets
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"x{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build near-threshold pairs of varying size, a chain of edits, and a loose cluster of a third of the rows."""
    rng = random.Random(4)
    texts = [
        "A b",
        "a\tB",
        "a",
        "É",
        "é",
        generate_text(1, 12),
        " ".join(generate_text(1, 12).split()[:11]),
    ]
    for size in [*range(3, 80), 126, 130, 134, 260, 515]:
        texts += [
            generate_text(size, size),
            apply_random_edits(generate_text(size, size), 1 + size // 40, rng),
        ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 9, rng))
    texts += [
        apply_random_edits(generate_text(7777, 130), rng.randrange(9), rng)
        for _ in range(110)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (906, make_edge_case_rows()[4][1] + " more"),
        (-5, texts[0]),
        (-5, texts[1]),
    ]


@pytest.mark.parametrize(
    "width, percent, block_shingles",
    [(3, 90, 1_000_000), (3, 90, 30_000), (5, 80, 50_000)],
)
def test_similarity_groups_match_brute_force(spark, width, percent, block_shingles):
    rows = make_near_duplicate_corpus()
    docs_df = documents(
        spark, rows, clashing="node hub root n_shingles component_id keys"
    ).repartition(3)
    groups_df = jaccard_join.find_similarity_groups(
        docs_df, width, percent / 100, block_shingles
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_groups(
        rows, width, percent
    )


def make_templated_texts(n_docs, edit_counts, n_fillers):
    """Yield (doc_id, text) rows made by replacing random words in a 300-word template."""
    rng = random.Random(n_docs)
    template = generate_text(1, 300, 10**9).split()
    for doc_id in range(n_docs):
        replacements = {
            pos: f"x{rng.randrange(n_fillers)}"
            for pos in rng.sample(range(300), rng.choice(edit_counts))
        }
        yield doc_id, " ".join(
            replacements.get(pos, word) for pos, word in enumerate(template)
        )


@pytest.mark.parametrize("width, percent, fillers", [(3, 90, 10**9), (5, 80, 2)])
def test_near_threshold_templated_texts_match_brute_force_across_blocks(
    spark, width, percent, fillers
):
    rows = [*make_templated_texts(500, [3, *[4, 5, 6, 7] * 5], fillers)]
    rows += [(1000 + doc_id, f"{text} more") for doc_id, text in rows[::9]]
    groups_df = jaccard_join.find_similarity_groups(
        documents(spark, rows), width, percent / 100, block_shingles=20_000
    )
    expected = brute_force_groups(rows, width, percent)
    assert (
        Counter(map(tuple, groups_df.collect())) == expected
        and 50 < len({group for *_, group in expected}) < 500
    )


def test_shuffle_size_scales_linearly_with_templated_document_count(spark, monkeypatch):
    original_compare = tile_blocks._compare
    shuffle_bytes = Counter()

    def compare_spy(assigned_df, threshold):
        shuffle_bytes[n_docs] += assigned_df.selectExpr(
            "coalesce(sum(length(shingles)), 0)"
        ).first()[0]
        return original_compare(assigned_df, threshold)

    monkeypatch.setattr(tile_blocks, "_compare", compare_spy)
    for n_docs in (2000, 4000):
        jaccard_join.find_similarity_groups(
            documents(spark, make_templated_texts(n_docs, [6], 10**9)), 3, 0.9
        )
    assert (
        shuffle_bytes[4000] < 2.2 * shuffle_bytes[2000]
        and shuffle_bytes[4000] < 1.5 * 4000 * 300 * 8
    )


def make_shared_key_chain():
    """Build four rows where only adjacent texts share a blocking key and only the last two are similar."""
    for seed in range(1000):
        words = generate_text(seed, 600, 10**9).split()
        texts = [" ".join(words[start : start + 200]) for start in (0, 150, 300, 320)]
        sets = shingle_sets.build_shingle_sets(pa.array(texts), 1)
        keys = [
            set(
                shingle_sets.compute_blocking_keys(
                    s, np.zeros(len(s), bool), Fraction(4, 5)
                )
            )
            for s in sets
        ]
        if [(a, b) for a, b in combinations(range(4), 2) if keys[a] & keys[b]] == [
            (0, 1),
            (1, 2),
            (2, 3),
        ]:
            return list(enumerate(texts, 1))
    pytest.fail("No seed gives such a chain")


@pytest.mark.parametrize("partitions", [1, 4])
def test_finds_similar_pair_at_end_of_blocking_key_chain(spark, partitions):
    rows = make_shared_key_chain()
    actual = jaccard_join.find_similarity_groups(
        documents(spark, rows).coalesce(partitions), shingle_words=1
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [1, 2, 3, 3]
    assert Counter(map(tuple, actual)) == brute_force_groups(rows, 1, 80)


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(3, 10)]
)
def test_sets_at_threshold_share_blocking_key_and_pass_bitmap_filter(threshold):
    rng = np.random.default_rng(5)
    for overlap in range(1, 400):
        n_unshared = int(overlap / threshold) - overlap
        hashes = rng.integers(0, 2**64, overlap + n_unshared, np.uint64)
        split = rng.choice([0, n_unshared // 2, n_unshared])
        pair = [
            np.sort(hashes[: overlap + split]),
            np.sort(np.append(hashes[:overlap], hashes[overlap + split :])),
        ]
        left_keys, right_keys = (
            shingle_sets.compute_blocking_keys(s, s % 3 == 0, threshold) for s in pair
        )
        assert np.intersect1d(left_keys, right_keys).size
        sizes = np.array([len(s) for s in pair])
        assert (
            shingle_sets.overlap_upper_bounds(
                shingle_sets.compute_signatures(pair, threshold),
                sizes,
                0,
                np.array([1]),
            )
            >= overlap
        )


def test_boilerplate_produces_no_shared_blocking_keys():
    rng = np.random.default_rng(6)
    common = rng.integers(0, 2**64, 60, np.uint64)
    sets = [
        np.sort(np.append(common, rng.integers(0, 2**64, 140, np.uint64)))
        for _ in range(300)
    ]
    keys = np.concatenate(
        [
            shingle_sets.compute_blocking_keys(s, np.isin(s, common), Fraction(4, 5))
            for s in sets
        ]
    )
    assert len(set(keys)) == len(keys)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(500, 100 + i) for i in range(50)], (700, 700)]
    actual = connected_components(
        table(spark, "node bigint, root bigint", edges)
    ).collect()
    assert sorted(actual) == [
        *[(i, 0) for i in range(1, 40)],
        *[(i, 100) for i in [*range(101, 150), 500]],
    ]


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(8, 200)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (9, text.upper()),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, rows, clashing="component_id count")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id", "count"]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 4, 5, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_similarity_groups(documents(spark, [])).collect() == []
