"""Tests comparing winnowing-based decontamination with a brute-force n-gram search."""

import random
from collections import Counter, defaultdict

import pytest

from tallyworks.llm import decontamination
from tests.llm.support import (
    tokenize_alphanumeric,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

CONFLICTING_COLUMNS = (
    "words position fingerprint gram picks item_id text_hash context needed"
)
SHORT_ITEMS = [
    "猫",
    "said TWICE",
    "No id at all",
    generate_text(1, 7, 3),
    generate_text(2, 9, 3),
    "École",
]


def items(spark, rows):
    return table(
        spark, "item_id bigint, text string", rows, clashing="doc_id words needed"
    )


def brute_force_contamination(rows, item_rows):
    ngram_index = defaultdict(set)
    for item_id, text in item_rows:
        words = tokenize_alphanumeric(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[i : i + 10])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(matched_ids))


@pytest.mark.parametrize("short_items", [[], SHORT_ITEMS])
def test_overlaps_match_brute_force_search(spark, short_items):
    rng = random.Random(9)
    passages = [
        generate_text(100 + i, rng.randrange(10, 40), rng.choice([2, 3, 5000]))
        for i in range(30)
    ]
    item_rows = [*enumerate([*passages, *short_items, "ha " * 12, None, "", "?!"])]
    item_rows += [(0, passages[0]), (None, generate_text(5, 10))]
    rows = [
        *make_edge_case_rows(),
        (950, "HA, " * 300),
        (951, generate_text(5, 10)),
        (951, "other text"),
    ]
    rows += [(952, generate_text(6, 9000) + " ha" * 10)]
    for i in range(200):
        excerpt = rng.choice(passages).split()[rng.randrange(4) :][
            : rng.randrange(8, 25)
        ]
        rows.append(
            (
                i,
                f"{generate_text(i, rng.randrange(30), 3)} {'-'.join(excerpt).upper()}\n{generate_text(-i, i % 3, 2)}",
            )
        )

    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows, CONFLICTING_COLUMNS), items(spark, item_rows)
    )
    assert "Python" not in overlaps_df._jdf.queryExecution().executedPlan().toString()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(i for span in row.spans for i in range(*span)),
            tuple(row.item_ids),
        )
        for row in overlaps_df.collect()
    ) == Counter(brute_force_contamination(rows, item_rows))


def test_only_contaminated_rows_are_dropped(spark):
    passage = generate_text(1, 10)
    rows = [
        (1, f"See {passage}."),
        (1, "clean"),
        (2, passage.partition(" ")[2]),
        (None, passage),
        (None, None),
    ]
    clean_df = decontamination.drop_contaminated(
        documents(spark, rows, CONFLICTING_COLUMNS), items(spark, [(1, passage)])
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS.split()]
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [rows[1], rows[2], rows[4]]
    )


def test_empty_tables(spark):
    assert (
        decontamination.find_overlaps(
            documents(spark, []), items(spark, [(1, "one")])
        ).collect()
        == []
    )
    (row,) = decontamination.find_overlaps(
        documents(spark, [(1, "one two")]), items(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])


@pytest.mark.parametrize("size", [200, 800])
def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch, size):
    def make_text_with_phrase(seed):
        return f"{generate_text(seed, 12, 10**9)} which of the following is the best answer {generate_text(seed + 10**6, 12, 10**9)}"

    item_rows = [(i, make_text_with_phrase(i)) for i in range(size)]
    rows = [(i, make_text_with_phrase(size - 3 + i)) for i in range(size)]
    joined_dfs, join = [], decontamination.join_lookup
    monkeypatch.setattr(
        decontamination,
        "join_lookup",
        lambda *args: joined_dfs.append(join(*args)) or joined_dfs[-1],
    )
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), items(spark, item_rows)
    )
    expected = [
        (key, n_hit, list(item_ids))
        for key, _, n_hit, _, item_ids in brute_force_contamination(rows, item_rows)
    ]
    assert (
        sorted(overlaps_df.select("doc_id", "n_hit", "item_ids").collect()) == expected
    )
    assert max(df.count() for df in joined_dfs) < 2 * size
