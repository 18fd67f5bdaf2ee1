import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, random_text, read_texts
from tests.support import final_plan, collect_sorted
from threadloom.llm import near_dedup, queries
from threadloom.llm.crowds import connected_components
from threadloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicates,
)
from threadloom.llm.shingle_sets import find_links_within_groups, shingle_sets


def apply_random_edits(text, seed, num_edits, vocab_size=10**9):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


def assert_matches_brute_force(spark, texts):
    rows = list(zip(random.Random(0).sample(range(-50, 10**6), len(texts)), texts))
    assert collect_sorted(
        near_duplicates(create_documents_df(spark, rows)).drop("n_rows")
    ) == brute_force.near_duplicates(rows)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``similar_pairs`` call."""
    pair_counts = []
    original_similar_pairs = near_dedup.similar_pairs

    def similar_pairs_spy(pairs, sets, percent):
        pair_counts.append(pairs.distinct().count())
        return original_similar_pairs(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "similar_pairs", similar_pairs_spy)
    return pair_counts


def test_stored_documents_match_brute_force(spark, data_dir):
    actual = collect_sorted(queries.near_duplicates(spark, data_dir))
    assert actual == brute_force.near_duplicates(read_texts(data_dir))
    assert not all(is_kept for *_, is_kept in actual)


def test_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = random_text(1, 400).split()
    other_words = random_text(2, 104).split()
    at_threshold = [" ".join(words[:104]), " ".join(words[:79])]
    below_threshold = [" ".join(other_words), " ".join(other_words[:78])]
    chain = [" ".join(words[start : start + 100]) for start in range(200, 300, 10)]
    assert_matches_brute_force(
        spark,
        [
            *at_threshold,
            *below_threshold,
            *chain,
            "Two Words",
            "two\n words",
            "É a",
            "é a",
            "a b c d",
            "a b c d e",
            "",
            "",
        ],
    )


def test_large_groups_and_common_passages_avoid_all_pairs_comparison(spark, compared):
    original = random_text(1, 200)
    passage = random_text(2, 70)
    variants = [apply_random_edits(original, seed, 1) for seed in range(150)]
    texts_with_passage = [
        f"{random_text(seed, 25)} {passage}" for seed in range(100, 250)
    ]
    assert_matches_brute_force(
        spark, [*variants, *texts_with_passage, *[random_text(3, 8)] * 150]
    )
    assert sum(compared) < 600


def test_large_table_path_finds_links_between_non_representatives(
    spark, no_broadcasts, monkeypatch, compared
):
    monkeypatch.setattr("threadloom.llm.shingle_sets.CELL_SHINGLES", 20_000)
    monkeypatch.setattr("threadloom.llm.shingle_sets.CELL_PARTNERS", 3)
    rng = random.Random(3)
    passages = [random_text(seed, 40) for seed in range(14)]
    assert_matches_brute_force(
        spark, [" ".join(rng.sample(passages, rng.randint(3, 5))) for _ in range(160)]
    )
    assert compared[1] > 0


def make_variants_near_threshold(seed, count):
    """Return variants of a base text, excluding the text itself. Only a few pairs meet the similarity threshold."""
    return [
        apply_random_edits(random_text(seed, 200), 1_000 * seed + i, 5)
        for i in range(count)
    ]


def test_groups_just_below_threshold_are_compared_in_blocks(
    spark, monkeypatch, compared
):
    monkeypatch.setattr("threadloom.llm.shingle_sets.BLOCK_DOCS", 150)
    assert_matches_brute_force(
        spark,
        [
            *make_variants_near_threshold(1, 600),
            *make_variants_near_threshold(2, 140),
            random_text(3, 50),
        ],
    )
    assert sum(compared) < 30 * 740


def test_large_table_path_handles_dense_groups(spark, no_broadcasts):
    assert_matches_brute_force(spark, make_variants_near_threshold(4, 150))


def test_block_comparison_matches_pairwise_components(spark, monkeypatch):
    monkeypatch.setattr("threadloom.llm.shingle_sets.BLOCK_DOCS", 20)
    words = random_text(5, 30_000).split()
    chain = [
        " ".join(words[start : start + 6_000])
        for start in (*range(0, 8_000, 800), 15_000, 15_856, 16_713)
    ]
    rows = list(enumerate([*chain, *make_variants_near_threshold(6, 60), "alone"]))
    shingles_df = shingle_sets(create_documents_df(spark, rows), 5)
    labels = connected_components(
        find_links_within_groups(
            shingles_df.selectExpr("doc_id", "0L AS crowd"), shingles_df, 75
        )
    )
    expected = [
        (doc_id, component)
        for doc_id, _, component, is_kept in brute_force.near_duplicates(rows)
        if not is_kept
    ]
    assert collect_sorted(labels.rows.filter("doc_id != component_id")) == expected
    assert (11, 10) in expected and (12, 10) not in expected


def test_handles_edge_case_rows(odd_docs):
    results_by_id = {
        row[0]: row[1:] for row in collect_sorted(near_duplicates(odd_docs))
    }
    assert [results_by_id[doc_id] for doc_id in (1, 2, 3)] == [
        (0, doc_id, True, 1) for doc_id in (1, 2, 3)
    ]
    assert results_by_id[5] == (72, 5, True, 3)
    assert results_by_id[None] == (62, None, True, 2)
    assert results_by_id[2**62] == (59_996, 2**62, True, 1)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    docs_df = odd_docs.union(
        odd_docs.filter("doc_id = -4").withColumn("doc_id", odd_docs.doc_id + 100)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduped_df.select("doc_id"))] == [
        None,
        None,
        -4,
        1,
        2,
        3,
        5,
        6,
        2**62,
    ]


def test_deduplication_scans_documents_once_when_ids_are_unique(spark, data_dir):
    deduped_df = drop_near_duplicates(queries.read_table(spark, data_dir, "documents"))
    assert final_plan(deduped_df).count("FileScan") == 1


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_rejects_undersized_sketch():
    assert NearDedupSettings().min_shared == 8
    with pytest.raises(ValueError, match="too small"):
        NearDedupSettings(sketch_size=8)
