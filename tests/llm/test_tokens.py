"""Tests for tokenization, compression, token storage and sequence packing. The random texts are synthetic."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    read_texts,
)
from tests.support import collect_sorted
from threadloom.llm import queries
from threadloom.llm.grammar import Grammar
from threadloom.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    padded_sequences,
)
from threadloom.llm.queries import PACK_TOKENIZER, STORE_TOKENIZER
from threadloom.llm.token_store import TokenStore
from threadloom.llm.tokenization import WordCache, get_tokenizer_path


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_same_ids(tokenizer):
    rng = random.Random(0)
    cache = WordCache(tokenizer.to_str())
    fragments = [
        *"    \n\n\t\raB'.,~é1Σ漢😀",
        "'s",
        "́",
        "\xa0",
        " ",
        "\x85",
        "\x1c",
        "\x00",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1_500)
        ]
        ids, offsets = cache.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [PACK_TOKENIZER, STORE_TOKENIZER])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr("threadloom.llm.tokenization.REMEMBERED_WORDS", 1_000)
    assert_same_ids(brute_force.tokenizer(name))


def test_prefix_space_tokenizer_encodes_whole_texts():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACK_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        [3] * 1_001,
        [1, 2, 3] * 500,
        [61_000, 5] * 99,
        [65_535, 0] * 99,
        np.random.default_rng(0).zipf(1.3, 50_000) % 99_991,
    ],
    ids=["empty", "single", "run", "cycle", "narrow", "wide", "skewed"],
)
def test_grammar_round_trips_arbitrary_ranges(ids):
    ids = np.array(ids, np.uint32)
    grammar = Grammar.compress(ids)
    ranges = np.sort(np.random.default_rng(0).integers(0, len(ids) + 1, (60, 2)))
    for start, stop in [(0, len(ids)), *ranges]:
        assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert len(grammar.symbols) <= 0.8 * len(ids) + 1


def test_repeated_passages_compress_into_nested_rules():
    grammar = Grammar.compress(np.tile(np.arange(2_000, dtype=np.uint32), 30))
    assert len(grammar.symbols) < 40 and grammar.rule_lengths.max() >= 2_000


def test_grammar_rules_fit_in_16_bit_symbol_space():
    ids = np.tile(np.arange(40_000, 61_000, dtype=np.uint32), 6)
    grammar = Grammar.compress(ids)
    assert grammar.first_rule + len(grammar.rules) <= 1 << 16
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_stored_documents_round_trip_through_token_files(spark, data_dir):
    doc_ids, texts = zip(*read_texts(data_dir))
    ids = brute_force.token_ids(STORE_TOKENIZER, texts, 2)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(brute_force.crc32, ids),
    )
    assert collect_sorted(queries.token_files(spark, data_dir)) == list(expected)


def test_full_and_range_reads_of_edge_case_rows_across_partitions_and_shards(
    spark, odd_docs, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(odd_docs, get_tokenizer_path(STORE_TOKENIZER), 2, shard_tokens=100)
    doc_ids, starts, lengths, ids = zip(*store.read().orderBy("start").collect())
    assert doc_ids == (-4, 1, 2, 3, 5, 5, 5, 6, 2**62, None, None)
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    expected_doc_ids, texts, _ = zip(*edge_case_rows())
    assert sort_rows(zip(doc_ids, map(unpacked, ids))) == sort_rows(
        zip(expected_doc_ids, brute_force.token_ids(STORE_TOKENIZER, texts, 2))
    )
    range_bytes = b"".join(
        row.ids for row in store.read(17, 5_000).orderBy("start").collect()
    )
    assert unpacked(range_bytes) == unpacked(b"".join(ids))[17:5_000]


def count_scanned_shards(df):
    """Execute ``df`` and return the number of rows output by the Parquet scan of the shards table."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "symbols" in leaf.schema().toDDL()
    )
    return scan.metrics().apply("numOutputRows").value()


def test_range_read_prunes_other_partitions(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    texts = [random_text(seed, 20) for seed in range(160)]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        create_documents_df(spark, list(enumerate(texts))),
        get_tokenizer_path(STORE_TOKENIZER),
        2,
        shard_tokens=100,
    )
    assert (
        0
        < count_scanned_shards(store.read(1_000, 1_001))
        < count_scanned_shards(store.read()) / 4
    )

    ids = np.concatenate(brute_force.token_ids(STORE_TOKENIZER, texts, 2)).tolist()
    boundary = sorted(
        row.part_start for row in spark.read.parquet(f"{tmp_path}/parts").collect()
    )[3]
    boundary_ranges = [
        (boundary - 1, boundary),
        (boundary, boundary + 1),
        (boundary - 150, boundary + 150),
        (boundary, boundary),
    ]
    for start, stop in [
        *boundary_ranges,
        (-5, 3),
        (9, 4),
        (len(ids) - 1, len(ids) + 9),
        (len(ids), len(ids) + 9),
    ]:
        chunks = sorted(
            store.read(start, stop).collect(), key=lambda chunk: chunk.start
        )
        assert (
            unpacked(b"".join(chunk.ids for chunk in chunks))
            == ids[max(start, 0) : stop]
        )


def test_empty_store_returns_no_rows(spark, no_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_docs, get_tokenizer_path(STORE_TOKENIZER), 2)
    assert store.read().count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 400])
def test_first_fit_decreasing_matches_brute_force(count):
    lengths = np.random.default_rng(count).integers(1, 51, count)
    assert list(
        zip(*first_fit_decreasing(lengths, 50))
    ) == brute_force.first_fit_decreasing(lengths, 50)


def assert_packed(chunks, docs, capacity):
    """Assert that chunks are contiguous, fit ``capacity`` and reconstruct ``docs``. Return the padding fraction."""
    sequence_lengths = defaultdict(int)
    tokens_by_row = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        row_tokens = tokens_by_row[chunk.doc_id, chunk.doc_tokens, chunk.row_id]
        assert (chunk.start, chunk.length) == (len(row_tokens), len(chunk.ids) // 4)
        row_tokens += unpacked(chunk.ids)
    ids = brute_force.token_ids(PACK_TOKENIZER, [doc[1] for doc in docs], 1)
    expected = [
        (doc[0], len(token_ids), token_ids) for doc, token_ids in zip(docs, ids)
    ]
    assert sort_rows(
        (*key[:2], token_ids) for key, token_ids in tokens_by_row.items()
    ) == sort_rows(expected)
    return 1 - sum(sequence_lengths.values()) / capacity / len(sequence_lengths)


def test_packs_stored_documents_with_minimal_padding(spark, data_dir):
    chunks = queries.pack_with_checksums(
        queries.read_table(spark, data_dir, "documents").repartition(3)
    ).collect()
    assert assert_packed(chunks, read_texts(data_dir), 2048) < 0.01
    assert all(
        chunk.ids_crc32 == brute_force.crc32(unpacked(chunk.ids)) for chunk in chunks
    )
    assert collect_sorted(queries.packed_sequences(spark, data_dir)) == sorted(
        tuple(chunk)[:-1] for chunk in chunks
    )


def test_packs_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_packed(
        pack_documents(
            odd_docs, get_tokenizer_path(PACK_TOKENIZER), 1, capacity=64
        ).collect(),
        edge_case_rows(),
        64,
    )
    assert pack_documents(no_docs, get_tokenizer_path(PACK_TOKENIZER), 1).count() == 0


def test_packs_many_groups_with_skew_from_duplicate_rows(spark):
    rows = [(doc_id, random_text(doc_id, doc_id % 30)) for doc_id in range(300)] + [
        (7, random_text(0, 20))
    ] * 300
    chunks_df = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(PACK_TOKENIZER),
        1,
        capacity=128,
        group_bytes=8_000,
    )
    assert assert_packed(chunks_df.collect(), rows, 128) < 0.15


def test_packs_duplicate_documents_into_separate_sequences(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, random_text(doc_id, 10)) for doc_id in range(200)] * 2
    )
    chunks_df = pack_documents(docs_df, get_tokenizer_path(PACK_TOKENIZER), 1)
    assert chunks_df.select("doc_id", "sequence_id").distinct().count() == 400


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    docs_df = create_documents_df(spark, [(1, " a" * 9), (2, " b" * 3), (3, " c" * 7)])
    chunks_df = pack_documents(
        docs_df, get_tokenizer_path(PACK_TOKENIZER), 1, capacity=16
    )
    a, b, c = (
        ids[0] for ids in brute_force.token_ids(PACK_TOKENIZER, [" a", " b", " c"], 1)
    )
    assert [
        (count, unpacked(ids))
        for _, count, ids in collect_sorted(padded_sequences(chunks_df, 70_000, 16))
    ] == [
        (14, [*[a] * 9, 1, b, b, b, 1, 70_000, 70_000]),
        (8, [*[c] * 7, 1]),
    ]
