"""Test best-fit packing against a linear bin scan, and sequences against their source documents."""

import random
from collections import defaultdict

import pytest

from martwright.llm.packing import pack_best_fit, pack_documents, place_pieces
from martwright.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    tokenizer_path,
)


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_best_fit_matches_linear_scan(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    bin_loads = {}
    for length, (bin_id, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == best_fit_load == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + length


def test_packs_pieces_with_best_fit_decreasing(spark):
    texts = {length: "a" + " a" * (length - 2) for length in (2, 3, 6, 7, 10, 11, 24)}
    packing = pack_documents(
        documents(spark, texts.items()), tokenizer_path("byte_bpe_50k"), 0, 10
    )
    sequences = packing.sequences().orderBy("sequence_id").collect()
    assert [list(zip(row.doc_ids, row.lengths)) for row in sequences] == [
        [(10, 10)],
        [(11, 10)],
        [(24, 10)],
        [(24, 10)],
        [(7, 7), (3, 3)],
        [(6, 6), (24, 4)],
        [(2, 2), (11, 1)],
    ]


@pytest.mark.parametrize("capacity, pools", [(10, 7), (100, 40)])
def test_best_fit_is_global_across_pools(spark, capacity, pools):
    rng, actual_bins = random.Random(pools), {}
    rows = [
        (doc_id, 0, rng.randint(1, rng.randint(1, capacity))) for doc_id in range(1500)
    ]
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    placed_rows = place_pieces(pieces_df, capacity, pools).collect()
    assert sorted(row.doc_id for row in placed_rows) == list(range(1500))
    placements = [
        (rows[row.doc_id][2], row.offset, row.sequence_id) for row in placed_rows
    ]
    expected_bins = []
    for length, offset, sequence_id in sorted(
        placements, key=lambda placement: (-placement[0], placement[1])
    ):
        assert offset == sum(actual_bins.setdefault(sequence_id, []))
        actual_bins[sequence_id].append(length)
        if candidate_bins := [
            lengths for lengths in expected_bins if sum(lengths) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            expected_bins.append([length])
    assert sorted(actual_bins.values()) == sorted(expected_bins)


def test_edge_case_documents_round_trip_with_multiple_pools(odd_docs):
    path = tokenizer_path("byte_bpe_50k")
    packing = pack_documents(odd_docs, path, end_id=0, capacity=64, pool_size=300)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.sequences().collect()
    }
    pieces_df = packing.pieces.join(packing.places, ["doc_id", "piece"]).orderBy(
        "doc_id", "piece"
    )
    restored = defaultdict(list)
    for row in pieces_df.collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == dict(
        zip(EDGE_CASE_TEXTS, reference_token_ids(path, EDGE_CASE_TEXTS.values(), 0))
    )
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_empty_table_produces_no_sequences(no_docs):
    assert (
        pack_documents(no_docs, tokenizer_path("byte_bpe_50k"), 0).sequences().collect()
        == []
    )


def test_sample_packs_without_gaps_and_under_one_percent_padding(spark, sample_dir):
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
