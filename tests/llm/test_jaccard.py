"""Test signatures and near-duplicate clusters against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from martwright.llm import jaccard, shingles
from martwright.llm.jaccard import find_near_duplicates
from martwright.llm.shingles import HASH_BITS
from martwright.llm.signatures import compute_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    reference_words,
    generate_zipf_words,
)
from tests.support.compare import assert_rows


def reference_shingles(text: str, width: int) -> set[tuple]:
    words = reference_words(text)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    texts: dict[int, str], width: int, threshold: Fraction
) -> list[tuple]:
    sets = {doc_id: reference_shingles(text, width) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= threshold * len(
            sets[left] | sets[right]
        ):
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [(doc_id, len(sets[doc_id]), cluster_ids[doc_id]) for doc_id in sets]


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate chains of progressively edited copies, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    passages = [generate_zipf_words(rng, length) for length in (8, 15, 40)]
    for _ in range(25):
        variants = [
            generate_zipf_words(rng, rng.choice([0, 2, 5, 9, 30, 120]))
            + rng.choice([[], *passages])
        ]
        for _ in range(rng.choice([1, 3, 25])):
            words = list(rng.choice(variants))
            position = rng.choice([rng.randint(0, len(words)), len(words)])
            words[position : position + rng.randint(0, 2)] = generate_zipf_words(
                rng, rng.randint(0, 3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)], ids=str
)
@pytest.mark.parametrize("levels", [[4], [20], [50], [4, 9, 20, 30, 50]], ids=str)
def test_similar_sets_share_signature_that_passes_all_filters(threshold, levels):
    rng, sets = random.Random(len(levels)), []
    for size in (1, 3, 7, 8, 9, 15, 17, 31, 34, 63, 66, 250):
        pool = [
            rng.choice(levels) << HASH_BITS | rng.getrandbits(HASH_BITS)
            for _ in range(size)
        ]
        for _ in range(12):
            max_removed = int(size * (1 - threshold)) + 1
            unique_tokens = [
                rng.getrandbits(HASH_BITS)
                for _ in range(rng.randint(0, max_removed // 2))
            ]
            sets.append(
                {
                    *rng.sample(pool, max(1, size - rng.randint(0, max_removed))),
                    *unique_tokens,
                }
            )
    shared_tokens = [
        sorted(token for token in tokens if token >> HASH_BITS) for tokens in sets
    ]
    batch = {
        "doc_id": range(len(sets)),
        "size": list(map(len, sets)),
        "tokens": shared_tokens,
    }
    entries = defaultdict(list)
    for entry in compute_signatures(pa.record_batch(batch), threshold).to_pylist():
        entries[entry["doc_id"]].append(entry)

    num_similar_pairs = 0
    for pair in combinations(range(len(sets)), 2):
        small, large = by_size = sorted(pair, key=lambda doc_id: len(sets[doc_id]))
        overlap = len(sets[small] & sets[large])
        if overlap >= threshold * len(sets[small] | sets[large]):
            num_similar_pairs += 1
            targets, probes = (
                [e for e in entries[n] if e["reach"] >= overlap] for n in by_size
            )
            indexed = {entry["signature"] for entry in targets if entry["indexed"]}
            assert indexed & {entry["signature"] for entry in probes}
    assert num_similar_pairs > 50


def test_sets_sharing_one_frequent_token_share_no_signature():
    def get_signatures(level: int, first_token: int) -> set[int]:
        tokens = [
            level << HASH_BITS | token
            for token in (0, *range(first_token, first_token + 11))
        ]
        batch = pa.record_batch({"doc_id": [0], "size": [12], "tokens": [tokens]})
        return set(compute_signatures(batch, Fraction(4, 5))["signature"].to_pylist())

    shared = [
        get_signatures(level, 100) & get_signatures(level, 200) for level in (4, 20, 50)
    ]
    assert list(map(len, shared)) == [1, 0, 0]


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "width, threshold, pivots",
    [(5, Fraction(4, 5), 0), (2, Fraction(2, 3), 3)],
    ids=str,
)
def test_clusters_match_brute_force_for_any_pivot_count(
    spark, monkeypatch, width, threshold, pivots
):
    monkeypatch.setattr(jaccard, "_PIVOTS_PER_PASS", pivots)
    texts = generate_near_duplicates(width)
    result = find_near_duplicates(
        documents(spark, texts.items()), width, float(threshold)
    )
    assert_rows(
        result.members.drop("original_id"),
        brute_force_clusters(texts, width, threshold),
    )
    sets = {
        doc_id: reference_shingles(text, width)
        for doc_id, text in texts.items()
        if text
    }
    similar_pairs = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]
    duplicate_ids = {right for _, right, similarity in similar_pairs if similarity == 1}
    expected_edges = {
        edge for edge in similar_pairs if duplicate_ids.isdisjoint(edge[:2])
    }
    assert set(map(tuple, result.links.collect())) <= expected_edges
    assert_rows(result.all_links(), expected_edges)
    degrees = Counter(doc_id for edge in similar_pairs for doc_id in edge[:2])
    degrees_df = result.link_counts().select("doc_id", "n_links")
    assert_rows(degrees_df, [(doc_id, degrees[doc_id]) for doc_id in texts])


def test_large_candidate_groups_are_resolved_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    original_verify = jaccard._verify
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    exact_text, near_prefix, below_threshold_prefix = (
        " ".join(generate_zipf_words(rng, 60)) for _ in range(3)
    )
    texts = [exact_text] * 1500 + [f"{near_prefix} end{i}" for i in range(1500)]
    texts += [
        below_threshold_prefix + "".join(f" {n}-{k}" for k in range(9))
        for n in range(1500)
    ]
    members = find_near_duplicates(documents(spark, enumerate(texts))).members.collect()
    cluster_sizes = Counter(row.component_id for row in members)
    assert cluster_sizes == {0: 1500, 1500: 1500} | dict.fromkeys(range(3000, 4500), 1)
    assert sum(pair_counts) <= 3 * 1500


def test_only_candidate_documents_are_reshingled(spark, monkeypatch):
    rng = random.Random(0)
    original_map_chunks = shingles.map_chunks
    doc_ids_per_call = []

    def record_and_map(texts_df, *args):
        doc_ids_per_call.append(index_by_doc_id(texts_df).keys())
        return original_map_chunks(texts_df, *args)

    monkeypatch.setattr(shingles, "map_chunks", record_and_map)
    texts = [
        " ".join(f"w{rng.getrandbits(32)}" for _ in range(80)) for _ in range(50)
    ] * 3
    result = find_near_duplicates(
        documents(spark, enumerate([*texts, f"{texts[7]} end"]))
    )
    assert doc_ids_per_call == [set(range(151)), {7, 150}]
    assert index_by_doc_id(result.sets).keys() == {7, 150}
    expected = [(doc_id, doc_id % 50) for doc_id in range(150)] + [(150, 7)]
    assert_rows(result.members.select("doc_id", "component_id"), expected)


def test_prefilter_counts_each_document_once_across_buckets(spark, monkeypatch):
    rng = random.Random(0)
    original_apply = GroupedData.applyInArrow
    output_dfs = []

    def apply_and_record(*args):
        output_dfs.append(original_apply(*args))
        return output_dfs[-1]

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_record)
    monkeypatch.setattr(shingles, "_BUCKET_POSTINGS", 1000)
    texts = [
        " ".join(f"w{rng.getrandbits(32)}" for _ in range(104)) for _ in range(200)
    ]
    docs = documents(
        spark, enumerate([*texts, *(f"{text} end" for text in texts[100:])])
    )
    shingle_stats = shingles.Census.take(
        docs.select("doc_id", "text"), 5, Fraction(4, 5)
    )
    min_overlap_df = shingle_stats.documents.selectExpr(
        "doc_id", "size", "(size * 4 + 4) div 5 AS least"
    )
    assert index_by_doc_id(shingle_stats.screen(min_overlap_df)).keys() == set(
        range(100, 300)
    )
    assert max(df.count() for df in output_dfs) == 200


def test_links_pair_at_threshold_that_differs_in_smallest_hashes(spark):
    texts = []
    for size in (5, 15, 20, 80, 85, 400):
        words = [f"w{size}-{i}" for i in range(size)]
        hashes, _ = shingles.build_shingle_sets(pa.array(words), 1)
        words_by_hash = [words[i] for i in hashes.argsort()]
        texts += [" ".join(words_by_hash), " ".join(words_by_hash[size // 5 :])]
    members_df = find_near_duplicates(
        documents(spark, enumerate(texts)), width=1
    ).members
    assert_rows(
        members_df.select("doc_id", "component_id"), [(n, n - n % 2) for n in range(12)]
    )


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    result = find_near_duplicates(odd_docs)
    expected = brute_force_clusters(EDGE_CASE_TEXTS, 5, 0.8)
    assert_rows(result.members.drop("original_id"), expected)
    deduplicated_df = result.keep(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert index_by_doc_id(deduplicated_df).keys() == EDGE_CASE_TEXTS.keys() - {
        -1,
        5,
        2**63 - 1,
    }
    assert find_near_duplicates(no_docs).members.collect() == []


def test_rejects_threshold_unsupported_by_signatures(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(no_docs, threshold=0.3)
