"""Round-trip tests for Elias-Fano encoding and token files."""

import json
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.elias_fano import EliasFano
from martwright.llm.queries import token_file_index
from martwright.llm.token_files import (
    MANIFEST,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    tokenizer_path,
)
from tests.support.compare import assert_rows
from tests.support.sessions import configured


@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)).map(sorted))
@settings(deadline=None, database=None, derandomize=True)
def test_any_ascending_list_round_trips(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert list(encoded) == values


@pytest.mark.parametrize("count, mean_gap", [(256, 1), (1025, 0.2), (20_000, 1200)])
def test_selects_any_range_and_uses_near_optimal_space(count, mean_gap):
    rng = np.random.default_rng(count)
    values = np.cumsum(rng.exponential(mean_gap, count)).astype(np.uint64)
    encoded = EliasFano.encode(values)
    for start, last in [
        (0, count - 1),
        (255, 255),
        *np.sort(rng.integers(0, count, (50, 2))),
    ]:
        assert (
            encoded.select(start, last + 1).tolist()
            == values[start : last + 1].tolist()
        )
    assert 8 * len(encoded.to_bytes()) / count < 2.4 + max(0, math.log2(mean_gap))


def test_rejects_descending_list():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_edge_case_documents_round_trip_through_one_file(
    spark, odd_docs, tmp_path, end_id, id_bytes
):
    path = tokenizer_path("word_bpe_49k")
    output_dir = tmp_path / "with space"
    write_token_files(odd_docs, str(output_dir), path, end_id)
    expected = dict(
        zip(
            EDGE_CASE_TEXTS, reference_token_ids(path, EDGE_CASE_TEXTS.values(), end_id)
        )
    )
    rows = read_token_files(spark, str(output_dir)).collect()
    assert {row.doc_id: unpack_token_ids(row.ids) for row in rows} == expected

    (file,) = output_dir.glob("*.tokens")
    expected_tokens = [
        token for doc_id in sorted(expected) for token in expected[doc_id]
    ]
    assert (
        np.fromfile(file, f"<u{id_bytes}", len(expected_tokens)).tolist()
        == expected_tokens
    )
    with TokenFile(str(file)) as token_file:
        assert {
            doc_id: token_file.find(doc_id).tolist() for doc_id in expected
        } == expected
        assert token_file.find(0) is None and token_file[2].tolist() == [end_id]


def test_offsets_continue_across_files_and_orphan_file_is_ignored(spark, tmp_path):
    docs = documents(spark, [(-i, "a " * (i % 9)) for i in range(300)])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        write_token_files(
            docs, str(tmp_path), tokenizer_path("word_bpe_49k"), 2, file_tokens=300
        )
    assert len(json.loads((tmp_path / MANIFEST).read_text())["files"]) > 3
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "abandoned.tokens").write_bytes(b"half a file")
    lengths = [i % 9 + 1 for i in reversed(range(300))]
    expected = zip(range(-299, 1), accumulate(lengths, initial=0), lengths)
    assert_rows(read_token_files(spark, str(tmp_path)).drop("ids"), expected)
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(tmp_path / "abandoned.tokens"))


def test_empty_table_is_written_and_cannot_be_overwritten(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_path("word_bpe_49k"), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer_path("word_bpe_49k"), 2)


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    encoded = reference_token_ids(tokenizer_path("word_bpe_49k"), docs["text"], 2)
    lengths = list(map(len, encoded))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(docs["doc_id"], accumulate(lengths, initial=0), lengths, checksums)
    assert_rows(token_file_index(spark, sample_dir), expected)
