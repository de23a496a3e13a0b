"""Test that encoder optimizations, block compression and file round trips preserve token ids."""

import struct
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import FileSystem

from tests.llm.corpora import (
    collect_by_id,
    documents,
    reference_token_ids,
    generate_text,
    read_texts,
    get_tokenizer_path,
    with_edge_case_texts,
)
from viewloom.errors import InputError, StorageError
from viewloom.llm.kernels import encoder
from viewloom.llm.kernels.pfor import MAGIC, ShardReader, encode_shard
from viewloom.llm.token_files import to_arrow_uri, read_token_files, write_token_files
from viewloom.sources.output import JobOutput

FRAGMENTS = [
    *" \n\t'.,-0aZé語🙂\u00a0\u2003\u3000\u1680\x85\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoder_of(name: str) -> encoder.Encoder:
    return encoder.Encoder(get_tokenizer_path(name).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder_of(name).encode(pa.array(texts), end_id=2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(t, name) for t in texts
    ]
    assert (encoder_of(name).count(pa.array(texts)) + 1 == np.diff(offsets)).all()


def test_encoder_matches_reference_for_code_points_below_u0530():
    text = "".join(
        f" a{chr(code_point)}b {chr(code_point) * 2}" for code_point in range(0x530)
    )
    assert encoder_of("byte_bpe_50k.json").encode(pa.array([text]), 2)[
        0
    ].tolist() == reference_token_ids(text)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoder, "_MEMO_BYTES", 500)
    for seed in range(5):
        text = generate_text(seed, 300, vocabulary=200)
        assert encoder_of("byte_bpe_50k.json").encode(pa.array([text]), 2)[
            0
        ].tolist() == reference_token_ids(text)


@settings(deadline=None)
@given(
    ids=st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1),
    repeats=st.integers(1, 40),
    percentile=st.sampled_from([1, 50, 90, 100]),
    data=st.data(),
)
def test_shard_round_trips_arbitrary_token_ranges(ids, repeats, percentile, data):
    ids = np.array(ids * repeats, np.uint32)
    reader = ShardReader(
        encode_shard(np.array([7]), np.array([len(ids)]), ids, percentile)
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert reader.ids(0, len(ids)).tolist() == ids.tolist()
    assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    ids = np.array([1000, 1001] * 64)
    ids[4] = 1000 + 2 * 300
    index = struct.pack("<7q", 1, 1, 9, 0, 128, 0, 26)
    block = (
        struct.pack("<IBBB", 1000, 1, 1, 2) + b"\xaa" * 16 + struct.pack("<BH", 4, 300)
    )
    assert (
        encode_shard(np.array([9]), np.array([128]), ids, 90) == MAGIC + index + block
    )


def test_token_files_contain_all_documents_in_order(
    spark, small_dir, tmp_path, either_route
):
    texts = with_edge_case_texts(read_texts(small_dir)) | {
        10**12: generate_text(1, 60_000)
    }
    output_dir = tmp_path / "tokens ü"
    manifest_df = write_token_files(
        documents(spark, texts), JobOutput(spark, str(output_dir)), shard_tokens=20_000
    )
    expected, token_stream = {}, []
    for doc_id in sorted(texts):
        ids = reference_token_ids(texts[doc_id])
        expected[doc_id] = (
            len(token_stream),
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            ids,
        )
        token_stream += ids
    assert (
        collect_by_id(
            read_token_files(spark, str(output_dir)),
            "start",
            "n_tokens",
            "ids_crc32",
            "ids",
        )
        == expected
    )

    manifest_rows = manifest_df.orderBy("shard_no").collect()
    decoded = [
        ShardReader((output_dir / "shards" / row.file).read_bytes()).ids(
            0, row.n_tokens
        )
        for row in manifest_rows
    ]
    assert len(manifest_rows) > 3 and np.concatenate(decoded).tolist() == token_stream
    assert sum(row.n_bytes for row in manifest_rows) < 2 * len(token_stream)


def test_reads_only_manifest_shards_and_rejects_corrupt_files(spark, tmp_path):
    write_token_files(
        documents(spark, {1: "an earlier run"}), JobOutput(spark, str(tmp_path))
    )
    (manifest_row,) = write_token_files(
        documents(spark, {2: "this run"}), JobOutput(spark, str(tmp_path))
    ).collect()
    assert collect_by_id(read_token_files(spark, str(tmp_path)), "ids") == {
        2: reference_token_ids("this run")
    }
    # Truncate the shard to simulate corruption.
    shard_path = tmp_path / "shards" / manifest_row.file
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_missing_tokenizer_error_includes_file_name(spark):
    with pytest.raises(InputError, match="absent.json"):
        write_token_files(
            documents(spark, {1: "a"}), JobOutput(spark, None), "absent.json"
        )


def test_to_arrow_uri_converts_s3a_and_rejects_unsupported_schemes():
    filesystem, path = FileSystem.from_uri(
        to_arrow_uri("s3a://made-up/tokens?region=eu-west-1")
    )
    assert (filesystem.type_name, path) == ("s3", "made-up/tokens")
    with pytest.raises(StorageError, match="wasbs"):
        to_arrow_uri("wasbs://made-up/tokens")
