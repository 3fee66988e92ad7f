"""Tests for content-defined chunking and containment."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import create_df
from tillwatch.llm.arrays import mix_bits
from tillwatch.llm.fingerprints import (
    Chunker,
    containment,
    covered_bytes,
    fingerprint_documents,
)

GEAR_TABLE = mix_bits(np.arange(1, 257, dtype=np.uint64)).tolist()


def byte_by_byte(text: str) -> list[int]:
    chunks, gear_hash = [b""], 0
    for byte in text.encode():
        chunks[-1] += bytes([byte])
        gear_hash = (2 * gear_hash + GEAR_TABLE[byte]) % 2**16
        size = len(chunks[-1])
        if size == 256 or (size >= 16 and gear_hash < (512 if size <= 64 else 2048)):
            chunks.append(b"")
    return sorted(
        {
            xxh3_64_intdigest(chunk) % 2**63 // 1024 * 1024 + len(chunk) - 1
            for chunk in chunks
            if chunk
        }
    )


@given(
    st.lists(
        st.text(max_size=300) | st.builds(prose, st.integers(), st.integers(0, 200)),
        max_size=5,
    )
)
def test_chunks_match_reference_rolling_hash(texts):
    texts.append("a" * 1000)
    assert Chunker().chunk_sets(pa.array(texts)) == list(map(byte_by_byte, texts))


def test_normalized_chunk_lengths_have_low_variance():
    lengths = np.array(Chunker().chunk_sets(pa.array([LONG_TEXT]))[0]) % 1024 + 1
    assert 55 < lengths.mean() < 90 and lengths.std() < 0.6 * lengths.mean()


def test_containment_matches_overlap_fraction_regardless_of_offset(spark):
    text, other = prose(1, 2000), prose(2, 2000)
    cases = [
        (text, text, 1),
        (text, "x" + text, 1),
        (text, other + text + other, 1),
        (text, other + text[: len(text) // 2], 0.5),
        (text + other, text, 0.5),
        (text, other, 0),
        ("", "", 1),
        ("", text, 0),
        (text, "", 0),
    ]
    pairs = create_df(spark, "part string, whole string, share double", cases)
    chunker = Chunker()
    containment_col = containment(
        chunker.fingerprint(F.col("part")), chunker.fingerprint(F.col("whole"))
    )
    for expected, actual in pairs.select("share", containment_col).collect():
        assert actual == pytest.approx(expected, abs=0.03)


def test_handles_edge_case_rows(spark):
    fingerprinted = fingerprint_documents(create_edge_case_documents(spark))
    bytes_by_doc = dict(
        fingerprinted.select("doc_id", covered_bytes(F.col("fingerprint"))).collect()
    )
    assert [bytes_by_doc[doc_id] for doc_id in (1, 2, 3, 4, None)] == [
        0,
        0,
        3,
        len(LONG_TEXT.encode()),
        21,
    ]
    assert_extra_columns_preserved(fingerprinted)
    assert fingerprint_documents(documents(spark, [])).isEmpty()
