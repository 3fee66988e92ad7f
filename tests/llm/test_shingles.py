"""Test integer-encoded shingles against a reference implementation using Python sets."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm.shingles import CharacterShingles, Shingling, WordShingles


def assert_overlaps_match_reference(
    shingling: Shingling, texts: list[str], tokenized_texts: list
):
    width = shingling.width
    reference_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized_texts
    ]
    encoded_sets = shingling.exact_sets(pa.array(texts, pa.string()))
    for (a, ids_a), (b, ids_b) in product(
        zip(reference_sets, encoded_sets, strict=True), repeat=2
    ):
        assert len(ids_a) == len(a)
        assert len(set(ids_a.tolist()) & set(ids_b.tolist())) == len(a & b)
        meets_threshold = bool(a & b) and 100 * len(a & b) >= shingling.percent * len(
            a | b
        )
        assert shingling.similar(ids_a, ids_b) == meets_threshold


@settings(deadline=None)
@given(st.lists(st.text("ab\0я語😀", max_size=30), max_size=5), st.integers(1, 12))
def test_character_shingle_overlaps_match_reference(lines, width):
    assert_overlaps_match_reference(CharacterShingles(width=width), lines, lines)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n", max_size=60), max_size=5), st.integers(1, 6))
def test_word_shingle_overlaps_match_reference(texts, width):
    assert_overlaps_match_reference(
        WordShingles(width=width),
        texts,
        [text.encode().lower().split() for text in texts],
    )


@pytest.mark.parametrize("letters", [511, 512, 513, 4096])
def test_encoding_stays_exact_when_shingles_exceed_machine_word(letters):
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    line = "".join(random.Random(letters).choices(alphabet, k=3000))
    shared_suffix_line = "".join(letter + alphabet[0] * 6 for letter in alphabet)
    lines = [line, line[:2700], line[:1500] + line[:1500:-1], shared_suffix_line]
    assert_overlaps_match_reference(CharacterShingles(), lines, lines)
