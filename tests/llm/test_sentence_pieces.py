"""Test N-best segmentation against exhaustive search, and decoding against the SentencePiece library."""

import heapq

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    prose,
)
from tillwatch.llm import queries
from tillwatch.llm.lattice import SCORE_UNIT
from tillwatch.llm.sentence_pieces import (
    apply_edits,
    load_piece_model,
    segment_documents,
)
from tillwatch.llm.tables import get_tokenizer_path

FRAGMENTS = [
    " ",
    "   ",
    "the",
    "in",
    "ing",
    "tion",
    "a",
    "é",
    "да",
    "梦",
    "😀",
    "𓀀",
    "▁",
    "\n",
    ".",
    "7",
    "\0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.builds(
    prose, st.integers(), st.just(30)
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def best_scores(model, library):
    """Return a reference search that keeps the top N scores per position, without splitting, regrets or heuristics."""
    scores = model.pieces.scores.tolist()
    piece_scores = {
        library.id_to_piece(piece_id).replace("▁", " "): scores[piece_id]
        for piece_id in range(259, len(library))
    }

    def search(text: str, n_best: int) -> list[int]:
        prefix_scores = [[0]]
        for end in range(1, len(text) + 1):
            edges = {end - 1: scores[3] * len(text[end - 1].encode())}
            edges |= {
                start: piece_scores[text[start:end]]
                for start in range(end)
                if text[start:end] in piece_scores
            }
            prefix_scores.append(
                heapq.nlargest(
                    n_best,
                    [
                        total + edges[start]
                        for start in edges
                        for total in prefix_scores[start]
                    ],
                )
            )
        return prefix_scores[-1]

    return search


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 12))
def test_scores_match_exhaustive_search(model, best_scores, texts, n_best):
    for text, result in zip(
        texts, model.segmentations(pa.array(texts), n_best).to_pylist()
    ):
        paths = [result["ids"]]
        for alternative in result["alternatives"]:
            paths.append(list(result["ids"]))
            for edit in reversed(alternative["edits"]):
                paths[-1][edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        reported_scores = [
            round(candidate["score"] / SCORE_UNIT)
            for candidate in [result, *result["alternatives"]]
        ]
        assert (
            reported_scores
            == [model.pieces.scores[path].sum() for path in paths]
            == best_scores(text, n_best)
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert {
            b"".join(model.surfaces[piece_id].as_py() for piece_id in path).decode()
            for path in paths
        } == {text}


def test_sentencepiece_decodes_all_alternatives_to_original_text(spark, model, library):
    texts = [
        "Hello  world",
        " leading and trailing ",
        "tab\tand\nline 𓀀 ▁ ﬁ",
        prose(1, 50),
    ]
    alternatives = F.transform(
        "alternatives", lambda alternative: apply_edits(F.col("ids"), alternative.edits)
    )
    segmented_df = segment_documents(documents(spark, texts), model)
    for text, best_ids, alternative_ids in segmented_df.select(
        "text", "ids", alternatives
    ).collect():
        assert [library.decode(ids) for ids in [best_ids, *alternative_ids]] == [
            text
        ] * 4


def test_decoding_matches_sentencepiece(spark, model, library):
    rows = [[1, *library.encode(text), 2] for text in ("  two spaces", "naïve 𓀀\n", "")]
    ids_df = spark.createDataFrame(
        [(row,) for row in [*rows, None, [261, None, 99_999, 258]]], "ids array<int>"
    )
    decoded = [text for (text,) in ids_df.select(model.decode(F.col("ids"))).collect()]
    assert decoded == [*map(library.decode, rows), "", library.decode([261, 0, 0, 258])]


def test_edge_case_rows_round_trip(spark, model):
    segmented_df = segment_documents(create_edge_case_documents(spark), model)
    assert segmented_df.filter(
        model.decode(F.col("ids")) == F.coalesce("text", F.lit(""))
    ).count() == len(EDGE_CASE_ROWS)
    assert tuple(
        segmented_df.filter("text IS NULL")
        .select("ids", "score", "alternatives")
        .first()
    ) == ([], 0, [])
    assert_extra_columns_preserved(segmented_df)
    assert segment_documents(documents(spark, []), model).isEmpty()


def test_query_restores_every_text(spark, small_tables):
    rows = queries.piece_segmentations(spark, small_tables).select("restored").collect()
    assert rows and all(row.restored for row in rows)
