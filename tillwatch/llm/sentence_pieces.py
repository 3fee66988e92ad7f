"""The N best segmentations of whole texts into the pieces of a SentencePiece model, and decoding them.

A text is first cut wherever no piece could span the cut. Every segmentation passes through those points, so the lattice
of a segment is built once per batch however often the segment occurs. And among the N best segmentations only the N - 1
segments with the least regret can deviate from their own best, so the search for alternatives needs no others.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.arrays import (
    from_byte_buffer,
    split_distinct_segments,
    sizes_to_offsets,
    iter_text_slices,
    to_byte_buffer,
)
from tillwatch.llm.documents import get_unused_column_name, text_or_empty
from tillwatch.llm.lattice import (
    UNREACHABLE_COST,
    SCORE_UNIT,
    SEPARATOR,
    Lattice,
    PieceVocabulary,
)
from tillwatch.llm.tables import get_tokenizer_path

# How a model writes a space, and how an unknown id is decoded.
_SPACE_MARK, _UNKNOWN_SURFACE = "▁", " ⁇ "

_PORTION_BYTES = 1 << 21
_SEGMENTS_AT_ONCE = 4096
_ROWS_AT_ONCE = 256

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_SEGMENTATIONS_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "score": pa.float64(), "alternatives": _ALTERNATIVES_TYPE}
)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary that travels with the tasks. Texts are not normalised, so with byte pieces nothing is lost."""

    pieces: PieceVocabulary
    surfaces: pa.Array
    unknown_id: int
    leading_space: bool
    separable: np.ndarray

    def segment(self, text: Column, n_best: int) -> Column:
        """A struct of the best ``ids`` of a text that is not null, their ``score``, and the next ``alternatives``."""
        if n_best < 1:
            raise ValueError("at least the best segmentation is needed")

        @F.arrow_udf(from_arrow_type(_SEGMENTATIONS_TYPE))
        def best_segmentations(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.segmentations(part, n_best)
                    for part in iter_text_slices(texts, _PORTION_BYTES)
                ]
            )

        spaced = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
        return best_segmentations(spaced if self.leading_space else text)

    def decode(self, ids: Column) -> Column:
        """The text of an array of ids. A null array is empty, and a null or foreign id is the unknown piece."""

        @F.arrow_udf("binary")
        def joined_pieces(rows: pa.Array) -> pa.Array:
            starts = range(0, len(rows), _ROWS_AT_ONCE)
            return pa.concat_arrays(
                [self._joined(rows[start : start + _ROWS_AT_ONCE]) for start in starts]
            )

        text = F.make_valid_utf8(joined_pieces(ids).cast("string"))
        return F.regexp_replace(text, r"\A ", "") if self.leading_space else text

    def segmentations(self, texts: pa.Array, n_best: int) -> pa.Array:
        """What :meth:`segment` computes inside a task."""
        data, offsets = to_byte_buffer(texts)
        cut = self.separable[np.roll(data, 1).astype(np.uint16) << 8 | data]
        distinct, occurrences, firsts = split_distinct_segments(data, offsets, cut)
        starts = range(0, max(len(distinct), 1), _SEGMENTS_AT_ONCE)
        paths, scores, regrets = zip(
            *[
                Lattice(
                    distinct[start : start + _SEGMENTS_AT_ONCE], self.pieces
                ).best_paths()
                for start in starts
            ]
        )
        best = pa.concat_arrays(paths).take(occurrences)
        totals = np.diff(sizes_to_offsets(np.concatenate(scores)[occurrences])[firsts])

        closest = _select_lowest_regret_segments(
            np.concatenate(regrets)[occurrences], firsts, n_best - 1
        )
        chosen = closest.values.to_numpy()
        lattice = Lattice(distinct.take(occurrences[chosen]), self.pieces)
        token_offsets = best.offsets.to_numpy()
        positions = token_offsets[chosen] - np.repeat(
            token_offsets[firsts[:-1]], closest.value_lengths()
        )
        originals = list(zip(positions.tolist(), best.take(chosen).to_pylist()))
        alternatives = _find_alternatives(
            lattice, closest.offsets.to_pylist(), originals, totals.tolist(), n_best - 1
        )
        ids = pa.ListArray.from_arrays(token_offsets[firsts], best.values)
        return pa.StructArray.from_arrays(
            [ids, totals * SCORE_UNIT, alternatives], fields=_SEGMENTATIONS_TYPE
        )

    def _joined(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(self.unknown_id).to_numpy()
        known = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = to_byte_buffer(self.surfaces.take(known))
        return from_byte_buffer(
            data,
            offsets[sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())],
        )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file, by default ``piece_bpe_32k.model`` in the tokenizer folder.

    A unigram model's scores are log-probabilities. A BPE model has only merge ranks, which do not add up along a path,
    so Zipf's law turns them into probabilities; its best path need not be the one that merging would find. A byte
    scores 10 less than the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or get_tokenizer_path("piece_bpe_32k.model")
    )
    surfaces = [_piece_to_bytes(model, piece) for piece in range(len(model))]
    special = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
    ordinary = [
        piece for piece in range(len(model)) if not any(test(piece) for test in special)
    ]

    given = np.array([model.get_score(piece) for piece in ordinary])
    if (given == given.round()).all():
        frequencies = 1 / np.arange(1, len(ordinary) + 1)
        given = np.log(frequencies / frequencies.sum())
    scores = np.full(len(model), given.min() - 10)
    scores[ordinary] = given

    # A cut is allowed before the first byte of a character, unless some piece holds the two bytes around it.
    separable = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
    steps, endings = {}, {}
    for piece in ordinary:
        node, surface = 0, surfaces[piece]
        for byte in surface:
            node = steps.setdefault(node * (SEPARATOR + 1) + byte, len(steps) + 1)
        endings[node] = piece
        separable[
            [before << 8 | after for before, after in zip(surface, surface[1:])]
        ] = False

    pieces = PieceVocabulary(
        sizes=np.array(
            [
                1 if model.is_unknown(piece) else len(own)
                for piece, own in enumerate(surfaces)
            ]
            + [0]
        ),
        scores=np.append(
            (scores / SCORE_UNIT).round().astype(np.int64), -UNREACHABLE_COST
        ),
        steps=pd.Index(list(steps)),
        piece_at=np.array(
            [endings.get(node, -1) for node in range(len(steps) + 1)], np.int32
        ),
        byte_ids=np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        ),
    )
    leading_space = model.normalize("a").startswith(_SPACE_MARK)
    return PieceModel(
        pieces,
        pa.array(surfaces, pa.large_binary()),
        model.unk_id(),
        leading_space,
        separable,
    )


def segment_documents(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Every row with the ``ids`` and ``score`` of its best segmentation, and up to ``n_best - 1`` ``alternatives``.

    These come best first. Each differs from the best in a few pieces, so it is given as its ``score`` and its
    ``edits``, which :func:`apply_edits` turns into ids. Ties are broken the same way in every run. A null or empty text
    has no ids, the score 0 and no alternative.
    """
    found = get_unused_column_name(docs, "segmentations")
    segmented = docs.withColumn(found, model.segment(text_or_empty(), n_best))
    return segmented.withColumns(
        {name: F.col(found)[name] for name in _SEGMENTATIONS_TYPE.names}
    ).drop(found)


def apply_edits(ids: Column, edits: Column) -> Column:
    """The ids of an alternative: each edit puts its own in place of ``length`` of the best ones from ``start`` on."""

    def edited(so_far: Column, edit: Column) -> Column:
        rest = F.slice(so_far, edit["start"] + edit["length"] + 1, F.size(so_far))
        return F.concat(F.slice(so_far, 1, edit["start"]), edit["ids"], rest)

    return F.aggregate(F.reverse(edits), ids, edited)


def _piece_to_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes([int(model.id_to_piece(piece)[1:-1], 16)])
    if model.is_control(piece):
        return b""
    if model.is_unknown(piece):
        return _UNKNOWN_SURFACE.encode()
    return model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()


def _select_lowest_regret_segments(
    regrets: np.ndarray, firsts: np.ndarray, wanted: int
) -> pa.Array:
    """For each text, in text order, so many of its segments as have another segmentation and lose least by it."""
    text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    chosen = np.zeros(len(regrets), bool)
    for _ in range(wanted):
        least = np.full(len(firsts) - 1, UNREACHABLE_COST // 2)
        np.minimum.at(least, text_of, regrets)
        tied = np.flatnonzero(regrets == least[text_of])
        earliest = tied[np.diff(text_of[tied], prepend=-1) > 0]
        chosen[earliest], regrets[earliest] = True, UNREACHABLE_COST
    return pa.ListArray.from_arrays(
        sizes_to_offsets(chosen)[firsts], np.flatnonzero(chosen)
    )


def _find_alternatives(
    lattice: Lattice, bounds: list[int], originals: list, totals: list[int], wanted: int
) -> pa.Array:
    """Search each text's run of segments in the lattice. ``originals`` has each segment's position and best ids."""
    losses = lattice.losses()

    def deviations(first: int, end: int, total: int):
        for loss, path in (
            lattice.ranked_paths(first, end - 1, losses) if end > first else ()
        ):
            edits = [
                (start, len(best), ids)
                for (start, best), ids in zip(originals[first:end], path)
                if ids != best
            ]
            if edits:
                yield (total - loss) * SCORE_UNIT, edits

    texts = zip(bounds, bounds[1:], totals)
    return pa.array(
        [list(islice(deviations(*text), wanted)) for text in texts], _ALTERNATIVES_TYPE
    )
