"""Parse a SentencePiece model file into its vocabulary, piece costs, word boundaries and surface forms."""

import os
import sys
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# A merge is bit-packed into one integer, from high to low: rank, position in the word, order among follow-up merges.
# A piece on a path is packed into a larger integer: ID_MARK, position, length, id.
LENGTH_UNIT = 2**20
POSITION_UNIT = 2**30
RANK_UNIT = 2**40
ID_MARK = 2**62
# Fixed-point scale used to sum log probabilities as integers.
SCORE_STEPS = 2**32
# A unigram model scores an out-of-vocabulary character this far below its least likely piece.
UNKNOWN_PENALTY = 10

_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A trained BPE or unigram model with byte fallback. Tasks receive the file's ``content``, never its path."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load and validate a model file. Defaults to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory."""
        model = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
        spec = model._proto.trainer_spec
        piece_types = {piece.type for piece in model._proto.pieces}
        if (
            spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or not spec.byte_fallback
        ):
            raise ValueError(
                "only BPE and unigram models with byte fallback are supported"
            )
        if spec.treat_whitespace_as_suffix or piece_types & {
            _Piece.USER_DEFINED,
            _Piece.UNUSED,
        }:
            raise ValueError(
                "models with trailing space marks, user-defined or unused pieces are not supported"
            )
        return model

    def __reduce__(self):
        return PieceModel, (self.content,)

    @property
    def is_bpe(self) -> bool:
        return self._proto.trainer_spec.model_type == TrainerSpec.BPE

    @property
    def prefix(self) -> str:
        """The dummy prefix that the encoder prepends to every non-empty text."""
        return SPACE_MARK * self._proto.normalizer_spec.add_dummy_prefix

    @property
    def unknown_sign(self) -> str:
        return self._proto.trainer_spec.unk_surface

    @property
    def byte_ids(self) -> list[int]:
        piece_to_id = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(self._proto.pieces)
            if piece.type == _Piece.BYTE
        }
        return [piece_to_id[f"<0x{value:02X}>"] for value in range(256)]

    @property
    def character_ids(self) -> dict[str, int]:
        """The ids of single-character pieces, in model order (most frequent first)."""
        return {
            piece: piece_id
            for piece, (piece_id, _) in self._pieces.items()
            if len(piece) == 1
        }

    def piece_table(self) -> pa.Table:
        """Return each reachable multi-character ``piece`` with its path ``terms``: its cost, then the packed piece.

        A unigram piece's cost is the log probability of its characters minus its own. A BPE piece's cost
        is the merges that form it: BPE yields the segmentation whose sorted merges are lexicographically
        smallest, because at every step it applies the best merge available to any segmentation.
        """
        scores = {piece: score for piece, (_, score) in self._pieces.items()}
        costs = _merge_costs(scores) if self.is_bpe else _unigram_costs(scores)
        pieces = [piece for piece in costs if len(piece) > 1]
        terms = [
            [*costs[piece], ID_MARK + len(piece) * LENGTH_UNIT + self._pieces[piece][0]]
            for piece in pieces
        ]
        return pa.table({"piece": pieces, "terms": terms})

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them into words between any two characters that are never adjacent in a piece."""
        normalised = self._normalised(texts.fill_null("").to_pylist())
        joined = "".join(normalised)
        class_lookup, is_boundary = self._cuts
        char_classes = class_lookup[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        is_word_start = np.ones(len(joined) + 1, bool)
        is_word_start[1:-1] = is_boundary.take(
            char_classes[:-1] * len(is_boundary) + char_classes[1:]
        )
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        utf8_bytes = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
        )[word_offsets].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )

    def encode_directly(self, words: pa.Array) -> pa.ListArray:
        """Encode normalised words with the SentencePiece library, in time roughly linear in word length."""
        return pa.array(
            map(self._word_encoder.encode, words.to_pylist()), pa.list_(pa.int32())
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each id as bytes, including space marks. Control ids map to empty bytes."""

        def get_surface(piece) -> bytes:
            if piece.type == _Piece.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            return (
                {_Piece.NORMAL: piece.piece, _Piece.UNKNOWN: self.unknown_sign}
                .get(piece.type, "")
                .encode()
            )

        return list(map(get_surface, self._proto.pieces))

    @cached_property
    def _proto(self) -> ModelProto:
        return ModelProto.FromString(self.content)

    @cached_property
    def _pieces(self) -> dict[str, tuple[int, float]]:
        indexed_pieces = enumerate(self._proto.pieces)
        return {
            piece.piece: (piece_id, piece.score)
            for piece_id, piece in indexed_pieces
            if piece.type == _Piece.NORMAL
        }

    @cached_property
    def _cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """A lookup from code point to class, and a matrix marking class pairs that are never adjacent in a piece."""
        bigrams = {bigram for piece in self._pieces for bigram in zip(piece, piece[1:])}
        code_points = np.array(
            [(ord(left), ord(right)) for left, right in bigrams], int
        ).reshape(-1, 2)
        unique_code_points = np.unique(code_points)
        class_lookup = np.zeros(sys.maxunicode + 1, np.int32)
        is_boundary = np.ones((len(unique_code_points) + 1,) * 2, bool)
        class_lookup[unique_code_points] = np.arange(1, len(unique_code_points) + 1)
        is_boundary[
            class_lookup[code_points[:, 0]], class_lookup[code_points[:, 1]]
        ] = False
        return class_lookup, is_boundary

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _word_encoder(self) -> SentencePieceProcessor:
        proto = ModelProto.FromString(self.content)
        spec = proto.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _normalised(self, texts: list[str]) -> list[str]:
        spec = self._proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            return list(map(self._processor.normalize, texts))
        return [text and self.prefix + text.replace(" ", SPACE_MARK) for text in texts]


def _unigram_costs(scores: dict[str, float]) -> dict[str, list[int]]:
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    char_level_scores = {
        piece: sum(scores.get(char, unknown_score) for char in piece)
        for piece in scores
    }
    return {
        piece: [round((char_level_scores[piece] - score) * SCORE_STEPS)]
        for piece, score in scores.items()
    }


def _merge_costs(scores: dict[str, float]) -> dict[str, list[int]]:
    """Return the packed merges that form each piece, omitting pieces that BPE would never form from their own text.

    Merges are applied in (rank, position) order, except that a merge can enable a higher-priority one,
    which is then applied immediately. These follow-up merges sort directly after the merge that triggered them.
    """
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
    merges_by_piece = {}
    for piece in ranks:
        boundaries, merges, trigger, follow_ups = (
            list(range(len(piece) + 1)),
            [],
            (-1, 0),
            (),
        )
        while candidates := [
            (ranks[piece[start:end]], start)
            for start, end in zip(boundaries, boundaries[2:])
            if piece[start:end] in ranks
        ]:
            rank, position = min(candidates)
            del boundaries[boundaries.index(position) + 1]
            if (rank, position) > trigger:
                trigger, follow_ups = (rank, position), ()
            else:
                follow_ups += ((rank, position - trigger[1]),)
            merges.append((*trigger, follow_ups))
        if len(boundaries) == 2:
            merges_by_piece[piece] = merges
    chains = sorted(
        {follow_ups for merges in merges_by_piece.values() for *_, follow_ups in merges}
    )
    chain_order = {chain: index for index, chain in enumerate(chains)}
    return {
        piece: [
            rank * RANK_UNIT + position * POSITION_UNIT + chain_order[chain]
            for rank, position, chain in merges
        ]
        for piece, merges in merges_by_piece.items()
    }
