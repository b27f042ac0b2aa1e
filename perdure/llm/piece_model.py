"""Array representation of a SentencePiece BPE model, with the merge history that determines which pieces can be adjacent."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables, indexed by piece id except for `letters`, `byte_ids` and the pair arrays.

    * `letters`: each code point's index in the model's alphabet, or zero if it is absent.
    * `spellings`, `lengths`: a piece's characters and their count. Pieces that BPE merging never produces have length zero.
    * `merge_scores`, `first_parts`, `last_parts`: the scores of the merges that build a piece from its characters, in
      order, and the leftmost and rightmost parts before each merge.
    * `pairs`, `pair_scores`: the sorted keys of all mergeable piece pairs, and their merge scores.
    * `surfaces`: the bytes that a piece decodes to. `byte_ids`: the piece id for each raw byte.
    * `begins_word`: whether a piece starts with the space marker.
    """

    letters: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    merge_scores: np.ndarray
    first_parts: np.ndarray
    last_parts: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    begins_word: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Load a BPE model that has byte fallback and applies no normalization other than prepending a space."""
        processor = SentencePieceProcessor(model_file=model_file)
        vocab_size = processor.get_piece_size()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        scores = {
            text: processor.get_score(piece_id) for text, piece_id in piece_ids.items()
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        _validate_bpe_model(processor, scores, byte_ids)

        alphabet = sorted(ord(text) for text in piece_ids if len(text) == 1)
        letters = np.zeros(alphabet[-1] + 2, np.int32)
        letters[alphabet] = np.arange(1, len(alphabet) + 1)
        shape = (vocab_size, max(map(len, piece_ids)))
        spellings, first_parts, last_parts = np.zeros((3, *shape), np.int32)
        merge_scores = np.full(shape, -np.inf, np.float32)
        lengths = np.zeros(vocab_size, np.int32)
        pair_scores = {}
        for text, piece_id in piece_ids.items():
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    pair_scores[
                        piece_ids[text[:split]] * vocab_size + piece_ids[text[split:]]
                    ] = scores[text]
            if history := _trace_bpe_merges(text, scores):
                lengths[piece_id] = len(text)
                spellings[piece_id, : len(text)] = [letters[ord(char)] for char in text]
                merge_scores[piece_id, : len(text)] = [score for score, _, _ in history]
                first_parts[piece_id, : len(text)] = [
                    piece_ids[first] for _, first, _ in history
                ]
                last_parts[piece_id, : len(text)] = [
                    piece_ids[last] for _, _, last in history
                ]

        surfaces = {piece_id: text.encode() for text, piece_id in piece_ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        pair_keys = sorted(pair_scores)
        return cls(
            *(letters, spellings, lengths, merge_scores, first_parts, last_parts),
            np.array(pair_keys, np.int64),
            np.array([pair_scores[key] for key in pair_keys], np.float32),
            pa.array([surfaces.get(piece_id, b"") for piece_id in range(vocab_size)]),
            np.array(byte_ids, np.int32),
            np.isin(
                np.arange(vocab_size),
                [
                    piece_id
                    for text, piece_id in piece_ids.items()
                    if text.startswith(" ")
                ],
            ),
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding the concatenation of each pair of pieces yields the same two pieces.

        Both merge histories are replayed together, highest score first and leftmost on ties. A pair fails if the
        merge across its boundary is ever the best one available.
        """
        result = np.ones(len(left), bool)
        width = self.merge_scores.shape[1]
        active_pairs = np.arange(len(left))
        left = left.astype(np.int64) * width
        right = right.astype(np.int64) * width
        while len(active_pairs):
            left_scores = self.merge_scores.take(left)
            right_scores = self.merge_scores.take(right)
            boundary_keys = self.last_parts.take(left).astype(np.int64) * len(
                self.lengths
            ) + self.first_parts.take(right)
            indices = np.searchsorted(self.pairs[:-1], boundary_keys)
            boundary_scores = np.where(
                self.pairs[indices] == boundary_keys, self.pair_scores[indices], -np.inf
            )
            merges_across = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            result[active_pairs[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            advance_left = left_scores >= right_scores
            active_pairs = active_pairs[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return result


def _validate_bpe_model(
    processor: SentencePieceProcessor, scores: dict[str, float], byte_ids: list[int]
) -> None:
    sample_text = "A  ﬁ\t① "
    requirements = {
        "rank its pieces, as BPE does": all(
            score.is_integer() for score in scores.values()
        ),
        "have no user-defined pieces": sum(score == 0 for score in scores.values())
        <= 1,
        "fall back to bytes": all(map(processor.is_byte, byte_ids)),
        "normalize only by a leading space": processor.normalize(sample_text)
        == f" {sample_text}".replace(" ", SPACE_MARKER),
        "begin a word at each space": not any(
            " " in text.lstrip(" ") for text in scores
        ),
        "hold each letter of its pieces": all(
            char in scores for text in scores for char in text
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {', and '.join(unmet)}")


def _trace_bpe_merges(
    text: str, scores: dict[str, float]
) -> list[tuple[float, str, str]] | None:
    """Return (next merge score, first part, last part) for each BPE step, or None if `text` does not merge into one piece."""
    parts, history = list(text), []
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores)
        if best_score == -np.inf:
            return None
        history.append((best_score, parts[0], parts[-1]))
        index = pair_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [*history, (-np.inf, text, text)]
