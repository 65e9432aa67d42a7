"""SentencePiece model parsing and Viterbi segmentation of words into pieces."""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _DUMMY_PREFIX = 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 300_000


class PieceModel:
    """A unigram or BPE vocabulary parsed from a serialized SentencePiece model.

    Pieces that span word boundaries, or are of type user-defined or unused, are not supported.
    """

    def __init__(self, serialized: bytes):
        fields = list(_fields(serialized))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.is_bpe = model_type == _BPE
        self.adds_space = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        self.surfaces: list[bytes] = []
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        for piece in pieces:
            (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            self._add(piece[_TEXT].decode(), score, piece.get(_KIND, _NORMAL))
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._may_follow: dict[tuple[str, str], bool] = {}

    def _add(self, text: str, score: float, piece_type: int) -> None:
        piece_id = len(self.surfaces)
        if piece_type == _NORMAL and WORD_BOUNDARY_MARKER not in text.lstrip(
            WORD_BOUNDARY_MARKER
        ):
            self._ids[text], self._scores[text] = piece_id, score
            self.surfaces.append(text.replace(WORD_BOUNDARY_MARKER, " ").encode())
        elif piece_type == _BYTE:
            self._byte_ids[int(text[1:-1], 16)] = piece_id
            self.surfaces.append(bytes.fromhex(text[3:-1]))
        elif piece_type == _UNKNOWN:
            self.unknown_id = piece_id
            self.surfaces.append(_UNKNOWN_SURFACE.encode())
        elif piece_type == _CONTROL:
            self.surfaces.append(b"")
        else:
            raise ValueError(
                f"the piece {text!r} is user-defined, unused or spans two words"
            )

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each boundary-marked word, reusing work on shared prefixes.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the
        forward state (score, last piece) of each node from the root to the current word, so the
        next word resumes from the end of their common prefix.
        """
        advance = self._advance_bpe if self.is_bpe else self._advance_unigram
        path, prev_word = [(0.0, "")], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(advance(path, word, end))
            prev_word = word
            yield self._trace_back(path)

    def _advance_unigram(self, path: list, word: str, end: int) -> tuple[float, str]:
        """Return the best (score, last piece) at ``end``, by sum of piece log probabilities."""
        last_char = word[end - 1]
        best = (
            path[end - 1][0] + self._scores.get(last_char, self._unknown_score),
            last_char,
        )
        for start in range(end - 2, -1, -1):
            piece = word[start:end]
            if piece not in self._endings:
                break
            score = path[start][0] + self._scores.get(piece, -math.inf)
            if score >= best[0]:
                best = (score, piece)
        return best

    def _advance_bpe(self, path: list, word: str, end: int) -> tuple[float, str]:
        """Return the (score, last piece) at ``end`` that matches the BPE segmentation.

        BPE scores are merge ranks, so summing them is meaningless. However, a segmentation is valid
        if and only if every adjacent pair of pieces is, so valid transitions score 0 and the rest
        are rejected. Each node has exactly one valid incoming transition, so the search stops at
        the first match.
        """
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            if piece in self._ids or start == end - 1:
                pair = (path[start][1], piece)
                is_valid = self._may_follow.get(pair)
                if is_valid or (is_valid is None and self._merges_into(pair)):
                    return 0.0, piece
        raise AssertionError("merging always gives some last piece")

    def _merges_into(self, pair: tuple[str, str]) -> bool:
        """Check and cache whether running BPE on the concatenated pair yields the same pieces."""
        symbols = list("".join(pair))
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._may_follow) >= _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        self._may_follow[pair] = symbols == [piece for piece in pair if piece]
        return self._may_follow[pair]

    def _trace_back(self, path: list) -> list[int]:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, avoiding a protobuf dependency on executors."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, offset = 0, start
    while True:
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        offset += 1
        if message[offset - 1] < 0x80:
            return value, offset
