"""Encode text into the pieces of a SentencePiece model and decode it back.

An Aho-Corasick automaton uses its output links to report every piece that ends at each position. A single Viterbi
pass updates the best score at each position from those pieces. For a unigram model the scores are log probabilities.

For a BPE model the scores are merge ranks, which cannot be meaningfully summed. Instead, a piece may follow another
only if BPE merging would leave that pair intact. Exactly one path satisfies this at every step: the BPE segmentation.

The ``sentencepiece`` package is only used to read the model file and apply its character normalisation.
"""

import math
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cohortlake.llm.batches import lengths_to_offsets
from cohortlake.llm.word_cache import (
    ID_BYTES,
    WordCache,
    concat_runs,
    get_bytes_and_offsets,
)

SPACE_MARK = "▁"
UNKNOWN_PIECE_TEXT = " ⁇ "
PAIR_CACHE_SIZE = 2**18


class Segmenter:
    """Finds the best segmentation of a word into pieces. Every character of the word must itself be a piece."""

    def __init__(self, scores: dict[str, float], merges: bool) -> None:
        self._scores, self._merges = scores, merges
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if merges else score)
            )
        self._automaton.make_automaton()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging of ``left + right``, best rank and leftmost first, yields exactly these pieces."""
        symbols = list(left + right)
        get_rank = self._scores.get
        ranks = [
            get_rank(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while ranks and (best_rank := max(ranks)) > -math.inf:
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            for neighbour in (index - 1, index):
                if 0 <= neighbour < len(ranks):
                    ranks[neighbour] = get_rank(
                        symbols[neighbour] + symbols[neighbour + 1], -math.inf
                    )
        return symbols == ([left, right] if left else [right])

    def segment(self, word: str) -> list[str]:
        # Indexed by the position of a path's last character; the extra entry at -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_pieces = [""] * (len(word) + 1)
        is_unigram = not self._merges
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(word):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                is_unigram or may_follow(last_pieces[end - length], piece)
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        path, end = [], len(word) - 1
        while end >= 0:
            if not last_pieces[end]:
                raise ValueError(f"No piece covers {word[end]!r}")
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]


class PieceCodec:
    """Encodes and decodes arrays of texts. The model must not have user-defined symbols."""

    def __init__(self, file: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=file)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(
                    UNKNOWN_PIECE_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = self._normalise("a").removesuffix("a")
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}

        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._segmenter = Segmenter(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._cache = WordCache(lambda words: map(self._encode_word, words))

        # A text can be split at a character boundary if no piece contains the byte pair that spans it.
        self._cuttable = np.ones((256, 256), bool)
        self._cuttable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._cuttable[pair] = False

    def _normalise(self, text: str) -> str:
        return self._model.normalize(text).replace(SPACE_MARK, " ")

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return [self._ids[piece] for piece in self._segmenter.segment(word)]
        ids = []
        for in_alphabet, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if in_alphabet:
                ids += self._encode_word(run)
            else:
                ids += (
                    [self._byte_ids[byte] for byte in run.encode()]
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(
            pa.array([self._normalise(text.as_py()) for text in texts], pa.string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuttable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        ids, id_offsets = get_bytes_and_offsets(
            concat_runs(
                self._cache.ids(words), np.searchsorted(word_offsets, text_offsets)
            )
        )
        return pa.ListArray.from_arrays(id_offsets // ID_BYTES, ids.view("<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        text_bytes = concat_runs(
            self._surfaces.take(flat_ids),
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        texts = (
            data.as_py().decode(errors="replace").removeprefix(self._prefix)
            for data in text_bytes
        )
        return pa.array(texts, pa.string())
