"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

    input ∘ normaliser ∘ (pieces ∪ byte fallback)* ∘ merge order

Weights are summed along a path, and the shortest path is the encoding. In a unigram model, a
piece's weight is its negative log probability. BPE scores are ranks and are not additive, so the
last transducer assigns infinite weight to any pair of pieces that BPE merging would not leave
adjacent. Exactly one path remains: the BPE encoding (Berglund and van der Merwe, 2023).

User-defined pieces, such as ``<start_of_turn>``, bypass normalisation. In a unigram model their
arcs have near-zero weight, and in a BPE model no other arc may overlap them.

The cascade is composed with the input lazily, vectorised over all words in a chunk of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelcart.llm.batches import to_list_array, lengths_to_offsets
from reelcart.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Label of fallback arcs. As an index, it selects the extra last row of the per-piece tables.
_FALLBACK = -1
_FALLBACK_PENALTY = 10.0
# Weight reduction per byte after the first, for user-defined pieces in a unigram model.
_SYMBOL_BONUS = 0.1
# Number of slots (a prime) in the cache of computed merge-order arcs.
_REMEMBERED_ARCS = 1_048_573
# Vectorised relaxation covers at least _SHALLOW_BYTES bytes of each word, and continues until at
# most _FEW_WORDS words remain. Their remaining arcs are relaxed one at a time.
_SHALLOW_BYTES = 64
_FEW_WORDS = 16
_ARCS_PER_LIST = 1 << 16


class Lattice(NamedTuple):
    """The arcs of a composed input: each consumes the bytes ``start:end`` and emits ``piece``."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _compile_longest_match(texts: Iterable[str]) -> re.Pattern[bytes] | None:
    """Compile a regex that matches the longest of ``texts``, or return None if there are none."""
    alternatives = [
        re.escape(text.encode()) for text in sorted(texts, key=len, reverse=True)
    ]
    return re.compile(b"|".join(alternatives)) if alternatives else None


class Normaliser:
    """A deterministic transducer that applies the model's character map and whitespace rules."""

    def __init__(self, model: PieceModel) -> None:
        # The map is stored as a double-array trie, followed by its replacement strings.
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_size], "<u4"
        ).astype(np.int64)
        self._outputs = model.character_map[4 + trie_size :]
        self._prefix = b" " if model.dummy_prefix else b""
        self._squeeze = model.squeeze_spaces
        symbols = (
            piece.text for piece in model.pieces if piece.kind == PieceType.USER_DEFINED
        )
        self._symbols = _compile_longest_match(
            text.replace(" ", SPACE_MARK) for text in symbols
        )

    def compose(self, text: bytes) -> bytes:
        """Return the normalised ``text``, with ``SPACE_MARK`` replaced by a plain space."""
        if not text:
            return text
        if len(self._units):
            text = self._map_characters(text)
        if self._squeeze:
            text = b" ".join(filter(None, text.split(b" ")))
        text = self._prefix + text.replace(SPACE_MARK.encode(), b" ")
        return text.rstrip(b" ") if self._squeeze else text

    def _map_characters(self, text: bytes) -> bytes:
        def decode_offset(unit: np.ndarray) -> np.ndarray:
            return unit >> 10 << ((unit & 0x200) >> 6)

        data = np.frombuffer(text + b"\xff", np.uint8)
        start = end = np.arange(len(text))
        state = np.full(len(text), decode_offset(self._units[0]))
        longest_matches = {}
        while len(start):
            state ^= data[end]
            unit = self._units[state]
            active = unit & 0x800000FF == data[end]
            start = start[active]
            end = end[active] + 1
            state = (state ^ decode_offset(unit))[active]
            is_final = unit[active] & 0x100 > 0
            offsets = self._units[state[is_final]] & 0x7FFFFFFF
            replacements = (
                self._outputs[offset : self._outputs.index(0, offset)]
                for offset in offsets
            )
            longest_matches.update(
                zip(start[is_final], zip(end[is_final], replacements))
            )
        for symbol in self._symbols.finditer(text) if self._symbols else ():
            longest_matches[symbol.start()] = symbol.end(), symbol[0]
        parts, cursor = [], 0
        for match_start, (match_end, replacement) in sorted(longest_matches.items()):
            if match_start >= cursor:
                parts += [text[cursor:match_start], replacement]
                cursor = match_end
        return b"".join([*parts, text[cursor:]])


class Lexicon:
    """The Kleene closure of a byte trie of the pieces, with fallback arcs for other characters."""

    def __init__(self, piece_ids: dict[str, int]) -> None:
        arcs: dict[int, int] = {}
        final_states = {}
        self._inside_arc = np.zeros((256, 256), bool)
        self._inside_arc[:, 0x80:0xC0] = True
        for text, piece in piece_ids.items():
            state = 0
            for byte in text.encode():
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_states[state] = piece
        for pair in {pair for text in piece_ids for pair in pairwise(text.encode())}:
            self._inside_arc[pair] = True
        self._arcs = pd.Index(list(arcs), np.int64)
        self._writes = np.full(len(arcs) + 1, -1, np.int32)
        self._writes[list(final_states)] = list(final_states.values())

    def bottlenecks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that no arc can span, such as word boundaries.

        Every path passes through these positions.
        """
        is_spanned = self._inside_arc.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~is_spanned
        return is_boundary

    def compose(self, data: np.ndarray, word_offsets: np.ndarray) -> Lattice:
        """Return the segmentation lattice of the words in ``data`` delimited by ``word_offsets``."""
        word_end = np.repeat(word_offsets[1:], np.diff(word_offsets))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_end = np.zeros(len(data), np.int32)
        char_end[char_starts] = np.append(char_starts, len(data))[1:]
        needs_fallback = char_end > 0

        arc_batches = []
        start = char_starts
        end = char_starts
        state = np.zeros(len(char_starts), np.int64)
        while len(start):
            state = self._arcs.get_indexer(state << 8 | data[end]) + 1
            end = end + 1
            matched = np.flatnonzero(self._writes[state] >= 0)
            arcs = Lattice(start[matched], end[matched], self._writes[state[matched]])
            needs_fallback[arcs.start[arcs.end == char_end[arcs.start]]] = False
            arc_batches.append(arcs)
            active = np.flatnonzero((state > 0) & (end < word_end[start]))
            start = start[active]
            end = end[active]
            state = state[active]
        unmatched = np.flatnonzero(needs_fallback).astype(np.int32)
        arc_batches.append(
            Lattice(unmatched, char_end[unmatched], np.full_like(unmatched, _FALLBACK))
        )
        return Lattice(*map(np.concatenate, zip(*arc_batches)))


class BpeAcceptor:
    """An acceptor of valid BPE encodings. Its state is the previous piece; arcs are built lazily."""

    def __init__(self, model: PieceModel, piece_ids: dict[str, int]) -> None:
        rank = {text: -model.pieces[piece].score for text, piece in piece_ids.items()}
        # Indexed by piece and merge step: the rank of the next merge, and the first and last parts.
        shape = (len(model.pieces) + 1, max(map(len, rank), default=1))
        self._next_rank = np.full(shape, np.inf, np.float32)
        self._head, self._tail = np.full((2, *shape), _FALLBACK, np.int32)
        self.unreachable = []
        merges = {}
        for text, piece in piece_ids.items():
            for split in range(1, len(text)):
                if text[:split] in rank and text[split:] in rank:
                    merges[
                        self._pair(piece_ids[text[:split]], piece_ids[text[split:]])
                    ] = rank[text]
            parts = list(text)
            for step in range(len(text)):
                self._head[piece, step] = piece_ids.get(parts[0], _FALLBACK)
                self._tail[piece, step] = piece_ids.get(parts[-1], _FALLBACK)
                ranks = [
                    rank.get(left + right, np.inf) for left, right in pairwise(parts)
                ]
                if (best := min(ranks, default=np.inf)) == np.inf:
                    break
                self._next_rank[piece, step] = best
                index = ranks.index(best)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) > 1:
                self.unreachable.append(piece)
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_rank = np.array([*merges.values(), np.inf], np.float32)
        self._remembered: np.ndarray | None = None

    def weights(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return 0 where ``piece`` may follow ``prev_piece``, and infinity elsewhere."""
        if self._remembered is None:
            self._remembered = np.full(_REMEMBERED_ARCS, -1, np.int64)
        pairs = self._pair(prev_piece.astype(np.int64), piece)
        slots = pairs % _REMEMBERED_ARCS
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._stay_apart(
                prev_piece[misses], piece[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return np.where(entries & 1, 0.0, np.inf)

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return (left + 1) * len(self._head) + right + 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank; return True where none crosses their boundary."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        i = j = np.zeros(len(left), np.int64)
        while len(pending):
            boundary_pair = self._pair(
                self._tail[left, i].astype(np.int64), self._head[right, j]
            )
            boundary_rank = self._merge_rank[self._merges.get_indexer(boundary_pair)]
            left_rank = self._next_rank[left, i]
            right_rank = self._next_rank[right, j]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < np.inf)
            i = (i + (left_rank <= right_rank))[active]
            j = (j + (left_rank > right_rank))[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_compatible


class Encoder:
    """The compiled transducer cascade for a model. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        ids = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids[piece.kind][piece.text] = piece_id
        self._normaliser = Normaliser(model)
        symbols = ids[PieceType.USER_DEFINED]
        self._lexicon = Lexicon(ids[PieceType.NORMAL] | symbols)
        self._unmergeable = (
            _compile_longest_match(symbols) if model.merges_pairs else None
        )
        self._merge_order = (
            BpeAcceptor(model, ids[PieceType.NORMAL]) if model.merges_pairs else None
        )
        weights = [-piece.score for piece in model.pieces]
        self._weights = np.array([*weights, max(weights) + _FALLBACK_PENALTY])
        bonus = 0 if model.merges_pairs else _SYMBOL_BONUS
        for text, piece in symbols.items():
            self._weights[piece] = bonus * (1 - len(text.encode()))
        if self._merge_order:
            self._weights[self._merge_order.unreachable] = np.inf
        self._unknown = min(ids[PieceType.UNKNOWN].values())
        byte_ids = [
            ids[PieceType.BYTE].get(f"<0x{byte:02X}>", self._unknown)
            for byte in range(256)
        ]
        self._byte_ids = np.array(byte_ids, np.int32)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the piece ids of UTF-8 texts. Each distinct word is encoded only once."""
        texts = [self._normaliser.compose(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._lexicon.bottlenecks(data)
        is_boundary[text_offsets] = True
        if self._unmergeable:
            for start, stop in pairwise(text_offsets):
                for symbol in self._unmergeable.finditer(data.data, start, stop):
                    is_boundary[slice(*symbol.span())] = False
                    is_boundary[list(symbol.span())] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        id_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        # In a model without byte pieces, consecutive unknown characters collapse into one piece.
        is_unknown = ids == self._unknown
        duplicates = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, id_offsets
        )
        return to_list_array(
            np.delete(ids, duplicates),
            id_offsets - np.searchsorted(duplicates, id_offsets),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy()).astype(
            np.int32
        )
        data = np.frombuffer(words.buffers()[2], np.uint8, word_offsets[-1])
        path = self._shortest_paths(
            self._lexicon.compose(data, word_offsets), word_offsets
        )
        ids_by_byte = np.repeat(path.piece, path.end - path.start)
        emit_mask = ids_by_byte == _FALLBACK
        ids_by_byte[emit_mask] = self._byte_ids[data[emit_mask]]
        emit_mask[path.start] = True
        return to_list_array(
            ids_by_byte[emit_mask], lengths_to_offsets(emit_mask)[word_offsets]
        )

    def _shortest_paths(self, lattice: Lattice, word_offsets: np.ndarray) -> Lattice:
        """Return the arcs of each word's shortest (Viterbi) path, in input order.

        States are byte positions, and state 0 is the start state of every word. A prefix has only
        one BPE encoding, so the best arc into a position also determines the only reachable state
        of the BPE acceptor there. Ties are broken in favour of the longest last piece.
        """
        depth = (
            lattice.start
            - np.repeat(word_offsets[:-1], np.diff(word_offsets))[lattice.start]
        )
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source = np.where(depth > 0, lattice.start, 0)
        distance = np.append(0.0, np.full(word_offsets[-1], np.inf))
        last_piece = np.full(len(distance), _FALLBACK, np.int32)
        last_arc = np.zeros(len(distance), np.int64)
        vectorised_depth = np.sort(np.diff(word_offsets))[:-_FEW_WORDS].max(
            initial=_SHALLOW_BYTES
        )
        depth_offsets = np.unique(
            lengths_to_offsets(np.bincount(depth)[:vectorised_depth])
        )
        for start, stop in pairwise(depth_offsets):
            arcs = order[start:stop]
            src = source[arcs]
            dst = lattice.end[arcs]
            piece = lattice.piece[arcs]
            cost = distance[src] + self._weights[piece]
            if self._merge_order:
                cost += self._merge_order.weights(last_piece[src], piece)
            (improved,) = (cost < distance[dst]).nonzero()
            dst = dst[improved]
            distance[dst], last_piece[dst] = cost[improved], piece[improved]
            last_arc[dst] = arcs[improved]
        self._relax_singly(
            lattice, order[depth_offsets[-1] :], distance, last_piece, last_arc
        )

        on_path = np.zeros(len(distance), bool)
        states = word_offsets[1:]
        while len(states := states[states > 0]) > _FEW_WORDS:
            on_path[states] = True
            states = source[last_arc[states]]
        for state in states:
            while state:
                on_path[state], state = True, source[last_arc[state]]
        return Lattice(*(column[last_arc[on_path]] for column in lattice))

    def _relax_singly(
        self, lattice: Lattice, arcs: np.ndarray, *best: np.ndarray
    ) -> None:
        """Relax the remaining arcs of long words in a loop; too few share a depth to vectorise."""

        @lru_cache(_ARCS_PER_LIST)
        def get_arc_weight(prev_piece: int, piece: int) -> float:
            acceptor = self._merge_order
            transition_weight = (
                acceptor.weights(np.array([prev_piece]), np.array([piece]))[0]
                if acceptor
                else 0
            )
            return float(self._weights[piece] + transition_weight)

        distance, last_piece, last_arc = map(memoryview, best)
        for start in range(0, len(arcs), _ARCS_PER_LIST):
            batch = arcs[start : start + _ARCS_PER_LIST]
            columns = (column[batch].tolist() for column in lattice)
            for arc, src, dst, piece in zip(batch.tolist(), *columns):
                cost = distance[src] + get_arc_weight(last_piece[src], piece)
                if cost < distance[dst]:
                    distance[dst], last_piece[dst], last_arc[dst] = cost, piece, arc
