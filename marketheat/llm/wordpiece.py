"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Based on Song, Salcianu, Song, Dopson and Zhou, *Fast WordPiece Tokenization* (2021).
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marketheat.llm.arrays import row_sums
from marketheat.llm.frames import with_text_results
from marketheat.llm.words import to_utf8_bytes, split_words

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_CHUNK_BYTES = 8 * 2**20


class PieceAutomaton:
    """A vocabulary trie with failure links, which are followed when a match cannot be extended.

    ``failure[node]`` is the node for the suffix that remains after popping the longest matching
    pieces off the text matched so far, and ``popped[node]`` is the number of pieces popped.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        """Build the trie from the pieces that can start a word and those that can continue one."""
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_WORD_REST, continuation_pieces),
        ):
            for piece in filter(None, pieces):
                node = root
                for byte in piece.encode():
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)
        self.edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self.failure, self.popped = _build_failure_links(children, terminal_nodes)

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Load a SentencePiece ``.model``, or a vocabulary that marks continuations with ``##``.

        SentencePiece marks word-initial pieces with ``▁``. Its single-character pieces can also
        start a word, and its control, unknown and byte tokens are excluded.
        """
        if not str(path).endswith(".model"):
            pieces = Path(path).read_text(encoding="utf-8").split("\n")
            continuations = [piece[2:] for piece in pieces if piece.startswith("##")]
            return cls(
                (piece for piece in pieces if not piece.startswith("##")), continuations
            )
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(token_id)
            for token_id in range(len(model))
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        ]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith("▁")]
        continuations = [piece for piece in pieces if not piece.startswith("▁")]
        return cls(
            initial_pieces + [piece for piece in continuations if len(piece) == 1],
            continuations,
        )

    def count(self, word: bytes) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, total = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                total, node = total + popped[node], failure[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node != _WORD_REST:
            total, node = total + popped[node], failure[node]
            if node == _NOWHERE:
                return 0
        return total


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. There is no maximum word length,
    and all three counts are zero for null or empty text. Rows are processed independently and
    regardless of ID, so duplicates are preserved and empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = split_words(texts)
        distinct_words = to_utf8_bytes(words.spellings)
        piece_counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
            words.codes
        ]
        n_unknown = row_sums(piece_counts == 0, words.offsets)
        return (
            words.counts,
            row_sums(piece_counts, words.offsets) + n_unknown,
            n_unknown,
        )

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_text_results(docs, schema, count_batch, chunk_bytes=_CHUNK_BYTES)


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list, list]:
    """Compute failure links and pop counts breadth-first, so shorter matches are resolved first."""
    failure = [_NOWHERE] * len(children)
    popped = [0] * len(children)
    queue = deque([_WORD_START, _WORD_REST])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], popped[node] = _WORD_REST, 1
                continue
            fallback = failure[parent]
            pop_count = popped[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + popped[fallback]
            if fallback != _NOWHERE:
                failure[node], popped[node] = children[fallback][byte], pop_count
    return failure, popped
