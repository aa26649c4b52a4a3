"""Word-piece counts of texts, without building the pieces.

A trie of the vocabulary is completed into an automaton: where a letter does
not continue the longest match, the pieces that are then certain are popped
and the walk goes on at the node for the letters left over.  The number of
popped pieces is stored with each transition, so counting is one look-up a
letter, done for many words at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import slices, word_spans

WORD_START = 0x20
#: Fewer words than this are read one after another rather than letter by letter side by side.
FEW_WORDS = 100


class Automaton(NamedTuple):
    """Over states and bytes: the next state and the pieces popped on the way; over states: the pieces still held.

    State 0 is the start of a piece; the last state is that of unknown words.
    """

    next: np.ndarray
    popped: np.ndarray
    held: np.ndarray


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """The automaton of greedy longest-match segmentation into ``pieces``."""
    parents, letters, ends, children, depth = [0], [0], [False], [{}], [0]
    for piece in pieces:
        node = 0
        for letter in piece:
            child = children[node].get(letter)
            if child is None:
                child = children[node][letter] = len(parents)
                parents.append(node)
                letters.append(letter)
                ends.append(False)
                children.append({})
                depth.append(depth[node] + 1)
            node = child
        ends[node] = node > 0
    size, unknown = len(parents) + 1, len(parents)
    following = np.full((size, 256), unknown, np.int32)
    popped = np.zeros((size, 256), np.uint16)
    held = np.zeros(size, np.int32)
    fail, certain = np.zeros(size, np.int32), np.zeros(size, np.uint16)
    parents, letters, ends, depth = map(np.array, (parents, letters, ends, depth))
    for level in range(depth.max() + 1):
        nodes = np.flatnonzero(depth == level)
        if level:
            up, by = parents[nodes], letters[nodes]
            # The root has no failure link: a letter that starts no piece there leads to the unknown state.
            back = np.where(up == 0, unknown, following[fail[up], by])
            fail[nodes] = np.where(ends[nodes], 0, back)
            certain[nodes] = np.where(ends[nodes], 1, certain[up] + popped[fail[up], by])
            held[nodes] = certain[nodes] + held[fail[nodes]]
            following[nodes] = following[fail[nodes]]
            popped[nodes] = popped[fail[nodes]] + certain[nodes, None]
        for node in nodes:
            for letter, child in children[node].items():
                following[node, letter], popped[node, letter] = child, 0
    return Automaton(following, popped, held)


def count_pieces(automaton: Automaton, content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The pieces of each word ``content[start:end]``, read after a space; 1 for a word that can't be segmented."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    unknown = len(automaton.held) - 1
    state = np.full(len(order), automaton.next[0, WORD_START], np.int32)
    total = np.full(len(order), int(automaton.popped[0, WORD_START]), np.int64)
    step, active = 0, int(np.searchsorted(-sizes, 0, "left"))
    while active >= FEW_WORDS:
        letter = content[at[:active] + step]
        total[:active] += automaton.popped[state[:active], letter]
        state[:active] = automaton.next[state[:active], letter]
        step += 1
        active = int(np.searchsorted(-sizes[:active], -step, "left"))
    following, popped = memoryview(automaton.next.reshape(-1)), memoryview(automaton.popped.reshape(-1))
    for word in range(active):
        node, pieces = int(state[word]), 0
        for letter in content[at[word] + step : at[word] + sizes[word]].tobytes():
            pieces += popped[node << 8 | letter]
            node = following[node << 8 | letter]
        state[word] = node
        total[word] += pieces
    out = np.empty(len(order), np.int64)
    out[order] = np.where(state == unknown, 1, total + automaton.held[state])
    return out


_automata: dict[int, Automaton] = {}


def count_tokens(docs: DataFrame, id_col: str, text_col: str, pieces: Iterable[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row: its words and their word pieces by greedy longest match.

    Words are parted by ASCII white space and matched as bytes after a space,
    so ``pieces`` that start with a space begin words.  A word with a part
    that no piece covers counts as one unknown token.  Null and empty texts
    have neither words nor tokens.  Very long words, such as texts without
    spaces, take time in proportion to their length.
    """
    pieces = sorted(pieces)
    key = hash(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _automata:
            _automata[key] = build_automaton(pieces)
        for batch in batches:
            for part in slices(batch, "text"):
                content, starts, ends, first = word_spans(part.column("text"))
                sums = np.concatenate(([0], np.cumsum(count_pieces(_automata[key], content, starts, ends))))
                columns = [part.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(sums[first]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
