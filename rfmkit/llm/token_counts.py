"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie.  Each node knows how many pieces are settled when the
text leaves it (its popped tokens) and where matching goes on (its failure
link), so one pass over a word counts its pieces in time linear in its length.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rfmkit.llm.texts import with_text_columns

#: Marks the beginning of a word, in the vocabulary and in front of every word.
WORD_START = "▁"
#: A word or a single other sign; white space separates.
PIECES = re.compile(r"\w+|[^\w\s]")
#: Distinct words remembered by a task before it starts afresh.
REMEMBERED = 500_000


class Automaton(NamedTuple):
    """Trie nodes by number: children by character, failure link, and tokens popped by taking it."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]


def read_pieces(model_file: str) -> list[str]:
    """Pieces of a SentencePiece model, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Builds the trie breadth first, so that links point to finished nodes.

    A character that occurs in pieces but is none itself counts as its UTF-8 bytes.
    """
    cost = {piece: 1 for piece in vocabulary if piece}
    for sign in {c for piece in cost for c in piece} - cost.keys():
        cost[sign] = len(sign.encode("utf-8", "surrogatepass"))
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for piece, tokens in cost.items():
        node = 0
        for sign in piece:
            if sign not in children[node]:
                children[node][sign] = len(children)
                children.append({})
            node = children[node][sign]
        ends[node] = tokens
    failure, popped = [0] * len(children), [0] * len(children)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for sign, node in children[parent].items():
            queue.append(node)
            if node in ends:
                popped[node] = ends[node]
                continue
            # The longest piece seen ends at the parent or earlier; match what is left again.
            link, tokens = failure[parent], popped[parent]
            while sign not in children[link]:
                tokens += popped[link]
                link = failure[link]
            failure[node], popped[node] = children[link][sign], tokens
    return Automaton(children, failure, popped)


def count_pieces(word: str, automaton: Automaton) -> int:
    """Number of longest-match pieces of one word; a character that no piece holds counts as its UTF-8 bytes."""
    children, failure, popped = automaton
    node = tokens = 0
    for sign in word:
        while sign not in children[node]:
            if not node:
                tokens += len(sign.encode("utf-8", "surrogatepass"))
                break
            tokens += popped[node]
            node = failure[node]
        else:
            node = children[node][sign]
    while node:
        tokens += popped[node]
        node = failure[node]
    return tokens


def count_tokens(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """Adds n_words and n_tokens for the vocabulary in ``model_file``; ``keep`` names the columns to carry along.

    The file is read once, where the job starts, and sent to the tasks: its size
    does not depend on the data.  Null and empty texts have no tokens.  Repeated
    rows are counted each; existing columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    state: dict = {}

    def compute(texts: pa.Array) -> dict:
        if not state:
            state.update(automaton=build_automaton(shared.value), known={})
        automaton, known = state["automaton"], state["known"]
        if len(known) > REMEMBERED:
            known.clear()
        words, tokens = [], []
        for text in texts.to_pylist():
            count = total = 0
            for chunk, times in Counter(text.split()).items():
                sizes = known.get(chunk)
                if sizes is None:
                    parts = PIECES.findall(chunk)
                    sizes = known[chunk] = (len(parts), sum(count_pieces(WORD_START + p, automaton) for p in parts))
                count += sizes[0] * times
                total += sizes[1] * times
            words.append(count)
            tokens.append(total)
        return {"n_words": words, "n_tokens": tokens}

    return with_text_columns(docs, "n_words long, n_tokens long", compute, keep)
