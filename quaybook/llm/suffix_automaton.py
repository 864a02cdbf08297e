"""Suffix automaton construction and vectorized cross-parsing of many texts against one automaton.

Cross-parsing (Ziv and Merhav, 1993) splits a text into the longest phrases that occur in a sample.
The closer the text is to the sample's language, the longer and fewer the phrases.
"""

import numpy as np

# Symbol 0 is padding and is not part of any phrase.
PADDING = 0


def build_transitions(sample: bytes) -> np.ndarray:
    """Return (state, byte, next state) rows for the automaton accepting the sample's substrings.

    State 0 is the initial state. There are at most two states and three transitions per byte.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict, suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    transitions: np.ndarray, symbols: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Count the longest-match phrases in each column of ``symbols``.

    ``transitions`` defines an automaton over symbols below ``alphabet_size``. A symbol that does
    not occur in the sample counts as a separate phrase.
    """
    table = _build_parsing_table(transitions, alphabet_size)
    state = np.zeros(symbols.shape[1], np.int32)
    phrase_counts = np.zeros(len(state), np.int32)
    table_indices = np.empty(len(state), np.intp)
    for row in symbols:
        table.take(np.add(state, row, out=table_indices), out=state, mode="clip")
        phrase_counts += state < alphabet_size * alphabet_size
    return phrase_counts


def _build_parsing_table(transitions: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a flat transition table that maps a row offset plus a symbol to the next row offset.

    The automaton's states follow ``alphabet_size`` restart rows. Restart row ``s`` represents a new
    phrase starting with symbol ``s``, and is the target of every missing transition on ``s``.
    """
    state, symbol, target = transitions.T
    restart_offsets = np.arange(alphabet_size, dtype=np.int32) * alphabet_size
    restart_offsets[PADDING] = alphabet_size * alphabet_size
    table = np.tile(restart_offsets, (alphabet_size + target.max(initial=0) + 1, 1))
    table[alphabet_size + state, symbol] = (alphabet_size + target) * alphabet_size
    table[symbol[state == 0]] = table[alphabet_size + target[state == 0]]
    return table.ravel()
