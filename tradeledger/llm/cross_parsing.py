"""Cross parsing (Ziv and Merhav, 1993): greedily split a text into its longest matches in a reference sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeledger.llm.runs import run_bounds, run_numbers
from tradeledger.llm.texts import utf8_bytes

WINDOW_BYTES = 256
PADDING = 0
_SPACE = ord(" ")
_UNKNOWN_SYMBOL = 1

# Maps every ASCII byte that is not a lowercase letter to a space.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint8,
)


def letter_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into windows of ``WINDOW_BYTES`` bytes and return them with each window's text index.

    Texts are lowercased, and runs of ASCII non-letters are collapsed to one space. The last window of
    each text is padded with ``PADDING``. Fixed-size windows allow vectorized parsing of texts of any length.
    """
    raw, lengths = utf8_bytes(pc.utf8_lower(texts))
    letters = _LETTERS_ONLY[raw]
    starts = run_bounds(lengths)[:-1][lengths > 0]
    keep_mask = letters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    clean_lengths = np.zeros_like(lengths)
    clean_lengths[lengths > 0] = np.add.reduceat(keep_mask, starts, dtype=np.int32)

    n_windows = -(-clean_lengths // WINDOW_BYTES)
    windows = np.full((n_windows.sum(), WINDOW_BYTES), PADDING, np.uint8)
    is_text = np.repeat(
        np.tile([True, False], len(clean_lengths)),
        np.stack(
            [clean_lengths, n_windows * WINDOW_BYTES - clean_lengths], axis=1
        ).ravel(),
    )
    windows.reshape(-1)[is_text] = letters[keep_mask]
    return windows, run_numbers(n_windows)


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the suffix automaton of ``sample``. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def build_phrase_tables(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Compile the suffix automaton of ``sample`` into a byte-to-symbol lookup and a transition table.

    A missing transition ends the current longest match and starts a new phrase with that symbol.
    The first rows, one per symbol, are these phrase-start states, so a parser can count phrases from
    the state alone. Each transition is stored as the offset of its target row in the flattened table.
    """
    alphabet = sorted(set(sample))
    n_symbols = len(alphabet) + 2
    byte_to_symbol = np.full(256, _UNKNOWN_SYMBOL, np.uint8)
    byte_to_symbol[[PADDING, *alphabet]] = [PADDING, *range(2, n_symbols)]
    automaton = build_suffix_automaton(
        byte_to_symbol[np.frombuffer(sample, np.uint8)].tobytes()
    )
    transition_table = np.tile(
        np.arange(n_symbols, dtype=np.int32), (n_symbols + len(automaton), 1)
    )
    for state, transitions in enumerate(automaton):
        for symbol, target in transitions.items():
            transition_table[n_symbols + state, symbol] = n_symbols + target
    transition_table[2:n_symbols] = transition_table[transition_table[n_symbols, 2:]]
    return byte_to_symbol, transition_table * n_symbols


def count_phrases(
    windows: np.ndarray, byte_to_symbol: np.ndarray, transition_table: np.ndarray
) -> np.ndarray:
    """Count the longest-match phrases in each window. A byte missing from the sample counts as one phrase."""
    transitions = transition_table.reshape(-1)
    phrase_start_limit = transition_table.shape[1] ** 2
    states, phrase_counts = np.zeros((2, len(windows)), np.int32)
    for column in np.asfortranarray(windows).T:
        states = transitions.take(states + byte_to_symbol.take(column))
        phrase_counts += (states < phrase_start_limit) & (column != PADDING)
    return phrase_counts
