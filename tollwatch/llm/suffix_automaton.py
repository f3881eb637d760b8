"""A byte-level suffix automaton, packed for vectorized matching of thousands of texts at once.

The automaton accepts exactly the substrings of its text; see Blumer et al., "The Smallest Automaton
Recognizing the Subwords of a Text" (1985). Transitions are stored in one array: a state is an
offset, and the entry at ``state + byte`` encodes the next state and the transition's byte label.
"""

import numpy as np

# Pads a lane past the end of its text. Texts must not contain this byte or the zero byte.
PADDING = 0xFF
_DEAD, _ROOT = 0, 1


def build_automaton(text: bytes) -> np.ndarray:
    return _pack_transitions(_build_transitions(text))


def count_phrases(automaton: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of ``lanes``.

    A phrase is extended while it remains a substring of the automaton's text. Each padding byte and
    each byte absent from that text counts as a separate phrase.
    """
    byte_values = np.arange(256)
    root_entries = automaton[_ROOT + byte_values]
    restart_entries = np.where(root_entries & 0xFF == byte_values, root_entries, _DEAD)
    states = np.full(lanes.shape[1], _DEAD, np.int32)
    phrase_counts = np.zeros(lanes.shape[1], np.int16)
    for symbols in lanes:
        entries = automaton.take(states + symbols)
        is_mismatch = entries.astype(np.uint8) != symbols
        phrase_counts += is_mismatch
        entries += (restart_entries.take(symbols) - entries) * is_mismatch
        states = entries >> 8
    return phrase_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack each state at the next offset where all its transitions fit without collisions."""
    offsets = [0] * len(transitions)
    offset, occupied_mask = _ROOT, 0
    for state in sorted(
        range(len(transitions)), key=lambda state: -len(transitions[state])
    ):
        required_mask = sum(1 << byte for byte in transitions[state])
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets[state] = offset
        offset = offset + 1
        occupied_mask = (occupied_mask | required_mask) >> 1
    if offset >= 2**23:
        raise ValueError("the text is too long for one automaton")
    table = [0] * (offset + 256)
    for state, outgoing in enumerate(transitions):
        for byte, target in outgoing.items():
            table[offsets[state] + byte] = offsets[target] << 8 | byte
    return np.array(table, np.int32)
