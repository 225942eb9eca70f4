"""Estimate cross entropy by parsing a text into the longest phrases found in a sample text.

This is the method of Ziv and Merhav (1993). A suffix automaton of the sample accepts exactly its
substrings, so a phrase ends where there is no transition. Parsing is vectorised across texts.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetfit.llm.batches import split_into_blocks, to_bytes

LANE_BYTES = 512
WARMUP_BYTES = 96
PADDING = 0
# Cost of encoding a phrase's length or a literal byte, on top of its offset in the sample.
PHRASE_OVERHEAD_BITS = 8
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased bytes and offsets, collapsing each run of ASCII non-letters to a space."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    is_extra_space = np.append(is_space & np.roll(is_space, 1), False)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.flatnonzero(
        is_extra_space
    ).searchsorted(offsets)


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build a suffix automaton as (state, byte, next state) rows, with initial state 0."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the phrases in each normalised text (row) under each automaton (column).

    Texts are split into lanes that are parsed in lockstep, so runtime scales with total bytes
    rather than the longest text. Parses from different states converge quickly, so a short warm-up
    almost always recovers the previous lane's end state. The few lanes where it does not are
    reparsed from that state.
    """
    lane_offsets, n_lanes = split_into_blocks(offsets, LANE_BYTES)
    first_lanes = n_lanes.cumsum() - n_lanes
    width = WARMUP_BYTES + LANE_BYTES
    lanes = sliding_window_view(np.pad(data, (WARMUP_BYTES, LANE_BYTES)), width)[
        lane_offsets[:-1]
    ]
    lanes[np.arange(-WARMUP_BYTES, LANE_BYTES) >= np.diff(lane_offsets)[:, None]] = (
        PADDING
    )
    lanes[first_lanes, :WARMUP_BYTES] = PADDING
    is_continuation = ~np.isin(np.arange(len(lanes) + 1), [*first_lanes, len(lanes)])
    columns, counts = lanes.T.tobytes(), []
    for transitions in automata:
        symbol_map, table = _build_transition_table(transitions)
        symbols = np.frombuffer(columns.translate(symbol_map), np.uint8).reshape(
            width, -1
        )
        start_states, _ = _parse(
            table, np.full(len(lanes), table[-1] >> 1), symbols[:WARMUP_BYTES]
        )
        end_states, n_phrases = _parse(table, start_states, symbols[WARMUP_BYTES:])
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane], lane_symbols = (
                    end_states[lane - 1],
                    symbols[WARMUP_BYTES:, lane].tolist(),
                )
                end_states[lane], n_phrases[lane] = _parse(
                    table.data, int(start_states[lane]), lane_symbols
                )
                lane += 1
        counts.append(np.add.reduceat(n_phrases, first_lanes))
    return np.column_stack(counts)


def _parse[Lanes](
    table: Sequence[int], states: Lanes, symbols: Iterable[Lanes]
) -> tuple[Lanes, Lanes]:
    """Return the end state and number of phrases started, for one lane or an array of lanes."""
    n_phrases = 0
    for symbol in symbols:
        entries = table[states + symbol]
        states = entries >> 1
        n_phrases = n_phrases + (entries & 1)
    return states, n_phrases


def _build_transition_table(transitions: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return a byte-to-column map and a flattened transition table.

    Each entry is the next row's offset shifted left by one, with the low bit set at a new phrase.
    The last two columns are for unknown bytes and padding. Both lead to the last row, a state with
    no transitions, from which any byte starts a phrase.
    """
    states, input_bytes, targets = transitions.T
    alphabet = input_bytes[states == 0]
    width = len(alphabet) + 2
    fail_state = targets.max() + 1
    symbol_map = np.full(256, width - 2, np.uint8)
    symbol_map[alphabet], symbol_map[PADDING] = np.arange(len(alphabet)), width - 1
    restart_row = (
        2 * width * np.append(targets[states == 0], [fail_state, fail_state]) + 1
    )
    restart_row[-1] -= 1
    table = np.tile(restart_row, fail_state + 1)
    table[states * width + symbol_map[input_bytes]] = 2 * width * targets
    return symbol_map.tobytes(), table
