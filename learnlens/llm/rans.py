"""Range asymmetric numeral system (rANS) with a static frequency table.

A block spreads its symbols over ``LANES`` interleaved coder states, so every
NumPy step codes one symbol of each lane. States are 64-bit and give off 32-bit
words. Blocks share the table and nothing else: each decodes on its own.
"""

from __future__ import annotations

import numpy as np

LANES = 512
BLOCK_SYMBOLS = 1 << 16
LOWEST_STATE = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


class FrequencyTable:
    """Frequencies of the symbols present, scaled to a power of two and never zero."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols.astype("<u4"), frequencies.astype("<u4")
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.starts = np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies

    @classmethod
    def of(cls, values: np.ndarray) -> FrequencyTable:
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        total = 1 << max(14, int(symbols.size).bit_length() + 3)
        scaled = 1 + counts * (total - symbols.size) // counts.sum()
        scaled[np.argmax(counts)] += total - scaled.sum()
        return cls(symbols, scaled)

    def places(self) -> np.ndarray:
        """The index of each symbol value in the table."""
        at = np.zeros(int(self.symbols[-1]) + 1, np.int32)
        at[self.symbols] = np.arange(self.symbols.size)
        return at

    def slots(self) -> np.ndarray:
        """The symbol's index for each slot of the scaled range."""
        return np.repeat(np.arange(self.symbols.size), self.frequencies)


def encode_block(values: np.ndarray, table: FrequencyTable, places: np.ndarray) -> bytes:
    """Final lane states, then the words in the order the decoder takes them."""
    steps = -(-values.size // LANES)
    index = np.zeros(steps * LANES, np.int64)  # the last step is filled up with the first symbol
    index[:values.size] = places[values]
    frequency = table.frequencies[index].astype(np.uint64).reshape(steps, LANES)
    start = table.starts[index].reshape(steps, LANES)
    bits = np.uint64(table.bits)
    limit = frequency << np.uint64(63 - table.bits)
    states = np.full(LANES, LOWEST_STATE, np.uint64)
    words = []
    for step in range(steps - 1, -1, -1):
        full = states >= limit[step]
        words.append(states[full].astype("<u4"))
        states[full] >>= WORD_BITS
        quotient, rest = np.divmod(states, frequency[step])
        states = (quotient << bits) + rest + start[step]
    return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, size: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The ``size`` symbols of a block."""
    states = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * LANES)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    frequencies = table.frequencies.astype(np.uint64)
    steps = -(-size // LANES)
    index = np.empty((steps, LANES), np.int64)
    taken = 0
    for step in range(steps):
        slot = states & mask
        found = slots[slot.astype(np.int64)]
        index[step] = found
        states = frequencies[found] * (states >> bits) + slot - table.starts[found]
        low = np.flatnonzero(states < LOWEST_STATE)
        states[low] = (states[low] << WORD_BITS) | words[taken:taken + low.size]
        taken += low.size
    return table.symbols[index.reshape(-1)[:size]]
