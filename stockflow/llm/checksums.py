"""Vectorized CRC-32 over many spans of a byte array, using lookup tables instead of a byte loop.

A CRC is linear over XOR. A byte's contribution to the register depends only on its value and its
distance from the end, and the initial value's contribution depends only on the length. A span's CRC
is therefore the XOR of one table entry per byte and one constant. Spans longer than ``BLOCK_BYTES``
are split into blocks, whose registers are shifted past the following blocks and XORed together.
"""

from functools import cache

import numpy as np

from stockflow.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_BYTES = 64

# zlib CRC-32 parameters: the reflected polynomial, and the initial value and final XOR mask.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _advance_by_zero_bytes(registers: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the register states after processing 0, 1, ... ``n_bytes`` zero bytes."""
    states = [registers]
    for _ in range(8 * n_bytes):
        states.append((states[-1] >> 1) ^ (states[-1] & 1) * _POLYNOMIAL)
    return np.stack(states[::8])


# Contributions of each byte (indexed by ``256 * distance + byte``) and the initial value (by length).
_POSITION_TABLE = _advance_by_zero_bytes(np.arange(256, dtype=np.uint32), BLOCK_BYTES)[
    1:
].ravel()
_LENGTH_TABLE = _advance_by_zero_bytes(np.array([_ALL_ONES]), BLOCK_BYTES).ravel()


@cache
def _build_shift_table(level: int) -> np.ndarray:
    """Build the table that advances each of a register's four bytes by ``2 ** level`` zero blocks."""
    if level:
        return _shift_registers(_build_shift_table(level - 1), level - 1)
    single_bytes = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    return _advance_by_zero_bytes(single_bytes, BLOCK_BYTES)[-1]


def _shift_registers(registers: np.ndarray, level: int) -> np.ndarray:
    parts = [
        row[(registers >> 8 * byte_idx) & 0xFF]
        for byte_idx, row in enumerate(_build_shift_table(level))
    ]
    return np.bitwise_xor.reduce(parts)


def _compute_block_registers(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """XOR the byte contributions of each span. Spans must be 1 to ``BLOCK_BYTES`` bytes long."""
    lengths = ends - starts
    positions = concat_ranges(starts, lengths)
    table_indices = np.repeat(ends - 1, lengths)
    table_indices -= positions
    table_indices <<= 8
    table_indices |= data.take(positions)
    return np.bitwise_xor.reduceat(
        _POSITION_TABLE.take(table_indices), lengths_to_offsets(lengths)[:-1]
    )


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``zlib.crc32(data[start:end])`` for each span. Spans may overlap but must not be empty."""
    n_blocks = (ends - starts + BLOCK_BYTES - 1) // BLOCK_BYTES
    # Blocks are aligned to the end of the span, so only the first block can be partial.
    head_ends = ends - (n_blocks - 1) * BLOCK_BYTES
    registers = _compute_block_registers(data, starts, head_ends) ^ _LENGTH_TABLE.take(
        head_ends - starts
    )

    if len(long_spans := np.flatnonzero(n_blocks > 1)):
        block_counts = n_blocks[long_spans]
        offsets = lengths_to_offsets(block_counts)
        blocks_after = concat_ranges(0, block_counts)
        block_ends = (
            np.repeat(ends[long_spans], block_counts) - blocks_after * BLOCK_BYTES
        )
        block_starts = np.maximum(
            block_ends - BLOCK_BYTES, np.repeat(starts[long_spans], block_counts)
        )
        block_registers = _compute_block_registers(data, block_starts, block_ends)
        block_registers[offsets[1:] - 1] = registers[long_spans]
        for level in range(int(blocks_after.max()).bit_length()):
            shift_indices = np.flatnonzero(blocks_after >> level & 1)
            block_registers[shift_indices] = _shift_registers(
                block_registers[shift_indices], level
            )
        registers[long_spans] = np.bitwise_xor.reduceat(block_registers, offsets[:-1])
    return registers ^ _ALL_ONES
