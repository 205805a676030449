"""Count distinct log lines with bitmaps, ignoring duplicate deliveries without shuffling the lines.

Line numbers are grouped into blocks of 64, and each block is stored as a 64-bit bitmap. Setting
a bit is idempotent, so bitmaps can be merged before a shuffle and across streaming micro-batches.
This also reduces the shuffled rows 64-fold for a worker that logs heavily.
"""

from __future__ import annotations


def block_index(line_no: str) -> str:
    """Return the block index of a line. Group by this before using `collect_line_set`."""
    return f"shiftright({line_no}, 6)"


def collect_line_set(line_no: str, condition: str = "true") -> str:
    """Aggregate the lines in one block that match `condition` into a bitmap."""
    return f"bit_or(IF({condition}, shiftleft(1L, int({line_no} & 63)), 0L))"


def count_lines(bitmaps: str) -> str:
    """Aggregate the bitmaps of distinct blocks into a total line count."""
    return f"sum(bit_count({bitmaps}))"


def line_numbers(block: str, bitmap: str) -> str:
    """Decode a block's bitmap into an array of line numbers."""
    return f"filter(sequence({block} * 64, {block} * 64 + 63), line -> getbit({bitmap}, int(line & 63)) = 1)"
