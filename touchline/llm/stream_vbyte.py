"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, four per control byte starting at the lowest bits, so
the decoder never inspects a data byte. One table lookup per control byte determines which of the 16
bytes of its four integers are stored.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as (control bytes, data bytes), zero-padding the last group of four."""
    padded = np.zeros(4 * control_byte_count(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).take(_stored_byte_indexes(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    expanded = np.zeros(16 * len(control), np.uint8)
    expanded[_stored_byte_indexes(control)] = data
    return expanded.view("<u4")[:count]


def control_byte_count(count: int) -> int:
    return (count + 3) // 4


def _stored_byte_indexes(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0))
