"""Lossless compression of individual values that are shuffled, sorted or stored as state."""

import pyarrow as pa

_CODEC = "zstd"
_SIZE_BYTES = 4


def compress(data: bytes) -> bytes:
    """Compress `data` with Zstandard and prefix the result with the uncompressed size."""
    return len(data).to_bytes(_SIZE_BYTES) + pa.compress(data, _CODEC, asbytes=True)


def decompress(value: bytes) -> bytes:
    """Decompress a value produced by `compress`."""
    size = int.from_bytes(value[:_SIZE_BYTES])
    return pa.decompress(value[_SIZE_BYTES:], size, _CODEC, asbytes=True)
