"""Token shards: token ids in patched frame-of-reference (PFOR) blocks, indexed by block and document.

Shard layout (all numbers are little-endian):

- the 8-byte ``MAGIC``, then the document count and block count, as int64;
- the document ids and their offsets into the token ids, as int64;
- the byte offsets of the blocks within the body that follows, as int64;
- the blocks of 128 token ids. The last block is padded with its final id.

Block layout:

- the minimum id as uint32, which is subtracted from every id to give the deltas;
- one byte each for the bit width, the exception count and the bytes per exception;
- the low ``width`` bits of all deltas, as one 16-byte bit plane per bit;
- the positions of the exceptions (deltas that need more bits), one byte each, then their high bits.
"""

import numpy as np

from viewloom.kernels.arrays import iter_row_slices
from viewloom.llm.kernels.batches import expand_group_indices, sizes_to_offsets

MAGIC = b"VLPFOR1\n"
BLOCK = 128

_BIT_PLANE_BYTES = BLOCK // 8
_BLOCK_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_shard(
    doc_ids: np.ndarray, doc_sizes: np.ndarray, token_ids: np.ndarray, percentile: float
) -> bytes:
    """Encode documents of ``doc_sizes`` tokens each as a shard.

    Each block's bit width is chosen to fit ``percentile`` percent of its ids.
    """
    blocks = np.pad(token_ids, (0, -len(token_ids) % BLOCK), mode="edge").reshape(
        -1, BLOCK
    )
    encoded = [
        _encode_blocks(blocks[chunk].astype("<u4"), percentile)
        for chunk in iter_row_slices(len(blocks), 16 * BLOCK)
    ]
    block_offsets = sizes_to_offsets(
        np.concatenate([block_sizes for _, block_sizes in encoded])
    )
    index = np.concatenate(
        [
            [len(doc_ids), len(blocks)],
            doc_ids,
            sizes_to_offsets(doc_sizes),
            block_offsets,
        ]
    )
    return b"".join(
        [MAGIC, index.astype("<i8").tobytes(), *(body for body, _ in encoded)]
    )


class ShardReader:
    """Reads a shard from any buffer, such as a memory map, decoding only the requested blocks."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError("not a token shard")
        n_docs, n_blocks = data[8:24].view("<i8")
        *index, self._body = np.split(
            data[24:], 8 * np.cumsum([n_docs, n_docs + 1, n_blocks + 1])
        )
        self.doc_ids, self.offsets, self._block_offsets = (
            section.view("<i8") for section in index
        )
        if (
            len(self._block_offsets) <= n_blocks
            or len(self._body) != self._block_offsets[-1]
        ):
            raise ValueError("the token shard is incomplete")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        first_block = start // BLOCK
        block_starts = self._block_offsets[first_block : -(-stop // BLOCK)]
        blocks = [
            _decode_blocks(self._body, block_starts[chunk])
            for chunk in iter_row_slices(len(block_starts), 16 * BLOCK)
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            start - first_block * BLOCK : stop - first_block * BLOCK
        ]


def _encode_blocks(blocks: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode blocks as fixed-width rows, strip the padding, and return the bytes and block sizes."""
    header = np.zeros(len(blocks), _BLOCK_HEADER_DTYPE)
    header["base"] = blocks.min(axis=1)
    deltas = blocks - header["base"][:, None]
    rank = max(0, int(np.ceil(BLOCK * percentile / 100)) - 1)
    header["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> header["width"][:, None]
    block_idx, positions = np.nonzero(high_bits > 0)
    header["n_exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    slots = expand_group_indices(header["n_exceptions"])
    exception_positions = np.zeros(
        (len(blocks), header["n_exceptions"].max()), np.uint8
    )
    exception_bits = np.zeros(exception_positions.shape, "<u4")
    exception_positions[slots], exception_bits[slots] = (
        positions,
        high_bits[block_idx, positions],
    )
    planes = [
        np.packbits(deltas & (1 << bit) > 0, bitorder="little")
        for bit in range(header["width"].max())
    ]
    sections = [header, *planes, exception_positions, exception_bits]
    rows = np.hstack(
        [section.view(np.uint8).reshape(len(blocks), -1) for section in sections]
    )
    used_mask = np.hstack(_used_byte_masks(header))
    return rows[used_mask].tobytes(), used_mask.sum(axis=1)


def _decode_blocks(body: np.ndarray, starts: np.ndarray) -> np.ndarray:
    header = (
        body[starts[:, None] + np.arange(_BLOCK_HEADER_DTYPE.itemsize)]
        .view(_BLOCK_HEADER_DTYPE)
        .ravel()
    )
    section_masks = _used_byte_masks(header)
    used_mask = np.hstack(section_masks)
    rows = np.zeros(used_mask.shape, np.uint8)
    rows[used_mask] = body[starts[0] : starts[0] + np.count_nonzero(used_mask)]
    section_ends = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
    _, planes, exception_positions, exception_bits = np.hsplit(rows, section_ends)

    delta_bytes = np.zeros((4, len(starts) * BLOCK), np.uint8)
    for bit in range(header["width"].max()):
        plane = planes[:, bit * _BIT_PLANE_BYTES : (bit + 1) * _BIT_PLANE_BYTES]
        delta_bytes[bit // 8] |= np.unpackbits(plane, bitorder="little") << bit % 8
    deltas = np.column_stack(delta_bytes).view("<u4").reshape(-1, BLOCK)
    block_idx, slot = expand_group_indices(header["n_exceptions"])
    high_bits = np.ascontiguousarray(exception_bits).view("<u4")[block_idx, slot]
    deltas[block_idx, exception_positions[block_idx, slot]] |= (
        high_bits << header["width"][block_idx]
    )
    return (deltas + header["base"][:, None]).ravel()


def _used_byte_masks(header: np.ndarray) -> list[np.ndarray]:
    """Return masks of the bytes each block uses in its header, bit planes, exception positions and high bits."""
    planes = np.arange(header["width"].max()) < header["width"][:, None]
    exceptions = (
        np.arange(header["n_exceptions"].max()) < header["n_exceptions"][:, None]
    )
    high_bytes = np.arange(4) < header["high_bytes"][:, None]
    return [
        np.ones((len(header), _BLOCK_HEADER_DTYPE.itemsize), bool),
        planes.repeat(_BIT_PLANE_BYTES, axis=1),
        exceptions,
        (exceptions[:, :, None] & high_bytes[:, None, :]).reshape(len(header), -1),
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
