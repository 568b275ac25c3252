"""Single-file token shard stored as a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Token ids are encoded as their frequency rank within the shard. Each level stores one bit of every code, most
significant first, and stably partitions the codes by that bit (zeros first) for the next level. The bit planes serve
as both data and index: access, count and locate use rank or select at each level, and each rank or select
decompresses a single block of the plane.

    file = MAGIC, the blocks of every plane, index, index size (8 bytes, little-endian)

Each block is a Zstandard frame of ``BLOCK_BITS`` bits. The index is a Zstandard-compressed NumPy archive containing
the document ids and offsets, the alphabet, the block offsets and each plane's cumulative count of ones per block.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from orderflow.llm.support.arrays import Ragged

MAGIC = b"WVLTMX01"
BLOCK_BITS = 1 << 16


def write_shard(stream: pa.NativeFile, doc_ids: pa.Array, token_ids: Ragged) -> None:
    """Write the documents' token ids to ``stream`` as one shard. Requires at least one token in total."""
    frequencies = np.bincount(token_ids.values)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[token_ids.values]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)

    byte_sizes = [stream.write(MAGIC)]
    cumulative_ones = []
    for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
        zero_parts, one_parts = [], []
        for start in range(0, len(codes), BLOCK_BITS):
            block = codes[start : start + BLOCK_BITS]
            bits = block & (1 << shift) != 0
            byte_sizes.append(stream.write(compressor.compress(np.packbits(bits))))
            zero_parts.append(block.compress(~bits))
            one_parts.append(block.compress(bits))
        cumulative_ones.append(np.cumsum([0, *map(len, one_parts)]))
        codes = np.concatenate(zero_parts + one_parts)

    index = io.BytesIO()
    np.savez(
        index,
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        lacks_id=doc_ids.is_null().to_numpy(zero_copy_only=False),
        doc_offsets=token_ids.offsets,
        alphabet=alphabet.astype(token_ids.values.dtype),
        block_offsets=np.cumsum(byte_sizes),
        ones=np.array(cumulative_ones),
    )
    stream.write(
        stream.write(compressor.compress(index.getvalue())).to_bytes(8, "little")
    )


class Shard:
    """Token shard reader. Document i has id ``doc_ids[i]``, and its tokens start at position ``doc_offsets[i]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token shard.")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        index_end = file.size() - 8
        index = np.load(
            io.BytesIO(
                self._frame(
                    index_end - int.from_bytes(file.read_at(8, index_end), "little"),
                    index_end,
                )
            )
        )
        self.doc_ids = pa.array(index["doc_ids"], mask=index["lacks_id"])
        self.doc_offsets = index["doc_offsets"]
        self._alphabet = index["alphabet"]
        self._block_offsets = index["block_offsets"]
        self._ones = index["ones"]
        self._levels, self._blocks = len(self._ones), self._ones.shape[1] - 1
        self._zeros = (
            np.minimum(np.arange(self._blocks + 1) * BLOCK_BITS, len(self)) - self._ones
        )

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level in range(self._levels):
            rank_before, rank_after = np.split(
                self._rank(level, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + rank_after - rank_before
            positions = np.where(
                rank_after > rank_before,
                self._zeros[level, -1] + rank_before,
                positions - rank_before,
            )
        return self._alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the position range ``[start, end)``."""
        return len(
            self._descend(
                self._path(token_id), start, len(self) if end is None else end
            )
        )

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        path = self._path(token_id)
        leaf_range = self._descend(path, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for level, bit in reversed(list(enumerate(path))):
            positions = self._select(
                level, bit, positions - bit * self._zeros[level, -1]
            )
        return positions

    def documents(self) -> Ragged:
        """Decode all token ids by document, inverting the levels bottom-up and decompressing each block once."""
        lower_codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet)))
        for shift, level in enumerate(reversed(range(self._levels))):
            zero_offsets = self._zeros[level]
            one_offsets = self._zeros[level, -1] + self._ones[level]
            codes = np.empty_like(lower_codes)
            lower_codes[one_offsets[0] :] |= 1 << shift
            for block in range(self._blocks):
                bits = self._bits(level, block)
                block_codes = codes[block * BLOCK_BITS :]
                block_codes[np.flatnonzero(~bits)] = lower_codes[
                    zero_offsets[block] : zero_offsets[block + 1]
                ]
                block_codes[np.flatnonzero(bits)] = lower_codes[
                    one_offsets[block] : one_offsets[block + 1]
                ]
            lower_codes = codes
        return Ragged(self._alphabet[lower_codes], self.doc_offsets)

    def _path(self, token_id: int) -> list[int]:
        """Return the token's code bit at each level, or an empty list if the token is not in the shard."""
        codes = np.flatnonzero(self._alphabet == token_id).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._levels))
        ]

    def _descend(self, path: list[int], start: int, end: int) -> range:
        """Map a token's occurrences in ``[start, end)`` to their contiguous range below the last level."""
        bounds = np.array([start, end if path else start])
        for level, bit in enumerate(path):
            ranks = self._rank(level, bounds)
            bounds = self._zeros[level, -1] + ranks if bit else bounds - ranks
        return range(*bounds)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position in a bit plane."""
        ranks = np.empty_like(positions)
        for block, indices in _group_by_block(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ):
            local_ranks = np.searchsorted(
                np.flatnonzero(self._bits(level, block)),
                positions[indices] - block * BLOCK_BITS,
            )
            ranks[indices] = self._ones[level, block] + local_ranks
        return ranks

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` in a bit plane, for each zero-based k in ``ranks``."""
        cumulative_counts = (self._ones if bit else self._zeros)[level]
        positions = np.empty_like(ranks)
        for block, indices in _group_by_block(
            np.searchsorted(cumulative_counts, ranks, side="right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(level, block) == bit)[
                ranks[indices] - cumulative_counts[block]
            ]
            positions[indices] = block * BLOCK_BITS + local_positions
        return positions

    def _bits(self, level: int, block: int) -> np.ndarray:
        frame_index = level * self._blocks + block
        packed = np.frombuffer(
            self._frame(*self._block_offsets[frame_index : frame_index + 2]), np.uint8
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, len(self) - block * BLOCK_BITS)
        ).view(bool)

    def _frame(self, start: int, end: int) -> bytes:
        return self._decompressor.decompress(self._file.read_at(end - start, start))


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct block number with the indices at which it occurs in ``blocks``."""
    order = np.argsort(blocks, kind="stable")
    unique_blocks, starts = np.unique(blocks[order], return_index=True)
    return zip(unique_blocks.tolist(), np.split(order, starts[1:]))
