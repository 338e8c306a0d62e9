"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Two sets that meet the Jaccard similarity threshold differ in at most k elements. For each size
band, the domain is hashed into more than k partitions, each with three cells. A signature is a
set's projection onto two of a partition's three cells, so two sets that differ by at most one
element in a partition share a signature for it.

Signatures are pruned by prefix filtering: each set selects them rarest first, in a globally
consistent order, until k differences could not change them all. Two similar sets therefore both
select their first common signature, and empty or boilerplate projections are rarely used.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import floor

import numpy as np

from shelflists.llm.arrays import splitmix64

_CELLS = 3

# One differing element can change two of a partition's signatures; the third requires another.
_DIFFERENCES_TO_SPOIL = np.array([1, 0, 1])


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold. Set sizes are grouped into bands by bit length."""

    threshold: Fraction

    def max_differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and any similar set."""
        return floor(size / self.threshold) - size

    def signatures(self, elements: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return a set's signatures, given the number of sets containing each 64-bit element.

        Two sets match in the larger set's band. Signatures no other set can share are omitted.
        """
        size = len(elements)
        bands = range(
            size.bit_length(), (size + self.max_differences(size)).bit_length() + 1
        )
        return np.concatenate(
            [self._in_band(elements, frequencies, band) for band in bands]
        )

    def _in_band(
        self, elements: np.ndarray, frequencies: np.ndarray, band: int
    ) -> np.ndarray:
        n_partitions = self.max_differences((1 << band) - 1) + 1
        hashes = splitmix64(elements)
        cells = np.divmod(
            (hashes % np.uint64(n_partitions * _CELLS)).astype(np.int64), _CELLS
        )
        cell_hashes = np.zeros((n_partitions, _CELLS), np.uint64)
        np.add.at(cell_hashes, cells, hashes)
        cell_min_freqs = np.full((n_partitions, _CELLS), np.iinfo(np.int64).max)
        np.minimum.at(cell_min_freqs, cells, frequencies)

        # The signature in column j excludes cell j.
        salts = splitmix64(np.arange(cell_hashes.size) + (band << 48)).reshape(
            cell_hashes.shape
        )
        signatures = splitmix64(
            cell_hashes.sum(axis=1, keepdims=True) - cell_hashes + salts
        )
        freq_bounds = np.minimum(
            cell_min_freqs[:, [1, 2, 0]], cell_min_freqs[:, [2, 0, 1]]
        )

        edit_costs = _DIFFERENCES_TO_SPOIL[
            np.lexsort((signatures, freq_bounds)).argsort()
        ].ravel()
        signatures = signatures.ravel()
        freq_bounds = freq_bounds.ravel()
        order = np.lexsort((signatures, freq_bounds))
        required_cost = self.max_differences(len(elements)) + 1
        prefix_end = np.searchsorted(np.cumsum(edit_costs[order]), required_cost)
        prefix = order[: prefix_end + 1]
        return signatures[prefix[freq_bounds[prefix] > 1]].view(np.int64)
