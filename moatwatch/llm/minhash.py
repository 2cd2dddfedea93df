"""MinHash signatures and LSH banding."""

import math
from dataclasses import dataclass

import numpy as np

from moatwatch.llm.blocks import Ragged
from moatwatch.llm.shingles import mix64

# A bucket's low bits store its band index, and a set of bands must fit in one 64-bit mask.
MAX_BANDS = 64

_MAX_ROWS = 32
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if their signatures match in all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_bands: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= max_bands <= MAX_BANDS):
            raise ValueError(
                f"need 0 < threshold <= 1, 0 < recall < 1 and 1 <= max_bands <= {MAX_BANDS}"
            )
        if threshold == 1:
            return cls(1, _MAX_ROWS)
        for rows in range(_MAX_ROWS, 0, -1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands <= max_bands:
                return cls(bands, rows)
        raise ValueError(
            f"{max_bands} bands cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: Ragged) -> Ragged:
        """Return one LSH bucket per band for each set. Empty sets get no buckets."""
        is_non_empty = shingles.sizes > 0
        shingle_sets = Ragged.of_sizes(shingles.values, shingles.sizes[is_non_empty])
        signatures = compute_signatures(shingle_sets, self.bands * self.rows).reshape(
            -1, self.rows, self.bands
        )
        weights = mix64(np.arange(1, self.rows + 1)) | 1
        band_hashes = mix64((signatures * weights[:, None]).sum(axis=1))
        buckets = band_hashes * MAX_BANDS + np.arange(self.bands, dtype=np.uint64)
        return Ragged.of_sizes(buckets.ravel(), is_non_empty * self.bands)


def compute_signatures(shingle_sets: Ragged, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_bins`` values per set. All sets must be non-empty.

    Uses one-permutation hashing (Li, Owen and Zhang, 2012): every shingle is hashed to one bin and
    each bin keeps its minimum, so the cost per shingle is independent of the signature length. An
    empty bin copies the first non-empty bin in a probe order shared by all sets. Either way, two
    sets match in a bin with probability equal to their Jaccard similarity.
    """
    bins = (((shingle_sets.values & 0xFFFFFFFF) * num_bins) >> 32).view(np.int64)
    bins += np.repeat(np.arange(len(shingle_sets)) * num_bins, shingle_sets.sizes)
    signatures = np.full((len(shingle_sets), num_bins), _EMPTY_BIN, np.uint64)
    np.minimum.at(signatures.reshape(-1), bins, shingle_sets.values)
    return _densify(signatures)


def _densify(signatures: np.ndarray) -> np.ndarray:
    """Fill each bin from the first non-empty bin in its probe sequence, starting with itself.

    The search runs on a matrix of probe indices, which use a much smaller dtype than the hashes.
    """
    num_sets, num_bins = signatures.shape
    shifts = np.append(0, np.argsort(mix64(np.arange(1, num_bins))) + 1)
    sentinel = ~np.min_scalar_type(num_bins).type(0)
    empty_mask = np.tile(
        np.ascontiguousarray((signatures == _EMPTY_BIN).T) * sentinel, (2, 1)
    )
    first_hit = np.full((num_bins, num_sets), sentinel)
    for probe_idx, shift in enumerate(shifts.tolist()):
        np.minimum(
            first_hit, empty_mask[shift : shift + num_bins] | probe_idx, out=first_hit
        )
    source_bins = shifts.take(np.ascontiguousarray(first_hit.T))
    source_bins += np.arange(num_bins)
    source_bins += 2 * num_bins * np.arange(num_sets)[:, None]
    return np.concatenate([signatures, signatures], axis=1).take(source_bins)
