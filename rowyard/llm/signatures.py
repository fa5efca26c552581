"""Generate candidate pairs with MinHash LSH banding and prune them with Bayesian inference."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, concat, lit, transform, xxhash64

from rowyard.llm.kernels.minhash import HASHES_PER_BATCH, HASH_BITS


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets reach ``percent`` Jaccard similarity.

    ``miss_probability`` bounds the false negative rate for a pair at the threshold, and is split
    evenly between banding and pruning. More similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 2e-5
    band_hashes: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.percent < 100 and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Need a word per shingle, 1 to 99 percent, and a probability."
            )
        if HASHES_PER_BATCH % self.band_hashes:
            raise ValueError(f"The hashes of a band must divide {HASHES_PER_BATCH}.")

    @property
    def batches(self) -> int:
        """Number of hash batches a signature needs to provide the required number of bands."""
        band_miss_probability = 1 - (self.percent / 100) ** self.band_hashes
        num_bands = math.log(self.miss_probability / 2, band_miss_probability)
        return math.ceil(num_bands * self.band_hashes / HASHES_PER_BATCH)

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket key per band of the signature."""
        bands_per_batch = HASHES_PER_BATCH // self.band_hashes
        mask = (1 << self.band_hashes) - 1
        masks = lit(
            [mask << band * self.band_hashes for band in range(bands_per_batch)]
        )

        def hash_bands(batch: int) -> Column:
            bits = _get_bit_slices(signature, batch)
            return transform(
                masks,
                lambda band: xxhash64(lit(batch), band, *map(band.bitwiseAND, bits)),
            )

        return concat(*map(hash_bands, range(self.batches)))

    def min_matches(self, num_hashes: int) -> int:
        """Return the minimum number of matching hashes a pair needs to avoid being pruned.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        match rate. Its mass above p equals the probability that Binomial(n + 1, p) <= m.
        """
        similarity = self.percent / 100
        rate = similarity + (1 - similarity) / 2**HASH_BITS
        miss_budget = self.miss_probability / 2 / self.batches
        posterior = 0.0
        for matches in range(num_hashes + 1):
            misses = num_hashes + 1 - matches
            log_comb = math.log(math.comb(num_hashes + 1, matches))
            posterior += math.exp(
                log_comb + matches * math.log(rate) + misses * math.log1p(-rate)
            )
            if posterior > miss_budget:
                # Allow one fewer match so the bound holds per pair, regardless of the prior.
                return max(matches - 1, 0)
        return num_hashes

    def survives(self, left: Column, right: Column) -> Column:
        """Return whether a signature pair passes pruning, stopping at the first failing batch."""
        mismatches, is_candidate = lit(0), lit(True)
        for batch in range(self.batches):
            diff_bits = (
                a.bitwiseXOR(b)
                for a, b in zip(
                    _get_bit_slices(left, batch), _get_bit_slices(right, batch)
                )
            )
            mismatches += bit_count(reduce(lambda a, b: a.bitwiseOR(b), diff_bits))
            num_hashes = (batch + 1) * HASHES_PER_BATCH
            is_candidate &= mismatches <= num_hashes - self.min_matches(num_hashes)
        return is_candidate


def _get_bit_slices(signature: Column, batch: int) -> list[Column]:
    return [signature[batch * HASH_BITS + bit] for bit in range(HASH_BITS)]
