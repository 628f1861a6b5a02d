"""Find similar vector pairs by counting LSH collisions in one-dimensional projections.

Two vectors collide in a projection if one lies in a window centred on the other (Huang et al.,
"Query-aware locality-sensitive hashing", VLDB 2015). Similar vectors collide in most projections
and unrelated ones in few. The binomial distribution gives the threshold for the target recall.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width, in standard deviations of the projected distance of a pair at `min_cosine`.
_WINDOW_DEVIATIONS = 1.5
_MIN_NEIGHBOURS = 8
_ROUNDING_MARGIN = 1e-9


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_random_projections(
    dimensions: int, count: int, purpose: int
) -> np.ndarray:
    """Generate Gaussian projections, identical across tasks and independent per ``purpose``."""
    return np.random.default_rng([purpose, dimensions]).standard_normal(
        (dimensions, count)
    )


@dataclass(frozen=True)
class CollisionSearch:
    """Approximate cosine similarity search based on collision counting.

    A window always holds a fixed fraction of all vectors, so counting over a whole table would be
    quadratic. Vectors are therefore hashed into buckets by the signs of additional projections,
    using multiple hash tables, and collisions are counted within each bucket.

    Attributes:
        min_cosine: Minimum cosine similarity of a matching pair.
        recall: Minimum probability of finding a pair at ``min_cosine``; higher for closer pairs.
            The false negative budget is split evenly between bucketing and collision counting.
        projections: Number of projections used for collision counting.
        cell_size: Upper bound on the average number of vectors per bucket.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 1024

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    def min_collisions(self) -> int:
        """Return the highest collision threshold that meets the recall target at ``min_cosine``."""
        trials = self.projections
        prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_cdf = accumulate(
            math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
            for count in range(trials)
        )
        return sum(miss_prob <= (1 - self.recall) / 2 for miss_prob in binomial_cdf)

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and sign bits per table for ``num_vectors`` vectors."""
        if num_vectors <= self.cell_size:
            return 1, 0
        num_bits = math.ceil(math.log2(num_vectors / self.cell_size))
        same_bucket_prob = (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - same_bucket_prob)),
            num_bits,
        )

    @property
    def core_cosine(self) -> float:
        """Cosine of half the threshold angle. Vectors this close to a pivot match each other."""
        return math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN

    def find_pivots(self, sample: np.ndarray) -> np.ndarray:
        """Greedily cluster a sample and return unit centroids, largest neighbourhood first."""
        sample = l2_normalize(sample)
        adjacency = sample @ sample.T >= self.min_cosine
        is_unassigned = np.ones(len(sample), bool)
        centroids = [sample[:0]]
        for neighbours in adjacency[np.argsort(-adjacency.sum(axis=1), kind="stable")]:
            if (neighbours & is_unassigned).sum() >= _MIN_NEIGHBOURS:
                centroids.append(sample[neighbours & is_unassigned].mean(axis=0))
                is_unassigned &= ~neighbours
        return l2_normalize(np.vstack(centroids))

    def count_collisions(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Count the projections in which each query-candidate pair of unit vectors collides."""
        directions = generate_random_projections(
            queries.shape[1], self.projections, purpose=0
        )
        radius = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)
        rank_dtype = np.min_scalar_type(len(candidates))
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        for centres, values in zip(
            (queries @ directions).T, (candidates @ directions).T
        ):
            order = values.argsort()
            ranks = order.argsort().astype(rank_dtype)
            start = np.searchsorted(values[order], centres - radius, "left").astype(
                rank_dtype
            )
            end = np.searchsorted(values[order], centres + radius, "right").astype(
                rank_dtype
            )
            # Ranks below `start` wrap to large unsigned values, so one comparison checks both ends.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Filter ``pair_mask`` by collision count, then verify with exact cosine similarity."""
        left = rescale_vectors(left)
        right = rescale_vectors(right)
        left_norm = np.linalg.norm(left, axis=1)
        right_norm = np.linalg.norm(right, axis=1)
        counts = self.count_collisions(
            left / left_norm[:, None], right / right_norm[:, None]
        )
        is_match = pair_mask & (counts >= self.min_collisions())
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        cosines = (
            left[rows]
            @ right[columns].T
            / np.outer(left_norm[rows], right_norm[columns])
        )
        is_match[np.ix_(rows, columns)] &= cosines >= self.min_cosine
        return is_match
