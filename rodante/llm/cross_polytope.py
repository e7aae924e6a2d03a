"""Cross-polytope hashing with multiprobe, for the largest inner products within one shard of vectors.

After Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance" (2015). Three rounds of random signs and a fast Hadamard transform rotate a unit vector,
and its hash is the nearest signed axis. Each table joins two such hashes.

A query probes buckets in the order of its own nearest axes. It stops once a vector that is better
than its k-th candidate would have been found with the wanted probability, so easy queries stop
early and hard ones keep their recall.
"""

from itertools import pairwise

import numpy as np

from rodante.llm.arrays import offsets_of, ranges

_ROTATION_ROUNDS = 3
_AXES = 64
_CODES = 2 * _AXES
_COSINE_STEPS = 40
_TRIALS = 2048
_VALUES_AT_ONCE = 1 << 17


def hadamard(columns: np.ndarray) -> np.ndarray:
    """The orthogonal Walsh-Hadamard transform along the first axis, whose length is a power of two."""
    result, half = columns.copy(), 1
    while half < len(result):
        pairs = result.reshape(-1, 2, half, *columns.shape[1:])
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        half *= 2
    return result * len(result) ** -0.5


def _codes_by_nearness(coordinates: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.concatenate([-coordinates, coordinates], axis=-1), axis=-1, kind="stable"
    )


def _nearest_code(coordinates: np.ndarray) -> np.ndarray:
    return np.concatenate([coordinates, -coordinates], axis=-1).argmax(axis=-1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=-1)
    return largest * np.linalg.norm(vectors / largest[..., None], axis=-1)


class CrossPolytopeHash:
    """The rotations and probing order of `tables` hash tables, for vectors of up to `dimension` components."""

    def __init__(self, dimension: int, tables: int = 24, seed: int = 0):
        random = np.random.default_rng(seed)
        self.tables = tables
        self.width = max(_AXES, 1 << (dimension - 1).bit_length())
        self._signs = random.choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1, 2 * tables)
        )

        # A probe is a pair of ranks among the query's nearest axes, one for each hash of a table.
        ranks = np.arange(1, _CODES + 1)
        self._probes = np.divmod(
            np.argsort(np.outer(ranks, ranks), axis=None, kind="stable"), _CODES
        )
        self.depths = np.unique(np.geomspace(1, _CODES**2, 20).round().astype(int))
        cosines = np.linspace(-1, 1, 2 * _COSINE_STEPS + 1)
        trials = random.standard_normal((2, _TRIALS, _AXES))
        rank_of = np.argsort(_codes_by_nearness(trials[0]), axis=1)
        self._miss_rates = np.array(
            [self._simulate_misses(cosine, *trials, rank_of) for cosine in cosines]
        )

    def _simulate_misses(
        self, cosine: float, queries: np.ndarray, noise: np.ndarray, rank_of: np.ndarray
    ) -> np.ndarray:
        """At each depth, the chance that no table has yet shown a vector at this cosine to the query."""
        codes = _nearest_code(cosine * queries + np.sqrt(1 - cosine**2) * noise)
        chance = (
            np.bincount(rank_of[np.arange(_TRIALS), codes], minlength=_CODES) / _TRIALS
        )
        found = np.cumsum(chance[self._probes[0]] * chance[self._probes[1]])[
            self.depths - 1
        ]
        return np.maximum(1 - found, 0) ** self.tables

    def miss_rate(self, cosine: float, step: int) -> float:
        return self._miss_rates[
            int((min(max(cosine, -1), 1) + 1) * _COSINE_STEPS), step
        ]

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """The first coordinates of each vector's direction, by vector, table and hash."""
        columns = (vectors / _lengths(vectors)[:, None]).T.astype(np.float32)[
            :, :, None
        ]
        for signs in self._signs:
            columns = hadamard(columns * signs)
        return np.moveaxis(columns[:_AXES], 0, -1).reshape(
            len(vectors), self.tables, 2, _AXES
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        rows = max(1, _VALUES_AT_ONCE // (2 * self.tables * self.width))
        buckets = np.empty((len(vectors), self.tables), np.int16)
        for start in range(0, len(vectors), rows):
            buckets[start : start + rows] = _nearest_code(
                self._rotated(vectors[start : start + rows])
            ) @ [_CODES, 1]
        return buckets

    def probes(self, query: np.ndarray):
        """For one depth after another, the further buckets to probe in each table."""
        codes = _codes_by_nearness(self._rotated(query[None])[0])
        for done, depth in pairwise([0, *self.depths]):
            first, second = (ranks[done:depth] for ranks in self._probes)
            yield codes[:, 0, first] * _CODES + codes[:, 1, second]


def best_rows(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `k` ids of the largest scores, with those scores. Ties go to the smaller id, and an id counts once."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this rounds equal rows equally, so copies tie exactly.
    return (vectors * query).sum(axis=1)


class HashTables:
    """The rows of a shard, listed by table and bucket."""

    def __init__(
        self,
        hashing: CrossPolytopeHash,
        ids: np.ndarray,
        vectors: np.ndarray,
        buckets: np.ndarray,
    ):
        self._hashing = hashing
        self._ids = ids
        self._vectors = vectors
        lengths = _lengths(vectors)
        self._shortest = lengths.min()
        self._longest = lengths.max()
        self._table_starts = np.arange(hashing.tables) * _CODES**2
        slots = (buckets + self._table_starts).ravel()
        self._rows = np.argsort(slots, kind="stable") // hashing.tables
        self._offsets = offsets_of(
            np.bincount(slots, minlength=hashing.tables * _CODES**2)
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The best ids but `query_id`, their exact scores, and the number of candidates that were scored."""
        ids = self._ids[:0]
        scores = np.empty(0)
        scored = 0
        unseen = self._ids != query_id
        length = _lengths(query)
        for step, buckets in enumerate(self._hashing.probes(query)):
            slots = (buckets + self._table_starts[:, None]).ravel()
            starts = self._offsets[slots]
            probed = np.zeros_like(unseen)
            probed[self._rows[ranges(starts, self._offsets[slots + 1] - starts)]] = True
            rows = np.flatnonzero(probed & unseen)
            unseen[rows] = False
            scored += len(rows)

            exact = inner_products(self._vectors[rows], query)
            contends = exact >= (scores[-1] if len(scores) == k else -np.inf)
            ids, scores = best_rows(
                np.append(ids, self._ids[rows[contends]]),
                np.append(scores, exact[contends]),
                k,
            )
            if len(scores) == k:
                least_cosine = (
                    scores[-1]
                    / length
                    / (self._longest if scores[-1] > 0 else self._shortest)
                )
                if self._hashing.miss_rate(least_cosine, step) < 1 - recall:
                    break
            if not unseen.any():
                break
        return ids, scores, scored
