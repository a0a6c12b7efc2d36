"""Exact nearest neighbour search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

BLOCK_VECTORS = 128
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """An inverted index of vectors with positive weights, built from each posting's vector id, term and weight.

    Vectors are partitioned into blocks by id, and the index stores each term's maximum weight per block. This gives an
    upper bound on a query's dot product with any vector in a block, so blocks that cannot reach the top k are skipped.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ):
        n_blocks = int(vector_ids.max(initial=0)) // BLOCK_VECTORS + 1
        cells = terms * n_blocks + vector_ids // BLOCK_VECTORS
        order = np.argsort(cells, kind="stable")
        self._slots = vector_ids[order] % BLOCK_VECTORS
        self._weights = weights[order]
        self._sizes = np.bincount(cells, minlength=n_terms * n_blocks).reshape(
            n_terms, n_blocks
        )
        self._ends = self._sizes.cumsum().reshape(n_terms, n_blocks)
        self._greatest = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._greatest.reshape(-1), cells, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product. Ties go to the lower id."""
        upper_bounds = weights @ self._greatest[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        batch_size = 2
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_scores = self._products(terms, weights, blocks)
            hits = np.flatnonzero(batch_scores > threshold)
            vector_ids = np.append(
                vector_ids,
                blocks[hits // BLOCK_VECTORS] * BLOCK_VECTORS + hits % BLOCK_VECTORS,
            )
            scores = np.append(scores, batch_scores[hits])
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1] * (1 - _ROUNDING_TOLERANCE)
                pending = pending[upper_bounds[pending] > threshold]
        return vector_ids, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the query's dot product with every vector in ``blocks``, in the given block order."""
        sizes = self._sizes[terms[:, None], blocks].ravel()
        ends = self._ends[terms[:, None], blocks].ravel()
        cell_idx = np.repeat(np.arange(len(sizes)), sizes)
        postings = np.arange(len(cell_idx)) + (ends - sizes.cumsum())[cell_idx]
        term_idx, block_idx = np.divmod(cell_idx, len(blocks))
        slots = block_idx * BLOCK_VECTORS + self._slots[postings]
        return np.bincount(
            slots,
            weights[term_idx] * self._weights[postings],
            len(blocks) * BLOCK_VECTORS,
        )
