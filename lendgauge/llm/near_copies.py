"""Compute sample weights so that a text and its near-duplicates count as a single training example.

Texts are compared with one-permutation MinHash (Li, Owen and Zhang, 2012): terms are hashed into bins, and a text's
sketch holds the minimum hash in each bin.
"""

import numpy as np

from lendgauge.llm.arrays import mix64

N_BINS, BINS_PER_BAND = 64, 4
# Near-duplicate threshold: the fraction of non-empty bins that match, which estimates Jaccard similarity.
MIN_SIMILARITY = 0.6

_EMPTY_BIN = np.iinfo(np.int32).max


def compute_minhash_sketches(
    text_indices: np.ndarray, term_hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return one sketch of `N_BINS` values per text, given each term's text index and hash."""
    min_hashes = np.full(n_texts * N_BINS, _EMPTY_BIN, np.int32)
    np.minimum.at(
        min_hashes,
        text_indices * N_BINS + term_hashes % N_BINS,
        (term_hashes // N_BINS % _EMPTY_BIN).astype(np.int32),
    )
    return min_hashes.reshape(n_texts, N_BINS)


def compute_sample_weights(sketches: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a weight in (0, 1] per example. Near-duplicates with the same label (0 or 1) share a total weight of 1.

    Near-duplicates with different labels are informative, so each one with the opposite label adds 1 to that total.
    """
    group_label_keys = 2 * _group_near_duplicates(sketches) + labels
    counts = np.bincount(group_label_keys, minlength=2 * len(labels))
    return np.minimum((1 + counts[group_label_keys ^ 1]) / counts[group_label_keys], 1)


def _group_near_duplicates(sketches: np.ndarray) -> np.ndarray:
    """Map each text to the lowest index in its near-duplicate group.

    For each LSH band, a text is compared only with the first text in its bucket.
    """
    group_ids = np.arange(len(sketches))
    for band in np.split(sketches.T, N_BINS // BINS_PER_BAND):
        band_hashes = np.zeros(len(sketches), np.uint64)
        for values in band:
            band_hashes = mix64(band_hashes + values.astype(np.uint64))
        _, first_indices, buckets = np.unique(
            band_hashes, return_index=True, return_inverse=True
        )
        candidates = first_indices[buckets]
        mismatches = sketches != sketches[candidates]
        n_non_empty = (mismatches | (sketches != _EMPTY_BIN)).sum(axis=1)
        is_near_duplicate = mismatches.sum(axis=1) <= (1 - MIN_SIMILARITY) * n_non_empty
        group_ids = np.where(
            is_near_duplicate, np.minimum(group_ids, candidates), group_ids
        )
    while (group_ids != group_ids[group_ids]).any():
        group_ids = group_ids[group_ids]
    return group_ids
