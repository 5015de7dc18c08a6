"""Executor-side text embedding kernels that multiply a partition's TF-IDF matrix by a matrix of word vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_TEXTS_PER_BLOCK = 256


def _iter_tfidf_blocks(
    texts: pa.ListArray, rarity: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature ids in each block of texts and the L2-normalized TF-IDF rows restricted to those features."""
    word_ids = texts.flatten().to_numpy()
    rows = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    for start in range(0, len(texts), _TEXTS_PER_BLOCK):
        num_rows = min(_TEXTS_PER_BLOCK, len(texts) - start)
        block = slice(*np.searchsorted(rows, [start, start + num_rows]))
        vocab, columns = np.unique(word_ids[block], return_inverse=True)
        counts = np.bincount(
            (rows[block] - start) * len(vocab) + columns,
            minlength=num_rows * len(vocab),
        )
        yield vocab, _normalize_rows(
            np.sqrt(counts.reshape(num_rows, len(vocab)), dtype=np.float32)
            * rarity[vocab]
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-20)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def pull_together(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute this partition's contribution to ``X'X @ vectors``, a weighted sum of co-occurring words' vectors."""
    sums = np.zeros(vectors.shape, np.float64)
    for batch in batches:
        for vocab, tfidf in _iter_tfidf_blocks(batch["features"], rarity):
            sums[vocab] += tfidf.T @ (tfidf @ vectors[vocab])
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"word": nonzero_rows, "vector": _to_list_array(sums[nonzero_rows])}
    )


def embed(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``features`` with an L2-normalized ``embedding``, which is all zeros if no word is in the vocabulary."""
    for batch in batches:
        blocks = [
            tfidf @ vectors[vocab]
            for vocab, tfidf in _iter_tfidf_blocks(batch["features"], rarity)
        ]
        yield batch.drop_columns("features").append_column(
            "embedding", _to_list_array(_normalize_rows(np.concatenate(blocks)))
        )
