"""A factorization machine (Rendle, 2010) over sets of hashed terms."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import sizes_to_offsets, run_lengths, run_starts
from tillsight.llm.trees import sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The model stores ``rank + 2`` values per vocabulary term."""

    rank: int = 4
    epochs: int = 4
    # Small datasets train for extra epochs to reach this many batches.
    min_batches: int = 600
    batch_rows: int = 128
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    # Regularization strengths for the weights (L1) and the factors (L2).
    sparsity: float = 0.5
    shrinkage: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose logit sums ``bias``, term weights and pairwise factor interactions.

    The interaction sum is divided by the square root of the number of in-vocabulary terms so that
    document length does not dominate. Out-of-vocabulary terms are ignored.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    # One row per latent dimension, one column per term.
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        term_ids, offsets = _known(self.terms, terms, offsets)
        sizes = np.diff(offsets)
        interactions, _ = _interactions(self.factors.take(term_ids, axis=1), sizes)
        return sigmoid(
            self.bias
            + _row_sums(self.weights[term_ids], sizes).astype(float)
            + interactions
        )


def fit_factorization_machine(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Minimise the log loss on rows of distinct 32-bit terms, with adaptive gradient steps.

    Terms that occur in only one row are excluded. With no rows, the model always predicts 0.5.
    """
    vocabulary = _build_vocabulary(rows)
    encoded_rows = list(_encode_rows(vocabulary, rows))
    vocab_size = len(vocabulary)
    row_sizes = np.array([len(row) for row in encoded_rows])
    term_scales = _log_ratio_scales(encoded_rows, labels, vocab_size)

    rng = np.random.default_rng(config.seed)
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    weights = np.zeros(vocab_size, np.float32)
    factors = rng.normal(0, 0.02, (config.rank, vocab_size)).astype(np.float32)
    weight_grad_sum, weight_grad_sq, factor_grad_sq = np.zeros((3, vocab_size))
    bias_grad_sq = 0.0

    n_batches = -(-len(labels) // config.batch_rows)
    epochs = max(config.epochs, -(-config.min_batches // n_batches)) if n_batches else 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            sizes = row_sizes[batch]
            term_ids = np.concatenate([encoded_rows[row] for row in batch])
            batch_factors = factors.take(term_ids, axis=1)
            interactions, factor_sums = _interactions(batch_factors, sizes)
            errors = labels[batch] - sigmoid(
                bias + _row_sums(weights[term_ids], sizes) + interactions
            )

            bias_grad_sq += errors.sum() ** 2
            bias += config.weight_rate * errors.sum() / (1 + bias_grad_sq**0.5)

            # Dual averaging: a weight stays zero until its summed gradient passes the L1 threshold.
            encoded = pa.array(term_ids).dictionary_encode()
            active_ids, inverse = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(int),
            )
            weight_grads = (
                np.bincount(inverse, np.repeat(errors, sizes)) * term_scales[active_ids]
            )
            weight_grad_sum[active_ids] += weight_grads
            weight_grad_sq[active_ids] += weight_grads**2
            thresholded = np.sign(weight_grad_sum[active_ids]) * np.maximum(
                np.abs(weight_grad_sum[active_ids]) - config.sparsity, 0
            )
            learning_rate = config.weight_rate / (
                1 + np.sqrt(weight_grad_sq[active_ids])
            )
            weights[active_ids] = term_scales[active_ids] * learning_rate * thresholded

            grads = np.repeat(factor_sums, sizes, axis=1) - batch_factors
            grads *= np.repeat(
                (errors * _interaction_scales(sizes)).astype(np.float32), sizes
            )
            grads -= np.float32(config.shrinkage) * batch_factors
            factor_grads = np.array([np.bincount(inverse, grad) for grad in grads])
            factor_grad_sq[active_ids] += (factor_grads**2).mean(axis=0)
            factors[:, active_ids] += (
                config.factor_rate
                * factor_grads
                / (0.1 + np.sqrt(factor_grad_sq[active_ids]))
            )
    return FactorizationMachine(vocabulary, bias, weights, factors)


def _build_vocabulary(rows: Sequence[np.ndarray]) -> np.ndarray:
    terms = np.concatenate([np.empty(0, np.uint32), *rows])
    terms.sort()
    starts = run_starts(terms)
    counts = run_lengths(starts)
    frequency_order = np.argsort(-counts[counts > 1], kind="stable")
    return terms[starts][counts > 1][frequency_order]


def _encode_rows(
    vocabulary: np.ndarray, rows: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    for batch in batched(rows, 1024):
        offsets = sizes_to_offsets([len(row) for row in batch])
        term_ids, offsets = _known(vocabulary, np.concatenate(batch), offsets)
        yield from np.split(term_ids.copy(), offsets[1:-1])


def _known(
    vocabulary: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map terms to vocabulary indices, dropping unknown terms and adjusting the row offsets."""
    term_ids = pc.index_in(pa.array(terms), value_set=pa.array(vocabulary))
    oov_positions = np.flatnonzero(term_ids.is_null())
    return term_ids.drop_null().to_numpy(), offsets - np.searchsorted(
        oov_positions, offsets
    )


def _log_ratio_scales(
    rows: Sequence[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Compute each term's weight scale from its log-count ratio between the two classes.

    Scaling by this ratio (Wang and Manning, 2012) lets a rare, discriminative term outweigh
    hundreds of common ones. Two standard errors are subtracted to discount sampling noise.
    """
    counts = np.zeros((2, vocab_size))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    pos_counts = counts[1] + prior
    neg_counts = counts[0] + 1 - prior
    log_ratio = np.log(pos_counts / prior) - np.log(neg_counts / (1 - prior))
    return np.maximum(
        np.abs(log_ratio) - 2 * np.sqrt(1 / pos_counts + 1 / neg_counts), 0.05
    )


def _interaction_scales(sizes: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(sizes, 1))


def _interactions(
    factors: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's scaled interaction sum and factor sums, without enumerating term pairs."""
    sums = _row_sums(factors, sizes)
    sum_squares = _row_sums(np.einsum("ij,ij->j", factors, factors), sizes)
    return ((sums**2).sum(axis=0) - sum_squares) / 2 * _interaction_scales(sizes), sums


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    sums[..., sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], axis=-1
    )
    return sums
