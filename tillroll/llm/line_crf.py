"""A linear-chain conditional random field (Lafferty et al., 2001) with the labels 0 and 1."""

from dataclasses import dataclass

import numpy as np

from tillroll.llm import arrays
from tillroll.llm.learning import minimize


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF with emission weights for label 1 and transition scores for adjacent labels.

    Input sequences are concatenated: one feature row per element, plus the length of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2: float = 0.1,
    ) -> "ChainModel":
        """Fit by maximizing the likelihood of ``labels`` with an L2 penalty (Gaussian prior)."""
        non_initial = np.flatnonzero(arrays.segment_indices(lengths)[1] > 0)
        transition_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(parameters: np.ndarray) -> "ChainModel":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_normalizer, expected = build_model(parameters).expectations(
                features, lengths
            )
            loss = log_normalizer - parameters @ (observed - l2 / 2 * parameters)
            return loss, expected - observed + l2 * parameters

        return build_model(minimize(objective, np.zeros(len(observed))))

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total log normalizer and its gradient with the forward-backward algorithm."""
        offsets, (sequence_ids, positions) = arrays.sizes_to_offsets(
            lengths
        ), arrays.segment_indices(lengths)
        emissions = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        forward = emissions.copy()
        backward = emissions.copy()
        indices_by_step = [
            offsets[:-1][lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]
        for indices in indices_by_step:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(indices_by_step):
            path_scores = self.transitions + backward[indices, None, :]
            backward[indices - 1] += np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_normalizers = np.logaddexp(*backward[offsets[:-1]].T)
        non_initial = np.flatnonzero(positions > 0)
        positive_marginals = np.exp(
            (forward + backward - emissions)[:, 1] - log_normalizers[sequence_ids]
        )
        pair_scores = (
            forward[non_initial - 1, :, None]
            + self.transitions
            + backward[non_initial, None, :]
        )
        expected_transitions = np.exp(
            pair_scores - log_normalizers[sequence_ids[non_initial], None, None]
        ).sum(axis=0)
        return log_normalizers.sum(), np.concatenate(
            [positive_marginals @ features, expected_transitions.ravel()]
        )

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labelling by Viterbi decoding. Ties resolve to 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        offsets = arrays.sizes_to_offsets(lengths).tolist()
        labels = [True] * len(scores)
        for start, end in zip(offsets, offsets[1:]):
            # Each score becomes the margin of the best path ending in 1 over the best ending in 0.
            for i in range(start + 1, end):
                margin = scores[i - 1]
                scores[i] += max(trans_01, margin + trans_11) - max(
                    trans_00, margin + trans_10
                )
            threshold = 0.0
            for i in range(end - 1, start - 1, -1):
                labels[i] = scores[i] >= threshold
                threshold = trans_01 - trans_11 if labels[i] else trans_00 - trans_10
        return np.array(labels, bool)
