"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from newsdesk.llm.arrays import RaggedArray

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

STEPS = 1_200
BAGS_PER_STEP = 48
LEARNING_RATE = 0.01

# The attention weights have no L2 penalty: it would make attention uniform before the encoder
# learned discriminative features.
WEIGHT_PENALTIES = {"encoder": 3e-4, "output": 3e-4}


class ForwardResult(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    evidence: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class AttentionModel:
    """Encodes each instance and scores each bag from its attention-weighted mean encoding."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, num_features: int, seed: int = 0) -> AttentionModel:
        """Initialise a model that scores every bag as 0.5."""
        normal = np.random.default_rng(seed).normal
        return cls(
            {
                "encoder": normal(0, 0.1, (num_features, ENCODING_SIZE)),
                "encoder_bias": np.zeros(ENCODING_SIZE),
                "evidence": normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
                "gate": normal(0, 0.3, (ENCODING_SIZE, ATTENTION_SIZE)),
                "attention": normal(0, 0.3, ATTENTION_SIZE),
                "output": np.zeros(ENCODING_SIZE),
                "output_bias": np.zeros(1),
            }
        )

    def read(self, bags: RaggedArray) -> ForwardResult:
        """Run the forward pass. Every bag must have at least one instance."""
        weights = self.weights
        starts = bags.offsets[:-1]
        bag_ids = bags.owners
        encoded = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
        evidence = np.tanh(encoded @ weights["evidence"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (evidence * gate) @ weights["attention"]
        logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention = logits / np.add.reduceat(logits, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardResult(encoded, evidence, gate, attention, pooled, scores)

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        weights, bag_ids = self.weights, bags.owners
        encoded, evidence, gate, attention, pooled, scores = self.read(bags)
        d_output = (scores - labels) / len(labels)
        d_logits = (
            attention
            * d_output[bag_ids]
            * ((encoded - pooled[bag_ids]) @ weights["output"])
        )
        d_product = np.outer(d_logits, weights["attention"])
        d_evidence = d_product * gate * (1 - evidence**2)
        d_gate = d_product * evidence * gate * (1 - gate)
        d_encoder = (1 - encoded**2) * (
            np.outer(attention * d_output[bag_ids], weights["output"])
            + d_evidence @ weights["evidence"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.values.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "evidence": encoded.T @ d_evidence,
            "gate": encoded.T @ d_gate,
            "attention": d_logits @ (evidence * gate),
            "output": d_output @ pooled,
            "output_bias": d_output.sum(keepdims=True),
        }

    def fit(self, bags: RaggedArray, labels: np.ndarray, seed: int = 0) -> None:
        """Train all weights on bag-level labels, using Adam with linear learning rate decay."""
        rng = np.random.default_rng(seed)
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, STEPS + 1):
            indices = rng.integers(len(bags), size=BAGS_PER_STEP)
            lr = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                bags.take(indices), labels[indices]
            ).items():
                gradient = gradient + WEIGHT_PENALTIES.get(name, 0) * self.weights[name]
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
