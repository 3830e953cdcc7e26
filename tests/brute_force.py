"""Brute-force reference implementations of the model and metrics, for verifying the Spark code."""

import numpy as np

from wardline.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS


class ReferenceModel:
    """L2-regularised logistic regression, fitted to a pandas DataFrame with damped Newton steps."""

    def __init__(self, train, c=1.0, balanced=True):
        self._train = train
        self._c = c
        self._x = self.matrix(train)
        self._y = train[LABEL].to_numpy()
        class_counts = np.bincount(self._y)
        self._w = (
            len(train) / (2 * class_counts[self._y])
            if balanced
            else np.ones(len(train))
        )
        penalty = np.diag([0.0] + [1.0] * (self._x.shape[1] - 1))
        self.beta = np.zeros(self._x.shape[1])
        for _ in range(100):
            p = self.probabilities(train)
            gradient = c * self._x.T @ (self._w * (p - self._y)) + penalty @ self.beta
            if np.abs(gradient).max() < 1e-6:
                return
            hessian = c * (self._x.T * (self._w * p * (1 - p))) @ self._x + penalty
            step = np.linalg.solve(hessian, gradient)
            while self.objective(self.beta - step) > self.objective(self.beta) * (
                1 + 1e-12
            ):
                step /= 2
            self.beta -= step
        raise AssertionError("the exact fit did not converge")

    def matrix(self, pdf):
        columns = [np.ones(len(pdf))]
        for name in self._present(NUMERIC_INPUTS):
            median = self._train[name].median()
            train_values = self._train[name].fillna(median)
            std = train_values.std(ddof=0) if train_values.nunique() > 1 else 1
            columns.append((pdf[name].fillna(median) - train_values.mean()) / std)
        for name in self._present(CATEGORICAL_INPUTS):
            imputed = pdf[name].fillna(min(self._train[name].mode()))
            columns += [
                imputed == value
                for value in sorted(self._train[name].dropna().unique())
            ]
        return np.column_stack(columns).astype(float)

    def probabilities(self, pdf):
        return np.exp(-np.logaddexp(0, -self.matrix(pdf) @ self.beta))

    def objective(self, beta):
        z = self._x @ beta
        return (
            self._c * self._w @ (np.logaddexp(0, z) - self._y * z)
            + beta[1:] @ beta[1:] / 2
        )

    def _present(self, names):
        return [
            name
            for name in names
            if name in self._train and self._train[name].notna().any()
        ]


def roc_auc(labels, scores):
    """Return the fraction of correctly ranked (positive, negative) pairs; ties count as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels, scores):
    """Return the mean precision, using each positive's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
