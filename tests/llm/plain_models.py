"""Single-process reference implementations of the classifiers, using loops, dense matrices and Newton's method."""

import math
import re
import string
from collections import Counter

import numpy as np

from tests.llm.brute_force import base_counts, words


def statistics(text):
    """Compute the kernel classifier's input features for a text."""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_words, word_chars, _, n_dup_lines, n_repeat_words, _ = base_counts(text)
    sizes = [len(word.encode()) for word in tokens]
    chars = "".join(tokens)
    known_chars = string.ascii_letters + string.digits + "#*$%&|<>.,;:!?"

    def count_chars(charset):
        return sum(char in charset for char in chars)

    char_counts = [
        *map(count_chars, (string.ascii_uppercase, string.digits, "#*$%&|<>", "!?"))
    ]
    char_counts.append(
        sum(char.isascii() and char not in known_chars for char in chars)
    )
    char_counts.append(
        count_chars(string.ascii_lowercase) + sum(not char.isascii() for char in chars)
    )
    word_counts = [
        sum(low <= size <= high for size in sizes)
        for low, high in ((1, 1), (2, 3), (21, math.inf))
    ]
    word_counts += [
        len(set(tokens)),
        sum(map(str.__eq__, tokens, tokens[1:])),
        n_repeat_words,
    ]
    return [
        *map(
            math.log1p,
            (n_words, n_words / max(len(lines), 1), word_chars / max(n_words, 1)),
        ),
        *(value / max(word_chars, 1) for value in char_counts),
        *(
            math.log1p(count_chars(punctuation) / max(n_words, 1))
            for punctuation in (".", ",;:")
        ),
        *(value / max(n_words, 1) for value in word_counts),
        n_dup_lines / max(len(lines), 1),
    ]


def char_bucket(ngram, bits):
    rolling_hash = ord(ngram[0]) + 0x9E3779B1
    for char in ngram[1:]:
        rolling_hash = (rolling_hash * 0x01000193 + ord(char)) % 2**32
    return (rolling_hash ^ rolling_hash >> 15) * 0x9E3779B1 % 2**32 >> 32 - bits


def toxicity_densities(text, features):
    """Compute the toxicity feature vector of a text."""
    padded = [f" {word} " for word in words(re.sub(r'[.,;:!?"()]', " ", text.lower()))]
    ngrams = [
        word[i : i + n]
        for word in padded
        for n in features.char_sizes
        for i in range(len(word) - n + 1)
    ]
    vector = np.zeros(features.n_buckets)
    for bucket, count in Counter(
        char_bucket(ngram, features.bits) for ngram in ngrams
    ).items():
        density = min(count / len(ngrams) * features.passage_ngrams, 1)
        vector[bucket] = features.least_value + (1 - features.least_value) * density
    return vector


def log_count_ratios(clean, toxic, least_evidence):
    priors = [
        (sum(counts) + 1) / (sum(clean) + sum(toxic) + 2) for counts in (clean, toxic)
    ]

    def log_ratio(counts):
        observed = [
            (count, prior * sum(counts))
            for count, prior in zip(counts, priors)
            if count
        ]
        g_stat = 2 * sum(
            count * math.log(max(count, 1) / expected) for count, expected in observed
        )
        clean_rate, toxic_rate = (
            count / prior + 2 for count, prior in zip(counts, priors)
        )
        return (
            math.log(toxic_rate / clean_rate) * (1 - least_evidence / g_stat)
            if g_stat > least_evidence
            else 0
        )

    return np.array(list(map(log_ratio, zip(clean, toxic))))


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def logistic_regression(rows, targets, penalty):
    """Fit an L2-regularised logistic regression and return the weights followed by the intercept.

    The intercept is penalised as the weight of a constant feature with value 3.
    """
    inputs = np.column_stack([rows, np.full(len(rows), 3.0)])
    weights = np.zeros(inputs.shape[1])
    for _ in range(15):
        predictions = sigmoid(inputs @ weights)
        hessian = inputs.T * (
            predictions * (1 - predictions)
        ) @ inputs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, inputs.T @ (predictions - targets) + penalty * weights
        )
    return np.append(weights[:-1], 3 * weights[-1])


def scaled_logistic_regression(rows, labels, least_evidence, penalty):
    """Fit the uncalibrated toxicity classifier on features scaled by their log-count ratios."""
    scales = log_count_ratios(
        rows[labels == 0].sum(axis=0), rows[labels == 1].sum(axis=0), least_evidence
    )
    weights = np.zeros(len(scales) + 1)
    active = np.flatnonzero(scales > 0)
    weights[[*active, -1]] = logistic_regression(
        (rows * scales)[:, active], labels, penalty
    ) * [*scales[active], 1]
    return weights


def calibrated(fit, rows, labels, folds, test_rows, refit=False):
    """Return probabilities for ``test_rows``, calibrated by Platt scaling on out-of-fold training margins."""
    fold_weights = np.array(
        [
            fit(rows[folds != fold], labels[folds != fold])
            for fold in range(max(folds) + 1)
        ]
    )
    margins = [
        row @ fold_weights[fold, :-1] + fold_weights[fold, -1]
        for row, fold in zip(rows, folds)
    ]
    targets = np.where(
        labels, (sum(labels) + 1) / (sum(labels) + 2), 1 / (sum(1 - labels) + 2)
    )
    slope, intercept = logistic_regression(margins, targets, penalty=0)
    weights = fit(rows, labels) if refit else fold_weights.mean(axis=0)
    return sigmoid(slope * (test_rows @ weights[:-1] + weights[-1]) + intercept)
