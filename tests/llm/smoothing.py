"""Unvectorized reference implementation of standard interpolated Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict

START, END = "<start>", "<end>"


class ReferenceNgramModel:
    """N-gram model where ``discount_fn`` maps an order's counts of counts to the discounts for counts 1, 2 and 3+.

    Except for unigrams, n-grams seen fewer than ``min_count`` times are pruned by discounting their entire count.
    """

    def __init__(self, sequences, order, discount_fn, vocab_size=None, min_count=1):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for sequence in sequences for ngram in self.grams(sequence)
        )
        raw_counts = Counter(
            ngram[start:] for ngram in counts.elements() for start in range(order - 1)
        )
        self.rare = {
            ngram for ngram, raw_count in raw_counts.items() if raw_count < min_count
        }
        for length in range(order, 0, -1):
            self.discounts[length] = discount_fn(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.uniform = 1 / (vocab_size or len(self.followers[()]) + 1)

    def grams(self, sequence):
        padded = (*[START] * (self.order - 1), *sequence, END)
        return [
            padded[start : start + self.order] for start in range(len(sequence) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        counts = self.followers.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3) - 1]
            for symbol, count in counts.items()
        }
        discounts |= {
            symbol: count
            for symbol, count in counts.items()
            if (*ngram[:-1], symbol) in self.rare
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(counts.values())

    def cross_entropy(self, sequence):
        """Return the cross-entropy in nats per symbol, including the end token."""
        counts = Counter(self.grams(sequence))
        return (
            -sum(
                count * math.log(self.probability(ngram))
                for ngram, count in counts.items()
            )
            / counts.total()
        )
