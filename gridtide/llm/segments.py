"""Find maximal scoring segments in a sequence and model their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, sum) for every maximal scoring segment, in linear time.

    These are the highest-scoring segment and, recursively, those to its left and right. None has a
    zero-sum prefix or suffix. Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All
    Maximal Scoring Subsequences" (1999). Each candidate stores the cumulative sums before and after
    it, and the index of the nearest earlier candidate with a lower starting sum.
    """
    positives = np.flatnonzero(scores > 0)
    if not len(positives):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for index, low, high in zip(
        *(
            x.tolist()
            for x in (positives, prefix_sums[positives], prefix_sums[positives + 1])
        )
    ):
        start, prev_index = index, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= high:
                break
            to_merge = candidates[prev_index]
            del candidates[prev_index:]
            start = to_merge.start
            low = to_merge.low
            prev_index = to_merge.lower
        candidates.append(_Candidate(start, index + 1, low, high, prev_index))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul parameters for the null distribution of segment scores.

    In a sequence of ``n`` scores, the expected number of segments that score at least ``s`` by
    chance is ``rate * n * exp(-decay * s)``.
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(
        cls, max_scores: Sequence[float], lengths: Sequence[int], floor: float
    ) -> "ExtremeValues":
        """Fit a Gumbel distribution to the top segment scores of background (no-signal) sequences.

        Uses maximum likelihood, treating scores below ``floor`` as left-censored. One
        pseudo-observation at ``floor + 1`` keeps the fit near the theoretical decay of 1 when there
        are few real observations.
        """
        max_scores, lengths = np.append(max_scores, floor + 1), np.append(lengths, 1)
        observed = max_scores[max_scores >= floor]
        decays = np.geomspace(0.05, 5, 101)
        exposure = np.array(
            [lengths @ np.exp(-d * np.maximum(max_scores, floor)) for d in decays]
        )
        rates = len(observed) / exposure
        best_index = np.argmax(
            len(observed) * np.log(rates * decays) - decays * observed.sum()
        )
        return cls(float(rates[best_index]), float(decays[best_index]))
