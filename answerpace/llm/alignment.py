"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH_SCORE = 2
EDIT_PENALTY = 1


class Alignment(NamedTuple):
    """An alignment score and the ordered (template index, text index) pairs of matching words."""

    score: int
    matches: list[tuple[int, int]]


def align_in_band(
    template: Sequence[str], text: Sequence[str], diagonals: range
) -> Alignment:
    """Return the best local alignment where text index minus template index is in ``diagonals``.

    A match adds ``MATCH_SCORE``; a substitution, insertion or deletion costs ``EDIT_PENALTY``.
    Runs in O(template length * band width) time, regardless of the text length.
    """
    # Cell [i + 1][k] scores template word i against the text word on the band's k-th diagonal.
    # The last cell of each row is padding that stays 0 and bounds the band on both sides.
    scores = [[0] * (len(diagonals) + 1) for _ in range(len(template) + 1)]
    best_score, row, col = 0, 0, 0
    for i, word in enumerate(template):
        prev_row = scores[i]
        curr_row = scores[i + 1]
        band_start = i + diagonals.start
        for k in range(
            max(0, -band_start), min(len(diagonals), len(text) - band_start)
        ):
            pair_score = prev_row[k] + (
                MATCH_SCORE if text[band_start + k] == word else -EDIT_PENALTY
            )
            curr_row[k] = max(
                0,
                pair_score,
                prev_row[k + 1] - EDIT_PENALTY,
                curr_row[k - 1] - EDIT_PENALTY,
            )
            if curr_row[k] > best_score:
                best_score, row, col = curr_row[k], i + 1, k

    matches = []
    while score := scores[row][col]:
        pair = (row - 1, row - 1 + diagonals[col])
        is_match = template[pair[0]] == text[pair[1]]
        if score == scores[row - 1][col] + (MATCH_SCORE if is_match else -EDIT_PENALTY):
            matches += [pair] if is_match else []
            row -= 1
        elif score == scores[row - 1][col + 1] - EDIT_PENALTY:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(best_score, matches[::-1])
