"""Brute-force reference implementations of the search algorithms that have no SQL definition."""

import statistics


def mad(values: list[float]) -> float:
    median = statistics.median(values)
    return statistics.median(abs(value - median) for value in values)


def trimmed_statistics(values: list[float]) -> tuple:
    """Trim outliers iteratively. Return input, inlier and pass counts, then the inliers' median, MAD, min and max."""
    inliers, passes = values, 0
    while len(inliers) >= 20 and (current_mad := mad(inliers)) > 0:
        median = statistics.median(inliers)
        next_inliers = [
            value
            for value in inliers
            if abs(value - median) <= 3.5 * 1.4826 * current_mad
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, passes = next_inliers, passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        statistics.median(inliers),
        mad(inliers),
        min(inliers),
        max(inliers),
    )


def greedy_key_steps(rows: list[tuple], columns: list[str]) -> list[tuple[str, int]]:
    """Return each column added by a greedy key search, with the distinct key count after that step."""
    key_indices, steps = [], []
    while True:
        distinct_counts = [
            len({tuple(row[i] for i in [*key_indices, c]) for row in rows})
            for c in range(len(columns))
        ]
        if max(distinct_counts) <= (steps[-1][1] if steps else 1):
            return steps
        key_indices.append(distinct_counts.index(max(distinct_counts)))
        steps.append((columns[key_indices[-1]], max(distinct_counts)))
