"""Exchange clustering: find word classes that maximize the training likelihood of a class bigram model.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

import numpy as np

BOUNDARY_ID = 0


def run_exchange_clustering(
    bigrams: np.ndarray, classes: int, max_passes: int
) -> np.ndarray:
    """Assign each unit to a class from its bigram counts. Class ``BOUNDARY_ID`` is reserved for the boundary unit.

    Units are initially assigned round-robin in frequency order. Each pass moves every unit to the class with
    the largest likelihood gain, stopping early once no unit moves. Each unit's row and column in ``bigrams``
    must have the same sum.
    """
    frequencies = bigrams.sum(1)
    movable_units = 1 + np.argsort(-frequencies[1:], kind="stable")
    assignments = np.full(len(bigrams), BOUNDARY_ID)
    assignments[movable_units] = 1 + np.arange(len(movable_units)) % (classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, classes)
    class_counts = np.bincount(assignments, frequencies, classes)

    for _ in range(max_passes):
        previous_assignments = assignments.copy()
        for unit in movable_units[frequencies[movable_units] > 0]:
            old_class = assignments[unit]
            self_loops = bigrams[unit, unit]
            out_counts, in_counts = (
                np.bincount(assignments, counts, classes)
                for counts in (bigrams[unit], bigrams[:, unit])
            )
            out_counts[old_class] -= self_loops
            in_counts[old_class] -= self_loops
            unit_counts = out_counts, in_counts, self_loops, frequencies[unit]
            _add_unit_to_class(
                class_bigrams,
                class_counts,
                old_class,
                *(-count for count in unit_counts)
            )
            gains = _log_likelihood_gains(class_bigrams, class_counts, *unit_counts)
            best_class = 1 + gains[1:].argmax()
            assignments[unit] = (
                best_class if gains[best_class] > gains[old_class] else old_class
            )
            _add_unit_to_class(
                class_bigrams, class_counts, assignments[unit], *unit_counts
            )
        if np.array_equal(assignments, previous_assignments):
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def _add_unit_to_class(
    class_bigrams, class_counts, class_id, out_counts, in_counts, self_loops, frequency
) -> None:
    class_bigrams[class_id, :] += out_counts
    class_bigrams[:, class_id] += in_counts
    class_bigrams[class_id, class_id] += self_loops
    class_counts[class_id] += frequency


def _log_likelihood_gains(
    class_bigrams, class_counts, out_counts, in_counts, self_loops, frequency
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned unit to each class."""
    current_terms = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_gains = (_x_log_x(class_bigrams + out_counts) - current_terms).sum(1)
    column_gains = (_x_log_x(class_bigrams + in_counts[:, None]) - current_terms).sum(0)
    # A class's diagonal entry is in both its row and its column, so both updates must be applied to it together.
    diagonal_separate = (
        _x_log_x(diagonal + out_counts)
        + _x_log_x(diagonal + in_counts)
        - _x_log_x(diagonal)
    )
    diagonal_combined = _x_log_x(diagonal + out_counts + in_counts + self_loops)
    return (
        row_gains
        + column_gains
        + diagonal_combined
        - diagonal_separate
        - 2 * (_x_log_x(class_counts + frequency) - _x_log_x(class_counts))
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
