"""Lasso solver for a single regression on a few predictors, given their covariances.

The objective is b'Gb/2 - b't + penalty * sum|b|. With the gradient g = t - Gb, the optimality (KKT)
conditions are g = penalty * sign(b) where b is non-zero, and |g| <= penalty elsewhere.
"""

from collections.abc import Iterator
from itertools import chain, islice, zip_longest

import numpy as np

TOLERANCE = 1e-9
MAX_SWEEPS = 1000
MAX_SIGN_ITERATIONS = 20
MAX_STEPS = 200
DIVERGENCE_THRESHOLD = 1e4
# Path following perturbs the problem by about this much to eliminate ties and singular submatrices.
PERTURBATIONS = (1e-6, 1e-8, 1e-4)
# Above this many predictors, the solution path is so long that path following is only a last resort.
SMALL_PROBLEM_PREDICTORS = 63


def solve_lasso(
    gram: np.ndarray,
    target: np.ndarray,
    penalty: float,
    start: np.ndarray | None = None,
) -> np.ndarray | None:
    """Return coefficients that satisfy the optimality conditions, or None if none are found."""
    coefficients = np.zeros(len(target)) if start is None else start.copy()
    for _ in range(MAX_SWEEPS):
        gradient = target - gram @ coefficients
        if _is_optimal(coefficients, gradient, penalty):
            return coefficients
        if np.abs(coefficients).max() > DIVERGENCE_THRESHOLD:
            break
        for k in np.flatnonzero(
            (coefficients != 0) | (np.abs(gradient) > penalty + TOLERANCE)
        ):
            partial_residual = gradient[k] + gram[k, k] * coefficients[k]
            excess = abs(partial_residual) - penalty
            updated = (
                np.sign(partial_residual) * excess / gram[k, k]
                if excess > TOLERANCE / 2
                else 0.0
            )
            gradient -= gram[k] * (updated - coefficients[k])
            coefficients[k] = updated
        _optimize_active_set(gram, target, penalty, coefficients)
    return _find_stationary_point(gram, target, penalty)


def warm_start_from_signs(
    gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Compute a warm start for ``solve_lasso``, usually already optimal if ``gram`` is well conditioned.

    Estimate all signs at once and solve for them until the signs converge (Hintermüller, Ito and Kunisch, 2002).
    """
    coefficients, signs = start, None
    for _ in range(MAX_SIGN_ITERATIONS):
        partial_residual = target - gram @ coefficients + gram.diagonal() * coefficients
        if np.array_equal(
            signs,
            signs := np.sign(partial_residual)
            * (
                (np.abs(partial_residual) > penalty)
                & (partial_residual * coefficients >= 0)
            ),
        ):
            return coefficients
        support = np.flatnonzero(signs)
        coefficients = np.zeros(len(target))
        try:
            coefficients[support] = np.linalg.solve(
                gram[np.ix_(support, support)], (target - penalty * signs)[support]
            )
        except np.linalg.LinAlgError:
            break
    return start


def _is_optimal(coefficients: np.ndarray, gradient: np.ndarray, penalty: float) -> bool:
    error = np.where(
        coefficients == 0,
        np.abs(gradient) - penalty,
        np.abs(gradient - penalty * np.sign(coefficients)),
    )
    return error.max(initial=0.0) <= TOLERANCE


def _optimize_active_set(
    gram: np.ndarray, target: np.ndarray, penalty: float, coefficients: np.ndarray
) -> None:
    """Move the non-zero coefficients towards their joint optimum in place, stopping if one reaches 0.

    Coordinate descent alone converges very slowly on nearly collinear predictors, such as two share classes.
    """
    support = np.flatnonzero(coefficients)
    active_gram = gram[np.ix_(support, support)]
    current = coefficients[support]
    if not len(support) or np.linalg.eigvalsh(active_gram)[0] < TOLERANCE:
        return
    optimum = np.linalg.solve(active_gram, target[support] - penalty * np.sign(current))
    changes_sign = np.sign(optimum) != np.sign(current)
    step_limits = np.divide(
        current, current - optimum, out=np.ones(len(support)), where=changes_sign
    )
    step = step_limits.min()
    coefficients[support] = np.where(
        changes_sign & (step_limits == step), 0.0, current + step * (optimum - current)
    )


def _find_stationary_point(
    gram: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray | None:
    """Find a stationary point when coordinate descent diverges, as it can on covariances over different dates.

    Solve on a working set of the predictors that most violate the optimality conditions. The set grows
    while other predictors violate them or no solution is found, so irrelevant predictors add no cost.
    """
    coefficients = np.zeros(len(target))
    working_set = np.empty(0, int)
    is_small_problem = True
    while not _is_optimal(
        coefficients, gradient := target - gram @ coefficients, penalty
    ):
        candidates = np.setdiff1d(np.arange(len(target)), working_set)
        if not len(candidates):
            return None
        abs_gradient = np.abs(gradient[candidates])
        n_to_add = min(
            np.count_nonzero(abs_gradient > penalty) or len(candidates),
            len(working_set) + 1,
        )
        working_set = np.r_[
            working_set, candidates[np.argsort(-abs_gradient, kind="stable")[:n_to_add]]
        ]
        if is_small_problem and len(working_set) > SMALL_PROBLEM_PREDICTORS:
            if (solution := _solve_large_problem(gram, target, penalty)) is not None:
                return solution
            is_small_problem = False
        for disturbance in PERTURBATIONS:
            solution = _follow_path(
                gram[np.ix_(working_set, working_set)],
                target[working_set],
                penalty,
                disturbance,
            )
            if solution is not None:
                coefficients[working_set] = solution
                break
    return coefficients


def _follow_path(
    gram: np.ndarray, target: np.ndarray, penalty: float, disturbance: float
) -> np.ndarray | None:
    """Follow the regularisation path from the unpenalised solution to a solution at ``penalty``.

    The perturbed matrix is invertible even if predictors are linearly dependent, so its unpenalised
    solution is unique. The path from there is piecewise linear and not always monotonic in the penalty,
    but eventually reaches any penalty. A minimum-norm correction then removes the perturbation.
    """
    n_predictors = len(target)
    perturbed_gram, perturbed_target = _perturb_problem(gram, target, disturbance)
    try:
        signs, pivot, visited = (
            np.sign(np.linalg.solve(perturbed_gram, perturbed_target)).astype(np.int8),
            None,
            set(),
        )
        while signs.tobytes() not in visited:
            visited.add(signs.tobytes())
            # Coefficients, gradients and bounds are linear in the penalty, stored as (intercept, slope).
            active = signs != 0
            segment = np.zeros((n_predictors, 2))
            segment[active] = np.linalg.solve(
                perturbed_gram[np.ix_(active, active)],
                np.c_[perturbed_target, -signs][active],
            )
            gradient = (
                np.c_[perturbed_target, np.zeros(n_predictors)]
                - perturbed_gram @ segment
            )
            # Bound k is where coefficient k starts or stops being positive; bound n_predictors + k, negative.
            bounds = np.vstack(
                [
                    np.where(
                        active[:, None],
                        sign * segment * (signs == sign)[:, None],
                        (0.0, 1.0) - sign * gradient,
                    )
                    for sign in (1, -1)
                ]
            )
            if (bounds @ (1.0, penalty)).min() > -TOLERANCE:
                coefficients = _correct_perturbed_solution(
                    gram, target, penalty, segment @ (1.0, penalty), signs
                )
                if _is_optimal(coefficients, target - gram @ coefficients, penalty):
                    return coefficients
            direction = 1.0 if pivot is None else np.sign(bounds[pivot, 1])
            blocking = np.flatnonzero(direction * bounds[:, 1] < 0)
            if not len(blocking):
                return None
            pivot = blocking[
                np.argmin(-direction * bounds[blocking, 0] / bounds[blocking, 1])
            ]
            signs[pivot % n_predictors] = (
                0
                if active[pivot % n_predictors]
                else (1 if pivot < n_predictors else -1)
            )
    except np.linalg.LinAlgError:
        return None
    return None


def _solve_large_problem(
    gram: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray | None:
    """Try homotopy for a sparse solution, falling back to dual descent for any solution."""
    attempts = (
        (solver, disturbance)
        for disturbance in PERTURBATIONS
        for solver in (_solve_by_homotopy, _solve_by_dual_descent)
    )
    solutions = (
        solver(gram, target, penalty, disturbance) for solver, disturbance in attempts
    )
    return next((solution for solution in solutions if solution is not None), None)


def _solve_by_homotopy(
    gram: np.ndarray, target: np.ndarray, penalty: float, disturbance: float
) -> np.ndarray | None:
    """Add one violating predictor at a time, moving to the nearest solution that also satisfies its condition.

    The current solution would remain valid if the entering predictor's target were smaller. The solution path
    from that point is followed in both directions in lockstep: where descent would diverge, the other direction
    usually ends quickly, at a small coefficient of the opposite sign. Return None if both directions fail.
    """
    perturbed_gram, perturbed_target = _perturb_problem(gram, target, disturbance)
    coefficients = np.zeros(len(target))
    signs = np.zeros(len(target), np.int8)
    working_set = []
    while True:
        gradient = (
            perturbed_target - coefficients[working_set] @ perturbed_gram[working_set]
        )
        gradient[working_set] = 0.0
        entering_index = np.abs(gradient).argmax()
        if abs(gradient[entering_index]) <= penalty:
            break
        working_set.append(entering_index)
        subproblem = (
            perturbed_gram[np.ix_(working_set, working_set)],
            perturbed_target[working_set],
            penalty,
            gradient[working_set],
        )
        steps = zip_longest(
            *(
                _follow_solution_path(*subproblem, signs[working_set], direction)
                for direction in (1, -1)
            )
        )
        if not (
            solution := next(
                filter(None, chain.from_iterable(islice(steps, MAX_STEPS))), None
            )
        ):
            return None
        coefficients[working_set], signs[working_set] = solution
    coefficients = _correct_perturbed_solution(
        gram, target, penalty, coefficients, signs
    )
    return (
        coefficients
        if _is_optimal(coefficients, target - gram @ coefficients, penalty)
        else None
    )


def _follow_solution_path(
    gram: np.ndarray,
    target: np.ndarray,
    penalty: float,
    shift: np.ndarray,
    signs: np.ndarray,
    direction: int,
) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Follow the solution path for ``target + x * shift`` from ``signs``, initially moving x in ``direction``.

    Yield None at each breakpoint, and the coefficients and their signs if x reaches 0.
    """
    n_predictors = len(target)
    pivot = None
    visited = set()
    while signs.tobytes() not in visited:
        visited.add(signs.tobytes())
        # Same representation as in `_follow_path`, but linear in x.
        active = np.flatnonzero(signs)
        segment = np.zeros((n_predictors, 2))
        active_rows = gram[active]
        try:
            segment[active] = np.linalg.solve(
                active_rows[:, active], np.c_[target - penalty * signs, shift][active]
            )
        except np.linalg.LinAlgError:
            return
        gradient = np.c_[target, shift] - active_rows.T @ segment[active]
        bounds = np.vstack([(penalty, 0.0) - gradient, (penalty, 0.0) + gradient])
        bounds[active] = segment[active] * (signs[active] > 0)[:, None]
        bounds[n_predictors + active] = -segment[active] * (signs[active] < 0)[:, None]
        if bounds[:, 0].min() > -TOLERANCE:
            yield segment[:, 0], signs
            return
        if pivot is not None:
            direction = np.sign(bounds[pivot, 1])
        blocking = np.flatnonzero(direction * bounds[:, 1] < 0)
        if not len(blocking):
            return
        pivot = blocking[
            np.argmin(-direction * bounds[blocking, 0] / bounds[blocking, 1])
        ]
        signs[pivot % n_predictors] = (
            0 if signs[pivot % n_predictors] else (1 if pivot < n_predictors else -1)
        )
        yield None


def _solve_by_dual_descent(
    gram: np.ndarray, target: np.ndarray, penalty: float, disturbance: float
) -> np.ndarray | None:
    """Run coordinate descent on the gradient g, recovering the coefficients b from Gb = t - g.

    The solutions are the stationary points of b'Gb/2 over |g| <= penalty. This box constraint prevents
    divergence. Each sweep starts from the true residual, which gradually corrects for the perturbed inverse.
    """
    try:
        inverse = np.linalg.inv(_perturb_problem(gram, target, disturbance)[0])
    except np.linalg.LinAlgError:
        return None
    coefficients = np.zeros(len(target))
    gradient = target.clip(-penalty, penalty)
    for _ in range(MAX_SWEEPS):
        coefficients += inverse @ (target - gram @ coefficients - gradient)
        for k in np.flatnonzero(gradient != penalty * np.sign(coefficients)):
            step = coefficients[k] / max(inverse[k, k], TOLERANCE)
            updated = min(max(gradient[k] + step, -penalty), penalty)
            coefficients -= inverse[k] * (updated - gradient[k])
            gradient[k] = updated
        _optimize_free_gradients(inverse, penalty, coefficients, gradient)
        solution = np.where(np.abs(gradient) < penalty, 0.0, coefficients)
        if _is_optimal(solution, target - gram @ solution, penalty):
            return solution
        if np.abs(coefficients).max() > 1 / TOLERANCE:
            break
    return None


def _optimize_free_gradients(
    inverse: np.ndarray, penalty: float, coefficients: np.ndarray, gradient: np.ndarray
) -> None:
    """Take joint descent steps on the free gradients until their coefficients are 0 or they reach a bound."""
    while len(free := np.flatnonzero(np.abs(gradient) < penalty)):
        eigenvalues, eigenvectors = np.linalg.eigh(inverse[np.ix_(free, free)])
        direction = eigenvectors @ (
            coefficients[free] @ eigenvectors / np.maximum(eigenvalues, TOLERANCE)
        )
        bounds = penalty * np.sign(direction)
        step_limits = np.divide(
            bounds - gradient[free],
            direction,
            out=np.full(len(free), np.inf),
            where=direction != 0,
        )
        step = min(step_limits.min(), 1.0)
        coefficients -= step * direction @ inverse[free]
        gradient[free] = np.where(
            step_limits == step, bounds, gradient[free] + step * direction
        )
        if step == 1:
            return


def _perturb_problem(
    gram: np.ndarray, target: np.ndarray, disturbance: float
) -> tuple[np.ndarray, np.ndarray]:
    n_predictors = len(target)
    rng = np.random.default_rng(0)
    perturbed_gram = gram + disturbance * np.diag(rng.uniform(1, 2, n_predictors))
    return perturbed_gram, target + disturbance * rng.uniform(-1, 1, n_predictors)


def _correct_perturbed_solution(
    gram: np.ndarray,
    target: np.ndarray,
    penalty: float,
    coefficients: np.ndarray,
    signs: np.ndarray,
) -> np.ndarray:
    """Apply the minimum-norm correction that makes the gradients of a perturbed problem's ``coefficients`` exact."""
    active = signs != 0
    error = (target - gram @ coefficients - penalty * signs)[active]
    coefficients[active] += np.linalg.lstsq(
        gram[np.ix_(active, active)], error, rcond=1e-12
    )[0]
    return coefficients
