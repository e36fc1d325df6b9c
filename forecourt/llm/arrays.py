"""Spark SQL expressions over per-document arrays that run in near-linear time in the array length."""


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, binding each name in order to a value that is evaluated once.

    A regular column is not enough: Spark may inline it into a lambda and re-evaluate it for every element.
    """
    for variable, value in reversed(bindings.items()):
        body = f"transform(array({value}), {variable} -> {body})[0]"
    return body


def indices(n: str) -> str:
    """Build SQL for the array of integers from 0 to ``n - 1``, which is empty if ``n`` is not positive."""
    return f"IF({n} > 0, sequence(0, {n} - 1), CAST(array() AS ARRAY<INT>))"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for an inclusive prefix scan with the associative ``combine``, doubling the stride at each step."""
    merged = combine.format("so_far[place - shiftleft(1, step)]", "own")
    step = f"transform(so_far, (own, place) -> IF(place < shiftleft(1, step), own, {merged}))"
    steps = "sequence(0, CAST(log2(greatest(size(terms), 1)) AS INT))"
    return let(f"aggregate({steps}, terms, (so_far, step) -> {step})", terms=values)


def rolling_hashes(hashes: str, window_size: int) -> str:
    """Build SQL for the rolling hash of each window of ``window_size`` values in the array variable ``hashes``.

    The hash is a polynomial over GF(2): sliding the window cancels the oldest value, shifts by one bit and adds
    the newest. SQL lambdas keep no state between elements, so the few terms are unrolled.
    """
    terms = [
        f"shiftleft({hashes}[place + {offset}], {window_size - 1 - offset})"
        for offset in range(window_size)
    ]
    return f"transform({indices(f'size({hashes}) - {window_size - 1}')}, place -> {' ^ '.join(terms)})"
