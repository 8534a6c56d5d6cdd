"""Whiten embeddings with components from an exact characteristic polynomial.

Embeddings are rounded to whole numbers, so their scatter matrix is one too and holds no rounding error. Its characteristic
polynomial is found modulo many primes, each by reduction to Hessenberg form in a task of its own, and put together by the
Chinese remainder theorem. All its roots are real. So the sign changes of the polynomial, shifted to a point, count the roots
beyond that point exactly, repeated ones included, and halving intervals gives each root as closely as needed. A component is
the vector that the matrix, less its root, takes to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.common import materialize
from linetally.session import ship_package
from linetally.sources.landing import read_table

#: Entries are multiplied by this, rounded down and moved up by ``SHIFT``.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Scaled entries from this size on don't fit exact sums.
TOO_LARGE = 1 << 45
#: Binary places after the point for roots, and for the solution of linear equations.
ROOT_BITS, SOLVE_BITS = 80, 320
_EXACT = float(1 << 53)


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the usable vectors of a column, by length, each with a matrix of their scaled entries (not moved up).

    Left out are vectors that are NULL or hold an entry that is NULL, not finite or too large.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False) * SCALE
    good = np.abs(flat) < TOO_LARGE  # false for NaN as well
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = (sizes > 0) & (np.bincount(owner[~good], minlength=len(sizes)) == 0)
    places, found = [], []
    for size in np.unique(sizes[whole]):
        own = whole & (sizes == size)
        places.append(np.flatnonzero(own))
        found.append(np.floor(flat[np.repeat(own, sizes)]).astype(np.int64).reshape(-1, size))
    return places, found


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector in the fewest bytes an entry that hold all its entries, so that equal vectors have equal codes."""
    for batch in batches:
        codes = []
        for vectors in whole_vectors(batch.column(0))[1]:
            largest = np.maximum(vectors.max(1), -1 - vectors.min(1))
            width = np.select([largest < 1 << 7, largest < 1 << 15, largest < 1 << 31], [1, 2, 4], 8)
            for bytes_each in np.unique(width):
                own = vectors[width == bytes_each].astype(f"<i{bytes_each}")
                codes += [bytes([bytes_each]) + row.tobytes() for row in own]
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary())], ["code"])


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's vectors by length: slot 0 has their number, then come entries, then products of two entries."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        groups: dict[tuple[int, int], list[bytes]] = {}
        for code in batch.column(0).to_pylist():
            groups.setdefault((code[0], len(code)), []).append(code[1:])
        for (width, _), codes in groups.items():
            vectors = np.frombuffer(b"".join(codes), f"<i{width}").reshape(len(codes), -1)
            size = vectors.shape[1]
            exact = float(np.abs(vectors.astype(float)).max()) ** 2 * len(vectors) < _EXACT
            x = np.column_stack([np.ones(len(vectors)), vectors]).astype(float if exact else object)
            if not exact:
                x[:, 0], x[:, 1:] = 1, vectors.astype(object)
            products = x.T @ x
            own = products[np.triu_indices(size + 1)]
            own = own.astype(np.int64).astype(object) if exact else own
            sums[size] = sums.get(size, 0) + own
    for size, own in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(own), size)), pa.array(np.arange(len(own))), pa.array([str(int(v)) for v in own])], ["size", "slot", "total"])


def primes_above(bits: int) -> list[int]:
    """Primes below 2**31, the largest first, whose product has more than ``bits`` bits."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for k in range(2, 256):
        if sieve[k]:
            sieve[k * k::k] = False
    small = np.flatnonzero(sieve)
    found, candidate = [], (1 << 31) - 1
    while 30.9 * len(found) <= bits + 1:
        if (candidate % small[small < candidate] != 0).all():
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime, the highest power first."""
    a = np.array(matrix % p, np.int64)
    size = len(a)
    for k in range(size - 2):
        pivots = np.flatnonzero(a[k + 1:, k])
        if not len(pivots):
            continue
        at = k + 1 + pivots[0]
        a[[k + 1, at]], a[:, [k + 1, at]] = a[[at, k + 1]], a[:, [at, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(1)) % p
    # Polynomials of the leading parts, the lowest power first.
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, 0] = 1
    for k in range(size):
        parts[k + 1, 1:] = parts[k, :-1]
        parts[k + 1] = (parts[k + 1] - a[k, k] * parts[k]) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(a[i + 1, i]) % p
            parts[k + 1] = (parts[k + 1] - below * int(a[i, k]) % p * parts[i]) % p
    return parts[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Whole coefficients, the highest power first, for a symmetric matrix of whole numbers without negative roots."""
    size = len(matrix)
    # No coefficient passes the product of (1 + root), which is largest if all roots are equal.
    bits = size * (1 + int(matrix.trace()) // size + 1).bit_length() + 1
    primes = primes_above(bits)
    shared = spark.sparkContext.broadcast(matrix)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(solved, "p long, rest array<long>")
    modulus, found = 1, [0] * (size + 1)
    for p, rest in rows.collect():
        inverse = pow(modulus, -1, p)
        found = [value + modulus * ((r - value) * inverse % p) for value, r in zip(found, rest, strict=True)]
        modulus *= p
    return [value - modulus if value > modulus // 2 else value for value in found]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """Number of roots greater than ``point``, each as often as it occurs, of a polynomial with real roots only."""
    shifted = list(polynomial)
    for last in range(len(shifted), 1, -1):
        for k in range(1, last):
            shifted[k] += point * shifted[k - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], many: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots, times ``2**bits`` and rounded up, in falling order; repeated ones as often as they occur."""
    scaled = [value << bits * k for k, value in enumerate(polynomial)]
    top = 1 << max(-polynomial[1], 1).bit_length() + bits  # the roots' sum is -polynomial[1]
    counts = {top: 0, 0: roots_beyond(scaled, 0)}
    found = []
    for nth in range(1, min(many, counts[0]) + 1):
        low = max(point for point, beyond in counts.items() if beyond >= nth)
        high = min(point for point, beyond in counts.items() if beyond < nth)
        while high - low > 1:
            middle = (low + high) // 2
            counts[middle] = roots_beyond(scaled, middle)
            low, high = (middle, high) if counts[middle] >= nth else (low, middle)
        found.append(high)
    return found


def component(matrix: np.ndarray, root: int, earlier: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector that ``matrix`` multiplies by ``root / 2**ROOT_BITS``, at right angles to those of the same root.

    The equations are solved in fixed-point numbers, whose places make up for how close to singular they are.
    """
    size, one = len(matrix), 1 << SOLVE_BITS
    scale = int(matrix.trace())
    near = np.array([[(int(v) << SOLVE_BITS) // scale for v in row] for row in matrix], object)
    near[np.diag_indices(size)] -= (root << SOLVE_BITS - ROOT_BITS) // scale
    draw = np.random.default_rng(seed)
    right = np.array([int(v * (1 << 53)) << SOLVE_BITS - 53 for v in draw.uniform(-1, 1, size)], object)
    steps = []
    for k in range(size):
        at = k + int(np.argmax(np.abs(near[k:, k])))
        near[[k, at]] = near[[at, k]]
        if not near[k, k]:
            near[k, k] = 1
        factors = (near[k + 1:, k] << SOLVE_BITS) // near[k, k]
        near[k + 1:, k:] -= factors[:, None] * near[k, k:] >> SOLVE_BITS
        steps.append((at, factors))
    for _ in range(2):
        for k, (at, factors) in enumerate(steps):
            right[[k, at]] = right[[at, k]]
            right[k + 1:] -= factors * right[k] >> SOLVE_BITS
        for k in range(size - 1, -1, -1):
            right[k] = ((right[k] - (int((near[k, k + 1:] * right[k + 1:]).sum()) >> SOLVE_BITS)) << SOLVE_BITS) // near[k, k]
        largest = max(abs(int(v)) for v in right)
        vector = np.array([int(v) * one // largest / one for v in right])
        for other in [*earlier, *earlier]:
            vector = vector - (vector @ other) * other
        vector /= np.linalg.norm(vector)
        right = np.array([int(v * (1 << 60)) << SOLVE_BITS - 60 for v in vector], object)
    return vector * np.sign(vector[np.argmax(np.abs(vector))])


def fit(spark: SparkSession, vectors: DataFrame, most: int = COMPONENTS) -> dict | None:
    """Components of the distinct scaled vectors in the only column of ``vectors``; None if there is no vector.

    Vectors of the commonest length count, of two such lengths the larger. Only sums over all vectors reach the Spark driver.
    """
    distinct = vectors.mapInArrow(_encoded, "code binary").distinct()
    sums = materialize(spark, distinct.mapInArrow(_scatter, "size long, slot long, total string")
                       .groupBy("size", "slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    chosen = sums.where("slot = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if chosen is None:
        return None
    size = chosen["size"]
    table = np.zeros((size + 1, size + 1), object)
    table[np.triu_indices(size + 1)] = [int(r.total) for r in sums.where(F.col("size") == size).orderBy("slot").select("total").collect()]
    table = np.triu(table) + np.triu(table, 1).T
    n, total = table[0, 0], table[0, 1:]
    matrix = n * table[1:, 1:] - np.outer(total, total)  # n * n times the covariance
    model = {"size": size, "n": n, "sums": total, "roots": [], "whiten": np.zeros((size, 0)), "explained": np.zeros(0), "error": 0.0}
    if not matrix.trace():
        return model
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)
    units: list[np.ndarray] = []
    for k, root in enumerate(roots):
        units.append(component(matrix, root, [u for u, r in zip(units, roots, strict=False) if abs(r - root) <= root >> 40], k))
    exact = [root / (1 << ROOT_BITS) for root in roots]
    whiten = np.stack(units, 1) / np.sqrt([root / n / n for root in exact])
    covariance = np.array([[v / (n * n) for v in row] for row in matrix])
    error = np.abs(whiten.T @ covariance @ whiten - np.eye(len(roots))).max()
    return model | {"roots": exact, "whiten": whiten, "explained": np.array([root / int(matrix.trace()) for root in exact]), "error": float(error)}


def whiten_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", most: int = COMPONENTS) -> DataFrame:
    """Every usable vector on each component, in units of that component's spread.

    Columns: key, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean, times ``n`` squared; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity, at most). Vectors that are NULL, empty or of
    an uncommon length, or hold a NULL, NaN, infinite or very large entry give no rows. Repeated vectors are fitted once, but repeated
    rows are returned each. Components without variance don't exist; so one distinct vector, or none, gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(key).alias("__id"), F.col(vector).alias("__vector"))
    model = fit(spark, rows.select("__vector"), most)
    schema = (f"__id {df.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("__id", key)
    shared = spark.sparkContext.broadcast(model)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n, sums, whiten = (shared.value[name] for name in ("size", "n", "sums", "whiten"))
        many = whiten.shape[1]
        for batch in batches:
            for place, vectors in zip(*whole_vectors(batch.column("__vector")), strict=True):
                if vectors.shape[1] != size:
                    continue
                # Whole numbers of any size, unless all squares surely fit 64 bits.
                spread = int(np.abs(vectors).max()) * n + max(map(abs, sums))
                kind = np.int64 if size * spread ** 2 < 1 << 63 else object
                away = vectors.astype(kind) * n - sums.astype(kind)
                squares = (away * away).sum(1)
                deviation = pa.array([int(v) if v < 1 << 63 else None for v in squares] if kind is object else squares, pa.int64())
                each = np.repeat(np.arange(len(place)), many)
                yield pa.RecordBatch.from_pydict({
                    "__id": batch.column("__id").take(pa.array(place[each])),
                    "component": pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(place))),
                    "n": pa.array(np.full(len(each), n, np.int64)), "deviation": deviation.take(pa.array(each)),
                    "whitened": pa.array(((away / n).astype(float) @ whiten).ravel()),
                    "explained": pa.array(np.tile(shared.value["explained"], len(place))),
                    "identity_error": pa.array(np.full(len(each), shared.value["error"]))})

    return rows.mapInArrow(projected, schema).withColumnRenamed("__id", key)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table on its 16 strongest components, whitened."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
