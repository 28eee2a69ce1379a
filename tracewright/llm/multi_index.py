"""Near-duplicate vectors by an inverted multi-index (Babenko and Lempitsky 2012) and exact verification.

Each half of a unit vector has its own codebook, and a pair of code words is a cell. A vector lives in
its nearest cell and visits further ones, nearest first, as far as the target recall demands. Equal
vectors are folded into one and crowded cells are cut into blocks. A task multiplies a block with its
visitors and emits link counts and a spanning forest, never pairs.

A large group of near copies would fill its cells. It gets a cell of its own instead, a ball so narrow
that all its members are linked without being compared. A crowd of n vectors too loose for that still
takes n * n products for exact counts, spread over all its blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tracewright.llm.batches import (
    Batches,
    Columns,
    add_computed_columns,
    compare_within_blocks,
)
from tracewright.llm.columns import bounded_sample, named
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.operators.graphs import connected_components
from tracewright.sources.scratch import materialize

_CELL_KEYS = ["label", "width", "cell"]
_KMEANS_STEPS = 12
_MIN_VECTORS_PER_CODE = 40
_RECALL_TRIALS = 20_000
_ROWS_PER_PRODUCT = 1024

# A ball is placed wherever this many of the first sampled vectors are linked with one of them.
_BALL_SAMPLE, _MIN_BALL_VOTES = 4096, 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and by how much in squared distance a visited cell may be further than the nearest."""

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def excess_distances(self, units: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance to every code word beyond that to the nearest."""
        halves = np.split(units, [self.first.shape[1]], axis=1)
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        return [values - values.min(axis=1, keepdims=True) for values in distances]

    def traverse(self, units: np.ndarray) -> list[list[int]]:
        """Each vector's cells within the slack, nearest first, by the multi-sequence algorithm.

        With both halves' code words sorted by distance, the visited cells form a staircase, and the next
        one is the cheapest of its steps. All vectors advance together.
        """
        first, second = self.excess_distances(units)
        first_codes = first.argsort(axis=1, kind="stable")
        second_codes = second.argsort(axis=1, kind="stable")
        first = np.sort(first)
        second = np.column_stack([np.sort(second), np.full(len(units), np.inf)])
        staircase = np.zeros(first.shape, np.int64)
        rows = np.arange(len(units))
        visits = [np.zeros((2, 0), np.int64)]
        while len(rows):
            steps = first[rows] + np.take_along_axis(
                second[rows], staircase[rows], axis=1
            )
            near = steps.min(axis=1) <= self.slack
            rows = rows[near]
            step = steps.argmin(axis=1)[near]
            codes = first_codes[rows, step], second_codes[rows, staircase[rows, step]]
            visits.append([rows, codes[0] * len(self.second) + codes[1]])
            staircase[rows, step] += 1
        rows, cells = np.concatenate(visits, axis=1)
        offsets = lengths_to_offsets(np.bincount(rows)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, cells[rows.argsort(kind="stable")]
        ).to_pylist()


@dataclass(frozen=True)
class Balls:
    """The unit centres of dense groups. A ball's radius is half the angle of a link; its cell number is negative."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> "Balls":
        voters = sample[:_BALL_SAMPLE]
        linked = voters.astype(np.float32) @ voters.T.astype(np.float32) >= min_cosine
        free, centres = np.ones(len(voters), bool), []
        for neighbours in linked[np.argsort(-linked.sum(axis=1), kind="stable")]:
            if (votes := neighbours & free).sum() >= _MIN_BALL_VOTES:
                centres.append(voters[votes].sum(axis=0))
                free &= ~votes
        centres = np.reshape(centres, (-1, sample.shape[1]))
        return cls(centres / np.linalg.norm(centres, axis=1, keepdims=True), min_cosine)

    def within(self, units: np.ndarray, n_radii: int, margin: float) -> np.ndarray:
        """Whether each vector (rows) lies within so many radii of each centre (columns)."""
        return (
            units @ self.centres.T
            >= np.cos(min(n_radii * np.arccos(self.min_cosine) / 2, np.pi)) + margin
        )

    def hold(self, units: np.ndarray) -> np.ndarray:
        """Whether each vector lies in a ball."""
        return self.within(units, 1, _ROUNDING_TOLERANCE).any(axis=1)

    def itineraries(self, units: np.ndarray, index: MultiIndex) -> list[list[int]]:
        """Each vector's cells, home first: its ball or its traversal, then every ball that could hold a link."""
        inside = self.within(units, 1, _ROUNDING_TOLERANCE)
        near = self.within(units, 3, -_ROUNDING_TOLERANCE)
        traversals = iter(index.traverse(units[~inside.any(axis=1)]))
        routes = [
            [~int(balls.argmax())] if balls.any() else next(traversals)
            for balls in inside
        ]
        for row, ball in np.argwhere(near).tolist():
            if routes[row][0] != ~ball:
                routes[row].append(~ball)
        return routes


def fit_multi_index(
    sample: np.ndarray, n_codes: int, min_cosine: float, target_recall: float
) -> MultiIndex:
    """Fit both codebooks on some unit vectors, and find the slack that reaches the target recall.

    Recall is measured on the hardest pairs there can be: a vector and a neighbour placed exactly at
    `min_cosine`, in the direction of another vector. A pair is found if either visits the other's cell.
    A target of 1 takes the slack that provably misses nothing: a link's length times the grid's diameter.
    """
    random = np.random.default_rng(0)
    index = MultiIndex(
        *(
            _fit_kmeans(half, n_codes, random)
            for half in np.array_split(sample, 2, axis=1)
        )
    )
    if target_recall >= 1:
        books = index.first, index.second
        squared_diameter = sum(
            (
                _relative_squared_distances(book, book) + (book**2).sum(axis=1)[:, None]
            ).max()
            for book in books
        )
        return replace(
            index,
            slack=float(np.sqrt((2 - 2 * min_cosine) * max(squared_diameter, 0)))
            + 1e-6,
        )
    trials = np.array_split(
        random.integers(len(sample), size=(_RECALL_TRIALS, 2)),
        _RECALL_TRIALS // _ROWS_PER_PRODUCT,
    )
    needed = [
        _required_slack(
            index, sample[pairs[:, 0]], sample[pairs[:, 1]], min_cosine, random
        )
        for pairs in trials
    ]
    return replace(
        index,
        slack=float(
            np.quantile(np.concatenate(needed), target_recall, method="higher")
        ),
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    target_recall: float = 0.999,
    sample_size: int = 20_000,
    cell_vectors: int = 128,
    block_vectors: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Per vector: its id, `n_links`, `component_id` (the smallest id linked to it by any path) and `kept`.

    Vectors of equal label and length are linked if the index finds them and their cosine, in double
    precision, is at least `min_cosine`. The index is fitted on at most `sample_size` vectors, with cells
    of about `cell_vectors` for the largest label, and holds every row. A vector that is null, empty, zero,
    has a null or non-finite component, or has a null label is linked with nothing. Ids are integers.
    Rows that share one count once, by their greatest label and vector; rows without an id get no
    result. Other columns are ignored.
    """
    vector = named(vector_column)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    content = struct(
        named(label_column).cast("string").alias("label"), vector.alias("vector")
    )
    rows = embeddings.select(
        named(id_column).cast("long").alias("id"), content.alias("content")
    ).dropna(subset="id")
    rows = _deduplicate_by_id(rows).select("id", "content.*")

    is_usable = coalesce(
        col("label").isNotNull() & _is_valid_vector(col("vector")), lit(False)
    )
    usable = rows.filter(is_usable)
    classes = materialize(
        usable.groupBy("label", "vector").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    routed = materialize(
        _assign_cells(
            classes,
            *_fit_index_and_balls(
                classes, min_cosine, target_recall, sample_size, cell_vectors
            ),
        )
    )
    n_chunks = ceil(count("*") / block_vectors).alias("n_chunks")
    cells = routed.groupBy("label", "width", col("home").alias("cell"))
    cells = materialize(
        cells.agg(
            n_chunks, F.min("id").alias("first"), F.sum("copies").alias("n_vectors")
        )
    )
    compared = _verify_candidates(
        _assign_blocks(routed, cells.select(*_CELL_KEYS, "n_chunks")), min_cosine
    )
    in_balls = (
        routed.filter(col("home") < 0)
        .withColumnRenamed("home", "cell")
        .join(cells, _CELL_KEYS)
    )
    found = materialize(
        compared.union(in_balls.select("id", "first", col("n_vectors") - col("copies")))
    )

    degrees = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    forest = (
        found.filter(col("id") != col("other")).select("id", "other").toDF("a", "b")
    )
    linked = classes.select("id", "copies", _fingerprint()).join(degrees, "id", "left")
    linked = linked.join(connected_components(forest).toDF("id", "root"), "id", "left")
    n_links = zeroifnull("n_links") + col("copies") - 1
    linked = materialize(
        linked.select(
            "fingerprint", n_links.alias("n"), coalesce("root", "id").alias("root")
        )
    )
    placed = usable.select("id", _fingerprint()).join(linked, "fingerprint")
    component = coalesce("root", "id")
    return union_by_name(placed, rows.filter(~is_usable).select("id")).select(
        col("id").alias(id_column),
        zeroifnull("n").alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one, then cut or padded to `width`, which never moves two of them apart."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    owners = offsets_to_row_indices(offsets)
    places = concat_ranges(0, lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[owners]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[owners]
    units = np.zeros((len(vectors), width))
    inside = places < width
    units[owners[inside], places[inside]] = values[inside]
    return units


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """The greatest `content` of each id. Ids are counted on their own, so if few repeat, few vectors are shuffled."""
    repeated = materialize(
        rows.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    greatest = (
        rows.join(repeated, "id", "semi")
        .groupBy("id")
        .agg(F.max("content").alias("content"))
    )
    return rows.join(repeated, "id", "anti").union(greatest)


def _fingerprint() -> Column:
    """128 bits that stand for a usable vector and its label, so that results are joined back without the vectors."""
    high, low = (xxhash64(lit(seed), "label", "vector") for seed in range(2))
    return make_struct(high=high, low=low).alias("fingerprint")


def _is_valid_vector(vector: Column) -> Column:
    # NaN counts as greater than infinity.
    largest = F.greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return (
        (largest > 0)
        & (largest < float("inf"))
        & (size(array_compact(vector)) == size(vector))
    )


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant for each point."""
    return ((codebook**2).sum(axis=1) - 2 * points @ codebook.T).astype(np.float32)


def _fit_kmeans(
    points: np.ndarray, n_codes: int, random: np.random.Generator
) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    codebook = distinct[random.permutation(len(distinct))[:n_codes]]
    for _ in range(_KMEANS_STEPS):
        nearest = _relative_squared_distances(points, codebook).argmin(axis=1)
        sums = np.zeros_like(codebook)
        sizes = np.bincount(nearest, minlength=len(codebook))[:, None]
        np.add.at(sums, nearest, points)
        codebook = np.divide(sums, sizes, out=codebook, where=sizes > 0)
    return codebook


def _required_slack(
    index: MultiIndex,
    points: np.ndarray,
    towards: np.ndarray,
    cosine: float,
    random: np.random.Generator,
) -> np.ndarray:
    """The least slack at which each point meets a neighbour that lies at that cosine in the given direction."""
    aside = towards + random.normal(scale=1e-3, size=points.shape)
    aside -= points * (aside * points).sum(axis=1, keepdims=True)
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    neighbours = cosine * points + np.sqrt(1 - cosine**2) * aside

    ours = index.excess_distances(points)
    theirs = index.excess_distances(neighbours)
    rows = np.arange(len(points))
    outward = sum(own[rows, other.argmin(axis=1)] for own, other in zip(ours, theirs))
    inward = sum(other[rows, own.argmin(axis=1)] for own, other in zip(ours, theirs))
    return np.minimum(outward, inward)


def _fit_index_and_balls(
    classes: DataFrame,
    min_cosine: float,
    target_recall: float,
    sample_size: int,
    cell_vectors: int,
) -> tuple[MultiIndex, Balls]:
    sizes = classes.groupBy("label", size("vector").alias("width")).count()
    n_vectors, width = sizes.agg(F.max(struct("count", "width"))).first()[0] or (0, 1)
    drawn = (
        bounded_sample(classes.select("vector"), sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    sample = to_unit_vectors(drawn, width)
    balls = Balls.find(sample, min_cosine)
    # One more vector, so that there is something to fit even if the balls hold all.
    scattered = np.concatenate([sample[~balls.hold(sample)], np.eye(1, width)])
    n_codes = max(
        min(
            round((n_vectors / cell_vectors) ** 0.5),
            len(scattered) // _MIN_VECTORS_PER_CODE,
        ),
        2,
    )
    return fit_multi_index(scattered, n_codes, min_cosine, target_recall), balls


def _assign_cells(classes: DataFrame, index: MultiIndex, balls: Balls) -> DataFrame:
    shared = classes.sparkSession.sparkContext.broadcast((index, balls))

    def route(vectors: pa.Array) -> Columns:
        its_index, its_balls = shared.value
        return [
            its_balls.itineraries(to_unit_vectors(vectors, its_index.width), its_index)
        ]

    routed = add_computed_columns(
        classes, [col("vector")], route, "cells array<long>", keep=None
    )
    return routed.withColumns({"width": size("vector"), "home": col("cells")[0]})


def _assign_blocks(routed: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per vector and block that it lives in or visits."""
    arrivals = routed.withColumn("cell", explode("cells")).join(cells, _CELL_KEYS)
    at_home = col("cell") == col("home")
    own_chunk = pmod(xxhash64("id"), "n_chunks")
    # Within a cell only the vector from the later block travels, and within a ball none does.
    first = when(at_home & (col("cell") < 0), own_chunk).otherwise(0)
    last = when(at_home, own_chunk).otherwise(col("n_chunks") - 1)
    placed = arrivals.withColumn("chunk", explode(sequence(first, last)))
    return placed.withColumn("visiting", ~at_home | (col("chunk") != own_chunk)).drop(
        "n_chunks"
    )


def _verify_candidates(placements: DataFrame, min_cosine: float) -> DataFrame:
    """(id, other, n_links): a part of a vector's link count, or an edge to another vector of its component."""

    def compare(residents: pa.RecordBatch, visitors: Batches) -> Iterator[Columns]:
        width = residents["width"][0].as_py()
        cell = residents["cell"][0].as_py()
        ids = residents["id"].to_numpy()
        copies = residents["copies"].to_numpy()
        units = to_unit_vectors(residents["vector"], width)
        roots = ids.copy()
        degrees = np.zeros(len(ids), np.int64)

        def tally(others: pa.RecordBatch, linked: np.ndarray) -> Columns:
            found = []
            for row in np.flatnonzero(linked.any(axis=1)):
                other, partners = others["id"][row].as_py(), np.flatnonzero(linked[row])
                degrees[partners] += others["copies"][row].as_py()
                joined = np.unique(roots[partners])
                found += [
                    (other, other, copies[partners].sum()),
                    *((other, root, 0) for root in joined),
                ]
                if len(joined) > 1:
                    roots[np.isin(roots, joined)] = joined[0]
            return np.array(found, np.int64).reshape(-1, 3).T

        if cell >= 0:
            yield tally(residents, np.tril(units @ units.T >= min_cosine, -1))
        for batch in visitors:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                part = batch.slice(start, _ROWS_PER_PRODUCT)
                homes = part["home"].to_numpy()
                # Two vectors that visit each other's cells are counted in the later of the two.
                elsewhere = (homes > cell)[:, None] & _probe_mask(
                    residents["cells"], homes
                )
                yield tally(
                    part,
                    (to_unit_vectors(part["vector"], width) @ units.T >= min_cosine)
                    & ~elsewhere,
                )
        yield ids[degrees > 0], ids[degrees > 0], degrees[degrees > 0]

    return compare_within_blocks(
        placements, [*_CELL_KEYS, "chunk"], compare, "id long, other long, n_links long"
    )


def _probe_mask(itineraries: pa.Array, cells: np.ndarray) -> np.ndarray:
    """Whether each of the cells (rows) is on each of the itineraries (columns)."""
    stops = itineraries.flatten().to_numpy()
    travellers = offsets_to_row_indices(
        lengths_to_offsets(itineraries.value_lengths().to_numpy())
    )
    distinct, numbers = np.unique(np.concatenate([cells, stops]), return_inverse=True)
    visited = np.zeros((len(distinct), len(itineraries)), bool)
    visited[numbers[len(cells) :], travellers] = True
    return visited[numbers[: len(cells)]]
