"""Exact top-k vector search without a cross join.

Candidates that fit in one shard are broadcast and searched from each query partition. Larger sets are
clustered into cells, which are split into shards. A query first searches its home shard, the first shard of
its own cell. The k-th best match there sets a lower bound (``floor``) used to prune the remaining shards.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.functions.vectors import is_nonzero
from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.cells import SAMPLE_PER_CELL, assign_cells, fit_centroids
from reelrank.kernels.measures import Measure
from reelrank.kernels.shard import (
    ShardIndex,
    TopKBuffer,
    compute_cell_upper_bounds,
    choose_cell_count,
    compute_entry_threshold,
)
from reelrank.operators.joins import ROWS_PER_TASK, lookup_join
from reelrank.operators.ordering import add_row_numbers
from reelrank.session import get_parallelism
from reelrank.sources.scratch import materialize

# Maximum number of candidates to broadcast or hold in one task: about 70 MB at rank 15.
SHARD_SIZE = 250_000
# Maximum number of centroids to broadcast: 2 MB at rank 15. Past this limit, each cell spans more shards.
MAX_CELLS = 16_384
# Maximum number of entries in the query-by-cell score matrix that a task computes at once.
SCORES_PER_BATCH = 1 << 21

_NUM_LOWEST_IDS = 1_024
_QUERIES_PER_BATCH = 2_048
# A shard replica handles one query for every four candidates.
_CANDIDATES_PER_PROBE = 4
# When queries are streamed, a replica handles up to this many per candidate, provided each core gets two replicas.
_VISITS_PER_CANDIDATE, _COPIES_PER_CORE = 4, 2
MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "k": pa.int32(),
        "rank": pa.int32(),
        "item_id": pa.int64(),
        "closeness": pa.float64(),
    }
)


def filter_searchable_vectors(vectors: DataFrame, measure: Measure) -> DataFrame:
    """Return the rows usable as candidates or queries, dropping zero vectors if the measure normalizes."""
    return vectors.where(is_nonzero("features")) if measure.normalize else vectors


def build_index(
    vectors: DataFrame, key: str, measure: Measure, shard_size: int | None = None
) -> VectorIndex:
    """Build an index over a table with complete ``features`` vectors and unique ids in ``key``."""
    items = filter_searchable_vectors(vectors, measure).select(
        F.col(key).cast("bigint").alias("item_id"), "features"
    )
    num_items = items.count()
    shard_size = shard_size or SHARD_SIZE
    if num_items <= shard_size:
        return BroadcastIndex(items, measure)
    return ShardedIndex(items, measure, num_items, shard_size)


class VectorIndex(ABC):
    """Base class for a reusable index of candidate vectors."""

    def __init__(self, measure: Measure):
        self._measure = measure

    def search(
        self,
        queries: DataFrame,
        key: str,
        k: int | str,
        *,
        exclude: DataFrame | None = None,
        exclude_self: bool = False,
    ) -> DataFrame:
        """Return the top-k candidates for each query as ``query_id, k, rank, item_id, score``.

        ``queries`` has ids in ``key`` and vectors in ``features``. ``k`` is an integer or the name of an integer
        column; an id may appear once per value of ``k``. ``exclude`` holds (query id, candidate id) pairs that must
        not be matched. Scores are computed in double precision and rounded to nine decimals; ties go to the
        lower id.
        """
        k_col = (F.col(k) if isinstance(k, str) else F.lit(k)).cast("int")
        queries = filter_searchable_vectors(queries, self._measure).where(k_col > 0)
        queries = queries.select(
            F.col(key).cast("bigint").alias("query_id"), k_col.alias("k"), "features"
        )
        excluded_ids = (
            F.array("query_id") if exclude_self else F.array().cast("array<bigint>")
        )
        queries = queries.withColumns(
            {
                "barred": excluded_ids,
                "floor": F.lit(-math.inf),
                "floor_id": F.lit(0).cast("long"),
            }
        )
        matches = self._matches(
            queries, None if exclude is None else exclude.toDF("query_id", "item_id")
        )
        return convert_to_scores(matches, self._measure)

    @abstractmethod
    def _matches(self, queries: DataFrame, exclude: DataFrame | None) -> DataFrame:
        """Return the ranked matches for queries prepared by `search`."""


class BroadcastIndex(VectorIndex):
    """Index that broadcasts all candidates. The caller must check that they fit in one shard."""

    def __init__(self, items: DataFrame, measure: Measure):
        super().__init__(measure)
        self._ids = items.select("item_id")
        table = items.toArrow()
        shard = _shard(table, measure) if len(table) else None
        # Unlike the plain pickle used by broadcast, cloudpickle also ships the shard's code to the executors.
        self._shard = items.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(shard)
        )

    def _matches(self, queries: DataFrame, exclude: DataFrame | None) -> DataFrame:
        shard_broadcast = self._shard
        if exclude is not None:
            queries = _add_exclusions(
                queries,
                exclude.join(F.broadcast(self._ids), "item_id", "left_semi"),
                ["query_id"],
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = cloudpickle.loads(shard_broadcast.value)
            for batch in batches:
                if shard is not None:
                    yield from _search_shard(shard, batch)

        repartitioned = queries.repartition(
            get_parallelism(queries.sparkSession), "query_id", "k"
        )
        return repartitioned.mapInArrow(
            search_partition, from_arrow_schema(MATCH_SCHEMA)
        )


class ShardedIndex(VectorIndex):
    """Table-backed index that splits each cell into shards, ordered by descending weight and ascending id.

    The id of a cell's first shard equals the cell id.
    """

    def __init__(
        self, items: DataFrame, measure: Measure, num_items: int, shard_size: int
    ):
        super().__init__(measure)
        self._shard_size = shard_size
        num_cells = min(
            MAX_CELLS, choose_cell_count(num_items, shard_size // 2, measure)
        )  # Target half a shard so few cells overflow.
        sample = measure.points(
            measure.prepare(sample_for_clustering(items, num_items, num_cells))
        )
        self._centres = items.sparkSession.sparkContext.broadcast(
            fit_centroids(sample, num_cells)
        )

        numbered = add_row_numbers(
            materialize(self._place(items)),
            [F.desc("weight"), "item_id"],
            within=["cell"],
        )
        shard_in_cell = F.floor((F.col("position") - 1) / shard_size)
        self._items = materialize(
            numbered.withColumn("shard", shard_in_cell * MAX_CELLS + F.col("cell"))
        )
        self._shards = materialize(
            self._items.groupBy("cell", "shard").agg(
                F.max("weight").alias("top_weight"), F.min("item_id").alias("lowest_id")
            )
        )
        self._top_weights = np.zeros(len(self._centres.value))
        for cell, weight in self._shards.groupBy("cell").max("top_weight").collect():
            self._top_weights[cell] = weight
        self._lowest_ids = BroadcastIndex(
            materialize(items.orderBy("item_id").limit(_NUM_LOWEST_IDS)), measure
        )

    def _matches(self, queries: DataFrame, exclude: DataFrame | None) -> DataFrame:
        home_shard = F.when(F.col("weight") > 0, F.col("cell"))
        queries = materialize(
            self._place(queries).select(*queries.columns, home_shard.alias("home"))
        )
        if exclude is not None:
            sharded_exclusions = lookup_join(
                exclude.dropna(), self._items.select("item_id", "shard"), "item_id"
            )
            exclude = materialize(
                sharded_exclusions.groupBy("query_id", "shard").agg(
                    F.collect_set("item_id").alias("barred")
                )
            )
        home_probes = queries.withColumnRenamed("home", "shard").dropna(subset="shard")
        home_matches = materialize(self._visit(home_probes, exclude))
        remaining_probes = self._route(
            self._with_floors(queries, home_matches, exclude)
        )
        # Partition by query_id alone so that later grouping by query needs no extra shuffle.
        matches = home_matches.union(
            self._visit(remaining_probes, exclude)
        ).repartition("query_id")
        rank = F.row_number().over(
            Window.partitionBy("query_id", "k").orderBy(F.desc("closeness"), "item_id")
        )
        return matches.withColumn("rank", rank).where(F.col("rank") <= F.col("k"))

    def _place(self, df: DataFrame) -> DataFrame:
        """Add each vector's ``cell`` and ``weight``."""
        measure, centroids = self._measure, self._centres

        def add_cell_and_weight(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = measure.prepare(to_matrix(batch["features"]))
                batch = batch.append_column(
                    "cell",
                    pa.array(assign_cells(measure.points(vectors), centroids.value)),
                )
                yield batch.append_column("weight", pa.array(measure.weights(vectors)))

        return df.mapInArrow(
            add_cell_and_weight, f"{df.schema.toDDL()}, cell bigint, weight double"
        )

    def _with_floors(
        self, queries: DataFrame, home_matches: DataFrame, exclude: DataFrame | None
    ) -> DataFrame:
        """Set each query's lower bound (``floor``) to its k-th best match in its home shard, if there is one.

        A zero-weight query has no home shard. It ties with every candidate, so its bound comes from the lowest ids.
        """
        if exclude is not None:
            exclude = exclude.select("query_id", F.explode("barred").alias("item_id"))
        matches = home_matches.union(
            self._lowest_ids._matches(queries.where(F.isnull("home")), exclude)
        )
        joined = queries.join(
            matches.where(F.col("rank") == F.col("k")), ["query_id", "k"], "left"
        )
        lower_bounds = {
            "floor": F.coalesce("closeness", "floor"),
            "floor_id": F.coalesce("item_id", "floor_id"),
        }
        return materialize(joined.withColumns(lower_bounds).select(*queries.columns))

    def _route(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and non-home shard that may hold a candidate above the query's lower bound."""
        measure = self._measure
        centroids = self._centres
        max_weights = self._top_weights

        def find_candidate_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                chunk
                for input_batch in batches
                for chunk in iter_batches(
                    input_batch, SCORES_PER_BATCH // len(max_weights)
                )
            ):
                vectors = measure.prepare(to_matrix(batch["features"]))
                lower_bounds = batch["floor"].to_numpy()
                _, upper_bounds = compute_cell_upper_bounds(
                    vectors, centroids.value, measure
                )
                tie_threshold = compute_entry_threshold(lower_bounds, loses_tie=False)
                win_threshold = compute_entry_threshold(lower_bounds, loses_tie=True)
                row, cell = np.nonzero(
                    upper_bounds * max_weights > tie_threshold[:, None]
                )
                new_columns = {
                    "cell": cell,
                    "ceiling": upper_bounds[row, cell],
                    "to_tie": tie_threshold[row],
                    "to_beat": win_threshold[row],
                }
                yield pa.record_batch(
                    [*batch.take(row).columns, *new_columns.values()],
                    [*batch.column_names, *new_columns],
                )

        schema = f"{queries.schema.toDDL()}, cell bigint, ceiling double, to_tie double, to_beat double"
        threshold = F.when(
            F.col("lowest_id") > F.col("floor_id"), F.col("to_beat")
        ).otherwise(F.col("to_tie"))
        probes = queries.mapInArrow(find_candidate_cells, schema).join(
            self._shards, "cell"
        )
        should_probe = (F.col("ceiling") * F.col("top_weight") > threshold) & ~F.col(
            "shard"
        ).eqNullSafe(F.col("home"))
        return probes.where(should_probe).select(*queries.columns, "shard")

    def _visit(self, probes: DataFrame, exclude: DataFrame | None) -> DataFrame:
        """Search each probe's ``shard``. ``exclude`` holds the excluded ids (``barred``) per query and shard.

        A task loads a shard replica and then streams its queries in batches, each query preceded by its exclusion
        list. Queries therefore use negligible memory, and shards are replicated only for load balancing.
        """
        measure = self._measure
        spark = probes.sparkSession
        shard_size = self._shard_size
        probe_counts = probes.groupBy("shard").count().collect()
        num_probes = sum(count for _, count in probe_counts)
        balanced_load = num_probes / (
            _COPIES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        probes_per_replica = min(
            max(balanced_load, shard_size / _CANDIDATES_PER_PROBE),
            shard_size * _VISITS_PER_CANDIDATE,
        )
        shard_ids, probe_counts = (
            np.array(sorted(probe_counts), np.int64).reshape(-1, 2).T
        )
        replica_counts = np.ceil(probe_counts / probes_per_replica).astype(np.int64)
        shards = spark.createDataFrame(
            pa.table(
                {
                    "shard": shard_ids,
                    "copies": replica_counts,
                    "last_copy": replica_counts.cumsum(),
                }
            )
        )

        def assign_replica(df: DataFrame, replica_index: Column) -> DataFrame:
            replica_id = (F.col("last_copy") - F.col("nth")).cast("int").alias("copy")
            return (
                df.join(F.broadcast(shards), "shard")
                .withColumn("nth", replica_index)
                .select(*df.columns, replica_id)
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_shard_replicas(batches, measure)

        queries = probes.select(
            "shard", "query_id", "k", "features", "barred", "floor", "floor_id"
        )
        if exclude is not None:
            queries = queries.unionByName(exclude, allowMissingColumns=True)
        queries = assign_replica(queries, F.pmod(F.xxhash64("query_id"), "copies"))
        all_replicas = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        candidates = assign_replica(
            self._items.select("shard", "item_id", "features"), all_replicas
        )
        combined = candidates.withColumn("run", 2 * F.col("copy")).unionByName(
            queries.withColumn("run", 2 * F.col("copy") + 1), allowMissingColumns=True
        )
        num_partitions = max(
            get_parallelism(spark),
            min(int(replica_counts.sum()), num_probes // ROWS_PER_TASK),
        )
        combined = (
            combined.repartitionById(num_partitions, "copy")
            .drop("copy")
            .sortWithinPartitions("run", "query_id", "k")
        )
        return combined.mapInArrow(search_partition, from_arrow_schema(MATCH_SCHEMA))


def probe_shards(
    probes: DataFrame,
    items: DataFrame,
    shard_size: int,
    search_fn: Callable,
    min_replicas: int = 1,
) -> DataFrame:
    """Cogroup queries and items by ``shard`` and return the matches that ``search_fn`` finds in each group.

    Hot shards are replicated so that no task receives too many queries.
    """
    num_partitions = get_parallelism(probes.sparkSession)
    num_replicas = F.greatest(
        F.ceil(F.count("*") * _CANDIDATES_PER_PROBE / shard_size), F.lit(min_replicas)
    )
    shards = probes.groupBy("shard").agg(num_replicas.alias("copies"))
    # Consecutive replica ids spread evenly across partitions. The global window only sees one row per shard.
    shards = materialize(
        shards.withColumn("last_copy", F.sum("copies").over(Window.orderBy("shard")))
    )

    def group_by_replica(df: DataFrame, replica_index: Column) -> GroupedData:
        aliased_columns = (
            F.col(name).alias(name) for name in df.columns
        )  # Cogrouped sides must not share column references.
        replica_id = (F.col("last_copy") - F.col("nth")).cast("int").alias("copy")
        df = (
            df.join(shards, "shard")
            .withColumn("nth", replica_index)
            .select(*aliased_columns, replica_id)
        )
        return df.repartitionById(num_partitions, "copy").groupBy("copy")

    def search_replica(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_fn(queries, candidates) if len(queries) and len(candidates) else [],
            MATCH_SCHEMA,
        )

    queries = group_by_replica(probes, F.pmod(F.xxhash64("query_id"), "copies"))
    # Repartition the candidates first so that replicating a hot shard is spread over many tasks.
    candidates = group_by_replica(
        items.repartition("item_id"),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)),
    )
    return queries.cogroup(candidates).applyInArrow(
        search_replica, from_arrow_schema(MATCH_SCHEMA)
    )


def sample_for_clustering(
    items: DataFrame, num_items: int, num_cells: int
) -> np.ndarray:
    """Sample up to ``num_cells * SAMPLE_PER_CELL`` vectors, chosen deterministically by id hash."""
    sample_size = num_cells * SAMPLE_PER_CELL
    id_hash = F.xxhash64("item_id")
    oversampled = items.where(id_hash / 2**64.0 + 0.5 <= 2 * sample_size / num_items)
    return to_matrix(
        oversampled.orderBy(id_hash).limit(sample_size).toArrow()["features"]
    )


def convert_to_scores(matches: DataFrame, measure: Measure) -> DataFrame:
    """Replace the internal ``closeness`` of ranked matches with the measure's ``score``."""
    return matches.select(
        "query_id",
        "k",
        "rank",
        "item_id",
        (F.col("closeness") * measure.sign + 0.0).alias("score"),
    )


def build_match_batch(query_ids: np.ndarray, top_k: TopKBuffer) -> pa.RecordBatch:
    """Finalize the top-k buffer and return its matches as a ``MATCH_SCHEMA`` record batch."""
    rows, item_ids, closeness, ranks = top_k.settle()
    return pa.record_batch(
        [query_ids[rows], np.full(len(rows), top_k.k), ranks, item_ids, closeness],
        schema=MATCH_SCHEMA,
    )


def iter_batches(
    table: pa.Table | pa.RecordBatch, batch_size: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    )


def _add_exclusions(
    queries: DataFrame, excluded_pairs: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Append excluded ids to ``barred``. Each list covers a single shard's candidates, which bounds its length."""
    exclusion_lists = excluded_pairs.groupBy(*join_keys).agg(
        F.collect_set("item_id").alias("excluded")
    )
    excluded_ids = F.coalesce(F.concat("barred", "excluded"), "barred")
    return (
        queries.join(exclusion_lists, join_keys, "left")
        .withColumn("barred", excluded_ids)
        .drop("excluded")
    )


def _shard(items: pa.Table, measure: Measure) -> ShardIndex:
    return ShardIndex(
        items["item_id"].to_numpy(),
        measure.prepare(to_matrix(items["features"])),
        measure,
    )


def _search_shard_replicas(
    batches: Iterator[pa.RecordBatch], measure: Measure
) -> Iterator[pa.RecordBatch]:
    """Search batches sorted by ``run``. An even run holds a shard's items; the next holds its queries and exclusion lists."""

    def split_by_run() -> Iterator[pa.Table]:
        for batch in batches:
            offsets = np.unique(batch["run"].to_numpy(), return_index=True)[1]
            yield from (
                pa.Table.from_batches([batch[start:end]])
                for start, end in pairwise([*offsets, len(batch)])
            )

    for run, tables in groupby(
        split_by_run(), key=lambda table: table["run"][0].as_py()
    ):
        if run % 2 == 0:
            shard = None  # Free the previous shard before building the next.
            shard = _shard(
                pa.concat_tables(
                    table.select(["item_id", "features"]) for table in tables
                ),
                measure,
            )
            continue
        carryover = (
            []
        )  # The last exclusion list may belong to a query in the next batch.
        for table in tables:
            exclusions = pa.concat_tables(
                [*carryover, table.filter(table["k"].is_null())]
            )
            yield from _search_shard(
                shard, table.filter(table["k"].is_valid()), exclusions
            )
            carryover = [exclusions[-1:]]


def _search_shard(
    shard: ShardIndex,
    queries: pa.Table | pa.RecordBatch,
    exclusions: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the queries' matches in one shard. ``exclusions`` holds extra ``barred`` ids, at most one row per ``query_id``."""
    for k in pc.unique(queries["k"]).to_pylist():
        for batch in iter_batches(
            queries.filter(pc.equal(queries["k"], k)), _QUERIES_PER_BATCH
        ):
            top_k = TopKBuffer(
                k, batch["floor"].to_numpy(), batch["floor_id"].to_numpy()
            )
            exclusion_lists = [batch["barred"]]
            if exclusions is not None:
                exclusion_lists.append(
                    exclusions["barred"].take(
                        pc.index_in(batch["query_id"], exclusions["query_id"])
                    )
                )
            lengths = (
                pc.list_value_length(ids).fill_null(0).to_numpy()
                for ids in exclusion_lists
            )
            excluded_rows = np.concatenate(
                [np.repeat(np.arange(len(batch)), length) for length in lengths]
            )
            excluded_ids = np.concatenate(
                [pc.list_flatten(ids).to_numpy() for ids in exclusion_lists]
            )
            shard.search(
                shard.measure.prepare(to_matrix(batch["features"])),
                top_k,
                excluded_rows,
                excluded_ids,
            )
            yield build_match_batch(batch["query_id"].to_numpy(), top_k)
