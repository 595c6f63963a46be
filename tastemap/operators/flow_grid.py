"""Block-partitioned flow propagation for graph algorithms that need many iterations.

Movies are hash-partitioned into shards, and the edges from one shard to another form a tile of
bounded size. Tiles are packed once and cached, so each iteration shuffles only the shard vectors.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_int_below
from tastemap.operators.groups import group_per_task
from tastemap.scratch import materialize

_EDGES_PER_TILE = 8_000_000
_EDGES_PER_ROW = 1 << 16
_MOVIES_PER_SHARD = 1 << 20
_EDGE_DTYPE = np.dtype([("src", "<i4"), ("dst", "<i4"), ("share", "<f8")])
_FLOW_SCHEMA = "shard int, total array<double>, latest array<double>"
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


@dataclass(frozen=True)
class FlowGrid:
    """A tiled graph. Flow state has one row per `shard`, with per-movie `total` and `latest` arrays."""

    side: int
    shards: DataFrame
    tiles: DataFrame

    @property
    def start(self) -> DataFrame:
        """The initial flow state."""
        return self.shards.select("shard", "total", "latest")

    def advance(self, flow: DataFrame, survival: float) -> DataFrame:
        """Propagate the latest flow one step, damped by `survival`, and add it to the total."""
        side = self.side

        def scatter(
            key: tuple[pa.Scalar], tile: pa.Table, messages: pa.Table
        ) -> pa.Table:
            dst_shard = key[0].as_py() % side
            latest = messages["latest"][0].values.to_numpy()
            inflow = np.zeros(pc.max(tile["targets"]).as_py() or 0)
            for packed in tile["edges"]:
                edges = np.frombuffer(packed.as_buffer(), _EDGE_DTYPE)
                np.add.at(inflow, edges["dst"], latest[edges["src"]] * edges["share"])
            return _flow_row(dst_shard, messages["total"], inflow * survival)

        def gather(key: tuple[pa.Scalar], partial_sums: pa.Table) -> pa.Table:
            total = pc.list_flatten(partial_sums["total"]).to_numpy()
            latest = np.zeros(len(total))
            for inflow in partial_sums["latest"]:
                latest[: len(inflow)] += inflow.values.to_numpy()
            return _flow_row(
                key[0].as_py(), pa.array([total + latest], _DOUBLE_LIST_TYPE), latest
            )

        # Send each shard's total only to its diagonal tile, whose output returns to that shard.
        messages = flow.withColumn("target", _explode_shard_ids(side)).select(
            (F.col("shard") * side + F.col("target")).alias("tile"),
            F.when(F.col("shard") == F.col("target"), F.col("total")).alias("total"),
            "latest",
        )
        cogrouped = self.tiles.groupBy("tile").cogroup(
            group_per_task(messages, "tile", side**2)
        )
        partial_sums = cogrouped.applyInArrow(scatter, _FLOW_SCHEMA)
        return group_per_task(partial_sums, "shard", side).applyInArrow(
            gather, _FLOW_SCHEMA
        )

    def per_movie(self, flow: DataFrame) -> DataFrame:
        """Explode a materialized flow state into `(movie_id, out_cnt, total, latest)` rows."""
        joined = self.shards.drop("total", "latest").join(flow.hint("merge"), "shard")
        return joined.select(
            F.inline(F.arrays_zip("movie_id", "out_cnt", "total", "latest"))
        )


@contextmanager
def flow_grid(edges: DataFrame, movies: DataFrame) -> Iterator[FlowGrid]:
    """Build a `FlowGrid` whose tiles stay cached until the context exits.

    Takes materialized `(src, dst, cnt)` edges and their `(movie_id, out_cnt, total, latest)` vertices.
    """
    side = _choose_shard_count(edges, movies)

    def pack_shard(shard: pa.Table) -> pa.Table:
        list_columns = {
            name: pa.ListArray.from_arrays(
                [0, len(shard)], shard[name].combine_chunks()
            )
            for name in shard.column_names
        }
        return pa.table(list_columns | {"shard": shard["shard"][:1]})

    def pack_tile(
        key: tuple[pa.Scalar], tile: pa.Table, vertices: pa.Table
    ) -> pa.Table:
        edges, num_targets = np.empty(len(tile), _EDGE_DTYPE), 0
        if len(tile):
            src_row, dst_row = map(
                vertices["shard"].to_pylist().index, divmod(key[0].as_py(), side)
            )
            edges["src"] = pc.index_in(
                tile["src"], vertices["movie_id"][src_row].values
            ).to_numpy()
            edges["dst"] = pc.index_in(
                tile["dst"], vertices["movie_id"][dst_row].values
            ).to_numpy()
            out_counts = vertices["out_cnt"][src_row].values.to_numpy()
            edges["share"] = tile["cnt"].to_numpy() / out_counts[edges["src"]]
            num_targets = len(vertices["movie_id"][dst_row])
        offsets = range(0, len(edges), _EDGES_PER_ROW)
        rows = pa.array(
            (edges[i : i + _EDGES_PER_ROW].tobytes() for i in offsets), pa.binary()
        )
        metadata = (
            np.full(len(rows), value, np.int32)
            for value in (key[0].as_py(), num_targets)
        )
        return pa.table([*metadata, rows], ["tile", "targets", "edges"])

    array_schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in movies.dtypes)
    by_shard = group_per_task(
        movies.withColumn("shard", _assign_shard("movie_id", side)), "shard", side
    )
    shards = materialize(
        by_shard.applyInArrow(pack_shard, f"{array_schema}, shard int")
    )

    shard, other = F.col("shard"), F.col("other")
    tile_id = F.explode(
        F.array_distinct(F.array(shard * side + other, other * side + shard))
    )
    vertices = shards.withColumn("other", _explode_shard_ids(side))
    vertices = vertices.select(tile_id.alias("tile"), "shard", "movie_id", "out_cnt")
    tiled_edges = edges.withColumn(
        "tile", _assign_shard("src", side) * side + _assign_shard("dst", side)
    )
    cogrouped = group_per_task(tiled_edges, "tile", side**2).cogroup(
        group_per_task(vertices, "tile", side**2)
    )
    tiles = materialize(
        cogrouped.applyInArrow(pack_tile, "tile int, targets int, edges binary")
    )
    # Cache the tiles to avoid reshuffling them. Lost partitions are rebuilt from the materialized copy.
    tiles = (
        tiles.repartitionById(side**2, "tile").sortWithinPartitions("tile").persist()
    )
    try:
        tiles.count()
        yield FlowGrid(side, shards, tiles)
    finally:
        tiles.unpersist()


def _choose_shard_count(edges: DataFrame, movies: DataFrame) -> int:
    """Choose a shard count that bounds shard and tile sizes and uses the available cores."""
    num_edges = edges.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(
        num_edges / _EDGES_PER_TILE, min(num_edges / _EDGES_PER_ROW, num_cores), 1
    )
    return math.ceil(max(math.sqrt(num_tiles), movies.count() / _MOVIES_PER_SHARD))


def _assign_shard(id_col: str, side: int) -> Column:
    return random_int_below(side, DEFAULT_SEED, id_col).cast("int")


def _explode_shard_ids(side: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(side - 1)))


def _flow_row(
    shard: int, total: pa.Array | pa.ChunkedArray, latest: np.ndarray
) -> pa.Table:
    columns = [
        pa.array([shard], pa.int32()),
        total,
        pa.array([latest], _DOUBLE_LIST_TYPE),
    ]
    return pa.table(columns, ["shard", "total", "latest"])
