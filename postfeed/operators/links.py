"""Graph edges optimized for iterative joins against one row of state per node.

Every node has a self-loop that propagates its previous value. Each step therefore reads the state
once, and several steps can run as a single query between checkpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join
from postfeed.sources.scratch import materialize

# Node state is broadcast when its estimated size is at most this many bytes.
BROADCAST_BYTES_SETTING = "spark.postfeed.graph.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_STATE_BYTES_PER_NODE = 64


def assign_node_ids(names: DataFrame) -> DataFrame:
    """Assign each ``name`` a ``node`` id that increases in row order, and materialize the result.

    Numeric ids join much faster than names and greatly reduce shuffle size.
    """
    return materialize(names.withColumn("node", F.monotonically_increasing_id()))


def map_names_to_node_ids(df: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Replace the names in ``columns`` with ids from ``nodes``, the output of ``assign_node_ids``."""
    for column in columns:
        node_ids = nodes.selectExpr(f"name AS {column}", "node AS _number")
        df = (
            null_safe_join(df, node_ids, [column])
            .withColumn(column, F.col("_number"))
            .drop("_number")
        )
    return df


class Links:
    """A materialized edge list of unique (``source``, ``target``) pairs, including self-loops.

    With few nodes, the state is broadcast to edges partitioned by target, so a step needs no shuffle
    and no group is larger than the state. Otherwise, both are shuffled by source: adaptive query
    execution splits a hub's outgoing messages, and its incoming messages are combined map-side.

    Every broadcast passes through the driver, so set ``may_broadcast`` to false for loops with many
    iterations or whose state has no fixed size per node.
    """

    def __init__(self, edges: DataFrame, may_broadcast: bool = True):
        # Sorted edges compress better in every shuffle.
        self.rows = materialize(edges.sortWithinPartitions("source", "target"))
        self._may_broadcast = may_broadcast
        self._few_nodes = may_broadcast and self._has_few_nodes()

    def _has_few_nodes(self) -> bool:
        name_bytes = "2 * octet_length(string(source))"
        state_bytes = self.self_links.selectExpr(
            f"sum({name_bytes} + {_STATE_BYTES_PER_NODE})"
        )
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return (state_bytes.first()[0] or 0) <= int(limit)

    @property
    def self_links(self) -> DataFrame:
        """The self-loops, one row per node."""
        return self.rows.filter("source = target")

    def leading_to(
        self, nodes: DataFrame, extra_nodes: DataFrame | None = None
    ) -> "Links":
        """Return the edges into ``nodes``, plus self-loops for their sources and ``extra_nodes``."""
        incoming = null_safe_join(
            self.rows, nodes.selectExpr("node AS target"), ["target"], "left_semi"
        )
        edges = incoming.selectExpr(
            "source", "explode(array(source, target)) AS target"
        )
        if extra_nodes is not None:
            edges = edges.union(extra_nodes.select("node", "node"))
        return Links(edges.distinct(), self._may_broadcast)

    def run(
        self, step_sql: str, state: DataFrame, num_steps: int = 1, **params: float
    ) -> DataFrame:
        """Iterate ``step_sql``, a query over ``{links}`` and ``{state}`` with named ``params``.

        A null-safe join allows skewed hubs to be split; see ``null_safe_join``. With plain equality,
        the state keeps the previous step's partitioning and a node's edges stream through one task.
        """
        join_hint = "BROADCAST" if self._few_nodes else "SHUFFLE_HASH"
        links = self.rows.repartition("target") if self._few_nodes else self.rows
        query = "SELECT * FROM {state}"
        for _ in range(num_steps):
            query = step_sql.replace(
                "{state}", f"(SELECT /*+ {join_hint} */ * FROM ({query}))"
            )
        return state.sparkSession.sql(query, params or None, state=state, links=links)
