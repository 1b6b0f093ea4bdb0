"""Multi-hop shuffle that routes records to any number of shards with a bounded fan-out.

If every block sent a payload to every shard, payloads would shrink to single records as the corpus grows.
Instead, shard ids have ``hops`` digits in base ``fan_out``, and each hop resolves one digit of a record's
target shard: the sender id is shifted left by one digit and the new digit fills the lowest position. After
the last hop, every digit comes from the record, regardless of its source block.

Each intermediate id acts as a relay. It receives a shard's worth of data from about ``fan_out`` senders
and can deduplicate records before forwarding them, so a record present in every block reaches its
shard only ``fan_out`` times. Up to ``_MOST_FAN_OUT`` shards need only one hop and no relays.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.blocks import mix64
from blotter.llm.parcels import group_by_destination

_MOST_FAN_OUT = 1024


@dataclass(frozen=True)
class Route:
    """Routing plan for ``fan_out ** hops`` shards."""

    fan_out: int
    hops: int

    @classmethod
    def to(cls, shards: int) -> "Route":
        """Return the route with the fewest hops, then the smallest fan-out, that covers at least ``shards`` shards."""
        hops = next(hops for hops in count(1) if _MOST_FAN_OUT**hops >= shards)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= shards), hops
        )

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def start(self, block_id: int) -> "Sender":
        """Return a block's sender. Its id depends only on ``block_id``, so task retries route deterministically."""
        return Sender(
            self,
            0,
            int(mix64(np.array([block_id], np.int64).view(np.uint64))[0]) % self.shards,
        )

    def relayed(
        self,
        payloads: DataFrame,
        hop: int,
        relay_fn: Callable[["Sender", pa.Table], pa.Table],
    ) -> DataFrame:
        """Run one relay hop, applying ``relay_fn`` to each group of rows with the same ``shard``."""

        def forward(group: pa.Table) -> pa.Table:
            return relay_fn(Sender(self, hop, group["shard"][0].as_py()), group)

        return payloads.groupBy("shard").applyInArrow(forward, payloads.schema)

    def delivered(
        self, payloads: DataFrame, relay_fn: Callable[["Sender", pa.Table], pa.Table]
    ) -> DataFrame:
        """Run the blocks' payloads through all relay hops and return the rows addressed to the final shards."""
        for hop in range(1, self.hops):
            payloads = self.relayed(payloads, hop, relay_fn)
        return payloads


@dataclass(frozen=True)
class Sender:
    """A node on the route: a source block at hop 0, or a relay at later hops."""

    route: Route
    hop: int
    number: int

    def digits(self, hashes: np.ndarray) -> np.ndarray:
        """Extract this hop's routing digit from each unsigned hash."""
        return (
            hashes
            // np.uint64(self.route.fan_out**self.hop)
            % np.uint64(self.route.fan_out)
        )

    def dealt(self, digits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each destination id in ascending order, with the sorted indices of its records."""
        base_shard = self.number * self.route.fan_out % self.route.shards
        return (
            (base_shard + digit, indices)
            for digit, indices in group_by_destination(digits)
        )
