"""Reading raw chain tables straight from a JSON-RPC node, as a partitioned Spark data source.

``spark.read.format("chain_rpc")`` with options ``table`` (``raw_blocks``,
``raw_receipts`` or ``raw_logs``), ``from_block``, ``to_block`` (inclusive),
``blocks_per_partition`` and ``url`` (an HTTP JSON-RPC endpoint).  For logs,
``address`` and ``topic0`` narrow the request on the node side.  A subclass of
the data source may send requests elsewhere through its own ``transport``.

The block range is fixed before planning and cut into slices, one input
partition each, so the fetch runs in parallel across executors, a retried
task reads exactly the same blocks, and the number of partitions bounds the
request rate.  Blocks come from ``eth_getBlockByNumber`` with full
transactions, receipts from one ``eth_getBlockReceipts`` call per block and
logs from one ``eth_getLogs`` call per slice.  Failed requests are retried a
bounded number of times; a request that keeps failing fails the task.  Rows
have the landed raw schemas, with ``landed_at`` the time of the fetch.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from chainlens.sources.schemas import RAW_BLOCKS_SCHEMA, RAW_LOGS_SCHEMA, RAW_RECEIPTS_SCHEMA, TRANSACTION_SCHEMA

SCHEMAS = {"raw_blocks": RAW_BLOCKS_SCHEMA, "raw_receipts": RAW_RECEIPTS_SCHEMA, "raw_logs": RAW_LOGS_SCHEMA}


def block_slices(lo: int, hi: int, size: int) -> list[tuple[int, int]]:
    """Inclusive slices of at most ``size`` blocks covering ``lo..hi``."""
    return [(start, min(start + size - 1, hi)) for start in range(lo, hi + 1, size)]


class HttpTransport:
    def __init__(self, url: str, timeout_s: float = 30.0):
        self.url = url
        self.timeout_s = timeout_s
        self._id = 0

    def call(self, method: str, params: list):
        self._id += 1
        body = json.dumps({"jsonrpc": "2.0", "id": self._id, "method": method, "params": params}).encode()
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            answer = json.loads(resp.read())
        if "error" in answer:
            raise RuntimeError(f"{method} failed: {answer['error']}")
        return answer.get("result")


def with_retries(transport, method: str, params: list, attempts: int, backoff_s: float):
    for attempt in range(1, attempts + 1):
        try:
            return transport.call(method, params)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(backoff_s * 2 ** (attempt - 1))


@dataclass(frozen=True)
class BlockSlice(InputPartition):
    lo: int
    hi: int


_TX_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]


def _block_row(block: dict, landed_at: dt.datetime) -> tuple:
    txs = [tuple(tx.get(f) for f in _TX_FIELDS) for tx in block.get("transactions") or []]
    return (block.get("number"), block.get("hash"), block.get("parentHash"), block.get("timestamp"), block.get("miner"), txs, landed_at)


def _receipt_row(r: dict, landed_at: dt.datetime) -> tuple:
    names = [f.name for f in RAW_RECEIPTS_SCHEMA.fields if f.name != "landed_at"]
    return tuple(r.get(n) for n in names) + (landed_at,)


def _log_row(lg: dict, landed_at: dt.datetime) -> tuple:
    names = [f.name for f in RAW_LOGS_SCHEMA.fields if f.name != "landed_at"]
    return tuple(lg.get(n) for n in names) + (landed_at,)


def answered(transport, method: str, params: list, attempts: int, backoff_s: float):
    """The node's answer; fails where it has none, as a lagging or pruned node does."""
    result = with_retries(transport, method, params, attempts, backoff_s)
    if result is None:
        raise LookupError(f"the node has no answer to {method} {params}")
    return result


class ChainRpcReader(DataSourceReader):
    """Reads one raw table through ``transport``, whose ``call(method, params)`` answers a request."""

    def __init__(self, options: dict, transport):
        self.transport = transport
        self.table = options.get("table", "raw_blocks")
        if self.table not in SCHEMAS:
            raise ValueError(f"table must be one of {sorted(SCHEMAS)}")
        self.lo = int(options["from_block"])
        self.hi = int(options["to_block"])
        self.size = int(options.get("blocks_per_partition", "100"))
        self.attempts = int(options.get("max_attempts", "5"))
        self.backoff_s = float(options.get("backoff_seconds", "0.5"))
        self.address = options.get("address")
        self.topic0 = options.get("topic0")

    def partitions(self):
        return [BlockSlice(lo, hi) for lo, hi in block_slices(self.lo, self.hi, self.size)]

    def read(self, partition: BlockSlice):
        transport = self.transport
        landed_at = dt.datetime.now(dt.timezone.utc)
        if self.table == "raw_logs":
            yield from (_log_row(lg, landed_at) for lg in answered(transport, "eth_getLogs", [self.log_filter(partition)], self.attempts, self.backoff_s))
            return
        for n in range(partition.lo, partition.hi + 1):
            if self.table == "raw_blocks":
                block = answered(transport, "eth_getBlockByNumber", [hex(n), True], self.attempts, self.backoff_s)
                yield _block_row(block, landed_at)
            else:
                receipts = answered(transport, "eth_getBlockReceipts", [hex(n)], self.attempts, self.backoff_s)
                yield from (_receipt_row(r, landed_at) for r in receipts)

    def log_filter(self, partition: BlockSlice) -> dict:
        flt = {"fromBlock": hex(partition.lo), "toBlock": hex(partition.hi)}
        if self.address:
            flt["address"] = self.address
        if self.topic0:
            flt["topics"] = [self.topic0]
        return flt


class ChainRpcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "chain_rpc"

    def schema(self):
        return SCHEMAS[self.options.get("table", "raw_blocks")]

    def transport(self):
        """Where requests go: the node at the option ``url``."""
        return HttpTransport(self.options["url"])

    def reader(self, schema):
        return ChainRpcReader(dict(self.options), self.transport())


def register(spark) -> None:
    """Makes ``spark.read.format("chain_rpc")`` available in this session."""
    spark.dataSource.register(ChainRpcDataSource)


def land_from_node(
    spark,
    output: str,
    from_block: int,
    to_block: int,
    url: str,
    blocks_per_partition: int = 100,
    contract: str | None = None,
    topic0: str | None = None,
    source: type[ChainRpcDataSource] = ChainRpcDataSource,
) -> None:
    """Fetches blocks ``from_block..to_block`` with their receipts and logs and appends them
    to the landing folder ``output`` (one Parquet dataset per raw table)."""
    spark.dataSource.register(source)
    base = {"from_block": str(from_block), "to_block": str(to_block), "blocks_per_partition": str(blocks_per_partition)}
    base["url"] = url
    for table in ("raw_blocks", "raw_receipts", "raw_logs"):
        opts = dict(base, table=table)
        if table == "raw_logs" and contract:
            opts["address"] = contract
        if table == "raw_logs" and topic0:
            opts["topic0"] = topic0
        spark.read.format(source.name()).options(**opts).load().write.mode("append").parquet(f"{output.rstrip('/')}/{table}.parquet")
