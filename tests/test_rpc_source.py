"""Reading through recorded JSON-RPC responses reproduces the landed tables exactly."""

import json
import os
import tempfile

import pandas as pd

from chainlens.config import TOKEN_CONTRACT, TRANSFER_TOPIC
from chainlens.sources.rpc import ChainRpcDataSource, block_slices


def request_key(method, params):
    return json.dumps([method, params], sort_keys=True)


def replaying_source():
    """A data source that answers from a file of recorded responses, named by its ``url``.

    Its classes are made here so that they travel to the workers by value.
    """

    class ReplayTransport:
        def __init__(self, path):
            self.path, self.answers = path, None

        def call(self, method, params):
            if self.answers is None:
                with open(self.path) as lines:
                    self.answers = {r["key"]: r["result"] for r in map(json.loads, lines)}
            return self.answers[json.dumps([method, params], sort_keys=True)]

    class ReplayingSource(ChainRpcDataSource):
        @classmethod
        def name(cls):
            return "replayed_rpc"

        def transport(self):
            return ReplayTransport(self.options["url"])

    return ReplayingSource


def _clean(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return [_clean(x) for x in v]
    if isinstance(v, dict):
        return {k: _clean(x) for k, x in v.items()}
    return None if v is None or (isinstance(v, float) and v != v) else v


def _record(folder: str, source: str, size: int):
    """Writes the responses a node would give for the landed blocks (earliest copy of each record)."""
    blocks = pd.read_parquet(os.path.join(source, "raw_blocks.parquet")).sort_values("landed_at").drop_duplicates("number")
    receipts = pd.read_parquet(os.path.join(source, "raw_receipts.parquet")).sort_values("landed_at").drop_duplicates("transactionHash")
    logs = pd.read_parquet(os.path.join(source, "raw_logs.parquet")).sort_values("landed_at").drop_duplicates(["blockNumber", "logIndex"])
    numbers = sorted(int(n, 16) for n in blocks.number)
    lo, hi = numbers[0], numbers[-1]
    lines = []
    by_number = {int(r["number"], 16): r for r in blocks.to_dict("records")}
    for n in range(lo, hi + 1):
        b = by_number.get(n)
        result = None if b is None else _clean({k: v for k, v in b.items() if k != "landed_at"})
        lines.append({"key": request_key("eth_getBlockByNumber", [hex(n), True]), "result": result})
        rs = receipts[receipts.blockNumber.map(lambda x: int(x, 16)) == n]
        lines.append({"key": request_key("eth_getBlockReceipts", [hex(n)]), "result": [_clean({k: v for k, v in r.items() if k != "landed_at"}) for r in rs.to_dict("records")]})
    token = logs[(logs.address == TOKEN_CONTRACT) & logs.topics.map(lambda t: len(t) > 0 and t[0] == TRANSFER_TOPIC)]
    for a, b in block_slices(lo, hi, size):
        part = token[token.blockNumber.map(lambda x: a <= int(x, 16) <= b)]
        flt = {"fromBlock": hex(a), "toBlock": hex(b), "address": TOKEN_CONTRACT, "topics": [TRANSFER_TOPIC]}
        lines.append({"key": request_key("eth_getLogs", [flt]), "result": [_clean({k: v for k, v in r.items() if k != "landed_at"}) for r in part.to_dict("records")]})
    with open(os.path.join(folder, "responses.jsonl"), "w") as fh:
        for line in lines:
            fh.write(json.dumps(line) + "\n")
    return lo, hi, blocks, receipts, token


def _rows(df, drop=("landed_at",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(json.dumps(_clean(r), sort_keys=True, default=str) for r in df[cols].to_dict("records"))


def test_replayed_node_reads_equal_landed_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="rpc-replay-")
    lo, hi, blocks, receipts, token = _record(folder, source, size=3)
    spark.dataSource.register(replaying_source())

    def read(table, **extra):
        opts = {"table": table, "from_block": str(lo), "to_block": str(hi), "blocks_per_partition": "3", "url": os.path.join(folder, "responses.jsonl"), **extra}
        return spark.read.format("replayed_rpc").options(**opts).load()

    got_blocks = read("raw_blocks")
    assert got_blocks.rdd.getNumPartitions() == len(block_slices(lo, hi, 3))
    got = got_blocks.toPandas()
    got["transactions"] = got["transactions"].map(lambda txs: [dict(t.asDict()) if hasattr(t, "asDict") else t for t in txs])
    assert _rows(got) == _rows(blocks)
    assert _rows(read("raw_receipts").toPandas()) == _rows(receipts)
    got_logs = read("raw_logs", address=TOKEN_CONTRACT, topic0=TRANSFER_TOPIC).toPandas()
    assert _rows(got_logs) == _rows(token)


def test_landing_from_node_feeds_the_ledger(spark, data_root):
    from chainlens.plans.ledger import ledger_from_raw
    from chainlens.sources.landed import load_raw_tables
    from chainlens.sources.rpc import land_from_node

    import oracle

    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="rpc-replay-")
    lo, hi, *_ = _record(folder, source, size=4)
    landing = tempfile.mkdtemp(prefix="landing-")
    responses = os.path.join(folder, "responses.jsonl")
    land_from_node(spark, landing, lo, hi, responses, blocks_per_partition=4, contract=TOKEN_CONTRACT, topic0=TRANSFER_TOPIC, source=replaying_source())
    fetched = load_raw_tables(spark, landing, with_watchlist=False)
    assert oracle.rows_of_spark(ledger_from_raw(fetched)) == oracle.rows_of_spark(ledger_from_raw(load_raw_tables(spark, source)))


def test_json_landing_reads_like_parquet(spark, data_root):
    from chainlens.plans.ledger import ledger_from_raw
    from chainlens.sources.landed import load_raw_tables

    import oracle

    source = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-json-")
    raw = load_raw_tables(spark, source)
    for name, df in (("raw_blocks", raw.blocks), ("raw_receipts", raw.receipts), ("raw_logs", raw.logs), ("watchlist", raw.watchlist)):
        df.write.mode("overwrite").json(os.path.join(landing, f"{name}.json"))
    again = load_raw_tables(spark, landing, fmt="json")
    assert oracle.rows_of_spark(ledger_from_raw(again)) == oracle.rows_of_spark(ledger_from_raw(raw))
