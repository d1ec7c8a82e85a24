"""Every contract's Transfer events decoded in Spark equal a Python decoding with unbounded integers."""

import os
from decimal import Decimal

import pandas as pd

from chainlens.config import TRANSFER_TOPIC
from chainlens.plans import jobs
from oracle import data_folder


def test_all_token_transfers_and_oversized_amounts(spark, data_root):
    folder = data_folder(data_root, "odd")
    logs = pd.read_parquet(os.path.join(folder, "raw_logs.parquet"))
    logs = logs[logs.topics.map(lambda t: len(t) == 3 and t[0].lower() == TRANSFER_TOPIC) & (logs.data.str.len() == 66)]
    logs = logs.assign(b=logs.blockNumber.map(lambda x: int(x, 16)), i=logs.logIndex.map(lambda x: int(x, 16)))
    logs = logs.drop_duplicates(["b", "i"])
    want = {}
    for r in logs.itertuples():
        amount = int(r.data, 16)
        want[(r.b, r.i)] = (
            r.transactionHash[2:].lower(),
            r.address.lower(),
            "0x" + r.topics[1][-40:].lower(),
            "0x" + r.topics[2][-40:].lower(),
            Decimal(amount) if amount < 10**38 else None,
            str(amount),
        )
    got = {(r.block_number, r.log_index): tuple(r)[2:] for r in jobs.all_token_transfers(spark, folder).collect()}
    assert got == want
    oversized = {}
    for tx, contract, _, _, raw, text in want.values():
        if raw is None:
            n, top = oversized.get(contract, (0, 0))
            oversized[contract] = (n + 1, max(top, int(text)))
    assert oversized, "the odd tables hold amounts of 10^38 and more"
    assert {r.contract: (r.n_logs, int(r.max_amount_text)) for r in jobs.oversized_token_amounts(spark, folder).collect()} == oversized
