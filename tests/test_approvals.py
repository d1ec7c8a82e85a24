"""Standing allowances equal a brute-force replay of the Approval events."""

import os

import pandas as pd

from chainlens.config import APPROVAL_TOPIC, TOKEN_CONTRACT
from chainlens.plans import jobs
from oracle import data_folder


def test_unlimited_approvals_match_replay(spark, data_root):
    folder = data_folder(data_root, "odd")
    logs = pd.read_parquet(os.path.join(folder, "raw_logs.parquet"))
    logs = logs[(logs.address.str.lower() == TOKEN_CONTRACT) & logs.topics.map(lambda t: len(t) > 0 and t[0].lower() == APPROVAL_TOPIC)]
    logs = logs.assign(b=logs.blockNumber.map(lambda x: int(x, 16)), i=logs.logIndex.map(lambda x: int(x, 16)))
    logs = logs.drop_duplicates(["b", "i"]).sort_values(["b", "i"])
    want = {}
    for r in logs.itertuples():
        key = ("0x" + r.topics[1][-40:].lower(), "0x" + r.topics[2][-40:].lower())
        amount = int(r.data, 16) if r.data != "0x" else 0
        n, first, _, _ = want.get(key, (0, r.b, None, None))
        want[key] = (n + 1, first, r.b, str(amount))
    got = {(r.owner, r.spender): (r.n_approvals, r.first_block, r.last_block, r.latest_amount_text) for r in jobs.unlimited_approvals(spark, folder).collect()}
    assert got == want
    flags = {(r.owner, r.spender): r.unlimited for r in jobs.unlimited_approvals(spark, folder).collect()}
    assert all(flags[k] == (v[3] == str(2**256 - 1)) for k, v in want.items())
