"""Protocol constants and report defaults."""

# Token whose transfers feed the ledger: the 6-decimal USD stablecoin contract.
TOKEN_CONTRACT = "0xdac17f958d2ee523a2206206994597c13d831ec7"
TOKEN_DECIMALS = 6

# Keccak-256 of "Transfer(address,address,uint256)", the ERC-20 transfer event signature.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# Keccak-256 of "Approval(address,address,uint256)", the ERC-20 approval event signature.
APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"

# The zero address: transfers from it mint tokens, transfers to it burn them.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Wall-clock zone of the ledger's local timestamp column.
LOCAL_TIMEZONE = "Europe/Madrid"

# Gap in seconds above which a block counts as slow (one missed 12-second slot).
SLOW_BLOCK_SECONDS = 12

DEFAULT_K = 10
