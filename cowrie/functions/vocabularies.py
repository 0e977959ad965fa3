"""Synonym vocabularies of the category columns.

Each vocabulary maps a canonical output to the lower-cased, space-trimmed
inputs that mean it, and names the fallback applied to anything else:
``lower`` (lower(trim(x))), ``upper`` (upper(trim(x))), ``title`` (title case
of trim(x)) or ``null``.  The lists differ by source system on purpose (for
instance P2P maps ``failed`` to ``cancelled`` and leaves ``success``
unmapped), so they are kept separate.  The values below must stay exactly as
written: they decide the normalized category of every staged row.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    name: str
    synonyms: tuple[tuple[object, tuple[str, ...]], ...]
    fallback: str  # one of: lower, upper, title, null

    @property
    def known_inputs(self) -> tuple[str, ...]:
        return tuple(s for _, group in self.synonyms for s in group)


# Users: country, KYC status, account type, account status, tier.
COUNTRY = Vocabulary("country", (("Nigeria", ("nigeria", "ng")),), "title")
KYC_STATUS = Vocabulary(
    "kyc_status",
    (
        ("verified", ("verified", "1", "true")),
        ("pending", ("pending",)),
        ("unverified", ("unverified", "not verified", "0", "false")),
    ),
    "lower",
)
ACCOUNT_TYPE = Vocabulary(
    "account_type", (("individual", ("individual",)), ("business", ("business",))), "lower"
)
ACCOUNT_STATUS = Vocabulary(
    "account_status",
    (
        ("active", ("active", "1", "true")),
        ("inactive", ("inactive", "0", "false")),
        ("suspended", ("suspended",)),
    ),
    "lower",
)
TIER = Vocabulary(
    "tier",
    (
        ("tier1", ("tier1", "tier 1", "1", "basic")),
        ("tier2", ("tier2", "tier 2", "2")),
        ("tier3", ("tier3", "tier 3", "3")),
    ),
    "lower",
)

# Lightning payments: direction, status and the keysend flag.
DIRECTION = Vocabulary(
    "txn_direction", (("inbound", ("inbound", "in")), ("outbound", ("outbound", "out"))), "lower"
)
LIGHTNING_STATUS = Vocabulary(
    "lightning_status",
    (
        ("settled", ("settled", "1", "true", "success")),
        ("pending", ("pending",)),
        ("failed", ("failed", "0", "false", "error")),
    ),
    "lower",
)
KEYSEND_FLAG = Vocabulary(
    "is_keysend", ((True, ("true", "1", "yes")), (False, ("false", "0", "no"))), "null"
)

# On-chain transfers: type, currency, status, network.
TXN_TYPE = Vocabulary(
    "txn_type", (("deposit", ("deposit",)), ("withdrawal", ("withdrawal",))), "lower"
)
CRYPTO_CURRENCY = Vocabulary(
    "crypto_currency", (("BTC", ("btc", "bitcoin")), ("ETH", ("eth", "ethereum"))), "upper"
)
ONCHAIN_STATUS = Vocabulary(
    "onchain_status",
    (
        ("completed", ("completed", "success", "1", "true")),
        ("pending", ("pending",)),
        ("failed", ("failed", "error", "0", "false")),
    ),
    "lower",
)
NETWORK = Vocabulary(
    "network", (("mainnet", ("mainnet", "bitcoin")), ("testnet", ("testnet",))), "lower"
)

# Peer-to-peer transfers: currency, fee bearer, status, method, dispute.
P2P_CURRENCY = Vocabulary(
    "p2p_currency", (("NGN", ("ngn", "naira")), ("USD", ("usd",))), "upper"
)
FEE_BEARER = Vocabulary(
    "fee_bearer",
    (("sender", ("sender",)), ("receiver", ("receiver",)), ("split", ("split",))),
    "lower",
)
P2P_STATUS = Vocabulary(
    "p2p_status",
    (
        ("completed", ("completed", "1", "true")),
        ("pending", ("pending",)),
        ("cancelled", ("cancelled", "failed", "0", "false")),
    ),
    "lower",
)
PAYMENT_METHOD = Vocabulary(
    "payment_method",
    (("wallet", ("wallet",)), ("bank_transfer", ("bank_transfer", "bank"))),
    "lower",
)
DISPUTE_STATUS = Vocabulary(
    "dispute_status",
    (("none", ("none", "null", "")), ("raised", ("raised",)), ("resolved", ("resolved",))),
    "lower",
)

# Airtime, data and bill purchases: service, provider, currency, status.
SERVICE_TYPE = Vocabulary(
    "service_type",
    (("airtime", ("airtime",)), ("data", ("data",)), ("bills", ("bills",))),
    "lower",
)
PROVIDER = Vocabulary(
    "provider",
    (("MTN", ("mtn",)), ("Airtel", ("airtel",)), ("DSTV", ("dstv",))),
    "title",
)
VAS_CURRENCY = Vocabulary("vas_currency", (("NGN", ("ngn",)), ("USD", ("usd",))), "upper")
VAS_STATUS = Vocabulary(
    "vas_status",
    (
        ("success", ("success", "1", "true")),
        ("pending", ("pending",)),
        ("failed", ("failed", "0", "false", "error")),
    ),
    "lower",
)
