"""Declared schemas of the captured banking tables, their layers and rules.

Landing keeps each table's source columns with ids as ``bigint``, money as
``double`` and ``created_at`` as the ISO-8601 text received.  Staging renames
and types them; the dictionaries below drive every layer so the three tables
share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Columns, types, key and rules of one captured table across its layers."""
    name: str                       # captured table name, last segment of its topic
    extract: str                    # source extract table read at capture start
    landing: tuple                  # (column, landing type) in declared order
    staged: tuple                   # (staged column, source column, staged type)
    key: str = "id"
    tie_breaks: tuple = ()          # source columns that order extract rows still tied
    not_null: tuple = ()
    max_length: dict = field(default_factory=dict)
    checks: dict = field(default_factory=dict)     # column -> (operator, bound)
    defaults: dict = field(default_factory=dict)   # column -> default for omitted fields

    @property
    def landing_columns(self) -> list[str]:
        return [c for c, _ in self.landing]

    @property
    def staged_key(self) -> str:
        return next(s for s, src, _ in self.staged if src == self.key)

    @property
    def staged_columns(self) -> list[str]:
        return [s for s, _, _ in self.staged]


CUSTOMERS = TableSpec(
    name="customers",
    extract="bank_customers",
    landing=(("id", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("email", "string"), ("created_at", "string")),
    staged=(("customer_id", "id", "string"), ("first_name", "first_name", "string"),
            ("last_name", "last_name", "string"), ("email", "email", "string"),
            ("created_at", "created_at", "timestamp_ntz")),
    not_null=("first_name", "last_name", "email"),
    max_length={"first_name": 100, "last_name": 100, "email": 255},
    defaults={"created_at": "now"},
)

ACCOUNTS = TableSpec(
    name="accounts",
    extract="bank_accounts",
    landing=(("id", "bigint"), ("customer_id", "bigint"), ("account_type", "string"),
             ("balance", "double"), ("currency", "string"), ("created_at", "string")),
    staged=(("account_id", "id", "string"), ("customer_id", "customer_id", "string"),
            ("account_type", "account_type", "string"), ("balance", "balance", "double"),
            ("currency", "currency", "string"), ("created_at", "created_at", "timestamp_ntz")),
    not_null=("customer_id", "account_type", "balance", "currency"),
    max_length={"account_type": 50, "currency": 3},
    checks={"balance": (">=", 0)},
    defaults={"balance": 0.0, "currency": "USD", "created_at": "now"},
)

TRANSACTIONS = TableSpec(
    name="transactions",
    extract="bank_txns",
    landing=(("id", "bigint"), ("account_id", "bigint"), ("txn_type", "string"),
             ("amount", "double"), ("related_account_id", "bigint"), ("status", "string"),
             ("created_at", "string")),
    staged=(("transaction_id", "id", "string"), ("account_id", "account_id", "string"),
            ("amount", "amount", "double"), ("transaction_type", "txn_type", "string"),
            ("related_account_id", "related_account_id", "string"), ("status", "status", "string"),
            ("transaction_time", "created_at", "timestamp_ntz")),
    tie_breaks=("status",),
    not_null=("account_id", "txn_type", "amount", "status"),
    max_length={"txn_type": 50, "status": 20},
    checks={"amount": (">", 0)},
    defaults={"status": "COMPLETED", "created_at": "now"},
)

SPECS = {s.name: s for s in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}
BY_EXTRACT = {s.extract: s for s in SPECS.values()}

# Foreign keys the source database enforces: (child extract, column, parent extract, parent column).
FOREIGN_KEYS = (
    ("bank_accounts", "customer_id", "bank_customers", "id"),
    ("bank_txns", "account_id", "bank_accounts", "id"),
)

# Unique columns besides the primary keys: (extract, column).
UNIQUE_COLUMNS = (("bank_customers", "email"),)

# Check columns of the two histories when no capture settings are given.
CUSTOMER_CHECKS = ("first_name", "last_name", "email")
ACCOUNT_CHECKS = ("customer_id", "account_type", "balance")

# Topic prefix of the source database server and schema.
TOPIC_PREFIX = "corebank.public."
