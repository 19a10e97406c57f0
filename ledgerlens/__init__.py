"""ledgerlens: order-to-settlement reconciliation on Spark.

Marketplace order exports (one row per SKU line) are mapped onto one schema,
reduced to one row per order, joined to a payment ledger and classified with
exact decimal arithmetic.  Every step is a lazy DataFrame transformation, so
Catalyst plans the whole run and only the final write or collect executes it.
"""

from ledgerlens.config import DEFAULT_RULES, PLATFORMS, Rules

__all__ = ["DEFAULT_RULES", "PLATFORMS", "Rules"]
