"""Retail merchandising and purchasing jobs on Spark DataFrames.

Weekly sell-through, weeks of supply and replenishment, vendor scorecards,
promotion basket value, minimum advertised prices, item enrichment, vendor
receipts, purchase-order aging and bulk changes, and the upkeep of
no-reorder periods, built from Spark's own expressions.
"""

from .config import DEFAULT_AS_OF, RULES, Rules
from .sources.tables import RetailTables

__all__ = ["DEFAULT_AS_OF", "RULES", "Rules", "RetailTables"]
