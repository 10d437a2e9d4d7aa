"""Business rules of the merchandising jobs.

Every id list, threshold and title pattern the jobs use lives here, so a
buyer's change of scope is a change of configuration, not of code.  The
defaults are the rules the purchasing department runs today.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

DEFAULT_AS_OF = date(2016, 6, 7)

# Location kind labels in store_location.loc_type.
STORE = "STORE"
DC = "DC"


@dataclass(frozen=True)
class SalesScope:
    """Which till lines count for merchandising reports."""

    # Group departments that are not merchandise (unassigned and supplies).
    excluded_groups: tuple[int, ...] = (-2, -1, 13)
    # Comparable-store rules of the store master.
    store_group: int = 1000
    comp_flag: str = "G"
    comp_type: int = 1
    # Channel groups and the is_goshp_id values that belong to each.
    channel_members: tuple[tuple[int, tuple[int, ...]], ...] = ((40, (0, 1)), (30, (0,)))
    # Stores that never count (a closed-down block of store numbers).
    excluded_store_range: tuple[int, int] = (9303, 9346)

    def channel(self, group: int) -> tuple[int, ...]:
        for g, members in self.channel_members:
            if g == group:
                return members
        raise ValueError(f"unknown channel group {group}")


@dataclass(frozen=True)
class SelloffRules:
    """Weekly sell-off report of non-media departments."""

    departments: tuple[int, ...] = (117, 6, 120, 106, 96, 108, 95, 111)
    # Departments left out of the stock figures.
    stock_excluded_departments: tuple[int, ...] = (107, -2, 9, 9999, 102, 101, -1, 89)
    main_dc: int = 7100
    # Receipts count only at stores numbered above this.
    receipt_store_floor: int = 9348
    low: float = 0.02
    high: float = 0.08
    top_n: int = 10


@dataclass(frozen=True)
class ReplenishmentRules:
    """Weeks of supply for music items."""

    group: int = 20
    in_store_marketplace: int = 3
    days: int = 28
    weeks: int = 4
    below: float = 4.0
    # Items that may be ordered: their status, and how their availability begins.
    order_status: str = "P"
    orderable: str = "AVAILABLE"


@dataclass(frozen=True)
class ScorecardRules:
    """Vendor scorecard sections."""

    stock_group: int = 3
    sales_store_floor: int = 9401
    # Subtype fragments of vendors whose receipts do not count.
    receipt_excluded_subtypes: tuple[str, ...] = ("TRADE", "STORE")
    # Name fragment of the retailer's own vendor records.
    own_name: str = "HALVERSTONE"
    outside_vendor_type: int = 1
    agreement_statuses: tuple[int, ...] = (2, 3)
    # Vendors with a manufacturer cut.
    mfr_vendors: tuple[int, ...] = (10000, 2500, 10577, 10013, 10026, 10039)
    months: int = 12


@dataclass(frozen=True)
class BasketRules:
    """Promoted-title labels of yesterday's baskets, in priority order."""

    # (label, title LIKE pattern); a line takes the first label that matches.
    title_rules: tuple[tuple[str, str], ...] = (
        ("Aurora", "%AURORA%RISING%"),
        ("Ironwood", "%IRONWOOD%"),
    )
    other_label: str = "ZOther"
    excluded_departments: tuple[int, ...] = (98, 3, 100)
    channel_group: int = 30
    excluded_stores: tuple[int, ...] = (9000,)


@dataclass(frozen=True)
class PricingRules:
    """Minimum advertised price report."""

    vendor_id: int = 10000
    dcs: tuple[int, ...] = (7000, 7100, 7200, 7700, 9000)
    # Barcode type ids 1..12 in order, as the column each one fills.
    barcode_columns: tuple[str, ...] = (
        "upc", "isbn", "ean", "item_number", "upc_s", "isbns",
        "gnric", "mag", "gtin", "upcs2", "upc_5", "upcs3",
    )


@dataclass(frozen=True)
class ReceivingRules:
    """Receipts from outside vendors."""

    excluded_locations: tuple[int, ...] = (7200, 7300, 7400, 7500, 7600, 9347)
    # Item classes whose ledger alias contains 13000.
    item_classes: tuple[int, ...] = (10, 11, 20)
    excluded_subtype_fragment: str = "TRADE"
    excluded_subtype: str = "STORE"
    # Vendor-name fragment of receiving exceptions that always count.
    override_name: str = "CROSSDOCK"
    default_start: date = date(2015, 6, 8)


@dataclass(frozen=True)
class PurchaseOrderRules:
    """Open, overdue and cancellable purchase-order lines."""

    closed_headers: tuple[str, ...] = ("CLS", "CAN")
    closed_lines: tuple[str, ...] = ("CLS", "CAN", "DEL", "NOF")
    excluded_vendors: tuple[int, ...] = (10577, 2500)
    excluded_departments: tuple[int, ...] = (-2, -1, 9, 89, 191, 102, 9999)
    grace_days: int = 14
    lead_days: int = 21
    old_department: int = 105
    old_department_cutoff: date = date(2012, 1, 1)
    excluded_report_type: str = "ECO"
    prepriced_status: str = "PP"
    cancel_status: str = "CAN"


@dataclass(frozen=True)
class ReorderRules:
    """Weekly upkeep of no-reorder periods."""

    status: str = "P"
    groups: tuple[int, ...] = (19, 20)
    main_dc: int = 7100
    horizon_days: int = 10
    new_reason: int = 55
    max_rows_per_file: int = 163000


@dataclass(frozen=True)
class UploadRules:
    """Names and error budget of the files buyers upload."""

    item_list: str = "item_list_nonmedia.csv"
    age_by_code: str = "po_age_by_code.csv"
    age_by_dept: str = "po_age_by_dept.csv"
    change_requests: str = "po_change_requests.csv"
    reorder_exempt: str = "reorder_exempt.csv"
    max_errors: int = 10


@dataclass(frozen=True)
class FeedRules:
    """How the names of files from other systems begin."""

    till_lines: str = "till_resend_"
    pickups: str = "pickup_trans_"


@dataclass(frozen=True)
class EnrichmentRules:
    """Group departments whose items the enrichment report describes."""

    groups: tuple[int, ...] = (20, 19, 5, 7, 8, 6, 11, 9, 21)


@dataclass(frozen=True)
class Rules:
    scope: SalesScope = field(default_factory=SalesScope)
    selloff: SelloffRules = field(default_factory=SelloffRules)
    replenishment: ReplenishmentRules = field(default_factory=ReplenishmentRules)
    scorecard: ScorecardRules = field(default_factory=ScorecardRules)
    baskets: BasketRules = field(default_factory=BasketRules)
    pricing: PricingRules = field(default_factory=PricingRules)
    receiving: ReceivingRules = field(default_factory=ReceivingRules)
    purchase_orders: PurchaseOrderRules = field(default_factory=PurchaseOrderRules)
    reorder: ReorderRules = field(default_factory=ReorderRules)
    uploads: UploadRules = field(default_factory=UploadRules)
    feeds: FeedRules = field(default_factory=FeedRules)
    enrichment: EnrichmentRules = field(default_factory=EnrichmentRules)


RULES = Rules()
