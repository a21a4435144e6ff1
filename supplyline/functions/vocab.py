"""Fixed vocabularies of the intake forms.

Values are listed in the order in which error messages print them.  All
comparisons against them are exact and case-sensitive.
"""

from __future__ import annotations

# Units accepted for quantity size and minimum order quantity.
QUANTITY_UNITS = ["EA", "PC", "BOX", "CS", "PK", "SET", "RL", "BG", "BT", "DZ"]
# Product lifecycle statuses.
PRODUCT_STATUSES = ["Active", "Inactive", "Obsolete"]
HAZMAT_FLAGS = ["Y", "N"]
BARCODE_TYPES = ["UPC", "EAN"]
CURRENCIES = ["CAD", "USD"]
LEVEL_TYPES = ["Each", "Case", "Pallet", "Bulk"]

# Pricing method codes and the labels written to the Pricing sheet.
PRICING_METHOD_LABELS = {
    "net_cost": "Net Cost Provided",
    "price_levels": "Price Levels Provided",
    "discount_based": "Discount-Based Pricing",
    "ehc_based": "EHC-Based Pricing",
    "promo_pricing": "Promo Pricing",
    "quote_pricing": "Quote Pricing",
    "tender_pricing": "Tender Pricing",
    "core_pricing": "Core Pricing",
}
PRICING_METHODS = list(PRICING_METHOD_LABELS)

# Declared vocabularies that the form offers but does not enforce; the
# vocabulary audit reports values outside them as warnings.
PACKAGE_UNITS = ["EA", "BX", "CS", "PL"]
WEIGHT_UNITS = ["LB", "KG", "G", "OZ"]
DIMENSION_UNITS = ["IN", "CM", "MM"]
CHANGE_TYPES = ["A", "M", "D"]
MEDIA_TYPES = ["MainImage", "AngleImage", "PDF", "SpecSheet", "Logo", "Thumbnail", "InstallationGuide"]

# Feed types of the vendor roster.
FEED_TYPES = ["opticat", "non-opticat"]

# Largest asset file a browser selection may hold, in bytes.
ASSET_SIZE_LIMIT = 2_126_008_811
