"""Default rule data of the cleaning jobs.

Every rule is plain data passed to the operators as an argument; these are the
defaults. Callers extend them (a new spelling, a new category) without code
changes.
"""

from __future__ import annotations

from decimal import Decimal

# City lookup: canonical city -> the exact spellings mapped to it. Matching is
# byte-exact (no trimming, case folding or script folding). The second Tashkent
# spelling starts with a Latin capital T (U+0054) followed by Cyrillic letters,
# as it appears in the shop database; the all-Cyrillic spelling is not listed.
CITY_SPELLINGS: dict[str, list[str]] = {
    "Tashkent": ["Tashkent", "Tошкент", "Toshkent"],
    "Samarkand": ["Samarkand", "Самарканд", "Samarqand"],
    "Namangan": ["Namangan", "Наманган"],
    "Fergana": ["Fergana", "Фергана", "Farg'ona"],
    "Bukhara": ["Bukhara", "Бухара", "Buxoro"],
    "Andijan": ["Andijan", "Андижан", "Andijon"],
}

# Price floors in UZS by exact category label (Uzbek, Russian, English). A
# listed price strictly below its label's floor was most likely typed in USD.
CATEGORY_FLOORS: dict[str, Decimal] = {
    "Elektronika": Decimal("5000"),
    "Электроника": Decimal("5000"),
    "Moda": Decimal("3000"),
    "Мода": Decimal("3000"),
    "Fashion": Decimal("3000"),
    "Uy jihozlari": Decimal("2000"),
    "Товары для дома": Decimal("2000"),
    "Oziq-ovqat": Decimal("1000"),
    "Продукты": Decimal("1000"),
    "Boshqa": Decimal("1500"),
    "Другое": Decimal("1500"),
}

# Reference exchange rate used to repair a price typed in USD.
USD_TO_UZS_RATE = Decimal("12500")

# Order time labels whose wall clock is converted to UTC; any other label,
# including other spellings of the same zone, passes the time through.
CONVERTED_ZONES: tuple[str, ...] = ("Asia/Tashkent",)

# The shop's home zone, used for calendar days and for provider clocks.
HOME_ZONE = "Asia/Tashkent"

# Payment sources whose amounts arrive in minor units, with the divisor that
# turns them into UZS (payme sends tiyin, 1/100 UZS).
MINOR_UNIT_DIVISORS: dict[str, int] = {"payme": 100}

# Payment drop routes: file-name prefix -> bronze route.
PAYMENT_ROUTES: dict[str, str] = {"payme_": "payments/payme", "click_": "payments/click"}

# Provider feeds read by the silver payments job: feed -> file-name pattern
# (SQL LIKE, case-sensitive; the name must end in .json).
PAYMENT_FEEDS: dict[str, str] = {"payme": "payme\\_%.json", "click": "click\\_%.json"}

# Extract manifest: local extract file -> bronze folder under the bronze root.
EXTRACT_MANIFEST: dict[str, str] = {
    "public-customers.jsonl": "woocommerce/customers/",
    "public-products.jsonl": "woocommerce/products/",
    "public-orders.jsonl": "woocommerce/orders/",
    "public-order_items.jsonl": "woocommerce/order_items/",
}

# Tables of the operational database's public schema that an extract may read.
EXTRACT_ALLOW_LIST: tuple[str, ...] = ("customers", "products", "orders", "order_items")

# Accepted values of the data tests on the staging views.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")
PAYMENT_STATUSES = ("paid", "pending", "cancelled", "failed")
PAYMENT_SOURCES = ("payme", "click")
