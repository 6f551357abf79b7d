"""Reports for reviewing the cleaning rules: unmatched city spellings and price floors.

Both aggregate first (distinct spellings; price histograms per category) so
that the later steps work on a few rows per city or category, however large
the tables grow.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.expressions import col_of, decimal_map
from bozor.functions.schemas import MONEY
from bozor.operators.cleaning import dedup_exact, lookup_table, matches_city
from bozor.sources.tables import read_raw

# ---------------------------------------------------------------------------
# City spellings
# ---------------------------------------------------------------------------

# Apostrophe-like characters folded to the ASCII apostrophe: left and right
# single quotes, modifier letter turned comma and apostrophe, grave, acute.
APOSTROPHES = "‘’ʻʼ`´"

# Cyrillic letters (Russian and Uzbek) spelled in Uzbek Latin, in alphabet order.
CYRILLIC_TO_LATIN: dict[str, str] = {
    "а": "a", "б": "b", "в": "v", "г": "g", "ғ": "g'", "д": "d", "е": "e", "ё": "yo", "ж": "j", "з": "z",
    "и": "i", "й": "y", "к": "k", "қ": "q", "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r",
    "с": "s", "т": "t", "у": "u", "ў": "o'", "ф": "f", "х": "x", "ҳ": "h", "ц": "ts", "ч": "ch", "ш": "sh",
    "щ": "sh", "ъ": "'", "ы": "i", "ь": "", "э": "e", "ю": "yu", "я": "ya",
}


# Whitespace, including no-break, narrow and zero-width spaces.
SPACES = r"[\s\u00a0\u2007\u202f\u200b\ufeff]+"


def spacing_key(city: Column | str) -> Column:
    """Lower case, with all kinds of spaces collapsed to one and trimmed."""
    return F.lower(F.trim(F.regexp_replace(col_of(city), SPACES, " ")))


def apostrophe_key(city: Column | str) -> Column:
    """The spacing key with every apostrophe-like character folded to an ASCII apostrophe."""
    return F.translate(spacing_key(city), APOSTROPHES, "'" * len(APOSTROPHES))


def script_key(city: Column | str, letters: Mapping[str, str] = CYRILLIC_TO_LATIN) -> Column:
    """The apostrophe key with Cyrillic letters spelled in Latin."""
    key = apostrophe_key(city)
    single = {c: latin for c, latin in letters.items() if len(latin) == 1}
    key = F.translate(key, "".join(single), "".join(single.values()))
    for cyrillic, latin in letters.items():
        if len(latin) != 1:
            key = F.regexp_replace(key, cyrillic, latin)
    return key


_KEYS = (("case_space", spacing_key), ("apostrophe", apostrophe_key), ("script", script_key))


def spelling_suggestions(customers: DataFrame, spellings: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """For each city spelling the exact lookup misses: how often it occurs and the city it likely means.

    The spelling is folded step by step (case and spacing, then apostrophes,
    then Cyrillic to Latin) and compared with the lookup's spellings folded
    the same way; ``method`` names the first step at which it matches.
    Spellings that match at no step get no suggestion.
    """
    spellings = rules.CITY_SPELLINGS if spellings is None else spellings
    distinct_rows = dedup_exact(customers)
    unmatched = distinct_rows.filter(F.col("city").isNotNull() & ~matches_city("city", spellings))
    per_spelling = unmatched.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    )
    lookup = lookup_table(customers.sparkSession, spellings)
    result = per_spelling
    for method, key in _KEYS:
        keyed = lookup.select(key("city_variant").alias(f"k_{method}"), F.col("city_canonical").alias(f"c_{method}"))
        keyed = keyed.groupBy(f"k_{method}").agg(F.min(f"c_{method}").alias(f"c_{method}"))
        result = result.withColumn(f"k_{method}", key("city")).join(F.broadcast(keyed), f"k_{method}", "left")
    suggestion = F.coalesce(*[F.col(f"c_{m}") for m, _ in _KEYS])
    method = F.coalesce(*[F.when(F.col(f"c_{m}").isNotNull(), F.lit(m)) for m, _ in _KEYS])
    return result.select(
        "city",
        "rows",
        "customers",
        F.col("k_script").alias("normalized"),
        suggestion.alias("suggested_city"),
        method.alias("method"),
    )


def city_spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched city spellings of the customer extract with proposed canonical cities."""
    return spelling_suggestions(read_raw(spark, root, "raw_customers"))


# ---------------------------------------------------------------------------
# Price floors
# ---------------------------------------------------------------------------

BINS_PER_DECADE = 10
# Two clusters are told apart when no price falls within this many decades
# between them; a price typed in USD sits about 4.1 decades (x 12,500) lower.
MIN_GAP_DECADES = 1.0
# The low cluster counts as USD only if its prices times the rate land within
# this factor of the UZS cluster's range.
RATE_TOLERANCE = 10.0


def _two_significant(value: Column) -> Column:
    """Round a positive double down to two significant digits."""
    scale = F.pow(F.lit(10.0), F.floor(F.log10(value)) - 1)
    return F.floor(value / scale) * scale


def floor_suggestions(
    products: DataFrame,
    floors: Mapping[str, Decimal | int | float] | None = None,
    rate: Decimal | int = rules.USD_TO_UZS_RATE,
) -> DataFrame:
    """Per category label: a price floor that separates USD-typed prices from UZS prices.

    Distinct product prices are counted in log-scale bins (a bounded number
    per category). The widest empty stretch between bins, when at least
    MIN_GAP_DECADES wide, splits a low cluster from the UZS cluster; the low
    cluster counts as USD when its prices times the rate fall within
    RATE_TOLERANCE of the UZS range. The suggested floor is then the geometric
    middle of that gap. Without such a split,
    the floor is the geometric middle between the cheapest UZS price and the
    same price typed in USD (cheapest / sqrt(rate)).
    """
    floors = rules.CATEGORY_FLOORS if floors is None else floors
    priced = dedup_exact(products).filter(F.col("price_listed") > 0)
    log_price = F.log10(F.col("price_listed").cast(T.DoubleType()))
    bins = priced.groupBy("category", F.floor(log_price * BINS_PER_DECADE).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price_listed").alias("low"),
        F.max("price_listed").alias("high"),
    )
    by_bin = Window.partitionBy("category").orderBy("bin")
    whole_category = Window.partitionBy("category")
    gaps = bins.withColumn("prev_high", F.lag("high").over(by_bin)).withColumn(
        "gap", F.log10(F.col("low").cast(T.DoubleType())) - F.log10(F.col("prev_high").cast(T.DoubleType()))
    )
    gaps = gaps.withColumn("widest", F.max("gap").over(whole_category))
    split_low = F.max(F.when(F.col("gap") == F.col("widest"), F.col("low"))).over(whole_category)
    gaps = gaps.withColumn("split_low", split_low)
    per_category = gaps.groupBy("category").agg(
        F.max("widest").alias("gap"),
        F.max(F.when(F.col("high") < F.col("split_low"), F.col("high"))).alias("usd_max"),
        F.max("split_low").alias("split_low"),
        F.sum("n").alias("products"),
        F.sum(F.when(F.col("high") < F.col("split_low"), F.col("n"))).alias("below_split"),
        F.min("low").alias("cheapest"),
        F.max("high").alias("dearest"),
    )
    rate_value = float(Decimal(str(rate)))
    as_uzs_low = F.col("cheapest").cast(T.DoubleType()) * F.lit(rate_value)
    as_uzs_high = F.col("usd_max").cast(T.DoubleType()) * F.lit(rate_value)
    plausible = (as_uzs_low >= F.col("split_low").cast(T.DoubleType()) / F.lit(RATE_TOLERANCE)) & (
        as_uzs_high <= F.col("dearest").cast(T.DoubleType()) * F.lit(RATE_TOLERANCE)
    )
    has_split = F.coalesce((F.col("gap") >= MIN_GAP_DECADES) & plausible, F.lit(False))
    sqrt_rate = float(Decimal(str(rate)).sqrt())
    middle = F.when(
        has_split, F.sqrt(F.col("usd_max").cast(T.DoubleType()) * F.col("split_low").cast(T.DoubleType()))
    ).otherwise(F.col("cheapest").cast(T.DoubleType()) / F.lit(sqrt_rate))
    current = F.try_element_at(decimal_map(floors), F.col("category"))
    return per_category.select(
        "category",
        F.col("products").cast(T.LongType()).alias("products"),
        F.when(has_split, F.col("below_split")).otherwise(F.lit(0)).cast(T.LongType()).alias("usd_like_products"),
        F.when(has_split, F.col("usd_max")).cast(MONEY).alias("usd_max_price"),
        F.when(has_split, F.col("split_low")).otherwise(F.col("cheapest")).cast(MONEY).alias("uzs_min_price"),
        _two_significant(middle).cast(MONEY).alias("suggested_floor"),
        current.alias("current_floor"),
    )


def suggest_category_floors(spark: SparkSession, root: str) -> DataFrame:
    """Suggested USD/UZS price floors per category label of the product extract."""
    return floor_suggestions(read_raw(spark, root, "raw_products"))
