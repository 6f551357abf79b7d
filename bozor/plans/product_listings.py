"""Products listed more than once under slightly different names, in Latin or Cyrillic script."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bozor.functions.expressions import col_of
from bozor.operators.components import smallest_reachable
from bozor.operators.matching import nearly_equal

# Cyrillic letters and the Latin ones that names use for them, first those spelled with one letter.
SINGLE_LETTERS = ("абвгдезийклмнопрстуфхцыэқғҳў", "abvgdeziyklmnoprstufxsieqgho")
DOUBLE_LETTERS = {"ё": "yo", "ж": "j", "ч": "ch", "ш": "sh", "щ": "sh", "ю": "yu", "я": "ya"}

SHORT_NAME = 8  # shorter names must be equal
MOST_EDITS = 2


def folded_name(name: Column | str) -> Column:
    """A name in lower-case Latin letters and digits alone, so that script, spaces and punctuation don't matter."""
    folded = F.translate(F.lower(col_of(name)), *SINGLE_LETTERS)
    for letter, latin in DOUBLE_LETTERS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(latin))
    return F.regexp_replace(folded, "[^a-z0-9]", "")


def same_listings(products: DataFrame) -> DataFrame:
    """Per product_id: listing_id, the smallest product of its listing, and how many products that has.

    Names match if they hold the same digits in the same order (a model number
    tells products apart) and differ by two letters at most. Products of one
    name are linked to the smallest of them, and matching names through their
    smallest products, so a name that many products share gives no pairs among them.
    """
    named = products.select("product_id", folded_name("name").alias("name")).distinct().filter(F.coalesce("name", F.lit("")) != "")
    first = named.groupBy("name").agg(F.min("product_id").alias("first"))
    equal = named.join(first, "name").select(F.col("product_id").alias("a"), F.col("first").alias("b"))
    long_names = first.filter(F.length("name") >= SHORT_NAME)
    close = nearly_equal(long_names, "name", MOST_EDITS, F.regexp_replace("name", "[^0-9]", ""))
    of = lambda side: first.select(F.col("name").alias(side), F.col("first").alias(f"first_{side}"))
    similar = close.join(of("a"), "a").join(of("b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    roots = smallest_reachable(equal.union(similar)).withColumnRenamed("node", "product_id")
    listed = products.select("product_id").distinct().join(roots, "product_id", "left")
    listed = listed.select("product_id", F.coalesce("root", "product_id").alias("listing_id"))
    sizes = listed.groupBy("listing_id").agg(F.count(F.lit(1)).alias("products"))
    return listed.join(sizes, "listing_id").select("product_id", "listing_id", "products")
