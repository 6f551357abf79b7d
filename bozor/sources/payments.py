"""Payment provider drop files: selection, parsing and quarantine.

A drop folder is handled as a table of landed files, ``(file_id, file_name,
landed_at, body)``. Whether it comes from the landing log or straight from
files on storage (``read_drop_folder``), every later step is the same.

A provider file is one pretty-printed JSON array of payment objects. Parsing
is ``from_json`` with one declared schema for both providers, so the bodies
never leave the JVM and the two feeds always line up by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.schemas import PAYMENT_DOCUMENT, PAYMENT_OBJECT

OBJECT_COLUMNS = [field.name for field in PAYMENT_OBJECT.fields]


def read_drop_folder(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read every file of a drop folder whole, as the landed-file table.

    `landed_at` is the file's modification time and `file_id` a hash of its
    full path. `pattern` is an optional glob on file names.
    """
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def feed_of(file_name: Column, feeds: Mapping[str, str] | None = None) -> Column:
    """The provider feed a file name belongs to (case-sensitive LIKE patterns), else null."""
    feeds = rules.PAYMENT_FEEDS if feeds is None else feeds
    result: Column = F.lit(None).cast(T.StringType())
    for feed, pattern in reversed(list(feeds.items())):
        result = F.when(file_name.like(pattern), F.lit(feed)).otherwise(result)
    return result


def literal_prefix(pattern: str) -> str:
    """The fixed text a LIKE pattern starts with (up to its first wildcard), unescaped."""
    prefix, escaped = [], False
    for char in pattern:
        if escaped:
            prefix.append(char)
            escaped = False
        elif char == "\\":
            escaped = True
        elif char in "%_":
            break
        else:
            prefix.append(char)
    return "".join(prefix)


def provider_landings(files: DataFrame, feeds: Mapping[str, str] | None = None) -> DataFrame:
    """Every landing of a provider file, tagged with its feed; stray files are left out.

    A prefix test on the file name runs first: Parquet can push it to the scan
    and skip row groups of stray files; the exact pattern then decides.
    """
    feeds = rules.PAYMENT_FEEDS if feeds is None else feeds
    prefixes = [literal_prefix(pattern) for pattern in feeds.values()]
    prefilter = F.lit(False)
    for prefix in prefixes:
        prefilter = prefilter | F.col("file_name").startswith(prefix)
    tagged = files.filter(prefilter).withColumn("feed", feed_of(F.col("file_name"), feeds))
    return tagged.filter(F.col("feed").isNotNull())


def latest_landing(files: DataFrame) -> DataFrame:
    """One row per file name: its latest landing (ties go to the larger file_id).

    A grouped ``max_by``: partial aggregation keeps at most one landing per
    name and map task before the shuffle.
    """
    order = F.struct("landed_at", "file_id")
    payload = F.struct(*[c for c in files.columns if c != "file_name"])
    latest = files.groupBy("file_name").agg(F.max_by(payload, order).alias("latest"))
    return latest.select("file_name", "latest.*").select(*files.columns)


def enclosed(body: Column | str) -> Column:
    """The body read as the only element of an array, so that text before or after it shows."""
    text = F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]"))
    return F.from_json(text, T.ArrayType(PAYMENT_DOCUMENT))


def sound_document(read: Column) -> Column:
    """The payment array of an ``enclosed`` body, or null if the body isn't one JSON array of objects.

    Blanks and line breaks around the array are fine. A truncated or empty
    body, a lone object, a second array or other text after the first is not.
    """
    sound = (F.size(read) == 1) & F.forall(read[0], lambda e: e.isNotNull())
    return F.when(sound, read[0])


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``document`` (the parsed array, null if unsound) and ``readable``; each body is parsed once."""
    parsed = files.withColumn("_read", enclosed("body")).withColumn("document", sound_document(F.col("_read")))
    return parsed.withColumn("readable", F.col("document").isNotNull()).drop("_read")


def file_entries(files: DataFrame, keep: list[str]) -> DataFrame:
    """One row per payment object of each readable file, and one row per unreadable file.

    Columns: `keep`, ``readable`` and the payment columns (null on the rows of
    unreadable files). The body is parsed once, in a projection under the
    generator; filters on ``readable`` apply to the generated rows, so they
    never re-parse the body.
    """
    parsed = files.select(*keep, enclosed("body").alias("_read"))
    document = sound_document(F.col("_read"))
    null_object = F.lit(None).cast(PAYMENT_OBJECT)
    entries = F.when(
        document.isNotNull(), F.transform(document, lambda o: F.struct(F.lit(True).alias("readable"), o.alias("o")))
    ).otherwise(F.array(F.struct(F.lit(False).alias("readable"), null_object.alias("o"))))
    exploded = parsed.select(*keep, F.explode(entries).alias("e"))
    return exploded.select(*keep, "e.readable", *[F.col(f"e.o.{c}").alias(c) for c in OBJECT_COLUMNS])


def payment_objects(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per payment object of the readable files, with `keep` columns of the file."""
    keep = keep if keep is not None else ["file_name"]
    return file_entries(files, keep).filter("readable").select(*keep, *OBJECT_COLUMNS)


def quarantined_landings(files: DataFrame, feeds: Mapping[str, str] | None = None) -> DataFrame:
    """Every landing of a provider file whose body is not a JSON array of objects, body kept."""
    landings = provider_landings(files, feeds)
    keep = [c for c in landings.columns if c != "body"]
    unreadable = file_entries(landings.withColumn("_body", F.col("body")), keep + ["_body"]).filter(~F.col("readable"))
    return unreadable.select(*keep, F.col("_body").alias("body")).select(*[c for c in files.columns] + ["feed"])


def provider_payments(
    files: DataFrame, feeds: Mapping[str, str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Payment objects as the silver job reads them.

    Only provider files count, each name once with its latest landing, and only
    readable bodies. Every object is kept; repeated deliveries stay repeated.
    """
    keep = keep if keep is not None else ["feed", "file_name"]
    return payment_objects(latest_landing(provider_landings(files, feeds)), keep=keep)


def feed_frames(objects: DataFrame, feeds: Mapping[str, str] | None = None) -> list[DataFrame]:
    """Split provider payment objects into one DataFrame per feed, payment columns only."""
    feeds = rules.PAYMENT_FEEDS if feeds is None else feeds
    return [objects.filter(F.col("feed") == feed).select(*OBJECT_COLUMNS) for feed in feeds]


def payment_documents(files: DataFrame, provider: str) -> DataFrame:
    """Whole-file JSON documents of one provider, one row per payment object.

    Files named ``<provider>_*.json``, each name once with its latest landing.
    An array gives one row per element and a lone object one row; a body that
    does not parse gives one row of nulls with ``corrupt`` true.
    """
    pattern = provider.replace("\\", "\\\\").replace("_", "\\_").replace("%", "\\%") + "\\_%.json"
    chosen = latest_landing(files.filter(F.col("file_name").like(pattern)))
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), PAYMENT_DOCUMENT)
    one_object = F.when((F.size(alone) == 1) & alone[0].isNotNull(), alone)
    read = chosen.select("file_name", F.coalesce(sound_document(enclosed("body")), one_object).alias("document"))
    null_object = F.lit(None).cast(PAYMENT_OBJECT)
    elements = F.coalesce("document", F.array(null_object))
    rows = read.select("file_name", F.col("document").isNull().alias("corrupt"), F.explode(elements).alias("o"))
    return rows.select("file_name", *[F.col(f"o.{c}").alias(c) for c in OBJECT_COLUMNS], "corrupt")
