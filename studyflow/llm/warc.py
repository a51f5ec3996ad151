"""Web archives: write pages as WARC records and read them back in parallel.

A reader that starts in the middle of a file can't tell a record's first line
from the same text inside a payload. So each task turns every place that looks
like a record into a pointer to where the record after it would start, and only
the places that the chain from the start of the file reaches are records. Runs
of neighbours that point at each other are followed as one step; pointer
jumping doubles the reach of the steps that remain. A pointer must lead forward,
so a chain always ends.

All of that works on offsets and lengths alone. Payloads are read in a second
scan, and only the pieces of records that hold a false start meet in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.session import materialize, query, scratch_path
from studyflow.sources.tables import table_path

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"  # between headers and payload, and after each record
RECORDS_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column: eight digits for each ten of the hexadecimal form."""
    digest = F.sha1(payload)
    base32 = F.concat(*[
        F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)])
    return F.translate(base32, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of ``pages`` (page_id, url, html), a null html as an empty payload.

    Of pages with equal payloads the one of smallest page_id is stored as a
    response, the others as revisits that refer to it; rows that repeat that
    page_id are responses too, and so is a row without a page_id. Line breaks in
    a url are written as %0D and %0A. An empty table gives a folder without records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    ids = pages.where("page_id is not null").select("page_id", "digest").distinct()
    later = materialize(ids.join(ids.groupBy("digest").agg(F.min("page_id").alias("first_id")), "digest").where("page_id > first_id"), "revisits")
    pages = pages.join(later, ["page_id", "digest"], "left")
    revisit = F.col("first_id").isNotNull()

    def header(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    block = F.when(revisit, "").otherwise(F.col("payload"))
    pages.select(F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(page("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        header("WARC-Date", F.lit(captured_at)),
        header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        header("WARC-Refers-To", F.when(revisit, page("first_id"))),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(GAP)),
        block).alias("record")
    ).write.option("lineSep", GAP).option("maxRecordsPerFile", records_per_file).text(path)


def _header(headers: Column, name: str) -> Column:
    found = F.regexp_extract(headers, rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _headers(rest: Column) -> Column:
    return F.substring_index(rest, GAP, 1)


def _length(headers: Column) -> Column:
    """The declared length of a record's block: 0 if there is none, null if it is no length."""
    declared = _header(headers, "Content-Length")
    length = F.when(declared.isNull(), 0).otherwise(declared.try_cast("long"))
    return F.when(length >= 0, length)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every place that looks like a record: file, ``row`` (the same in every scan), ``rest``.

    ``rest`` is what follows up to the next such place; the first piece of a file comes before its first record.
    """
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("rest"))


def candidate_links(pieces: DataFrame) -> DataFrame:
    """Where each piece starts (``at``, negative for the first one of a file) and where a record there would end (``next``)."""
    headers = _headers(F.col("rest"))
    sizes = pieces.select(
        "file", "block", "row", (F.octet_length("rest").cast("long") + len(MAGIC)).alias("size"),
        (len(MAGIC) + F.octet_length(headers) + 2 * len(GAP) + _length(headers)).alias("span"))
    sizes = materialize(sizes, "sizes")
    upto = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("size")).select(
        "file", "block", F.coalesce(F.sum("size").over(upto), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) - len(MAGIC)
    return sizes.join(blocks, ["file", "block"]).withColumn("at", at).select(
        "file", "row", "at", (F.col("at") + F.col("span")).alias("next"))


def record_starts(links: DataFrame) -> DataFrame:
    """The places (file, at) that the chain from the start of each file reaches."""
    order = Window.partitionBy("file").orderBy("at")
    links = links.where("at >= 0").select("file", "at", F.when(F.col("next") > F.col("at"), F.col("next")).alias("next"))
    far = links.withColumn("neighbour", F.lead("at").over(order)).where("next != neighbour").select(
        "file", F.col("next").alias("at"), F.lit(True).alias("entered")).distinct()
    links = links.join(far, ["file", "at"], "left").withColumn(
        "starts", F.coalesce("entered", F.lit(False)) | (F.coalesce(F.lag("next").over(order), F.lit(-1)) != F.col("at")))
    links = materialize(links.withColumn("run", F.sum(F.col("starts").cast("long")).over(order)), "runs")
    jumps = links.groupBy("file", "run").agg(F.min("at").alias("at"), F.max(F.struct("at", "next"))["next"].alias("to"))
    jumps = materialize(jumps, "jumps")
    reached, runs = jumps.where("at = 0").select("file", "at", "run"), jumps.select("file", "at", "run")
    while True:
        # A jump that leads to no candidate ends its chain.
        jumps = jumps.join(runs.select("file", F.col("at").alias("to")), ["file", "to"])
        if jumps.isEmpty():
            break
        reached = materialize(reached.unionByName(
            reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at")).join(runs, ["file", "at"])
        ).distinct(), "reached")
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = materialize(jumps.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "jumps")
    return links.join(reached.select("file", "run"), ["file", "run"]).select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: file, headers and payload (binary).

    Payloads may hold anything, whole archives included.
    """
    links = materialize(candidate_links(_pieces(spark, path)), "links")
    starts = record_starts(links).withColumn("starts", F.lit(True))
    order = Window.partitionBy("file").orderBy("at")
    owned = links.join(starts, ["file", "at"], "left").withColumn(
        "record", F.last(F.when(F.col("starts"), F.col("at")), ignorenulls=True).over(order))
    whole = F.coalesce("starts", F.lit(False)) & F.coalesce(F.lead("starts").over(order), F.lead("at").over(order).isNull())
    # Pieces that are no record of their own, and those before the first record of a file, which have no ``record``.
    broken = materialize(owned.withColumn("whole", F.coalesce(whole, F.lit(False))).where("not whole").select("file", "row", "at", "record"), "broken")
    pieces = _pieces(spark, path).drop("block")
    joined = pieces.join(broken.where("record is not null"), ["file", "row"]).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("at", "rest"))).alias("parts"))
    records = pieces.join(broken, ["file", "row"], "left_anti").select("file", "rest").unionByName(
        joined.select("file", F.array_join(F.transform("parts", lambda p: p["rest"]), MAGIC).alias("rest")))
    headers = _headers(F.col("rest"))
    start = F.octet_length(headers) + len(GAP) + 1
    return records.select("file", headers.alias("headers"),
                          F.col("rest").cast("binary").substr(start, F.coalesce(_length(headers), F.lit(0)).cast("int")).alias("payload"))


@query
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back; payload size, digest and kind of each record."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)

    def page(name: str) -> Column:
        return F.regexp_extract(_header(F.col("headers"), name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    records = materialize(read_archives(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("stored_digest"),
        F.substring_index(_header(F.col("headers"), "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        _header(F.col("headers"), "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")), "records")
    sizes = records.where("record_type = 'response' and page_id is not null").groupBy(
        F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("full_bytes"))
    return records.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.col("stored_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
